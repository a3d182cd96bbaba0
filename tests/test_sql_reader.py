"""Tests that a long-running reader sees loads from processes that cannot access its catalog."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import ParseException

from citewell.plans.serving.publish import KEYWORD_LABEL, RECOMMENDATIONS
from citewell.plans.serving.reader import SqlReader
from citewell.sources.catalog import Database
from citewell.sources.tables import TableSpec
from tests.builders import day, make_df
from tests.checks import rows

NOTES = TableSpec("notes", "run date, note string", partition_by="run")


@pytest.fixture
def reader(warehouse):
    yield SqlReader(warehouse, "reading")
    warehouse.detach()


@pytest.fixture
def load_elsewhere(spark, warehouse):
    """Simulate another process overwriting a table without refreshing this process's catalog."""

    def load(spec: TableSpec, *records: tuple) -> None:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Database, "holds", lambda *_: False)
            warehouse.table(spec).replace(make_df(spark, records, spec.schema))

    return load


def test_reader_sees_external_loads_when_plain_sql_is_stale(
    spark, reader, load_elsewhere
):
    for run_days in ([1], [2], [3, 4, 5]):
        for run_day in run_days:
            load_elsewhere(
                RECOMMENDATIONS,
                (day(run_day), f"title {run_day}", None, KEYWORD_LABEL, None),
            )
        expected = [(f"title {run_days[-1]}",)]
        assert (
            rows(spark.sql("SELECT title FROM reading.report_recommendations"))
            != expected
        )
        assert rows(reader.sql("SELECT title FROM report_recommendations")) == expected
    assert spark.catalog.currentDatabase() == "default"


def test_registers_table_created_after_reader_starts(warehouse, reader, load_elsewhere):
    warehouse.table(NOTES)
    assert rows(reader.sql("DESCRIBE notes"), "col_name", "data_type") == [
        ("note", "string"),
        ("run", "date"),
    ]
    load_elsewhere(NOTES, (day(1), "first"))
    assert rows(reader.sql("SELECT * FROM notes")) == [(day(1), "first")]
    load_elsewhere(NOTES)
    assert rows(reader.sql("SELECT * FROM notes")) == []


def test_bound_parameters_prevent_sql_injection(reader, load_elsewhere):
    payload = "' OR true OR '${x}' = '{y}"
    load_elsewhere(NOTES, (day(1), payload), (day(2), payload), (day(2), "plain"))
    result_df = reader.sql(
        "SELECT * FROM notes WHERE note = :statement AND run = :run",
        statement=payload,
        run=day(2),
    )
    assert rows(result_df) == [(day(2), payload)]


def test_reader_allows_only_read_only_statements(reader, load_elsewhere):
    load_elsewhere(NOTES, (day(1), "first"), (day(2), "second"))
    overwrite = (
        "INSERT OVERWRITE reading_files.notes SELECT 'x', 'y', DATE '2025-11-01'"
    )
    for statement in (
        overwrite,
        f"WITH one AS (SELECT 1) {overwrite}",
        f"FROM range(1) {overwrite}",
        f"SELECT 1); {overwrite}; (SELECT 1",
        f"SHOW TABLES; {overwrite}",
        f"BEGIN {overwrite}; END",
        "EXECUTE IMMEDIATE 'DROP VIEW notes'",
        "DROP VIEW notes",
        "USE default",
    ):
        with pytest.raises(ParseException):
            reader.sql(statement)
    reader.sql(f"EXPLAIN {overwrite}").collect()

    for suffix in (" ;\n", " -- newest first"):
        ordered_df = reader.sql(
            f"-- all notes\nWITH own AS (TABLE notes) SELECT note FROM own ORDER BY run DESC{suffix}"
        )
        assert [row.note for row in ordered_df.collect()] == ["second", "first"]


def test_concurrent_queries_register_only_changed_table_exactly_once(
    reader, load_elsewhere, monkeypatch
):
    reader.sql("SELECT 1")
    load_elsewhere(NOTES, (day(1), "first"))
    original_declare = Database.declare
    declared_specs = []
    monkeypatch.setattr(
        Database,
        "declare",
        lambda self, table: (
            declared_specs.append(table.spec),
            original_declare(self, table),
        ),
    )
    with ThreadPoolExecutor(4) as pool:
        results = list(
            pool.map(lambda _: rows(reader.sql("SELECT note FROM notes")), range(4))
        )
    assert results == [[("first",)]] * 4 and declared_specs == [NOTES]
