"""Tests that SQL queries on registered tables return exactly their current rows."""

import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest
from citewell.plans.warehouse import WAREHOUSE_TABLES, register_warehouse_tables
from citewell.sources.catalog import Database, SchemaConflictError
from citewell.sources.tables import TableSpec, Warehouse
from citewell.sources.versions import VersionLog
from tests.builders import day, make_df
from tests.checks import assert_same_rows, inject_read_failure, rows, stopped_at

SCHEMA = "run date, name string, value bigint"
BY_RUN = TableSpec("by_run", SCHEMA, partition_by="run", bucket_by="name", buckets=2)
STORED_ROWS = [(day(1), "a", 1), (day(1), "b", 2), (day(2), "c", 3)]
NEW_ROWS = [(day(1), "a", 9)]


@pytest.fixture(autouse=True)
def names_are_given_back(warehouse):
    yield
    warehouse.detach()


@pytest.fixture
def by_run(spark, warehouse):
    table = warehouse.table(BY_RUN)
    table.append(make_df(spark, STORED_ROWS, SCHEMA))
    warehouse.attach()
    return table


def test_registered_tables_can_be_described_and_queried_before_first_load(
    spark, warehouse
):
    for _ in range(2):
        register_warehouse_tables(warehouse, "unloaded")
    assert {table.name for table in spark.catalog.listTables("unloaded")} == {
        spec.name for spec in WAREHOUSE_TABLES
    }
    assert rows(
        spark.sql("SELECT count(*), max(total) FROM unloaded.serving_main")
    ) == [(0, None)]
    columns = [
        row[:2] for row in spark.sql("DESCRIBE unloaded.selection_log").collect()
    ]
    assert columns == [
        ("selection_id", "bigint"),
        ("user_id", "string"),
        ("answer", "string"),
    ]


def test_sql_reflects_every_write_mode_across_sessions(spark, warehouse, by_run):
    other_session = spark.newSession()
    table = Warehouse(other_session, warehouse.folder.path).table(BY_RUN)
    batch_df = make_df(other_session, NEW_ROWS, SCHEMA)
    loads = [
        (lambda: table.append(batch_df), sorted(STORED_ROWS + NEW_ROWS)),
        (
            lambda: table.replace_keys(batch_df, batch_df.select("name"), [day(1)]),
            NEW_ROWS + STORED_ROWS[1:],
        ),
        (lambda: table.replace_partitions(batch_df), NEW_ROWS + STORED_ROWS[2:]),
        (lambda: table.clear([day(1)]), STORED_ROWS[2:]),
        (lambda: table.replace(batch_df), NEW_ROWS),
        (lambda: table.replace(batch_df.limit(0)), []),
    ]
    assert rows(spark.sql("SELECT * FROM by_run")) == STORED_ROWS
    for load, expected in loads:
        load()
        assert rows(spark.sql("SELECT * FROM by_run")) == expected
    assert spark.sql("SHOW PARTITIONS default_files.by_run").count() == 1


def test_sql_never_reads_partial_load(spark, warehouse, by_run):
    batch_df = make_df(spark, NEW_ROWS, SCHEMA)
    snapshot_df = spark.sql("SELECT * FROM by_run")
    with pytest.raises(Exception, match="made to fail"):
        by_run.replace(inject_read_failure(batch_df, "value"))
    with stopped_at(VersionLog, "publish"):
        by_run.replace(batch_df)
    with stopped_at(Database, "refresh"):
        by_run.replace(batch_df)
    assert rows(spark.table("by_run")) == STORED_ROWS

    by_run.append(batch_df.limit(0))
    assert rows(spark.table("by_run")) == NEW_ROWS and rows(snapshot_df) == STORED_ROWS


def test_filter_on_view_prunes_partitions(spark, by_run):
    for file in Path(by_run.folder.path).glob(f"*/run={day(1)}/*/*.parquet"):
        file.write_text("spoiled on purpose, so that reading it would fail")
    assert (
        rows(spark.sql(f"SELECT * FROM by_run WHERE run = '{day(2)}'"))
        == STORED_ROWS[2:]
    )


def test_sql_handles_special_characters_and_nulls_in_partition_values(spark, warehouse):
    labels = ["a:b", "a b", "50%", "x/y", "it's", "é${x}", None]
    table = warehouse.table(
        TableSpec("labelled", "label string, value int", partition_by="label")
    )
    warehouse.attach()
    for value in range(3):
        table.replace(
            make_df(spark, [(label, value) for label in labels], table.spec.schema)
        )
    assert_same_rows(rows(spark.table("labelled")), [(label, 2) for label in labels])


@pytest.mark.parametrize(
    "kinds", ["string, string, bigint", "date, int, bigint", "date, string, double"]
)
def test_append_rejects_mismatched_column_types(spark, by_run, kinds):
    schema = ", ".join(
        map(" ".join, zip(by_run.schema.names, kinds.split(", "), strict=True))
    )
    with pytest.raises(SchemaConflictError, match="is declared as"):
        by_run.append(make_df(spark, [(None, None, None)], schema))
    assert rows(spark.table("by_run")) == STORED_ROWS


def test_table_cannot_be_redeclared_with_conflicting_spec(warehouse, by_run):
    for overrides in (
        {"schema": "run date, name string, value string"},
        {"partition_by": "value"},
        {"buckets": 3},
    ):
        with pytest.raises(SchemaConflictError, match="is declared as"):
            warehouse.table(replace(BY_RUN, **overrides))
    assert (
        rows(warehouse.read(replace(BY_RUN, schema="run DATE,name STRING,value LONG")))
        == STORED_ROWS
    )


def test_attach_rejects_name_conflict_and_detach_keeps_files(
    spark, warehouse, by_run, tmp_path
):
    other_warehouse = Warehouse(spark, str(tmp_path / "other"))
    other_warehouse.table(BY_RUN)
    with pytest.raises(SchemaConflictError, match="already names"):
        other_warehouse.attach()
    other_warehouse.table(BY_RUN).append(make_df(spark, NEW_ROWS, SCHEMA))
    other_warehouse.detach()
    assert rows(spark.table("by_run")) == STORED_ROWS

    warehouse.detach()
    assert (
        not spark.catalog.tableExists("by_run") and rows(by_run.read()) == STORED_ROWS
    )
