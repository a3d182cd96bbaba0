"""Tests for derived tables, which are defined by a SELECT statement and refreshed in full or by run date."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from citewell.plans.serving.derived import (
    RECOMMENDATION_REPEATS,
    Derivation,
    derive_tables,
)
from citewell.plans.serving.publish import CITED_LABEL, RECOMMENDATIONS
from citewell.sources.catalog import SchemaConflictError
from citewell.sources.tables import TableSpec
from citewell.sources.versions import VersionLog
from tests.builders import day, make_df
from tests.checks import rows, stopped_at

SIZES = TableSpec(
    "sizes", "execution_date date, works bigint", partition_by="execution_date"
)
DOUBLED_SQL = "SELECT execution_date, 2 * works AS works FROM sizes"


@pytest.fixture
def set_sizes(spark, warehouse):
    def overwrite_sizes(*sizes: tuple[int | None, int]) -> None:
        warehouse.table(SIZES).replace(
            make_df(
                spark,
                [(run_day and day(run_day), count) for run_day, count in sizes],
                SIZES.schema,
            )
        )

    overwrite_sizes()
    return overwrite_sizes


@pytest.fixture
def derive(spark, warehouse, set_sizes):
    """Yield a function that builds a derived table and reads its rows by table name from a new session."""

    def derive_and_read(
        statement: str, run_days: list[int] | None = None, name: str = "result"
    ) -> list[tuple]:
        derive_tables(
            warehouse,
            [Derivation(name, statement)],
            run_days and list(map(day, run_days)),
            "deriving",
        )
        return rows(spark.newSession().table(f"deriving.{name}"))

    yield derive_and_read
    warehouse.detach()


def test_empty_result_creates_table_and_schema_changes_are_rejected(spark, derive):
    assert (
        derive("SELECT array(works) AS counts, execution_date, 'x' AS note FROM sizes")
        == []
    )
    with pytest.raises(SchemaConflictError):
        derive(DOUBLED_SQL)
    expected_dtypes = [
        ("counts", "array<bigint>"),
        ("execution_date", "date"),
        ("note", "string"),
    ]
    assert spark.table("deriving.result").dtypes == expected_dtypes


def test_only_requested_partitions_are_overwritten_or_cleared(derive, set_sizes):
    set_sizes((1, 1), (2, 2), (3, 3), (None, 4))
    assert derive(DOUBLED_SQL) == [(day(1), 2), (day(2), 4), (day(3), 6), (None, 8)]
    set_sizes((1, 10), (2, 20), (2, 20))
    assert derive(DOUBLED_SQL, [2, 3]) == [
        (day(1), 2),
        (day(2), 40),
        (day(2), 40),
        (None, 8),
    ]
    assert derive(DOUBLED_SQL) == [(day(1), 20), (day(2), 40), (day(2), 40)]


def test_other_partitions_are_pruned_unless_query_needs_them(
    derive, set_sizes, tmp_path
):
    set_sizes((1, 5), (2, 8))
    growth_sql = "SELECT execution_date, works - lag(works) OVER (ORDER BY execution_date) AS growth FROM sizes"
    assert derive(growth_sql, [2], "growth") == [(day(2), 3)]

    # Deliberately corrupt the file so that any load that opens it fails.
    (parquet_file,) = tmp_path.glob(
        f"warehouse/sizes/*/execution_date={day(1)}/*.parquet"
    )
    parquet_file.write_text("not Parquet")
    assert derive(DOUBLED_SQL, [2]) == [(day(2), 16)]


@pytest.mark.parametrize(
    ("selected", "expected"), [("sum(works) AS works", 7), ("execution_date", day(2))]
)
def test_unpartitioned_table_is_fully_refreshed_regardless_of_dates(
    derive, set_sizes, selected, expected
):
    set_sizes((1, 5))
    derive(f"SELECT {selected} FROM sizes")
    set_sizes((2, 7))
    assert derive(f"SELECT {selected} FROM sizes", [9]) == [(expected,)]


def test_failed_or_interrupted_load_preserves_existing_rows(spark, derive, set_sizes):
    set_sizes((1, 1), (2, 2))
    rows_before = derive(DOUBLED_SQL)
    set_sizes((1, 3), (2, 0))
    with pytest.raises((PySparkException, Py4JJavaError), match="DIVIDE_BY_ZERO"):
        derive("SELECT execution_date, 6 DIV works AS works FROM sizes", [1, 2])
    with stopped_at(VersionLog, "publish"):
        derive(DOUBLED_SQL, [1, 2])
    assert rows(spark.table("deriving.result")) == rows_before
    assert derive(DOUBLED_SQL, [1, 2]) == [(day(1), 6), (day(2), 0)]


def test_name_conflicts_and_invalid_columns_do_not_create_tables(
    derive, set_sizes, warehouse
):
    set_sizes((1, 1))
    for name in ("sizes", "highlight", "report_main"):
        with pytest.raises(SchemaConflictError, match="other than a derived table"):
            derive(DOUBLED_SQL, name=name)
    with pytest.raises(ValueError, match="no table name"):
        derive(DOUBLED_SQL, name="../outside")
    for select_list in ("count(*)", "works AS load"):
        with pytest.raises(ValueError, match="need other names"):
            derive(f"SELECT {select_list} FROM sizes")
    for select_list in ("works, works", "make_interval(1, 0, 0, 1) AS span"):
        with pytest.raises(AnalysisException):
            derive(f"SELECT {select_list} FROM sizes")

    assert warehouse.folder.names().isdisjoint({"result", "highlight", "report_main"})
    assert derive(DOUBLED_SQL) == [(day(1), 2)]


def test_recommendation_streak_counts_consecutive_runs_not_calendar_days(
    spark, derive, warehouse
):
    records = [
        (day(run_day), title, None, CITED_LABEL, None)
        for run_day, title in ((1, "a"), (3, "a"), (4, None), (5, "a"))
    ]
    warehouse.table(RECOMMENDATIONS).replace(
        make_df(spark, records, RECOMMENDATIONS.schema)
    )
    assert [(row[0], *row[4:]) for row in derive(RECOMMENDATION_REPEATS.statement)] == [
        (day(1), 1, day(1), None, 1),
        (day(3), 2, day(1), day(1), 2),
        (day(4), 1, day(4), None, 1),
        (day(5), 3, day(1), day(3), 1),
    ]
