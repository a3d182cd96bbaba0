"""Test helpers for collecting results, comparing rows and injecting failures."""

import math
from collections.abc import Iterable
from contextlib import contextmanager

import duckdb
import pytest
from pyspark.sql import DataFrame

from citewell.schemas import INPUT_SCHEMAS
from citewell.specs import read_spec_sql

# Maximum number of rows per Parquet page.
PAGE_ROWS = 20_000


def _sort_rows(unsorted_rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point error cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return exact_values, [
            value for value in row if isinstance(value, float) and not math.isnan(value)
        ]

    return sorted(unsorted_rows, key=sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def count_scanned_rows(df: DataFrame) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, nan_ok=True)
            if isinstance(value, float)
            else value
        )

    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or actual_row == tuple(
            map(approx_if_float, expected_row)
        )
    assert len(actual) == len(expected)


def run_sql(data_dir, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a statement in DuckDB against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        # Load tables rather than views: with views, DuckDB would rely on Parquet statistics, which exclude NaN.
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def run_spec_sql(data_dir, name: str) -> list[tuple]:
    return run_sql(data_dir, read_spec_sql(name))[1]


def inject_read_failure(
    batch_df: DataFrame, column: str, condition: str = "true"
) -> DataFrame:
    """Return the batch with `column` set to fail any task that reads it for a row matching `condition`."""
    failing_expr = f"if({condition}, raise_error('made to fail'), {column}) AS {column}"
    return batch_df.repartition(2).selectExpr(f"* EXCEPT ({column})", failing_expr)


class SimulatedKill(BaseException):
    """Simulates a killed job by bypassing `except Exception` handlers and their cleanup."""


@contextmanager
def stopped_at(
    owner: type,
    step: str,
    after: bool = False,
    error: type[BaseException] = SimulatedKill,
):
    """Patch method `step` to raise `error` just before or after it runs, and assert that the block raises it."""
    original = getattr(owner, step)

    def raise_error(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise error

    with pytest.MonkeyPatch.context() as patch, pytest.raises(error):
        patch.setattr(owner, step, raise_error)
        yield
