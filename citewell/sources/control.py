"""Helpers for small control tables: run dates, job start times and word lists.

These tables grow with the number of dates or are maintained manually, independent of the works catalog.
Their size is checked when they are collected to the driver, so DataFrames built from them are safe to broadcast.
"""

import json
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import ArrayType, StructType

from citewell.functions.sql import is_in

MAX_CONTROL_ROWS = 100_000


def collect_small(df: DataFrame) -> list[Row]:
    """Collect a control table, raising instead of truncating if it exceeds ``MAX_CONTROL_ROWS``."""
    rows = df.take(MAX_CONTROL_ROWS + 1)
    if len(rows) > MAX_CONTROL_ROWS:
        raise ValueError(f"expected at most {MAX_CONTROL_ROWS} rows of {df.columns}")
    return rows


def collect_distinct_values(df: DataFrame, expression: str) -> list:
    """Return the sorted, distinct, non-null values of a low-cardinality expression such as a date."""
    rows = collect_small(df.selectExpr(expression).distinct())
    return sorted(value for (value,) in rows if value is not None)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a literal in the query plan, so scanning it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        default=lambda value: value.isoformat(),
    )
    return spark.sql(
        "SELECT inline(from_json(:rows, :kind))",
        args={"rows": rows_json, "kind": ArrayType(struct_type).simpleString()},
    )


def filter_by_run_dates(
    df: DataFrame, run_dates: Sequence[date] | None
) -> tuple[DataFrame, list[date]]:
    """Return the rows for the given run dates, along with the sorted dates. None selects every date in ``df``."""
    if run_dates is None:
        return df, collect_distinct_values(df, "execution_date")
    return df.where(is_in("execution_date", run_dates)), sorted(set(run_dates))


def newest(df: DataFrame) -> DataFrame:
    """Return the rows for the latest run date, filtering on a literal to enable partition pruning."""
    return df.where(
        is_in("execution_date", collect_distinct_values(df, "max(execution_date)"))
    )
