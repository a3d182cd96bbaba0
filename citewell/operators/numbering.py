"""Numeric surrogate keys, generated without a single-partition window."""

from pyspark.sql import DataFrame

from citewell.sources.scratch import materialize


def add_row_ids(df: DataFrame, id_column: str, order: str | None = None) -> DataFrame:
    """Add a unique, non-consecutive bigint ID. The result is materialized so IDs are stable across task retries.

    If a unique ``order`` column is given, the IDs increase with it and preserve its sort order.
    """
    ordered = df.orderBy(order) if order else df
    return materialize(
        ordered.selectExpr("*", f"monotonically_increasing_id() AS {id_column}")
    )
