"""Top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def _over_clause(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group in the given order, numbered from 1.

    Filtering directly on the row number lets Spark truncate every group to ``limit`` rows in each
    task before the shuffle, so even very large groups stay distributed across the cluster.
    """
    return df.selectExpr(
        "*", f"row_number() {_over_clause(keys, order_by)} AS {rank}"
    ).where(f"{rank} <= {limit}")


def top_n_with_ties(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, plus any rows tied with the last one."""
    ranked = df.selectExpr("*", f"rank() {_over_clause(keys, order_by)} AS _place")
    return ranked.where(f"_place <= {limit}").drop("_place")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group in the given order; see ``top_n_per_group``."""
    return top_n_per_group(df, keys, order_by, 1, rank="_place").drop("_place")
