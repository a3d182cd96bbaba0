"""Joins for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_per_key(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``rows`` to a DataFrame with one row per key, such as group totals.

    Adaptive query execution splits a hot key across tasks, but only if both sides are shuffled for
    the join itself. An aggregate is already partitioned by the join keys and would skip that shuffle,
    leaving the hot key in one task. Adding the key hash as a join key forces the shuffle, and the hash
    sorts faster than long strings. Spark still broadcasts ``per_key`` if it turns out to be small.

    Use a left join for exploded rows: the planner underestimates their size and might broadcast them.
    """
    key_hash_expr = f"hash({', '.join(keys)}) AS _key_hash"
    joined = rows.selectExpr("*", key_hash_expr).join(
        per_key.selectExpr("*", key_hash_expr), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")
