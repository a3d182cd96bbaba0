"""Handle skew by splitting large groups into tiles that fit in one row or task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from citewell.functions.sql import named_aggregates
from citewell.sources.scratch import materialize

TILE_SIZE = 256
JOIN_TILE_SIZE = 2048


def tiles(df: DataFrame, key: str, member_col: str, size: int = TILE_SIZE) -> DataFrame:
    """Collect each key's members into arrays (``tile``) of at most ``size`` elements.

    Pairwise comparisons between two groups can then be distributed as pairs of tiles.
    """
    with_tile_ids = (
        df.select(key, member_col)
        .sortWithinPartitions(key, member_col)
        .selectExpr("*", f"monotonically_increasing_id() DIV {size} AS piece")
    )
    return (
        with_tile_ids.groupBy(key, "piece")
        .agg(*named_aggregates(tile=f"collect_list({member_col})"))
        .drop("piece")
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    member_col: str,
    size: int = JOIN_TILE_SIZE,
) -> DataFrame:
    """Perform a salted inner join for keys that may be skewed on both sides. ``left`` is read twice.

    Such keys have small input but quadratic output, which adaptive query execution cannot detect. Their left
    rows are hashed on ``member_col`` into tiles of about ``size`` rows, and their right rows are replicated to
    every tile. This keeps each task's output proportional to its input. Neither side is ever broadcast.
    """
    skewed_keys = (
        left.groupBy(*keys)
        .agg(*named_aggregates(_tiles=f"ceil(count(*) / {size})"))
        .where("_tiles > 1")
    )
    skewed_keys = materialize(skewed_keys)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(skewed_keys, keys, "left").selectExpr(
            "* EXCEPT (_tiles)", f"{salt_expr} AS _tile"
        )

    salted_left = add_salt(left, f"pmod(xxhash64({member_col}), coalesce(_tiles, 1))")
    replicated_right = add_salt(right, "explode(sequence(0L, coalesce(_tiles, 1) - 1))")
    return salted_left.join(replicated_right.hint("merge"), [*keys, "_tile"]).drop(
        "_tile"
    )
