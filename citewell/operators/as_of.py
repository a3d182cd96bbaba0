"""Compute as-of counts for multiple cutoffs in a single pass over the rows.

Joining every row to every later cutoff would fan out a large table. Instead, each row is tagged with
the first cutoff that includes it and counted once; only the counts are carried forward to later cutoffs.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from citewell.functions.sql import array_of, literal, named_aggregates


def tag_first_cutoff(
    df: DataFrame, timestamp_col: str, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Add ``moment``, the index of the first cutoff at or after the row's timestamp.

    ``cutoffs`` must be in ascending order. Rows after the last cutoff are dropped.
    """
    num_earlier_cutoffs = (
        f"array_size(filter({array_of(cutoffs)}, moment -> moment < {timestamp_col}))"
    )
    return df.where(f"{timestamp_col} <= {literal(cutoffs[-1])}").selectExpr(
        "*",
        f"if({timestamp_col} <= {literal(cutoffs[0])}, 0, {num_earlier_cutoffs}) AS moment",
    )


def carry_forward(
    tagged_df: DataFrame, keys: Sequence[str], count_col: str, num_cutoffs: int
) -> DataFrame:
    """Return partial sums of ``count_col`` that add up to cumulative totals when grouped by ``moment`` and keys."""
    increments = tagged_df.groupBy("moment", *keys).agg(
        *named_aggregates(**{count_col: f"sum({count_col})"})
    )
    return increments.selectExpr(
        f"explode(sequence(moment, {num_cutoffs - 1})) AS moment", *keys, count_col
    )
