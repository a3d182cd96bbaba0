"""Distributed processing helpers shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citewell.functions.sql import named_aggregates
from citewell.operators.graph.components import connected_components
from citewell.operators.joins import join_per_key
from citewell.session import overridden
from citewell.sources.control import collect_small, create_literal_df
from citewell.sources.scratch import materialize

_CHECKPOINT_CONF = {
    # Shuffle files are not needed once the result is materialized, and would accumulate across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Number of low bits that ``monotonically_increasing_id`` uses for the row number within a partition.
_ROW_BITS = 33


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared checkpoint directory so that it survives executor loss."""
    with overridden(df.sparkSession, _CHECKPOINT_CONF):
        return materialize(df)


def mark_nondeterministic(udf: Callable[..., Column]) -> Callable[..., Column]:
    """Mark an expensive UDF as nondeterministic so that Spark does not re-evaluate it for a filter on its result."""
    return udf.asNondeterministic()


def with_positions(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add each row's zero-based ``position`` in the given order, avoiding a single-partition sort."""
    numbered = checkpoint_frame(
        df.orderBy(*order).withColumn("position", F.monotonically_increasing_id())
    )
    numbered = numbered.withColumn("part", F.shiftright("position", _ROW_BITS))
    offsets, cumulative_rows = [], 0
    for partition_id, row_count in sorted(
        collect_small(numbered.groupBy("part").count())
    ):
        offsets.append((partition_id, cumulative_rows - (partition_id << _ROW_BITS)))
        cumulative_rows += row_count
    return (
        numbered.join(
            F.broadcast(
                create_literal_df(df.sparkSession, offsets, "part long, shift long")
            ),
            "part",
        )
        .withColumn("position", F.expr("position + shift"))
        .drop("part", "shift")
    )


def with_component_minimum(nodes: DataFrame, links: DataFrame, value: str) -> DataFrame:
    """Add ``smallest``: the minimum ``value`` in the connected component of each ``node``."""
    members = checkpoint_frame(connected_components(nodes, links))
    component_minimums = members.groupBy("component").agg(
        *named_aggregates(smallest=f"min({value})")
    )
    return join_per_key(members, component_minimums, ["component"]).drop("component")
