"""Distributed traversal of a long chain of forward pointers, without processing it all in one task."""

import pyarrow as pa
from pyspark.sql import DataFrame

from citewell.llm.steps import checkpoint_frame
from citewell.operators.parallelism import spread


def _build_next_map(block: pa.Table) -> dict[int, int]:
    return dict(
        zip(block["position"].to_pylist(), block["next"].to_pylist(), strict=True)
    )


def _find_block_exits(block: pa.Table) -> pa.Table:
    """Map each position in a block to the first position its chain reaches outside the block."""
    exits = {}
    for position, target in sorted(_build_next_map(block).items(), reverse=True):
        exits[position] = exits.get(target, target)
    return pa.table({"position": list(exits), "next": list(exits.values())})


def _traverse_block(block: pa.Table) -> pa.Table:
    next_map = _build_next_map(block)
    visited = block["entry"].drop_null().to_pylist()
    while visited and next_map[visited[-1]] in next_map:
        visited.append(next_map[visited[-1]])
    return pa.table({"position": pa.array(visited, pa.int64())})


def traverse_chain(
    edges_df: DataFrame, block_size: int, fan_out: int = 256
) -> DataFrame:
    """Return every ``position`` reachable from 0, where each row points to a larger position ``next``.

    Each block of positions is contracted to its exit pointers. The function then recurses on the few positions where a
    chain enters a block, using blocks ``fan_out`` times as large, to find the entry point for each block's local
    traversal. In recursive calls, no block holds more rows than ``fan_out`` times the longest pointer distance.
    """

    def group_by_block(df: DataFrame):
        return spread(
            df.selectExpr("*", f"position DIV {block_size} AS block"), "block"
        ).groupBy("block")

    edges_df = edges_df.select("position", "next")
    entries_df = edges_df.sparkSession.range(1).toDF("position")
    if not edges_df.where(f"position >= {block_size}").isEmpty():
        exits_df = checkpoint_frame(
            group_by_block(edges_df).applyInArrow(
                _find_block_exits, "position long, next long"
            )
        )
        contracted_df = checkpoint_frame(
            exits_df.join(
                entries_df.union(exits_df.select("next")).distinct(),
                "position",
                "left_semi",
            )
        )
        entries_df = traverse_chain(contracted_df, block_size * fan_out, fan_out)
    edges_with_entry_df = edges_df.join(
        entries_df.selectExpr("position", "position AS entry"), "position", "left"
    )
    return group_by_block(edges_with_entry_df).applyInArrow(
        _traverse_block, "position long"
    )
