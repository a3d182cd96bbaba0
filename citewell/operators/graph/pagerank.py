"""PageRank with a guaranteed per-node error bound.

Nodes are hash-partitioned into blocks of bounded size. Each row packs a block's edges, or the contributions to its
nodes, into arrays. Each step therefore joins and shuffles a few rows per block instead of one per edge.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from citewell.functions.sql import named_aggregates
from citewell.session import overridden
from citewell.sources.scratch import discard, materialize, materialize_bucketed

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# All steps in a pass run as a single query.
_STEPS_PER_PASS = 8
_EDGES_WORTH_A_BUCKET = 250_000
_EDGES_PER_TASK = 2_000_000
_ENTRIES_PER_BLOCK = 50_000
# Taking node IDs modulo a large prime avoids skew when the IDs are regularly spaced.
_HASH_PRIME = 1_000_003
_NODE_STATE_DTYPE = np.dtype([("node", "<i8"), ("score", "<f8"), ("residual", "<f8")])
# Every node also gets a placeholder link, so it appears in its block even without outgoing edges.
_LINK_DTYPE = np.dtype([("node", "<i8"), ("target", "<i8"), ("is_edge", "?")])
_LINK_BATCHES_PER_CHUNK = 100
# ``peak`` is the maximum residual among the node states packed in ``cells``.
_STATE_SCHEMA = "block bigint, cells binary, peak double"
# Without this, Spark re-sorts the bucketed adjacency lists at every step.
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


def _get_bucket_count(spark: SparkSession, edges: int) -> int:
    """Return a multiple of the core count, or fewer buckets for small graphs, capped at the shuffle partition count."""
    cores = spark.sparkContext.defaultParallelism
    target_buckets = min(
        edges // _EDGES_WORTH_A_BUCKET,
        cores * math.ceil(edges / _EDGES_PER_TASK / cores),
    )
    return min(
        max(target_buckets, 1), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def _unpack_binary_column(
    column: pa.Array, dtype: np.dtype | str = "<i8"
) -> np.ndarray:
    return np.frombuffer(b"".join(value.as_buffer() for value in column), dtype)


def _sum_by_node(
    node: np.ndarray, score: np.ndarray, residual: np.ndarray
) -> np.ndarray:
    """Sum scores and residuals per node. If ``score`` is shorter than ``node``, it is treated as zero-padded."""
    nodes, inverse = np.unique(node, return_inverse=True)
    sums = (
        np.bincount(inverse[: len(values)], values, len(nodes))
        for values in (score, residual)
    )
    return np.rec.fromarrays([nodes, *sums], dtype=_NODE_STATE_DTYPE).view(np.ndarray)


def _split_by_block(
    entries: np.ndarray, blocks: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Partition entries by node and return the block IDs and each block's entries."""
    block_ids = entries["node"] % _HASH_PRIME % blocks
    order = np.argsort(block_ids)
    offsets = np.flatnonzero(np.diff(block_ids[order], prepend=-1))
    return block_ids[order[offsets]], np.split(entries.take(order), offsets[1:])


def _pack_state_blocks(cells: np.ndarray, blocks: int) -> Iterator[pa.RecordBatch]:
    if cells.size:
        block_ids, parts = _split_by_block(cells, blocks)
        max_residuals = [part["residual"].max() for part in parts]
        yield pa.record_batch(
            {
                "block": block_ids,
                "cells": [part.tobytes() for part in parts],
                "peak": max_residuals,
            }
        )


def _partition_links(
    batches: Iterable[pa.RecordBatch], blocks: int
) -> Iterator[pa.RecordBatch]:
    for links in map(
        pa.Table.from_batches, batched(filter(len, batches), _LINK_BATCHES_PER_CHUNK)
    ):
        entries = np.rec.fromarrays(
            [links[name].to_numpy() for name in _LINK_DTYPE.names], dtype=_LINK_DTYPE
        ).view(np.ndarray)
        block_ids, parts = _split_by_block(entries, blocks)
        yield pa.record_batch(
            {"block": block_ids, "cells": [part.tobytes() for part in parts]}
        )


def _build_adjacency_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's packed adjacency lists: ``nodes``, ``degrees`` and ``targets`` concatenated in node order."""
    for batch in batches:
        for block_id, parts in zip(
            batch["block"].to_pylist(), batch["cells"], strict=True
        ):
            links = _unpack_binary_column(parts.values, _LINK_DTYPE)
            links = links.take(np.argsort(links["node"]))
            nodes, offsets = np.unique(links["node"], return_index=True)
            degrees = np.add.reduceat(links["is_edge"].astype("<i8"), offsets)
            arrays = {
                "nodes": nodes,
                "degrees": degrees,
                "targets": links["target"][links["is_edge"]],
            }
            yield pa.record_batch(
                {"block": [block_id]}
                | {name: [array.tobytes()] for name, array in arrays.items()}
            )


def _init_state(
    batches: Iterable[pa.RecordBatch], blocks: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = _unpack_binary_column(batch["nodes"])
        yield from _pack_state_blocks(
            _sum_by_node(nodes, np.zeros(0), np.ones(len(nodes))), blocks
        )


def _push_residuals(
    batches: Iterable[pa.RecordBatch], blocks: int, damping: float, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Add each residual above the threshold to its node's score and propagate it along outgoing edges."""
    for batch in batches:
        incoming = _unpack_binary_column(batch["cells"].flatten(), _NODE_STATE_DTYPE)
        states = _sum_by_node(*(incoming[name] for name in _NODE_STATE_DTYPE.names))
        pushed = np.where(states["residual"] > threshold, states["residual"], 0)
        nodes, degrees, targets = (
            _unpack_binary_column(batch[name])
            for name in ("nodes", "degrees", "targets")
        )
        senders = np.flatnonzero(
            np.isin(nodes, states["node"][pushed > 0], assume_unique=True)
            & (degrees > 0)
        )
        fan_out = degrees[senders]
        edge_indices = np.repeat(
            np.cumsum(degrees)[senders] - np.cumsum(fan_out), fan_out
        ) + np.arange(fan_out.sum())
        contributions = (
            damping * pushed[np.searchsorted(states["node"], nodes[senders])] / fan_out
        )
        receivers = np.concatenate([states["node"], targets[edge_indices]])
        residuals = np.concatenate(
            [states["residual"] - pushed, np.repeat(contributions, fan_out)]
        )
        yield from _pack_state_blocks(
            _sum_by_node(receivers, states["score"] + pushed, residuals), blocks
        )


def _merge_node_states(
    batches: Iterable[pa.RecordBatch], blocks: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Sum each node's partial states and pack active nodes (residual above the threshold) into separate rows."""
    for batch in batches:
        incoming = _unpack_binary_column(batch["cells"].flatten(), _NODE_STATE_DTYPE)
        states = _sum_by_node(*(incoming[name] for name in _NODE_STATE_DTYPE.names))
        for is_active in (True, False):
            yield from _pack_state_blocks(
                states[(states["residual"] > threshold) == is_active], blocks
            )


def _extract_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        states = _unpack_binary_column(batch["cells"], _NODE_STATE_DTYPE)
        yield pa.record_batch(
            {
                "node": states["node"].copy(),
                "score": states["score"] + states["residual"],
            }
        )


def _group_by_block(rows: DataFrame, buckets: int) -> DataFrame:
    """Aggregate to one row per block, co-partitioned with the adjacency lists."""
    return (
        rows.repartition(buckets, "block")
        .groupBy("block")
        .agg(*named_aggregates(cells="collect_list(cells)"))
    )


def _run_pass(
    state: DataFrame,
    adjacency: DataFrame,
    buckets: int,
    blocks: int,
    damping: float,
    threshold: float,
) -> DataFrame:
    """Run several push steps, processing only the nodes that send or receive residuals."""
    push = partial(_push_residuals, blocks=blocks, damping=damping, threshold=threshold)
    active = state.where(f"peak > {threshold}D")
    for _ in range(_STEPS_PER_PASS):
        active = (
            _group_by_block(active, buckets)
            .join(adjacency.hint("merge"), "block")
            .mapInArrow(push, _STATE_SCHEMA)
        )
    combined = state.where(f"peak <= {threshold}D").union(active)
    return _group_by_block(combined, buckets).mapInArrow(
        partial(_merge_node_states, blocks=blocks, threshold=threshold), _STATE_SCHEMA
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.0008
) -> DataFrame:
    """Return each ``node``'s PageRank ``score``, normalized to a mean of 1, with relative error within ``tolerance``.

    Dangling nodes distribute their rank uniformly. This only rescales the solution of x = 1 + d A x, so
    that system is solved and then normalized. The solver pushes residuals (Andersen, Chung and Lang,
    2006): once no residual exceeds t, each score is underestimated by at most a fraction t.
    Converged nodes push nothing, so steps get progressively cheaper. A large graph's edges are shuffled only once.
    """
    threshold = tolerance / (1 + tolerance)
    edge_count = edges.count()
    buckets = _get_bucket_count(edges.sparkSession, edge_count)
    blocks = max((nodes.count() + edge_count) // _ENTRIES_PER_BLOCK, 16 * buckets)
    links = (
        nodes.selectExpr("node", "node AS target", "false AS is_edge")
        .union(edges.where("target IS NOT NULL").selectExpr("source", "target", "true"))
        .mapInArrow(
            partial(_partition_links, blocks=blocks), "block bigint, cells binary"
        )
    )
    adjacency_lists = _group_by_block(links, buckets).mapInArrow(
        _build_adjacency_blocks,
        "block bigint, nodes binary, degrees binary, targets binary",
    )
    adjacency = materialize_bucketed(adjacency_lists, "block", buckets)
    state = adjacency.select("nodes").mapInArrow(
        partial(_init_state, blocks=blocks), _STATE_SCHEMA
    )
    unconverged = True
    while unconverged:
        with overridden(nodes.sparkSession, _SORTED_BUCKET_SCAN_CONF):
            previous, state = state, materialize(
                _run_pass(state, adjacency, buckets, blocks, damping, threshold / 2)
            )
        unconverged = not state.where(f"peak > {threshold}D").isEmpty()
        discard(previous)
    discard(adjacency)
    scores = state.mapInArrow(_extract_scores, "node bigint, score double")
    mean = scores.selectExpr("coalesce(avg(score), 1)").first()[0]
    return scores.selectExpr("node", f"score / {mean}D AS score")
