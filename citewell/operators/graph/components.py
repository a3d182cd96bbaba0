"""Connected components by iterative graph contraction.

Each task finds the components of its local edges and labels each with a random member, its root. A node
assigned different roots in different tasks links those roots, and these links become the edges of the
next level. A star contracts fully in two levels, and a chain shrinks by a constant factor per level,
so the number of levels is at most logarithmic in the graph size.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from citewell.functions.sql import named_aggregates
from citewell.operators.joins import join_per_key
from citewell.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow edge batches merged at a time, which bounds task memory.
_BATCHES_PER_MERGE = 50


def compute_component_labels(node_count: int, endpoints: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its component. Each column of ``endpoints`` is an edge."""
    roots = np.arange(node_count)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots


def _merge(batches: Iterable[pa.RecordBatch], level: int) -> Iterator[pa.RecordBatch]:
    # Multiplying by an odd number is a bijection modulo 2**64, so all tasks order nodes identically, with no ties.
    multiplier_a, multiplier_b = (
        np.random.default_rng(level).integers(2**63, size=2) | 1
    )
    for chunk in batched(batches, _BATCHES_PER_MERGE):
        edges = pa.concat_batches(chunk)
        nodes, endpoints = np.unique(
            [edges["source"].to_numpy(), edges["target"].to_numpy()],
            return_inverse=True,
        )
        order = np.argsort((nodes * multiplier_a).byteswap() * multiplier_b)
        nodes = nodes[order]
        endpoints = np.argsort(order)[endpoints.reshape(2, -1)]
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[compute_component_labels(len(nodes), endpoints)],
            }
        )


def _contract_edges(node_roots: DataFrame) -> DataFrame:
    """Return edges linking the roots assigned to each node. A node has at most one root per merge."""
    roots = node_roots.groupBy("node").agg(*named_aggregates(roots="collect_set(root)"))
    return roots.selectExpr(
        "roots[0] AS source", "explode(slice(roots, 2, size(roots))) AS target"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying each node's weakly connected component by one of its members."""
    levels = []
    while not levels or not levels[-1].isEmpty():
        merge = partial(_merge, level=len(levels))
        levels.append(
            materialize(
                edges.select("source", "target").mapInArrow(
                    merge, "node long, root long"
                )
            )
        )
        edges = _contract_edges(levels[-1])

    # A root absent from the next level is a final label. Propagating labels top-down keeps the joins small.
    components = levels.pop().toDF("root", "component").limit(0)
    for node_roots in reversed(levels):
        components = (
            join_per_key(node_roots, components, ["root"], "left")
            .groupBy("node")
            .agg(*named_aggregates(component="min(coalesce(component, root))"))
            .toDF("root", "component")
        )
    return nodes.join(components.toDF("node", "component"), "node", "left").selectExpr(
        *nodes.columns, "coalesce(component, node) AS component"
    )
