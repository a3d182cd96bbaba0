"""Shortest distances to a few origins, using breadth-first search with shortcut edges for long chains."""

from functools import reduce

from pyspark.sql import DataFrame

from citewell.functions.sql import named_aggregates
from citewell.sources.scratch import discard, materialize

# Most searches finish within this many steps. Those that do not are traversing long, sparse chains.
_STEPS_BEFORE_SHORTCUTS = 10
# The number of shortcuts is capped at this value or the edge count, whichever is larger.
_MAX_SHORTCUT_EDGES = 2_000_000


def _expand_frontier(
    frontier: DataFrame, hops: DataFrame, visited: DataFrame
) -> DataFrame:
    """Materialize and return the unvisited nodes one hop from the frontier."""
    candidates = materialize(
        hops.join(frontier.withColumnRenamed("node", "target"), "target")
        .groupBy("origin", "source")
        .agg(*named_aggregates(distance="min(distance + length)"))
        .withColumnRenamed("source", "node")
    )
    # Spark now knows the size of ``candidates``. While it is small, ``visited`` is scanned without a shuffle.
    already_visited = visited.join(candidates, ["origin", "node"], "left_semi")
    layer = materialize(
        candidates.join(already_visited, ["origin", "node"], "left_anti")
    )
    discard(candidates)
    return layer


def _prune_hops(hops: DataFrame, frontier: DataFrame, visited: DataFrame) -> DataFrame:
    """Drop hops whose source has already been visited by every active search."""
    active_origins = frontier.select("origin").distinct()
    fully_visited = (
        visited.join(active_origins, "origin", "left_semi")
        .groupBy("node")
        .agg(*named_aggregates(origins="count(*)"))
        .where(f"origins = {active_origins.count()}")
    )
    return hops.join(
        fully_visited.selectExpr("node AS source"), "source", "left_anti"
    ).select(*hops.columns)


def _double_hops(hops: DataFrame, stride: int, budget: int) -> DataFrame | None:
    """Extend all shortest paths of up to ``stride`` edges to those of up to ``2 * stride`` edges.

    The path count is first computed from node degrees. Returns None if it exceeds ``budget``.
    """
    first_hops = hops.where(f"length = {stride}").selectExpr("source", "target AS via")
    second_hops = hops.withColumnRenamed("source", "via")
    path_counts = (
        first_hops.selectExpr("via", "true AS enters")
        .union(second_hops.selectExpr("via", "false"))
        .groupBy("via")
        .agg(*named_aggregates(paths="(count_if(enters) + 1D) * count_if(NOT enters)"))
    )
    if path_counts.selectExpr("coalesce(sum(paths), 0)").first()[0] > budget:
        return None
    shortcuts = first_hops.join(second_hops, "via").selectExpr(
        "source", "target", f"length + {stride}"
    )
    return materialize(
        hops.union(shortcuts)
        .groupBy("source", "target")
        .agg(*named_aggregates(length="min(length)"))
    )


def compute_shortest_distances(
    origins: DataFrame, edges: DataFrame, plain_steps: int = _STEPS_BEFORE_SHORTCUTS
) -> DataFrame:
    """Return the ``distance`` to each ``origin`` from every ``node`` that can reach it (0 for the origin itself).

    After ``plain_steps`` steps, shortcut edges are added to the remaining graph, doubling the stride at each
    step while they fit the budget. A chain of n nodes then takes far fewer than n steps.
    """
    frontier = materialize(
        origins.selectExpr("origin", "origin AS node", "0 AS distance")
    )
    layers = [frontier]
    hops = edges.selectExpr("source", "target", "1 AS length")
    depth = 0
    stride = 1
    next_doubling_depth = plain_steps
    while not frontier.isEmpty():
        if len(layers) > _STEPS_BEFORE_SHORTCUTS:
            merged = materialize(reduce(DataFrame.union, layers[:-1]))
            discard(*layers[:-1])
            layers = [merged, layers[-1]]
        visited = reduce(DataFrame.union, layers)
        if depth >= next_doubling_depth:
            unpruned_hops = hops
            hops = materialize(_prune_hops(hops, frontier, visited))
            doubled_hops = _double_hops(
                hops, stride, max(edges.count(), _MAX_SHORTCUT_EDGES)
            )
            discard(unpruned_hops)
            if doubled_hops is None:
                next_doubling_depth = 2 * depth
            else:
                discard(hops)
                hops, stride = doubled_hops, 2 * stride
        depth += stride
        layer = _expand_frontier(frontier, hops, visited)
        layers.append(layer)
        frontier = layer.where(f"distance = {depth}")
    return reduce(DataFrame.union, layers)
