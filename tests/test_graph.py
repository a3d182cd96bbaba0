"""Compare the graph jobs with reference implementations on a graph covering edge-case topologies."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from citewell.operators.graph import pagerank
from citewell.operators.graph.components import connected_components
from citewell.operators.graph.distances import compute_shortest_distances
from citewell.plans.citations.graph import (
    build_citation_graph,
    find_citation_components,
    compute_citation_reach,
    standing,
)
from citewell.session import overridden
from citewell.sources.scratch import materialize
from tests.builders import make_df, url, work
from tests.checks import assert_same_rows, rows
from tests.shuffles import measure_largest_shuffle

NUM_WORKS = 400


def citations() -> set[tuple[int, int]]:
    rng = random.Random(5)
    random_edges = {(rng.randrange(150), rng.randrange(150)) for _ in range(220)}
    hub_with_cycle = {(citing, 150) for citing in range(0, 150, 2)} | {
        (150, 151),
        (151, 150),
    }
    chain = {(citing, citing - 1) for citing in range(152, 330)}
    ring = {(330 + offset, 330 + (offset + 1) % 40) for offset in range(40)}
    return {
        edge
        for edge in random_edges | hub_with_cycle | chain | ring
        if edge[0] != edge[1]
    }


def bfs_distances(origin: int, edges: set[tuple[int, int]]) -> dict[int, int]:
    distances, frontier = {}, {origin}
    while frontier:
        distances |= dict.fromkeys(frontier, max(distances.values(), default=-1) + 1)
        frontier = {
            source for source, target in edges if target in frontier
        } - distances.keys()
    return distances


def groups(edges: set[tuple[int, int]]) -> list[set[int]]:
    undirected_edges = edges | {(b, a) for a, b in edges}
    components = []
    for node in range(NUM_WORKS):
        if not any(node in component for component in components):
            components.append(set(bfs_distances(node, undirected_edges)))
    return components


@pytest.fixture(scope="module")
def graph(inputs_of):
    edges = citations()

    def build_references(node: int) -> list | None:
        cited = [url(target) for source, target in edges if source == node]
        return (
            [*cited, *cited[:1], None, url(node), url(9999)]
            if cited or node % 2
            else None
        )

    works = [work(n, referenced_works=build_references(n)) for n in range(NUM_WORKS)]
    return build_citation_graph(inputs_of(works=works).works)


@pytest.fixture(scope="module")
def edges(spark):
    return make_df(spark, citations(), "source bigint, target bigint")


def test_pagerank_matches_exact_solution_within_tolerance(graph):
    adjacency = np.zeros((NUM_WORKS, NUM_WORKS))
    for citing, cited in citations():
        adjacency[cited, citing] = 1
    out_degree = adjacency.sum(axis=0)
    transition_matrix = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / NUM_WORKS
    )
    solution = np.linalg.solve(
        np.eye(NUM_WORKS) - 0.85 * transition_matrix, np.full(NUM_WORKS, 0.15)
    )

    assert {row[0]: row[1:] for row in rows(standing(graph))} == {
        url(n): (
            pytest.approx(solution[n], rel=0.001),
            adjacency[n].sum(),
            out_degree[n],
        )
        for n in range(NUM_WORKS)
    }


def test_pagerank_without_broadcast_shuffles_and_sorts_only_contributions(
    spark, graph, monkeypatch
):
    expected = rows(pagerank.pagerank(*graph, tolerance=0.5))
    plans = []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(pagerank, "materialize", materialize_spy)
    monkeypatch.setattr(pagerank, "_EDGES_WORTH_A_BUCKET", 1)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(rows(pagerank.pagerank(*graph, tolerance=0.5)), expected)

    num_joins = plans[0].count("SortMergeJoin")
    assert (
        0 < plans[0].count("Exchange") <= num_joins + 1
        and plans[0].count("Sort [") <= num_joins
    )
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("step_")
    ]


def test_pagerank_iteration_shuffles_rows_per_block_not_per_node(spark, monkeypatch):
    shuffle_sizes = []

    def materialize_spy(df):
        shuffle_sizes.append(measure_largest_shuffle(df)[1])
        return materialize(df)

    monkeypatch.setattr(pagerank, "materialize", materialize_spy)
    nodes = spark.range(5000).toDF("node")
    ring = nodes.selectExpr(
        "node AS source",
        "explode(array((node + 1) % 5000, (node + 70) % 5000)) AS target",
    )
    assert_same_rows(
        rows(pagerank.pagerank(nodes, ring, tolerance=0.5)),
        [(node, 1.0) for node in range(5000)],
    )
    assert max(shuffle_sizes) <= 100
    assert rows(pagerank.pagerank(nodes.limit(2), ring.limit(0))) == [
        (0, 1.0),
        (1, 1.0),
    ]


def test_component_label_is_lexicographically_smallest_id(graph):
    expected = [
        (url(n), min(map(url, members)), len(members))
        for members in groups(citations())
        for n in members
    ]
    assert_same_rows(rows(find_citation_components(graph)), expected)


@pytest.mark.parametrize("edges_per_batch", ["10000", "1"])
def test_connected_components_are_independent_of_batch_size(
    spark, edges, edges_per_batch
):
    with overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        components_df = connected_components(
            spark.range(NUM_WORKS).toDF("node"), edges.repartition(5)
        )
    members = components_df.groupBy("component").agg({"node": "collect_list"}).collect()
    assert sorted(sorted(nodes) for _, nodes in members) == sorted(
        map(sorted, groups(citations()))
    )


def test_citation_reach_fully_traverses_long_chain(graph):
    in_degree = Counter(cited for _, cited in citations())
    expected = []
    for origin in sorted(in_degree, key=lambda node: (-in_degree[node], url(node)))[:3]:
        level_counts = sorted(
            Counter(bfs_distances(origin, citations()).values()).items()
        )[1:]
        running_totals = accumulate(count for _, count in level_counts)
        expected += [
            (url(origin), *level, total)
            for level, total in zip(level_counts, running_totals, strict=True)
        ]

    assert max(row[1] for row in expected) > 150
    assert_same_rows(rows(compute_citation_reach(graph)), expected)


def test_shortest_distances_match_bfs_with_shortcuts_from_first_iteration(spark, edges):
    origins = [3, 151, 340, 399]
    distances_df = compute_shortest_distances(
        make_df(spark, zip(origins), "origin bigint"), edges, plain_steps=0
    )
    expected = [
        (origin, *pair)
        for origin in origins
        for pair in bfs_distances(origin, citations()).items()
    ]
    assert_same_rows(rows(distances_df), expected)
