import math

import numpy as np
import pytest

from citewell.llm import embedding_dedup
from citewell.llm.embedding_dedup import (
    group_similar_embeddings,
    link_recall,
    near_duplicate_embeddings,
)
from tests.checks import assert_same_rows, rows
from tests.llm.corpora import table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_embedding_dedup(vectors: list[tuple], threshold: float):
    partitions, neighbors = {}, [[] for _ in vectors]
    for row, (_, embedding, label) in enumerate(vectors):
        if (
            label is not None
            and any(embedding or ())
            and all(x is not None and math.isfinite(x) for x in embedding)
        ):
            partitions.setdefault((label, len(embedding)), []).append(row)
    for members in partitions.values():
        unit_vectors = np.array(
            [
                np.divide(vectors[row][1], math.hypot(*vectors[row][1]))
                for row in members
            ]
        )
        for row, cosines in zip(members, unit_vectors @ unit_vectors.T, strict=True):
            neighbors[row] = [
                members[other]
                for other in np.flatnonzero(cosines >= threshold)
                if members[other] != row
            ]

    component_ids = {}
    for root in sorted(
        range(len(vectors)),
        key=lambda row: (vectors[row][0] is None, vectors[row][0] or 0),
    ):
        stack = [root]
        while stack:
            if (row := stack.pop()) not in component_ids:
                component_ids[row] = vectors[root][0]
                stack += neighbors[row]
    return [
        (
            record[0],
            len(neighbors[row]),
            component_ids[row],
            record[0] == component_ids[row],
        )
        for row, record in enumerate(vectors)
    ]


def make_random_vectors() -> list[tuple]:
    rng = np.random.default_rng(6)
    centroids = rng.normal(size=(12, 10))
    points = centroids[rng.integers(12, size=900)] + rng.normal(0, 0.33, (900, 10))
    vectors = [
        (point.tolist(), int(rng.random() < 0.2))
        for point in points * rng.uniform(0.1, 9, (900, 1))
    ]
    vectors += [vectors[0]] * 40 + [
        ([1e300, 1e300], 0),
        ([1e-300, 1e-300], 0),
        ([1.0, 1.0, 0.0], 0),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    vectors += (
        [(embedding, 0) for embedding in invalid_embeddings] + [([1.0, 1.0], None)]
    ) * 2
    records = [
        (int(vec_id), *vector)
        for vec_id, vector in zip(rng.permutation(len(vectors)), vectors, strict=True)
    ]
    return [*records, records[5], (None, *vectors[7]), (None, [-1.0, 0.0], 0)]


@pytest.mark.parametrize("block_size", [1024, 20])
def test_links_and_groups_match_brute_force(spark, block_size):
    vectors_df = with_conflicting_columns(
        table(spark, make_random_vectors(), EMBEDDINGS_SCHEMA)
    )
    groups_df = group_similar_embeddings(vectors_df, block_size=block_size)
    assert_same_rows(
        rows(groups_df), reference_embedding_dedup(make_random_vectors(), 0.93)
    )


@pytest.fixture
def work(monkeypatch) -> list[tuple[int, int]]:
    """Record the number of block pairs joined and vectors shuffled in each run."""
    counts = []
    original_facing_points = embedding_dedup._facing_points

    def facing_points_spy(points_df, pairs_df, *args):
        candidates_df = original_facing_points(points_df, pairs_df, *args)
        counts.append((pairs_df.count(), candidates_df.count()))
        return candidates_df

    monkeypatch.setattr(embedding_dedup, "_facing_points", facing_points_spy)
    return counts


def test_prunes_distant_block_pairs_and_vectors_before_shuffle(spark, work):
    angles = np.random.default_rng(1).uniform(0, 2 * math.pi, 800)
    circle_vectors = [
        (vec_id, [math.cos(angle), 0.0, math.sin(angle)], 1)
        for vec_id, angle in enumerate(angles)
    ]
    groups_df = group_similar_embeddings(
        table(spark, circle_vectors, EMBEDDINGS_SCHEMA), threshold=0.9999, block_size=20
    )
    assert_same_rows(rows(groups_df), reference_embedding_dedup(circle_vectors, 0.9999))
    ((n_pairs, n_shuffled),) = work
    n_unpruned = 20 * (2 * n_pairs - 40)
    assert n_pairs < 3 * 40 and n_shuffled < 0.6 * n_unpruned


def test_lower_reach_reduces_shuffle_of_uniform_vectors_and_keeps_90_percent_recall(
    spark, work
):
    rng = np.random.default_rng(3)
    originals = rng.normal(size=(2000, 64))
    embeddings = [*originals, *(originals + rng.normal(0, 0.3, originals.shape))]
    vectors = [
        (vec_id, embedding.tolist(), 0) for vec_id, embedding in enumerate(embeddings)
    ]
    ground_truth = reference_embedding_dedup(vectors, 0.93)
    groups_df = group_similar_embeddings(
        table(spark, vectors, EMBEDDINGS_SCHEMA), block_size=20, reach=0.35
    )

    assert (
        0.9
        <= link_recall(
            groups_df, table(spark, ground_truth, "vec_id long, n_links long")
        )
        <= 1
    )
    assert all(
        n_links <= ground_truth[vec_id][1]
        for vec_id, n_links in rows(groups_df, "vec_id", "n_links")
    )
    assert work[0][1] < 0.35 * len(vectors) * 200


def test_prunes_distant_leaf_pairs():
    coordinates = np.linspace(0, 1, 4096)[:, None]
    all_rows = slice(0, 4096)
    leaf_pairs = list(
        embedding_dedup._find_candidate_leaf_pairs(
            coordinates, all_rows, all_rows, radius=0.01
        )
    )
    assert len(leaf_pairs) == 16 + 15
    assert all(b.start in (a.start, a.stop) for a, b in leaf_pairs)


def test_counts_dense_cluster_links_across_blocks_capped_by_vector_dimension(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "MAX_BLOCK_VALUES", 8 * 1100)
    cluster = 1 + np.random.default_rng(2).normal(0, 0.01, (3000, 8))
    vectors = [
        (vec_id, embedding.tolist(), 0)
        for vec_id, embedding in enumerate([*cluster, cluster[0], -cluster[0]])
    ]
    expected = [(vec_id, 3000, 0, vec_id == 0) for vec_id in range(3001)] + [
        (3001, 0, 3001, True)
    ]
    assert_same_rows(
        rows(group_similar_embeddings(table(spark, vectors, EMBEDDINGS_SCHEMA))),
        expected,
    )


def test_empty_input_returns_no_groups(spark):
    assert rows(group_similar_embeddings(table(spark, [], EMBEDDINGS_SCHEMA))) == []


def test_query_matches_brute_force(spark, sample_dir):
    vectors = rows(spark.read.parquet(f"{sample_dir}/embeddings.parquet"))
    assert_same_rows(
        rows(near_duplicate_embeddings(spark, str(sample_dir))),
        reference_embedding_dedup(vectors, 0.93),
    )
