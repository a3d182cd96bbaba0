import hashlib
import math
import random

import pytest

from citewell.llm.clustering import (
    QuantizationGrid,
    assign_clusters,
    embedding_clusters,
    fit_centroids,
)
from tests.checks import rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    run_reference_sql,
    table,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
GRID = QuantizationGrid(dimensions=3, scale=4)
INVALID_VECTORS = [
    None,
    [],
    [1.0, 2.0],
    [1.0, 2.0, 3.0, 4.0],
    [1.0, None, 3.0],
    [math.nan, 0.0, 0.0],
    [0.0, 0.0, -math.inf],
]


def reference_kmeans(
    vectors: list[tuple], n_clusters: int, n_iterations: int
) -> tuple[list, list]:
    points = [
        (vec_id, [math.floor(GRID.scale * x) for x in vector])
        for vec_id, vector in vectors
    ]
    candidates = sorted(
        (vec_id is None, hashlib.sha256(f"1:{vec_id}".encode()).hexdigest(), point)
        for vec_id, point in points
    )
    centroids = [point for *_, point in candidates[:n_clusters]]

    def find_nearest(point: list[int]) -> tuple[int, int]:
        distances = [
            sum((x - c) ** 2 for x, c in zip(point, centroid, strict=True))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(n_iterations):
        members = [
            [point for _, point in points if find_nearest(point)[0] == cluster]
            for cluster in range(len(centroids))
        ]
        means = [
            [sum(axis) // len(group) for axis in zip(*group, strict=True)]
            for group in members
        ]
        centroids = [
            mean or centroid for mean, centroid in zip(means, centroids, strict=True)
        ]
    return centroids, [(vec_id, *find_nearest(point)) for vec_id, point in points]


@pytest.mark.parametrize(
    ("count", "clusters", "rounds"), [(200, 7, 3), (200, 30, 1), (3, 16, 2), (50, 4, 0)]
)
def test_clusters_match_reference_kmeans(spark, count, clusters, rounds):
    rng = random.Random(count + clusters)
    vectors = [
        (index - 5, [rng.uniform(-0.7, 0.4) for _ in range(3)])
        for index in range(count)
    ]
    vectors += [vectors[0], (vectors[1][0], vectors[2][1]), (None, vectors[1][1])]
    vectors_df = table(
        spark, vectors + list(enumerate(INVALID_VECTORS, 1000)), VECTORS_SCHEMA
    )
    centroids, expected = reference_kmeans(vectors, clusters, rounds)

    assert fit_centroids(vectors_df, clusters, rounds, grid=GRID) == centroids
    actual = rows(
        assign_clusters(vectors_df, centroids, GRID), "vec_id", "cluster", "distance"
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_ties_resolve_to_lowest_cluster_id_and_empty_cluster_keeps_centroid(spark):
    duplicates_df = table(
        spark, [(vec_id, [-0.1, 0.3, 1.0]) for vec_id in range(5)], VECTORS_SCHEMA
    )
    assert fit_centroids(duplicates_df, 2, grid=GRID) == [[-1, 1, 4]] * 2
    assignments_df = assign_clusters(
        duplicates_df, [[9, 9, 9], [-1, 1, 6], [-1, 1, 2]], GRID
    )
    assert set(rows(assignments_df, "cluster", "distance")) == {(1, 4)}


def test_other_columns_pass_through(spark):
    vectors_df = with_conflicting_columns(
        table(
            spark,
            [(1, [0.0, 0.0, 0.5], "x", "y")],
            f"{VECTORS_SCHEMA}, point string, cluster string",
        )
    )
    (row,) = assign_clusters(
        vectors_df, fit_centroids(vectors_df, grid=GRID), GRID
    ).collect()
    assert (
        row.point,
        row.cluster,
        row.distance,
        {row[name] for name in CONFLICTING_COLUMNS},
    ) == ("x", 0, 0, {"untouched"})


def test_raises_on_potential_distance_overflow(spark):
    with pytest.raises(Exception, match="too large for exact distances"):
        fit_centroids(table(spark, [(1, [1e30, 0.0, 0.0])], VECTORS_SCHEMA), grid=GRID)


def test_table_without_valid_vectors_returns_no_rows(spark, tmp_path):
    table(spark, enumerate(INVALID_VECTORS), VECTORS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result_df = embedding_clusters(spark, str(tmp_path))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert (
        rows(result_df) == [] and fit_centroids(table(spark, [], VECTORS_SCHEMA)) == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    actual = rows(embedding_clusters(spark, str(sample_dir)))
    assert len({cluster for _, cluster, *_ in actual}) == 16
    assert sorted(actual) == sorted(run_reference_sql(sample_dir, "embedding_clusters"))
