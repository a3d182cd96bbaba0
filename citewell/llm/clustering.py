"""K-means clustering of embeddings (Lloyd's algorithm), using integer arithmetic in the JVM.

Vectors are quantized to integers, so sums are exact and the result does not depend on row order or
partitioning. Centroids are inlined as literals in the query plan: each iteration is a single scan that
shuffles only one row of column sums per task and cluster.
"""

import hashlib
import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.sql import array_of, named_aggregates
from citewell.llm.corpus import read_table, unpack_rows
from citewell.llm.steps import checkpoint_frame
from citewell.operators.parallelism import repartition_if_small
from citewell.sources.control import collect_small

Centroids = list[list[int]]


class QuantizationGrid(NamedTuple):
    """Quantization settings for vectors of length ``dimensions``. Each component ``x`` becomes ``floor(scale * x)``."""

    dimensions: int = 64
    scale: int = 64

    def reach(self) -> int:
        """Return the largest quantized component magnitude for which squared distances cannot overflow a long."""
        return math.isqrt((2**63 - 1) // self.dimensions) // 2


def _quantize_vectors(vectors: DataFrame, grid: QuantizationGrid) -> DataFrame:
    """Quantize each valid vector into ``point``, keeping the original columns in the ``row`` struct."""
    scaled = f"double(x) * {grid.scale}"
    overflow_error = f"raise_error('a component is too large for exact distances at scale {grid.scale}')"
    is_finite = "x -> x IS NOT NULL AND abs(x) < double('Infinity')"
    return repartition_if_small(
        vectors.where(
            f"array_size(embedding) = {grid.dimensions} AND forall(embedding, {is_finite})"
        )
    ).selectExpr(
        "struct(*) AS row",
        f"transform(embedding, x -> if(abs({scaled}) <= {grid.reach()}, floor({scaled}), {overflow_error})) AS point",
    )


def _with_nearest_centroid(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the ``nearest`` column. Structs compare field by field, so distance ties go to the lowest cluster id."""
    candidates = (
        f"""struct(aggregate(zip_with(point, CAST({array_of(centroid)} AS array<bigint>), (x, c) -> x - c),
                             0L, (sum, gap) -> sum + gap * gap) AS distance, {cluster} AS cluster)"""
        for cluster, centroid in enumerate(centroids or [[]])
    )
    return points.selectExpr(
        "*", f"array_min(array({', '.join(candidates)})) AS nearest"
    )


def _update_centroids(
    points: DataFrame, centroids: Centroids, grid: QuantizationGrid
) -> Centroids:
    """Recompute each centroid as the floored mean of its assigned points. Empty clusters keep their centroid."""
    sums = {f"sum{axis}": f"sum(point[{axis}])" for axis in range(grid.dimensions)}
    totals = (
        _with_nearest_centroid(points, centroids)
        .groupBy("nearest.cluster")
        .agg(*named_aggregates(size="count(*)", **sums))
    )
    means = {
        cluster: [total // size for total in column_sums]
        for cluster, size, *column_sums in collect_small(totals)
    }
    return [means.get(cluster, centroid) for cluster, centroid in enumerate(centroids)]


def fit_centroids(
    vectors: DataFrame,
    n_clusters: int = 16,
    max_iter: int = 3,
    seed: int = 1,
    grid: QuantizationGrid = QuantizationGrid(),
) -> Centroids:
    """Fit quantized centroids to the vectors (``vec_id``, ``embedding``) in at most ``max_iter`` iterations.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order. Equal ids
    are ordered by their points, and null ids sort last. With fewer than ``n_clusters`` valid vectors there is one
    centroid per vector, so an empty table has none. Duplicate rows are counted separately.
    """
    points = _quantize_vectors(vectors.select("vec_id", "embedding"), grid)
    candidates = points.selectExpr(
        "row.vec_id IS NULL AS last",
        f"sha2('{seed}:' || row.vec_id, 256) AS draw",
        "point",
    )
    centroids = [
        row.point
        for row in collect_small(
            candidates.orderBy(candidates.columns).limit(n_clusters)
        )
    ]
    for _ in range(max_iter):
        previous_centroids = centroids
        centroids = _update_centroids(points, centroids, grid)
        if centroids == previous_centroids:
            break
    return centroids


def assign_clusters(
    vectors: DataFrame,
    centroids: Centroids,
    grid: QuantizationGrid = QuantizationGrid(),
) -> DataFrame:
    """Add each vector's nearest ``cluster`` and squared ``distance``, breaking ties by lowest cluster id.

    Vectors that are null, have the wrong length, or contain a null or non-finite component are dropped. A finite
    component whose scaled magnitude exceeds ``QuantizationGrid.reach`` raises an error; use a smaller scale to avoid
    it. Other columns pass through unless they share a name with one of the two output columns.
    """
    nearest = _with_nearest_centroid(_quantize_vectors(vectors, grid), centroids)
    return unpack_rows(nearest, cluster="nearest.cluster", distance="nearest.distance")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to one of 16 clusters, adding cluster inertia, total inertia and the centroid's digest."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    centroids = fit_centroids(vectors)
    assigned = checkpoint_frame(assign_clusters(vectors, centroids).drop("embedding"))
    inertias = dict(collect_small(assigned.groupBy("cluster").sum("distance")))
    digests = (
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    )
    return assigned.selectExpr(
        "*",
        f"bigint({array_of(inertias.get(cluster, 0) for cluster in range(len(centroids)))}[cluster]) AS cluster_inertia",
        f"{sum(inertias.values())}L AS inertia",
        f"string({array_of(digests)}[cluster]) AS centroid_sha256",
    )
