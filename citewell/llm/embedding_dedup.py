"""Group near-duplicate embeddings with an epsilon grid order similarity join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least t are at most epsilon = sqrt(2 - 2t) apart, and projecting onto
the leading principal axes cannot increase that distance. Vectors are sorted by their cell in an epsilon-wide
grid on those axes. Intervals of the sorted sequence are then joined recursively: by Spark down to blocks, and
within each task down to leaves, which are compared by matrix multiplication. Interval pairs whose bounding
boxes are more than epsilon apart are pruned, as are vectors that far from the other block's bounding box, so
the result is exact. Pruning effectiveness depends on how much variance the leading axes explain.

When the axes explain little variance, they also capture little of the distance between similar vectors. A search
radius below epsilon then prunes far more while missing few links; ``link_recall`` measures the resulting recall.
"""

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.functions.sql import named_aggregates
from citewell.llm.arrays import lengths_to_offsets, concat_ranges
from citewell.llm.corpus import read_table
from citewell.llm.steps import checkpoint_frame, with_component_minimum, with_positions
from citewell.operators.graph.components import compute_component_labels
from citewell.operators.joins import join_per_key
from citewell.operators.parallelism import spread
from citewell.sources.scratch import discard

# Maximum number of coordinates used for PCA, which bounds the size of the covariance matrix.
MAX_COORDINATES = 1024
# Maximum values per block. High-dimensional vectors get smaller blocks to bound task memory.
MAX_BLOCK_VALUES = 1 << 21
_PARTS_PER_INTERVAL = 16
_LEAF_SIZE = 256
# Prevents rounding error in the projection from pruning a true match.
_FLOAT_TOLERANCE = 1e-9

# Only vectors with the same label and length are compared.
_BLOCKING_KEY = ["label", "length"]
_IS_VALID_VECTOR = """label IS NOT NULL AND embedding IS NOT NULL
    AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))
    AND exists(embedding, x -> x <> 0)"""
_LINK_SCHEMA = "source long, target long, links long"


def _normalize_vectors(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize each vector, then truncate or zero-pad it to ``width`` coordinates."""
    lengths = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy().astype(np.float64)
    starts = lengths_to_offsets(lengths)[:-1]
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    unit_vectors = np.zeros((len(lengths), width))
    unit_vectors[np.arange(width) < lengths[:, None]] = values[
        concat_ranges(starts, np.minimum(lengths, width))
    ]
    return unit_vectors


def _compute_principal_axes(points: DataFrame, width: int, count: int) -> np.ndarray:
    """Return the top ``count`` principal axes of the points as orthonormal columns."""

    def compute_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_normalize_vectors(batch["embedding"], width), np.ones(len(batch))]
            )
            sums += augmented.T @ augmented
        cells = np.flatnonzero(np.tril(sums))
        yield pa.record_batch({"cell": cells, "sum": sums.flat[cells]})

    totals = points.select("embedding").mapInArrow(
        compute_moments, "cell long, sum double"
    )
    totals = totals.groupBy("cell").agg(*named_aggregates(total="sum(sum)")).toArrow()
    means = np.zeros((width + 1, width + 1))
    means.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    means /= max(means[-1, -1], 1)
    covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    return np.linalg.eigh(covariance, UPLO="L").eigenvectors[:, ::-1][:, :count]


def _with_grid_order(points: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """Add ``place``, each point's projection onto the axes, and ``node``, its position in grid order."""

    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        projections = _normalize_vectors(embeddings, len(axes)) @ axes
        return pa.ListArray.from_arrays(
            np.arange(len(projections) + 1) * axes.shape[1], projections.ravel()
        )

    cell_cols = [
        F.floor(F.col("place")[axis] / epsilon) for axis in range(axes.shape[1])
    ]
    projected = checkpoint_frame(points.withColumn("place", project("embedding")))
    ordered = with_positions(
        projected, *_BLOCKING_KEY, *cell_cols, "place"
    ).withColumnRenamed("position", "node")
    discard(projected)
    return ordered


def _box_within_radius(
    radius: float, axes: int, corners: tuple[str, str], other: str
) -> str:
    """Build a SQL predicate that tests whether two bounding boxes are within ``radius`` of each other.

    ``corners`` names the bounds of one box, and ``other`` names a struct with ``low`` and ``high`` fields.
    """
    low, high = corners
    gaps = (
        f"greatest({low}[{n}] - {other}.high[{n}], {other}.low[{n}] - {high}[{n}], 0)"
        for n in range(axes)
    )
    return f"{' + '.join(f'pow({gap}, 2)' for gap in gaps)} <= {radius**2}D"


def _find_candidate_block_pairs(
    points: DataFrame, blocks: int, axes: int, radius: float
) -> DataFrame:
    """Return the block pairs ``a`` <= ``b`` that remain after hierarchical pruning, with their bounding boxes."""

    def compute_bounding_boxes(children: DataFrame, interval: str) -> DataFrame:
        low = ", ".join(f"min(low[{axis}])" for axis in range(axes))
        high = ", ".join(f"max(high[{axis}])" for axis in range(axes))
        grouped = children.groupBy(*_BLOCKING_KEY, F.expr(interval).alias("number"))
        return grouped.agg(
            *named_aggregates(low=f"array({low})", high=f"array({high})")
        )

    def key_by_parent(intervals: DataFrame, side: str) -> DataFrame:
        parent_expr = f"number DIV {_PARTS_PER_INTERVAL} AS {side}"
        return intervals.selectExpr(
            *_BLOCKING_KEY, parent_expr, f"struct(number, low, high) AS part_{side}"
        )

    within_radius = _box_within_radius(
        radius, axes, ("part_a.low", "part_a.high"), "part_b"
    )
    block_boxes = checkpoint_frame(
        compute_bounding_boxes(
            points.selectExpr("*", "place AS low", "place AS high"), "block"
        )
    )
    pairs = block_boxes.selectExpr(*_BLOCKING_KEY, "0L AS a", "0L AS b").distinct()
    interval_size = 1
    while interval_size * _PARTS_PER_INTERVAL < blocks:
        interval_size *= _PARTS_PER_INTERVAL
    while interval_size:
        intervals = compute_bounding_boxes(block_boxes, f"number DIV {interval_size}")
        pairs = (
            pairs.join(key_by_parent(intervals, "a"), [*_BLOCKING_KEY, "a"])
            .join(key_by_parent(intervals, "b"), [*_BLOCKING_KEY, "b"])
            .where(f"part_a.number <= part_b.number AND {within_radius}")
            .selectExpr(
                *_BLOCKING_KEY,
                "part_a.number AS a",
                "part_b.number AS b",
                "part_a AS box_a",
                "part_b AS box_b",
            )
        )
        pairs = spread(pairs, "a", "b")
        interval_size = interval_size // _PARTS_PER_INTERVAL
    return checkpoint_frame(pairs)


def _split_interval(interval: slice) -> tuple[slice, ...]:
    middle = (interval.start + interval.stop) // 2
    is_leaf = interval.stop - interval.start <= _LEAF_SIZE
    return (
        (interval,)
        if is_leaf
        else (slice(interval.start, middle), slice(middle, interval.stop))
    )


def _find_candidate_leaf_pairs(
    projections: np.ndarray, first: slice, second: slice, radius: float
) -> Iterator[tuple[slice, slice]]:
    """Yield the leaf pairs of two intervals that are in grid order and have bounding boxes within ``radius``."""

    @cache
    def get_bounding_box(interval: slice) -> tuple[np.ndarray, np.ndarray]:
        return projections[interval].min(axis=0), projections[interval].max(axis=0)

    def join_intervals(a: slice, b: slice) -> Iterator[tuple[slice, slice]]:
        (low_a, high_a), (low_b, high_b) = get_bounding_box(a), get_bounding_box(b)
        if (
            a.start >= b.stop
            or np.linalg.norm(np.maximum(low_a - high_b, low_b - high_a).clip(0))
            > radius
        ):
            return
        for child_pair in product(_split_interval(a), _split_interval(b)):
            yield from (
                [child_pair] if child_pair == (a, b) else join_intervals(*child_pair)
            )

    return (
        join_intervals(first, second)
        if first.start < first.stop and second.start < second.stop
        else iter(())
    )


def _join_blocks(
    points: pa.Table, axes: np.ndarray, threshold: float, radius: float
) -> pa.Table:
    """Join two blocks and return one row per linked point, with its link count and local component root.

    Links are counted and merged per leaf pair, so a dense cluster's full edge list is never materialized.
    """
    points = points.sort_by("node")
    nodes, copies, blocks, lengths = (
        points[name].to_numpy() for name in ("node", "copies", "block", "length")
    )
    unit_vectors = _normalize_vectors(points["embedding"].combine_chunks(), lengths[0])
    projections = unit_vectors[:, : len(axes)] @ axes[: lengths[0]]
    first = slice(0, np.searchsorted(blocks, points["a"][0].as_py(), "right"))
    second = slice(np.searchsorted(blocks, points["b"][0].as_py()), len(nodes))

    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for a, b in _find_candidate_leaf_pairs(projections, first, second, radius):
        if not (is_similar := unit_vectors[a] @ unit_vectors[b].T >= threshold).any():
            continue
        is_similar &= nodes[a, None] < nodes[b]
        link_counts[a] += is_similar @ copies[b]
        link_counts[b] += copies[a] @ is_similar
        indices_a, indices_b = np.nonzero(is_similar & (roots[a, None] != roots[b]))
        if len(indices_a):
            roots = compute_component_labels(
                len(nodes), np.stack([roots[a][indices_a], roots[b][indices_b]])
            )[roots]
    linked = np.flatnonzero(link_counts)
    return pa.table(
        {
            "source": nodes[linked],
            "target": nodes[roots[linked]],
            "links": link_counts[linked],
        }
    )


def _facing_points(
    points: DataFrame, pairs: DataFrame, axes: int, radius: float
) -> DataFrame:
    """Select each block pair's points within ``radius`` of the other block's bounding box. Only these are shuffled."""
    sides_expr = (
        "array(struct(a AS block, box_b AS other), struct(b AS block, box_a AS other))"
    )
    sides = pairs.selectExpr(
        *_BLOCKING_KEY, "a", "b", f"inline(slice({sides_expr}, 1, if(a = b, 1, 2)))"
    )
    candidates = points.join(sides, [*_BLOCKING_KEY, "block"]).where(
        _box_within_radius(radius, axes, ("place", "place"), "other")
    )
    return candidates.select(
        *_BLOCKING_KEY, "a", "b", "block", "node", "copies", "embedding"
    )


def _find_linked_points(
    candidates: DataFrame, axes: np.ndarray, threshold: float, radius: float
) -> DataFrame:
    # Block pairs are compute-heavy for their size, so repartition explicitly rather than by data size.
    by_pair = spread(candidates, *_BLOCKING_KEY, "a", "b").groupBy(
        *_BLOCKING_KEY, "a", "b"
    )
    return by_pair.applyInArrow(
        lambda pair: _join_blocks(pair, axes, threshold, radius), _LINK_SCHEMA
    )


def _expand_to_vectors(vectors: DataFrame, points: DataFrame) -> DataFrame:
    """Map each point's ``n_links`` and ``smallest`` back to its input rows. Only exact duplicates need a join."""
    result_cols = ("n_links", "smallest")
    unique_rows = points.where("copies = 1").selectExpr(
        "first_id AS vec_id", *result_cols
    )
    duplicate_points = checkpoint_frame(
        points.where("copies > 1").select("label", "embedding", *result_cols)
    )
    duplicate_rows = join_per_key(
        vectors, duplicate_points, ["label", "embedding"]
    ).select("vec_id", *result_cols)
    invalid_rows = vectors.where(f"NOT ({_IS_VALID_VECTOR})").selectExpr(
        "vec_id", "0L", "vec_id"
    )
    return unique_rows.union(duplicate_rows).union(invalid_rows)


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    grid_axes: int = 8,
    block_size: int = 16_384,
    reach: float = 1.0,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``, ``label``) row.

    Two vectors are linked if they have the same label and length and their double-precision cosine
    similarity is at least ``threshold``. ``n_links`` counts a vector's links, ``component_id`` is the
    smallest id in its connected component, and ``kept`` marks the vector with that id. A vector has no
    links if it is null, empty or zero, contains a null or non-finite value, or has no label. Repeated
    rows are linked like any other exact duplicates, and null ids sort last. Other columns are ignored,
    and empty input returns an empty result.

    Each task holds two blocks of at most ``block_size`` vectors, and a vector is shuffled once per
    nearby block. ``reach`` is the search radius as a fraction of epsilon. Values below 1 may miss
    links but never produce false positives.
    """
    if not (0 < threshold <= 1 and 0 < reach <= 1):
        raise ValueError("threshold and reach must be above 0 and at most 1")
    epsilon = (2 - 2 * threshold + _FLOAT_TOLERANCE) ** 0.5
    radius = reach * epsilon
    vectors = vectors.select("vec_id", "label", "embedding")
    distinct = checkpoint_frame(
        vectors.where(_IS_VALID_VECTOR)
        .groupBy("label", "embedding")
        .agg(*named_aggregates(copies="count(*)", first_id="min(vec_id)"))
        .withColumn("length", F.size("embedding"))
    )
    num_points, max_length = distinct.selectExpr(
        "count(*)", "coalesce(max(length), 1)"
    ).first()
    axes = _compute_principal_axes(
        distinct, min(max_length, MAX_COORDINATES), grid_axes
    )
    block_size = max(min(block_size, MAX_BLOCK_VALUES // max_length), 1)
    points = _with_grid_order(distinct, axes, epsilon).withColumn(
        "block", F.expr(f"node DIV {block_size}")
    )
    discard(distinct)
    pairs = _find_candidate_block_pairs(
        points, -(-num_points // block_size), axes.shape[1], radius
    )
    linked = checkpoint_frame(
        _find_linked_points(
            _facing_points(points, pairs, axes.shape[1], radius),
            axes,
            threshold,
            radius,
        )
    )

    link_counts = linked.groupBy(F.col("source").alias("node")).agg(
        *named_aggregates(links="sum(links)")
    )
    components = with_component_minimum(
        points.select("node", "first_id"), linked.drop("links"), "first_id"
    )
    results = points.join(
        checkpoint_frame(
            components.select("node", "smallest").join(link_counts, "node", "left")
        ),
        "node",
    )
    results = results.withColumn("n_links", F.expr("copies - 1 + coalesce(links, 0)"))
    return _expand_to_vectors(vectors, results).selectExpr(
        "vec_id", "n_links", "smallest AS component_id", "smallest <=> vec_id AS kept"
    )


def link_recall(groups: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of links in an ``exact`` ``group_similar_embeddings`` result found at a lower ``reach``."""
    found_links, total_links = (
        result.selectExpr("coalesce(sum(n_links), 0)").first()[0]
        for result in (groups, exact)
    )
    return found_links / total_links if total_links else 1.0


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label at a cosine similarity threshold of 0.93."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )
