"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target gives each of its documents the same expected copy count, which is usually fractional.
Each pivotal step randomly reallocates words between two fractional documents so that one count becomes an
integer, preserving both expected values and their total word count. Each node of a reduction tree repeats
this until one fractional count remains, then passes it to its parent. Only the root's remainder is rounded
to the nearest integer, so a source misses its target by at most half a document.
"""

from collections.abc import Mapping, Sequence
from math import floor
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.functions.sql import named_aggregates
from citewell.llm.arrays import apply_in_chunks
from citewell.llm.corpus import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    select_keyed_text,
    pack_rows,
    read_table,
    unpack_rows,
    deduplicate_by_key,
)
from citewell.llm.steps import checkpoint_frame, with_positions
from citewell.llm.words import Words
from citewell.operators.parallelism import spread
from citewell.sources.control import create_literal_df


class MixConfig(NamedTuple):
    """Source mix settings. ``weights`` is keyed by source, or cycled over the sorted sources (nulls last).

    The mix has ``scale`` times the corpus word count, with at most ``max_copies`` of any document. A source's
    shortfall is redistributed to the others by weight. Sources without a weight are excluded.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    scale: float = 1.5
    max_copies: int = 2
    seed: int = 0
    fan_in: int = 1024


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_lookup = create_literal_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        weight_lookup = F.broadcast(
            weight_lookup.selectExpr("struct(source) AS origin", "weight")
        )
        return sources.join(weight_lookup, "origin", "left").fillna(0.0, "weight")
    cyclic_weight = F.lit([float(weight) for weight in weights])[
        (F.col("position") % len(weights)).cast("int")
    ]
    return with_positions(sources, F.asc_nulls_last("origin.source")).withColumn(
        "weight", cyclic_weight
    )


def _with_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` by water-filling: raise the words per unit weight until no more sources hit their cap."""
    sources = sources.withColumn(
        "limit", F.expr(f"double({config.max_copies} * source_size)")
    )
    words_per_weight = 0.0
    while True:
        is_capped = f"weight * {words_per_weight!r}D >= limit"
        remaining_words, uncapped_weight = sources.selectExpr(
            f"{config.scale!r}D * sum(source_size) - sum(if({is_capped}, limit, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.expr(f"least(weight * {words_per_weight!r}D, limit)")
            )
        words_per_weight = remaining_words / uncapped_weight


def pivotal_round(
    copies: list[float], sizes: list[int], draws: list[float]
) -> list[float]:
    """Round all but one of the expected copy counts to integers, preserving their size-weighted sum."""
    rounded = [floor(expected) for expected in copies]
    pivot = 0
    residual = (copies[0] - rounded[0]) * sizes[0]
    for i in range(1, len(copies)):
        pooled_words = residual + (copies[i] - rounded[i]) * sizes[i]
        upper = min(pooled_words, sizes[pivot])
        lower = max(pooled_words - sizes[i], 0)
        recipient, donor = (
            (pivot, i) if draws[i] * (upper - lower) < residual - lower else (i, pivot)
        )
        if pooled_words >= sizes[recipient]:
            rounded[recipient] += 1
            pivot = donor
            residual = pooled_words - sizes[recipient]
        else:
            pivot, residual = recipient, pooled_words
    rounded[pivot] += min(residual / sizes[pivot], 1)
    return rounded


def _round_node(members: pa.Table) -> pa.Table:
    members = members.sort_by("turn")
    copies = pivotal_round(
        *(members[name].to_pylist() for name in ("copies", "size", "draw"))
    )
    return members.set_column(
        members.column_names.index("copies"), "copies", pa.array(copies, pa.float64())
    )


def _round_copies(
    documents: DataFrame, max_source_rows: int, config: MixConfig
) -> DataFrame:
    """Round ``copies`` by tree reduction. Placement and draws come from key hashes, so partitioning has no effect."""
    is_integer = F.expr("copies = floor(copies)")
    rounded = documents.where(is_integer)
    pending = documents.where(~is_integer)
    subtree_size = 1
    while subtree_size < max_source_rows:
        subtree_size *= config.fan_in
        hash_args = f"id, version, {config.seed}, {subtree_size}"
        assigned = pending.selectExpr(
            "*",
            f"pmod(xxhash64({hash_args}, 'node'), ceil(source_rows / {subtree_size})) AS node",
            f"xxhash64({hash_args}, 'turn') AS turn",
            f"shiftrightunsigned(xxhash64({hash_args}, 'draw'), 11) / pow(2, 53) AS draw",
        )
        # Repartition, or Spark would reuse the join's partitioning by source and run each source in one task.
        nodes = spread(assigned, "origin", "node").groupBy("origin", "node")
        level = checkpoint_frame(
            nodes.applyInArrow(_round_node, assigned.schema)
        ).select(documents.columns)
        rounded = rounded.union(level.where(is_integer))
        pending = level.where(~is_integer)
    return rounded.union(pending).withColumn("copies", F.expr("bigint(round(copies))"))


def _plan_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    weights = (
        config.weights.values()
        if isinstance(config.weights, Mapping)
        else config.weights
    )
    if (
        not weights
        or min(*weights, config.scale, config.max_copies) < 0
        or config.fan_in < 2
    ):
        raise ValueError(f"{config} is out of range")

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(lambda chunk: pa.array(Words.of(chunk).counts()), texts)

    # Wrap the source in a struct to get a null-safe join and grouping key.
    sizes = checkpoint_frame(
        select_keyed_text(docs, "struct(source) AS origin")
        .withColumn("size", count_words("text"))
        .drop("text")
    )
    sources = checkpoint_frame(
        sizes.groupBy("origin").agg(
            *named_aggregates(source_size="sum(size)", source_rows="count(*)")
        )
    )
    targets = _with_source_targets(
        _with_source_weights(sources, config.weights), config
    )
    documents = sizes.join(
        targets.select("origin", "source_size", "source_rows", "target"), "origin"
    )
    (max_source_rows,) = sources.selectExpr("coalesce(max(source_rows), 0)").first()
    expected_copies = documents.withColumn(
        "copies", F.expr("if(size > 0, target / source_size, 0D)")
    )
    return _round_copies(expected_copies, max_source_rows, config)


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return one row per document with its word count (``size``), ``copies`` and words contributed (``taken``).

    ``source``, ``source_size`` and ``target`` (in words) describe its source; null sources are treated as one
    source. A null or empty text has size 0 and no copies. A source's final remainder is rounded half up.
    The plan is deterministic for the same rows and config. See ``corpus`` for other edge cases.
    """
    return _plan_copies(docs, config).selectExpr(
        f"nullif(id, {NULL_ID_SENTINEL}) AS doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "origin.source",
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Replicate each document according to ``plan_mix``, adding a 1-based ``copy`` index.

    Rows with the same ID, text and source are deduplicated, and their copy counts are summed.
    """
    keys = [*DOC_KEY, "origin"]
    copy_counts = (
        _plan_copies(docs, config)
        .groupBy(keys)
        .agg(*named_aggregates(copies="sum(copies)"))
        .where("copies > 0")
    )
    selected = (
        pack_rows(docs)
        .withColumn("origin", F.expr("struct(row.source)"))
        .join(copy_counts, keys)
    )
    replicated = deduplicate_by_key(selected, "origin").selectExpr(
        "row", "explode(sequence(1, int(copies))) AS copy"
    )
    return unpack_rows(replicated, copy="copy")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, cycling the weights 5, 2 and 1 over the sources."""
    return plan_mix(
        read_table(spark, data_dir, "documents"),
        MixConfig((5, 2, 1), scale=1.5, max_copies=2),
    )
