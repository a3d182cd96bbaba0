"""Nearest-neighbour search over sparse unit vectors, without comparing all documents that share a term.

Each document's terms are sorted by ascending document frequency, and the suffix of its vector starting
at a term is its *tail* at that term. If t is the rarest term two documents share, their similarity is
the dot product of their tails at t, which is bounded by the product of the tail norms (Anastasiu and
Karypis, 2014). The dot product at any other term is smaller. The search uses this as follows:

1. Tails are grouped by their first term and scored within each task. A task emits only the top few
   neighbours per query, so the full set of candidate pairs is never shuffled or materialized.
2. Among tails that are scalar multiples of each other, only the few with the largest norms can be
   neighbours. This prunes duplicate groups of any size and nearly all tails of a frequent term.
3. A term's highest-weighted documents set a similarity threshold. Tails whose norm cannot reach it are skipped.
4. The total size of a document's tails is quadratic in its length, so long documents are compared
   as full vectors, block by block. When both sides have multiple blocks, each block is
   materialized once and read by the tasks that need it.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row

from citewell.functions.sql import is_in, named_aggregates
from citewell.operators.parallelism import get_task_count_for_rows
from citewell.operators.ranking import top_n_per_group
from citewell.operators.sparse_products import (
    TIE,
    best_of_block_pairs,
    best_of_blocks,
    best_of_tails,
    leading_tails,
)
from citewell.sources.control import collect_small
from citewell.sources.scratch import materialize

_SHORT_DOC_MAX_TERMS = 32
_ENTRIES_PER_TASK = 1_000_000
_TAILS_PER_TASK = 200_000
_TAILS_PER_TILE = 50_000
_TERMS_PER_BLOCK = 1_000_000
_PAIR_SCHEMA = "doc bigint, other bigint, similarity double"


def _build_vectors(weights: DataFrame, entries: int, at_least: float) -> DataFrame:
    """Build each document's ``terms``, ``dfs`` and normalized ``weights``, rarest term first, and its ``kind``.

    For a short document, ``kind`` is its term count. For a long one, it is the negated minimum number of terms
    a candidate must have, since fewer shared terms cannot reach a similarity of ``at_least``.
    """
    task_count = get_task_count_for_rows(
        weights.sparkSession, entries, _ENTRIES_PER_TASK
    )
    doc_entries = (
        weights.repartition(task_count, "doc")
        .groupBy("doc")
        .agg(
            *named_aggregates(
                is_query="any(is_query) IS TRUE",
                entries="sort_array(collect_list(struct(df, term, weight)))",
            )
        )
    )

    def norm_expr(array_expr: str) -> str:
        return f"sqrt(aggregate({array_expr}, 0D, (total, weight) -> total + weight * weight))"

    top_weights = f"slice(sort_array(entries.weight, false), 1, {_SHORT_DOC_MAX_TERMS})"
    with_norms = doc_entries.selectExpr(
        "* EXCEPT (entries)",
        f"{norm_expr('entries.weight')} AS norm",
        "filter(entries, entry -> entry.term IS NOT NULL) AS entries",
    ).selectExpr(
        "*",
        f"if(array_size(entries) > {_SHORT_DOC_MAX_TERMS}, {top_weights}, NULL) AS heaviest",
    )
    below_threshold = f"filter(heaviest, (_, n) -> {norm_expr('slice(heaviest, 1, n + 1)')} < {at_least - TIE}D * norm)"
    return with_norms.selectExpr(
        "doc",
        "is_query",
        "entries.term AS terms",
        "entries.df AS dfs",
        "transform(entries.weight, weight -> weight / norm) AS weights",
        f"coalesce(-1 - array_size({below_threshold}), array_size(entries)) AS kind",
    )


def _map_by_lane(
    rows: DataFrame,
    task_count: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str = _PAIR_SCHEMA,
) -> DataFrame:
    """Repartition using ``lane`` as the partition ID and apply ``func`` to each partition."""
    return (
        rows.repartitionById(task_count, "lane")
        .groupBy("lane")
        .applyInArrow(lambda table: func(table), schema)
    )


def _find_short_doc_neighbours(
    vectors: DataFrame,
    kind_stats: Sequence[Row],
    limit: int,
    at_least: float,
    accuracy: float,
) -> DataFrame:
    """Find the top short-document neighbours at each term of each short query."""
    short_kinds = [row for row in kind_stats if row.kind > 0]
    task_count = get_task_count_for_rows(
        vectors.sparkSession, sum(row.terms for row in short_kinds), _TAILS_PER_TASK
    )
    margin = TIE / min((row.lightest for row in short_kinds if row.is_query), default=1)
    tails = (
        vectors.where("kind > 0")
        .selectExpr("*", "posexplode(dfs) AS (place, df)")
        .selectExpr(
            "doc",
            "is_query",
            f"int(least(ceil(df / {_TAILS_PER_TILE}), {task_count})) AS tiles",
            *(
                f"slice({name}, place + 1, {_SHORT_DOC_MAX_TERMS}) AS {name}"
                for name in ("terms", "weights")
            ),
        )
    )

    def assign_partitions(
        rows: DataFrame,
        is_query: str,
        is_candidate: str,
        salt: str = "pmod(hash(doc), tiles)",
    ) -> DataFrame:
        partition_expr = (
            f"int(pmod(bigint(hash(terms[0])) + {salt}, {task_count})) AS lane"
        )
        return rows.selectExpr(
            "doc",
            "terms",
            "weights",
            "tiles",
            f"{is_query} AS asks",
            f"{is_candidate} AS offers",
            partition_expr,
        )

    rows = assign_partitions(
        tails.where("is_query OR tiles = 1"), "is_query", "tiles = 1"
    )
    if any(row.df > _TAILS_PER_TILE for row in short_kinds):
        # Salt a hot term's queries across several partitions and replicate its few top tails to each.
        hot_tails = assign_partitions(tails.where("tiles > 1"), "false", "true")
        top_tails = _map_by_lane(
            hot_tails,
            task_count,
            partial(leading_tails, limit=limit, margin=margin),
            hot_tails.schema.toDDL(),
        )
        replicated = top_tails.selectExpr(
            "*", "explode(sequence(0, tiles - 1)) AS tile"
        )
        rows = rows.union(assign_partitions(replicated, "false", "true", "tile"))
    search = partial(
        best_of_tails, limit=limit, at_least=at_least, accuracy=accuracy, margin=margin
    )
    return _map_by_lane(rows.drop("tiles"), task_count, search)


def _plan_block_comparisons(
    kind_stats: Sequence[Row],
) -> Iterator[tuple[list[Row], list[Row]]]:
    """Yield the query kinds and candidate kinds that must be compared as full vectors.

    Most long documents have such small weights that few short documents have enough terms to match them.
    """
    long_kinds = [row for row in kind_stats if row.kind < 0]
    comparisons = [(long_kinds, long_kinds)]
    for needs_many_terms in (False, True):
        if band := [
            row
            for row in long_kinds
            if (-row.kind > _SHORT_DOC_MAX_TERMS // 2) == needs_many_terms
        ]:
            short_kinds = [
                row
                for row in kind_stats
                if row.kind >= min(-member.kind for member in band)
            ]
            comparisons += [(band, short_kinds), (short_kinds, band)]
    for query_side, candidate_kinds in comparisons:
        if candidate_kinds and (
            query_kinds := [row for row in query_side if row.is_query]
        ):
            yield query_kinds, candidate_kinds


def _write_vector_blocks(rows: DataFrame, blocks: int, name: str) -> DataFrame:
    """Pack the vectors into ``blocks`` rows and materialize each row as a separate file."""
    with_block_ids = rows.selectExpr(
        "struct(*) AS vector", f"pmod(hash(doc), {blocks}) AS block"
    )
    packed = (
        with_block_ids.repartitionById(blocks, "block")
        .groupBy("block")
        .agg(*named_aggregates(**{name: "collect_list(vector)"}))
    )
    return materialize(packed.select(name))


def _find_block_neighbours(
    vectors: DataFrame,
    query_kinds: list[Row],
    candidate_kinds: list[Row],
    limit: int,
    at_least: float,
) -> DataFrame:
    """Find each query's top neighbours within each partition of the candidates."""
    query_terms, candidate_terms = (
        sum(row.terms for row in side) for side in (query_kinds, candidate_kinds)
    )
    candidate_blocks = math.ceil(candidate_terms / _TERMS_PER_BLOCK)
    # Split the queries into more blocks to use all cores, unless the candidates are the larger side.
    cores = (
        vectors.sparkSession.sparkContext.defaultParallelism
        if query_terms >= candidate_terms
        else 1
    )
    query_blocks = max(
        math.ceil(query_terms / _TERMS_PER_BLOCK), cores // candidate_blocks
    )

    def select_vectors(kinds: list[Row], is_query: bool) -> DataFrame:
        rows = vectors.where(is_in("kind", sorted({row.kind for row in kinds}))).where(
            f"is_query OR NOT {is_query}"
        )
        return rows.selectExpr(
            "doc",
            "terms",
            "weights",
            f"{is_query} AS asks",
            f"{not is_query} AS offers",
        )

    queries = select_vectors(query_kinds, True)
    candidates = select_vectors(candidate_kinds, False)
    if query_blocks > 1 and candidate_blocks > 1:
        # Shuffling a copy per block pair would scale with the product of both sides. This cross join avoids a shuffle:
        # each task holds its query block in memory and streams the candidate blocks.
        partition_count = math.ceil(
            vectors.sparkSession.sparkContext.defaultParallelism / query_blocks
        )
        streamed = _write_vector_blocks(
            candidates, candidate_blocks, "partners"
        ).coalesce(partition_count)
        pairs = streamed.crossJoin(
            _write_vector_blocks(queries, query_blocks, "queries").hint(
                "shuffle_replicate_nl"
            )
        )
        return pairs.mapInArrow(
            partial(best_of_block_pairs, limit=limit, at_least=at_least), _PAIR_SCHEMA
        )

    def replicate(rows: DataFrame, copies: int, partition_expr: str) -> DataFrame:
        replicated = rows.selectExpr("*", f"explode(sequence(0, {copies - 1})) AS copy")
        return replicated.selectExpr("* EXCEPT (copy)", f"{partition_expr} AS lane")

    queries = replicate(
        queries,
        candidate_blocks,
        f"pmod(hash(doc), {query_blocks}) * {candidate_blocks} + copy",
    )
    candidates = replicate(
        candidates,
        query_blocks,
        f"copy * {candidate_blocks} + pmod(hash(doc), {candidate_blocks})",
    )
    return _map_by_lane(
        queries.union(candidates),
        query_blocks * candidate_blocks,
        partial(best_of_blocks, limit=limit, at_least=at_least),
    )


def nearest_neighbours(
    weights: DataFrame,
    limit: int,
    at_least: float = 0.0,
    accuracy: float = 1.0,
    total_accuracy: float = 0.0,
    entries: int | None = None,
) -> DataFrame:
    """Return each query document's nearest neighbours: doc, other, cosine similarity and rank.

    ``weights`` has one row per document and term: ``doc`` and ``term`` (both bigint), the document
    frequency ``df``, a positive ``weight`` and an ``is_query`` flag. Neighbours with similarity below
    ``at_least`` are dropped, and ties are broken by the smaller ``doc``.

    A term that appears in no query may be null. It then contributes to its document's norm but is excluded
    from the search. ``entries`` is the row count of ``weights`` and is computed if omitted.

    With an ``accuracy`` of 1 the result is exact. Lower values raise the pruning threshold to save work; the
    neighbour at each rank then has at least that fraction of the true neighbour's similarity. A query's
    similarities also sum to at least ``total_accuracy`` times the optimal sum.
    """
    vectors = materialize(
        _build_vectors(
            weights, weights.count() if entries is None else entries, at_least
        )
    )
    aggs = named_aggregates(
        terms="sum(array_size(dfs))",
        df="max(array_max(dfs))",
        lightest="min(array_min(weights))",
    )
    kind_stats = collect_small(vectors.groupBy("kind", "is_query").agg(*aggs))
    candidate_pairs = reduce(
        DataFrame.union,
        (
            _find_block_neighbours(vectors, *sides, limit, at_least)
            for sides in _plan_block_comparisons(kind_stats)
        ),
        _find_short_doc_neighbours(
            vectors, kind_stats, limit, at_least, max(accuracy, total_accuracy)
        ),
    )
    task_count = get_task_count_for_rows(
        weights.sparkSession,
        sum(row.terms for row in kind_stats if row.is_query),
        _TAILS_PER_TASK,
    )
    # A pair can appear with both a partial and a full similarity, so deduplicate by taking the maximum.
    deduplicated = (
        candidate_pairs.repartition(task_count, "doc")
        .groupBy("doc", "other")
        .agg(*named_aggregates(similarity="max(similarity)"))
        .selectExpr("*", "round(similarity, 6) AS rounded")
        .where(f"rounded >= {at_least}D")
    )
    return top_n_per_group(
        deduplicated, ["doc"], ["rounded DESC", "other"], limit
    ).drop("rounded")
