"""Group near-duplicate documents using bottom-k MinHash sketches of their word shingles.

Shingles are hashed with a single hash function, and each document's sketch keeps the k smallest hashes.
Documents with identical shingle sets collapse into one set. An inverted index over the sketch values
generates candidates, the union sketch estimates their Jaccard similarity, and every link is verified
against the exact shingles.

Posting lists are never expanded into all pairs. Sets with too many unique shingles to match anything,
such as pages that only share a template, are pruned. Each remaining set is compared with one leader
from its posting lists, and sets that match the same leader need not be compared with each other. The
remaining candidates are compared block by block. When many sets remain, as when templated pages each have
a few near duplicates, those that cannot match on frequent shingles alone are instead looked up in the
short posting lists of their rare shingles.
"""

import hashlib
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate, batched, groupby, pairwise
from math import comb
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.functions.sql import named_aggregates
from citewell.llm.arrays import (
    ngram_hashes,
    chunk_batches,
    lengths_to_offsets,
    find_runs,
)
from citewell.llm.corpus import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    select_keyed_text,
    repartition_texts,
    pack_rows,
    read_table,
    unpack_rows,
    deduplicate_by_key,
)
from citewell.llm.steps import checkpoint_frame, with_component_minimum
from citewell.llm.words import Words
from citewell.operators.joins import join_per_key
from citewell.operators.parallelism import spread, get_task_count
from citewell.operators.ranking import top_n_per_group
from citewell.sources.scratch import discard

# Probability that the sketches miss a pair whose similarity is exactly at the threshold.
FALSE_NEGATIVE_RATE = 1e-9

_SET_COLUMNS = ("node", "n_shingles", "sketch", "text")
_NULL_SENTINEL = 2**63 - 1
# Each lane (salt bucket) gets one task's share of all probe sets, clamped to these bounds.
_SHORTEST_LANE, _LONGEST_LANE = 32, 1000
# A shingle that occurs in more sets than this is considered frequent.
_SHORT_POSTING_LIST_SIZE = 32
_LINKS_PER_BATCH = 10_000


class SimilarityConfig(NamedTuple):
    """Near-duplicate criteria, plus the sketch and block sizes used by the search."""

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    block_shingles: int = 40_000

    def ratio(self) -> tuple[int, int]:
        """Return the threshold's decimal value as (numerator, denominator), for exact comparisons."""
        return Fraction(str(self.threshold)).as_integer_ratio()

    def least_overlap(self) -> int:
        """Return the minimum overlap of two similar sets in a full union sketch, up to ``FALSE_NEGATIVE_RATE``."""
        size, p = self.sketch_size, self.threshold
        binomial_pmf = (
            comb(size, n) * p**n * (1 - p) ** (size - n) for n in range(size + 1)
        )
        return next(
            n
            for n, cdf in enumerate(accumulate(binomial_pmf))
            if cdf > FALSE_NEGATIVE_RATE
        )


def _hash_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text in ascending order."""
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = ngram_hashes(word_hashes, width)
    for start, stop in pairwise(words.offsets):
        if stop - start >= width:
            values = np.sort(shingle_hashes[start : stop - width + 1].view(np.int64))
            yield values[find_runs(values)[0]]
        else:
            yield ngram_hashes(word_hashes[start:stop], stop - start).view(np.int64)


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        sets = list(_hash_shingles(batch["text"], similarity.shingle_words))
        yield pa.record_batch(
            {
                **{name: batch[name] for name in DOC_KEY},
                "n_shingles": [len(values) for values in sets],
                "digest": [
                    hashlib.blake2b(values, digest_size=16).digest() for values in sets
                ],
                "sketch": pa.array(
                    [values[: similarity.sketch_size] for values in sets]
                ),
            }
        )


def _build_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the sets that could have a match, with the sketch values to index in ``posted``.

    Uses prefix filtering: if similar sets share at least n sketch values, a set can skip its n - 1 longest
    posting lists and still find each match in the list of their rarest common value.
    """
    numerator, denominator = similarity.ratio()
    sketch_values = sets.selectExpr("node", "explode(sketch) AS value")
    value_counts = sketch_values.groupBy("value").count().where("count > 1")
    shared_values = (
        join_per_key(sketch_values, value_counts, ["value"])
        .groupBy("node")
        .agg(
            *named_aggregates(
                shared="sort_array(collect_list(struct(count, value))).value"
            )
        )
    )
    min_overlap = f"int(least({similarity.least_overlap()}, ceil(n_shingles * {numerator} / {denominator})))"
    return (
        sets.join(shared_values, "node")
        .where(f"size(shared) >= {min_overlap}")
        .selectExpr(
            *DOC_KEY,
            "node",
            "n_shingles",
            "sketch",
            f"slice(shared, 1, size(shared) - {min_overlap} + 1) AS posted",
            # Prefer a cluster's most representative text as leader: fewest unique values, then most copies.
            "struct(size(sketch) - size(shared), -copies, id, node) AS standing",
        )
    )


def _count_shingle_frequencies(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        sets = list(_hash_shingles(batch["text"], width))
        values = np.concatenate(sets)
        nodes = np.repeat(batch["node"].to_numpy(), list(map(len, sets)))
        order = np.argsort(values)
        first, last = find_runs(values[order])
        yield pa.record_batch(
            {
                "value": values[order[first]],
                "node": nodes[order[first]],
                "holders": last - first + 1,
            }
        )


def _find_isolated_sets(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``node`` of each set that shares too few shingles with all other sets combined to match any."""
    numerator, denominator = similarity.ratio()
    count_frequencies = partial(
        _count_shingle_frequencies, width=similarity.shingle_words
    )
    shingles = candidates.select("node", "text").mapInArrow(
        count_frequencies, "value long, node long, holders long"
    )
    unique_counts = (
        shingles.groupBy("value")
        .agg(*named_aggregates(node="min(node)", holders="sum(holders)"))
        .where("holders = 1")
        .groupBy("node")
        .agg(*named_aggregates(own="count(*)"))
    )
    too_few_shared = f"{denominator} * (n_shingles - own) < {numerator} * n_shingles"
    return candidates.join(unique_counts, "node").where(too_few_shared).select("node")


def _build_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(width)), strict=False)) or {
        tuple(words)
    }


class _ComparisonBlock:
    """A small block of build-side sets (``hosts``) that probe sets are compared against one at a time."""

    def __init__(self, hosts: list[dict], similarity: SimilarityConfig):
        self.hosts, self.similarity = hosts, similarity
        self.nodes, self.sizes = (
            np.array([host[name] for host in hosts]) for name in ("node", "n_shingles")
        )
        self.roots = self.nodes.copy()
        self.sketches = np.full((len(hosts), similarity.sketch_size), _NULL_SENTINEL)
        for sketch, host in zip(self.sketches, hosts, strict=True):
            sketch[: len(host["sketch"])] = host["sketch"]
        # Shingle IDs are assigned lazily, once a probe set passes the sketch filter.
        self.numbers: dict[tuple[bytes, ...], int] = {}
        self.members = np.zeros(0, np.int64)

    def estimates(self, sketch: list[int]) -> np.ndarray:
        """Estimate the Jaccard similarity to each host from the bottom-k values of their union."""
        merged = np.sort(
            np.hstack([self.sketches, np.tile(sketch, (len(self.hosts), 1))])
        )
        is_duplicate = np.pad(merged[:, 1:] == merged[:, :-1], ((0, 0), (1, 0)))
        in_bottom_k = (
            np.cumsum(~is_duplicate, axis=1) <= self.similarity.sketch_size
        ) & (merged != _NULL_SENTINEL)
        return (in_bottom_k & is_duplicate).sum(axis=1) / (
            in_bottom_k & ~is_duplicate
        ).sum(axis=1)

    def common_shingles(self, text: bytes) -> np.ndarray:
        width = self.similarity.shingle_words
        if not self.numbers:
            shingles = (
                shingle
                for host in self.hosts
                for shingle in _build_shingles(host["text"], width)
            )
            self.members = np.array(
                [
                    self.numbers.setdefault(shingle, len(self.numbers))
                    for shingle in shingles
                ]
            )
        in_probe = np.zeros(len(self.numbers), np.int64)
        in_probe[
            [
                index
                for index in map(self.numbers.get, _build_shingles(text, width))
                if index is not None
            ]
        ] = 1
        return np.add.reduceat(
            in_probe[self.members], lengths_to_offsets(self.sizes)[:-1]
        )

    def connect(self, is_match: np.ndarray) -> list[int]:
        """Merge the connected components of the matched hosts and return their roots from before the merge."""
        matched_roots = np.unique(self.roots[is_match])
        if len(matched_roots) > 1:
            self.roots[np.isin(self.roots, matched_roots)] = matched_roots[0]
        return matched_roots.tolist()


def _find_links(
    sets: Iterable[dict], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield links between similar sets. Input must be grouped by block and lane, with hosts before probe sets."""
    (numerator, denominator), min_estimate = (
        similarity.ratio(),
        similarity.least_overlap() / similarity.sketch_size,
    )
    for _, lane_rows in groupby(sets, itemgetter("block", "lane")):
        hosts, block = [], None
        for row in lane_rows:
            if not row["is_visitor"]:
                hosts.append(row)
                continue
            block = block or _ComparisonBlock(hosts, similarity)
            is_candidate = (block.estimates(row["sketch"]) >= min_estimate) & (
                block.nodes != row["node"]
            )
            if is_candidate.any():
                overlap = block.common_shingles(row["text"])
                is_similar = denominator * overlap >= numerator * (
                    block.sizes + row["n_shingles"] - overlap
                )
                yield from (
                    (row["node"], root)
                    for root in block.connect(is_candidate & is_similar)
                )


def _confirmed_links(
    visits: DataFrame, hosts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified links between the probe sets (``visits``) and build-side sets (``hosts``) of each ``block``.

    Skewed blocks are salted: their probe sets are split across lanes, and the hosts are replicated to each lane.
    """

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        links = _find_links(
            (row for batch in batches for row in batch.to_pylist()), similarity
        )
        for chunk in batched(links, _LINKS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk, strict=True)), ["source", "target"])

    def add_salt(sets: DataFrame, salt_expr: str, is_probe: bool) -> DataFrame:
        sets = sets.join(skewed_blocks, "block", "left").fillna(1, "lanes")
        return sets.selectExpr(
            *_SET_COLUMNS, "block", f"{salt_expr} AS lane", f"{is_probe} AS is_visitor"
        )

    probe_counts = checkpoint_frame(visits.groupBy("block").count())
    (probes_per_task,) = probe_counts.selectExpr(
        f"coalesce(sum(count), 0) DIV {get_task_count(visits.sparkSession)}"
    ).first()
    lane_size = min(max(probes_per_task, _SHORTEST_LANE), _LONGEST_LANE)
    skewed_blocks = checkpoint_frame(
        probe_counts.selectExpr("block", f"ceil(count / {lane_size}) AS lanes").where(
            "lanes > 1"
        )
    )
    salted = add_salt(visits, "pmod(hash(node), lanes)", True).union(
        add_salt(hosts, "explode(sequence(0L, lanes - 1))", False)
    )
    sorted_sets = spread(salted, "block", "lane").sortWithinPartitions(
        "block", "lane", "is_visitor"
    )
    return checkpoint_frame(
        sorted_sets.mapInArrow(verify_candidates, "source long, target long")
    )


def _with_leaders(candidates: DataFrame) -> DataFrame:
    """Add each set's ``leader``: the set with the lowest ``standing`` across its posting lists."""
    postings = candidates.selectExpr("node", "standing", "explode(posted) AS value")
    best_per_value = postings.groupBy("value").agg(
        *named_aggregates(head="min(standing)")
    )
    leaders = (
        join_per_key(postings.drop("standing"), best_per_value, ["value"], "left")
        .groupBy("node")
        .agg(*named_aggregates(leader="min(head).node"))
    )
    return candidates.drop("standing").join(leaders, "node")


def _assign_subgroups(
    candidates: DataFrame, leader_links: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each set's subgroup (``camp``), keyed by its leader and whether they match, and hash bucket (``piece``)."""
    matched = leader_links.selectExpr("source AS node", "true AS follows")
    members = candidates.join(matched, "node", "left").selectExpr(
        "*", "coalesce(follows, node = leader) AS connected"
    )
    subgroup_sizes = members.groupBy("leader", "connected").agg(
        *named_aggregates(total=f"sum(n_shingles + {similarity.sketch_size})")
    )
    num_buckets = f"ceil(total / {similarity.block_shingles})"
    return join_per_key(members, subgroup_sizes, ["leader", "connected"]).selectExpr(
        *_SET_COLUMNS,
        "posted",
        f"struct(total, leader, connected, {num_buckets} AS pieces) AS camp",
        f"pmod(xxhash64(node), {num_buckets}) AS piece",
    )


def _explode_shingles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        sets = list(_hash_shingles(batch["text"], width))
        nodes = np.repeat(batch["node"].to_numpy(), list(map(len, sets)))
        yield pa.record_batch({"value": np.concatenate(sets), "node": nodes})


def _find_candidate_partners(
    unmatched: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return every candidate ``partner`` of each unmatched set that cannot match on frequent shingles alone.

    The missing overlap must come from rare shingles, whose posting lists are short. Self-pairs are included.
    """
    numerator, denominator = similarity.ratio()
    explode_shingles = partial(_explode_shingles, width=similarity.shingle_words)
    postings = repartition_texts(
        sets.selectExpr("node", "string(text) AS text")
    ).mapInArrow(explode_shingles, "value long, node long")
    posting_lists = (
        top_n_per_group(postings, ["value"], ["node"], _SHORT_POSTING_LIST_SIZE + 1)
        .groupBy("value")
        .agg(*named_aggregates(holders="sort_array(collect_list(node))"))
        .where(f"size(holders) <= {_SHORT_POSTING_LIST_SIZE}")
    )
    memberships = (
        posting_lists.groupBy("holders")
        .count()
        .selectExpr("*", "explode(holders) AS node")
    )
    overlaps = checkpoint_frame(
        memberships.join(unmatched, "node", "left_semi")
        .selectExpr("node", "count", "explode(holders) AS partner")
        .groupBy("node", "partner")
        .agg(*named_aggregates(shared="sum(count)"))
    )
    frequent_count = "(n_shingles - shared)"
    required_overlap = (
        overlaps.where("node = partner")
        .join(unmatched, "node")
        .selectExpr(
            "node",
            f"{numerator} * n_shingles - {denominator} * {frequent_count} AS lacking",
        )
    )
    return (
        overlaps.join(required_overlap, "node")
        .where(f"lacking BETWEEN 1 AND {denominator} * shared")
        .select("node", "partner")
    )


def _plan_remaining_comparisons(bucketed: DataFrame) -> DataFrame:
    """For subgroups that share a posting list, pair each set of the smaller with every bucket of the larger.

    Sets that did not match their leader also probe their own subgroup's buckets, up to and including their own.
    """
    postings = bucketed.selectExpr("node", "camp", "explode(posted) AS value")
    subgroups_by_value = postings.selectExpr("value", "camp AS other").distinct()
    target_subgroups = (
        postings.join(subgroups_by_value.hint("merge"), "value")
        .where("camp < other OR camp = other AND NOT camp.connected")
        .groupBy("node")
        .agg(*named_aggregates(others="collect_set(other)"))
    )
    return (
        bucketed.join(target_subgroups, "node")
        .selectExpr("*", "explode(others) AS other")
        .selectExpr(
            *_SET_COLUMNS,
            "other",
            "explode(sequence(0L, if(camp = other, piece, other.pieces - 1))) AS piece",
        )
        .selectExpr(*_SET_COLUMNS, "struct(other AS camp, piece) AS block")
    )


def _find_spanning_links(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified links to span every connected component of the similarity graph."""
    postings = checkpoint_frame(_build_postings(sets, similarity))
    with_text = checkpoint_frame(postings.join(texts, DOC_KEY).dropDuplicates(DOC_KEY))
    non_isolated = with_text.join(
        checkpoint_frame(_find_isolated_sets(with_text, similarity)),
        "node",
        "left_anti",
    )
    candidates = checkpoint_frame(
        _with_leaders(non_isolated).withColumn("text", F.expr("binary(text)"))
    )
    discard(postings, with_text)

    followers = candidates.where("node <> leader").selectExpr(
        *_SET_COLUMNS, "leader AS block"
    )
    singleton_blocks = candidates.withColumn("block", F.col("node"))
    leader_links = _confirmed_links(followers, singleton_blocks, similarity)

    links = leader_links
    bucketed = checkpoint_frame(_assign_subgroups(candidates, leader_links, similarity))
    unmatched = bucketed.where("camp.pieces > 1 AND NOT camp.connected").select(
        "node", "n_shingles"
    )
    if (
        not unmatched.isEmpty()
        and not (
            candidate_pairs := checkpoint_frame(
                _find_candidate_partners(unmatched, candidates, similarity)
            )
        ).isEmpty()
    ):
        pairs = candidate_pairs.where("node <> partner").withColumnRenamed(
            "partner", "block"
        )
        links = links.union(
            _confirmed_links(
                candidates.join(pairs, "node"),
                singleton_blocks.join(pairs, "block", "left_semi"),
                similarity,
            )
        )
        discard(bucketed)
        bucketed = checkpoint_frame(
            _assign_subgroups(
                candidates.join(candidate_pairs, "node", "left_anti"),
                leader_links,
                similarity,
            )
        )
    remaining_links = _confirmed_links(
        _plan_remaining_comparisons(bucketed),
        bucketed.withColumn("block", F.struct("camp", "piece")),
        similarity,
    )
    discard(candidates, bucketed)
    return links.union(remaining_links)


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's key and shingle count, with the key of the ``first`` document in its group."""
    if (
        similarity.shingle_words < 1
        or not 0 < similarity.threshold <= 1
        or not similarity.least_overlap()
    ):
        raise ValueError(
            f"{similarity} is out of range, or its sketch is too small for its threshold"
        )
    texts = select_keyed_text(docs)
    sketches = checkpoint_frame(
        texts.mapInArrow(
            partial(_compute_sketches, similarity=similarity),
            "id long, version int, n_shingles long, digest binary, sketch array<long>",
        )
    )
    sets = checkpoint_frame(
        sketches.where("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            *named_aggregates(
                first="min(struct(id, version))",
                copies="count(*)",
                sketch="first(sketch)",
            )
        )
        .selectExpr(
            "* EXCEPT (first)", "first.*", "monotonically_increasing_id() AS node"
        )
    )
    links = _find_spanning_links(sets, texts, similarity)
    components = with_component_minimum(
        sets.select("node", "digest", *DOC_KEY), links, "struct(id, version)"
    )
    discard(sets)
    return sketches.join(
        components.select("digest", "smallest"), "digest", "left"
    ).selectExpr(
        *DOC_KEY, "n_shingles", "coalesce(smallest, struct(id, version)) AS first"
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Only ASCII letters are lowercased. Two documents are linked if the Jaccard similarity of their shingle
    sets is at least the threshold. ``component_id`` is the smallest ID in the connected component, and that
    document is marked ``kept``. A text shorter than the shingle width forms a single shingle. A null or
    wordless text has no shingles and forms its own group. See ``corpus`` for other edge cases.
    """
    return _assign_duplicate_groups(docs, similarity).selectExpr(
        f"nullif(id, {NULL_ID_SENTINEL}) AS doc_id",
        "n_shingles",
        f"nullif(first.id, {NULL_ID_SENTINEL}) AS component_id",
        "first = struct(id, version) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first document of each group from ``near_duplicate_groups``, deduplicating repeated rows."""
    representatives = _assign_duplicate_groups(docs, similarity).where(
        "first = struct(id, version)"
    )
    return unpack_rows(
        deduplicate_by_key(pack_rows(docs).join(representatives, DOC_KEY, "left_semi"))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(3, 0.85)
    )
