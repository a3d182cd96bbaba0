"""Remove long byte strings that occur more than once, using a sparse distributed suffix array.

Each window of ``length`` bytes selects one of its positions as an anchor, based only on its content. Identical
windows select the same offset, so only the suffixes that start at anchors need sorting. Each suffix
is stored with its context: the bytes of all windows that selected its anchor.

1. Filter out suffixes whose prefix occurs only once in the corpus, since they cannot match.
2. Range-partition the rest into buckets of bounded size using sampled boundaries, splitting runs of
   equal suffixes if necessary.
3. Within each bucket, sort the suffixes with multikey quicksort, and likewise their preceding bytes. Two
   windows are equal if they fall in the same run of common prefixes in both sort orders.
4. A window can have a duplicate in another bucket only if its suffix is a prefix of its bucket's first or
   last suffix. Reverse those windows and repeat steps 2 and 3, so that they are partitioned by their other
   end. The few that fall on a boundary in both directions are compared directly.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.functions.sql import named_aggregates
from citewell.llm.arrays import (
    ByteStrings,
    chunk_batches,
    mix64,
    owners,
    apply_in_chunks,
    duplicate_indices,
    find_runs,
    rolling_reduce,
    make_struct_array,
    window_starts,
)
from citewell.llm.corpus import DOC_KEY, select_keyed_text, read_table, unpack_rows
from citewell.llm.multikey import (
    common_prefix_lengths,
    build_prefix_matrix,
    multikey_argsort,
)
from citewell.llm.spans import SPAN_LIST_TYPE, Spans, with_spans
from citewell.llm.steps import mark_nondeterministic, checkpoint_frame
from citewell.operators.joins import join_per_key
from citewell.sources.scratch import discard

# ``context`` covers ``start`` to ``stop`` in its document; once reversed, ``start`` is greater than ``stop``.
# A row with a null context marks the bytes between its start and stop for removal.
_SUFFIX_SCHEMA = (
    "id long, version int, start long, stop long, anchor long, context binary"
)
_CONTEXTS_PER_BATCH = 1 << 16
_MIN_LENGTH = 8


def _prefix_length(length: int) -> int:
    """Return the length of the anchor prefix contained in every window selecting it, about a third of ``length``."""
    return max(length // 24, 1) * 8


def _find_anchors(texts: ByteStrings, length: int) -> tuple[np.ndarray, ...]:
    """Return each anchor's position, context start, context stop and prefix hash."""
    byte_ngrams = texts.eights()
    prefix_length = _prefix_length(length)
    priorities = byte_ngrams * np.uint64(0x9E3779B97F4A7C15) >> 32 << 32
    minimisers = rolling_reduce(
        priorities | np.arange(len(byte_ngrams), dtype=np.uint64),
        length - prefix_length + 1,
        np.minimum,
    )
    starts = window_starts(texts.offsets, length)
    window_anchors = minimisers.astype(np.uint32)[starts]
    first, last = find_runs(window_anchors)
    anchors = window_anchors[first].astype(np.int64)

    hashes = np.zeros(len(anchors), np.uint64)
    for offset in range(0, prefix_length, 8):
        hashes = mix64(hashes + byte_ngrams[anchors + offset])
    return anchors, starts[first], starts[last] + length, hashes.view(np.int64)


def _build_suffix_batch(
    keys: pa.RecordBatch,
    starts: np.ndarray,
    stops: np.ndarray,
    anchors: np.ndarray | None = None,
    contexts: pa.Array | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            **{name: keys[name] for name in DOC_KEY},
            "start": starts,
            "stop": stops,
            "anchor": pa.nulls(len(keys), pa.int64()) if anchors is None else anchors,
            "context": (
                pa.nulls(len(keys), pa.binary()) if contexts is None else contexts
            ),
        }
    )


def _deduplicate_contexts(suffixes: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield removal spans covering each duplicated context in full, then one suffix per distinct context."""
    context_codes = suffixes["context"].dictionary_encode().indices.to_numpy()
    duplicates = suffixes.drop_columns("context").take(duplicate_indices(context_codes))
    yield _build_suffix_batch(duplicates, duplicates["start"], duplicates["stop"])
    yield suffixes.take(np.unique(context_codes, return_index=True)[1])


def _count_prefixes(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        texts = ByteStrings.of(batch["text"])
        anchors, _, _, prefix_hashes = _find_anchors(texts, length)
        hash_order = np.argsort(prefix_hashes, kind="stable")
        prefix_hashes, rows = prefix_hashes[hash_order], owners(
            texts.offsets, anchors[hash_order]
        )
        first, last = find_runs(prefix_hashes, rows)
        row_order = np.argsort(rows[first])
        first, last = first[row_order], last[row_order]
        keys = {name: batch[name].take(rows[first]) for name in DOC_KEY}
        yield pa.record_batch(
            {**keys, "lead": prefix_hashes[first], "occurrences": last - first + 1}
        )


def _extract_suffixes(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        texts = ByteStrings.of(batch["text"])
        anchors, starts, stops, prefix_hashes = _find_anchors(texts, length)
        candidates = np.flatnonzero(
            np.isin(prefix_hashes, batch["leads"].flatten().to_numpy())
        )
        for chunk in np.array_split(
            candidates, len(candidates) // _CONTEXTS_PER_BATCH + 1
        ):
            start, stop = starts[chunk], stops[chunk]
            rows = owners(texts.offsets, start)
            doc_offsets = texts.offsets[rows]
            contexts = texts.slices(start, stop).to_arrow()
            keys = batch.select(DOC_KEY).take(rows)
            yield from _deduplicate_contexts(
                _build_suffix_batch(
                    keys,
                    start - doc_offsets,
                    stop - doc_offsets,
                    anchors[chunk] - start,
                    contexts,
                )
            )


def _find_candidate_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Return the suffixes whose prefix hash occurs at more than one anchor."""
    prefix_counts = checkpoint_frame(
        texts.mapInArrow(
            partial(_count_prefixes, length=length),
            "id long, version int, lead long, occurrences long",
        )
    )
    repeated_prefixes = (
        prefix_counts.groupBy("lead")
        .agg(*named_aggregates(total="sum(occurrences)"))
        .where("total > 1")
    )
    candidate_prefixes = checkpoint_frame(
        join_per_key(prefix_counts, repeated_prefixes, ["lead"], "left_semi")
        .groupBy(DOC_KEY)
        .agg(*named_aggregates(leads="collect_set(lead)"))
    )
    discard(prefix_counts)
    suffixes = checkpoint_frame(
        texts.join(candidate_prefixes, DOC_KEY).mapInArrow(
            partial(_extract_suffixes, length=length), _SUFFIX_SCHEMA
        )
    )
    discard(candidate_prefixes)
    return suffixes


class _SuffixArray:
    """Sorted strings, with the longest common prefix (LCP) length of each string and its predecessor."""

    def __init__(self, rows: np.ndarray):
        order = multikey_argsort(rows)
        self.rows = rows[order]
        self.ranks = np.argsort(order)
        self.common = np.append(0, common_prefix_lengths(self.rows[1:], self.rows[:-1]))

    def classes(self, indices: np.ndarray, depth: int) -> np.ndarray:
        """Return equivalence class ids, which are equal for strings that share their first ``depth`` bytes."""
        return np.cumsum(self.common < depth)[self.ranks[indices]]

    def shared_with_boundary(self) -> np.ndarray:
        """Return each string's LCP length with the first or last sorted string, whichever is greater."""
        first_lcp, last_lcp = (
            common_prefix_lengths(self.rows, self.rows[end]) for end in (0, -1)
        )
        return np.maximum(first_lcp, last_lcp)[self.ranks]


def _sort_bucket(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield removal spans for windows duplicated within the bucket, then its boundary windows reversed."""
    if not (batches := list(batches)):
        return
    bucket = pa.concat_batches(batches)
    prefix_length = _prefix_length(length)
    keys, (data, offsets) = bucket.select(DOC_KEY), ByteStrings.of(bucket["context"])
    context_starts = bucket["start"].to_numpy()
    bytes_before = bucket["anchor"].to_numpy()
    bytes_after = np.diff(offsets) - bytes_before
    anchors = offsets[:-1] + bytes_before
    direction = np.sign(bucket["stop"][0].as_py() - context_starts[0])
    forward_index = _SuffixArray(
        build_prefix_matrix(data, anchors, bytes_after, length)
    )
    backward_index = _SuffixArray(
        build_prefix_matrix(
            data[::-1], len(data) - anchors, bytes_before, length - prefix_length
        )
    )

    # All windows in a context contain its anchor, so the duplicated ones form one contiguous span.
    starts, stops = np.zeros((2, len(bucket)), np.int64)
    for offset in range(length - prefix_length + 1):
        candidates = np.flatnonzero(
            (bytes_before >= offset) & (bytes_after >= length - offset)
        )
        class_ids = forward_index.classes(candidates, length - offset) * (
            len(bucket) + 1
        ) + backward_index.classes(candidates, offset)
        duplicates = candidates[duplicate_indices(class_ids)]
        starts[duplicates] = bytes_before[duplicates] - offset
        stops[duplicates] = np.maximum(stops[duplicates], starts[duplicates] + length)
    matched = np.flatnonzero(stops)
    yield _build_suffix_batch(
        keys.take(matched),
        *(
            context_starts[matched] + direction * bounds[matched]
            for bounds in (starts, stops)
        ),
    )

    boundary_lcp = np.minimum(forward_index.shared_with_boundary(), bytes_after)
    boundary_rows = np.flatnonzero(
        (bytes_before + boundary_lcp >= length) & (boundary_lcp >= prefix_length)
    )
    ends = anchors[boundary_rows] + boundary_lcp[boundary_rows]
    reversed_contexts = ByteStrings(data[::-1].copy(), offsets).slices(
        len(data) - ends, len(data) - offsets[boundary_rows]
    )
    reversed_starts = context_starts[boundary_rows] + direction * (
        ends - offsets[boundary_rows]
    )
    boundary_suffixes = _build_suffix_batch(
        keys.take(boundary_rows),
        reversed_starts,
        context_starts[boundary_rows],
        boundary_lcp[boundary_rows] - prefix_length,
        reversed_contexts.to_arrow(),
    )
    _, distinct_suffixes = _deduplicate_contexts(boundary_suffixes)
    yield distinct_suffixes


def _sort_in_buckets(
    suffixes: DataFrame, length: int, bucket_suffixes: int
) -> DataFrame:
    suffixes = suffixes.where("anchor IS NOT NULL")
    num_buckets = max(ceil(suffixes.count() / bucket_suffixes), 1)
    partitioned = suffixes.repartitionByRange(
        num_buckets, F.expr("substring(context, anchor + 1)"), *DOC_KEY, "start"
    )
    return checkpoint_frame(
        partitioned.mapInArrow(partial(_sort_bucket, length=length), _SUFFIX_SCHEMA)
    )


def _compare_windows(suffixes: DataFrame, length: int) -> DataFrame:
    windows = (
        suffixes.where("anchor IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, length(context) - {length})) AS skipped")
        .selectExpr(
            *DOC_KEY,
            "start + skipped AS start",
            f"substring(context, skipped + 1, {length}) AS bytes",
        )
    )
    duplicates = windows.groupBy("bytes").count().where("count > 1")
    return join_per_key(windows, duplicates, ["bytes"], "left_semi").selectExpr(
        *DOC_KEY, "start", f"start + {length} AS stop"
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, bucket_suffixes: int
) -> DataFrame:
    suffixes = _find_candidate_suffixes(texts, length)
    forward_pass = _sort_in_buckets(suffixes, length, bucket_suffixes)
    backward_pass = _sort_in_buckets(forward_pass, length, bucket_suffixes)
    spans = checkpoint_frame(
        suffixes.union(forward_pass)
        .union(backward_pass)
        .where("anchor IS NULL")
        .selectExpr(
            *DOC_KEY, "least(start, stop) AS start", "greatest(start, stop) AS stop"
        )
        .union(_compare_windows(backward_pass, length))
    )
    discard(suffixes, forward_pass, backward_pass)
    return spans


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    strings = ByteStrings.of(texts)
    removed_spans = Spans.merged(spans, strings.offsets)
    return make_struct_array(
        kept=removed_spans.cut_from(strings).to_arrow(), spans=removed_spans.to_arrow()
    )


def remove_repeated_strings(
    docs: DataFrame, length: int = 200, bucket_suffixes: int = 30_000
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document; a match never crosses
    a document boundary. Adds ``kept_bytes`` (binary, since a removal may split a multibyte character) and
    ``removed_spans`` (maximal byte ranges). A null text has no retained or removed bytes, and duplicate rows
    count as separate occurrences. See ``corpus`` for other edge cases.

    Each task sorts about ``bucket_suffixes`` suffixes in memory, at roughly 2 kB each. Increase it for a very
    large corpus; expect about one suffix per 400 bytes of input.
    """
    if length < _MIN_LENGTH:
        raise ValueError(f"length must be at least {_MIN_LENGTH}")

    @F.arrow_udf(f"kept binary, spans {SPAN_LIST_TYPE}")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return apply_in_chunks(_remove_spans, texts, spans)

    docs_with_spans = with_spans(
        docs, _find_repeated_spans(select_keyed_text(docs), length, bucket_suffixes)
    )
    return unpack_rows(
        docs_with_spans.withColumn(
            "cut", mark_nondeterministic(remove_spans_udf)("row.text", "spans")
        ),
        kept_bytes="cut.kept",
        removed_spans="cut.spans",
    )


def repeated_string_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's removal statistics and SHA-256 after removing repeated 200-byte substrings."""
    n_bytes = "bigint(coalesce(octet_length(text), 0))"
    return remove_repeated_strings(
        read_table(spark, data_dir, "documents"), length=200
    ).selectExpr(
        "doc_id",
        f"{n_bytes} AS n_bytes",
        f"{n_bytes} - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
