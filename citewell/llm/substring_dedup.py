"""Remove word sequences that occur in an earlier document, using super-k-mer partitioning.

Every sliding window of words has a minimiser: the minimum hash of its shorter word n-grams. Identical
windows share a minimiser, as do most adjacent windows. A run of windows with the same minimiser is therefore
shuffled to that minimiser's bucket as one packed string, at a fraction of the size of the individual windows.
Within each bucket, the windows are unpacked, sorted and compared byte for byte (Deorowicz et al., 2015).
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.functions.sql import named_aggregates
from citewell.llm.arrays import (
    ngram_hashes,
    chunk_batches,
    mix64,
    owners,
    apply_in_chunks,
    duplicate_indices,
    find_runs,
    rolling_reduce,
    make_struct_array,
    rebatch_by_key,
    window_starts,
)
from citewell.llm.corpus import DOC_KEY, select_keyed_text, read_table, unpack_rows
from citewell.llm.spans import SPAN_LIST_TYPE, Spans, with_spans
from citewell.llm.steps import mark_nondeterministic, checkpoint_frame
from citewell.llm.words import Words
from citewell.operators.joins import join_per_key
from citewell.operators.parallelism import spread

# Sampling interval, in windows, for estimating bucket sizes. The estimates affect partitioning, not results.
_SAMPLE_STRIDE = 251
_MAX_SKEWED_BUCKETS = 1_000_000

_SUPER_KMER_SCHEMA = (
    "bucket int, crowded boolean, id long, version int, start long, words binary"
)
_MATCH_SCHEMA = "id long, version int, start long, stop long, words binary"


class _SkewedBuckets(NamedTuple):
    """Buckets too large for one task, in ascending order, and the number of splits for each."""

    buckets: np.ndarray
    parts: np.ndarray

    def parts_of(self, buckets: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self.buckets, buckets)
        skewed_indices = np.flatnonzero(
            np.searchsorted(self.buckets, buckets, "right") > positions
        )
        split_counts = np.ones(len(buckets), np.uint64)
        split_counts[skewed_indices] = self.parts[positions[skewed_indices]]
        return split_counts


def _assign_window_buckets(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's starting word index and the bucket of its minimiser."""
    ngram_size = max(window // 3, 1)
    minimisers = rolling_reduce(
        ngram_hashes(words.hashes(), ngram_size), window - ngram_size + 1, np.minimum
    )
    starts = window_starts(words.offsets, window)
    return starts, minimisers[starts].astype(np.int32)


def _find_skewed_buckets(
    texts: DataFrame, window: int, bucket_windows: int
) -> _SkewedBuckets:
    def sample_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            _, buckets = _assign_window_buckets(Words.of(batch["text"]), window)
            yield pa.record_batch({"bucket": buckets[::_SAMPLE_STRIDE]})

    skewed_buckets = (
        texts.select("text")
        .mapInArrow(sample_buckets, "bucket int")
        .groupBy("bucket")
        .agg(
            *named_aggregates(
                parts=f"ceil(count(*) * {_SAMPLE_STRIDE} / {bucket_windows})"
            )
        )
        .where("parts > 1")
        .orderBy(F.desc("parts"))
        .limit(_MAX_SKEWED_BUCKETS)
        .toArrow()
        .sort_by("bucket")
    )
    return _SkewedBuckets(
        skewed_buckets["bucket"].to_numpy(), skewed_buckets["parts"].to_numpy()
    )


def _extract_super_kmers(
    batches: Iterable[pa.RecordBatch],
    window: int,
    crowds: _SkewedBuckets,
    wave: int,
    waves: int,
) -> Iterator[pa.RecordBatch]:
    """Yield this wave's super-k-mers (runs of windows sharing a bucket), salting skewed buckets by id and position."""
    for batch in chunk_batches(batches):
        words = Words.of(batch["text"])
        starts, buckets = _assign_window_buckets(words, window)
        first, last = find_runs(buckets, starts - np.arange(len(starts)))
        in_wave = buckets[first] % waves == wave
        buckets, starts, stops = (
            buckets[first[in_wave]],
            starts[first[in_wave]],
            starts[last[in_wave]] + window,
        )

        rows = owners(words.offsets, starts)
        spaced = words.spaced()
        ids = batch["id"].to_numpy()[rows]
        positions = starts - words.offsets[rows]
        split_counts = crowds.parts_of(buckets)
        salts = (
            mix64(mix64(ids.view(np.uint64)) + positions.view(np.uint64)) % split_counts
        )
        yield pa.record_batch(
            {
                "bucket": buckets + salts.astype(np.int32),
                "crowded": split_counts > 1,
                "id": ids,
                "version": batch["version"].take(rows),
                "start": positions,
                "words": spaced.slices(
                    spaced.offsets[starts], spaced.offsets[stops]
                ).to_arrow(),
            }
        )


def _find_duplicate_windows(
    buckets: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans duplicated under a smaller id, then the unresolved windows of skewed buckets with their text."""
    words = Words.of(buckets["words"])
    starts = window_starts(words.offsets, window)
    rows = np.repeat(np.arange(len(buckets)), words.counts() - window + 1)

    def get_window_texts(window_indices: np.ndarray) -> pa.Array:
        positions = starts[window_indices]
        return words.texts.slices(
            words.starts[positions], words.stops[positions + window - 1]
        ).to_arrow()

    def build_match_batch(
        first: np.ndarray, last: np.ndarray, window_texts: pa.Array
    ) -> pa.RecordBatch:
        base_offsets = (
            buckets["start"].to_numpy()[rows[first]] - words.offsets[rows[first]]
        )
        return pa.record_batch(
            {
                **{name: buckets[name].take(rows[first]) for name in DOC_KEY},
                "start": base_offsets + starts[first],
                "stop": base_offsets + starts[last] + window,
                "words": window_texts,
            }
        )

    # Find candidate duplicates by sorting on the hash, then compare bytes to rule out collisions.
    candidates = duplicate_indices(ngram_hashes(words.hashes(), window)[starts])
    window_codes = get_window_texts(candidates).dictionary_encode().indices.to_numpy()
    ids = buckets["id"].to_numpy()[rows[candidates]]
    min_ids = np.full(len(candidates), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, window_codes, ids)
    duplicates = candidates[ids > min_ids[window_codes]]

    first, last = find_runs(
        starts[duplicates] - np.arange(len(duplicates)), rows[duplicates]
    )
    yield build_match_batch(
        duplicates[first], duplicates[last], pa.nulls(len(first), pa.binary())
    )

    unresolved = buckets["crowded"].to_numpy(zero_copy_only=False)[rows]
    unresolved[duplicates] = False
    unresolved = np.flatnonzero(unresolved)
    yield build_match_batch(unresolved, unresolved, get_window_texts(unresolved))


def _find_repeated_spans(
    texts: DataFrame, window: int, waves: int, bucket_windows: int
) -> DataFrame:
    def find_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in rebatch_by_key(batches, "bucket"):
            yield from _find_duplicate_windows(buckets, window)

    def run_wave(wave: int) -> DataFrame:
        extract = partial(
            _extract_super_kmers,
            window=window,
            crowds=skewed_buckets,
            wave=wave,
            waves=waves,
        )
        bucketed = spread(
            texts.mapInArrow(extract, _SUPER_KMER_SCHEMA), "bucket"
        ).sortWithinPartitions("bucket")
        return checkpoint_frame(bucketed.mapInArrow(find_matches, _MATCH_SCHEMA))

    skewed_buckets = _find_skewed_buckets(texts, window, bucket_windows)
    matches = reduce(DataFrame.union, map(run_wave, range(waves)))

    # Each split of a skewed bucket kept its own earliest occurrences, so deduplicate across splits.
    unresolved = matches.where("words IS NOT NULL")
    min_ids = unresolved.groupBy("words").agg(*named_aggregates(earliest="min(id)"))
    duplicates = join_per_key(unresolved, min_ids, ["words"]).where("id > earliest")
    return (
        matches.where("words IS NULL")
        .unionByName(duplicates.drop("earliest"))
        .drop("words")
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = Words.of(texts)
    removed_spans = Spans.merged(spans, words.offsets)
    # Extend each span over its trailing whitespace, up to the next word or the end of the text.
    next_word_starts = np.append(words.starts, len(words.texts.data))[
        removed_spans.stops
    ]
    stops = np.minimum(next_word_starts, words.texts.offsets[removed_spans.rows + 1])
    deduped_texts = Spans(
        words.texts.offsets,
        removed_spans.rows,
        words.starts[removed_spans.starts],
        stops,
    ).cut_from(words.texts)
    return make_struct_array(
        kept=deduped_texts.to_arrow(),
        n_words=words.counts(),
        n_removed=removed_spans.covered(),
        spans=removed_spans.to_arrow(),
    )


def remove_duplicate_passages(
    docs: DataFrame, window: int = 13, waves: int = 2, bucket_windows: int = 20_000
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are compared without normalization, and windows are matched against the original input. ``text`` is
    replaced by the remaining text with its whitespace preserved; ``n_words``, ``n_removed`` and ``removed_spans``
    (word offsets) are added. Null texts, texts shorter than a window and repeats within a document are left
    unchanged, and rows with the same id are not deduplicated against each other. See ``corpus`` for other edge cases.

    Buckets are processed in ``waves`` passes, each of which scans the corpus once and needs shuffle space
    only for its own buckets. A bucket with more than ``bucket_windows`` windows is split across tasks.
    """
    if min(window, waves, bucket_windows) < 1:
        raise ValueError("window, waves and bucket_windows must be positive")

    @F.arrow_udf(f"kept binary, n_words long, n_removed long, spans {SPAN_LIST_TYPE}")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return apply_in_chunks(_remove_spans, texts, spans)

    docs_with_spans = with_spans(
        docs,
        _find_repeated_spans(select_keyed_text(docs), window, waves, bucket_windows),
    )
    return unpack_rows(
        docs_with_spans.withColumn(
            "cut", mark_nondeterministic(remove_spans_udf)("row.text", "spans")
        ),
        text="if(row.text IS NULL, NULL, string(cut.kept))",
        n_words="cut.n_words",
        n_removed="cut.n_removed",
        removed_spans="cut.spans",
    )


def seen_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and SHA-256 after removing 13-word windows found in earlier documents."""
    # Single spaces need no normalization, and skipping them avoids most replacements.
    normalized_text_expr = (
        r"trim(regexp_replace(coalesce(text, ''), r'\s{2,}|[\t-\r]', ' '))"
    )
    return remove_duplicate_passages(
        read_table(spark, data_dir, "documents"), window=13
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({normalized_text_expr}, 256) AS kept_sha256",
    )
