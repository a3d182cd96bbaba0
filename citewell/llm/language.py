"""Byte-level language identification with a recurrent network trained on the corpus.

Each text is split into consecutive segments of the model's ``segment_bytes``, which are read in both directions.
The network predicts language probabilities for every byte, and these are averaged over the whole text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.llm.arrays import ByteStrings, concat_ranges, make_struct_array
from citewell.llm.corpus import (
    in_fold,
    repartition_texts,
    pack_rows,
    read_table,
    unpack_rows,
)
from citewell.llm.gru import PAD_SYMBOL, ByteGru, train
from citewell.llm.samples import SampleLimits, collect_sample, sample_rows
from citewell.llm.steps import mark_nondeterministic

UNDETERMINED = "und"
SEGMENT_BYTES = 64

_LETTER_PATTERN = r"r'\p{L}'"
_SEGMENTS_PER_UPDATE = 64
# Segments per batch, chosen so the arrays for one time step fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 512


def _build_padded_segments(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int
) -> np.ndarray:
    """Build a (position, segment) array of symbols, padding each segment from its stop offset onward."""
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < stops, data.take(positions, mode="clip"), np.intp(PAD_SYMBOL)
    )


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]
    network: ByteGru
    segment_bytes: int = SEGMENT_BYTES

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean probability per language, or all zeros for an empty or null text."""
        data, offsets = ByteStrings.of(texts)
        lengths = np.diff(offsets)
        segment_counts = -(-lengths // self.segment_bytes)
        rows = np.repeat(np.arange(len(texts)), segment_counts)
        starts = offsets[rows] + self.segment_bytes * concat_ranges(0, segment_counts)

        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(
            0, len(rows) if self.languages else 0, _INFERENCE_BATCH_SIZE
        ):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            segments = _build_padded_segments(
                data, starts[batch], offsets[rows[batch] + 1], self.segment_bytes
            )
            byte_probs = (
                self.network.probabilities(segments) * (segments != PAD_SYMBOL)[:, None]
            )
            np.add.at(sums, rows[batch], byte_probs.sum(axis=0).T)
        return np.minimum(sums / np.maximum(lengths, 1)[:, None], 1)


def _training_batches(
    texts: ByteStrings, labels: np.ndarray, length: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random segments, sampled evenly across languages. Some are truncated to mimic text endings."""
    sample_weights = 1 / np.bincount(labels)[labels]
    while True:
        rows = rng.choice(
            len(labels), _SEGMENTS_PER_UPDATE, p=sample_weights / sample_weights.sum()
        )
        starts = rng.integers(texts.offsets[rows], texts.offsets[rows + 1])
        stops = np.minimum(
            texts.offsets[rows + 1], starts + rng.integers(1, 8 * length, len(rows))
        )
        yield _build_padded_segments(texts.data, starts, stops, length), labels[rows]


def train_language_model(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(),
    hidden_size: int = 8,
    num_steps: int = 300,
    seed: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
) -> LanguageModel:
    """Train a GRU with ``hidden_size`` units per direction on the documents' ``text`` and ``lang`` columns.

    Training uses a sample bounded by ``limits``, with an equal quota per language. Rows with no language
    or no letters are excluded; if none remain, the model has no languages. The defaults suit a handful of
    languages; increase ``hidden_size`` and ``num_steps`` for more. Longer segments give each byte more
    context but waste more computation on padding for short texts.
    """
    labelled = docs.selectExpr("doc_id", "text", "lang AS label").where(
        "label IS NOT NULL"
    )
    sample = collect_sample(
        sample_rows(labelled, limits, balanced=True).where(
            f"text RLIKE {_LETTER_PATTERN}"
        ),
        limits,
    )
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)

    rng = np.random.default_rng(seed)
    network = ByteGru.untrained(hidden_size, len(languages), rng)
    if len(languages) > 1:
        texts = ByteStrings.of(sample["text"].combine_chunks())
        train(network, _training_batches(texts, labels, segment_bytes, rng), num_steps)
    return LanguageModel(tuple(languages), network, segment_bytes)


def _predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        # argmax selects the first column (UNDETERMINED) only when every language has zero probability.
        scores = np.column_stack([np.zeros(len(texts)), model.probabilities(texts)])
        names = pa.array([UNDETERMINED, *model.languages])
        return make_struct_array(
            language=names.take(scores.argmax(axis=1)), score=scores.max(axis=1)
        )

    text_or_empty = F.expr(f"if(row.text RLIKE {_LETTER_PATTERN}, row.text, '')")
    return pack_rows(repartition_texts(docs)).withColumn(
        "best", mark_nondeterministic(predict)(text_or_empty)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and ``score``, its probability.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the model has
    no languages. Ties go to the first language in code point order. Predictions depend only on the text.
    See ``corpus`` for other input edge cases.
    """
    return unpack_rows(
        _predict_languages(docs, model), lang_pred="best.language", score="best.score"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows, unchanged, whose text scores at least ``min_score`` for one of the model's languages.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(f"text RLIKE {_LETTER_PATTERN}")
    return unpack_rows(
        _predict_languages(docs, model).where(
            f"best.score > 0 AND best.score >= {min_score}"
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the quarter marked ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
