"""Score text quality with supervised subword embeddings (Joulin et al., 2017).

Each word and each of its character n-grams is hashed into a fixed-size table of learned embeddings.
A text is represented by its mean embedding, which a softmax layer maps to label probabilities.
"""

from functools import partial
from itertools import chain, islice, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.llm.arrays import (
    ngram_hashes,
    lengths_to_offsets,
    pieces,
    apply_in_chunks,
    concat_ranges,
    find_runs,
)
from citewell.llm.corpus import (
    in_fold,
    repartition_texts,
    pack_rows,
    read_table,
    unpack_rows,
)
from citewell.llm.samples import SampleLimits, collect_sample, sample_rows
from citewell.llm.steps import mark_nondeterministic
from citewell.llm.words import Words

NGRAM_LENGTHS = (2, 3, 4)

# Two reserved embeddings capture signals that a bag of words misses. _END counts once per text, so it
# has more weight in short texts; _ECHO counts for each word that repeats the previous word.
_END, _ECHO = _MARKERS = range(2)


class _Features(NamedTuple):
    """Features of a batch: word IDs (``kinds``), their embedding indices (``slots``) and repeat weights (``echoes``)."""

    word_offsets: np.ndarray
    kinds: np.ndarray
    kind_offsets: np.ndarray
    slots: np.ndarray
    echoes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, num_embeddings: int) -> Self:
        words = Words.of(texts)
        hashes = words.hashes()
        word_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        vocab_positions = np.zeros(word_ids.max(initial=-1) + 1, np.int64)
        vocab_positions[word_ids] = np.arange(len(word_ids))

        # Decode each distinct word once, with spaces as word boundary markers.
        vocab_text = words.texts.slices(
            words.starts[vocab_positions], words.stops[vocab_positions]
        )
        vocab_text = (
            np.insert(vocab_text.data, vocab_text.offsets, ord(" "))
            .tobytes()
            .decode(errors="replace")
        )
        code_points = np.frombuffer(vocab_text.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        boundaries = np.flatnonzero(code_points == ord(" "))

        ngram_counts = [
            np.maximum(np.diff(boundaries) + 2 - length, 0) for length in NGRAM_LENGTHS
        ]
        feature_offsets = lengths_to_offsets(1 + sum(ngram_counts))
        feature_ids = np.zeros(feature_offsets[-1], np.uint64)
        feature_ids[feature_offsets[:-1]] = hashes[vocab_positions]
        write_offsets = feature_offsets[:-1] + 1
        for length, count in zip(NGRAM_LENGTHS, ngram_counts, strict=True):
            feature_ids[concat_ranges(write_offsets, count)] = ngram_hashes(
                code_points, length
            )[concat_ranges(boundaries[:-1], count)]
            write_offsets = write_offsets + count
        feature_ids = (
            (feature_ids >> 32) * (num_embeddings - len(_MARKERS)) >> 32
        ).view(np.int64) + len(_MARKERS)

        rows = np.repeat(np.arange(len(texts)), words.counts())
        first, last = find_runs(word_ids, rows)
        repeat_weights = np.bincount(
            rows[first],
            (last - first) * np.diff(feature_offsets)[word_ids[first]],
            len(texts),
        )
        return cls(
            words.offsets, word_ids, feature_offsets, feature_ids, repeat_weights
        )

    def _per_text(self, vocab_values: np.ndarray) -> np.ndarray:
        rows = np.repeat(np.arange(len(self.echoes)), np.diff(self.word_offsets))
        return np.bincount(rows, vocab_values[self.kinds], len(self.echoes))

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average ``values`` (one per embedding) over the features of each text."""
        sums = self._per_text(
            np.add.reduceat(values[self.slots], self.kind_offsets[:-1])
        )
        counts = self._per_text(np.diff(self.kind_offsets))
        return (sums + values[_END] + self.echoes * values[_ECHO]) / (
            counts + 1 + self.echoes
        )

    def bags(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's distinct embedding indices and their weights in its mean embedding."""
        bags, sizes = [], np.diff(self.kind_offsets)
        for (start, stop), repeat_weight in zip(
            pairwise(self.word_offsets), self.echoes, strict=True
        ):
            word_ids = self.kinds[start:stop]
            feature_ids, counts = np.unique_counts(
                self.slots[concat_ranges(self.kind_offsets[word_ids], sizes[word_ids])]
            )
            feature_ids = np.append(feature_ids, [_END, _ECHO])
            counts = np.append(counts, [1, repeat_weight])
            bags.append(
                (
                    feature_ids.astype(np.int32),
                    (counts / counts.sum()).astype(np.float32),
                )
            )
        return bags


class QualityModel(NamedTuple):
    """Binary classifier with ``embeddings`` indexed by (feature, dimension) and ``outputs`` by (label, dimension)."""

    embeddings: np.ndarray
    outputs: np.ndarray

    def margins(self) -> np.ndarray:
        """Return each embedding's logit margin for label 1. Both layers are linear, so scoring can average these."""
        return self.embeddings @ (self.outputs[1] - self.outputs[0])

    def learn(
        self,
        feature_ids: np.ndarray,
        weights: np.ndarray,
        label: int,
        learning_rate: float,
    ) -> None:
        """Apply one SGD step on the cross-entropy loss of a single text."""
        vectors = self.embeddings.take(feature_ids, axis=0)
        mean = weights @ vectors
        logits = self.outputs @ mean
        errors = np.exp(logits - np.logaddexp(*logits))
        errors[label] -= 1
        # Scale the update so that the step in the mean embedding is independent of the number of features.
        self.embeddings[feature_ids] = vectors - np.outer(
            weights * (learning_rate / (weights @ weights)), errors @ self.outputs
        )
        self.outputs[:] -= learning_rate * np.outer(errors, mean)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    num_embeddings: int = 1 << 18,
    embedding_dim: int = 8,
    num_steps: int = 10_000,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> QualityModel:
    """Train the model on the texts in ``docs`` that ``labels`` (``doc_id``, ``quality``) marks 0 or 1.

    Training uses a uniform sample of the labelled rows, capped by ``limits``. Other label values and labels
    without a document are ignored. Duplicate rows and labels count each time, so conflicting labels pull a
    text's score towards 0.5. With no training data, the model scores every text 0.5.
    """
    valid_labels = labels.where("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS label"
    )
    sampled_labels = (
        sample_rows(valid_labels, limits, balanced=False)
        .orderBy("draw", "label")
        .limit(limits.rows)
    )
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    sample = collect_sample(texts.join(F.broadcast(sampled_labels), "doc_id"), limits)
    texts, targets = sample["text"].combine_chunks(), sample["label"].to_pylist()
    bags = [
        bag
        for rows in pieces(texts)
        for bag in _Features.of(texts[rows], num_embeddings).bags()
    ]

    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.zeros((num_embeddings, embedding_dim), np.float32),
        rng.normal(0, embedding_dim**-0.5, (2, embedding_dim)).astype(np.float32),
    )
    epochs = (rng.permutation(len(bags)) for _ in range(num_steps))
    for step, index in enumerate(islice(chain.from_iterable(epochs), num_steps)):
        model.learn(
            *bags[index], targets[index], learning_rate * (1 - step / num_steps)
        )
    return model


def _predict_scores(margins: np.ndarray, texts: pa.Array) -> pa.Array:
    return pa.array(
        0.5 + 0.5 * np.tanh(_Features.of(texts, len(margins)).means(margins) / 2)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, computed from the full text and no other input.

    A null or empty text is scored by the end-of-text embedding alone. See ``corpus`` for other edge cases.
    """
    margins = model.margins()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(partial(_predict_scores, margins), texts)

    scored = pack_rows(repartition_texts(docs)).withColumn(
        "score", mark_nondeterministic(score)("row.text")
    )
    return unpack_rows(scored, score="score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on four of five folds, marking the remaining fold ``held_out``."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(5, 0)
    model = train_quality_model(docs, labels.where(~held_out))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.3D) AS predicted"),
    )
