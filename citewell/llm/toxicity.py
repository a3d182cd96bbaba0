"""Score text toxicity with a factorization machine over hashed terms.

The terms of a text are its lowercased words and their prefixes, which approximate stems in any language. Each
term has one binary feature for presence and another for repetition, so a single insult is not diluted in a long text.
If the labels show that a term also occurs in non-toxic texts by chance, a third feature indicates whether it is dense
in the text. Pairwise feature interactions have their own weights: an insult together with the name of a group can be
toxic even if neither is alone.

Term counting and feature selection run in Spark over the labelled texts. The texts stay on the executors; the
model is fitted on a matrix with one bit per feature and text.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.functions.sql import named_aggregates
from citewell.llm.arrays import (
    ByteStrings,
    chunk_batches,
    mix64,
    apply_in_chunks,
    find_runs,
)
from citewell.llm.corpus import (
    UNSPACED_SCRIPTS,
    in_fold,
    repartition_texts,
    pack_rows,
    read_table,
    unpack_rows,
)
from citewell.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from citewell.llm.samples import SampleLimits, sample_rows
from citewell.llm.steps import mark_nondeterministic, checkpoint_frame
from citewell.llm.words import Words
from citewell.sources.control import collect_small, collect_distinct_values
from citewell.sources.scratch import discard

PREFIX_LENGTHS = (4, 5, 6, 7, 8)
# A term is dense in a text if it averages at least one occurrence per this many words.
DENSE_WORDS = 256

_SLOT_BITS = 32
# The two lowest bits of a term's hash slot are zero, reserved for its repetition and density feature flags.
_AGAIN, _DENSE = 1, 2
_FLAG_MASK = _AGAIN | _DENSE
_NO_TERM = -1
# Critical value at p = 0.001 for the likelihood-ratio test of independence between a term and the label.
_CHI2_CRITICAL_VALUE = 10.83


class TrainingLimits(NamedTuple):
    """Limits on sampled training ``rows`` and on discriminative (``telling``) and ``frequent`` term features.

    Frequent terms are included even if not predictive alone, since their interactions may be. Training holds one
    bit per row and feature in memory, 10 MB by default, regardless of corpus size and text length.
    """

    rows: int = 40_000
    telling: int = 1920
    frequent: int = 128


class ToxicityModel(NamedTuple):
    """A fitted factorization ``machine`` and the hash ``slots`` of its features, in feature index order."""

    slots: pa.Array
    machine: FactorizationMachine


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's row index and vocabulary id, and the term slots per id. Short words lack some prefixes."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), rf"([{UNSPACED_SCRIPTS}])|[^\pL\pM\pN ]+", r" \1 "
    )
    words = Words.of(normalized)
    hashes = words.hashes()
    vocab_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    unique_indices = np.zeros(vocab_ids.max(initial=-1) + 1, np.int64)
    unique_indices[vocab_ids] = np.arange(len(vocab_ids))

    starts = words.starts[unique_indices]
    prefixes = words.texts.eights()[starts]
    lengths = words.stops[unique_indices] - starts
    term_hashes = np.stack(
        [
            hashes[unique_indices],
            *(mix64(prefixes << 8 * (8 - size)) for size in PREFIX_LENGTHS),
        ],
        axis=1,
    )
    slots = (term_hashes >> 64 - _SLOT_BITS).view(np.int64) & ~_FLAG_MASK
    slots[lengths[:, None] < (0, *PREFIX_LENGTHS)] = _NO_TERM
    return np.repeat(np.arange(len(texts)), words.counts()), vocab_ids, slots


def _find_active_slots(
    texts: pa.Array, feature_slots: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and slot of each active feature, skipping terms with no slot in ``feature_slots`` if given."""
    rows, vocab_ids, slots = _hash_terms(texts)
    term_mask = slots != _NO_TERM
    if feature_slots is not None:
        is_selected = pc.is_in(
            slots.ravel(), pc.bit_wise_and(feature_slots, ~_FLAG_MASK)
        )
        term_mask = is_selected.to_numpy(zero_copy_only=False).reshape(slots.shape)
    word_indices, term_indices = np.nonzero(term_mask[vocab_ids])
    pairs = np.sort(
        rows[word_indices] << _SLOT_BITS | slots[vocab_ids[word_indices], term_indices]
    )
    first, last = find_runs(pairs)
    pairs, counts = pairs[first], last - first + 1
    is_dense = counts * DENSE_WORDS >= np.bincount(rows)[pairs >> _SLOT_BITS]
    return np.divmod(
        np.concatenate([pairs, pairs[counts > 1] | _AGAIN, pairs[is_dense] | _DENSE]),
        1 << _SLOT_BITS,
    )


def _build_presence_matrix(slots: pa.Array, texts: pa.Array) -> np.ndarray:
    """Return a boolean matrix indicating which ``slots`` are active in each text."""
    rows, active_slots = _find_active_slots(texts, slots)
    presence = np.zeros((len(texts), len(slots) + 1), bool)
    presence[rows, pc.index_in(active_slots, slots).fill_null(-1).to_numpy()] = True
    return presence[:, :-1]


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each slot's document frequency per batch, overall (``texts``) and among toxic texts (``toxic``)."""
    for batch in batches:
        slot_label_keys = []
        for chunk in chunk_batches([batch]):
            rows, slots = _find_active_slots(chunk["text"])
            slot_label_keys.append(2 * slots + chunk["label"].to_numpy()[rows])
        slots, labels = np.divmod(np.sort(np.concatenate(slot_label_keys)), 2)
        first, last = find_runs(slots)
        yield pa.record_batch(
            {
                "slot": slots[first],
                "texts": last - first + 1,
                "toxic": np.add.reduceat(labels, first),
            }
        )


def _entropy(toxic: str, texts: str) -> str:
    """Build a SQL expression for the total log loss of the best constant prediction, given toxic and total counts."""
    log_terms = [
        f"({count}) * ln(greatest({count}, 1))"
        for count in (texts, toxic, f"{texts} - ({toxic})")
    ]
    return f"({' - '.join(log_terms)})"


def _select_feature_slots(sample: DataFrame, limits: TrainingLimits) -> pa.Array:
    text_count, toxic_count = map(
        str, sample.selectExpr("count(*)", "count_if(label = 1)").first()
    )
    entropy_present = _entropy("toxic", "texts")
    entropy_absent = _entropy(f"{toxic_count} - toxic", f"{text_count} - texts")
    term_stats = checkpoint_frame(
        sample.mapInArrow(_count_terms, "slot long, texts long, toxic long")
        .groupBy("slot")
        .agg(*named_aggregates(texts="sum(texts)", toxic="sum(toxic)"))
        .where("texts > 1")
        .selectExpr(
            "slot",
            "texts",
            f"round(2 * ({_entropy(toxic_count, text_count)} - {entropy_present} - {entropy_absent}), 6) AS ratio",
        )
    )
    presence_ratio_expr = f"max(if(slot & {_FLAG_MASK} = 0, ratio, 0)) OVER (PARTITION BY slot & {~_FLAG_MASK})"
    discriminative_terms = (
        term_stats.where(f"ratio >= {_CHI2_CRITICAL_VALUE}")
        .withColumn("of_occurring", F.expr(presence_ratio_expr))
        .where(f"slot & {_DENSE} = 0 OR ratio > of_occurring")
        .drop("of_occurring")
        .orderBy(F.desc("ratio"), "slot")
        .limit(limits.telling)
    )
    frequent_terms = (
        term_stats.where(f"slot & {_FLAG_MASK} = 0")
        .orderBy(F.desc("texts"), "slot")
        .limit(limits.frequent)
    )
    slots = collect_distinct_values(discriminative_terms.union(frequent_terms), "slot")
    discard(term_stats)
    return pa.array(slots, pa.int64())


def _pack_features(
    slots: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        bits = np.packbits(_build_presence_matrix(slots, chunk["text"]), axis=1)
        yield pa.record_batch(
            {"bits": [row.tobytes() for row in bits], "label": chunk["label"]}
        )


def _prior_log_odds(labels: DataFrame) -> float:
    """Return the prior log odds of label 1, with add-one smoothing to keep them finite."""
    counts = dict(collect_small(labels.groupBy("label").count()))
    return math.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: TrainingLimits = TrainingLimits(),
    schedule: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit the model on the full texts of ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Training uses at most ``limits.rows`` labelled rows and is independent of row order and partitioning. Each
    class contributes up to that many candidates, so a rare class retains about half of its rows or more, regardless
    of class imbalance. The bias is then corrected for the log odds shift from sampling (Prentice and Pyke, 1979).

    Other label values and labels without a matching document are ignored. Duplicate rows and labels each count, so
    conflicting labels move a text's score towards 0.5. With no training data, every text scores 0.5.
    """
    valid_labels = labels.where("toxic IN (0, 1)").selectExpr(
        "doc_id", "int(toxic) AS label"
    )
    candidates = sample_rows(valid_labels, SampleLimits(2 * limits.rows), balanced=True)
    sampled_labels = checkpoint_frame(
        candidates.orderBy("draw", "label").limit(limits.rows)
    )
    log_odds_shift = _prior_log_odds(sampled_labels) - _prior_log_odds(valid_labels)
    labelled_texts = checkpoint_frame(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )
    sample = repartition_texts(labelled_texts)

    slots = _select_feature_slots(sample, limits)
    features = checkpoint_frame(
        sample.mapInArrow(partial(_pack_features, slots), "bits binary, label int")
    )
    rows = (
        features.orderBy(F.xxhash64("bits"), "bits", "label")
        .limit(limits.rows)
        .toArrow()
    )
    discard(sampled_labels, labelled_texts, features)
    bits = ByteStrings.of(rows["bits"].combine_chunks()).data.reshape(
        len(rows), (len(slots) + 7) // 8
    )
    machine = fit_factorization_machine(
        bits, rows["label"].to_numpy().astype(np.float32), len(slots), schedule
    )
    return ToxicityModel(
        slots,
        machine._replace(bias=machine.bias - log_odds_shift) if len(rows) else machine,
    )


def _predict_scores(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    presence = _build_presence_matrix(model.slots, texts)
    is_active = presence.any(axis=0)
    machine = model.machine._replace(
        weights=model.machine.weights[is_active],
        factors=model.machine.factors[is_active],
    )
    return pa.array(machine.probabilities(presence[:, is_active].astype(np.float64)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``: the probability that the document is toxic, based only on its full text.

    Texts that are null, empty or have no known terms are scored from the bias alone. Case and punctuation are
    ignored, and in scripts without spaces each character is treated as a word. See ``corpus`` for other edge cases.
    """

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(partial(_predict_scores, model), texts)

    scored = pack_rows(repartition_texts(docs)).withColumn(
        "score", mark_nondeterministic(score_udf)("row.text")
    )
    return unpack_rows(scored, score="score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on two of three folds, marking the third ``held_out``."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(3, 1)
    model = train_toxicity_model(docs, labels.where(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.7D) AS predicted"),
    )
