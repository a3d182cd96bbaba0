"""Classify crawled pages as good or bad, training on labelled documents with built-in Spark functions.

A term's weight is the fraction of documents containing it that are bad, smoothed towards the overall rate. A text
is scored by its highest-weighted term, so a single low-quality signal is never diluted by ordinary words.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citewell.functions.sql import literal, named_aggregates
from citewell.llm.corpus import in_fold, repartition_texts
from citewell.llm.samples import SampleLimits, sample_rows
from citewell.llm.steps import checkpoint_frame
from citewell.sources.scratch import discard

# Upper limits on the labelled documents read for training and the terms kept in the model.
TRAINING_ROWS = 10_000
MAX_MODEL_TERMS = 50_000
# A text is classified as bad if any term's weight exceeds this threshold.
BAD_WEIGHT_THRESHOLD = 0.6

_PRIOR_PSEUDOCOUNT = 10
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;"


def _extract_terms(texts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per distinct ``term`` in each text: words, symbol runs, and length and lexical diversity buckets."""
    tokens = (
        r"regexp_extract_all(lower(text), r'[\p{L}\p{M}]++|[^\p{L}\p{M}\p{N}\s]++', 0)"
    )
    diversity_bucket = "(10L * size(kinds) DIV (size(tokens) + 1))"
    bucket_terms = f"array('length ' || floor(log2(size(tokens) + 1)), 'variety ' || {diversity_bucket})"
    return (
        texts.selectExpr(*columns, f"{tokens} AS tokens")
        .selectExpr("*", "array_distinct(tokens) AS kinds")
        .selectExpr(
            "* EXCEPT (tokens, kinds)",
            f"explode_outer(if(size(kinds) > 0, kinds || {bucket_terms}, NULL)) AS term",
        )
    )


def _to_binary_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.where("quality IN (0, 1) OR toxic IN (0, 1)")
    return valid_labels.selectExpr(
        "doc_id", "int(quality <=> 0 OR toxic <=> 1) AS label"
    )


def learn_term_weights(
    docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Learn the ``weight`` of each ``term`` that indicates a bad text, from a uniform sample of up to ``max_rows`` labels.

    A document is bad if ``labels`` gives it ``quality`` 0 or ``toxic`` 1. Rows with neither label and labels without a
    document are ignored; duplicates count each time. With no labels the result is empty, so no text is classified as bad.
    """
    sampled_labels = (
        sample_rows(_to_binary_labels(labels), SampleLimits(max_rows), balanced=False)
        .orderBy("draw", "label")
        .limit(max_rows)
    )
    sample = checkpoint_frame(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )
    (prior,) = sample.selectExpr("least(avg(label), 0.5D)").first()
    weights = checkpoint_frame(
        _extract_terms(repartition_texts(sample), "label")
        .groupBy("term")
        .agg(
            *named_aggregates(
                weight=f"(sum(label) + {_PRIOR_PSEUDOCOUNT * prior}D) / (count(*) + {_PRIOR_PSEUDOCOUNT})"
            )
        )
        .where(f"weight > {BAD_WEIGHT_THRESHOLD} AND term IS NOT NULL")
        .orderBy(F.desc("weight"), "term")
        .limit(MAX_MODEL_TERMS)
    )
    discard(sample)
    return weights


def _classify_texts(
    texts: DataFrame, weights: DataFrame, *key_columns: str
) -> DataFrame:
    weighted_terms = _extract_terms(texts, *key_columns).join(
        F.broadcast(weights), "term", "left"
    )
    return weighted_terms.groupBy(*key_columns).agg(
        *named_aggregates(bad="if(count(term) > 0, count(weight) > 0, NULL)")
    )


def label_pages(pages: DataFrame, weights: DataFrame) -> DataFrame:
    """Classify the full visible text of ``html`` with weights from ``learn_term_weights``, returning ``url`` and ``bad``.

    ``bad`` is null for a page with no visible words or symbols. Rows with the same URL and HTML are deduplicated.
    """
    visible_text = f"regexp_replace(html, {literal(_MARKUP_PATTERN)}, ' ') AS text"
    texts = repartition_texts(pages.select("url", "html")).selectExpr(
        "url", "xxhash64(html) AS version", visible_text
    )
    return _classify_texts(texts, weights, "url", "version").drop("version")


def held_out_accuracy(
    docs: DataFrame, labels: DataFrame, num_folds: int = 4
) -> float | None:
    """Return the accuracy on one held-out fold of the labelled documents, after training on the other folds."""
    held_out = in_fold(num_folds, 0)
    texts = docs.select("doc_id", "text").join(
        _to_binary_labels(labels.where(held_out)), "doc_id"
    )
    predictions = _classify_texts(
        texts, learn_term_weights(docs, labels.where(~held_out)), "doc_id", "label"
    )
    return predictions.selectExpr("avg(int(int(bad) = label))").first()[0]
