"""TF-IDF over title bigrams and trigrams, computed for multiple corpora at once.

A corpus is the set of n documents with the same values in the corpus columns. Its vocabulary contains
the terms that occur in at least two and at most half of its documents. A term's weight in a document
is tf * (ln((1+n)/(1+df)) + 1), and each document's vocabulary weights are L2-normalized.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from citewell.functions.sql import named_aggregates
from citewell.functions.text import StopWords, contains_any_word, ngrams, words
from citewell.operators.joins import join_per_key
from citewell.operators.numbering import add_row_ids
from citewell.operators.parallelism import get_task_count_for_rows, repartition_if_small
from citewell.operators.ranking import top_n_per_group
from citewell.sources.scratch import materialize

MIN_DOCUMENTS = 2
MAX_DOCUMENT_SHARE = 0.5

_ENTRIES_PER_TASK = 1_000_000
_ENTRIES_PER_TILE = 100_000


def extract_terms(documents: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Replace the ``title`` column with a ``terms`` array of its n-grams, keeping duplicates."""
    tokens = words("title", without=stop_words, min_length=2)
    tokenized = repartition_if_small(documents).selectExpr(
        "* EXCEPT (title)", f"{tokens} AS tokens"
    )
    return tokenized.selectExpr("* EXCEPT (tokens)", f"{ngrams('tokens')} AS terms")


def _count_terms(documents: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Count terms within each document's row by run-length encoding its sorted term array."""
    sorted_terms = extract_terms(documents, stop_words).selectExpr(
        "* EXCEPT (terms)", "sort_array(terms) AS terms"
    )
    run_ends = "transform(terms, (term, index) -> if(term = get(terms, index + 1), 0, index + 1))"
    return sorted_terms.selectExpr(
        "*", f"array_remove({run_ends}, 0) AS ends"
    ).selectExpr(
        "* EXCEPT (terms, ends)",
        """transform(ends, (run_end, run) -> named_struct(
               'term', terms[run_end - 1], 'tf', run_end - coalesce(get(ends, run - 1), 0))) AS terms""",
    )


def compute_term_frequencies(
    documents: DataFrame, corpus_cols: Sequence[str], stop_words: Iterable[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the per-document term frequencies (doc, term, tf) and the vocabulary (term, df, idf).

    Both DataFrames include the corpus columns; the first also keeps any other document columns.
    """
    term_counts = add_row_ids(_count_terms(documents, stop_words), "doc")
    frequencies = term_counts.selectExpr("* EXCEPT (terms)", "inline(terms)")
    corpus_sizes = term_counts.groupBy(*corpus_cols).agg(
        *named_aggregates(n="count(*)")
    )
    doc_frequencies = (
        frequencies.groupBy(*corpus_cols, "term")
        .agg(*named_aggregates(df="count(*)"))
        .where(f"df >= {MIN_DOCUMENTS}")
    )
    vocabulary = (
        join_per_key(doc_frequencies, corpus_sizes, corpus_cols)
        .where(f"df <= n * {MAX_DOCUMENT_SHARE}D")
        .selectExpr(*corpus_cols, "term", "df", "ln((1 + n) / (1 + df)) + 1 AS idf")
    )
    return frequencies, vocabulary


def join_vocabulary(
    frequencies: DataFrame, vocabulary: DataFrame, entries: int
) -> DataFrame:
    """Join one corpus's term frequencies to its stored vocabulary, whose ``df`` values sum to ``entries``.

    A shuffle hash join keeps a bounded partition of the vocabulary in each task and streams the document terms,
    avoiding sorts and spills. Frequent terms are salted to spread their rows across several tasks.
    """
    num_partitions = get_task_count_for_rows(
        frequencies.sparkSession, entries, _ENTRIES_PER_TASK
    )
    with_tile_counts = vocabulary.selectExpr(
        "*", f"ceil(df / {_ENTRIES_PER_TILE}) AS tiles"
    )
    skewed_terms = with_tile_counts.where("tiles > 1").select("term", "tiles")
    salted_frequencies = frequencies.join(
        skewed_terms.hint("broadcast"), "term", "left"
    ).selectExpr("* EXCEPT (tiles)", "coalesce(pmod(hash(doc), tiles), 0) AS tile")
    replicated_vocabulary = with_tile_counts.selectExpr(
        "* EXCEPT (tiles)", "explode(sequence(0, tiles - 1)) AS tile"
    )
    join_keys = ["term", "tile"]
    build_side = replicated_vocabulary.repartition(num_partitions, *join_keys).hint(
        "shuffle_hash"
    )
    return (
        salted_frequencies.repartition(num_partitions, *join_keys)
        .join(build_side, join_keys)
        .drop("tile")
    )


def compute_term_scores(
    documents: DataFrame, corpus_cols: Sequence[str], stop_words: Iterable[str]
) -> DataFrame:
    """Compute df, occurrences, idf and score (the sum of normalized weights) per corpus and vocabulary term."""
    frequencies, vocabulary = compute_term_frequencies(
        documents.selectExpr(*corpus_cols, "title"), corpus_cols, stop_words
    )
    weights = frequencies.join(
        materialize(vocabulary), [*corpus_cols, "term"]
    ).selectExpr(
        "*",
        "tf * idf / sqrt(sum(tf * idf * tf * idf) OVER (PARTITION BY doc)) AS weight",
    )
    return weights.groupBy(*corpus_cols, "term").agg(
        *named_aggregates(
            df="count(*)", occurrences="sum(tf)", idf="max(idf)", score="sum(weight)"
        )
    )


def get_top_terms(
    documents: DataFrame, corpus_cols: Sequence[str], stop_words: StopWords, limit: int
) -> DataFrame:
    """Return each corpus's top terms (rank, term, df, score), excluding those with academic stop words.

    Scores are compared at six decimal places so that floating-point summation order cannot break ties.
    """
    scores = compute_term_scores(documents, corpus_cols, stop_words.general)
    eligible = scores.where(f"NOT {contains_any_word('term', stop_words.academic)}")
    ranked = top_n_per_group(
        eligible, corpus_cols, ["round(score, 6) DESC", "term"], limit
    )
    return ranked.selectExpr(*corpus_cols, "rank", "term", "df", "score")
