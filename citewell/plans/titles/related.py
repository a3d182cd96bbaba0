"""Recommend related works by the cosine similarity of their titles' TF-IDF vectors."""

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.text import StopWords
from citewell.operators.neighbours import nearest_neighbours
from citewell.operators.numbering import add_row_ids
from citewell.operators.tfidf import compute_term_frequencies, join_vocabulary
from citewell.plans.titles.terms import english_titles
from citewell.sources.control import newest
from citewell.sources.inputs import Inputs


def find_similar_titles(
    works: DataFrame,
    stop_words: StopWords,
    wanted: DataFrame | None = None,
    limit: int = 5,
    **search_options: float,
) -> DataFrame:
    """Return the most similar English works for each English work whose id is in ``wanted`` (all by default).

    ``search_options`` are passed to ``nearest_neighbours``; if none are given, the result is exact.
    """
    titles = english_titles(works, "id", "lang")
    if wanted is None:
        titles = titles.selectExpr("*", "true AS is_query")
    else:
        titles = titles.join(
            wanted.selectExpr("id", "true AS is_query").distinct(), "id", "left"
        )
    titles = add_row_ids(titles, "number", order="id")

    frequencies, vocabulary = compute_term_frequencies(
        titles.drop("id"), ["lang"], stop_words.general
    )
    if wanted is None:
        vocabulary = vocabulary.selectExpr("*", "true AS is_asked")
    else:
        query_terms = (
            frequencies.where("is_query")
            .selectExpr("lang", "term", "true AS is_asked")
            .distinct()
        )
        vocabulary = vocabulary.join(
            query_terms.hint("merge"), ["lang", "term"], "left"
        )
    vocabulary = add_row_ids(vocabulary.drop("lang"), "code")
    entry_count = vocabulary.selectExpr("coalesce(sum(df), 0)").first()[0]

    weights = join_vocabulary(frequencies, vocabulary, entry_count).selectExpr(
        "number AS doc",
        "if(is_asked, code, NULL) AS term",
        "df",
        "tf * idf AS weight",
        "is_query",
    )
    return (
        nearest_neighbours(weights, limit, entries=entry_count, **search_options)
        .join(titles.where("is_query").selectExpr("number AS doc", "id"), "doc")
        .join(titles.selectExpr("number AS other", "id AS related_id"), "other")
        .select("id", "rank", "related_id", "similarity")
    )


def related_titles_for_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top five works by title similarity for each English work in the latest batch."""
    inputs = Inputs(spark, data_dir)
    return find_similar_titles(
        inputs.works, inputs.stop_words, wanted=newest(inputs.landed_works)
    )


def approx_related_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five works with a title similarity of at least 0.3 for every English work.

    A true nearest neighbour may be replaced by a less similar one, but each work's similarities are
    guaranteed to sum to at least 91% of the optimal total.
    """
    inputs = Inputs(spark, data_dir)
    return find_similar_titles(
        inputs.works, inputs.stop_words, at_least=0.3, accuracy=0.7, total_accuracy=0.91
    )
