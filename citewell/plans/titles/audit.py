"""Audit how well the title index covers users' search words, to help maintain the word forms list."""

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.inflection import Inflection
from citewell.functions.sql import named_aggregates
from citewell.operators.joins import join_per_key
from citewell.plans.titles.index import refresh_title_index
from citewell.sources.inputs import Inputs
from citewell.sources.scratch import materialize
from citewell.sources.tables import Warehouse

# Range of prefix lengths to compare. Most irregular forms share a prefix with their base form.
SHORTEST_BEGINNING, LONGEST_BEGINNING = 4, 12


def _explode_prefixes(df: DataFrame, column: str) -> DataFrame:
    lengths_expr = (
        f"sequence({SHORTEST_BEGINNING}, least(length({column}), {LONGEST_BEGINNING}))"
    )
    return (
        df.where(f"length({column}) >= {SHORTEST_BEGINNING}")
        .selectExpr("*", f"explode({lengths_expr}) AS letters")
        .selectExpr("*", f"left({column}, letters) AS beginning")
    )


def _suggest_bases(words: DataFrame, postings: DataFrame) -> DataFrame:
    """Suggest the indexed base form sharing the longest prefix with each ``word``, breaking ties by highest work count.

    Base forms are deduplicated to one per prefix before the join, so a common prefix causes no fan-out.
    """
    base_counts = postings.groupBy("base").agg(*named_aggregates(works="count(*)"))
    top_bases = (
        _explode_prefixes(base_counts, "base")
        .groupBy("beginning")
        .agg(*named_aggregates(base="min(struct(-works, base)).base"))
    )
    return (
        join_per_key(_explode_prefixes(words, "word"), top_bases, ["beginning"], "left")
        .groupBy("word")
        .agg(
            *named_aggregates(
                suggested_base="max_by(base, letters) FILTER (WHERE base IS NOT NULL)"
            )
        )
    )


def audit_search_words(
    searches: DataFrame, postings: DataFrame, inflection: Inflection
) -> DataFrame:
    """Return one row per ``word`` in the searches' ``keyword`` column, checked against a title index's ``postings``.

    ``searches`` counts the searches containing the word, and ``works`` counts the works that match it in any inflection.
    ``is_listed`` flags whether it appears in the word forms list. An unmatched word may have a ``suggested_base`` to
    list it under. Null keywords and stop words are excluded, and no titles are read.
    """
    keyword_counts = searches.groupBy("keyword").agg(
        *named_aggregates(searches="count(*)")
    )
    words = materialize(
        keyword_counts.selectExpr(
            "searches",
            f"explode(array_distinct({inflection.words('keyword')})) AS word",
        )
        .groupBy("word")
        .agg(*named_aggregates(searches="sum(searches)"))
    )
    bases = materialize(
        words.selectExpr("word", f"explode({inflection.bases('word')}) AS base")
    )
    match_counts = materialize(
        postings.join(bases, "base")
        .groupBy("word")
        .agg(*named_aggregates(works="count(DISTINCT id)"))
    )
    suggestions = _suggest_bases(
        words.join(match_counts, "word", "left_anti").select("word"), postings
    )
    return (
        words.join(match_counts, "word", "left")
        .join(suggestions, "word", "left")
        .selectExpr(
            "word",
            "searches",
            "coalesce(works, 0) AS works",
            f"{inflection.is_listed('word')} AS is_listed",
            "suggested_base",
        )
    )


def search_word_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each searched word with its search count, matching work count and, if unmatched, a suggested base form."""
    inputs = Inputs(spark, data_dir)
    index = refresh_title_index(inputs, Warehouse.scratch(spark))
    return audit_search_words(
        inputs.read("search_keywords"), index.postings(), inputs.inflection
    )
