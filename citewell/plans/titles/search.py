"""Phrase search over work titles, with results ranked by impact."""

from collections.abc import Collection, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.functions.inflection import Inflection
from citewell.functions.sql import is_in, named_aggregates
from citewell.functions.text import (
    may_contain_phrase,
    may_contain_words,
    normalize_text,
    words,
)
from citewell.functions.works import IMPACT_DESC
from citewell.operators.parallelism import spread, repartition_if_small
from citewell.operators.phrases import match_inflected, match_phrases
from citewell.operators.ranking import top_n_per_group
from citewell.sources.control import collect_small, create_literal_df
from citewell.sources.inputs import Inputs
from citewell.sources.scratch import discard, materialize


def _create_phrases_df(spark: SparkSession, phrases: Iterable[str]) -> DataFrame:
    return create_literal_df(spark, zip(sorted(set(phrases))), "phrase string")


def get_keyword_bases(
    spark: SparkSession, keywords: Iterable[str], inflection: Inflection
) -> dict[str, list[list[str]]]:
    """Map each of a small set of keywords to the base forms of each of its words."""
    bases_expr = (
        f"transform({inflection.words('phrase')}, token -> {inflection.bases('token')})"
    )
    return dict(
        collect_small(
            _create_phrases_df(spark, keywords).selectExpr(
                "phrase", f"{bases_expr} AS bases"
            )
        )
    )


def scan_titles(
    works: DataFrame, phrases: Collection[str], inflection: Inflection | None = None
) -> DataFrame:
    """Return rows whose ``title`` contains one of a small set of normalized phrases, adding each match as ``phrase``.

    A cheap prefilter eliminates nearly all titles, so only the remaining candidates are tokenized.
    """
    phrases_df = _create_phrases_df(works.sparkSession, phrases)
    lengths = sorted({len(phrase.split()) for phrase in phrases}) or [1]
    if inflection is None:
        candidates = works.where(may_contain_phrase("title", phrases))
        return match_phrases(
            candidates.selectExpr("*", f"{words('title')} AS words"),
            F.broadcast(phrases_df),
            lengths,
        )
    phrase_bases = get_keyword_bases(works.sparkSession, phrases, inflection).values()
    candidates = works.where(
        may_contain_words(
            "title", (map(inflection.beginnings, bases) for bases in phrase_bases)
        )
    )
    documents = candidates.selectExpr("*", f"{inflection.words('title')} AS words")
    return match_inflected(documents, F.broadcast(phrases_df), inflection, lengths)


def get_top_matches(works: DataFrame, matches: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest-impact works for each keyword, with ``keyword`` and ``rank`` added.

    ``matches`` contains (``keyword``, ``id``) pairs for a small set of keywords. Ranking reads only ids and scores;
    the remaining columns are read only for the top-ranked works.
    """
    # Materialize the matches so Spark knows their size and avoids shuffling the catalog when there are few of them.
    matches = materialize(matches)
    ranked = top_n_per_group(
        matches.join(works.select("id", "fwci"), "id"),
        ["keyword"],
        [IMPACT_DESC, "id"],
        limit,
    )
    top_rows = collect_small(ranked.select("keyword", "rank", "id"))
    discard(matches)
    rankings = create_literal_df(
        works.sparkSession, top_rows, "keyword string, rank int, id string"
    )
    return works.where(is_in("id", sorted({row.id for row in top_rows}))).join(
        F.broadcast(rankings), "id"
    )


def get_subject_phrases(works: DataFrame) -> DataFrame:
    """Return the catalog's distinct normalized keywords."""
    names = works.selectExpr("explode(keywords.display_name) AS name").distinct()
    return names.selectExpr(f"{normalize_text('name')} AS phrase").distinct()


def _aggregate_top_matches(
    matches: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Return the match count (``matches``) and the highest-impact matches (``best``) for each key."""
    matches = materialize(matches)
    top_matches = top_n_per_group(matches, keys, [IMPACT_DESC, "id"], limit)
    counts = matches.groupBy(*keys).agg(*named_aggregates(matches="count(*)"))
    return (
        top_matches.groupBy(*keys)
        .agg(*named_aggregates(best="collect_list(struct(id, fwci))"))
        .join(counts, list(keys))
    )


def _tokenize_titles(works: DataFrame, inflection: Inflection) -> DataFrame:
    """Return one row per work with its title ``words``. A work's multiple titles are separated by a delimiter token."""
    grouped = spread(works.select("id", "fwci", "display_name"), "id").groupBy(
        "id", "fwci"
    )
    tokenize_expr = f"(title, n) -> concat(array_repeat('|', least(n, 1)), {inflection.words('title')})"
    titles_per_work = grouped.agg(*named_aggregates(titles="collect_set(display_name)"))
    return titles_per_work.selectExpr(
        "id", "fwci", f"flatten(transform(titles, {tokenize_expr})) AS words"
    )


def search_titles(
    works: DataFrame,
    phrases: DataFrame,
    inflection: Inflection | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return the top matches and total match count for each of any number of distinct ``phrase`` values.

    With an ``inflection``, words match in any form and stop words are skipped. Phrases with identical tokens are
    searched only once, and a phrase with no tokens matches nothing.
    """
    tokenize = inflection.words if inflection else words
    query_phrases = materialize(
        phrases.selectExpr("phrase", f"array_join({tokenize('phrase')}, ' ') AS form")
    )
    normalized_phrases = query_phrases.where("form <> ''").selectExpr("form AS phrase")
    aggregate = partial(_aggregate_top_matches, limit=limit)
    if inflection:
        matches = match_inflected(
            _tokenize_titles(works, inflection),
            normalized_phrases.distinct(),
            inflection,
            condense=aggregate,
        )
    else:
        titles = repartition_if_small(works.select("id", "fwci", "display_name"))
        documents = titles.selectExpr("id", "fwci", f"{words('display_name')} AS words")
        matches = aggregate(match_phrases(documents, normalized_phrases), ["phrase"])
    totals = matches.selectExpr(
        "phrase AS form", "best", "sum(matches) OVER (PARTITION BY phrase) AS matches"
    )
    return (
        top_n_per_group(
            totals.selectExpr("form", "matches", "inline(best)"),
            ["form"],
            [IMPACT_DESC, "id"],
            limit,
        )
        .join(query_phrases, "form")
        .join(works.selectExpr("id", "display_name AS title"), "id")
        .select("phrase", "rank", "id", "title", "fwci", "matches")
    )


def title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten works with an exact phrase match in their title for each subject keyword."""
    works = Inputs(spark, data_dir).works
    return search_titles(works, get_subject_phrases(works))


def title_search_stemmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``title_search``, but ignore inflection and general stop words.

    For example, 'map of sensors' also matches 'Mapping the sensor'.
    """
    inputs = Inputs(spark, data_dir)
    return search_titles(
        inputs.works, get_subject_phrases(inputs.works), inputs.inflection
    )


def answered_title_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submitted search with its top ten works in any inflection, or a single row with 0 matches."""
    inputs = Inputs(spark, data_dir)
    searches = inputs.read("search_keywords")
    phrases = searches.selectExpr("keyword AS phrase").distinct()
    results = search_titles(inputs.works, phrases, inputs.inflection)
    return searches.join(
        results.withColumnRenamed("phrase", "keyword"), "keyword", "left"
    ).selectExpr(
        "search_id",
        "keyword",
        "rank",
        "id",
        "title",
        "fwci",
        "coalesce(matches, 0) AS matches",
    )
