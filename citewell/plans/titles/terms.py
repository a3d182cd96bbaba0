"""Term statistics for the catalog's English titles: overall, by field and year, and by week."""

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.dates import week_start
from citewell.functions.sql import named_aggregates
from citewell.functions.text import StopWords, contains_any_word
from citewell.functions.works import FIELD, HAS_ENGLISH_TITLE
from citewell.operators.ranking import top_n_per_group
from citewell.operators.tfidf import compute_term_scores, get_top_terms, extract_terms
from citewell.sources.inputs import Inputs


def english_titles(works: DataFrame, *columns: str) -> DataFrame:
    """Select ``title`` and the given columns from works tagged as English."""
    return works.where(HAS_ENGLISH_TITLE).selectExpr(*columns, "display_name AS title")


def find_trending_terms(
    works: DataFrame, stop_words: StopWords, limit: int = 10
) -> DataFrame:
    """Return each publication week's fastest-growing terms relative to the previous calendar week."""
    titles = english_titles(
        works.where("publication_date IS NOT NULL"),
        f"{week_start('publication_date')} AS week_start",
    )
    weekly_counts = (
        extract_terms(titles, stop_words.general)
        .selectExpr("week_start", "explode_outer(array_distinct(terms)) AS term")
        .groupBy("week_start", "term")
        .agg(*named_aggregates(titles="count(*)"))
        .where(f"NOT {contains_any_word('term', stop_words.academic)}")
    )
    previous_week_window = "PARTITION BY term ORDER BY week_start RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    trending = (
        weekly_counts.selectExpr(
            "*",
            f"coalesce(sum(titles) OVER ({previous_week_window}), 0) AS titles_before",
        )
        .where("titles >= 2 AND titles > titles_before")
        .selectExpr("*", "(titles + 1) / (titles_before + 1) AS growth")
    )
    ranked = top_n_per_group(
        trending, ["week_start"], ["growth DESC", "titles DESC", "term"], limit
    )
    return ranked.select(
        "week_start", "rank", "term", "titles", "titles_before", "growth"
    )


def title_term_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF vocabulary of all English titles, flagging terms that contain academic stop words."""
    inputs = Inputs(spark, data_dir)
    scores = compute_term_scores(
        english_titles(inputs.works, "lang"), ["lang"], inputs.stop_words.general
    )
    return scores.selectExpr(
        "* EXCEPT (lang)",
        f"{contains_any_word('term', inputs.stop_words.academic)} AS academic",
    )


def top_keywords_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five title terms per field and publication year, scoring each group independently."""
    inputs = Inputs(spark, data_dir)
    titles = english_titles(
        inputs.works.where(f"publication_date IS NOT NULL AND {FIELD} IS NOT NULL"),
        f"{FIELD} AS field",
        "year(publication_date) AS publication_year",
    )
    return get_top_terms(
        titles, ["field", "publication_year"], inputs.stop_words, limit=5
    )


def rising_title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-growing title terms for each publication week."""
    inputs = Inputs(spark, data_dir)
    return find_trending_terms(inputs.works, inputs.stop_words)
