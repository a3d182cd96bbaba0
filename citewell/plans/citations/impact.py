"""Impact metrics for works, fields and authors, based on source-reported citation counts."""

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.sql import named_aggregates
from citewell.functions.works import FIELD, IMPACT, SUBFIELD, citation_sum, or_unknown
from citewell.sources.inputs import Inputs
from citewell.sources.scratch import materialize

# Citations count toward a work's impact through this many years after its publication year.
EARLY_YEARS = 3


def compute_cohort_impact(works: DataFrame) -> DataFrame:
    """Normalize each work's early citations by the mean of its cohort (year, type, field and subfield)."""
    cohort_keys = ["published", "type", "field", "subfield"]
    early_years_filter = (
        f"BETWEEN year(publication_date) AND year(publication_date) + {EARLY_YEARS}"
    )
    eligible_works = works.selectExpr(
        "id",
        "year(publication_date) AS published",
        "type",
        f"{FIELD} AS field",
        f"{SUBFIELD} AS subfield",
        f"{citation_sum(years=early_years_filter)} AS early_citations",
    ).where(" AND ".join(f"{key} IS NOT NULL" for key in cohort_keys))
    # Materialize first so the planner knows the size and broadcasts a small table instead of shuffling works.
    cohort_stats = materialize(
        eligible_works.groupBy(*cohort_keys).agg(
            *named_aggregates(cohort_size="count(*)", expected="avg(early_citations)")
        )
    )
    return eligible_works.join(cohort_stats, cohort_keys).selectExpr(
        "id",
        "early_citations",
        "cohort_size",
        "expected",
        "try_divide(early_citations, expected) AS impact",
    )


def compute_yearly_citations(works: DataFrame) -> DataFrame:
    """Compute total citations, year-over-year change and the most cited work per field and year."""
    yearly_counts = works.selectExpr(
        "id",
        f"{or_unknown(FIELD)} AS field",
        "filter(counts_by_year, item -> item.cited_by_count IS NOT NULL) AS counts",
    )
    per_work = (
        yearly_counts.selectExpr(
            "*", "explode_outer(array_distinct(counts.year)) AS year"
        )
        .where("year IS NOT NULL")
        .selectExpr(
            "id", "field", "year", f"{citation_sum('counts', '= year')} AS received"
        )
    )
    per_field = per_work.groupBy("field", "year").agg(
        *named_aggregates(
            citations="sum(received)",
            cited_works="count_if(received > 0)",
            top_id="min(struct(-received, id)).id",
            top_citations="max(received)",
        )
    )
    previous_year_window = (
        "PARTITION BY field ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    return per_field.selectExpr(
        "* EXCEPT (top_id, top_citations)",
        f"citations - sum(citations) OVER ({previous_year_window}) AS change",
        "top_id",
        "top_citations",
    )


def _get_canonical_author_names(works: DataFrame) -> DataFrame:
    """Return the most frequent spelling of each author's name."""
    return (
        works.selectExpr("inline(authorships.author) AS (author_id, name)")
        .where("author_id IS NOT NULL AND name IS NOT NULL")
        .groupBy("author_id", "name")
        .agg(*named_aggregates(entries="count(*)"))
        .groupBy("author_id")
        .agg(*named_aggregates(name="min(struct(-entries, name)).name"))
    )


def build_author_profiles(works: DataFrame) -> DataFrame:
    """Compute each author's work count, first authorships, citations, h-index and highest-impact work.

    The h-index is derived from a histogram of citation counts, which avoids sorting all of a
    prolific author's works in a single task.
    """
    authorships = works.selectExpr(
        "id",
        f"{IMPACT} AS impact",
        "coalesce(cited_by_count, 0) AS cited",
        "posexplode(array_distinct(authorships.author.id)) AS (place, author_id)",
    ).where("author_id IS NOT NULL")
    histogram = authorships.groupBy("author_id", "cited").agg(
        *named_aggregates(
            works="count(*)",
            first_author_works="count_if(place = 0)",
            best="min(struct(impact IS NULL, -impact, id))",
        )
    )
    profiles = (
        histogram.selectExpr(
            "*",
            "sum(works) OVER (PARTITION BY author_id ORDER BY cited DESC) AS as_cited",
        )
        .groupBy("author_id")
        .agg(
            *named_aggregates(
                works="sum(works)",
                first_author_works="sum(first_author_works)",
                citations="sum(cited * works)",
                h_index="greatest(max(least(cited, as_cited)), 0)",
                best_id="min(best).id",
            )
        )
    )
    with_names = profiles.join(_get_canonical_author_names(works), "author_id", "left")
    return with_names.selectExpr("author_id", "name", "* EXCEPT (author_id, name)")


def field_weighted_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an impact score for each work with a date, type and topic, even if the source reports none."""
    return compute_cohort_impact(Inputs(spark, data_dir).works)


def citation_trend_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly citation counts for each field."""
    return compute_yearly_citations(Inputs(spark, data_dir).works)


def author_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an impact profile for each author in the catalog."""
    return build_author_profiles(Inputs(spark, data_dir).works)
