"""Catalog metrics: growth, indexing lag and publication type mix.

Works are aggregated first, so window functions and calendar joins only process the counts.
"""

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.dates import LOOKBACK_DAYS, days_between, month_start, utc_day
from citewell.functions.sql import named_aggregates
from citewell.functions.works import DOMAIN, or_unknown, to_column_name
from citewell.sources.inputs import Inputs
from citewell.sources.scratch import materialize
from citewell.sources.tables import TableSpec, Warehouse

CORPUS_GROWTH = TableSpec(
    "corpus_growth",
    "day date, domain string, added bigint, total bigint, oa_total bigint",
)

_DOMAIN_EXPR = f"{or_unknown(DOMAIN)} AS domain"


def compute_daily_growth(works: DataFrame) -> DataFrame:
    """Compute daily and cumulative counts of indexed works for every calendar day and domain."""
    daily_counts = materialize(
        works.selectExpr(f"{utc_day('indexed_at')} AS day", _DOMAIN_EXPR, "is_oa")
        .groupBy("day", "domain")
        .agg(*named_aggregates(added="count(*)", oa_added="count_if(is_oa)"))
    )
    calendar = (
        daily_counts.groupBy("domain")
        .agg(*named_aggregates(first_day="min(day)", last_day="max(day)"))
        .selectExpr(
            "domain",
            "min(first_day) OVER () AS first_day",
            "max(last_day) OVER () AS last_day",
        )
        .selectExpr(
            f"explode({days_between('first_day', 'last_day')}) AS day", "domain"
        )
    )
    cumulative_window = "OVER (PARTITION BY domain ORDER BY day)"
    return calendar.join(daily_counts, ["day", "domain"], "left").selectExpr(
        "day",
        "domain",
        "coalesce(added, 0) AS added",
        f"coalesce(sum(added) {cumulative_window}, 0) AS total",
        f"coalesce(sum(oa_added) {cumulative_window}, 0) AS oa_total",
    )


def compute_lag_quantiles(works: DataFrame) -> DataFrame:
    """Compute exact quantiles of the days from publication to indexing, using a histogram of the lags."""
    group_cols = ["publication_month", "domain"]
    histogram = (
        works.where("publication_date IS NOT NULL")
        .selectExpr(
            f"{month_start('publication_date')} AS publication_month",
            _DOMAIN_EXPR,
            f"datediff({utc_day('indexed_at')}, publication_date) AS days",
        )
        .groupBy(*group_cols, "days")
        .agg(*named_aggregates(works="count(*)"))
    )
    window = f"PARTITION BY {', '.join(group_cols)}"
    cumulative = histogram.selectExpr(
        "*",
        f"sum(works) OVER ({window} ORDER BY days) AS reached",
        f"sum(works) OVER ({window}) AS total",
    )
    return cumulative.groupBy(*group_cols).agg(
        *named_aggregates(
            works="sum(works)",
            median_days="min(days) FILTER (WHERE 2 * reached >= total)",
            p90_days="min(days) FILTER (WHERE 10 * reached >= 9 * total)",
            max_days="max(days)",
            share_in_time=f"sum(if(days < {LOOKBACK_DAYS}, works, 0)) / sum(works)",
        )
    )


def compute_type_mix(works: DataFrame) -> DataFrame:
    """Compute each publication type's share of works and its open access rate, per year and domain."""
    group_cols = ["publication_year", "domain", "type"]
    counts = (
        works.where("publication_date IS NOT NULL")
        .selectExpr(
            "year(publication_date) AS publication_year",
            _DOMAIN_EXPR,
            f"{or_unknown(to_column_name('type'))} AS type",
            "is_oa",
        )
        .groupBy(*group_cols)
        .agg(
            *named_aggregates(
                works="count(*)", oa_works="count_if(is_oa)", oa_known="count(is_oa)"
            )
        )
    )
    return counts.selectExpr(
        *group_cols,
        "works",
        "works / sum(works) OVER (PARTITION BY publication_year, domain) AS share",
        "oa_works",
        "try_divide(oa_works, oa_known) AS oa_share",
    )


def corpus_growth_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the catalog's daily size per domain, and return the table."""
    table = Warehouse.scratch(spark).table(CORPUS_GROWTH)
    table.replace(compute_daily_growth(Inputs(spark, data_dir).works))
    return table.read()


def indexing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indexing lag statistics per publication month and domain."""
    return compute_lag_quantiles(Inputs(spark, data_dir).works)


def type_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publication type and open access shares per year and domain."""
    return compute_type_mix(Inputs(spark, data_dir).works)
