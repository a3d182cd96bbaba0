"""Forecast final counts for recent publication dates, accounting for late-arriving works."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.dates import LOOKBACK_DAYS, utc_midnight, utc_day
from citewell.functions.sql import literal, named_aggregates
from citewell.sources.inputs import Inputs

# A day's count is considered final this many days after the start of that day.
SETTLING_DAYS = 10
# Every finalized day contributes to the delay distribution, with a weight that decays at this half-life.
HALF_LIFE_DAYS = 28
# A past day with this many works gets half the maximum weight. The weight saturates so that
# a bulk import under one placeholder date cannot dominate the delay distribution.
_SHRINKAGE_PSEUDOCOUNT = 50


def settled_counts(
    works: DataFrame, cutoff: date, half_life: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Return ``known`` and ``predicted`` work counts for the seven days before 00:00 UTC on the cutoff date.

    Finalized days are used to estimate the fraction of a day's works that has arrived at each age.
    A recent day's known count is divided by that fraction. Works indexed from the cutoff on are ignored.
    """
    delay = f"datediff({utc_day('indexed_at')}, publication_date)"
    arrivals = (
        works.where(f"indexed_at < {literal(utc_midnight(cutoff))}")
        .where(f"publication_date < {literal(cutoff)}")
        .selectExpr(
            f"datediff({literal(cutoff)}, publication_date) AS age",
            f"least(greatest({delay}, 0), {SETTLING_DAYS}) AS delay",
        )
        .groupBy("age", "delay")
        .agg(*named_aggregates(works="count(*)"))
    )
    weight = f"settled / (settled + {_SHRINKAGE_PSEUDOCOUNT}) * pow(0.5, past_day / {half_life})"
    completeness_by_age = (
        arrivals.where(f"age >= {SETTLING_DAYS} AND delay < {SETTLING_DAYS}")
        .selectExpr(
            "age AS past_day",
            "delay",
            "works",
            f"explode(sequence(1, {LOOKBACK_DAYS})) AS age",
        )
        .groupBy("past_day", "age")
        .agg(
            *named_aggregates(
                known="sum(if(delay < age, works, 0))", settled="sum(works)"
            )
        )
        .groupBy("age")
        .agg(
            *named_aggregates(
                share_known=f"try_divide(sum({weight} * known / settled), sum({weight}))"
            )
        )
    )
    known_counts = (
        arrivals.where(f"age <= {LOOKBACK_DAYS}")
        .groupBy("age")
        .agg(*named_aggregates(known="sum(works)"))
    )
    ages = works.sparkSession.sql(
        f"SELECT explode(sequence(1, {LOOKBACK_DAYS})) AS age"
    )
    return (
        ages.join(known_counts, "age", "left")
        .join(completeness_by_age, "age", "left")
        .selectExpr(
            f"date_sub({literal(cutoff)}, age) AS publication_date",
            "coalesce(known, 0) AS known",
            "greatest(try_divide(known, share_known), known, 0) AS predicted",
        )
    )


def forecast_daily_counts(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 11, 8)
) -> DataFrame:
    """Return the known count and predicted final count for each of the seven days before the cutoff."""
    return settled_counts(Inputs(spark, data_dir).works, cutoff)
