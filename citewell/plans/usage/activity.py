"""Daily usage and weekly retention metrics.

Presses are pre-aggregated to one row per user and day or week before any per-user processing. This avoids
skew: a shared account with a large share of all presses costs no more than any other daily user.
"""

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.dates import days_between, week_start
from citewell.functions.sql import array_of, named_aggregates
from citewell.plans.usage.log import ANSWERS, IS_VALID_PRESS, add_date_columns
from citewell.sources.inputs import Inputs


def compute_daily_usage(selections: DataFrame) -> DataFrame:
    """Count presses, users and first-time users per button for every day in the date range."""
    presses = add_date_columns(selections.where(IS_VALID_PRESS))
    daily_counts = (
        presses.groupBy("user_id", "answer", "day")
        .agg(*named_aggregates(presses="count(DISTINCT selection_id)"))
        .selectExpr("*", "day = min(day) OVER (PARTITION BY user_id, answer) AS is_new")
        .groupBy("day", "answer")
        .agg(
            *named_aggregates(
                presses="sum(presses)", users="count(*)", new_users="count_if(is_new)"
            )
        )
    )
    date_spine = (
        presses.agg(*named_aggregates(first_day="min(day)", last_day="max(day)"))
        .selectExpr(f"explode({days_between('first_day', 'last_day')}) AS day")
        .selectExpr("day", f"explode({array_of(ANSWERS)}) AS answer")
    )
    return (
        date_spine.join(daily_counts, ["day", "answer"], "left")
        .fillna(0)
        .selectExpr(
            "*", "try_divide(presses, sum(presses) OVER (PARTITION BY day)) AS share"
        )
    )


def compute_weekly_retention(selections: DataFrame) -> DataFrame:
    """Group users into cohorts by their first active week, and count how many pressed a button in each later week."""
    weekly_active_users = (
        add_date_columns(selections.where(IS_VALID_PRESS))
        .selectExpr("user_id", f"{week_start('day')} AS week")
        .groupBy("user_id")
        .agg(*named_aggregates(cohort_week="min(week)", weeks="collect_set(week)"))
        .selectExpr("cohort_week", "explode(weeks) AS week")
        .groupBy("cohort_week", "week")
        .agg(*named_aggregates(users="count(*)"))
    )
    cohorts = (
        weekly_active_users.groupBy("cohort_week")
        .agg(
            *named_aggregates(
                last_week="max(week)",
                users="map_from_entries(collect_list(struct(week, users)))",
            )
        )
        .selectExpr("cohort_week", "users", "max(last_week) OVER () AS last_week")
    )
    return (
        cohorts.selectExpr(
            "*",
            "explode(sequence(0, int(datediff(last_week, cohort_week) DIV 7))) AS weeks_later",
        )
        .selectExpr(
            "cohort_week",
            "weeks_later",
            "users[cohort_week] AS cohort_users",
            "coalesce(users[date_add(cohort_week, 7 * weeks_later)], 0) AS active_users",
        )
        .selectExpr("*", "active_users / cohort_users AS retention")
    )


def selection_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily request and user counts for each report."""
    return compute_daily_usage(Inputs(spark, data_dir).selections)


def selection_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chat bot user retention for the weeks following each user's first press."""
    return compute_weekly_retention(Inputs(spark, data_dir).selections)
