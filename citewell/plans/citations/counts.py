"""Exact counts over reference lists.

Citations are heavily skewed toward a few works. References are therefore always aggregated before
they are joined to the catalog, which reduces each hot key to a few rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.functions.sql import is_in, array_length, named_aggregates
from citewell.functions.works import DISTINCT_REFERENCES, FIELD, or_unknown
from citewell.operators.parallelism import get_task_count_for_rows
from citewell.operators.ranking import top_n_per_group
from citewell.sources.control import collect_distinct_values
from citewell.sources.inputs import Inputs

_ENTRIES_PER_TASK = 250_000
# Several hash buckets (lanes) per task keep task sizes roughly balanced.
_LANES_PER_TASK = 16


def count_references_per_run(batch: DataFrame) -> DataFrame:
    """Count reference entries (``mentions``) and distinct citing works per run and cited id.

    All of a work's records in a run hash to the same bucket (``lane``), so per-bucket distinct counts are
    additive. Entries are counted first to scale the number of tasks and keep the task size stable.
    """
    num_entries = batch.selectExpr(
        f"coalesce(sum({array_length('referenced_works')}), 0)"
    ).first()[0]
    num_tasks = get_task_count_for_rows(
        batch.sparkSession, num_entries, _ENTRIES_PER_TASK
    )
    partial_counts = (
        batch.selectExpr(
            "*",
            f"pmod(xxhash64(execution_date, id), {num_tasks * _LANES_PER_TASK}) AS lane",
        )
        .repartition(num_tasks, "lane")
        .selectExpr(
            "lane", "execution_date", "id", "explode(referenced_works) AS cited_id"
        )
        .where("cited_id IS NOT NULL")
        .groupBy("lane", "execution_date", "cited_id")
        .agg(*named_aggregates(mentions="count(*)", citing_works="count(DISTINCT id)"))
    )
    return (
        partial_counts.repartition(num_tasks, "cited_id")
        .groupBy("execution_date", "cited_id")
        .agg(
            *named_aggregates(
                mentions="sum(mentions)", citing_works="sum(citing_works)"
            )
        )
    )


def get_trending_works(
    batch: DataFrame, works: DataFrame, days: int = 7, limit: int = 20
) -> DataFrame:
    """Return the catalog works that gained the most citing works compared with the run ``days`` earlier."""
    run_dates = set(collect_distinct_values(batch, "execution_date"))
    current_dates = sorted(
        run_date for run_date in run_dates if run_date - timedelta(days) in run_dates
    )
    baseline_dates = [run_date - timedelta(days) for run_date in current_dates]
    counts = count_references_per_run(
        batch.where(is_in("execution_date", baseline_dates + current_dates))
    )
    baseline_window = f"PARTITION BY cited_id ORDER BY execution_date RANGE BETWEEN {days} PRECEDING AND {days} PRECEDING"
    gains = (
        counts.selectExpr(
            "execution_date",
            "cited_id",
            "citing_works AS citing_now",
            f"coalesce(sum(citing_works) OVER ({baseline_window}), 0) AS citing_before",
        )
        .where(
            f"{is_in('execution_date', current_dates)} AND citing_now > citing_before"
        )
        .selectExpr("*", "citing_now - citing_before AS gain")
        .join(works.selectExpr("id AS cited_id"), "cited_id")
    )
    top_gains = top_n_per_group(
        gains, ["execution_date"], ["gain DESC", "citing_before", "cited_id"], limit
    )
    # At most ``limit`` rows per run date are broadcast, so titles are never shuffled.
    return (
        works.selectExpr("id AS cited_id", "display_name AS title")
        .join(F.broadcast(top_gains), "cited_id")
        .select(
            "execution_date",
            "rank",
            "cited_id",
            "title",
            "citing_now",
            "citing_before",
            "gain",
        )
    )


def find_unresolved_references(works: DataFrame, replies: DataFrame) -> DataFrame:
    """Return cited ids missing from the catalog, with their citation counts and latest lookup status."""
    citation_stats = (
        works.selectExpr(
            "publication_date", f"explode({DISTINCT_REFERENCES}) AS cited_id"
        )
        .groupBy("cited_id")
        .agg(
            *named_aggregates(
                citing_works="count(*)", last_cited="max(publication_date)"
            )
        )
    )
    lookups = replies.groupBy(F.expr("work_url AS cited_id")).agg(
        *named_aggregates(
            lookups="count(*)",
            last_status="max_by(http_status, struct(fetched_at, reply_id))",
        )
    )
    return (
        citation_stats.join(works.selectExpr("id AS cited_id"), "cited_id", "left_anti")
        .join(lookups, "cited_id", "left")
        .fillna({"lookups": 0})
    )


def compute_field_citation_flows(works: DataFrame) -> DataFrame:
    """Compute the citation count, share and mean age of cited works per citing and cited field."""
    # Age is a difference of two epoch days, so the citing days can be summed before the join.
    inbound = (
        works.selectExpr(
            f"{or_unknown(FIELD)} AS citing_field",
            "unix_date(publication_date) AS citing_day",
            f"explode(array_remove({DISTINCT_REFERENCES}, id)) AS cited_id",
        )
        .groupBy("cited_id", "citing_field")
        .agg(
            *named_aggregates(
                citations="count(*)",
                dated="count(citing_day)",
                citing_days="sum(citing_day)",
            )
        )
    )
    cited_works = works.selectExpr(
        "id AS cited_id",
        f"{or_unknown(FIELD)} AS cited_field",
        "unix_date(publication_date) AS cited_day",
    )
    flows = (
        inbound.join(cited_works, "cited_id")
        .groupBy("citing_field", "cited_field")
        .agg(
            *named_aggregates(
                citations="sum(citations)",
                ages="sum(citing_days - dated * cited_day)",
                dated="sum(dated) FILTER (WHERE cited_day IS NOT NULL)",
            )
        )
    )
    return flows.selectExpr(
        "citing_field",
        "cited_field",
        "citations",
        "citations / sum(citations) OVER (PARTITION BY citing_field) AS share",
        "try_divide(ages, dated) AS mean_age_days",
    )


def reference_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reference counts per run and cited id, flagging whether the id exists in the catalog."""
    inputs = Inputs(spark, data_dir)
    catalog_ids = inputs.works.selectExpr("id AS cited_id", "true AS known")
    return (
        count_references_per_run(inputs.landed_works)
        .join(catalog_ids, "cited_id", "left")
        .selectExpr(
            "execution_date",
            "cited_id",
            "mentions",
            "citing_works",
            "known IS NOT NULL AS resolved",
        )
    )


def rising_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top 20 works by week-over-week citation gain."""
    inputs = Inputs(spark, data_dir)
    return get_trending_works(inputs.landed_works, inputs.works)


def unresolved_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cited ids that are missing from the catalog."""
    inputs = Inputs(spark, data_dir)
    return find_unresolved_references(inputs.works, inputs.detail_replies)


def citation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citation flows between fields, with the mean age of the cited works."""
    return compute_field_citation_flows(Inputs(spark, data_dir).works)
