"""Data quality and reconciliation checks across the ingested records, the field map and the catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.functions.dates import in_window, lookback_dates, window_days
from citewell.functions.sql import is_in, array_length, named_aggregates
from citewell.functions.works import DOMAIN, FIELD, IMPACT, doi_key
from citewell.operators.joins import join_per_key
from citewell.plans.snapshots.census import field_map
from citewell.sources.control import collect_distinct_values, create_literal_df
from citewell.sources.inputs import Inputs, DailyRun


def find_missed_works(
    works: DataFrame, batch: DataFrame, runs: Sequence[DailyRun]
) -> DataFrame:
    """Return works published within a run's lookback window that were never ingested.

    The reason is 'late' if the work was indexed after the last run covering it started, otherwise 'lost'.
    """
    first_start_by_date = {
        run.execution_date: run.started_at for run in sorted(runs, reverse=True)
    }
    last_run_by_day = {
        day: run_date
        for run_date in collect_distinct_values(batch, "execution_date")
        for day in lookback_dates(run_date)
    }
    coverage = create_literal_df(
        works.sparkSession,
        (
            (day, run_date, first_start_by_date.get(run_date))
            for day, run_date in last_run_by_day.items()
        ),
        "publication_date date, last_chance date, started_at timestamp",
    )
    return (
        works.where(is_in("publication_date", last_run_by_day))
        .join(batch.select("id").distinct(), "id", "left_anti")
        .join(F.broadcast(coverage), "publication_date")
        .selectExpr(
            "id",
            "publication_date",
            "fwci",
            "last_chance",
            "if(indexed_at > started_at, 'late', 'lost') AS reason",
        )
    )


def compute_batch_quality(batch: DataFrame, works: DataFrame) -> DataFrame:
    """Compute quality metrics per run: duplicates, missing values, out-of-window dates and days with no records."""
    is_in_window = in_window("publication_date", "execution_date")
    quality_checks = {
        "no_title": "coalesce(trim(display_name), '') = ''",
        "no_doi": "coalesce(doi, '') = ''",
        "no_domain": f"{DOMAIN} IS NULL",
        "no_fwci": f"{IMPACT} IS NULL",
        "no_references": f"{array_length('referenced_works')} = 0",
        "bad_date": f"NOT {is_in_window}",
    }
    # ``days`` is a bitmask: bit n is set if a record was published n days before the run date.
    per_work = batch.groupBy("execution_date", "id").agg(
        *named_aggregates(
            records="count(*)",
            days=f"bit_or(if({is_in_window}, shiftleft(1, datediff(execution_date, publication_date)), 0))",
            **{
                name: f"count_if({condition})"
                for name, condition in quality_checks.items()
            },
        )
    )
    per_run = (
        per_work.join(works.selectExpr("id", "true AS listed"), "id", "left")
        .groupBy("execution_date")
        .agg(
            *named_aggregates(
                records="sum(records)",
                distinct_works="count(*)",
                **{name: f"sum({name})" for name in quality_checks},
                not_in_catalog="sum(if(listed, 0, records))",
                days="bit_or(days)",
            )
        )
    )
    is_missing = "getbit(days, datediff(execution_date, day)) = 0"
    missing_days = f"filter({window_days('execution_date')}, day -> {is_missing})"
    return per_run.selectExpr(
        "* EXCEPT (days)", f"cast({missing_days} AS array<string>) AS missing_days"
    )


def audit_field_map(works: DataFrame, field_domains: DataFrame) -> DataFrame:
    """Compare each field's mapped domain with its most common domain in the catalog."""
    catalog_fields = (
        works.selectExpr(f"{FIELD} AS field", f"{DOMAIN} AS domain")
        .where("field IS NOT NULL")
        .groupBy("field", "domain")
        .agg(*named_aggregates(works="count(*)"))
        .groupBy("field")
        .agg(
            *named_aggregates(
                works="sum(works)",
                catalog_domain="min_by(domain, struct(domain IS NULL, -works, domain))",
            )
        )
    )
    return catalog_fields.join(field_map(field_domains), "field", "full").selectExpr(
        "field",
        "coalesce(works, 0) AS works",
        "coalesce(map_lines, 0) AS map_lines",
        "domain AS mapped_domain",
        "catalog_domain",
        """CASE WHEN works IS NULL THEN 'unused'
                WHEN domain IS NULL THEN 'unmapped'
                WHEN catalog_domain <> domain THEN 'conflict'
                ELSE 'ok' END AS status""",
    )


def find_duplicate_dois(works: DataFrame) -> DataFrame:
    """Return works with a duplicate DOI, along with the id of the earliest indexed work in each group."""
    with_doi_key = works.where("contains(doi, '10.')").selectExpr(
        "id", f"{doi_key()} AS doi_key", "indexed_at"
    )
    duplicate_groups = (
        with_doi_key.groupBy("doi_key")
        .agg(
            *named_aggregates(
                group_size="count(*)", first_id="min(struct(indexed_at, id)).id"
            )
        )
        .where("group_size > 1")
    )
    return join_per_key(with_doi_key, duplicate_groups, ["doi_key"]).select(
        "id", "doi_key", "group_size", "first_id"
    )


def missed_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return works that should have been ingested but never landed, with the reason for each."""
    inputs = Inputs(spark, data_dir)
    return find_missed_works(inputs.works, inputs.landed_works, inputs.starts())


def landed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, date gaps and missing values for each run's batch."""
    inputs = Inputs(spark, data_dir)
    return compute_batch_quality(inputs.landed_works, inputs.works)


def field_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every field in the catalog or the field map as 'unused', 'unmapped', 'conflict' or 'ok'."""
    inputs = Inputs(spark, data_dir)
    return audit_field_map(inputs.works, inputs.field_domains)


def shared_doi_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return works that share a DOI, which makes links by DOI ambiguous."""
    return find_duplicate_dois(Inputs(spark, data_dir).works)
