"""Extract each run's recent works from the catalog into day files."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.functions.dates import LOOKBACK_DAYS, lookback_dates
from citewell.functions.sql import is_in, named_aggregates
from citewell.plans.batches import FLAT_RECORD_COLUMNS
from citewell.schemas import RECORD_TYPES
from citewell.sources.control import collect_small, create_literal_df
from citewell.sources.day_files import parse_records, read_landing, write_landing
from citewell.sources.files import Location
from citewell.sources.inputs import Inputs, DailyRun
from citewell.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


def _get_lookback_days(
    spark: SparkSession, runs: Sequence[DailyRun], lookback: int
) -> DataFrame:
    """Return the publication dates in each run date's lookback window, with its latest start time."""
    latest_start_by_date = {run.execution_date: run.started_at for run in sorted(runs)}
    rows = (
        (run_date, day, started_at)
        for run_date, started_at in latest_start_by_date.items()
        for day in lookback_dates(run_date, lookback)
    )
    return create_literal_df(
        spark, rows, "execution_date date, publication_date date, started_at timestamp"
    )


def extract_recent_works(
    works: DataFrame, runs: Sequence[DailyRun], lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the works published in each run date's lookback window and indexed by its latest start time."""
    days = {day for run in runs for day in lookback_dates(run.execution_date, lookback)}
    return (
        works.where(is_in("publication_date", sorted(days)))
        .join(
            F.broadcast(_get_lookback_days(works.sparkSession, runs, lookback)),
            "publication_date",
        )
        .where("indexed_at <= started_at")
        .selectExpr("execution_date", *RECORD_TYPES)
    )


def count_works_per_day(
    works: DataFrame, runs: Sequence[DailyRun], lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count the works extracted per run and publication date, including dates with no works."""
    group_keys = ["execution_date", "publication_date"]
    extracted = extract_recent_works(works, runs, lookback).selectExpr(
        *group_keys, "1L AS works"
    )
    date_spine = _get_lookback_days(works.sparkSession, runs, lookback).selectExpr(
        *group_keys, "0L AS works"
    )
    return (
        extracted.union(date_spine)
        .groupBy(*group_keys)
        .agg(*named_aggregates(works="sum(works)"))
    )


def write_day_files(
    works: DataFrame,
    runs: Sequence[DailyRun],
    landing: Location,
    lookback: int = LOOKBACK_DAYS,
) -> list[tuple[date, date]]:
    """Overwrite the day files for the given runs and return the (run date, day) pairs with no works."""
    count_rows = collect_small(count_works_per_day(works, runs, lookback))
    record_counts = {(run_date, day): count for run_date, day, count in count_rows}
    write_landing(extract_recent_works(works, runs, lookback), landing, record_counts)

    skipped = sorted(key for key, count in record_counts.items() if count == 0)
    for run_date, day in skipped:
        log.info("run %s has no works published on %s", run_date, day)
    return skipped


def extract_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the day files for every run date to a landing directory and return their records."""
    inputs = Inputs(spark, data_dir)
    landing = new_scratch_path(spark, "landing")
    write_day_files(inputs.works, inputs.starts(), landing)
    return parse_records(read_landing(landing)).selectExpr(
        "execution_date", *FLAT_RECORD_COLUMNS
    )


def collection_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of works each run would extract per day, flagging empty days as skipped."""
    inputs = Inputs(spark, data_dir)
    return count_works_per_day(inputs.works, inputs.starts()).selectExpr(
        "*", "works = 0 AS skipped"
    )
