"""Validate that a run has readable files for each of its publication days.

Counts over an incomplete run would look plausible but be wrong, so counting jobs reject it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from citewell.functions.dates import LOOKBACK_DAYS, in_window, lookback_dates
from citewell.functions.sql import array_length, named_aggregates
from citewell.sources.control import (
    collect_small,
    filter_by_run_dates,
    create_literal_df,
)
from citewell.sources.day_files import read_run_files, parse_files, extract_records
from citewell.sources.inputs import Inputs
from citewell.sources.scratch import materialize


class IncompleteRunError(ValueError):
    """Raised when a run has missing, empty or invalid files for any of its publication days."""

    def __init__(self, days: Sequence[Row]):
        messages = (
            f"run {day.execution_date}: {day.file_date} is {day.status}" for day in days
        )
        super().__init__("; ".join(messages))
        self.days = list(days)


def validate_days(
    parsed_df: DataFrame, run_dates: Sequence[date], lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return file and record counts, status and run completeness per run date and publication day."""
    day_keys = ["execution_date", "file_date"]
    expected_df = create_literal_df(
        parsed_df.sparkSession,
        (
            (run_date, day)
            for run_date in run_dates
            for day in lookback_dates(run_date, lookback)
        ),
        "execution_date date, file_date date",
    )
    count_exprs = {
        "files": "count(*)",
        "empty_files": "count_if(problem = 'empty file')",
        "invalid_files": "count_if(problem = 'invalid file')",
        "records": f"sum({array_length('elements.id')})",
    }
    actual_df = (
        parsed_df.where(in_window("file_date", "execution_date", lookback))
        .groupBy(day_keys)
        .agg(*named_aggregates(**count_exprs))
    )
    status_df = expected_df.join(actual_df, day_keys, "left").selectExpr(
        *day_keys,
        *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
        """CASE WHEN files IS NULL THEN 'missing'
                WHEN invalid_files > 0 THEN 'invalid'
                WHEN empty_files > 0 THEN 'empty'
                ELSE 'ok' END AS status""",
    )
    return status_df.selectExpr(
        "*", "every(status = 'ok') OVER (PARTITION BY execution_date) AS run_ok"
    )


def find_invalid_days(
    parsed_df: DataFrame, run_dates: Sequence[date], lookback: int = LOOKBACK_DAYS
) -> list[Row]:
    """Return the execution_date, file_date and status of every day that fails validation."""
    invalid_df = validate_days(parsed_df, run_dates, lookback).where("status <> 'ok'")
    return sorted(
        collect_small(invalid_df.selectExpr("execution_date", "file_date", "status"))
    )


def require_complete_runs(
    parsed_df: DataFrame, run_dates: Sequence[date], lookback: int = LOOKBACK_DAYS
) -> None:
    """Raise ``IncompleteRunError`` listing the invalid days if any of the runs is incomplete."""
    if invalid_days := find_invalid_days(parsed_df, run_dates, lookback):
        raise IncompleteRunError(invalid_days)


def read_validated_run(
    files_df: DataFrame, run_date: date, lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """Validate that a run is complete and return all of its records."""
    files_df, run_dates = filter_by_run_dates(files_df, [run_date])
    parsed_df = materialize(parse_files(files_df))
    require_complete_runs(parsed_df, run_dates, lookback)
    return extract_records(parsed_df)


def validate_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of the seven publication days of every uploaded run."""
    files_df, run_dates = read_run_files(Inputs(spark, data_dir))
    return validate_days(parse_files(files_df), run_dates)
