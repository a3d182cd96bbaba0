"""Ingest raw day files into a typed table and quarantine malformed data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from citewell.functions.sql import named_aggregates
from citewell.plans.batches import FLAT_RECORD_COLUMNS
from citewell.plans.collection.validate import IncompleteRunError, find_invalid_days
from citewell.plans.progress import run_branches
from citewell.schemas import RECORD_SCHEMA
from citewell.sources.control import filter_by_run_dates
from citewell.sources.day_files import (
    FILE_KEY,
    read_run_files,
    parse_files,
    extract_records,
    extract_rejects,
)
from citewell.sources.inputs import Inputs
from citewell.sources.scratch import discard, materialize
from citewell.sources.tables import TableSpec, Warehouse

DAY_RECORDS = TableSpec(
    "day_records",
    f"execution_date date, file_name string, position int, {RECORD_SCHEMA}",
    partition_by="execution_date",
    bucket_by="file_name",
)
DAY_QUARANTINE = TableSpec(
    "day_quarantine",
    "execution_date date, file_name string, position int, reason string, body string",
    partition_by="execution_date",
    bucket_by="file_name",
)


def store_day_records(
    warehouse: Warehouse,
    files: DataFrame,
    run_dates: Sequence[date],
    strict: bool = False,
) -> list[Row]:
    """Overwrite the record and quarantine partitions for the given run dates and return the invalid days.

    All three outputs come from a single scan of the files. A ``strict`` load writes nothing and raises
    ``IncompleteRunError`` if any run has a missing or invalid day.
    """
    files, run_dates = filter_by_run_dates(files, run_dates)
    parsed = materialize(parse_files(files))
    try:
        invalid_days = find_invalid_days(parsed, run_dates)
        if strict and invalid_days:
            raise IncompleteRunError(invalid_days)
        records = warehouse.table(DAY_RECORDS)
        quarantine = warehouse.table(DAY_QUARANTINE)
        run_branches(
            warehouse.spark,
            {
                "records": lambda: records.replace_partitions(
                    extract_records(parsed), run_dates
                ),
                "quarantine": lambda: quarantine.replace_partitions(
                    extract_rejects(parsed), run_dates
                ),
            },
        )
    finally:
        discard(parsed)
    return invalid_days


def _ingest_uploads(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    store_day_records(warehouse, *read_run_files(Inputs(spark, data_dir)))
    return warehouse


def ingest_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from parseable uploads, with their source file and position in it."""
    records = _ingest_uploads(spark, data_dir).read(DAY_RECORDS)
    return records.selectExpr(*FILE_KEY, "position", *FLAT_RECORD_COLUMNS)


def quarantined_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that have quarantined data and need to be resent, with the rejection reasons."""
    quarantine = _ingest_uploads(spark, data_dir).read(DAY_QUARANTINE)
    return quarantine.groupBy(*FILE_KEY, "reason").agg(
        *named_aggregates(records="count(position)")
    )
