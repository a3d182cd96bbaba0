"""Shared helpers for jobs that process ingested records.

A batch has the ``landed_works`` schema. Its ``record_id`` defines the read order within a run
and may be of any sortable type.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.works import DOMAIN_ID, TOPIC_NAMES
from citewell.operators.ranking import first_per_group
from citewell.sources.control import filter_by_run_dates
from citewell.sources.inputs import Inputs
from citewell.sources.tables import Warehouse

FLAT_RECORD_COLUMNS = (
    "id",
    "display_name",
    "doi",
    "publication_date",
    f"{DOMAIN_ID} AS domain_id",
    *TOPIC_NAMES,
    "referenced_works",
    "fwci",
)


def get_latest_records(batch: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by run date and work, keeping the given columns of the last record read."""
    records = batch.selectExpr("execution_date", "id", "record_id", *columns)
    return first_per_group(records, ["execution_date", "id"], ["record_id DESC"])


def catch_up(
    spark: SparkSession,
    data_dir: str,
    load_batch: Callable[[Warehouse, DataFrame, list[date]], None],
) -> Warehouse:
    """Backfill all earlier runs into a scratch warehouse, then load the latest run incrementally."""
    batch, run_dates = filter_by_run_dates(Inputs(spark, data_dir).landed_works, None)
    warehouse = Warehouse.scratch(spark)
    for dates in filter(None, (run_dates[:-1], run_dates[-1:])):
        load_batch(warehouse, batch, dates)
    return warehouse
