"""Ingest typed records from the stream of uploaded day files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citewell.functions.sql import array_length, named_aggregates
from citewell.operators.ranking import first_per_group
from citewell.plans.collection.ingest import DAY_QUARANTINE, DAY_RECORDS
from citewell.plans.progress import run_branches
from citewell.sources.control import collect_distinct_values
from citewell.sources.day_files import (
    FILE_KEY,
    IS_DAY_FILE,
    parse_files,
    extract_records,
    extract_rejects,
)
from citewell.sources.inputs import Inputs
from citewell.sources.scratch import discard, materialize
from citewell.sources.tables import TableSpec, Warehouse
from citewell.streaming.runner import follow

CURRENT_UPLOADS = TableSpec(
    "current_uploads",
    "execution_date date, file_name string, upload_id bigint, readable boolean",
    partition_by="execution_date",
    bucket_by="file_name",
)


def replace_files(
    warehouse: Warehouse,
    uploads: DataFrame,
    run_dates: Sequence[date],
    listing: TableSpec,
    in_place_of: DataFrame | None = None,
) -> None:
    """Upsert the uploads by file key. If ``in_place_of`` is given, replace the rows of the files it lists instead.

    The ``listing`` table of current uploads is written last, so a retry after a partial failure redoes the same work.
    """
    parsed_files = materialize(parse_files(uploads))
    keys_to_replace = (parsed_files if in_place_of is None else in_place_of).select(
        FILE_KEY
    )

    def upsert(spec: TableSpec, rows: DataFrame) -> None:
        warehouse.table(spec).replace_keys(rows, keys_to_replace, run_dates)

    if not keys_to_replace.isEmpty():
        run_branches(
            warehouse.spark,
            {
                DAY_RECORDS.name: lambda: upsert(
                    DAY_RECORDS, extract_records(parsed_files)
                ),
                DAY_QUARANTINE.name: lambda: upsert(
                    DAY_QUARANTINE, extract_rejects(parsed_files)
                ),
            },
        )
        upsert(listing, parsed_files.selectExpr("*", "problem IS NULL AS readable"))
    discard(parsed_files)


def load_uploads(
    warehouse: Warehouse, uploads: DataFrame, listing: TableSpec = CURRENT_UPLOADS
) -> list[date]:
    """Upsert the latest upload of each file if it is newer than the stored one. Return the uploads' run dates."""
    run_dates = collect_distinct_values(uploads, "execution_date")
    stored_uploads = warehouse.read(listing, run_dates).selectExpr(
        *FILE_KEY, "upload_id AS stored_id"
    )
    latest_uploads = first_per_group(
        uploads.where(IS_DAY_FILE), FILE_KEY, ["upload_id DESC"]
    )
    new_uploads = latest_uploads.join(stored_uploads, FILE_KEY, "left").where(
        "stored_id IS NULL OR upload_id > stored_id"
    )
    replace_files(warehouse, new_uploads, run_dates, listing)
    return run_dates


def follow_uploads(
    uploads: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Keep the records and quarantine tables in sync with the latest upload of each file."""
    return follow(uploads, warehouse, DAY_RECORDS.name, load_uploads, interval)


def summarize_uploads(
    warehouse: Warehouse, listing: TableSpec = CURRENT_UPLOADS
) -> DataFrame:
    """Return each file's current upload with its stored record and reference counts."""
    file_counts = (
        warehouse.read(DAY_RECORDS)
        .groupBy(*FILE_KEY)
        .agg(
            *named_aggregates(
                records="count(*)",
                reference_entries=f"sum({array_length('referenced_works')})",
            )
        )
    )
    return warehouse.read(listing).join(file_counts, FILE_KEY, "left").fillna(0)


def stream_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all uploads into the records table, and return a per-file summary."""
    warehouse = Warehouse.scratch(spark)
    follow_uploads(
        Inputs(spark, data_dir).stream("day_files"), warehouse
    ).awaitTermination()
    return summarize_uploads(warehouse)
