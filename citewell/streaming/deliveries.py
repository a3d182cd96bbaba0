"""Ingest typed records from the JSON day files that external programs write to a landing directory.

The file stream source processes each path only once, but a day file may be overwritten, read while still empty or
incomplete, or moved away by a repair. The stream therefore ingests new files, and the stored data is then reconciled
with the directory listing.
"""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from citewell.functions.sql import named_aggregates
from citewell.operators.ranking import first_per_group
from citewell.sources.control import collect_small
from citewell.sources.day_files import FILE_KEY
from citewell.sources.deliveries import DeliverySource
from citewell.sources.files import Location
from citewell.sources.scratch import discard, materialize
from citewell.sources.tables import Warehouse
from citewell.streaming.runner import follow
from citewell.streaming.uploads import CURRENT_UPLOADS, load_uploads, replace_files

CURRENT_DELIVERIES = replace(CURRENT_UPLOADS, name="current_deliveries")


def sync_deliveries(
    warehouse: Warehouse, landing: Location, run_dates: Iterable[date] | None = None
) -> int:
    """Load new and modified files, delete the records of removed files, and return the number of files affected.

    Checks the given run dates, or all by default. A run whose whole directory is missing, e.g. after archiving, keeps
    its records. Changes are detected by modification time, and files older than the oldest changed one are not opened.
    """
    deliveries = DeliverySource(Location(warehouse.spark, landing.path))
    available_dates = deliveries.run_dates()
    run_dates = (
        available_dates
        if run_dates is None
        else available_dates.intersection(run_dates)
    )
    if not run_dates:
        return 0
    with deliveries.as_small_files():
        return _sync_runs(warehouse, deliveries, run_dates)


def _sync_runs(
    warehouse: Warehouse, deliveries: DeliverySource, run_dates: set[date]
) -> int:
    listed_files = (
        deliveries.read(run_dates)
        .groupBy(FILE_KEY)
        .agg(*named_aggregates(listed_id="max(upload_id)"))
    )
    stored_files = warehouse.read(CURRENT_DELIVERIES, run_dates)
    file_diff = materialize(
        stored_files.join(listed_files, FILE_KEY, "full").where(
            "NOT upload_id <=> listed_id"
        )
    )
    changed_runs = collect_small(
        file_diff.groupBy("execution_date").agg(
            *named_aggregates(files="count(*)", since="min(listed_id)")
        )
    )
    if changed_runs:
        affected_dates = [run.execution_date for run in changed_runs]
        modified_times = [run.since for run in changed_runs if run.since is not None]
        recent_files = (
            deliveries.read(affected_dates, min(modified_times))
            if modified_times
            else deliveries.read(affected_dates).limit(0)
        )
        changed_files = first_per_group(
            recent_files.join(file_diff, FILE_KEY, "left_semi"),
            FILE_KEY,
            ["upload_id DESC"],
        )
        replace_files(
            warehouse,
            changed_files,
            affected_dates,
            CURRENT_DELIVERIES,
            in_place_of=file_diff,
        )
    discard(file_diff)
    return sum(run.files for run in changed_runs)


def stream_deliveries(
    landing: Location,
    warehouse: Warehouse,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Sync the records and quarantine tables with a landing directory, and keep syncing if ``interval`` is set.

    Blocks until the backlog is loaded and all runs are reconciled. After that, a run is reconciled whenever
    it receives a new file.
    """
    deliveries = DeliverySource(landing)
    load_batch = partial(load_uploads, listing=CURRENT_DELIVERIES)

    def load_and_reconcile(warehouse: Warehouse, batch: DataFrame) -> None:
        sync_deliveries(warehouse, landing, load_batch(warehouse, batch))

    with deliveries.as_small_files():
        start_query = partial(
            follow,
            deliveries.stream(files_per_batch),
            warehouse,
            CURRENT_DELIVERIES.name,
        )
        # Reconciliation would load all pending files at once, so process the backlog in micro-batches first.
        backlog_query = start_query(load_batch)
        backlog_query.awaitTermination()
        sync_deliveries(warehouse, landing)
        return start_query(load_and_reconcile, interval) if interval else backlog_query
