"""Repair runs that failed validation by re-extracting their missing and invalid days from the catalog."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.functions.sql import is_in, array_length, named_aggregates
from citewell.plans.collection.validate import find_invalid_days, validate_days
from citewell.sources.control import collect_small, create_literal_df
from citewell.sources.day_files import RECORDS_PER_FILE, read_run_files, parse_files
from citewell.sources.files import Location
from citewell.sources.inputs import Inputs
from citewell.sources.repairs import DayKey, Repairs, build_day_filter
from citewell.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

_DAY_KEY = ["execution_date", "file_date"]


def _summarize_files(files: DataFrame) -> DataFrame:
    """Parse the files once for validation and counting, keeping only each element's id and reference count."""
    pruned_elements = f"transform(elements, work -> struct(work.id, {array_length('work.referenced_works')} AS entries)) AS elements"
    return materialize(
        parse_files(files).selectExpr(*_DAY_KEY, "problem", pruned_elements)
    )


def _reextract_days(
    works: DataFrame, days: Sequence[DayKey], repairs: Repairs, records_per_file: int
) -> dict[DayKey, int]:
    """Write all works published on each day, regardless of when they were indexed. Skip days with no works."""
    published = works.where(is_in("publication_date", sorted({day for _, day in days})))
    record_counts = dict(collect_small(published.groupBy("publication_date").count()))
    target_days = create_literal_df(
        works.sparkSession, days, "execution_date date, publication_date date"
    )
    batch = published.join(F.broadcast(target_days), "publication_date")
    return repairs.write(
        batch,
        {
            (run_date, day): record_counts[day]
            for run_date, day in days
            if day in record_counts
        },
        records_per_file,
    )


def repair_runs(
    inputs: Inputs,
    output: Location,
    run_dates: Sequence[date] | None = None,
    uploads: Location | None = None,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Re-extract invalid days into ``output`` and report each day's status before and after the repair.

    All runs are repaired unless ``run_dates`` is given. Files are read from the ``uploads`` directory, which may be
    ``output`` itself, or from the upload table if it is omitted. Re-extracting a day replaces all of its existing
    files, including valid ones. The report is built by reading the new files back. The repair is idempotent:
    previously repaired days pass validation, so rerunning it changes no files.
    """
    repairs, (files, run_dates) = Repairs(output), read_run_files(
        inputs, run_dates, uploads
    )
    before = _summarize_files(repairs.applied_to(files, run_dates))
    statuses = {
        (run_date, day): status
        for run_date, day, status in find_invalid_days(before, run_dates)
    }
    repaired_days = _reextract_days(
        inputs.works, list(statuses), repairs, records_per_file
    )
    repairs.set_aside_replaced(run_dates)
    for run_date, day in sorted(statuses.keys() - repaired_days.keys()):
        log.warning(
            "run %s stays refused: the catalog has no works published on %s",
            run_date,
            day,
        )

    after = before.where(f"NOT {build_day_filter(repaired_days)}").union(
        _summarize_files(repairs.read(repaired_days))
    )
    records_by_day = after.selectExpr(*_DAY_KEY, "inline(elements)").groupBy(_DAY_KEY)
    actions = (
        (*day, status, "collected" if day in repaired_days else "skipped")
        for day, status in statuses.items()
    )
    return (
        validate_days(after, run_dates)
        .join(
            records_by_day.agg(
                *named_aggregates(ids="count(DISTINCT id)", entries="sum(entries)")
            ),
            _DAY_KEY,
            "left",
        )
        .join(
            create_literal_df(
                inputs.spark,
                actions,
                "execution_date date, file_date date, was string, action string",
            ),
            _DAY_KEY,
            "left",
        )
        .selectExpr(
            *_DAY_KEY,
            "coalesce(was, 'ok') AS status_before",
            "coalesce(action, 'kept') AS action",
            "status",
            "run_ok",
            "records",
            "coalesce(ids, 0) AS distinct_ids",
            "coalesce(entries, 0) AS reference_entries",
        )
    )


def repair_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair all uploaded runs and report the action taken and the resulting counts for each day."""
    return repair_runs(Inputs(spark, data_dir), new_scratch_path(spark, "repairs"))
