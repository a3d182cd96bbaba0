"""Run independent branches concurrently and track stage completion with marker files."""

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from citewell.sources.files import Location
from citewell.sources.tables import Warehouse

log = logging.getLogger(__name__)

# The two upstream stages that publishing depends on.
COUNT_STAGE = "counting"
RECOMMEND_STAGE = "recommending"


class BranchFailureError(RuntimeError):
    """Raised when one or more branches of a job fail, after the others have run to completion."""

    def __init__(self, failures: Mapping[str, BaseException]):
        super().__init__(
            "; ".join(f"{name} failed: {error}" for name, error in failures.items())
        )
        self.failures = dict(failures)


def run_branches(
    spark: SparkSession, branches: Mapping[str, Callable[[], object]]
) -> None:
    """Run all branches concurrently. Failures do not cancel other branches and are raised at the end."""
    with ThreadPoolExecutor(max(len(branches), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(branch))
            for name, branch in branches.items()
        }
    failures = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    for name, error in failures.items():
        log.error("%s failed", name, exc_info=error)
    if failures:
        raise BranchFailureError(failures) from next(iter(failures.values()))


def _get_marker_dir(warehouse: Warehouse, stage: str) -> Location:
    return warehouse.folder / "_finished" / stage


def get_finished_dates(warehouse: Warehouse, stage: str) -> set[date]:
    """Return the run dates for which the stage has an active completion marker."""
    return set(
        map(
            date.fromisoformat,
            (_get_marker_dir(warehouse, stage) / "????-??-??").matching_names(),
        )
    )


def mark_finished(
    warehouse: Warehouse, stage: str, run_dates: Iterable[date], options: str = ""
) -> None:
    """Write a marker per run date recording the stage's options. Call only after its output is written."""
    for run_date in run_dates:
        (
            _get_marker_dir(warehouse, stage) / run_date.isoformat()
        ).create_text_if_missing(options)


def get_finished_options(
    warehouse: Warehouse, stage: str, run_date: date
) -> str | None:
    """Return the options recorded in the stage's marker for this date, or None if it has not finished."""
    marker = _get_marker_dir(warehouse, stage) / run_date.isoformat()
    return marker.read_text() if marker.exists() else None


def clear_finished_markers(
    warehouse: Warehouse, stage: str, run_dates: Iterable[date]
) -> None:
    """Invalidate the completion markers for these run dates. Call before modifying the stage's output."""
    marker_dir = _get_marker_dir(warehouse, stage)
    for run_date in get_finished_dates(warehouse, stage).intersection(run_dates):
        (marker_dir / run_date.isoformat()).rename(
            marker_dir / f"{run_date}.withdrawn-{uuid4().hex}"
        )
