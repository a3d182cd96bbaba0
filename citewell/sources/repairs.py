"""Storage for re-collected day files, named so that any reader of a run folder can discover them.

A repaired day is the set of files ``work_<run>_<day>_<n>of<total>.json``. It takes effect only once all parts exist,
and then supersedes every other file for that day, so a partial repair has no effect. Retries are idempotent:
sharding is deterministic, so a retry adds the missing files without duplicating records.
"""

import math
import re
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame

from citewell.functions.sql import is_in
from citewell.sources.day_files import (
    build_json_arrays,
    read_delivered_files,
    list_run_folders,
)
from citewell.sources.files import Location

# A (run date, publication day) pair.
DayKey = tuple[date, date]

_PART_FILE_PATTERN = r"work_\d{4}-\d\d-\d\d_(\d{4}-\d\d-\d\d)_\d+of(\d+)\.json"
_MAX_CONCURRENT_RENAMES = 16


def build_day_filter(day_keys: Iterable[DayKey]) -> str:
    """Build a SQL predicate matching the files for the given days. It is false when ``file_date`` is null."""
    key_strings = (f"{run_date} {day}" for run_date, day in sorted(day_keys))
    return is_in(
        "concat_ws(' ', string(execution_date), string(file_date))", key_strings
    )


class Repairs:
    """Stores repaired day files in one subfolder per run date. The root folder may be shared with the uploads."""

    def __init__(self, folder: Location):
        self.folder = folder

    def days(self, run_dates: Collection[date]) -> dict[DayKey, int]:
        """Return the file count for each fully repaired day in the given runs."""
        complete_days = {}
        for run_date, folder in self._folders_of(run_dates).items():
            part_counts = Counter(
                match.groups()
                for name in folder.names()
                if (match := re.fullmatch(_PART_FILE_PATTERN, name))
            )
            complete_days |= {
                (run_date, date.fromisoformat(day)): count
                for (day, total), count in part_counts.items()
                if count == int(total)
            }
        return complete_days

    def read(self, file_counts: Mapping[DayKey, int]) -> DataFrame:
        """Read the files for the given fully repaired days."""
        run_folders = self._folders_of({run_date for run_date, _ in file_counts})
        file_counts_by_glob = {
            run_folders[run_date] / f"work_{run_date}_{day}_*of{total}.json": total
            for (run_date, day), total in file_counts.items()
        }
        return read_delivered_files(self.folder.spark, file_counts_by_glob)

    def applied_to(self, files_df: DataFrame, run_dates: Collection[date]) -> DataFrame:
        """Return ``files_df`` with repaired files replacing the originals for each repaired day in the given runs."""
        repaired_days = self.days(run_dates)
        repaired_df = self.read(repaired_days)
        return (
            files_df.where(
                f"NOT {build_day_filter(repaired_days)} AND file_name NOT RLIKE r'^{_PART_FILE_PATTERN}$'"
            )
            .select(repaired_df.columns)
            .union(repaired_df)
        )

    def write(
        self,
        batch_df: DataFrame,
        record_counts: Mapping[DayKey, int],
        records_per_file: int,
    ) -> dict[DayKey, int]:
        """Write the records for the days in ``record_counts`` and return the file count per day.

        Spark writers cannot set file names, so each file is written to a staging folder and then renamed.
        """
        file_counts = {
            day_key: math.ceil(count / records_per_file)
            for day_key, count in record_counts.items()
        }
        run_folders = self._folders_of({run_date for run_date, _ in file_counts})
        staging = (self.folder / "_incoming").unique()
        # A complete day is only rewritten if it has since been corrupted, so archive its existing parts.
        for run_date, day in file_counts.keys() & self.days(run_folders):
            self._set_aside(
                run_folders[run_date],
                (
                    run_folders[run_date] / f"work_{run_date}_{day}_*of*.json"
                ).matching_names(),
            )

        def commit_part(run_date: date, day: date, part_index: int) -> None:
            staged_folder = (
                staging
                / f"execution_date={run_date}/file_date={day}/number={part_index}"
            )
            target = (
                run_folders[run_date]
                / f"work_{run_date}_{day}_{part_index + 1}of{file_counts[run_date, day]}.json"
            )
            if not staged_folder.exists():
                (staged_folder / "none").write_text("[]")
            if not target.exists():
                run_folders[run_date].make_folder()
                (name,) = staged_folder.names()
                (staged_folder / name).rename(target)

        try:
            if file_counts:
                bodies_df = build_json_arrays(batch_df, file_counts)
                bodies_df.write.partitionBy(
                    "execution_date", "file_date", "number"
                ).text(staging.path, compression="none")
            parts = [
                (*day_key, part_index)
                for day_key, total in file_counts.items()
                for part_index in range(total)
            ]
            with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
                list(pool.map(lambda part: commit_part(*part), parts))
        finally:
            staging.delete_if_own()
        return file_counts

    def set_aside_replaced(self, run_dates: Collection[date]) -> None:
        """Archive files superseded by a repair so that ``*.json`` readers skip them. Files are renamed, not deleted."""
        run_folders = self._folders_of(run_dates)
        for (run_date, day), total in self.days(run_dates).items():
            day_file_names = (
                run_folders[run_date] / f"work_{run_date}_{day}*.json"
            ).matching_names()
            self._set_aside(
                run_folders[run_date],
                [
                    name
                    for name in day_file_names
                    if not name.endswith(f"of{total}.json")
                ],
            )

    @staticmethod
    def _set_aside(folder: Location, names: Iterable[str]) -> None:
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(
                pool.map(
                    lambda name: (folder / name).rename(
                        folder / f"{name}.replaced-{uuid4().hex}"
                    ),
                    names,
                )
            )

    def _folders_of(self, run_dates: Collection[date]) -> dict[date, Location]:
        existing_folders = {
            run_date: name
            for name, run_date in sorted(
                list_run_folders(self.folder).items(), reverse=True
            )
        }
        return {
            run_date: self.folder / existing_folders.get(run_date, str(run_date))
            for run_date in run_dates
        }
