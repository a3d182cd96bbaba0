"""Read and write day files: JSON arrays of the works for one publication day, stored in one folder per run date.

Readers return one row per file (execution_date, file_name, file_date, body), whether the source is
a landing folder or the upload table. Downstream processing is the same for both.

External producers write ``work_<run>_<day>_<n>.json`` files to a run folder. ``write_landing`` adds a versioned
subfolder of such files, partitioned by day. The latest version supersedes everything else in the run folder.
"""

import math
import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.functions.dates import parse_iso_date
from citewell.functions.loose_json import extract_object_ids
from citewell.functions.sql import named_aggregates
from citewell.operators.parallelism import spread
from citewell.schemas import RECORD_TYPES
from citewell.sources.control import filter_by_run_dates, create_literal_df
from citewell.sources.files import Location, read_whole_files
from citewell.sources.inputs import Inputs
from citewell.sources.scratch import materialize

# A JSON array is not splittable across tasks, so large days are sharded into files of about this many records.
RECORDS_PER_FILE = 5_000
FILE_KEY = ["execution_date", "file_name"]
IS_DAY_FILE = "endswith(file_name, '.json')"
RUN_FOLDER_PATTERN = r"(?:execution_date=)?(\d{4}-\d\d-\d\d)"

_FILES_PER_TASK = 16
_FILE_NAME_PATTERN = (
    r"^work_\d{4}-\d\d-\d\d_(\d{4}-\d\d-\d\d)(?:_\d+(?:of\d+)?)?\.json$"
)
_JSON_RECORD_SCHEMA = ", ".join(
    f"{name}: {data_type}"
    for name, data_type in (RECORD_TYPES | {"publication_date": "string"}).items()
)


def get_latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Deduplicate the upload table's JSON files, keeping the latest upload per run date and file name.

    Superseded uploads are computed from the key columns alone and materialized. Spark then knows that
    side of the join is small and avoids shuffling the file bodies.
    """
    files_df = uploads_df.where(IS_DAY_FILE)
    latest_df = files_df.groupBy(FILE_KEY).agg(
        *named_aggregates(upload_id="max(upload_id)")
    )
    superseded_df = materialize(
        files_df.select("upload_id").join(latest_df, "upload_id", "left_anti")
    )
    return files_df.join(superseded_df, "upload_id", "left_anti")


def list_run_folders(landing: Location) -> dict[str, date]:
    """Map each folder named ``<date>`` or ``execution_date=<date>`` to its run date."""
    matches = (re.fullmatch(RUN_FOLDER_PATTERN, name) for name in landing.names())
    return {match[0]: date.fromisoformat(match[1]) for match in matches if match}


def _get_latest_landing_number(run_folder: Location) -> int:
    """Return the run's latest landing version number, or 0 if there is none."""
    versions = (
        name.removeprefix("landing=")
        for name in (run_folder / "landing=*").matching_names()
    )
    return max(map(int, versions), default=0)


def _read_landing_files(landing: Location, folders: Sequence[Location]) -> DataFrame:
    """Read files written by ``write_landing``, deriving each name from its run date, day and content hash."""
    reader = landing.spark.read.schema(
        "value string, execution_date date, file_date date"
    )
    text_df = reader.option("basePath", landing.path).text(
        [folder.path for folder in folders], wholetext=True
    )
    file_name_expr = "format_string('work_%s_%s_%x.json', string(execution_date), string(file_date), xxhash64(value))"
    return text_df.selectExpr("execution_date", file_name_expr, "file_date", "value")


def read_delivered_files(
    spark: SparkSession, file_counts_by_glob: Mapping[Location, int]
) -> DataFrame:
    """Read all files matching the globs, including zero-byte files. The file counts determine the parallelism."""
    empty_df = create_literal_df(
        spark, [], "execution_date date, file_name string, file_date date, body string"
    )
    if not file_counts_by_glob:
        return empty_df
    num_tasks = math.ceil(sum(file_counts_by_glob.values()) / _FILES_PER_TASK)
    files_df = read_whole_files(list(file_counts_by_glob), num_tasks).selectExpr(
        "*", "substring_index(path, '/', -1) AS file_name"
    )
    file_date_expr = f"regexp_extract(file_name, r'{_FILE_NAME_PATTERN}')"
    run_date_expr = f"date(regexp_extract(path, r'{RUN_FOLDER_PATTERN}/[^/]+$'))"
    return empty_df.union(
        files_df.selectExpr(
            run_date_expr, "file_name", parse_iso_date(file_date_expr), "body"
        )
    )


def read_landing(
    landing: Location, run_dates: Sequence[date] | None = None
) -> DataFrame:
    """Read the day files for the given run dates, or for all runs if None."""
    version_folders, file_counts_by_glob = [], {}
    for name, run_date in list_run_folders(landing).items():
        if run_dates is None or run_date in run_dates:
            pattern = landing / name / "*.json"
            if version := _get_latest_landing_number(landing / name):
                version_folders.append(landing / name / f"landing={version}")
            elif file_count := pattern.count_matches():
                file_counts_by_glob[pattern] = file_count
    files_df = read_delivered_files(landing.spark, file_counts_by_glob)
    return (
        files_df.union(_read_landing_files(landing, version_folders))
        if version_folders
        else files_df
    )


def read_run_files(
    inputs: Inputs,
    run_dates: Sequence[date] | None = None,
    landing: Location | None = None,
) -> tuple[DataFrame, list[date]]:
    """Return the files and dates of the given runs (all if None), from ``landing`` if set, else the upload table."""
    if landing is None:
        uploads_df, run_dates = filter_by_run_dates(inputs.day_files, run_dates)
        return get_latest_uploads(uploads_df), run_dates
    run_dates = sorted(
        set(list_run_folders(landing).values() if run_dates is None else run_dates)
    )
    return read_landing(landing, run_dates), run_dates


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each file body into ``elements``. On failure, set ``problem`` and retain the raw body.

    A file that is not exactly one JSON array of objects is rejected in full, never partially parsed.
    """
    valid_body_expr = f"if({extract_object_ids('body')} IS NOT NULL, body, NULL)"
    parsed_df = files_df.selectExpr(
        "*",
        f"from_json({valid_body_expr}, 'array<struct<{_JSON_RECORD_SCHEMA}>>') AS elements",
    )
    return parsed_df.selectExpr(
        "* EXCEPT (body)",
        r"""CASE WHEN elements IS NOT NULL THEN NULL
                 WHEN body RLIKE r'[^ \t\r\n]' THEN 'invalid file'
                 ELSE 'empty file' END AS problem""",
        "if(elements IS NULL, body, NULL) AS body",
    )


def extract_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed files into one typed row per element with a non-null id."""
    # posexplode_outer prevents Spark from inferring a filter that would parse the file again.
    exploded_df = parsed_df.selectExpr(
        *FILE_KEY, "posexplode_outer(elements) AS (index, record)"
    )
    column_exprs = {name: f"record.{name}" for name in RECORD_TYPES}
    column_exprs["publication_date"] = parse_iso_date("record.publication_date")
    return exploded_df.where("record.id IS NOT NULL").selectExpr(
        *FILE_KEY,
        "index + 1 AS position",
        *(f"{expr} AS {name}" for name, expr in column_exprs.items()),
    )


def extract_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return the records and files that ``extract_records`` drops, with a reason. Unparseable files keep their body."""
    missing_id_positions = "array_compact(transform(elements.id, (id, index) -> if(id IS NULL, index + 1, NULL)))"
    return parsed_df.selectExpr(
        *FILE_KEY,
        f"explode(if(problem IS NULL, {missing_id_positions}, array(int(NULL)))) AS position",
        "coalesce(problem, 'record without id') AS reason",
        "body",
    )


def parse_records(files_df: DataFrame) -> DataFrame:
    """Parse raw files directly into records, for jobs that need only the records."""
    return extract_records(parse_files(files_df))


def build_json_arrays(
    batch_df: DataFrame, file_counts: Mapping[tuple[date, date], int]
) -> DataFrame:
    """Shard each run date and day into ``file_counts`` files by id hash, returning each file's ``number`` and ``body``."""
    file_count_rows = (
        (*day_key, num_files) for day_key, num_files in file_counts.items()
    )
    file_counts_df = create_literal_df(
        batch_df.sparkSession,
        file_count_rows,
        "execution_date date, publication_date date, files int",
    )
    return (
        batch_df.join(
            F.broadcast(file_counts_df), ["execution_date", "publication_date"]
        )
        .selectExpr(
            "execution_date",
            "publication_date AS file_date",
            "pmod(xxhash64(id), files) AS number",
            f"to_json(struct({', '.join(RECORD_TYPES)}), map('ignoreNullFields', 'false')) AS record",
        )
        .transform(spread, "execution_date", "file_date", "number")
        .groupBy("execution_date", "file_date", "number")
        .agg(
            *named_aggregates(
                body=r"concat('[', concat_ws(',\n', sort_array(collect_list(record))), ']')"
            )
        )
    )


def _rename_part_files(staging: Location, run_and_day: tuple[date, date]) -> None:
    """Rename part files to the name and suffix that consumers expect, since Spark writers cannot set file names."""
    run_date, day = run_and_day
    folder = staging / f"execution_date={run_date}/file_date={day}"
    numbered_parts = enumerate(sorted(folder.names()), start=1)
    folder.rename_entries(
        {
            part: f"work_{run_date}_{day}_{number}.json"
            for number, part in numbered_parts
        }
    )


def write_landing(
    batch_df: DataFrame,
    landing: Location,
    record_counts: Mapping[tuple[date, date], int],
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write the batch to ``execution_date=<run>/landing=<n>/file_date=<day>/``, one JSON array per ``.json`` file.

    ``record_counts`` is keyed by run date and publication day; days without records produce no file.
    All files are staged first, then each run is committed with a single rename that supersedes its
    previous version, so a failure at any point leaves the previous files readable.
    """
    bodies_df = build_json_arrays(
        batch_df,
        {
            day_key: math.ceil(count / records_per_file)
            for day_key, count in record_counts.items()
        },
    ).drop("number")
    staging = (landing / "_incoming").unique()
    try:
        bodies_df.write.partitionBy("execution_date", "file_date").option(
            "maxRecordsPerFile", 1
        ).text(staging.path)
        with ThreadPoolExecutor() as pool:
            list(pool.map(partial(_rename_part_files, staging), record_counts))
        for name in sorted(
            {f"execution_date={run_date}" for run_date, _ in record_counts}
        ):
            (staging / name).make_folder()
            (landing / name).make_folder()
            (staging / name).rename(
                landing
                / name
                / f"landing={_get_latest_landing_number(landing / name) + 1}"
            )
    finally:
        staging.delete_if_own()
