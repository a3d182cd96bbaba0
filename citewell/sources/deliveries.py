"""Read externally delivered JSON day files from a landing folder, using the upload table's schema.

A file's modification time in milliseconds serves as its ``upload_id``. It comes from the folder listing, so queries
that omit ``body`` or filter on modification time do not open unneeded files. Spark skips zero-byte files,
so they are treated as missing here; ``citewell.plans.collection.validate`` reports them.
"""

from collections.abc import Collection
from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import DataFrame

from citewell.functions.dates import parse_iso_date
from citewell.session import with_default_settings
from citewell.sources.day_files import RUN_FOLDER_PATTERN, list_run_folders
from citewell.sources.files import Location

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Recursive lookup disables partition inference. A file may be archived between listing and reading.
_READ_OPTIONS = {
    "pathGlobFilter": "*.json",
    "recursiveFileLookup": True,
    "ignoreMissingFiles": True,
}
# By default, a stream would skip files copied in with a modification time more than a week old.
_MAX_FILE_AGE = "36500d"
# Every micro-batch costs several table loads regardless of its size, and most day files are tiny.
_MAX_BYTES_PER_BATCH = 256 << 20


def _to_uploads(files_df: DataFrame) -> DataFrame:
    run_date_expr = parse_iso_date(
        f"regexp_extract(path, r'/{RUN_FOLDER_PATTERN}/[^/]+$')"
    )
    return files_df.selectExpr(
        "unix_millis(modificationTime) AS upload_id",
        f"{run_date_expr} AS execution_date",
        "substring_index(path, '/', -1) AS file_name",
        "make_valid_utf8(string(content)) AS body",
    ).where("execution_date IS NOT NULL")


class DeliverySource:
    """Batch and streaming source for the ``.json`` files directly under a landing folder's run folders."""

    def __init__(self, landing: Location):
        self.landing = landing

    def run_dates(self) -> set[date]:
        return set(list_run_folders(self.landing).values())

    def as_small_files(self) -> AbstractContextManager[None]:
        """Return a context tuned for many small files. By default, a task lists one path or reads at most 32 files."""
        spark = self.landing.spark
        return with_default_settings(
            spark,
            {
                "spark.sql.files.openCostInBytes": "32k",
                "spark.sql.sources.ignoreDataLocality": "true",
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                    spark.sparkContext.defaultParallelism
                ),
            },
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream each file once, oldest first. Files overwritten in place are not reprocessed.

        Micro-batches are limited by size in bytes unless ``files_per_batch`` is given.
        """
        byte_limit = {"maxBytesPerTrigger": _MAX_BYTES_PER_BATCH}
        trigger_limit = (
            byte_limit
            if files_per_batch is None
            else {"maxFilesPerTrigger": files_per_batch}
        )
        reader = self.landing.spark.readStream.options(
            maxFileAge=_MAX_FILE_AGE, **trigger_limit
        )
        return _to_uploads(
            reader.load(
                f"{self.landing}/*????-??-??",
                "binaryFile",
                _BINARY_FILE_SCHEMA,
                **_READ_OPTIONS,
            )
        )

    def read(
        self, run_dates: Collection[date], min_upload_id: int | None = None
    ) -> DataFrame:
        """Read the current files for ``run_dates``, optionally filtered to ``upload_id >= min_upload_id``."""
        folders = [
            f"{self.landing}/{name}"
            for name, run_date in list_run_folders(self.landing).items()
            if run_date in run_dates
        ]
        files_df = self.landing.spark.read.load(
            folders, "binaryFile", _BINARY_FILE_SCHEMA, **_READ_OPTIONS
        )
        return _to_uploads(
            files_df
            if min_upload_id is None
            else files_df.where(
                f"modificationTime >= timestamp_millis({min_upload_id})"
            )
        )
