"""Readers for the input tables in a data folder."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.inflection import Inflection
from citewell.functions.text import StopWords
from citewell.schemas import INPUT_SCHEMAS
from citewell.sources.control import collect_small
from citewell.sources.files import Location

FILES_PER_BATCH = 1000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class DailyRun(NamedTuple):
    """A single run of the daily jobs. It sees the works indexed as of ``started_at``."""

    started_at: datetime
    execution_date: date


def read_field_map_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained ``field,domain`` CSV with line numbers, as a field's last line takes precedence."""
    field_map_df = spark.read.csv(
        path,
        schema="field string, domain string",
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        mode="FAILFAST",
    )
    return field_map_df.selectExpr(
        "monotonically_increasing_id() + 1 AS line_no", "field", "domain"
    )


class Inputs:
    """Reads input tables from a folder containing one ``<table>.parquet`` file or folder per table.

    Tables are loaded lazily, so only those a job reads need to exist. If set, ``field_map_csv``
    overrides the ``field_domains`` table.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, field_map_csv: str | None = None
    ):
        self.spark = spark
        self.folder = Location(spark, data_dir)
        self.field_map_csv = field_map_csv

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def stream(
        self, table_name: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        source = self.folder / f"{table_name}.parquet"
        if source.is_file():
            # The streaming file source accepts a folder or a glob, but not a single file path.
            source = self.folder / f"{{{table_name}.parquet}}"
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table_name])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source.path)

    @cached_property
    def works(self) -> DataFrame:
        return self.read("works")

    @cached_property
    def landed_works(self) -> DataFrame:
        return self.read("landed_works")

    @cached_property
    def day_files(self) -> DataFrame:
        return self.read("day_files")

    @cached_property
    def detail_replies(self) -> DataFrame:
        return self.read("detail_replies")

    @cached_property
    def selections(self) -> DataFrame:
        return self.read("selections")

    @cached_property
    def field_domains(self) -> DataFrame:
        if self.field_map_csv:
            return read_field_map_csv(self.spark, self.field_map_csv)
        return self.read("field_domains")

    @cached_property
    def stop_words(self) -> StopWords:
        rows = collect_small(self.read("stop_words"))
        return StopWords(
            general=tuple(row.word for row in rows if row.kind == "general"),
            academic=tuple(row.word for row in rows if row.kind == "academic"),
        )

    @cached_property
    def inflection(self) -> Inflection:
        return Inflection(
            self.stop_words.general, collect_small(self.read("word_forms"))
        )

    def starts(self, run_dates: Sequence[date] | None = None) -> list[DailyRun]:
        """Return the job runs for the given run dates (all if None), ordered by start time."""
        runs_df = self.read("job_runs").selectExpr(
            "unix_micros(started_at)", "execution_date"
        )
        return sorted(
            {
                DailyRun(_EPOCH + timedelta(microseconds=micros), run_date)
                for micros, run_date in collect_small(runs_df)
                if run_dates is None or run_date in run_dates
            }
        )
