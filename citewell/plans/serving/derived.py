"""Derived serving tables, each defined by a SELECT statement over the warehouse's tables and views.

A statement defines both the schema and the contents of its table, and always describes the full table. Incremental
loads apply a run date filter on top of it. Spark pushes that filter down to the source partitions only where doing so
cannot change the result, so a statement can safely read other dates, for example to compute growth.
"""

import re
from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.sql import is_in
from citewell.plans.progress import RECOMMEND_STAGE, get_finished_dates
from citewell.plans.recommend.run import recommend_from_records
from citewell.plans.serving.publish import refresh_recommendations
from citewell.plans.serving.reader import SqlReader
from citewell.plans.warehouse import WAREHOUSE_TABLES, run_in_temp_warehouse
from citewell.sources.catalog import SchemaConflictError
from citewell.sources.files import Location
from citewell.sources.inputs import Inputs
from citewell.sources.scratch import discard, materialize
from citewell.sources.tables import PATH_COLUMNS, Table, TableSpec, Warehouse

_RUN_DATE_COLUMN = "execution_date"
_TABLE_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")


class Derivation(NamedTuple):
    """A table ``name`` and its defining ``statement``. The table is partitioned by run date if it has that column."""

    name: str
    statement: str

    @classmethod
    def from_file(cls, file: Location) -> Self:
        """Load a spec from a ``<name>.sql`` file."""
        return cls(file.name.removesuffix(".sql"), file.read_text())


RECOMMENDATION_REPEATS = Derivation(
    "recommendation_repeats",
    """WITH runs AS (
           SELECT execution_date, row_number() OVER (ORDER BY execution_date) AS run
           FROM serving_recommendations GROUP BY execution_date
       ), shown AS (
           SELECT *, row_number() OVER same AS times_shown, min(execution_date) OVER same AS first_shown,
                  lag(execution_date) OVER same AS shown_before
           FROM serving_recommendations JOIN runs USING (execution_date)
           WINDOW same AS (PARTITION BY type, title, url ORDER BY execution_date)
       )
       SELECT execution_date, type, title, url, times_shown, first_shown, shown_before,
              row_number() OVER (PARTITION BY type, title, url, run - times_shown ORDER BY run) AS runs_in_a_row
       FROM shown""",
)


def _get_ownership_marker(warehouse: Warehouse, name: str) -> Location:
    """Return the marker file indicating that ``name`` belongs to a derived table rather than to a job."""
    return warehouse.folder / "_derived" / name


def _require_available_name(warehouse: Warehouse, reader: SqlReader, name: str) -> None:
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is no table name of lower-case letters, digits and underscores"
        )
    registered_names = {row.tableName for row in reader.sql("SHOW TABLES").collect()}
    used_names = (
        registered_names
        | warehouse.folder.names()
        | {spec.name for spec in WAREHOUSE_TABLES}
    )
    if name in used_names and not _get_ownership_marker(warehouse, name).exists():
        raise SchemaConflictError(
            f"{name} already names something other than a derived table"
        )


def _require_writable_schema(df: DataFrame) -> None:
    """Reject unwritable columns before the table is created, because its schema cannot be changed later."""
    if invalid_columns := [
        name
        for name in df.columns
        if name in PATH_COLUMNS or not _TABLE_NAME_PATTERN.fullmatch(name)
    ]:
        raise ValueError(
            f"the columns {invalid_columns} need other names, in lower case and none of {sorted(PATH_COLUMNS)}"
        )
    discard(materialize(df.limit(0)))


def _get_or_create_table(warehouse: Warehouse, name: str, df: DataFrame) -> Table:
    """Return the table with the schema of ``df``, creating it if it does not exist."""
    _require_writable_schema(df)
    is_partitioned = (_RUN_DATE_COLUMN, "date") in df.dtypes and len(df.columns) > 1
    _get_ownership_marker(warehouse, name).create_text_if_missing("")
    return warehouse.table(
        TableSpec(
            name,
            df.schema.toNullable().toDDL(),
            _RUN_DATE_COLUMN if is_partitioned else None,
        )
    )


def derive_tables(
    warehouse: Warehouse,
    specs: Iterable[Derivation],
    run_dates: Sequence[date] | None = None,
    database: str | None = None,
) -> SqlReader:
    """Load the derived tables in order, so each can read earlier ones, and return a reader with them registered.

    Each load is atomic. With ``run_dates``, only those partitions of a partitioned table are overwritten, and a date
    for which the statement returns no rows is cleared. Otherwise the table is fully rebuilt. Raises
    ``SchemaConflictError`` if a statement's schema has changed, or if its name belongs to a report or a job's table.
    """
    reader = SqlReader(warehouse, database)
    for name, statement in specs:
        _require_available_name(warehouse, reader, name)
        df = reader.sql(statement)
        table = _get_or_create_table(warehouse, name, df)
        if table.spec.partition_by and run_dates is not None:
            table.replace_partitions(
                df.where(is_in(_RUN_DATE_COLUMN, run_dates)), run_dates
            )
        else:
            table.replace(df)
        reader.catch_up()
    return reader


def recommendation_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return a derived table of how often, and in how many consecutive runs, each recommendation was shown.

    As in daily operation, the latest run date is published and derived incrementally after all earlier ones.
    """

    def job(warehouse: Warehouse, database: str) -> DataFrame:
        recommend_from_records(Inputs(spark, data_dir), warehouse)
        finished_dates = sorted(get_finished_dates(warehouse, RECOMMEND_STAGE))
        for run_dates in (finished_dates[:-1], finished_dates[-1:]):
            refresh_recommendations(warehouse, run_dates)
            reader = derive_tables(
                warehouse, [RECOMMENDATION_REPEATS], run_dates, database
            )
        return reader.sql(f"TABLE {RECOMMENDATION_REPEATS.name}")

    return run_in_temp_warehouse(spark, job)
