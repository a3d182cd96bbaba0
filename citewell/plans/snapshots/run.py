"""Batch job that counts works and loads the snapshot tables.

A snapshot captures the catalog as of the first run for its date. Loads therefore insert only missing keys, which
also makes an interrupted batch safe to rerun.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.dates import LOOKBACK_DAYS, in_any_window
from citewell.functions.sql import named_aggregates
from citewell.operators.loads import insert_if_absent
from citewell.plans.progress import COUNT_STAGE, mark_finished, run_branches
from citewell.plans.snapshots.census import RECENT_DAYS, CatalogCounts
from citewell.plans.snapshots.tables import (
    META_DAILY,
    META_FIELD,
    META_MAIN,
    META_RECENT_FIELD,
    META_TYPE,
    TYPE_COLUMNS,
    sum_columns_expr,
)
from citewell.sources.inputs import Inputs, DailyRun
from citewell.sources.tables import Table, TableSpec, Warehouse


@dataclass(frozen=True)
class SnapshotSpec:
    """A snapshot table's aggregation, its key within a run date, and its deduplication order within a run start.

    ``days`` is the window length for tables that count only works in a publication date window.
    """

    count: Callable[[CatalogCounts, Inputs], DataFrame]
    works_counted: str
    keys: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()
    days: int | None = None


# Two raw names can normalize to the same field; keep the one with more works.
_FIELD_SNAPSHOT_OPTIONS = {
    "works_counted": "count",
    "keys": ("field",),
    "precedence": ("count DESC", "raw_field"),
}

SNAPSHOTS = {
    META_MAIN: SnapshotSpec(lambda counts, _: counts.by_domain(), "total"),
    META_DAILY: SnapshotSpec(
        lambda counts, _: counts.by_day_and_domain(),
        "total",
        ("publication_date",),
        days=LOOKBACK_DAYS,
    ),
    META_TYPE: SnapshotSpec(
        lambda counts, _: counts.by_type(), sum_columns_expr(TYPE_COLUMNS)
    ),
    META_FIELD: SnapshotSpec(
        lambda counts, inputs: counts.by_field(inputs.field_domains),
        **_FIELD_SNAPSHOT_OPTIONS,
    ),
    META_RECENT_FIELD: SnapshotSpec(
        lambda counts, inputs: counts.by_recent_field(inputs.field_domains),
        **_FIELD_SNAPSHOT_OPTIONS,
        days=RECENT_DAYS,
    ),
}


def build_catalog_counts(
    works: DataFrame, run_starts: Sequence[DailyRun], tables: Sequence[TableSpec]
) -> CatalogCounts:
    """Build ``CatalogCounts`` over only the publication dates that the given tables need."""
    window_lengths = [SNAPSHOTS[spec].days for spec in tables]
    if window_lengths and all(window_lengths):
        run_dates = [start.execution_date for start in run_starts]
        works = works.where(
            in_any_window("publication_date", run_dates, max(window_lengths))
        )
    return CatalogCounts(works, run_starts)


def run_snapshots(
    inputs: Inputs,
    warehouse: Warehouse,
    run_dates: Sequence[date] | None = None,
    tables: Sequence[TableSpec] = tuple(SNAPSHOTS),
) -> None:
    """Compute counts for every start of the given run dates (default: all) and insert rows for missing keys.

    The dates are marked as finished only if all five tables were loaded.
    """
    run_starts = inputs.starts(run_dates)
    target_tables = [warehouse.table(spec) for spec in tables]
    if not run_starts:
        return
    counts = build_catalog_counts(inputs.works, run_starts, tables)
    if len(tables) > 1:
        counts.condense()

    def load_snapshot(table: Table) -> None:
        snapshot = SNAPSHOTS[table.spec]
        insert_if_absent(
            table,
            snapshot.count(counts, inputs),
            keys=["execution_date", *snapshot.keys],
            order=["started_at", *snapshot.precedence],
        )

    run_branches(
        warehouse.spark,
        {table.spec.name: partial(load_snapshot, table) for table in target_tables},
    )
    if set(tables) == set(SNAPSHOTS):
        mark_finished(
            warehouse, COUNT_STAGE, {start.execution_date for start in run_starts}
        )


def build_snapshot_warehouse(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> Warehouse:
    """Create a scratch warehouse with the given snapshot tables loaded for all run dates."""
    warehouse = Warehouse.scratch(spark)
    run_snapshots(Inputs(spark, data_dir), warehouse, tables=tables)
    return warehouse


def snapshot_main_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, per-domain and open access work counts for each run date."""
    return build_snapshot_warehouse(spark, data_dir, META_MAIN).read(META_MAIN)


def snapshot_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work counts per domain and publication date, as of each run, over its seven-day window."""
    return build_snapshot_warehouse(spark, data_dir, META_DAILY).read(META_DAILY)


def snapshot_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work counts for the 24 publication types on each run date."""
    return build_snapshot_warehouse(spark, data_dir, META_TYPE).read(META_TYPE)


def snapshot_field_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work counts per field for each run date, with the field's mapped domain."""
    return build_snapshot_warehouse(spark, data_dir, META_FIELD).read(META_FIELD)


def snapshot_recent_field_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-field counts, as of each run, of works published on the run date or the three preceding days."""
    return build_snapshot_warehouse(spark, data_dir, META_RECENT_FIELD).read(
        META_RECENT_FIELD
    )


def summarize_snapshots(warehouse: Warehouse) -> DataFrame:
    """Return the row count and total works counted per snapshot table and run date."""
    snapshot_dfs = (
        warehouse.read(spec).selectExpr(
            f"'{spec.name}' AS table_name",
            "execution_date",
            f"{snapshot.works_counted} AS works",
        )
        for spec, snapshot in SNAPSHOTS.items()
    )
    return (
        reduce(DataFrame.union, snapshot_dfs)
        .groupBy("table_name", "execution_date")
        .agg(*named_aggregates(row_count="count(*)", works_counted="sum(works)"))
    )


def snapshot_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a batch interrupted after its first table, rerun it, and summarize the stored snapshots."""
    warehouse = build_snapshot_warehouse(spark, data_dir, META_MAIN)
    run_snapshots(Inputs(spark, data_dir), warehouse)
    return summarize_snapshots(warehouse)
