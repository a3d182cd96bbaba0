"""Register the whole warehouse in the Spark catalog for SQL-based reports and dashboards."""

from collections.abc import Callable, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.sql import literal, quoted
from citewell.plans.progress import (
    COUNT_STAGE,
    RECOMMEND_STAGE,
    get_finished_dates,
    run_branches,
)
from citewell.plans.recommend.highlights import HIGHLIGHT
from citewell.plans.recommend.keywords import TITLE_KEYWORD
from citewell.plans.recommend.references import REF_WORK
from citewell.plans.recommend.run import recommend_from_records
from citewell.plans.serving.publish import SERVING_TABLES, refresh_serving_tables
from citewell.plans.serving.views import REPORT_LINES, create_report_views
from citewell.plans.snapshots.run import SNAPSHOTS, run_snapshots
from citewell.plans.usage.log import SELECTION_LOG, append_selections
from citewell.sources.catalog import Database
from citewell.sources.control import collect_small, create_literal_df
from citewell.sources.inputs import Inputs
from citewell.sources.tables import TableSpec, Warehouse

WAREHOUSE_TABLES = (
    *SNAPSHOTS,
    HIGHLIGHT,
    TITLE_KEYWORD,
    REF_WORK,
    *SERVING_TABLES,
    SELECTION_LOG,
)


def register_warehouse_tables(
    warehouse: Warehouse, database: str | None = None
) -> Database:
    """Create any of the twelve tables that are missing, and register them all so SQL can describe and query them."""
    for spec in WAREHOUSE_TABLES:
        warehouse.table(spec)
    return warehouse.attach(database)


def publish_from_registered_tables(warehouse: Warehouse, database: Database) -> None:
    """Rebuild the three serving tables for all run dates, reading their source tables through the Spark catalog."""
    refresh_serving_tables(
        warehouse,
        sorted(get_finished_dates(warehouse, RECOMMEND_STAGE)),
        source=database,
    )


def load_warehouse(
    inputs: Inputs, warehouse: Warehouse, database: str | None = None
) -> Database:
    """Register the twelve tables and load them for every run date. The load is idempotent."""
    registered_database = register_warehouse_tables(warehouse, database)
    run_branches(
        warehouse.spark,
        {
            RECOMMEND_STAGE: lambda: recommend_from_records(inputs, warehouse),
            COUNT_STAGE: lambda: run_snapshots(inputs, warehouse),
            SELECTION_LOG.name: lambda: append_selections(warehouse, inputs.selections),
        },
    )
    publish_from_registered_tables(warehouse, registered_database)
    return registered_database


def _profile_table(database: Database, spec: TableSpec) -> DataFrame:
    """Profile a registered table in a single scan. Distinct counts require a shuffle on the column values."""
    table = database.read(spec)
    profile_exprs = (
        f"""struct({literal(spec.name)} AS table_name, {literal(name)} AS column_name, {position} AS position,
                   {literal(data_type)} AS data_type, count(*) AS row_count, count(*) - count({quoted(name)}) AS null_count,
                   count(DISTINCT {quoted(name)}) AS distinct_count)"""
        for position, (name, data_type) in enumerate(table.dtypes, start=1)
    )
    return table.selectExpr(f"array({', '.join(profile_exprs)}) AS columns").selectExpr(
        "inline(columns)"
    )


def describe_columns(
    database: Database, tables: Sequence[TableSpec] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return the position, data type, and row, null and distinct counts of every column in the registered tables."""
    return reduce(DataFrame.union, (_profile_table(database, spec) for spec in tables))


def run_in_temp_warehouse(
    spark: SparkSession, job: Callable[[Warehouse, str], DataFrame]
) -> DataFrame:
    """Run a job in a temporary warehouse and database, collecting its small result before unregistering the tables."""
    warehouse = Warehouse.scratch(spark)
    try:
        result = job(warehouse, f"citewell_{uuid4().hex}")
        return create_literal_df(
            spark, collect_small(result), result.schema.toNullable().toDDL()
        )
    finally:
        warehouse.detach()


def warehouse_sql_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and load the whole warehouse, republish the serving tables, and profile every column through SQL."""

    def job(warehouse: Warehouse, database_name: str) -> DataFrame:
        database = load_warehouse(Inputs(spark, data_dir), warehouse, database_name)
        publish_from_registered_tables(warehouse, database)
        return describe_columns(database)

    return run_in_temp_warehouse(spark, job)


def sql_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the report views, load their underlying tables, and return all report lines from the SQL view."""

    def job(warehouse: Warehouse, database_name: str) -> DataFrame:
        database = create_report_views(warehouse, database_name)
        load_warehouse(Inputs(spark, data_dir), warehouse, database_name)
        return spark.table(database.view(REPORT_LINES))

    return run_in_temp_warehouse(spark, job)
