"""Build the three serving tables from the snapshot and recommendation tables."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.sql import named_aggregates
from citewell.functions.works import IMPACT
from citewell.operators.ranking import first_per_group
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
from citewell.plans.snapshots.run import build_snapshot_warehouse, run_snapshots
from citewell.plans.snapshots.tables import (
    DOMAIN_COLUMNS,
    LEADING_TYPES,
    META_MAIN,
    META_RECENT_FIELD,
    META_TYPE,
    OTHER_TYPES,
    count_columns_ddl,
    sum_columns_expr,
)
from citewell.sources.catalog import Database
from citewell.sources.control import create_literal_df
from citewell.sources.inputs import Inputs
from citewell.sources.tables import TableSpec, Warehouse

log = logging.getLogger(__name__)

# Labels the chat bot uses to query each recommendation type.
HIGHLIGHT_LABEL = "하이라이트"
KEYWORD_LABEL = "키워드"
CITED_LABEL = "인용논문"

SERVED_TYPES = (*LEADING_TYPES, "others")

SERVING_MAIN = TableSpec(
    "serving_main",
    f"""execution_date date, {count_columns_ddl(["total", "total_diff", *DOMAIN_COLUMNS])},
        top_field_domain string, top_field string, top_field_count bigint""",
)
SERVING_TYPE = TableSpec(
    "serving_type", f"execution_date date, {count_columns_ddl(SERVED_TYPES)}"
)
RECOMMENDATIONS = TableSpec(
    "serving_recommendations",
    "execution_date date, title string, url string, type string, keyword string",
    partition_by="execution_date",
    few_rows=True,
)
SERVING_TABLES = (SERVING_MAIN, SERVING_TYPE, RECOMMENDATIONS)


def main_rows(source: Warehouse | Database) -> DataFrame:
    """Return each snapshot with its growth and the field with the most recently published works."""
    top_field_df = first_per_group(
        source.read(META_RECENT_FIELD), ["execution_date"], ["count DESC", "field"]
    ).selectExpr(
        "execution_date",
        "domain AS top_field_domain",
        "field AS top_field",
        "count AS top_field_count",
    )
    # The unpartitioned window is safe because there is only one row per run date.
    totals_df = source.read(META_MAIN).selectExpr(
        "*",
        "coalesce(total - lag(total) OVER (ORDER BY execution_date), 0) AS total_diff",
    )
    return totals_df.join(top_field_df, "execution_date", "left")


def type_rows(source: Warehouse | Database) -> DataFrame:
    """Return each snapshot's counts by type, with all but the leading types summed into ``others``."""
    return source.read(META_TYPE).selectExpr(
        "*", f"{sum_columns_expr(OTHER_TYPES)} AS others"
    )


def build_recommendation_rows(
    source: Warehouse | Database, run_dates: Sequence[date]
) -> DataFrame:
    """Return the deduplicated highlights, keyword picks and most cited works for the given run dates."""

    def select_with_label(
        df: DataFrame, url_column: str, label: str, keyword_expr: str = "string(NULL)"
    ) -> DataFrame:
        return df.selectExpr(
            "execution_date",
            "title",
            f"{url_column} AS url",
            f"'{label}' AS type",
            f"{keyword_expr} AS keyword",
        )

    highlights = source.read(HIGHLIGHT, run_dates).where(f"{IMPACT} > 0")
    recommendations = (
        select_with_label(highlights, "work_url", HIGHLIGHT_LABEL)
        .union(
            select_with_label(
                source.read(TITLE_KEYWORD, run_dates), "doi", KEYWORD_LABEL, "keyword"
            )
        )
        .union(select_with_label(source.read(REF_WORK, run_dates), "doi", CITED_LABEL))
    )
    return recommendations.distinct()


def refresh_main(warehouse: Warehouse, source: Database | None = None) -> None:
    """Rebuild the main table."""
    warehouse.table(SERVING_MAIN).replace(main_rows(source or warehouse))


def refresh_types(warehouse: Warehouse, source: Database | None = None) -> None:
    """Rebuild the type table."""
    warehouse.table(SERVING_TYPE).replace(type_rows(source or warehouse))


def refresh_recommendations(
    warehouse: Warehouse, run_dates: Sequence[date], source: Database | None = None
) -> None:
    """Overwrite the recommendation partitions for the given run dates."""
    warehouse.table(RECOMMENDATIONS).replace_partitions(
        build_recommendation_rows(source or warehouse, run_dates), run_dates
    )


def refresh_serving_tables(
    warehouse: Warehouse, run_dates: Sequence[date], source: Database | None = None
) -> None:
    """Refresh all three serving tables in parallel. If ``source`` is given, read upstream tables via the catalog."""
    run_branches(
        warehouse.spark,
        {
            SERVING_MAIN.name: lambda: refresh_main(warehouse, source),
            SERVING_TYPE.name: lambda: refresh_types(warehouse, source),
            RECOMMENDATIONS.name: lambda: refresh_recommendations(
                warehouse, run_dates, source
            ),
        },
    )


def split_dates_by_readiness(
    warehouse: Warehouse, run_dates: Sequence[date] | None = None
) -> tuple[list[date], list[date]]:
    """Split run dates into (ready, waiting), where ready means that both batches have finished.

    ``run_dates`` defaults to all dates for which either batch has finished.
    """
    counted_dates = get_finished_dates(warehouse, COUNT_STAGE)
    recommended_dates = get_finished_dates(warehouse, RECOMMEND_STAGE)
    candidate_dates = (
        counted_dates | recommended_dates if run_dates is None else set(run_dates)
    )
    ready_dates = sorted(candidate_dates & counted_dates & recommended_dates)
    return ready_dates, sorted(candidate_dates.difference(ready_dates))


def run_publishing(
    warehouse: Warehouse, run_dates: Sequence[date] | None = None
) -> tuple[list[date], list[date]]:
    """Publish the run dates (default: all) for which both batches have finished; return (published, waiting)."""
    ready_dates, waiting_dates = split_dates_by_readiness(warehouse, run_dates)
    for run_date in waiting_dates:
        log.info("run %s waits for an unfinished batch", run_date)

    for spec in SERVING_TABLES:
        warehouse.table(spec)
    if ready_dates:
        refresh_serving_tables(warehouse, ready_dates)
    return ready_dates, waiting_dates


def run_upstream_batches(inputs: Inputs, warehouse: Warehouse) -> None:
    """Run the recommendation and snapshot batches in parallel for all run dates."""
    run_branches(
        warehouse.spark,
        {
            RECOMMEND_STAGE: lambda: recommend_from_records(inputs, warehouse),
            COUNT_STAGE: lambda: run_snapshots(inputs, warehouse),
        },
    )


def publish_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build snapshots for all run dates and return the main serving table."""
    warehouse = build_snapshot_warehouse(spark, data_dir, META_MAIN, META_RECENT_FIELD)
    refresh_main(warehouse)
    return warehouse.read(SERVING_MAIN)


def publish_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build snapshots for all run dates and return the type serving table."""
    warehouse = build_snapshot_warehouse(spark, data_dir, META_TYPE)
    refresh_types(warehouse)
    return warehouse.read(SERVING_TYPE)


def publish_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate recommendations for every landed run and return their serving table."""
    warehouse = Warehouse.scratch(spark)
    recommend_from_records(Inputs(spark, data_dir), warehouse)
    refresh_recommendations(
        warehouse, sorted(get_finished_dates(warehouse, RECOMMEND_STAGE))
    )
    return warehouse.read(RECOMMENDATIONS)


def publish_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both batches, publish, and return each run date's status with a summary of any published data."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_upstream_batches(inputs, warehouse)
    published_dates, waiting_dates = run_publishing(warehouse)

    def create_status_df(run_dates: list[date], status: str) -> DataFrame:
        rows = ((run_date, status) for run_date in run_dates)
        return create_literal_df(spark, rows, "execution_date date, status string")

    recommendation_counts = (
        warehouse.read(RECOMMENDATIONS)
        .groupBy("execution_date")
        .agg(*named_aggregates(n="count(*)"))
    )
    published_df = (
        create_status_df(published_dates, "published")
        .join(warehouse.read(SERVING_MAIN), "execution_date")
        .join(warehouse.read(SERVING_TYPE), "execution_date")
        .join(recommendation_counts, "execution_date", "left")
        .selectExpr(
            "execution_date",
            "status",
            "total",
            "total_diff",
            "top_field",
            f"{sum_columns_expr(SERVED_TYPES)} AS typed_works",
            "coalesce(n, 0) AS recommendations",
        )
    )
    return published_df.unionByName(
        create_status_df(waiting_dates, "waiting"), allowMissingColumns=True
    )
