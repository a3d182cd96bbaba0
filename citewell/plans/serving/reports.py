"""The chat bot's reports. Each is a single query over the latest run date of a serving table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.dates import window_start
from citewell.functions.display import format_thousands, format_percent
from citewell.plans.serving.publish import (
    RECOMMENDATIONS,
    SERVED_TYPES,
    SERVING_MAIN,
    SERVING_TYPE,
    publish_main,
    publish_recommendations,
    publish_types,
    refresh_main,
)
from citewell.plans.serving.statements import Report
from citewell.plans.snapshots.run import build_snapshot_warehouse
from citewell.plans.snapshots.tables import DOMAIN_COLUMNS, META_MAIN, sum_columns_expr


def _unpivot_counts_expr(columns: Iterable[str]) -> str:
    """Build a SQL expression that unpivots count columns into (label, position, works) rows."""
    stack_rows = [
        f"'{column.replace('_', ' ').title()}', {position}, `{column}`"
        for position, column in enumerate(columns, start=1)
    ]
    return (
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (label, position, works)"
    )


def _format_numbers_expr(*columns: str) -> str:
    return ", ".join(
        f"{format_thousands(column)} AS {column}_text" for column in columns
    )


HEADLINE = Report(
    "report_main",
    SERVING_MAIN,
    f"""SELECT execution_date, total, total_diff, top_field_domain, top_field, top_field_count,
               {_format_numbers_expr("total", "total_diff", "top_field_count")}
        FROM {{rows}}""",
)
DOMAIN_LINES = Report(
    "report_domains",
    SERVING_MAIN,
    f"""SELECT label AS domain, position, execution_date, works, {_format_numbers_expr("works")}
        FROM (SELECT execution_date, {_unpivot_counts_expr(DOMAIN_COLUMNS)} FROM {{rows}})""",
)
# Shares are relative to the total of works with a recognized type.
TYPE_LINES = Report(
    "report_types",
    SERVING_TYPE,
    f"""SELECT label, position, execution_date, works, {_format_numbers_expr("works")},
               try_divide(100 * works, typed) AS share_pct, {format_percent("works", "typed")} AS share_text
        FROM (SELECT execution_date, {sum_columns_expr(SERVED_TYPES)} AS typed, {_unpivot_counts_expr(SERVED_TYPES)} FROM {{rows}})""",
)
# A recommendation type missing from the latest date does not fall back to an earlier date.
RECOMMENDATION_LINES = Report(
    "report_recommendations",
    RECOMMENDATIONS,
    f"""SELECT {window_start("execution_date")} AS period_start, execution_date AS period_end, type, keyword, title, url
        FROM {{rows}}""",
)


def report_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot's total, growth and top field by recent work count."""
    return HEADLINE.of(publish_main(spark, data_dir))


def report_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot's work counts per domain."""
    warehouse = build_snapshot_warehouse(spark, data_dir, META_MAIN)
    refresh_main(warehouse)
    return DOMAIN_LINES.of(warehouse.read(SERVING_MAIN))


def report_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot's work counts and percentage shares per publication type."""
    return TYPE_LINES.of(publish_types(spark, data_dir))


def report_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run date's recommendations with the period they cover."""
    return RECOMMENDATION_LINES.of(publish_recommendations(spark, data_dir))
