"""Expose the reports and dashboard data as views for SQL-only clients.

The views reference tables by their catalog entries, which every load updates, so they never need to be refreshed.
"""

from citewell.functions.display import format_thousands
from citewell.functions.sql import array_of
from citewell.plans.serving.dashboards import DAILY_TREND, FIELD_SHARES
from citewell.plans.serving.publish import CITED_LABEL, HIGHLIGHT_LABEL, KEYWORD_LABEL
from citewell.plans.serving.reports import (
    DOMAIN_LINES,
    HEADLINE,
    RECOMMENDATION_LINES,
    TYPE_LINES,
)
from citewell.sources.catalog import Database
from citewell.sources.tables import Warehouse

REPORTS = (
    HEADLINE,
    DOMAIN_LINES,
    TYPE_LINES,
    RECOMMENDATION_LINES,
    FIELD_SHARES,
    DAILY_TREND,
)
# Union of the four chat bot reports in a common schema, each identified by the value of its button.
REPORT_LINES = "report_lines"

_LABEL_DISPLAY_ORDER = (CITED_LABEL, KEYWORD_LABEL, HIGHLIGHT_LABEL)


def _build_report_lines_sql(database: Database) -> str:
    """Build the union view's SQL. Filtering on ``report`` prunes the other branches, so only one table is scanned."""
    main_view, domains_view, types_view, recommendations_view = (
        database.view(report.name)
        for report in (HEADLINE, DOMAIN_LINES, TYPE_LINES, RECOMMENDATION_LINES)
    )
    display_order = f"array_position({array_of(_LABEL_DISPLAY_ORDER)}, type), title NULLS LAST, url NULLS LAST"
    return f"""
        SELECT report, position, execution_date, label, detail, works, {format_thousands("works")} AS works_text,
               keyword, url
        FROM (
            SELECT 'main' AS report, execution_date,
                   stack(3, 1, 'Total', NULL, total, 2, 'Growth', NULL, total_diff,
                         3, top_field, top_field_domain, top_field_count) AS (position, label, detail, works),
                   NULL AS keyword, NULL AS url
            FROM {main_view}
            UNION ALL
            SELECT 'field', execution_date, position, domain, NULL, works, NULL, NULL FROM {domains_view}
            UNION ALL
            SELECT 'type', execution_date, position, label, share_text, works, NULL, NULL FROM {types_view}
            UNION ALL
            SELECT 'recommend', period_end, row_number() OVER (PARTITION BY period_end ORDER BY {display_order}),
                   type, title, NULL, keyword, url
            FROM {recommendations_view}
        )"""


def create_report_views(warehouse: Warehouse, database: str | None = None) -> Database:
    """Register the warehouse's tables and create a view for each report. A view is empty until its table is loaded."""
    for report in REPORTS:
        warehouse.table(report.table)
    attached_db = warehouse.attach(database)
    for report in REPORTS:
        attached_db.define(
            report.name, report.over(attached_db.view(report.table.name))
        )
    attached_db.define(REPORT_LINES, _build_report_lines_sql(attached_db))
    return attached_db
