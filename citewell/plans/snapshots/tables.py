"""Specs for the five snapshot tables, and the categories that are pivoted into count columns."""

from collections.abc import Iterable

from citewell.functions.works import MAIN_DOMAINS
from citewell.sources.tables import TableSpec

# Maps each column name to the underscored domain name that it counts.
DOMAIN_COLUMNS = {
    name.lower(): name
    for name in (*(domain.replace(" ", "_") for domain in MAIN_DOMAINS), "unknown")
}

# Publication types that reports show individually, followed by those they aggregate as "others".
LEADING_TYPES = (
    "article",
    "book_chapter",
    "dataset",
    "preprint",
    "dissertation",
    "book",
    "review",
    "paratext",
)
OTHER_TYPES = (
    "other",
    "libguides",
    "letter",
    "reference_entry",
    "report",
    "peer_review",
    "editorial",
    "erratum",
    "standard",
    "grant",
    "supplementary_materials",
    "retraction",
    "book_section",
    "database",
    "software",
    "report_component",
)
TYPE_COLUMNS = LEADING_TYPES + OTHER_TYPES


def count_columns_ddl(columns: Iterable[str]) -> str:
    return ", ".join(f"`{name}` bigint" for name in columns)


def sum_columns_expr(columns: Iterable[str]) -> str:
    """Return a SQL expression for the row-wise sum of the columns, treating nulls as 0."""
    return "(" + " + ".join(f"coalesce(`{name}`, 0)" for name in columns) + ")"


META_MAIN = TableSpec(
    "meta_main",
    f"execution_date date, {count_columns_ddl(['total', *DOMAIN_COLUMNS, 'oa_true'])}",
)
META_DAILY = TableSpec(
    "meta_daily",
    f"execution_date date, publication_date date, {count_columns_ddl(['total', *DOMAIN_COLUMNS])}",
)
META_TYPE = TableSpec(
    "meta_type", f"execution_date date, {count_columns_ddl(TYPE_COLUMNS)}"
)
META_FIELD = TableSpec(
    "meta_field", "execution_date date, field string, domain string, count bigint"
)
META_RECENT_FIELD = TableSpec(
    "meta_3days_field",
    "execution_date date, field string, start_date date, end_date date, domain string, count bigint",
)
