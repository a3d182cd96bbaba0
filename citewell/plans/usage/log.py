"""The append-only log of button presses.

The log is partitioned by month, and each file is sorted by day and id. Deduplicating a small batch against the log
therefore reads only a page or two from each of that month's files, regardless of their size.
"""

import secrets
import threading
from datetime import UTC, date, datetime
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.dates import month_start, utc_day
from citewell.functions.sql import is_in, named_aggregates
from citewell.operators.compaction import compact
from citewell.operators.loads import insert_if_absent
from citewell.plans.progress import run_branches
from citewell.sources.control import collect_small, create_literal_df
from citewell.sources.inputs import Inputs
from citewell.sources.tables import TableSpec, Warehouse

# The values of the chat bot's four buttons.
ANSWERS = ("type", "field", "recommend", "random")
IS_VALID_PRESS = (
    f"(user_id IS NOT NULL AND answer IS NOT NULL AND {is_in('answer', ANSWERS)})"
)

_SELECTION_SCHEMA = "selection_id bigint, user_id string, answer string, selected_at timestamp, received_at timestamp"
_LOG_SCHEMA = f"{_SELECTION_SCHEMA}, day date, month date"
_LAYOUT = {"partition_by": "month", "sorted_by": ("day", "selection_id")}

SELECTION_LOG = TableSpec(
    "selection_log",
    _LOG_SCHEMA,
    internal=("selected_at", "received_at", "day", "month"),
    **_LAYOUT,
)
REJECTED_SELECTIONS = TableSpec(
    "refused_selections", f"{_LOG_SCHEMA}, reason string", **_LAYOUT
)

_press_lock = threading.Lock()


class Press(NamedTuple):
    """A button press event. It is identified by its id and timestamp, so a redelivery must repeat both."""

    selection_id: int
    user_id: str | None
    answer: str | None
    selected_at: datetime

    @classmethod
    def now(cls, user_id: str | None, answer: str | None) -> Self:
        return cls(secrets.randbits(63), user_id, answer, datetime.now(UTC))

    def is_valid(self) -> bool:
        return self.user_id is not None and self.answer in ANSWERS


def add_date_columns(selections: DataFrame) -> DataFrame:
    """Add the UTC ``day`` and ``month`` of each press."""
    day_expr = utc_day("selected_at")
    return selections.selectExpr(
        "*", f"{day_expr} AS day", f"{month_start(day_expr)} AS month"
    )


def build_day_filter(days: list[date]) -> str:
    """Build a predicate on ``day`` that also filters on ``month`` to enable partition pruning."""
    return f"{is_in('month', get_distinct_months(days))} AND {is_in('day', days)}"


def get_distinct_months(days: list[date]) -> list[date]:
    return sorted({day.replace(day=1) for day in days})


def append_selections(warehouse: Warehouse, selections: DataFrame) -> list[date]:
    """Append valid presses without duplicates, quarantine invalid ones, and return the affected days.

    A redelivery has the same day and id as the original, so only the batch's days and id range are checked.
    """
    presses = add_date_columns(selections).selectExpr(
        "*",
        f"{IS_VALID_PRESS} AS is_valid",
        "if(user_id IS NULL, 'no user', 'unknown answer') AS reason",
    )
    id_range_aggs = named_aggregates(low="min(selection_id)", high="max(selection_id)")
    id_ranges = collect_small(presses.groupBy("is_valid", "day").agg(*id_range_aggs))

    def append_to_table(spec: TableSpec, is_valid: bool) -> None:
        table = warehouse.table(spec)
        key = ["selection_id"]
        if table_ranges := [row for row in id_ranges if row.is_valid == is_valid]:
            id_filter = f"selection_id BETWEEN {min(row.low for row in table_ranges)} AND {max(row.high for row in table_ranges)}"
            scan_filter = f"{build_day_filter(sorted(row.day for row in table_ranges))} AND {id_filter}"
            insert_if_absent(
                table,
                presses.where(f"is_valid = {is_valid}"),
                key,
                order=key,
                within=scan_filter,
            )

    run_branches(
        warehouse.spark,
        {
            SELECTION_LOG.name: lambda: append_to_table(SELECTION_LOG, True),
            REJECTED_SELECTIONS.name: lambda: append_to_table(
                REJECTED_SELECTIONS, False
            ),
        },
    )
    return sorted({row.day for row in id_ranges})


def log_press(warehouse: Warehouse, press: Press) -> None:
    """Log a single press with ``append_selections``. Thread-safe: calls within one process are serialized by a lock.

    Multiple processes should instead write their presses to the selections folder for a single stream to ingest.
    """
    with _press_lock:
        append_selections(
            warehouse,
            create_literal_df(
                warehouse.spark, [(*press, datetime.now(UTC))], _SELECTION_SCHEMA
            ),
        )


def compact_log(warehouse: Warehouse) -> list[str]:
    """Compact fragmented month partitions of the log and the rejected table; return the log's rewritten months."""
    compact(warehouse.table(REJECTED_SELECTIONS))
    return compact(warehouse.table(SELECTION_LOG))


def compute_monthly_totals(warehouse: Warehouse) -> DataFrame:
    """Compute the log's control totals per month and button, with the number of ``files`` in each month partition."""
    log = warehouse.read(SELECTION_LOG)
    source_files = log.selectExpr("month", "input_file_name() AS file")
    totals = log.groupBy("month", "answer").agg(
        *named_aggregates(
            presses="count(*)",
            users="count(DISTINCT user_id)",
            first_selected_at="min(selected_at)",
            last_selected_at="max(selected_at)",
        )
    )
    return totals.join(
        source_files.groupBy("month").agg(
            *named_aggregates(files="count(DISTINCT file)")
        ),
        "month",
    )


def log_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all button presses and return the log."""
    warehouse = Warehouse.scratch(spark)
    append_selections(warehouse, Inputs(spark, data_dir).selections)
    return warehouse.read(SELECTION_LOG).select("selection_id", "user_id", "answer")
