"""The selection log, hourly counts and visits, from the stream of button presses.

Counts and visits are derived from the log, in which every press stands exactly once. A late press
simply has its day, or its user's visits from then on, derived again.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citewell.functions.dates import utc_day, utc_hour
from citewell.functions.sql import literal, named_aggregates
from citewell.operators.joins import join_per_key
from citewell.operators.sessions import sessionize
from citewell.plans.progress import run_branches
from citewell.plans.usage.log import (
    IS_VALID_PRESS,
    SELECTION_LOG,
    append_selections,
    get_distinct_months,
    build_day_filter,
)
from citewell.sources.control import collect_distinct_values
from citewell.sources.inputs import Inputs
from citewell.sources.scratch import discard, materialize
from citewell.sources.tables import TableSpec, Warehouse
from citewell.streaming.runner import follow

HOURLY_SELECTIONS = TableSpec(
    "hourly_selections",
    """hour_start timestamp, answer string, presses bigint, users bigint, late_presses bigint,
       day date, month date""",
    partition_by="month",
    few_rows=True,
)
VISITS = TableSpec(
    "visits",
    """user_id string, started_at timestamp, ended_at timestamp, presses bigint,
       first_answer string, last_answer string, ended_on date""",
    partition_by="ended_on",
)

VISIT_GAP_SECONDS = 30 * 60

RefreshFn = Callable[[Warehouse, DataFrame, list[date]], None]


def refresh_hourly_counts(
    warehouse: Warehouse, _batch: DataFrame, days: list[date]
) -> None:
    """Count the touched days again from the log."""
    counts = (
        warehouse.read(SELECTION_LOG)
        .where(build_day_filter(days))
        .selectExpr("*", f"{utc_hour('selected_at')} AS hour_start")
        .groupBy("hour_start", "answer", "day", "month")
        .agg(
            *named_aggregates(
                presses="count(*)",
                users="count(DISTINCT user_id)",
                late_presses=f"count_if({utc_hour('received_at')} > hour_start)",
            )
        )
    )
    table = warehouse.table(HOURLY_SELECTIONS)
    untouched = table.read(get_distinct_months(days)).where(
        f"NOT ({build_day_filter(days)})"
    )
    table.replace_partitions(untouched.unionByName(counts), get_distinct_months(days))


def _get_recompute_start_times(
    visits: DataFrame, batch: DataFrame, first_day: date
) -> DataFrame:
    """Per user of the batch, ``since`` when visits can change: the first new press, or a visit it joins."""
    earliest = (
        batch.where(IS_VALID_PRESS)
        .groupBy("user_id")
        .agg(*named_aggregates(since="min(selected_at)"))
    )
    recent = visits.where(f"ended_on >= {literal(first_day - timedelta(1))}")
    joined = join_per_key(recent, earliest, ["user_id"]).where(
        f"unix_micros(since) - unix_micros(ended_at) <= {VISIT_GAP_SECONDS * 1_000_000}"
    )
    moments = earliest.union(joined.select("user_id", "started_at"))
    return moments.groupBy("user_id").agg(*named_aggregates(since="min(since)"))


def refresh_visits(warehouse: Warehouse, batch: DataFrame, days: list[date]) -> None:
    """Form the visits of the batch's users again, from the first that a new press can touch.

    New visits are added, and a stored day is written again only if one of its visits has changed.
    """
    table = warehouse.table(VISITS)
    restarts = materialize(_get_recompute_start_times(table.read(), batch, days[0]))
    if first_day := restarts.selectExpr(utc_day("min(since)")).first()[0]:
        log = warehouse.read(SELECTION_LOG).where(
            f"month >= {literal(first_day.replace(day=1))} AND day >= {literal(first_day)}"
        )
        formed = materialize(
            _build_visits(
                join_per_key(log, restarts, ["user_id"]).where("selected_at >= since")
            )
        )
        stored = join_per_key(
            table.read().where(f"ended_on >= {literal(first_day)}"),
            restarts,
            ["user_id"],
        )
        stored = stored.where("started_at >= since").select(formed.columns)
        outdated = materialize(stored.join(formed, formed.columns, "left_anti"))
        table.replace_keys(
            formed.join(stored, formed.columns, "left_anti"),
            outdated.select("user_id", "started_at"),
            collect_distinct_values(outdated, "ended_on"),
        )
        discard(formed, outdated)
    discard(restarts)


def _build_visits(presses: DataFrame) -> DataFrame:
    events = presses.select("user_id", "selected_at", "selection_id", "answer")
    return sessionize(events, "user_id", "selected_at", VISIT_GAP_SECONDS).selectExpr(
        "user_id",
        "first.selected_at AS started_at",
        "last.selected_at AS ended_at",
        "events AS presses",
        "first.answer AS first_answer",
        "last.answer AS last_answer",
        f"{utc_day('last.selected_at')} AS ended_on",
    )


def follow_selections(
    selections: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    derived: Sequence[RefreshFn] = (refresh_hourly_counts, refresh_visits),
) -> StreamingQuery:
    """Keep the selection log current, and with it the ``derived`` tables."""

    def load(warehouse: Warehouse, batch: DataFrame) -> None:
        if days := append_selections(warehouse, batch):
            refreshes = {
                refresh.__name__: partial(refresh, warehouse, batch, days)
                for refresh in derived
            }
            run_branches(warehouse.spark, refreshes)

    return follow(selections, warehouse, SELECTION_LOG.name, load, interval)


def _refresh_warehouse(
    spark: SparkSession, data_dir: str, *derived: RefreshFn
) -> Warehouse:
    selections = Inputs(spark, data_dir).stream("selections")
    warehouse = Warehouse.scratch(spark)
    follow_selections(selections, warehouse, derived=derived).awaitTermination()
    return warehouse


def stream_selection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all presses into the log, and return it."""
    log = _refresh_warehouse(spark, data_dir).read(SELECTION_LOG)
    return log.select("selection_id", "user_id", "answer", "selected_at", "day")


def stream_selection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all presses, and return the counts per hour and button."""
    return (
        _refresh_warehouse(spark, data_dir, refresh_hourly_counts)
        .read(HOURLY_SELECTIONS)
        .drop("day", "month")
    )


def stream_selection_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all presses, and return every user's visits."""
    return (
        _refresh_warehouse(spark, data_dir, refresh_visits)
        .read(VISITS)
        .drop("ended_on")
    )
