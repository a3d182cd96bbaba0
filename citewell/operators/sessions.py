"""Skew-tolerant sessionization of events."""

from pyspark.sql import DataFrame

from citewell.functions.sql import named_aggregates


def sessionize(
    events: DataFrame, key: str, time_col: str, gap_seconds: int
) -> DataFrame:
    """Group each key's events into sessions, splitting on gaps longer than ``gap_seconds``.

    Each session has an ``events`` count and its ``first`` and ``last`` event, as structs of the
    timestamp followed by the other columns, which break ties in column order.

    Events in the same ``gap_seconds``-wide time slot always share a session, so they are
    pre-aggregated by slot. The window then processes one row per slot, however many events a key has.
    """
    gap_micros = gap_seconds * 1_000_000
    event_struct = f"struct({', '.join([time_col, *(name for name in events.columns if name not in (key, time_col))])})"
    slots = (
        events.selectExpr(
            key,
            f"{event_struct} AS event",
            f"unix_micros({time_col}) - pmod(unix_micros({time_col}), {gap_micros}) AS slot",
        )
        .groupBy(key, "slot")
        .agg(
            *named_aggregates(first="min(event)", last="max(event)", events="count(*)")
        )
    )
    slot_window = f"OVER (PARTITION BY {key} ORDER BY slot)"
    idle_micros = f"unix_micros(first.{time_col}) - lag(unix_micros(last.{time_col})) {slot_window}"
    return (
        slots.selectExpr("*", f"{idle_micros} > {gap_micros} AS opens")
        .selectExpr("*", f"count_if(opens) {slot_window} AS session")
        .groupBy(key, "session")
        .agg(
            *named_aggregates(
                first="min(first)", last="max(last)", events="sum(events)"
            )
        )
        .drop("session")
    )
