"""Date and time expressions. Days and hours are in UTC regardless of the session time zone."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from citewell.functions.sql import literal

# Number of publication days in a run's lookback window, which ends on the run date.
LOOKBACK_DAYS = 7


def _periods_since_epoch(timestamp: str, period_seconds: int) -> str:
    epoch_seconds = f"unix_seconds({timestamp})"
    return f"(({epoch_seconds} - pmod({epoch_seconds}, {period_seconds})) DIV {period_seconds})"


def utc_day(timestamp: str) -> str:
    return f"date_from_unix_date(int({_periods_since_epoch(timestamp, 86400)}))"


def utc_hour(timestamp: str) -> str:
    return f"timestamp_seconds({_periods_since_epoch(timestamp, 3600)} * 3600)"


def week_start(day: str) -> str:
    """Return the Monday on or before ``day``."""
    return f"date_sub({day}, weekday({day}))"


def month_start(day: str) -> str:
    return f"trunc({day}, 'MONTH')"


def parse_iso_date(text: str) -> str:
    """Parse a valid yyyy-mm-dd date, or return null. A plain cast would also accept '2021'."""
    return rf"if({text} RLIKE r'^(?!0000)\d{{4}}-\d\d-\d\d\z', try_cast({text} AS date), NULL)"


def window_start(run_date: str, days: int = LOOKBACK_DAYS) -> str:
    """Return the earliest publication date in a run's lookback window."""
    return f"date_sub({run_date}, {days - 1})"


def window_days(run_date: str, days: int = LOOKBACK_DAYS) -> str:
    """Return the publication dates in a run's lookback window, oldest first."""
    return f"transform(sequence({days - 1}, 0), back -> date_sub({run_date}, back))"


def in_window(day: str, run_date: str, days: int = LOOKBACK_DAYS) -> str:
    """Check whether ``day`` is in a run's lookback window; false if it is null."""
    return (
        f"coalesce({day} BETWEEN {window_start(run_date, days)} AND {run_date}, false)"
    )


def in_any_window(
    day: str, run_dates: Collection[date], days: int = LOOKBACK_DAYS
) -> str:
    """Build a range predicate spanning all the runs' lookback windows, with literal bounds for data skipping."""
    if not run_dates:
        return "false"
    return f"{day} BETWEEN {literal(min(run_dates) - timedelta(days - 1))} AND {literal(max(run_dates))}"


def days_between(start_date: str, end_date: str) -> str:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    return f"transform(sequence(0, datediff({end_date}, {start_date})), ahead -> date_add({start_date}, ahead))"


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time(), UTC)


def lookback_dates(run_date: date, days: int = LOOKBACK_DAYS) -> list[date]:
    """Return the dates in a run's lookback window; the Python equivalent of ``window_days``."""
    return [run_date - timedelta(offset) for offset in reversed(range(days))]
