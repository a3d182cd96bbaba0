"""Helpers for building Spark SQL expressions from Python values."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | int | date | datetime


def literal(value: Scalar) -> str:
    """Render a value as a SQL literal. Datetimes should be timezone-aware."""
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # Escape "$" because Spark substitutes ${...} variables before parsing.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    return str(value)


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def array_of(values: Iterable[Scalar]) -> str:
    return f"array({', '.join(map(literal, values))})"


def is_in(expression: str, values: Iterable[Scalar]) -> str:
    """Build an IN predicate. An empty list yields false instead of a syntax error."""
    literals = ", ".join(map(literal, values))
    return f"({expression} IN ({literals}))" if literals else "false"


def array_length(array: str) -> str:
    """Return the array size as a bigint, or 0 for a null array."""
    return f"coalesce(array_size({array}), 0L)"


def named_aggregates(**expressions: str) -> list[Column]:
    """Build aliased aggregate columns, as in ``groupBy(...).agg(*named_aggregates(works="count(*)"))``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
