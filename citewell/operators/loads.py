"""Idempotent strategies for loading a batch into a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from citewell.operators.ranking import first_per_group
from citewell.sources.tables import Table


def get_rows_to_insert(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    within: str = "true",
) -> DataFrame:
    """Return the batch's first row by ``order`` for each key not already in the table. Keys must be non-null.

    ``within`` is a predicate that limits the existing rows checked. It must cover all rows that could match the batch.
    """
    deduplicated = first_per_group(batch, keys, order)
    if table.is_new():
        return deduplicated
    return deduplicated.join(
        table.read().where(within).dropna(subset=keys), list(keys), "left_anti"
    )


def insert_if_absent(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    within: str = "true",
) -> None:
    """Append the rows from ``get_rows_to_insert``. The first write for a key is kept and never updated."""
    table.append(get_rows_to_insert(table, batch, keys, order, within))
