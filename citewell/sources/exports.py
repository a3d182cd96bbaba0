"""Parquet and CSV exports for consumers outside the warehouse."""

import logging
import re
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from citewell.sources.files import Location

log = logging.getLogger(__name__)

# RFC 4180 quoting. Spark's defaults would escape with backslashes and trim surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MARKER_PATTERN = "_SUCCESS|_temporary"


def _export_with_staging(
    write_fn: Callable[[str], None],
    target: Location,
    entry_pattern: str,
    overwrite: bool,
) -> None:
    """Write to a staging folder and swap it with the target, so a failure leaves the previous export intact.

    The target is overwritten only if it looks like a previous export, so a mistyped path cannot cause data loss.
    """
    unexpected_entries = sorted(
        name
        for name in target.names()
        if not re.fullmatch(f"{entry_pattern}|{_MARKER_PATTERN}", name)
    )
    if unexpected_entries:
        raise FileExistsError(
            f"{target} is no earlier export: it holds {unexpected_entries[0]}"
        )
    if target.exists() and not overwrite:
        raise FileExistsError(f"{target} already exists")

    staging = Location(target.spark, f"{target}.new").unique()
    backup = Location(target.spark, f"{target}.replaced-{uuid4().hex}")
    try:
        write_fn(staging.path)
        if target.exists():
            target.rename(backup)
            log.info("the earlier export is kept as %s", backup)
        staging.rename(target)
    except Exception:
        if backup.exists():
            backup.rename(target)
        staging.delete_if_own()
        raise


def write_parquet(
    df: DataFrame, path: str, partition_by: str, overwrite: bool = True
) -> None:
    """Export partitioned Parquet. If ``overwrite`` is False, an existing export raises and is left intact."""
    writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    _export_with_staging(
        writer.parquet, Location(df.sparkSession, path), f"{partition_by}=.*", overwrite
    )


def write_csv(df: DataFrame, path: str, overwrite: bool = True) -> None:
    """Export CSV with a header. If ``overwrite`` is False, an existing export raises and is left intact."""
    writer = df.write.options(**_CSV_OPTIONS, quoteAll=True)
    _export_with_staging(
        writer.csv, Location(df.sparkSession, path), r"part-.*\.csv", overwrite
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a ``write_csv`` export. CSV cannot distinguish nulls from empty strings; both are read as null."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    return reader.schema(schema).csv(path)
