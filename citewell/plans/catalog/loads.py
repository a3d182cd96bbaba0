"""Three strategies for incrementally loading a table from overlapping daily batches.

Each loader accepts multiple run dates and produces the same result as loading them sequentially, so
a backfill runs as a single job.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.functions.dates import LOOKBACK_DAYS, in_window, lookback_dates
from citewell.functions.sql import array_of, is_in, array_length, named_aggregates
from citewell.functions.works import DOMAIN
from citewell.operators.loads import get_rows_to_insert, insert_if_absent
from citewell.plans.batches import catch_up
from citewell.sources.control import (
    collect_distinct_values,
    filter_by_run_dates,
    create_literal_df,
)
from citewell.sources.tables import TableSpec, Warehouse

_LOADED_RECORD_SCHEMA = """
    record_id bigint, execution_date date, id string, publication_date date, title string,
    doi string, fwci double"""

FIRST_RECORDS = TableSpec("first_records", _LOADED_RECORD_SCHEMA)
RECORDS_BY_DAY = TableSpec(
    "records_by_day", _LOADED_RECORD_SCHEMA, partition_by="publication_date"
)
REJECTED_RECORDS = TableSpec(
    "refused_records", f"{_LOADED_RECORD_SCHEMA}, reason string"
)
CURRENT_WORKS = TableSpec(
    "current_works",
    """id string, title string, doi string, publication_date date, fwci double, domain string,
       reference_entries bigint, first_seen date, last_seen date, record_id bigint, added_on date""",
    partition_by="added_on",
)
CURRENT_COLUMNS = (
    "id",
    "title",
    "doi",
    "publication_date",
    "fwci",
    "domain",
    "reference_entries",
    "first_seen",
    "last_seen",
)


def load_first_records(
    warehouse: Warehouse,
    batch: DataFrame,
    run_dates: Sequence[date],
    keys: Sequence[str] = ("id", "publication_date"),
) -> None:
    """Insert the first record for each key and never update it, even if later records are more complete.

    A key containing a null never matches, so such records are always inserted.
    """
    records, _ = filter_by_run_dates(
        batch.withColumnRenamed("display_name", "title"), run_dates
    )
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    table = warehouse.table(FIRST_RECORDS)
    target_filter = "true"
    if "publication_date" in keys and not table.is_new():
        # Only existing keys close to the batch's publication dates need to be shuffled.
        date_bucket = "unix_date(publication_date) DIV 32"
        target_filter = is_in(
            date_bucket, collect_distinct_values(records, date_bucket)
        )
    new_records = get_rows_to_insert(
        table,
        records.where(keys_not_null),
        keys,
        ["execution_date", "record_id"],
        target_filter,
    )
    table.append(new_records.unionByName(records.where(f"NOT ({keys_not_null})")))


def load_records_by_day(
    warehouse: Warehouse,
    batch: DataFrame,
    run_dates: Sequence[date],
    lookback: int = LOOKBACK_DAYS,
) -> None:
    """Overwrite every date partition in each run's lookback window, even if the run has no records for it.

    Records with a null or out-of-window publication date go to the rejected records table.
    """
    records, run_dates = filter_by_run_dates(
        batch.withColumnRenamed("display_name", "title"), run_dates
    )
    rejected = records.where(
        f"NOT {in_window('publication_date', 'execution_date', lookback)}"
    ).selectExpr(
        "*", "if(publication_date IS NULL, 'no date', 'date outside the run') AS reason"
    )
    insert_if_absent(
        warehouse.table(REJECTED_RECORDS),
        rejected,
        ["execution_date", "record_id"],
        ["record_id"],
    )

    latest_run_by_day = {
        day: run_date
        for run_date in run_dates
        for day in lookback_dates(run_date, lookback)
    }
    latest_runs = create_literal_df(
        warehouse.spark,
        latest_run_by_day.items(),
        "publication_date date, execution_date date",
    )
    latest_records = records.join(
        F.broadcast(latest_runs), latest_runs.columns, "left_semi"
    )
    warehouse.table(RECORDS_BY_DAY).replace_partitions(
        latest_records, latest_run_by_day
    )


def load_current_works(
    warehouse: Warehouse, batch: DataFrame, run_dates: Sequence[date]
) -> None:
    """Upsert the latest record for each work, regardless of the order in which batches are merged.

    A work stays in the partition of the load that inserted it. Since works recur for only a few days,
    a merge rewrites the last few partitions rather than the whole table.
    """
    table = warehouse.table(CURRENT_WORKS)
    records, run_dates = filter_by_run_dates(batch, run_dates)
    updates = records.selectExpr(
        "id",
        "display_name AS title",
        "doi",
        "publication_date",
        "fwci",
        f"{DOMAIN} AS domain",
        f"{array_length('referenced_works')} AS reference_entries",
        "execution_date AS first_seen",
        "execution_date AS last_seen",
        "record_id",
    )
    affected_partitions = collect_distinct_values(
        table.read().join(records.select("id"), "id"), "added_on"
    )
    value_columns = ", ".join(
        name for name in updates.columns if name not in ("id", "first_seen")
    )
    merged = (
        table.read([*affected_partitions, *run_dates[-1:]])
        .unionByName(updates, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            *named_aggregates(
                newest=f"max_by(struct({value_columns}), struct(last_seen, record_id))",
                first_seen="min(first_seen)",
                added_on=f"coalesce(max(added_on), array_max({array_of(run_dates)}))",
            )
        )
    )
    table.replace_partitions(merged.select("id", "newest.*", "first_seen", "added_on"))


def load_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first landed record for each id and publication date."""
    return catch_up(spark, data_dir, load_first_records).read(FIRST_RECORDS)


def load_replace_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publication date's records from the latest run that covered it."""
    return catch_up(spark, data_dir, load_records_by_day).read(RECORDS_BY_DAY)


def upsert_latest_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each landed work, with the first and last run dates it was seen."""
    return (
        catch_up(spark, data_dir, load_current_works)
        .read(CURRENT_WORKS)
        .select(*CURRENT_COLUMNS)
    )
