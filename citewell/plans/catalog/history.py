"""Change tracking for ingested works across runs.

Windows are partitioned by work, and each partition has at most one row per run date.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.functions.dates import window_start
from citewell.functions.sql import named_aggregates
from citewell.functions.works import DOMAIN
from citewell.plans.batches import get_latest_records
from citewell.schemas import RECORD_TYPES
from citewell.sources.control import collect_distinct_values, create_literal_df
from citewell.sources.inputs import Inputs
from citewell.sources.tables import TableSpec, Warehouse

WORK_HISTORY = TableSpec(
    "work_history",
    """id string, version int, title string, publication_date date, domain string, fwci double,
       valid_from date, valid_to date, runs_seen bigint""",
)

_RUN_WINDOW = "PARTITION BY id ORDER BY execution_date"


def versions(batch: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new version whenever a work's title, date, domain or FWCI changes."""
    state_expr = f"struct(display_name AS title, publication_date, {DOMAIN} AS domain, fwci) AS state"
    snapshots = get_latest_records(batch, state_expr).selectExpr(
        "*",
        f"state IS DISTINCT FROM lag(state) OVER ({_RUN_WINDOW}) AS changed",
        f"row_number() OVER ({_RUN_WINDOW}) AS sighting",
        "count(*) OVER (PARTITION BY id) AS sightings",
    )
    return snapshots.where("changed").selectExpr(
        "id",
        f"row_number() OVER ({_RUN_WINDOW}) AS version",
        "state.*",
        "execution_date AS valid_from",
        f"lead(execution_date) OVER ({_RUN_WINDOW}) AS valid_to",
        f"coalesce(lead(sighting) OVER ({_RUN_WINDOW}), sightings + 1) - sighting AS runs_seen",
    )


def count_changes_between_runs(batch: DataFrame) -> DataFrame:
    """Count works added, removed, changed and unchanged since the previous run, for every run after the first."""
    padded_dates = [None, *collect_distinct_values(batch, "execution_date"), None]
    runs = create_literal_df(
        batch.sparkSession,
        zip(padded_dates, padded_dates[1:], padded_dates[2:], strict=False),
        "previous_date date, execution_date date, next_date date",
    )
    tracked_cols = ", ".join(name for name in RECORD_TYPES if name != "id")
    is_aged_out = (
        f"coalesce(state.publication_date < {window_start('next_date')}, false)"
    )
    # Compare each record with the previous run, and flag a removal if the work is missing from the next run.
    changes = (
        get_latest_records(batch.repartition("id"), f"struct({tracked_cols}) AS state")
        .join(F.broadcast(runs), "execution_date")
        .selectExpr(
            *runs.columns,
            f"""CASE WHEN lag(execution_date) OVER ({_RUN_WINDOW}) IS DISTINCT FROM previous_date THEN 'added'
                     WHEN lag(state) OVER ({_RUN_WINDOW}) = state THEN 'unchanged'
                     ELSE 'changed' END AS arrival""",
            f"""CASE WHEN lead(execution_date) OVER ({_RUN_WINDOW}) <=> next_date THEN NULL
                     WHEN {is_aged_out} THEN 'aged_out'
                     ELSE 'vanished' END AS departure""",
        )
    )
    events = changes.selectExpr(
        """stack(2, execution_date, previous_date, arrival, next_date, execution_date, departure)
           AS (execution_date, previous_date, event)"""
    )
    event_types = ("added", "aged_out", "vanished", "changed", "unchanged")
    count_exprs = {
        event_type: f"count_if(event = '{event_type}')" for event_type in event_types
    }
    return (
        events.dropna()
        .groupBy("execution_date", "previous_date")
        .agg(*named_aggregates(**count_exprs))
    )


def work_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of every landed work, and return the table."""
    table = Warehouse.scratch(spark).table(WORK_HISTORY)
    table.replace(versions(Inputs(spark, data_dir).landed_works))
    return table.read()


def batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change counts for each run's batch relative to the previous run."""
    return count_changes_between_runs(Inputs(spark, data_dir).landed_works)
