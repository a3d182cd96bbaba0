"""Check the serving tables against their sources and publish only what has changed.

Rerunning a batch updates its own tables, but the chat bot keeps showing the old rows until that date is republished.
Batch completion markers cannot identify these stale dates, so the rows themselves are compared.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.sql import is_in, literal, named_aggregates
from citewell.plans.progress import run_branches
from citewell.plans.recommend.references import store_most_cited
from citewell.plans.serving.publish import (
    RECOMMENDATIONS,
    SERVING_MAIN,
    SERVING_TABLES,
    SERVING_TYPE,
    main_rows,
    split_dates_by_readiness,
    build_recommendation_rows,
    refresh_main,
    refresh_recommendations,
    refresh_types,
    run_upstream_batches,
    run_publishing,
    type_rows,
)
from citewell.sources.control import collect_small, create_literal_df
from citewell.sources.inputs import Inputs
from citewell.sources.tables import TableSpec, Warehouse


def _compare_served_to_expected(
    warehouse: Warehouse, spec: TableSpec, ready_dates: Sequence[date]
) -> DataFrame:
    """Return the actual (``served``) and expected (``due``) count of each distinct row of a serving table."""
    served_df = warehouse.read(spec)
    if not ready_dates:
        expected_df = served_df
    elif spec == RECOMMENDATIONS:
        expected_df = build_recommendation_rows(warehouse, ready_dates).union(
            served_df.where(f"NOT {is_in('execution_date', ready_dates)}")
        )
    else:
        expected_df = (main_rows if spec == SERVING_MAIN else type_rows)(
            warehouse
        ).select(served_df.columns)
    return (
        served_df.selectExpr("*", "true AS is_served")
        .union(expected_df.selectExpr("*", "false"))
        .groupBy(served_df.columns)
        .agg(
            *named_aggregates(
                served="count_if(is_served)", due="count_if(NOT is_served)"
            )
        )
        .selectExpr(
            f"{literal(spec.name)} AS table_name", "execution_date", "served", "due"
        )
    )


def compute_freshness(
    warehouse: Warehouse, run_dates: Sequence[date] | None = None
) -> DataFrame:
    """Count the rows served, and those that publishing would add or remove, per serving table and run date.

    This is a dry run of publishing ``run_dates`` (default: all); no rows are written. Where rows would change,
    ``status`` is ``unpublished`` if nothing is served yet and ``stale`` otherwise. Where they would not, it is
    ``waiting`` until both batches finish, then ``current``. An updated row counts as both removed and added.
    """
    finished_dates, waiting_dates = split_dates_by_readiness(warehouse)
    ready_dates, _ = split_dates_by_readiness(warehouse, run_dates)
    zero_rows = (
        (spec.name, run_date, 0, 0)
        for spec in SERVING_TABLES
        for run_date in (*finished_dates, *waiting_dates)
    )
    zeros_df = create_literal_df(
        warehouse.spark,
        zero_rows,
        "table_name string, execution_date date, served bigint, due bigint",
    )
    aggregates = named_aggregates(
        served_rows="sum(served)",
        rows_to_add="sum(greatest(due - served, 0))",
        rows_to_withdraw="sum(greatest(served - due, 0))",
    )
    return (
        reduce(
            DataFrame.union,
            (
                _compare_served_to_expected(warehouse, spec, ready_dates)
                for spec in SERVING_TABLES
            ),
            zeros_df,
        )
        .groupBy("table_name", "execution_date")
        .agg(*aggregates)
        .selectExpr(
            "*",
            f"""CASE WHEN rows_to_add + rows_to_withdraw > 0 THEN if(served_rows = 0, 'unpublished', 'stale')
                     WHEN {is_in("execution_date", finished_dates)} THEN 'current' ELSE 'waiting' END AS status""",
        )
    )


def find_stale_dates(
    warehouse: Warehouse, run_dates: Sequence[date] | None = None
) -> dict[str, list[date]]:
    """Return the stale or unpublished run dates keyed by table name, omitting tables that have none."""
    stale_dates = {}
    for row in sorted(
        collect_small(
            compute_freshness(warehouse, run_dates).where(
                "status IN ('unpublished', 'stale')"
            )
        )
    ):
        stale_dates.setdefault(row.table_name, []).append(row.execution_date)
    return stale_dates


def publish_changes(
    warehouse: Warehouse, run_dates: Sequence[date] | None = None
) -> dict[str, list[date]]:
    """Publish and return only the changed tables and dates, producing the same rows as ``run_publishing``.

    A daily call for all dates therefore picks up every rerun without rewriting the full history.
    """
    stale_dates = find_stale_dates(warehouse, run_dates)
    refresh_tasks = {
        SERVING_MAIN.name: partial(refresh_main, warehouse),
        SERVING_TYPE.name: partial(refresh_types, warehouse),
        RECOMMENDATIONS.name: lambda: refresh_recommendations(
            warehouse, stale_dates[RECOMMENDATIONS.name]
        ),
    }
    run_branches(warehouse.spark, {name: refresh_tasks[name] for name in stale_dates})
    return stale_dates


def serving_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all runs, resolve their cited works again via lookups, and report which served dates are stale."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_upstream_batches(inputs, warehouse)
    run_publishing(warehouse)
    store_most_cited(
        warehouse, inputs.landed_works, inputs.works, replies=inputs.detail_replies
    )
    return compute_freshness(warehouse)
