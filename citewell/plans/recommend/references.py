"""Find the works most cited by each run's new works."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from citewell.functions.sql import is_in, named_aggregates
from citewell.functions.works import DETAIL_COLUMNS, FIELD
from citewell.operators.ranking import top_n_per_group, top_n_with_ties
from citewell.plans.catalog.replies import get_latest_usable_replies
from citewell.sources.control import (
    collect_small,
    filter_by_run_dates,
    create_literal_df,
)
from citewell.sources.inputs import Inputs
from citewell.sources.scratch import discard, materialize
from citewell.sources.tables import TableSpec, Warehouse

REF_WORK = TableSpec(
    "ref_work",
    """execution_date date, id string, title string, doi string, publication_date date,
       type string, is_oa boolean, domain string, field string, subfield string,
       citations_past_decade bigint, keywords string, fwci double, ref_cnt_in_source bigint,
       rank int, reply_id bigint""",
    partition_by="execution_date",
    few_rows=True,
    internal=("rank", "reply_id"),
)


def get_top_cited_ids(batch: DataFrame, ranked: int) -> list[Row]:
    """Return each run's most cited ids as rows of execution_date, id, rank and ref_cnt_in_source.

    Every reference is counted, including duplicates. Ties are broken by first occurrence.
    """
    record_keys = ["execution_date", "record_id"]
    sort_order = ["ref_cnt_in_source DESC", "record_id", "entry"]
    counts_df = (
        batch.selectExpr(*record_keys, "explode(referenced_works) AS id")
        .where("id IS NOT NULL")
        .groupBy("execution_date", "id")
        .agg(
            *named_aggregates(ref_cnt_in_source="count(*)", record_id="min(record_id)")
        )
    )
    # Tracking the array position would force a sort-based aggregation. It only breaks ties between ids
    # first seen in the same record, so it is looked up afterwards, in at most ``ranked`` records per run.
    candidates_df = materialize(
        top_n_with_ties(counts_df, ["execution_date"], sort_order[:2], ranked)
    )
    positions_df = (
        batch.join(candidates_df, record_keys, "left_semi")
        .selectExpr(
            *record_keys,
            "posexplode_outer(array_distinct(referenced_works)) AS (entry, id)",
        )
        .join(candidates_df, [*record_keys, "id"])
    )
    top_cited_df = top_n_per_group(positions_df, ["execution_date"], sort_order, ranked)
    top_cited_rows = collect_small(
        top_cited_df.select("execution_date", "id", "rank", "ref_cnt_in_source")
    )
    discard(candidates_df)
    return top_cited_rows


def _resolve_work_details(catalog_df: DataFrame, replies: DataFrame) -> DataFrame:
    """Return details from each id's latest usable reply, falling back to the catalog.

    Ids are dropped if that reply reports that the work no longer exists.
    """
    latest_replies_df = get_latest_usable_replies(replies)
    reply_details_df = latest_replies_df.where("problem IS NULL").select(
        catalog_df.columns
    )
    return reply_details_df.unionByName(
        catalog_df.join(latest_replies_df, "id", "left_anti")
    )


def get_most_cited(
    batch: DataFrame,
    works: DataFrame,
    replies: DataFrame | None = None,
    ranked: int = 10,
    kept: int = 3,
) -> DataFrame:
    """Return details for the first ``kept`` resolvable ids among each run's ``ranked`` most cited.

    Lookup ``replies``, if given, take precedence over the catalog. Both are read for these ids only.
    """
    top_cited_rows = get_top_cited_ids(batch, ranked)
    ids = sorted({row.id for row in top_cited_rows})
    details_df = works.where(is_in("id", ids)).selectExpr(
        "id", "bigint(NULL) AS reply_id", *DETAIL_COLUMNS
    )
    if replies is not None:
        details_df = _resolve_work_details(
            details_df, replies.where(is_in("work_url", ids))
        )
    top_cited_df = create_literal_df(
        batch.sparkSession,
        top_cited_rows,
        "execution_date date, id string, rank int, ref_cnt_in_source bigint",
    )
    resolved_df = details_df.join(F.broadcast(top_cited_df), "id").select(
        *top_cited_df.columns, *details_df.columns[1:]
    )
    return top_n_per_group(
        resolved_df, ["execution_date"], ["rank"], kept, rank="place"
    ).drop("place")


def store_most_cited(
    warehouse: Warehouse,
    batch: DataFrame,
    works: DataFrame,
    run_dates: Sequence[date] | None = None,
    replies: DataFrame | None = None,
) -> None:
    """Overwrite the most cited works for the given run dates (default: all dates in the batch).

    Without ``replies``, a date with no results keeps its existing partition. With ``replies``, that
    partition is cleared, since its works no longer exist.
    """
    if run_dates is not None or replies is not None:
        batch, run_dates = filter_by_run_dates(batch, run_dates)
    dates_to_clear = None if replies is None else run_dates
    warehouse.table(REF_WORK).replace_partitions(
        get_most_cited(batch, works, replies), dates_to_clear
    )


def get_most_cited_per_field(
    batch: DataFrame, works: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the catalog works with the highest reference counts per run and citing field."""
    group_keys = ["execution_date", "field"]
    counts_df = (
        batch.where(f"{FIELD} IS NOT NULL")
        .selectExpr(
            "execution_date", f"{FIELD} AS field", "explode(referenced_works) AS id"
        )
        .groupBy(*group_keys, "id")
        .agg(*named_aggregates(mentions="count(*)"))
        .join(works.select("id"), "id")
    )
    top_cited_df = materialize(
        top_n_per_group(counts_df, group_keys, ["mentions DESC", "id"], limit)
    )
    return works.join(top_cited_df, "id").selectExpr(
        *group_keys,
        "rank",
        "id AS cited_id",
        "mentions",
        "display_name AS title",
        "doi",
        f"{FIELD} AS cited_field",
    )


def referenced_works_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the three most cited works per run, and return the table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store_most_cited(warehouse, inputs.landed_works, inputs.works)
    return warehouse.read(REF_WORK).drop("rank", "reply_id")


def cited_works_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant of ``referenced_works_job`` that refreshes details from lookup replies and drops removed works."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store_most_cited(
        warehouse, inputs.landed_works, inputs.works, replies=inputs.detail_replies
    )
    leading_columns = ("execution_date", "id", "rank", "ref_cnt_in_source", "reply_id")
    return warehouse.read(REF_WORK).selectExpr(
        *leading_columns, f"* EXCEPT ({', '.join(leading_columns)})"
    )


def top_references_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most cited works per run and citing field."""
    inputs = Inputs(spark, data_dir)
    return get_most_cited_per_field(inputs.landed_works, inputs.works)
