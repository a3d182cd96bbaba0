"""Highlights: the new works with the highest field-weighted citation impact (fwci)."""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from citewell.functions.sql import is_in, named_aggregates
from citewell.functions.works import (
    IMPACT_DESC,
    DOMAIN,
    DOMAIN_ID,
    FIELD,
    IMPACT,
    SUBFIELD,
    short_id,
)
from citewell.operators.ranking import first_per_group, top_n_per_group
from citewell.plans.batches import get_latest_records
from citewell.sources.control import collect_small, filter_by_run_dates
from citewell.sources.inputs import Inputs
from citewell.sources.scratch import materialize
from citewell.sources.tables import TableSpec, Warehouse

HIGHLIGHT = TableSpec(
    "highlight",
    """execution_date date, domain_id string, domain_name string, work_url string, work_id string,
       title string, doi string, publication_date date, fwci double""",
    partition_by="execution_date",
    few_rows=True,
)

# Grouping columns for ranking. Records without a domain form their own group.
HIGHLIGHT_DOMAIN_COLUMNS = (
    f"coalesce({short_id(DOMAIN_ID)}, 'None') AS domain_id",
    f"coalesce({DOMAIN}, '') AS domain_name",
)

# Break ties by earliest publication date, then by read order.
_RANKING_ORDER = [IMPACT_DESC, "publication_date NULLS LAST", "record_id"]

# Picks resolved per pass when repeats are excluded. Total shortlist size is quadratic in this value.
_PICKS_PER_PASS = 200


def get_top_per_domain(batch: DataFrame) -> DataFrame:
    """Return the highest-impact record per run and domain. Records without a domain form their own group."""
    records_df = batch.selectExpr(
        "execution_date",
        *HIGHLIGHT_DOMAIN_COLUMNS,
        "id AS work_url",
        "display_name AS title",
        "doi",
        "publication_date",
        "fwci",
        "record_id",
    )
    top_df = first_per_group(
        records_df, ["execution_date", "domain_id", "domain_name"], _RANKING_ORDER
    )
    return top_df.selectExpr(
        "* EXCEPT (record_id)", f"{short_id('work_url')} AS work_id"
    )


def store_highlights(
    warehouse: Warehouse, batch: DataFrame, run_dates: Sequence[date] | None = None
) -> None:
    """Overwrite the highlight partitions for the given run dates (default: all dates in the batch)."""
    batch, run_dates = filter_by_run_dates(batch, run_dates)
    warehouse.table(HIGHLIGHT).replace_partitions(get_top_per_domain(batch), run_dates)


def get_top_per_subfield(batch: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top ``limit`` works with positive impact per run, field and subfield."""
    group_keys = ["execution_date", "field", "subfield"]
    records_df = get_latest_records(
        batch,
        f"{FIELD} AS field",
        f"{SUBFIELD} AS subfield",
        "display_name AS title",
        "publication_date",
        "fwci",
    ).where(f"{IMPACT} > 0 AND field IS NOT NULL AND subfield IS NOT NULL")
    top_df = top_n_per_group(records_df, group_keys, _RANKING_ORDER, limit)
    return top_df.selectExpr(
        *group_keys, "rank", "id", "title", "publication_date", "fwci"
    )


def _chunk_run_dates(picks_per_date: list[Row], max_picks: int) -> Iterator[list[Row]]:
    """Yield chunks of consecutive run dates with at most ``max_picks`` picks, unless one date alone exceeds it."""
    chunk: list[Row] = []
    for day in sorted(picks_per_date):
        if chunk and sum(row.picks for row in chunk) + day.picks > max_picks:
            yield chunk
            chunk = []
        chunk.append(day)
    if chunk:
        yield chunk


def _pick_sequentially(candidates_df: DataFrame, rivals: int) -> DataFrame:
    """Pick works in date order without repeats. ``rivals`` is the maximum number of picks before the last date."""
    group_keys = ["execution_date", "domain"]
    # Each earlier pick excludes at most one candidate per group, so the top ``rivals + 1`` are enough.
    shortlist_df = top_n_per_group(
        candidates_df, group_keys, _RANKING_ORDER, rivals + 1
    )
    if rivals == 0:
        return shortlist_df.drop("rank")
    picked_ids_df = (
        shortlist_df.groupBy(*group_keys)
        .agg(*named_aggregates(ids="sort_array(collect_list(struct(rank, id))).id"))
        .agg(
            *named_aggregates(
                slots="sort_array(collect_list(struct(execution_date, domain, ids)))"
            )
        )
        .selectExpr("""inline(aggregate(
                   slots,
                   cast(array() AS array<struct<execution_date: date, id: string>>),
                   (picks, slot) -> array_append(picks, named_struct(
                       'execution_date', slot.execution_date,
                       'id', get(array_except(slot.ids, picks.id), 0)))))""")
    )
    return shortlist_df.join(picked_ids_df, ["execution_date", "id"], "left_semi").drop(
        "rank"
    )


def get_top_per_domain_without_repeats(
    batch: DataFrame, picks_per_pass: int = _PICKS_PER_PASS
) -> DataFrame:
    """Return the highest-impact work per run and domain, excluding works picked by earlier runs.

    Every pick depends on all earlier ones. To avoid one Spark job per date, candidates are pruned
    to shortlists guaranteed to contain the final picks, and many dates are resolved in one pass.
    """
    candidates_df = materialize(
        get_latest_records(
            batch,
            f"{DOMAIN} AS domain",
            "display_name AS title",
            "publication_date",
            "fwci",
        ).where(f"{IMPACT} > 0 AND domain IS NOT NULL")
    )
    pick_counts_df = candidates_df.groupBy("execution_date").agg(
        *named_aggregates(picks="count(DISTINCT domain)")
    )
    picks_df = candidates_df.limit(0)
    for chunk in _chunk_run_dates(collect_small(pick_counts_df), picks_per_pass):
        date_filter = is_in("execution_date", (day.execution_date for day in chunk))
        unpicked_df = candidates_df.where(date_filter).join(
            picks_df.select("id"), "id", "left_anti"
        )
        new_picks_df = _pick_sequentially(
            unpicked_df, rivals=sum(day.picks for day in chunk[:-1])
        )
        picks_df = materialize(picks_df.unionByName(new_picks_df))
    return picks_df.selectExpr("execution_date", "domain", "id", "title", "fwci")


def highlight_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the highest-impact new work per run and domain, and return the table."""
    warehouse = Warehouse.scratch(spark)
    store_highlights(warehouse, Inputs(spark, data_dir).landed_works)
    return warehouse.read(HIGHLIGHT)


def highlights_by_subfield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-impact new works per run and subfield."""
    return get_top_per_subfield(Inputs(spark, data_dir).landed_works)


def highlights_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-impact work per run and domain, with no work repeated across run dates."""
    return get_top_per_domain_without_repeats(Inputs(spark, data_dir).landed_works)
