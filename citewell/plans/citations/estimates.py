"""Approximate aggregations using fixed-size, mergeable sketches, which avoid shuffling ids."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.functions.sql import named_aggregates
from citewell.functions.works import FIELD, IMPACT, or_unknown
from citewell.plans.batches import catch_up
from citewell.sources.control import filter_by_run_dates
from citewell.sources.inputs import Inputs
from citewell.sources.tables import TableSpec, Warehouse

RUN_SKETCHES = TableSpec(
    "run_sketches",
    "execution_date date, records bigint, works binary, cited binary",
    partition_by="execution_date",
    few_rows=True,
)

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# Per-task sketches are merged in two stages, with this many intermediate sketches.
_MERGE_FAN_IN = 64


def find_heavy_hitters(works: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every id with at least ``min_share`` of all reference entries, and none with under half that.

    A frequent-items sketch with m counters has an error below 3.5 / m of the entries. It is sized for
    an error below a quarter of ``min_share``, so a threshold at three quarters meets both guarantees.
    """
    num_counters = 1 << int(3.5 * 4 / min_share).bit_length()
    partial_sketches = (
        works.selectExpr("explode(referenced_works) AS cited_id")
        .where("cited_id IS NOT NULL")
        .groupBy(F.expr(f"spark_partition_id() % {_MERGE_FAN_IN}"))
        .agg(
            *named_aggregates(
                sketch=f"approx_top_k_accumulate(cited_id, {num_counters})",
                entries="count(*)",
            )
        )
    )
    # Grouping by a constant returns no rows on empty input, where a global aggregate would fail.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        *named_aggregates(
            sketch=f"approx_top_k_combine(sketch, {num_counters})",
            total_mentions="sum(entries)",
        )
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {int(2 / min_share) + 1}))",
            "total_mentions",
        )
        .where(f"count >= total_mentions * {0.75 * min_share}D")
        .selectExpr("item AS cited_id", "count AS mentions", "total_mentions")
    )


def store_run_sketches(
    warehouse: Warehouse, batch: DataFrame, run_dates: Sequence[date]
) -> None:
    """Store HyperLogLog sketches (a few kilobytes) for each given run date without reading other runs."""
    records, run_dates = filter_by_run_dates(batch, run_dates)
    entries = records.selectExpr(
        "execution_date",
        "id",
        "posexplode_outer(referenced_works) AS (entry, cited_id)",
    )
    # Ids are hashed because the sketch ignores empty strings.
    is_first_entry = "coalesce(entry, 0) = 0"
    sketches = entries.groupBy("execution_date").agg(
        *named_aggregates(
            records=f"count_if({is_first_entry})",
            works=f"hll_sketch_agg(xxhash64(id), {_HLL_BITS}) FILTER (WHERE {is_first_entry})",
            cited=f"hll_sketch_agg(xxhash64(cited_id), {_HLL_BITS}) FILTER (WHERE cited_id IS NOT NULL)",
        )
    )
    warehouse.table(RUN_SKETCHES).replace_partitions(sketches, run_dates)


def estimate_distinct_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct works and cited ids, per run and cumulatively.

    The unpartitioned window processes only one row per run date.
    """
    sketch_columns = ("works", "cited")
    return sketches.selectExpr(
        "execution_date",
        "records",
        *(f"hll_sketch_estimate({column}) AS {column}" for column in sketch_columns),
        *(
            f"hll_sketch_estimate(hll_union_agg({column}) OVER (ORDER BY execution_date)) AS {column}_so_far"
            for column in sketch_columns
        ),
    )


def estimate_impact_percentiles(works: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of the impact score per field and year."""
    quantiles = (
        works.where(f"publication_date IS NOT NULL AND {IMPACT} IS NOT NULL")
        .selectExpr(
            f"{or_unknown(FIELD)} AS field",
            "year(publication_date) AS publication_year",
            "fwci",
        )
        .groupBy("field", "publication_year")
        .agg(
            *named_aggregates(
                works="count(*)",
                cuts=f"approx_percentile(fwci, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
                max_fwci="max(fwci)",
            )
        )
    )
    return quantiles.selectExpr(
        "field",
        "publication_year",
        "works",
        "cuts[0] AS p50",
        "cuts[1] AS p90",
        "cuts[2] AS p99",
        "max_fwci",
    )


def approx_top_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that account for at least 0.1% of all reference entries, with estimated counts."""
    return find_heavy_hitters(Inputs(spark, data_dir).works)


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of collected and cited works, per run and cumulatively."""
    return estimate_distinct_coverage(
        catch_up(spark, data_dir, store_run_sketches).read(RUN_SKETCHES)
    )


def approx_fwci_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 impact scores for each field and year."""
    return estimate_impact_percentiles(Inputs(spark, data_dir).works)
