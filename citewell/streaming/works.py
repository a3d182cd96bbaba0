"""Maintain live counts and top-ranked works from the stream of newly indexed works.

Both aggregations keep one state row per group of categories or days, regardless of how many works are processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citewell.functions.sql import named_aggregates
from citewell.functions.works import DOMAIN, FIELD, IMPACT, or_unknown, to_column_name
from citewell.sources.inputs import Inputs
from citewell.sources.tables import TableSpec, Warehouse
from citewell.streaming.runner import follow

LIVE_COUNTS = TableSpec(
    "live_counts",
    "domain string, field string, type string, works bigint, oa_works bigint, last_indexed_at timestamp",
)
LIVE_HIGHLIGHTS = TableSpec(
    "live_highlights",
    "publication_date date, domain string, id string, title string, fwci double, candidates bigint",
)


def _sync_aggregate_to_table(
    aggregate: DataFrame, warehouse: Warehouse, spec: TableSpec, interval: str | None
) -> StreamingQuery:
    """Overwrite the table with the complete result of a streaming aggregation on each micro-batch."""

    def load_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        warehouse.table(spec).replace(batch)

    return follow(
        aggregate, warehouse, spec.name, load_batch, interval, output_mode="complete"
    )


def follow_counts(
    works: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the number of works per domain, field and type."""
    dimensions = {"domain": DOMAIN, "field": FIELD, "type": "type"}
    counts = (
        works.selectExpr(
            *(
                f"{or_unknown(to_column_name(path))} AS {name}"
                for name, path in dimensions.items()
            ),
            "is_oa",
            "indexed_at",
        )
        .groupBy(*dimensions)
        .agg(
            *named_aggregates(
                works="count(*)",
                oa_works="count_if(is_oa)",
                last_indexed_at="max(indexed_at)",
            )
        )
    )
    return _sync_aggregate_to_table(counts, warehouse, LIVE_COUNTS, interval)


def follow_highlights(
    works: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the highest-FWCI work per publication date and domain, breaking ties by earliest ``indexed_at``."""
    top_works = (
        works.where(f"publication_date IS NOT NULL AND {IMPACT} > 0")
        .selectExpr(
            "publication_date",
            f"{or_unknown(DOMAIN)} AS domain",
            "struct(-fwci AS shortfall, indexed_at, id, display_name AS title, fwci) AS work",
        )
        .groupBy("publication_date", "domain")
        .agg(*named_aggregates(leader="min(work)", candidates="count(*)"))
        .select("publication_date", "domain", "leader.*", "candidates")
    )
    return _sync_aggregate_to_table(top_works, warehouse, LIVE_HIGHLIGHTS, interval)


def stream_corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the catalog, and return its counts by domain, field and type."""
    warehouse = Warehouse.scratch(spark)
    follow_counts(Inputs(spark, data_dir).stream("works"), warehouse).awaitTermination()
    return warehouse.read(LIVE_COUNTS)


def stream_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the catalog, and return the top-ranked work for each publication date and domain."""
    warehouse = Warehouse.scratch(spark)
    follow_highlights(
        Inputs(spark, data_dir).stream("works"), warehouse
    ).awaitTermination()
    return warehouse.read(LIVE_HIGHLIGHTS)
