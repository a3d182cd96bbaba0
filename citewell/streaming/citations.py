"""Running citation counts from the stream of landed records.

A work can arrive in up to seven runs, so its citations are deduplicated in the state store. The state
is keyed by both the citing and the cited id, which avoids skew from highly cited ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citewell.functions.sql import named_aggregates
from citewell.functions.works import DISTINCT_REFERENCES
from citewell.sources.inputs import Inputs
from citewell.sources.tables import TableSpec, Warehouse
from citewell.streaming.runner import follow

_CITATION_COUNTS_SCHEMA = (
    "cited_id string, citing_works bigint, first_seen date, last_seen date"
)

SETTLED_CITATIONS = TableSpec("settled_citations", _CITATION_COUNTS_SCHEMA)
CHANGED_CITATIONS = TableSpec("changed_citations", _CITATION_COUNTS_SCHEMA)


def live_citations(warehouse: Warehouse) -> DataFrame:
    """Return the current row for each cited id. All values are monotonic, so min and max yield the latest."""
    versions = warehouse.read(SETTLED_CITATIONS).union(
        warehouse.read(CHANGED_CITATIONS)
    )
    return versions.groupBy("cited_id").agg(
        *named_aggregates(
            citing_works="max(citing_works)",
            first_seen="min(first_seen)",
            last_seen="max(last_seen)",
        )
    )


def _write_count_changes(warehouse: Warehouse, rows: DataFrame) -> None:
    """Append updated counts to the changes table, and compact it into the base table once it has more rows.

    This keeps the amortized cost of a micro-batch proportional to its own size rather than to the whole table.
    """
    base_table = warehouse.table(SETTLED_CITATIONS)
    changes_table = warehouse.table(CHANGED_CITATIONS)
    if base_table.is_new():
        base_table.replace(rows)
        return
    changes_table.append(rows)
    if changes_table.read().count() > base_table.read().count():
        base_table.replace(live_citations(warehouse))
        changes_table.replace(changes_table.read().limit(0))


def follow_citations(
    records: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the number of distinct citing works and the first and last run date for each cited id."""
    citations = records.selectExpr(
        "id", f"explode({DISTINCT_REFERENCES}) AS cited_id", "execution_date"
    )
    # Count each citation once, but include duplicates when computing the first and last dates.
    distinct_citations = citations.select("id", "cited_id").distinct()
    counts = (
        distinct_citations.unionByName(citations.drop("id"), allowMissingColumns=True)
        .groupBy("cited_id")
        .agg(
            *named_aggregates(
                citing_works="count(id)",
                first_seen="min(execution_date)",
                last_seen="max(execution_date)",
            )
        )
    )
    return follow(
        counts,
        warehouse,
        "live_citations",
        _write_count_changes,
        interval,
        output_mode="update",
    )


def get_cited_catalog_works(warehouse: Warehouse, works: DataFrame) -> DataFrame:
    """Join citation counts to the catalog at read time, so that late-arriving works keep their citations."""
    titles = works.selectExpr("id AS cited_id", "display_name AS title")
    return titles.join(live_citations(warehouse), "cited_id")


def stream_reference_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed records, and return the citation counts of catalog works."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    follow_citations(inputs.stream("landed_works"), warehouse).awaitTermination()
    return get_cited_catalog_works(warehouse, inputs.works)
