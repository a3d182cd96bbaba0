"""Maintain the title index from the stream of newly indexed works."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citewell.functions.inflection import Inflection
from citewell.plans.titles.index import TITLE_POSTINGS, TitleIndex, get_catalog_titles
from citewell.sources.inputs import Inputs
from citewell.sources.tables import Warehouse
from citewell.streaming.runner import follow


def follow_titles(
    works: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    *,
    inflection: Inflection
) -> StreamingQuery:
    """Add each new work to the title index. Replaying a micro-batch is a no-op because its titles are unchanged."""

    def load_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        TitleIndex(warehouse, inflection).update(get_catalog_titles(batch))

    return follow(works, warehouse, TITLE_POSTINGS.name, load_batch, interval)


def stream_title_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the catalog into the title index, and return its postings."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    follow_titles(
        inputs.stream("works"), warehouse, inflection=inputs.inflection
    ).awaitTermination()
    return TitleIndex(warehouse, inputs.inflection).postings()
