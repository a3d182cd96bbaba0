"""Start streaming queries that load their micro-batches into warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from citewell.session import ROCKSDB_STATE_SETTINGS, with_default_settings
from citewell.sources.tables import Warehouse


def follow(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    load: Callable[[Warehouse, DataFrame], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``load`` on each micro-batch, resuming from the warehouse checkpoint ``name``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}

    def load_batch(batch: DataFrame, _batch_id: int) -> None:
        load(Warehouse(batch.sparkSession, warehouse.folder.path), batch)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (warehouse.folder / "_checkpoints" / name).path)
        .trigger(**trigger)
        .foreachBatch(load_batch)
    )
    # A query captures the session config when it starts. The caller's settings take precedence over these defaults.
    with with_default_settings(stream.sparkSession, ROCKSDB_STATE_SETTINGS):
        return writer.start()
