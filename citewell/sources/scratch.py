"""Materialize intermediate results in the cluster's shared checkpoint folder.

A DataFrame that is used more than once is written there as Parquet. It then survives executor loss,
its lineage is truncated, and the planner has its actual size when choosing a join strategy.
"""

import tempfile
import threading
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from citewell.sources.files import Location

_lock = threading.Lock()
_application_folders: dict[str, str] = {}
_frame_folders: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to the system temp folder in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path under this application's scratch folder."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = (
                Location(spark, f"{get_scratch_root(spark)}/citewell").unique().path
            )
        return (Location(spark, _application_folders[app_id]) / prefix).unique()


def _register_scratch_folder(folder: Location, materialized_df: DataFrame) -> DataFrame:
    with _lock:
        _frame_folders[materialized_df] = folder
    return materialized_df


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to shared storage and return a DataFrame that reads it back."""
    folder = new_scratch_path(df.sparkSession, "step")
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        folder.path
    )
    return _register_scratch_folder(
        folder, df.sparkSession.read.schema(df.schema).parquet(folder.path)
    )


def materialize_bucketed(df: DataFrame, bucket_key: str, num_buckets: int) -> DataFrame:
    """Materialize into sorted buckets. With one bucket per shuffle partition, joins on the key do not reshuffle them.

    Spark only reads bucketing metadata from the catalog, so a table is registered and dropped as soon as it is loaded.
    """
    spark = df.sparkSession
    folder = new_scratch_path(df.sparkSession, "step")
    table_name = folder.name.replace("-", "_")
    writer = (
        df.repartition(num_buckets, bucket_key)
        .write.bucketBy(num_buckets, bucket_key)
        .sortBy(bucket_key)
    )
    writer.saveAsTable(table_name, format="parquet", path=folder.uri())
    try:
        return _register_scratch_folder(folder, spark.table(table_name))
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Other DataFrames are ignored."""
    with _lock:
        folders = [_frame_folders.pop(df) for df in dfs if df in _frame_folders]
    for folder in folders:
        folder.delete_if_own()


def release_scratch(spark: SparkSession) -> None:
    """Delete all of this application's intermediate results. Call only once no DataFrame depends on them."""
    with _lock:
        folder = _application_folders.pop(spark.sparkContext.applicationId, None)
    if folder:
        Location(spark, folder).delete_if_own()
