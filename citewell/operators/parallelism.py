"""Repartitioning helpers for stages whose cost Spark cannot estimate from input size."""

import math

from pyspark.sql import DataFrame, SparkSession

_MIN_SHUFFLE_BYTES = 1 << 17


def get_task_count(spark: SparkSession) -> int:
    """Return the number of partitions that ``spread`` creates."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_task_count_for_rows(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> int:
    """Return a task count targeting at most ``rows_per_task`` rows each, ignoring shuffle settings; at least one per core."""
    return max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all tasks before a step that multiplies the row count."""
    return frame.repartition(get_task_count(frame.sparkSession), *keys)


def repartition_if_small(frame: DataFrame, bytes_per_core: int = 1 << 20) -> DataFrame:
    """Repartition an input too small for one split per core, so expensive per-row work uses all cores.

    Large inputs are returned unchanged, so this never adds a shuffle at scale.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        frame.repartition(cores)
        if _MIN_SHUFFLE_BYTES < size_bytes < cores * bytes_per_core
        else frame
    )
