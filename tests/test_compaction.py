"""Tests that compaction limits the number of small files without losing or duplicating rows."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from citewell.operators.compaction import compact, prepare_compaction
from citewell.plans.usage.log import (
    SELECTION_LOG,
    append_selections,
    compact_log,
    compute_monthly_totals,
    add_date_columns,
)
from citewell.sources import files
from citewell.sources.files import Location
from citewell.sources.tables import COMPACTION_THRESHOLD, TableSpec
from tests.builders import make_arrow_table, at, day, press
from tests.checks import SimulatedKill, rows, stopped_at, values

NUMBERS = TableSpec("numbers", "id bigint")


def presses(spark, selection_ids, day_number: int):
    return spark.createDataFrame(
        make_arrow_table(
            "selections",
            [press(n, f"u{n % 3}", "type", at(day_number)) for n in selection_ids],
        )
    )


def read_logged_ids(warehouse) -> list[int]:
    return sorted(values(warehouse.read(SELECTION_LOG), "selection_id"))


def count_parquet_files(table) -> int:
    return len(list(Path(table.folder.path).rglob("*.parquet")))


@pytest.fixture
def log(spark, warehouse):
    """Return a selection log table with one file in the October partition and six in November."""
    table = warehouse.table(SELECTION_LOG)
    for n in range(7):
        table.append(add_date_columns(presses(spark, [n], n)))
    return table


def test_auto_compaction_merges_small_appends_and_skips_large_directory(
    spark, warehouse
):
    table = warehouse.table(NUMBERS)
    table.append(spark.range(-100_000, 0, numPartitions=1))
    (large_file,) = table.read().inputFiles()
    for n in range(3 * COMPACTION_THRESHOLD):
        table.append(spark.range(n, n + 1))
        assert len(table.versions.newest().folders) <= COMPACTION_THRESHOLD + 1

    assert (
        large_file in table.read().inputFiles()
        and len(table.read().inputFiles()) <= COMPACTION_THRESHOLD + 2
    )
    assert sorted(values(table.read(), "id")) == list(
        range(-100_000, 3 * COMPACTION_THRESHOLD)
    )
    assert (
        count_parquet_files(table) <= COMPACTION_THRESHOLD + 4
        and len((table.folder / "_versions").names()) == 3
    )


def test_interrupted_auto_compaction_does_not_lose_or_duplicate_rows(spark, warehouse):
    table = warehouse.table(NUMBERS)
    for n in range(COMPACTION_THRESHOLD):
        table.append(spark.range(n, n + 1))
    for fail_after, expected_count in (
        (False, COMPACTION_THRESHOLD),
        (True, COMPACTION_THRESHOLD + 1),
    ):
        with stopped_at(Location, "rename", fail_after):
            table.append(spark.range(COMPACTION_THRESHOLD, COMPACTION_THRESHOLD + 1))
        assert sorted(values(table.read(), "id")) == list(range(expected_count))
    assert len(table.versions.newest().folders) == 1


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    warehouse, log
):
    october_files = log.read([day(-30)]).inputFiles()
    original_df = log.read()
    assert compact_log(warehouse) == ["month=2025-11-01"]
    compacted_version = log.versions.newest()
    assert compact_log(warehouse) == [] and log.versions.newest() == compacted_version

    assert log.read([day(-30)]).inputFiles() == october_files and rows(
        original_df
    ) == rows(log.read())
    assert rows(compute_monthly_totals(warehouse)) == [
        (day(-30), "type", 1, 1, at(0), at(0), 1),
        (day(1), "type", 6, 3, at(1), at(6), 1),
    ]


def test_interrupted_compaction_completes_on_retry_without_orphan_files(
    spark, warehouse, log
):
    failure_points = [
        (DataFrameWriter, "parquet", True),
        (Location, "write_text", True),
        (Location, "rename", False),
    ]
    for *patch_target, fail_after in [*failure_points, (Location, "rename", True)]:
        with stopped_at(*patch_target, fail_after, SimulatedKill):
            compact(log)
        assert read_logged_ids(warehouse) == list(range(7))
    compact(log)

    append_selections(warehouse, presses(spark, [6, 7], 6))
    assert read_logged_ids(warehouse) == list(range(8))
    assert count_parquet_files(log) == len(log.read().inputFiles()) == 3
    assert warehouse.unused_loads() == warehouse.outdated_lists() == []


def test_compaction_commit_fails_after_concurrent_append(spark, warehouse, log):
    pending_compaction = prepare_compaction(log)
    append_selections(warehouse, presses(spark, [7], 6))
    with pytest.raises(OSError, match="another writer"):
        pending_compaction.finish()
    assert read_logged_ids(warehouse) == list(range(8))


def test_obsolete_files_from_previous_process_are_listed_but_not_deleted(
    spark, warehouse, log, monkeypatch
):
    monkeypatch.setattr(files, "_own_paths", set())
    compact(log)
    append_selections(warehouse, presses(spark, [7], 6))
    assert (
        count_parquet_files(log),
        len(warehouse.unused_loads()),
        len(warehouse.outdated_lists()),
    ) == (9, 6, 2)


def test_compaction_splits_skewed_partition_of_identical_rows_evenly(spark, warehouse):
    table = warehouse.table(
        TableSpec("skewed", "key string, value int", partition_by="key")
    )
    batch_df = spark.range(0, 60_000, numPartitions=30).selectExpr(
        "if(id < 59990, 'a:b', NULL) AS key", "1 AS value"
    )
    table.publish(
        base_version := table.versions.newest(),
        table.write(base_version, batch_df, as_divided=True),
    )
    (skewed_dir,) = (
        table.folder / folder
        for folder in table.versions.newest().folders
        if "a%3Ab" in folder
    )

    assert len(compact(table, file_bytes=skewed_dir.usage().size // 4 + 1)) == 1
    row_counts = values(
        table.read(["a:b"])
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count(),
        "count",
    )
    assert (
        len(row_counts) == 4 and sum(row_counts) == 59_990 and max(row_counts) < 16_000
    )

    table.append(batch_df.limit(1))
    assert not skewed_dir.exists() and table.read([None]).count() == 10
