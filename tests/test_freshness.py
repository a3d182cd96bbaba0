"""Tests for comparing serving tables with their sources and publishing only the changes."""

import pytest

from citewell.plans.progress import (
    COUNT_STAGE,
    RECOMMEND_STAGE,
    mark_finished,
    clear_finished_markers,
)
from citewell.plans.recommend.keywords import TITLE_KEYWORD
from citewell.plans.serving.freshness import compute_freshness, publish_changes
from citewell.plans.serving.publish import (
    RECOMMENDATIONS,
    SERVING_MAIN,
    SERVING_TABLES,
    SERVING_TYPE,
    run_publishing,
)
from citewell.plans.snapshots.tables import META_MAIN, META_TYPE
from citewell.sources.tables import TableSpec, Warehouse
from tests.builders import day, make_df
from tests.checks import rows, values


def make_null_padded_rows(
    warehouse: Warehouse, spec: TableSpec, run_day: int, *column_values
):
    """Build a DataFrame with one row per value: the run date, the value, then nulls in the remaining columns."""
    nulls = [None] * (len(warehouse.table(spec).schema) - 2)
    return make_df(
        warehouse.spark,
        [(day(run_day), value, *nulls) for value in column_values],
        spec.schema,
    )


def count(warehouse: Warehouse, run_day: int, total: int) -> None:
    for spec in (META_MAIN, META_TYPE):
        warehouse.table(spec).append(
            make_null_padded_rows(warehouse, spec, run_day, total)
        )
    mark_finished(warehouse, COUNT_STAGE, [day(run_day)])


def recommend(warehouse: Warehouse, run_day: int, *keywords: str) -> None:
    warehouse.table(TITLE_KEYWORD).replace_partitions(
        make_null_padded_rows(warehouse, TITLE_KEYWORD, run_day, *keywords),
        [day(run_day)],
    )
    mark_finished(warehouse, RECOMMEND_STAGE, [day(run_day)])


def behind(warehouse: Warehouse) -> list[tuple]:
    return rows(compute_freshness(warehouse).where("status <> 'current'"))


@pytest.fixture
def published(warehouse) -> Warehouse:
    for run_day in (1, 3, 4):
        count(warehouse, run_day, 10 * run_day)
        recommend(warehouse, run_day, "coral reef")
    run_publishing(warehouse)
    return warehouse


def test_status_changes_from_waiting_to_unpublished_when_both_stages_finish(warehouse):
    assert behind(warehouse) == []
    count(warehouse, 1, 10)
    assert (
        values(compute_freshness(warehouse), "status") == ["waiting"] * 3
        and publish_changes(warehouse) == {}
    )
    recommend(warehouse, 1, "coral reef")
    assert {row[1:] for row in behind(warehouse)} == {(day(1), 0, 1, 0, "unpublished")}
    assert publish_changes(warehouse) == {
        spec.name: [day(1)] for spec in SERVING_TABLES
    }
    assert values(compute_freshness(warehouse), "status") == ["current"] * 3


def test_only_partitions_changed_by_rerun_are_republished(published):
    def get_data_dirs() -> set[str]:
        return {
            folder
            for spec in SERVING_TABLES
            for folder in published.table(spec).versions.newest().folders
        }

    dirs_before = get_data_dirs()
    recommend(published, 1, "coral reef")
    recommend(published, 3, "gut flora")
    recommend(published, 4)
    table_name = RECOMMENDATIONS.name
    assert behind(published) == [
        (table_name, day(3), 1, 1, 1, "stale"),
        (table_name, day(4), 1, 0, 1, "stale"),
    ]

    assert publish_changes(published, [day(1), day(4)]) == {table_name: [day(4)]}
    assert publish_changes(published) == {table_name: [day(3)]}
    assert rows(published.read(RECOMMENDATIONS), "keyword") == [
        ("coral reef",),
        ("gut flora",),
    ]
    assert sorted(
        folder.rpartition("=")[2] for folder in dirs_before - get_data_dirs()
    ) == [str(day(3)), str(day(4))]


def test_late_snapshot_invalidates_next_date_growth_and_in_progress_date_is_preserved(
    published,
):
    count(published, 2, 25)
    recommend(published, 4, "half done")
    clear_finished_markers(published, RECOMMEND_STAGE, [day(4)])
    assert publish_changes(published) == {
        SERVING_MAIN.name: [day(2), day(3)],
        SERVING_TYPE.name: [day(2)],
    }
    assert {(row[1], row[-1]) for row in behind(published)} == {
        (day(2), "waiting"),
        (day(4), "waiting"),
    }

    serving_rows = [rows(published.read(spec)) for spec in SERVING_TABLES]
    run_publishing(published)
    assert [rows(published.read(spec)) for spec in SERVING_TABLES] == serving_rows
    assert values(published.read(RECOMMENDATIONS), "keyword") == ["coral reef"] * 3
