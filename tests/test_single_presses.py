"""Tests that individual button presses are answered and logged once, at a cost independent of log size."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from citewell.operators.compaction import compact
from citewell.plans.serving.presses import answer_press
from citewell.plans.serving.publish import SERVING_TYPE
from citewell.plans.usage import log
from citewell.plans.usage.log import (
    REJECTED_SELECTIONS,
    SELECTION_LOG,
    Press,
    append_selections,
    log_press,
)
from citewell.sources.tables import COMPACTION_THRESHOLD
from tests.builders import at, day, make_df, work
from tests.checks import PAGE_ROWS, rows, count_scanned_rows, values


@pytest.fixture(scope="module")
def catalog(inputs_of):
    return inputs_of(works=[work(number) for number in range(500)])


def test_press_returns_latest_report_and_is_logged_once(spark, catalog, warehouse):
    press = Press(7, "ana", "type", at(3, 23.99))
    assert rows(answer_press(press, catalog, warehouse)) == []

    counts = [(day(run_day), run_day, *[0] * 7, 1) for run_day in (1, 3)]
    warehouse.table(SERVING_TYPE).replace(make_df(spark, counts, SERVING_TYPE.schema))
    lines_df = answer_press(press, catalog, warehouse).where("works > 0")
    assert rows(lines_df, "label", "share_text") == [
        ("Article", "75.0%"),
        ("Others", "25.0%"),
    ]
    assert rows(warehouse.read(SELECTION_LOG), *Press._fields, "day") == [
        (*press, day(3))
    ]


def test_random_work_varies_by_press_and_is_stable_on_retry(catalog, warehouse):
    presses = [Press(number, "ana", "random", at(1)) for number in (1, 2, 1)]
    first, second, retry = (
        values(answer_press(press, catalog, warehouse), "work_url") for press in presses
    )
    assert first == retry != second


def test_invalid_press_is_quarantined_and_raises(catalog, warehouse):
    for press in (Press.now(None, "type"), Press.now("it's ${me}", "Type")):
        with pytest.raises(ValueError, match="no answer"):
            answer_press(press, catalog, warehouse)
    assert rows(warehouse.read(REJECTED_SELECTIONS), "reason", "user_id") == [
        ("no user", None),
        ("unknown answer", "it's ${me}"),
    ]
    assert warehouse.table(SELECTION_LOG).is_new()


def test_concurrent_presses_are_logged_exactly_once_with_bounded_file_count(warehouse):
    presses = [Press(number % 12, "민", "field", at(1)) for number in range(16)]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda press: log_press(warehouse, press), presses))
    log_df = warehouse.read(SELECTION_LOG)
    assert (
        sorted(values(log_df, "selection_id")) == list(range(12))
        and len(log_df.inputFiles()) < COMPACTION_THRESHOLD
    )


def test_log_press_scans_few_pages_of_large_month_partition(
    spark, warehouse, monkeypatch
):
    for part in range(4):
        selections_df = spark.range(part, 20 * PAGE_ROWS, 4).selectExpr(
            "xxhash64(id) AS selection_id",
            "'ana' AS user_id",
            "'type' AS answer",
            f"timestamp_seconds({int(at(1).timestamp())} + pmod(hash(id), 30) * 86400) AS selected_at",
        )
        append_selections(
            warehouse, selections_df.selectExpr("*", "selected_at AS received_at")
        )
    table = warehouse.table(SELECTION_LOG)
    original_insert = log.insert_if_absent
    scanned_row_counts = []
    assert compact(table)

    def measure_scan_and_insert(table, *args, within: str, **kwargs) -> None:
        scanned_row_counts.append(count_scanned_rows(table.read().where(within)))
        original_insert(table, *args, within=within, **kwargs)

    monkeypatch.setattr(log, "insert_if_absent", measure_scan_and_insert)
    (existing_row,) = rows(
        table.read().where(f"day = '{day(15)}'").limit(1), *Press._fields
    )
    for press in (Press(*existing_row), Press(1, "ana", "type", at(15))):
        log_press(warehouse, press)
    assert (
        0 < max(scanned_row_counts) <= 2 * PAGE_ROWS
        and table.read().count() == 20 * PAGE_ROWS + 1
    )
