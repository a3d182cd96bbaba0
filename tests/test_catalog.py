"""Tests for load, merge and export behavior not covered by a single full-table run."""

import csv

import pytest

from citewell.plans.catalog import loads, replies
from citewell.plans.catalog.exports import export_by_year, export_cards
from citewell.sources.files import Location
from tests.builders import at, day, record, url, work
from tests.checks import (
    assert_same_rows,
    inject_read_failure,
    rows,
    run_spec_sql,
    values,
)
from tests.odd_tables import make_edge_case_tables

RUN_DATES = [day(day_number) for day_number in (1, 2, 4, 8, 9, 11)]


@pytest.fixture(scope="module")
def odd(inputs_of):
    return inputs_of(**make_edge_case_tables())


@pytest.mark.parametrize(
    ("load", "table", "spec", "run_dates"),
    [
        (
            loads.load_first_records,
            loads.FIRST_RECORDS,
            "load_insert_if_absent",
            RUN_DATES,
        ),
        (
            loads.load_records_by_day,
            loads.RECORDS_BY_DAY,
            "load_replace_by_date",
            [*RUN_DATES, RUN_DATES[-1]],
        ),
    ],
)
def test_incremental_loads_match_backfill(odd, warehouse, load, table, spec, run_dates):
    for run_date in run_dates:
        load(warehouse, odd.landed_works, [run_date])
    assert_same_rows(rows(warehouse.read(table)), run_spec_sql(odd.folder, spec))


def test_upsert_is_idempotent_and_order_independent(odd, warehouse):
    for run_dates in (RUN_DATES[4:], RUN_DATES[:2], RUN_DATES[1:5]):
        loads.load_current_works(warehouse, odd.landed_works, run_dates)
    current_df = warehouse.read(loads.CURRENT_WORKS).select(*loads.CURRENT_COLUMNS)
    assert_same_rows(rows(current_df), run_spec_sql(odd.folder, "upsert_latest_works"))


def test_upsert_keeps_works_from_both_batches_of_a_run(inputs_of, warehouse):
    for n in (1, 2):
        batch_df = inputs_of(landed_works=[record(n, 7, n)]).landed_works
        loads.load_current_works(warehouse, batch_df, [day(7)])
    assert values(warehouse.read(loads.CURRENT_WORKS), "id") == [url(1), url(2)]


def test_replayed_batch_reinserts_only_records_with_null_keys(inputs_of, warehouse):
    records = [
        record(1, 7, 1, publication_date=day(1)),
        record(2, 7, 1),
        record(3, 7, 1),
    ]
    inputs = inputs_of(landed_works=records)
    for _ in range(2):
        loads.load_first_records(warehouse, inputs.landed_works, [day(7)])
    assert values(warehouse.read(loads.FIRST_RECORDS), "record_id") == [1, 2, 2, 3, 3]


def test_load_first_records_deduplicates_on_custom_keys(odd, warehouse):
    loads.load_first_records(warehouse, odd.landed_works, RUN_DATES, keys=["id"])
    assert values(warehouse.read(loads.FIRST_RECORDS), "id") == sorted(
        set(values(odd.landed_works, "id"))
    )


def test_load_by_day_overwrites_atomically_and_quarantines_invalid_dates(
    inputs_of, warehouse
):
    batch_df = inputs_of(
        landed_works=[
            record(1, 7, 1, publication_date=day(1)),
            record(2, 7, 2, publication_date=day(2)),
            record(3, 7, 3),
            record(4, 7, 4, publication_date=day(8)),
            record(5, 8, 5, publication_date=day(8)),
        ]
    ).landed_works
    loads.load_records_by_day(warehouse, batch_df, [day(7)])
    with pytest.raises(Exception, match="made to fail"):
        loads.load_records_by_day(
            warehouse, inject_read_failure(batch_df, "doi", "record_id = 5"), [day(8)]
        )
    assert values(warehouse.read(loads.RECORDS_BY_DAY), "record_id") == [1, 2]

    loads.load_records_by_day(warehouse, batch_df, [day(8)])
    assert values(warehouse.read(loads.RECORDS_BY_DAY), "record_id") == [1, 5]
    rejected = rows(warehouse.read(loads.REJECTED_RECORDS), "record_id", "reason")
    assert rejected == [(3, "no date"), (4, "date outside the run")]


def reply(
    reply_id: int, work_number: int, status: int, body: str | None = None
) -> dict:
    response_fields = {
        "fetched_at": at(18, reply_id),
        "http_status": status,
        "body": body,
    }
    return {"reply_id": reply_id, "work_url": url(work_number)} | response_fields


def test_merging_replayed_or_stale_replies_is_a_noop(inputs_of, warehouse):
    inputs = inputs_of(
        works=[work(n, cited_by_count=1) for n in (1, 2, 3)],
        detail_replies=[
            reply(0, 2, 200, '{"cited_by_count": 4}'),
            reply(1, 1, 200, '{"cited_by_count": 5}'),
            reply(2, 1, 200, '{"cited_by_count": "6"}'),
            reply(3, 2, 404),
            reply(4, 3, 200, '{"cited_by_count": 1.5}'),
            reply(5, 3, 500),
            reply(6, 4, 200, '{"cited_by_count": 7}'),
            reply(7, 5, 404),
        ],
    )
    replies.seed_citation_counts(warehouse, inputs.works)
    for batch_df in (
        inputs.detail_replies,
        inputs.detail_replies,
        inputs.detail_replies.where("reply_id < 2"),
    ):
        replies.merge_replies(warehouse, batch_df)
        merged = rows(
            warehouse.read(replies.CITATION_COUNTS), "id", "cited_by_count", "origin"
        )
        assert merged == [
            (url(1), 6, "updated"),
            (url(3), 1, "kept"),
            (url(4), 7, "inserted"),
        ]

    assert values(warehouse.read(replies.DELETED_WORKS), "id") == [url(2)]
    ignored = rows(warehouse.read(replies.IGNORED_REPLIES), "reply_id", "problem")
    assert ignored == [(4, "no citation count"), (5, "status 500")]


def test_parquet_export_preserves_nested_values(odd, tmp_path):
    exported_df = export_by_year(odd.works, str(tmp_path / "export")).drop(
        "publication_year"
    )
    assert exported_df.schema == odd.works.schema
    assert_same_rows(rows(exported_df), rows(odd.works))


def test_csv_export_is_readable_by_standard_parser(odd, tmp_path):
    export_cards(odd.works, str(tmp_path / "export"))
    titles = {}
    for path in (tmp_path / "export").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            titles |= {card["work_url"]: card["title"] for card in csv.DictReader(file)}
    assert titles == {
        card[0] or "": card[1] or ""
        for card in run_spec_sql(odd.folder, "export_work_cards_csv")
    }


@pytest.mark.parametrize("export", [export_by_year, export_cards])
def test_export_overwrites_unless_replace_is_false(odd, tmp_path, export):
    path = str(tmp_path / "export")
    initial_df = export(odd.works, path, replace=False)
    with pytest.raises(FileExistsError, match="already exists"):
        export(odd.works.limit(1), path, replace=False)
    assert initial_df.count() == odd.works.count()
    assert export(odd.works.limit(1), path).count() == 1


@pytest.mark.parametrize("export", [export_by_year, export_cards])
def test_export_does_not_overwrite_unrelated_files(odd, tmp_path, export):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            export(odd.works, str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("export", [export_by_year, export_cards])
def test_failed_export_preserves_previous_export(odd, tmp_path, export, monkeypatch):
    path = str(tmp_path / "export")
    original_rename = Location.rename
    export(odd.works, path)
    paths_before = sorted(tmp_path.rglob("*"))

    def fail_staging_rename(source: Location, target: Location) -> None:
        if ".new-" in source.name:
            raise OSError("made to fail")
        original_rename(source, target)

    with pytest.raises(Exception, match="made to fail"):
        export(inject_read_failure(odd.works, "type"), path)
    monkeypatch.setattr(Location, "rename", fail_staging_rename)
    with pytest.raises(OSError, match="made to fail"):
        export(odd.works.limit(1), path)
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_parse_replies_handles_duplicate_json_keys_and_missing_years(inputs_of):
    body = """{"display_name": 1e999, "doi": "Infinity",
        "primary_topic": {"id": 1, "id": 2, "field": {"display_name": "Optics"}, "domain": []},
        "keywords": [{"display_name": "a", "x": 1, "x": 2}, 5, null, {"display_name": "b"}],
        "counts_by_year": [{"year": 2020, "year": 2020, "cited_by_count": 3}, {"year": "2021", "cited_by_count": 4.9},
                           {"cited_by_count": 10}, {"year": null, "cited_by_count": 100}, 7, null,
                           {"year": "n/a", "cited_by_count": 1000}, {"year": 2022, "cited_by_count": "1.5"}]}"""
    parsed_df = replies.parse_replies(
        inputs_of(detail_replies=[reply(1, 1, 200, body)]).detail_replies
    )
    actual = rows(
        parsed_df, "title", "doi", "field", "keywords", "citations_past_decade"
    )
    assert actual == [("1e999", "Infinity", "Optics", "a, b", 17)]
