"""Tests for repairing runs whose uploads are files on disk. The corrupt uploads are synthetic."""

import json
from pathlib import Path

import pytest

from citewell.plans.collection.repair import repair_runs
from citewell.plans.collection.validate import read_validated_run
from citewell.sources.day_files import read_landing
from citewell.sources.files import Location
from tests.builders import at, day, topic, url, work
from tests.checks import rows, values

RUN_DATE = day(10)
UPLOADS = {
    (
        4,
        1,
    ): '[{"id": "a", "referenced_works": ["x", null]}, {"id": "a"}, {"referenced_works": ["y"]}]',
    (5, 1): '[{"id": "sound, but of a broken day"}]',
    (5, 2): '[{"id": "cut off"',
    (6, 1): "",
    **{(number, 1): "[]" for number in (8, 9, 10)},
}
# Per day: status_before, action, records, distinct_ids and reference_entries.
EXPECTED_REPAIR_SUMMARY = [
    (4, "ok", "kept", 3, 1, 3),
    (5, "invalid", "collected", 9, 9, 18),
    (6, "empty", "collected", 9, 9, 18),
    (7, "missing", "collected", 9, 9, 18),
]


@pytest.fixture(scope="module")
def catalog(inputs_of):
    fields = {
        "display_name": 'Café "😀"\n',
        "primary_topic": topic(),
        "referenced_works": ["x", None],
        "indexed_at": at(99),
    }
    return inputs_of(
        works=[
            work(number, publication_date=day(4 + number % 4), **fields)
            for number in range(36)
        ]
    )


@pytest.fixture
def uploads(spark, tmp_path) -> Location:
    (tmp_path / "uploads" / str(RUN_DATE)).mkdir(parents=True)
    for (number, part), body in UPLOADS.items():
        (
            tmp_path
            / "uploads"
            / str(RUN_DATE)
            / f"work_{RUN_DATE}_{day(number)}_{part}.json"
        ).write_text(body)
    return Location(spark, tmp_path / "uploads")


def summarize_report(report) -> list[tuple]:
    assert set(rows(report, "status", "run_ok")) == {("ok", True)}
    non_empty_df = report.where("records > 0")
    return rows(
        non_empty_df,
        "day(file_date)",
        "status_before",
        "action",
        "records",
        "distinct_ids",
        "reference_entries",
    )


def get_file_mtimes(folder: Location) -> dict[str, int]:
    """Map each file name to its modification time, excluding Hadoop's hidden checksum files."""
    return {
        path.name: path.stat().st_mtime_ns
        for path in Path(folder.path).rglob("[!.]*")
        if path.is_file()
    }


def read_day_without_spark(folder: Location, day_number: int) -> list[dict]:
    files = Path(folder.path, str(RUN_DATE)).glob(
        f"work_{RUN_DATE}_{day(day_number)}*.json"
    )
    return sorted(
        (record for file in files for record in json.loads(file.read_text("utf-8"))),
        key=lambda row: row["id"],
    )


def test_repair_writes_named_json_files_for_bad_days_and_preserves_uploads(
    spark, catalog, uploads, tmp_path
):
    output = Location(spark, tmp_path / "repairs")
    upload_mtimes = get_file_mtimes(uploads)
    assert (
        summarize_report(
            repair_runs(catalog, output, uploads=uploads, records_per_file=5)
        )
        == EXPECTED_REPAIR_SUMMARY
    )

    output_mtimes = get_file_mtimes(output)
    assert output_mtimes.keys() == {
        f"work_{RUN_DATE}_{day(number)}_{part}of2.json"
        for number in (5, 6, 7)
        for part in (1, 2)
    }
    assert (
        output.names() == {str(RUN_DATE)} and get_file_mtimes(uploads) == upload_mtimes
    )
    assert read_day_without_spark(output, 5)[0] == {
        "id": url(1),
        "display_name": 'Café "😀"\n',
        "doi": None,
        "publication_date": "2025-11-05",
        "primary_topic": topic(),
        "referenced_works": ["x", None],
        "fwci": None,
    }

    rerun_summary = summarize_report(repair_runs(catalog, output, uploads=uploads))
    assert (
        rerun_summary
        == [
            (number, "ok", "kept", *counts)
            for number, _, _, *counts in EXPECTED_REPAIR_SUMMARY
        ]
        and get_file_mtimes(output) == output_mtimes
    )


@pytest.mark.parametrize("records_per_file_later", [1, 4])
def test_retry_completes_interrupted_in_place_repair(
    catalog, uploads, monkeypatch, records_per_file_later
):
    original_rename = Location.rename

    def fail_on_third_part(source: Location, target: Location) -> None:
        if "_3of" in target.name:
            raise OSError("made to fail")
        original_rename(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(Location, "rename", fail_on_third_part)
        repair_runs(catalog, uploads, [RUN_DATE], uploads, records_per_file=1)
    assert len(get_file_mtimes(uploads)) > len(UPLOADS)

    assert (
        summarize_report(
            repair_runs(catalog, uploads, [RUN_DATE], uploads, records_per_file_later)
        )
        == EXPECTED_REPAIR_SUMMARY
    )
    assert uploads.names() == {str(RUN_DATE)}
    for number in (5, 6, 7):
        ids = [record["id"] for record in read_day_without_spark(uploads, number)]
        assert ids == sorted(map(url, range(number - 4, 36, 4)))
    assert (
        len(values(read_validated_run(read_landing(uploads), RUN_DATE), "id")) == 2 + 27
    )


def test_rewrites_file_corrupted_after_repair(catalog, uploads):
    repair_runs(catalog, uploads, uploads=uploads)
    Path(uploads.path, str(RUN_DATE), f"work_{RUN_DATE}_{day(7)}_1of1.json").write_text(
        ""
    )
    summary = summarize_report(repair_runs(catalog, uploads, uploads=uploads))
    assert [row for row in summary if row[2] != "kept"] == [
        (7, "empty", "collected", 9, 9, 18)
    ]


def test_days_without_works_are_skipped_and_reported(inputs_of, uploads, caplog):
    upload_mtimes = get_file_mtimes(uploads)
    report = repair_runs(inputs_of(), uploads, uploads=uploads)
    skipped = rows(
        report.where("action = 'skipped'"),
        "day(file_date)",
        "status",
        "run_ok",
        "records",
    )
    assert skipped == [
        (5, "invalid", False, 1),
        (6, "empty", False, 0),
        (7, "missing", False, 0),
    ]
    assert (
        get_file_mtimes(uploads) == upload_mtimes
        and f"no works published on {day(7)}" in caplog.text
    )
