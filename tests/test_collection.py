"""Tests for writing and reading day files. The malformed files are synthetic."""

import json
import math
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from citewell.plans.collection.extract import write_day_files, extract_recent_works
from citewell.plans.collection.ingest import (
    DAY_QUARANTINE,
    DAY_RECORDS,
    store_day_records,
)
from citewell.plans.collection.validate import (
    IncompleteRunError,
    find_invalid_days,
    read_validated_run,
)
from citewell.sources.day_files import (
    get_latest_uploads,
    parse_files,
    parse_records,
    read_landing,
    write_landing,
)
from citewell.sources.files import Location
from citewell.sources.inputs import DailyRun
from tests.builders import at, day, upload, url, work
from tests.checks import rows, stopped_at, values


def read_visible_files(directory) -> dict[Path, list[dict]]:
    files = (
        path
        for path in directory.rglob("*")
        if path.is_file() and path.suffix != ".crc"
    )
    return {
        path.relative_to(directory): json.loads(path.read_text(encoding="utf-8"))
        for path in files
    }


def read_landed_ids(landing) -> list[tuple]:
    return rows(
        parse_files(read_landing(landing)),
        "day(execution_date)",
        "day(file_date)",
        "elements.id",
    )


@pytest.fixture(scope="module")
def catalog(inputs_of):
    return inputs_of(
        works=[
            work(1, publication_date=day(9), display_name="한국어 😀", fwci=math.nan),
            work(2, publication_date=day(10), indexed_at=at(12)),
            work(3, publication_date=day(7)),
            work(4),
        ]
    ).works


def test_writes_json_array_per_day_and_reports_empty_days(spark, catalog, tmp_path):
    landing = Location(spark, tmp_path)
    skipped = write_day_files(catalog, [DailyRun(at(11), day(10))], landing, lookback=3)

    assert skipped == [(day(10), day(8)), (day(10), day(10))]
    ((path, (record,)),) = read_visible_files(tmp_path).items()
    assert (str(path.parent), record["id"]) == (
        "execution_date=2025-11-10/landing=1/file_date=2025-11-09",
        url(1),
    )
    assert path.name == "work_2025-11-10_2025-11-09_1.json"
    assert [path.name for path in tmp_path.iterdir()] == ["execution_date=2025-11-10"]
    assert rows(
        parse_records(read_landing(landing)), "display_name", "isnan(fwci)"
    ) == [("한국어 😀", True)]


def test_rerun_overwrites_only_its_own_files(spark, catalog, tmp_path):
    landing = Location(spark, tmp_path)
    write_day_files(
        catalog, [DailyRun(at(11), day(7)), DailyRun(at(11), day(10))], landing
    )
    other_run = (7, 7, [url(3)])

    write_day_files(catalog, [DailyRun(at(13), day(10))], landing, lookback=1)
    assert read_landed_ids(landing) == [(10, 10, [url(2)]), other_run]

    write_day_files(catalog.limit(0), [DailyRun(at(14), day(10))], landing)
    assert read_landed_ids(landing) == [other_run]


def test_interrupted_landing_write_keeps_previous_files_readable(
    spark, catalog, tmp_path
):
    landing = Location(spark, tmp_path)
    write_day_files(catalog, [DailyRun(at(11), day(7))], landing)
    for failure_point in ((DataFrameWriter, "text", True), (Location, "rename", False)):
        with stopped_at(*failure_point):
            write_day_files(catalog.limit(0), [DailyRun(at(13), day(7))], landing)
        assert read_landed_ids(landing) == [(7, 7, [url(3)])]


def test_large_day_is_split_into_single_date_files_and_committed_atomically(
    spark, inputs_of, tmp_path
):
    works_df = inputs_of(
        works=[work(n, publication_date=day(10 if n < 90 else 8)) for n in range(100)]
    ).works
    record_counts = {
        (day(10), day(10)): 90,
        (day(10), day(9)): 0,
        (day(10), day(8)): 10,
    }
    batch_df = extract_recent_works(works_df, [DailyRun(at(11), day(10))], lookback=3)
    with stopped_at(Location, "rename", after=True):
        write_landing(
            batch_df, Location(spark, tmp_path), record_counts, records_per_file=20
        )

    files = read_visible_files(tmp_path)
    expected_parts = [(8, 1), *((10, part) for part in range(1, 6))]
    assert sorted(path.name for path in files) == [
        f"work_{day(10)}_{day(n)}_{part}.json" for n, part in expected_parts
    ]
    assert sum(map(len, files.values())) == 100
    assert all(
        path.parent.name.endswith(record["publication_date"])
        for path in files
        for record in files[path]
    )


@pytest.fixture
def sound_run(tmp_path):
    run_dir = tmp_path / "2025-11-10"
    run_dir.mkdir()
    for day_number in range(4, 11):
        body = json.dumps([{"id": url(day_number)}] if day_number > 4 else [], indent=1)
        (run_dir / f"work_2025-11-10_{day(day_number)}.json").write_text(body)
    (run_dir / "work_2025-11-10_2025-11-10_2.json.tmp").write_text("[")
    return run_dir


def test_validated_read_returns_all_records_of_complete_run(spark, sound_run):
    files_df = read_landing(Location(spark, sound_run.parent))
    assert set(values(read_validated_run(files_df, day(10)), "id")) == {
        url(n) for n in range(5, 11)
    }


def test_validated_read_reports_every_invalid_day(spark, sound_run):
    (sound_run / "work_2025-11-10_2025-11-05_2.json").touch()
    (sound_run / "work_2025-11-10_2025-11-06.json").write_text('[{"id": "cut off')
    (sound_run / "work_2025-11-10_2025-11-07.json").unlink()

    with pytest.raises(
        IncompleteRunError, match="11-05 is empty.*11-06 is invalid.*11-07 is missing"
    ):
        read_validated_run(read_landing(Location(spark, sound_run.parent)), day(10))


def test_strict_load_of_incomplete_run_writes_nothing(spark, sound_run, warehouse):
    (sound_run / "work_2025-11-10_2025-11-07.json").unlink()
    with pytest.raises(IncompleteRunError, match="11-07 is missing"):
        store_day_records(
            warehouse,
            read_landing(Location(spark, sound_run.parent)),
            [day(10)],
            strict=True,
        )
    assert warehouse.folder.names() == set()


def test_run_without_directory_reports_all_days_missing(spark, sound_run):
    files_df = read_landing(Location(spark, sound_run.parent), [day(11)])
    assert [
        invalid.status
        for invalid in find_invalid_days(parse_files(files_df), [day(11)])
    ] == ["missing"] * 7


def test_reingesting_date_overwrites_records_and_quarantine(inputs_of, warehouse):
    uploads = [
        upload(
            1,
            10,
            10,
            [
                {"id": "a"},
                {"id": None},
                {"id": "b", "fwci": "wrong", "primary_topic": [1]},
            ],
        ),
        upload(2, 10, 9, '[{"id": "c"}, {"id'),
        upload(3, 11, 9, [{"id": "d"}]),
    ]
    store_day_records(
        warehouse,
        get_latest_uploads(inputs_of(day_files=uploads).day_files),
        [day(10), day(11)],
    )
    assert rows(warehouse.read(DAY_RECORDS), "id", "position") == [
        ("a", 1),
        ("b", 3),
        ("d", 1),
    ]
    assert rows(warehouse.read(DAY_QUARANTINE), "reason", "position", "body") == [
        ("invalid file", None, uploads[1]["body"]),
        ("record without id", 2, None),
    ]

    corrected_inputs = inputs_of(
        day_files=[*uploads, upload(4, 10, 10, []), upload(5, 10, 9, [{"id": "c"}])]
    )
    store_day_records(
        warehouse, get_latest_uploads(corrected_inputs.day_files), [day(10)]
    )
    assert values(warehouse.read(DAY_RECORDS), "id") == ["c", "d"]
    assert rows(warehouse.read(DAY_QUARANTINE)) == []
