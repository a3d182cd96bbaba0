"""Tests that streaming results match the batch SQL despite out-of-order micro-batches and a crash."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from citewell.plans.collection.ingest import DAY_QUARANTINE, DAY_RECORDS
from citewell.plans.titles.index import TitleIndex
from citewell.plans.usage.log import REJECTED_SELECTIONS, SELECTION_LOG
from citewell.session import ROCKSDB_STATE_SETTINGS
from citewell.sources.inputs import Inputs
from citewell.sources.tables import COMPACTION_THRESHOLD, Table, Warehouse
from citewell.sources.versions import group_by_slot
from citewell.streaming import citations, selections, titles, uploads, works
from tests.builders import make_arrow_table, at, press, record, upload
from tests.checks import assert_same_rows, rows, run_spec_sql, values
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="module")
def odd(inputs_of):
    return inputs_of(**make_edge_case_tables())


class IncrementalSource:
    """An input table to which files are added over time."""

    def __init__(self, spark, folder, table: str):
        self.inputs = Inputs(spark, str(folder))
        self.table = table
        self.files = folder / f"{table}.parquet"
        self.files.mkdir()

    def add(self, records: list[dict]) -> None:
        file_index = len(list(self.files.iterdir()))
        pq.write_table(
            make_arrow_table(self.table, records), self.files / f"{file_index}.parquet"
        )

    def catch_up(self, start_query, warehouse) -> None:
        start_query(
            self.inputs.stream(self.table, files_per_batch=1), warehouse
        ).awaitTermination()


@pytest.fixture
def stream_with_a_crash(spark, warehouse, tmp_path, monkeypatch):
    """Stream a table in three micro-batches. The second fails between write and commit, so it is replayed."""

    def inject_crash(write):
        def write_then_crash(*args, **kwargs):
            write(*args, **kwargs)
            raise RuntimeError("made to fail")

        return write_then_crash

    def run(table: str, start_query) -> None:
        records = make_edge_case_tables()[table]
        random.Random(1).shuffle(records)
        source = IncrementalSource(spark, tmp_path, table)
        source.add(records[0::3])
        source.catch_up(start_query, warehouse)

        source.add(records[1::3])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made to fail"
        ):
            for method in ("append", "replace", "replace_partitions", "replace_keys"):
                patch.setattr(Table, method, inject_crash(getattr(Table, method)))
            source.catch_up(start_query, warehouse)

        source.add(records[2::3])
        source.catch_up(start_query, warehouse)

    return run


def test_selections_stream_matches_batch(odd, warehouse, stream_with_a_crash):
    stream_with_a_crash("selections", selections.follow_selections)

    log_df = warehouse.read(SELECTION_LOG)
    assert_same_rows(
        rows(log_df.drop("received_at", "month")),
        run_spec_sql(odd.folder, "stream_selection_log"),
    )
    processed_ids = values(log_df, "selection_id") + values(
        warehouse.read(REJECTED_SELECTIONS), "selection_id"
    )
    assert sorted(processed_ids) == sorted(set(values(odd.selections, "selection_id")))

    counts_df = warehouse.read(selections.HOURLY_SELECTIONS).drop("day", "month")
    assert_same_rows(
        rows(counts_df), run_spec_sql(odd.folder, "stream_selection_counts")
    )
    visits_df = warehouse.read(selections.VISITS).drop("ended_on")
    assert_same_rows(
        rows(visits_df), run_spec_sql(odd.folder, "stream_selection_visits")
    )


def test_late_press_merges_visits_across_month_boundary(spark, warehouse, tmp_path):
    source = IncrementalSource(spark, tmp_path, "selections")
    source.add(
        [press(1, "ana", "type", at(0, 23.5)), press(2, "ana", "field", at(1, 0.5))]
    )
    source.catch_up(selections.follow_selections, warehouse)
    assert values(warehouse.read(selections.VISITS), "presses") == [1, 1]

    source.add([press(3, "ana", "random", at(1), late_hours=72)])
    source.catch_up(selections.follow_selections, warehouse)
    visits_df = warehouse.read(selections.VISITS).drop("ended_on")
    assert rows(visits_df) == [("ana", at(0, 23.5), at(1, 0.5), 3, "type", "field")]


def test_uploads_stream_matches_batch(odd, warehouse, stream_with_a_crash):
    stream_with_a_crash("day_files", uploads.follow_uploads)

    assert_same_rows(
        rows(uploads.summarize_uploads(warehouse)),
        run_spec_sql(odd.folder, "stream_day_files"),
    )
    quarantined = set(
        rows(warehouse.read(DAY_QUARANTINE), "execution_date", "file_name", "reason")
    )
    assert quarantined == {
        row[:3] for row in run_spec_sql(odd.folder, "quarantined_day_files")
    }


def test_counts_stream_matches_batch(odd, warehouse, stream_with_a_crash):
    stream_with_a_crash("works", works.follow_counts)
    assert_same_rows(
        rows(warehouse.read(works.LIVE_COUNTS)),
        run_spec_sql(odd.folder, "stream_corpus_counts"),
    )


def test_highlights_stream_matches_batch(odd, warehouse, stream_with_a_crash):
    stream_with_a_crash("works", works.follow_highlights)
    assert_same_rows(
        rows(warehouse.read(works.LIVE_HIGHLIGHTS)),
        run_spec_sql(odd.folder, "stream_highlights"),
    )


def test_titles_stream_matches_batch(odd, warehouse, stream_with_a_crash):
    stream_with_a_crash(
        "works", partial(titles.follow_titles, inflection=odd.inflection)
    )
    postings_df = TitleIndex(warehouse, odd.inflection).postings()
    assert_same_rows(rows(postings_df), run_spec_sql(odd.folder, "stream_title_index"))


def test_citations_stream_matches_batch(odd, warehouse, stream_with_a_crash):
    stream_with_a_crash("landed_works", citations.follow_citations)
    counts_df = citations.get_cited_catalog_works(warehouse, odd.works)
    assert_same_rows(
        rows(counts_df), run_spec_sql(odd.folder, "stream_reference_counts")
    )


def test_small_citation_update_does_not_rewrite_base_table(spark, warehouse, tmp_path):
    source = IncrementalSource(spark, tmp_path, "landed_works")

    def ingest_citations(citing_id: int, cited_ids: str) -> list[tuple]:
        source.add([record(citing_id, 1, citing_id, referenced_works=list(cited_ids))])
        source.catch_up(citations.follow_citations, warehouse)
        return rows(citations.live_citations(warehouse), "cited_id", "citing_works")

    ingest_citations(1, "ab")
    base_files = warehouse.read(citations.SETTLED_CITATIONS).inputFiles()
    assert ingest_citations(2, "a") == [("a", 2), ("b", 1)]
    assert warehouse.read(citations.SETTLED_CITATIONS).inputFiles() == base_files

    assert ingest_citations(3, "ac") == [("a", 3), ("b", 1), ("c", 1)]
    assert rows(warehouse.read(citations.CHANGED_CITATIONS)) == []


def test_press_rewrites_at_most_affected_visit_partition(spark, warehouse, tmp_path):
    source = IncrementalSource(spark, tmp_path, "selections")

    def ingest_and_list_files(presses: list[dict]) -> set[str]:
        source.add(presses)
        source.catch_up(selections.follow_selections, warehouse)
        return set(warehouse.read(selections.VISITS).inputFiles())

    initial_files = ingest_and_list_files(
        [press(n, f"user{n % 7}", "type", at(1 + n % 4, n % 5)) for n in range(100)]
    )
    assert initial_files < ingest_and_list_files(
        [press(100, "newcomer", "type", at(1))]
    )
    (rewritten_file,) = initial_files - ingest_and_list_files(
        [press(101, "user0", "field", at(1, 0.25))]
    )
    assert "ended_on=2025-11-01" in rewritten_file
    assert sum(values(warehouse.read(selections.VISITS), "presses")) == 102


def test_reupload_rewrites_only_its_bucket(spark, warehouse, tmp_path):
    source = IncrementalSource(spark, tmp_path, "day_files")
    source.add(
        [upload(n, 10 + n % 2, 9, [{"id": f"first {n}"}], part=n) for n in range(60)]
    )
    source.catch_up(uploads.follow_uploads, warehouse)
    initial_files = set(warehouse.read(DAY_RECORDS).inputFiles())

    source.add(
        [
            upload(100, 10, 9, [{"id": "second"}], part=0),
            upload(101, 11, 9, [], part=101),
        ]
    )
    source.catch_up(uploads.follow_uploads, warehouse)
    assert (
        len(initial_files) > 10
        and len(initial_files - set(warehouse.read(DAY_RECORDS).inputFiles())) == 1
    )
    assert set(values(warehouse.read(DAY_RECORDS), "id")) == {
        "second",
        *(f"first {n}" for n in range(1, 60)),
    }


def test_log_stays_compacted_and_exactly_once_across_micro_batches_and_crash(
    spark, warehouse, tmp_path
):
    source = IncrementalSource(spark, tmp_path, "selections")
    log_table = warehouse.table(SELECTION_LOG)
    folder_counts = []
    database = warehouse.attach("streamed")
    for number in range(50):
        source.add(
            [
                press(number, "ana", "type", at(1)),
                press(number // 2, "ana", "type", at(1)),
            ]
        )

    def crash_once(*_) -> None:
        folder_counts.append(len(log_table.versions.newest().folders))
        if len(folder_counts) == 30:
            raise RuntimeError("made to fail")

    start_query = partial(selections.follow_selections, derived=[crash_once])
    with pytest.raises(StreamingQueryException, match="made to fail"):
        source.catch_up(start_query, warehouse)
    source.catch_up(start_query, warehouse)

    assert len(folder_counts) == 51 and max(folder_counts) <= COMPACTION_THRESHOLD
    assert sorted(values(database.read(SELECTION_LOG), "selection_id")) == list(
        range(50)
    )
    assert (
        len(list(Path(log_table.folder.path).glob("load=*")))
        <= COMPACTION_THRESHOLD + 1
    )
    assert len((log_table.folder / "_versions").names()) == 3


def test_uploads_are_compacted_per_bucket(spark, warehouse, tmp_path):
    source = IncrementalSource(spark, tmp_path, "day_files")
    records = [upload(n, 10, 9, [{"id": str(n)}], part=n) for n in range(150)]
    uploads_df = spark.createDataFrame(make_arrow_table("day_files", records))
    same_bucket_ids = values(
        uploads_df.where("pmod(xxhash64(file_name), 8) = 3"), "upload_id"
    )[: COMPACTION_THRESHOLD + 2]
    source.add([row for row in records if row["upload_id"] not in same_bucket_ids])
    source.catch_up(uploads.follow_uploads, warehouse)
    other_bucket_files = {
        file
        for file in warehouse.read(DAY_RECORDS).inputFiles()
        if "bucket=3" not in file
    }

    for upload_id in same_bucket_ids:
        source.add([records[upload_id]])
    source.catch_up(uploads.follow_uploads, warehouse)
    for spec in (DAY_RECORDS, uploads.CURRENT_UPLOADS):
        assert (
            max(
                map(
                    len,
                    group_by_slot(
                        warehouse.table(spec).versions.newest().folders
                    ).values(),
                )
            )
            == 3
        )
    assert len(other_bucket_files) == 7 and other_bucket_files < set(
        warehouse.read(DAY_RECORDS).inputFiles()
    )
    assert sorted(values(warehouse.read(DAY_RECORDS), "int(id)")) == list(range(150))


def test_citation_state_uses_rocksdb_in_unconfigured_session(spark, tmp_path):
    session = spark.newSession()
    for setting in ROCKSDB_STATE_SETTINGS:
        session.conf.unset(setting)
    source = IncrementalSource(session, tmp_path, "landed_works")
    source.add([record(1, 1, 1, referenced_works=["a"])])

    query = citations.follow_citations(
        source.inputs.stream("landed_works"), Warehouse(session, tmp_path / "stored")
    )
    query.awaitTermination()
    assert all(
        "rocksdbPutCount" in state.customMetrics
        for state in query.lastProgress.stateOperators
    )
    assert [session.conf.get(setting, None) for setting in ROCKSDB_STATE_SETTINGS] == [
        None,
        None,
    ]
