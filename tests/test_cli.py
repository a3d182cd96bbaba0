import json

import pytest

from citewell import cli
from citewell.plans.collection.ingest import DAY_RECORDS
from citewell.plans.collection.validate import IncompleteRunError
from citewell.plans.recommend.keywords import TITLE_KEYWORD
from citewell.plans.recommend.references import REF_WORK
from citewell.plans.usage.log import SELECTION_LOG
from citewell.sources.tables import TableSpec
from citewell.streaming.works import LIVE_COUNTS
from tests.builders import day
from tests.checks import assert_same_rows, rows, run_spec_sql, values


@pytest.fixture
def command(spark):
    def run_command(*argv) -> int:
        args = cli.build_parser().parse_args(map(str, argv))
        return args.job(spark, args) or 0

    return run_command


@pytest.fixture
def data(sample_dir) -> tuple:
    return "--data", sample_dir


@pytest.fixture
def stored(warehouse) -> tuple:
    return "--warehouse", warehouse.folder


def test_derive_names_tables_after_sql_files(
    spark, command, stored, warehouse, tmp_path
):
    warehouse.table(TableSpec("numbers", "id bigint")).append(spark.range(5))
    (squares := tmp_path / "squares.sql").write_text(
        "-- One row per number.\nSELECT id * id AS square FROM numbers;\n"
    )
    (total := tmp_path / "total.sql").write_text(
        "SELECT sum(square) AS total FROM squares"
    )
    command("derive", squares, total, *stored, "--database", "scripted")
    actual = rows(spark.table("scripted.total"))
    warehouse.detach()
    assert actual == [(30,)]


def test_strict_ingest_accepts_only_complete_runs(command, data, stored, warehouse):
    with pytest.raises(IncompleteRunError):
        command("ingest", *data, *stored, "--strict")
    command("ingest", *data, *stored, "--strict", "--dates", day(11))
    assert set(values(warehouse.read(DAY_RECORDS), "execution_date")) == {day(11)}


def test_incomplete_run_gets_keyword_using_saved_language_model(
    command, data, stored, warehouse
):
    command("train", "english_titles", *data, *stored)
    assert (
        command("recommend", *data, *stored, "--detect-language", "--dates", day(13))
        == cli.INCOMPLETE
    )
    assert values(warehouse.read(TITLE_KEYWORD), "execution_date") == [day(13)]


def test_incomplete_run_is_accepted_after_repair(
    command, data, stored, warehouse, tmp_path, capsys
):
    date_args = ("--dates", day(13))
    assert command("repair", *data, *date_args, "--to", tmp_path / "repairs") == 0
    assert json.loads(capsys.readouterr().out)["status_before"] == "missing"

    command(
        "ingest",
        *data,
        *stored,
        *date_args,
        "--strict",
        "--repairs",
        tmp_path / "repairs",
    )
    assert (
        command(
            "recommend", *data, *stored, *date_args, "--repairs", tmp_path / "repairs"
        )
        == 0
    )
    assert values(warehouse.read(REF_WORK), "execution_date") == [day(13)] * 3


def test_search_uses_persisted_title_index(command, data, stored, sample_dir, capsys):
    expected_rows = run_spec_sql(sample_dir, "title_search_stemmed")
    keyword = max(expected_rows, key=lambda row: (" " in row[0], row[-1]))[0]
    with pytest.raises(FileNotFoundError, match="no title index"):
        command("search", keyword, *data, *stored)

    command("index", *data, *stored)
    command("search", keyword.upper(), *data, *stored)
    printed_ids = [
        json.loads(line)["id"] for line in capsys.readouterr().out.strip().split("\n")
    ]
    assert printed_ids == [
        row[2] for row in sorted(row[:3] for row in expected_rows if row[0] == keyword)
    ]


def test_compact_prints_rewritten_partitions(spark, command, stored, warehouse, capsys):
    warehouse.table(TableSpec("numbers", "id bigint")).append(
        spark.range(0, 100, numPartitions=10)
    )
    for tables in ((), ("numbers",)):
        command("compact", *tables, *stored)
    assert capsys.readouterr().out == "numbers/content=current\n"
    with pytest.raises(ValueError, match="no tables"):
        command("compact", "absent", *stored)


def test_rerunning_follow_does_not_double_count(
    command, data, stored, warehouse, sample
):
    for _ in range(2):
        command("follow", "counts", *data, *stored)
    assert sum(values(warehouse.read(LIVE_COUNTS), "works")) == sample.works.count()


def test_watch_output_is_queryable_with_parameterized_sql(
    spark, command, stored, warehouse, tmp_path
):
    (run_dir := tmp_path / "landing" / "2025-11-10").mkdir(parents=True)
    (run_dir / "work_2025-11-10_2025-11-09.json").write_text(
        json.dumps([{"id": "other"}, {"id": "it's"}])
    )
    command("watch", *stored, "--landing", run_dir.parent)

    statement = (
        "SELECT position FROM day_records WHERE id = :id AND execution_date = :run"
    )
    command(
        "sql",
        statement,
        *stored,
        "--value",
        "id",
        "it's",
        "--value",
        "run",
        day(10),
        "--to",
        tmp_path / "found",
    )
    warehouse.detach()
    assert rows(spark.read.parquet(str(tmp_path / "found"))) == [(2,)]


def test_retried_press_returns_same_response_and_is_logged_once(
    command, data, stored, warehouse, capsys
):
    for timestamp in ("2025-11-01T23:00", "2025-11-02T08:00+09:00"):
        command("press", "ana", "random", *data, *stored, "--id", 5, "--at", timestamp)
    first_response, retry_response = capsys.readouterr().out.strip().split("\n")
    assert first_response == retry_response and json.loads(first_response)["work_url"]
    assert rows(warehouse.read(SELECTION_LOG), "selection_id", "day") == [(5, day(1))]

    command("press", "ana", "field", *data, *stored)
    with pytest.raises(ValueError, match="only together"):
        command("press", "ana", "field", *data, *stored, "--id", 6)
    assert values(warehouse.read(SELECTION_LOG), "answer") == ["field", "random"]


def test_export_keep_flag_prevents_overwrite(command, data, tmp_path):
    command("export", "csv", *data, "--to", tmp_path / "cards")
    with pytest.raises(FileExistsError, match="already exists"):
        command("export", "csv", *data, "--to", tmp_path / "cards", "--keep")


def test_query_writes_result_to_parquet(spark, command, data, sample_dir, tmp_path):
    command("query", "field_map_audit", *data, "--to", tmp_path / "audit")
    actual = rows(spark.read.parquet(str(tmp_path / "audit")))
    assert_same_rows(actual, run_spec_sql(sample_dir, "field_map_audit"))


def test_daily_run_with_all_recommendation_options_can_be_served(
    spark, command, data, stored, warehouse, tmp_path
):
    command("train", "english_titles", *data, *stored)
    command(
        "daily",
        *data,
        *stored,
        "--date",
        day(14),
        "--detect-language",
        "--any-inflection",
        "--look-up",
    )
    assert values(warehouse.read(TITLE_KEYWORD), "execution_date") == [day(14)]
    assert any(values(warehouse.read(REF_WORK), "reply_id"))

    command("serve", *data, *stored, "--to", tmp_path / "answers")
    assert (
        spark.read.parquet(str(tmp_path / "answers"))
        .where("counts IS NOT NULL")
        .count()
    )


def test_random_work_is_deterministic_only_when_seeded(
    spark, command, data, capsys, tmp_path
):
    for seed_args in ((), (), (), ("--seed", 5), ("--seed", 5)):
        command("random", *data, *seed_args)
    sampled_urls = [
        json.loads(line)["work_url"]
        for line in capsys.readouterr().out.strip().split("\n")
    ]
    assert len(set(sampled_urls[:3])) > 1 and sampled_urls[3] == sampled_urls[4]

    command("query", "random_work_card", *data, "--seed", 5, "--to", tmp_path / "card")
    assert (
        values(spark.read.parquet(str(tmp_path / "card")), "work_url")
        == sampled_urls[4:]
    )
