"""Tests for the snapshot, publishing and end-to-end daily jobs when inputs change or a stage fails."""

import pytest
from citewell.plans.daily import DailyRun
from citewell.plans.progress import COUNT_STAGE, RECOMMEND_STAGE, mark_finished
from citewell.plans.recommend.highlights import HIGHLIGHT
from citewell.plans.recommend.references import REF_WORK, store_most_cited
from citewell.plans.recommend.run import Refinements
from citewell.plans.serving.presses import serve_presses
from citewell.plans.serving.publish import (
    CITED_LABEL,
    KEYWORD_LABEL,
    RECOMMENDATIONS,
    SERVING_MAIN,
    SERVING_TYPE,
    refresh_main,
    refresh_types,
    run_publishing,
)
from citewell.plans.snapshots.run import run_snapshots
from citewell.plans.snapshots.tables import (
    META_FIELD,
    META_MAIN,
    META_RECENT_FIELD,
    META_TYPE,
)
from citewell.plans.usage.log import SELECTION_LOG
from citewell.sources.inputs import Inputs
from citewell.specs import read_spec_sql
from tests.builders import at, day, make_df, press, record, start, topic, url, work
from tests.checks import rows, run_sql, values
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="module")
def odd(inputs_of):
    return inputs_of(**make_edge_case_tables())


def overwrite_table(warehouse, spec, *records: dict) -> None:
    table = warehouse.table(spec)
    padded_rows = (tuple(map(row.get, table.schema.names)) for row in records)
    table.replace(make_df(warehouse.spark, padded_rows, spec.schema))


def test_snapshot_rerun_only_inserts_missing_fields(inputs_of, warehouse):
    works = [
        work(1, primary_topic=topic(field="Old")),
        work(2, primary_topic=topic(field="Old"), indexed_at=at(1, 30)),
        work(3, primary_topic=topic(field="New"), indexed_at=at(1, 30)),
    ]
    for job_runs in ([start(1)], [start(1), start(1, 30)]):
        run_snapshots(
            inputs_of(works=works, job_runs=job_runs),
            warehouse,
            tables=[META_MAIN, META_FIELD],
        )

    assert values(warehouse.read(META_MAIN), "total") == [1]
    assert rows(warehouse.read(META_FIELD), "field", "count") == [
        ("New", 1),
        ("Old", 1),
    ]


def test_csv_field_map_uses_last_row_for_duplicate_keys(
    spark, inputs_of, warehouse, tmp_path
):
    csv_path = tmp_path / "fields.csv"
    csv_path.write_text(
        'field,domain\n"Ice, Sea",First\n"Ice, Sea",Last\nSky ,Padded\n',
        encoding="utf-8",
    )
    works = [
        work(1, primary_topic=topic(field="Ice, Sea")),
        work(2, primary_topic=topic(field="Sky")),
    ]
    input_dir = inputs_of(works=works, job_runs=[start(1)]).folder.path

    run_snapshots(
        Inputs(spark, input_dir, field_map_csv=str(csv_path)),
        warehouse,
        tables=[META_FIELD],
    )
    assert rows(warehouse.read(META_FIELD), "field", "domain") == [
        ("Ice,_Sea", "Last"),
        ("Sky", None),
    ]


def test_refresh_main_computes_growth_from_previous_row_and_drops_stale_rows(warehouse):
    totals = {19: 100, 20: 130, 22: 125, 23: None}
    overwrite_table(warehouse, SERVING_MAIN, {"execution_date": day(1)})
    overwrite_table(
        warehouse,
        META_MAIN,
        *(
            {"execution_date": day(run_day), "total": n}
            for run_day, n in totals.items()
        ),
    )
    tied_fields = [
        {"execution_date": day(20), "field": name, "count": 7} for name in "ba"
    ]
    overwrite_table(warehouse, META_RECENT_FIELD, *tied_fields)

    refresh_main(warehouse)
    serving_rows = rows(
        warehouse.read(SERVING_MAIN), "day(execution_date)", "total_diff", "top_field"
    )
    assert serving_rows == [(19, 0, None), (20, 30, "a"), (22, -5, None), (23, 0, None)]


def test_others_total_treats_null_counts_as_zero(warehouse):
    overwrite_table(warehouse, META_TYPE, {"execution_date": day(1), "letter": 4})
    refresh_types(warehouse)
    assert values(warehouse.read(SERVING_TYPE), "others") == [4]


def test_publishing_requires_both_stages_and_is_idempotent(warehouse):
    highlights = [
        {"execution_date": day(run_day), "title": "t", "fwci": 1.0}
        for run_day in (1, 1, 2, 3)
    ]
    overwrite_table(warehouse, HIGHLIGHT, *highlights)
    mark_finished(warehouse, RECOMMEND_STAGE, [day(1), day(2), day(3)])
    mark_finished(warehouse, COUNT_STAGE, [day(1), day(2), day(4)])

    for _ in range(2):
        assert run_publishing(warehouse) == ([day(1), day(2)], [day(3), day(4)])
        assert values(warehouse.read(RECOMMENDATIONS), "execution_date") == [
            day(1),
            day(2),
        ]

    overwrite_table(warehouse, HIGHLIGHT)
    run_publishing(warehouse, [day(1)])
    assert values(warehouse.read(RECOMMENDATIONS), "execution_date") == [day(2)]


def test_daily_run_rejects_date_without_job_run(odd, warehouse):
    with pytest.raises(ValueError, match="no start for 2025-11-05"):
        DailyRun(odd, warehouse, day(5))


def reference_refined_picks(input_dir, english_ids: set[str]) -> list[tuple]:
    """Compute the latest run's expected keyword and cited-work recommendations using the reference SQL.

    Uses detail lookups, matches keywords in any inflection, and treats only `english_ids` as English.
    """
    keyword_sql, cited_sql = (
        read_spec_sql(name)
        for name in ("title_keyword_job_indexed", "cited_works_lookup_job")
    )
    statement = f"""
        CREATE OR REPLACE TABLE landed_works AS
        SELECT execution_date, works.*, row_number() OVER (ORDER BY publication_date, id) AS record_id
        FROM works JOIN (SELECT execution_date, id FROM ({read_spec_sql("extract_day_files")})) USING (id)
        WHERE execution_date = '{day(14)}';
        UPDATE works SET lang = if(id IN {sorted(english_ids)}, 'en', NULL);
        SELECT execution_date, title, doi, '{KEYWORD_LABEL}', keyword FROM ({keyword_sql})
        UNION SELECT execution_date, title, doi, '{CITED_LABEL}', NULL FROM ({cited_sql})"""
    return run_sql(input_dir, statement)[1]


def make_not_found_reply(work_number: int) -> dict:
    return {
        "reply_id": work_number,
        "work_url": url(work_number),
        "fetched_at": at(20),
        "http_status": 404,
    }


def test_rerun_recomputes_only_outputs_affected_by_changed_options(
    inputs_of, warehouse
):
    titles = ["Coral reefs", "Coral reefs", "Dark matter", "Gut flora"]
    common_fields = {
        "publication_date": day(1),
        "lang": "en",
        "referenced_works": [url(8), url(9)],
    }
    works = [
        work(n, display_name=title, fwci=1.0, **common_fields)
        for n, title in enumerate(titles)
    ]
    works += [
        work(8, display_name="Corals of the reef", fwci=0.5),
        work(9, display_name="Withdrawn"),
    ]
    stop_words = [{"word": word, "kind": "general"} for word in ("of", "the")]
    inputs = inputs_of(
        works=works,
        job_runs=[start(1)],
        detail_replies=[make_not_found_reply(9)],
        stop_words=stop_words,
    )

    def run_daily(options: Refinements) -> list[list[str]]:
        DailyRun(inputs, warehouse, day(1), options).run()
        recommendations = rows(warehouse.read(RECOMMENDATIONS), "type", "title")
        return [
            [title for kind, title in recommendations if kind == label]
            for label in (KEYWORD_LABEL, CITED_LABEL)
        ]

    assert run_daily(Refinements()) == [
        ["Coral reefs"],
        ["Corals of the reef", "Withdrawn"],
    ]
    highlight_files = warehouse.read(HIGHLIGHT).inputFiles()
    assert run_daily(Refinements(any_inflection=True, look_up=True)) == [
        ["Corals of the reef"],
        ["Corals of the reef"],
    ]
    assert run_daily(Refinements(look_up=True)) == [
        ["Coral reefs"],
        ["Corals of the reef"],
    ]
    assert warehouse.read(HIGHLIGHT).inputFiles() == highlight_files


def test_date_is_cleared_when_all_cited_works_return_404(inputs_of, warehouse):
    records = [
        record(run_day, run_day, 1, referenced_works=[url(run_day)])
        for run_day in (8, 9)
    ]
    inputs = inputs_of(
        works=[work(8), work(9)],
        landed_works=records,
        detail_replies=[make_not_found_reply(9)],
    )
    for replies_df, expected in (
        (inputs.detail_replies.limit(0), [8, 9]),
        (inputs.detail_replies, [8]),
    ):
        store_most_cited(
            warehouse, inputs.landed_works, inputs.works, replies=replies_df
        )
        assert values(warehouse.read(REF_WORK), "day(execution_date)") == expected


def test_presses_get_point_in_time_report_and_are_logged_once(inputs_of, warehouse):
    presses = [
        press(n, "ana", "field", at(2, hours))
        for n, hours in enumerate((-0.01, 0, 24, 30))
    ]
    presses.append(press(9, "bo", "random", at(5)))
    inputs = inputs_of(
        job_runs=[start(1), start(2), start(1, 50)], selections=presses * 2
    )
    overwrite_table(
        warehouse,
        SERVING_MAIN,
        *({"execution_date": day(run_day)} for run_day in (1, 2)),
    )
    for _ in range(2):
        responses_df = serve_presses(inputs.selections, inputs, warehouse)
        assert rows(responses_df, "selection_id", "day(report_date)") == [
            (0, None),
            (1, 1),
            (2, 2),
            (3, 2),
            (9, None),
        ]
        assert values(warehouse.read(SELECTION_LOG), "selection_id") == [0, 1, 2, 3, 9]
