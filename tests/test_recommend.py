import math
import random
from collections import Counter

import pytest

from citewell.functions.text import StopWords
from citewell.operators.sampling import sample_one
from citewell.operators.tfidf import get_top_terms
from citewell.plans.progress import (
    COUNT_STAGE,
    RECOMMEND_STAGE,
    BranchFailureError,
    get_finished_dates,
    mark_finished,
)
from citewell.plans.recommend.highlights import (
    HIGHLIGHT,
    store_highlights,
    get_top_per_domain_without_repeats,
)
from citewell.plans.recommend.keywords import (
    TITLE_KEYWORD,
    sample_ranks,
    store_keyword_picks,
)
from citewell.plans.recommend.random_picks import (
    answer_random_presses,
    random_work_card,
)
from citewell.plans.recommend.references import (
    REF_WORK,
    get_most_cited,
    store_most_cited,
)
from citewell.plans.recommend.run import run_recommendations
from citewell.plans.serving.publish import run_publishing
from tests.builders import at, day, make_df, press, record, topic, upload, url, work
from tests.checks import (
    assert_same_rows,
    inject_read_failure,
    rows,
    run_spec_sql,
    values,
)
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="module")
def odd(inputs_of):
    return inputs_of(**make_edge_case_tables())


def test_highlights_rank_by_impact_then_earliest_publication_date(inputs_of, warehouse):
    physical = topic("Physical Sciences", domain_id="domains/3")
    batch = inputs_of(
        landed_works=[
            record(1, 9, 1, primary_topic=physical, fwci=1.0, publication_date=day(2)),
            record(2, 9, 2, primary_topic=physical, fwci=1.0, publication_date=day(1)),
            record(
                3, 9, 3, primary_topic=physical, fwci=math.nan, publication_date=day(0)
            ),
            record(5, 9, 4, publication_date=day(1)),
            record(4, 9, 5),
            record(6, 9, 6, primary_topic=topic(), fwci=0.0),
        ]
    ).landed_works
    store_highlights(warehouse, batch)
    highlights = rows(warehouse.read(HIGHLIGHT), "domain_id", "work_id")
    assert highlights == [("1", "W6"), ("3", "W2"), ("None", "W4")]


def test_most_cited_works_missing_from_catalog_are_dropped_and_not_replaced(inputs_of):
    reference_lists = [[1, 3, 1], [2, 3], None, [], [2, 4, 1]]
    inputs = inputs_of(
        works=[work(number) for number in (2, 3, 4)],
        landed_works=[
            record(record_id, 9, 99, referenced_works=cited and list(map(url, cited)))
            for record_id, cited in enumerate(reference_lists)
        ],
    )
    most_cited_df = get_most_cited(inputs.landed_works, inputs.works, ranked=2, kept=3)
    assert rows(most_cited_df, "id", "ref_cnt_in_source") == [(url(3), 2)]


def test_tfidf_scores_match_hand_computed_values(spark):
    titles = [
        "Graph neural networks for traffic forecasting",
        "Graph Neural Networks: an account of traffic",
        "Coral reef bleaching",
        "The coral-reef fish (2024)",
        "x",
    ]
    corpus = make_df(spark, ((1, title) for title in titles), "run int, title string")
    top_terms_df = get_top_terms(
        corpus, ["run"], StopWords(("for", "an", "of", "the"), ("networks",)), limit=5
    )
    expected = [
        (1, 1, "coral reef", 2, 2.0),
        (1, 2, "graph neural", 2, 2 / math.sqrt(3)),
    ]
    assert_same_rows(rows(top_terms_df), expected)


def test_sample_ranks_is_deterministic_for_given_list_sizes():
    assert [sample_ranks(1, num_keywords, 1)[0] for num_keywords in range(1, 6)] == [
        1,
        1,
        1,
        2,
        2,
    ]
    for num_keywords in range(1, 6):
        ranks = [
            sample_ranks(1, num_keywords, num_works)[1] for num_works in range(1, 11)
        ]
        assert ranks == [1, 1, 3, 1, 5, 5, 5, 2, 2, 10]


def test_empty_batch_clears_highlights_and_keyword_but_preserves_references(
    odd, warehouse
):
    for batch, run_dates in [
        (odd.landed_works, [day(1), day(2)]),
        (odd.landed_works.limit(0), [day(1)]),
    ]:
        store_highlights(warehouse, batch, run_dates)
        store_keyword_picks(warehouse, batch, odd, run_dates)
        store_most_cited(warehouse, batch, odd.works, run_dates)

    assert set(values(warehouse.read(HIGHLIGHT), "execution_date")) == {day(2)}
    assert values(warehouse.read(TITLE_KEYWORD), "execution_date") == [day(2)]
    assert (
        values(warehouse.read(REF_WORK), "execution_date")
        == [day(1)] * 3 + [day(2)] * 3
    )


def test_branch_failure_is_isolated_and_retry_completes_run(
    odd, warehouse, monkeypatch
):
    def count_stored_rows() -> Counter:
        tables = (HIGHLIGHT, TITLE_KEYWORD, REF_WORK)
        return +Counter({spec.name: warehouse.read(spec).count() for spec in tables})

    expected = Counter(row[1] for row in run_spec_sql(odd.folder, "recommend_run"))
    with monkeypatch.context() as patch, pytest.raises(BranchFailureError) as exc_info:
        patch.setattr(odd, "works", inject_read_failure(odd.works, "lang"))
        run_recommendations(odd, warehouse)
    assert set(exc_info.value.failures) == {"title_keyword"}
    assert count_stored_rows() == {
        name: count for name, count in expected.items() if name != "title_keyword"
    }
    assert get_finished_dates(warehouse, RECOMMEND_STAGE) == set()

    rejections = run_recommendations(odd, warehouse)
    assert count_stored_rows() == expected
    assert {rejection.execution_date for rejection in rejections} == {day(12), day(13)}
    assert get_finished_dates(warehouse, RECOMMEND_STAGE) == {day(11)}


def test_rejecting_previously_valid_run_clears_references_and_defers_publishing(
    inputs_of, warehouse
):
    citing_works = [{"id": url(9), "referenced_works": [url(1)]}]
    valid_uploads = [
        upload(10 * run + offset, run, run - offset, citing_works)
        for run in (10, 11)
        for offset in range(7)
    ]
    mark_finished(warehouse, COUNT_STAGE, [day(10), day(11)])
    run_recommendations(inputs_of(works=[work(1)], day_files=valid_uploads), warehouse)
    assert run_publishing(warehouse) == ([day(10), day(11)], [])

    run_recommendations(
        inputs_of(
            works=[work(1)], day_files=[*valid_uploads, upload(999, 10, 8, "[{")]
        ),
        warehouse,
    )
    assert values(warehouse.read(REF_WORK), "execution_date") == [day(11)]
    assert run_publishing(warehouse) == ([day(11)], [day(10)])


def test_replies_take_precedence_over_the_catalog(inputs_of):
    responses = [
        (1, 200, "{}"),
        (1, 404, None),
        (2, 404, None),
        (2, 200, '{"display_name": "fresh"}'),
        (2, 200, "{"),
    ]
    inputs = inputs_of(
        works=[work(number, display_name="catalogued") for number in (1, 4, 5, 6)],
        landed_works=[
            record(1, 9, 99, referenced_works=[url(number) for number in range(1, 7)])
        ],
        detail_replies=[
            {
                "reply_id": n,
                "work_url": url(number),
                "fetched_at": at(20),
                "http_status": status,
                "body": body,
            }
            for n, (number, status, body) in enumerate([*responses, (4, 500, None)])
        ],
    )
    most_cited_df = get_most_cited(
        inputs.landed_works, inputs.works, inputs.detail_replies
    )
    expected = [(2, "fresh", 3), (4, "catalogued", None), (5, "catalogued", None)]
    assert rows(most_cited_df, "rank", "title", "reply_id") == expected


def test_keyword_matches_inflected_forms_only_when_enabled(inputs_of, warehouse):
    titles = ["Coral reefs", "Coral reefs", "Dark matter", "Gut flora"]
    inputs = inputs_of(
        works=[work(1, lang="en", display_name="Corals of the reef")],
        landed_works=[
            record(n, 9, 1, display_name=title) for n, title in enumerate(titles)
        ],
        stop_words=[{"word": word, "kind": "general"} for word in ("of", "the")],
    )
    for any_inflection, expected in ((False, []), (True, [("coral reefs", url(1))])):
        store_keyword_picks(
            warehouse, inputs.landed_works, inputs, any_inflection=any_inflection
        )
        assert rows(warehouse.read(TITLE_KEYWORD), "keyword", "work_url") == expected


def reference_picks(records: list[dict]) -> list[tuple]:
    picks = {}
    for run_date in sorted({row["execution_date"] for row in records}):
        sorted_records = sorted(records, key=lambda row: row["record_id"])
        latest_by_id = {
            row["id"]: row
            for row in sorted_records
            if row["execution_date"] == run_date
        }
        candidates = [row for row in latest_by_id.values() if (row["fwci"] or 0) > 0]
        candidates.sort(
            key=lambda row: (
                -row["fwci"],
                row["publication_date"] or day(999),
                row["record_id"],
            )
        )
        for row in candidates:
            domain = row["primary_topic"]["domain"]["display_name"]
            if domain is not None and row["id"] not in picks.values():
                picks.setdefault((run_date, domain), row["id"])
    return [(*key, work_id) for key, work_id in picks.items()]


@pytest.mark.parametrize("picks_per_pass", [1, 9, 200])
def test_no_work_is_highlighted_twice(inputs_of, picks_per_pass):
    rng = random.Random(3)
    records = [
        record(
            record_id,
            rng.randint(1, 7),
            rng.randint(1, 14),
            primary_topic=topic(rng.choice(["A", "B", "", None])),
            fwci=rng.choice([None, math.nan, 0.0, 1.0, 1.0, 2.0, 2.0]),
            publication_date=rng.choice([None, day(1), day(2)]),
        )
        for record_id in range(200)
    ]
    picks = get_top_per_domain_without_repeats(
        inputs_of(landed_works=records).landed_works, picks_per_pass
    )
    assert_same_rows(
        rows(picks, "execution_date", "domain", "id"), reference_picks(records)
    )


def test_random_card_matches_a_catalog_work(spark, sample_dir):
    (card,) = rows(random_work_card(spark, str(sample_dir)))
    assert card in run_spec_sql(sample_dir, "export_work_cards_csv")


def test_sample_one_depends_on_seed_but_not_partitioning(spark):
    works = make_df(spark, zip(map(url, range(3))), "id string")
    sampled_ids = [sample_one(works, "id", seed).first().id for seed in range(20)]
    assert set(sampled_ids) == set(map(url, range(3)))
    assert sample_one(works.repartition(3), "id", 1).first().id == sampled_ids[1]


def test_random_picks_are_uniform_and_independent_of_partitioning(inputs_of):
    presses = [press(number, "ana", "random", at(1)) for number in range(20_000)]
    ignored_presses = [
        press(-1, None, "random", at(1)),
        press(-2, "ana", "Random", at(1)),
    ]
    inputs = inputs_of(
        works=[work(number, display_name=url(number)) for number in range(50)],
        selections=presses + presses[:9] + ignored_presses,
    )
    picks = rows(answer_random_presses(inputs.selections, inputs.works, seed=1))

    assert sorted(pick[0] for pick in picks) == list(range(20_000))
    assert all(work_url == title for _, _, work_url, title, _ in picks)
    counts = Counter(pick[2] for pick in picks)
    assert len(counts) == 50 and all(
        abs(count - 400) < 5 * 20 for count in counts.values()
    )
    repartitioned_df = answer_random_presses(
        inputs.selections.repartition(5), inputs.works.repartition(7), seed=1
    )
    assert rows(repartitioned_df) == picks
    assert (
        rows(answer_random_presses(inputs.selections, inputs.works.limit(0), 1)) == []
    )
