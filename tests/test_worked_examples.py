"""Tests with hand-computed results, to catch bugs shared by a query and its reference SQL."""

import math
from datetime import date

import pytest

from citewell.queries import all_queries
from tests.builders import at, day, press, record, topic, url, work
from tests.checks import assert_same_rows, rows


@pytest.fixture
def result_of(spark, inputs_of):
    return lambda query_name, **tables: rows(
        all_queries()[query_name](spark, inputs_of(**tables).folder.path)
    )


def test_author_impact(result_of):
    def make_authorships(*authors: tuple) -> list[dict]:
        return [
            {"author": {"id": author_id, "display_name": name}}
            for author_id, name in authors
        ]

    works = [
        work(
            1,
            cited_by_count=10,
            fwci=math.nan,
            authorships=make_authorships(("a", "Lee"), ("b", None), ("a", "Lee")),
        ),
        work(
            2,
            cited_by_count=2,
            fwci=0.5,
            authorships=make_authorships((None, "Anon"), ("a", "A. Lee")),
        ),
        work(
            3, cited_by_count=2, fwci=0.5, authorships=make_authorships(("a", "A. Lee"))
        ),
        work(4, authorships=make_authorships(("c", "Kim"), ("a", None))),
    ]
    assert result_of("author_impact", works=works) == [
        ("a", "A. Lee", 4, 2, 14, 2, url(2)),
        ("b", None, 1, 0, 10, 1, url(1)),
        ("c", "Kim", 1, 1, 0, 0, url(4)),
    ]


def test_batch_changes(result_of):
    earlier_batch = {
        1: {"fwci": math.nan},
        2: {},
        3: {"publication_date": day(3)},
        4: {"publication_date": day(4)},
        5: {},
    }
    later_batch = {1: {"fwci": math.nan}, 2: {"referenced_works": []}, 6: {}}
    records = [record(-1, 10, 1, doi="overwritten"), record(99, 11, 5)]
    for run_day, batch in ((8, earlier_batch), (10, later_batch)):
        records += [
            record(10 * run_day + work_number, run_day, work_number, **columns)
            for work_number, columns in batch.items()
        ]
    assert result_of("batch_changes", landed_works=records) == [
        (day(10), day(8), 1, 1, 2, 1, 1),
        (day(11), day(10), 1, 0, 3, 0, 0),
    ]


def test_work_history(result_of):
    titles = [(1, "old"), (2, "typo"), (2, "old"), (5, "old"), (6, None), (7, "old")]
    records = [
        record(n, run_day, 1, display_name=title)
        for n, (run_day, title) in enumerate(titles)
    ]
    assert [
        row[1:3] + row[6:] for row in result_of("work_history", landed_works=records)
    ] == [
        (1, "old", day(1), day(6), 3),
        (2, None, day(6), day(7), 1),
        (3, "old", day(7), None, 1),
    ]


def test_citation_flows(result_of):
    references = [url(2), url(2), url(3), url(4), url(1), url(9), None]
    works = [
        work(
            1,
            primary_topic=topic(field="A"),
            publication_date=day(20),
            referenced_works=references,
        ),
        work(2, primary_topic=topic(field="B"), publication_date=day(10)),
        work(3, primary_topic=topic(field="B"), publication_date=day(24)),
        work(4, referenced_works=[url(1)]),
    ]
    expected = [
        ("A", "B", 2, 2 / 3, 3.0),
        ("A", "unknown", 1, 1 / 3, None),
        ("unknown", "A", 1, 1.0, None),
    ]
    assert_same_rows(result_of("citation_flows", works=works), expected)


def test_indexing_lag(result_of):
    lags = [-2, 0, 0, 1, 3, 6, 7, 8, 9, 20, 40]
    works = [
        work(n, publication_date=day(5), indexed_at=at(5 + lag, 23.9))
        for n, lag in enumerate(lags)
    ]
    assert_same_rows(
        result_of("indexing_lag", works=[*works, work(99)]),
        [(day(1), "unknown", 11, 6, 20, 40, 6 / 11)],
    )


def test_field_weighted_impact(result_of):
    def make_cited_work(
        work_number: int, work_type: str | None, *counts: tuple
    ) -> dict:
        by_year = [{"year": year, "cited_by_count": count} for year, count in counts]
        return work(
            work_number,
            type=work_type,
            primary_topic=topic(),
            publication_date=date(2020, 6, 1),
            counts_by_year=by_year,
        )

    works = [
        make_cited_work(
            1,
            "article",
            (2019, 50),
            (2020, 1),
            (2023, 2),
            (2023, 3),
            (2024, 50),
            (None, 50),
            (2021, None),
        ),
        make_cited_work(2, "article", (2021, 2)),
        make_cited_work(3, "book"),
        make_cited_work(4, None, (2020, 5)),
    ]
    expected = [
        (url(1), 6, 2, 4.0, 1.5),
        (url(2), 2, 2, 4.0, 0.5),
        (url(3), 0, 1, 0.0, None),
    ]
    assert result_of("field_weighted_impact", works=works) == expected


def test_rising_references(result_of):
    reference_lists = [
        (1, 10, [1, 3]),
        (8, 10, [1, 1, 2, 9]),
        (8, 10, [1, 2]),
        (8, 11, [1, 3, 9]),
        (9, 12, [3]),
    ]
    records = [
        record(n, run_day, citing, referenced_works=list(map(url, cited)))
        for n, (run_day, citing, cited) in enumerate(reference_lists)
    ]
    works = [
        work(work_number, display_name=f"title {work_number}")
        for work_number in (1, 2, 3)
    ]
    assert result_of("rising_references", landed_works=records, works=works) == [
        (day(8), 1, url(2), "title 2", 1, 0, 1),
        (day(8), 2, url(1), "title 1", 2, 1, 1),
    ]


def test_rising_title_terms(result_of):
    titles = [
        (9, "Coral reef"),
        (10, "Coral reef"),
        (12, "CORAL, the reef"),
        (16, "coral reef; coral reef"),
    ]
    titles += [
        (11, "Dark matter study"),
        (13, "Dark matter study"),
        (17, "Dark matter"),
    ]
    works = [
        work(n, lang="en", publication_date=day(publication_day), display_name=title)
        for n, (publication_day, title) in enumerate(titles)
    ]
    stop_words = [
        {"word": "the", "kind": "general"},
        {"word": "study", "kind": "academic"},
    ]
    assert result_of("rising_title_terms", works=works, stop_words=stop_words) == [
        (day(10), 1, "dark matter", 2, 0, 3.0),
        (day(10), 2, "coral reef", 3, 1, 2.0),
    ]


def test_selection_retention(result_of):
    visits = [("ana", 3), ("ana", 4), ("Ana", 9), ("ana", 17), ("bo", 10), (None, 24)]
    selection_events = [
        press(n, user, "type", at(visit_day, 23))
        for n, (user, visit_day) in enumerate(visits)
    ]
    assert result_of("selection_retention", selections=selection_events) == [
        (day(3), 0, 2, 2, 1.0),
        (day(3), 1, 2, 0, 0.0),
        (day(3), 2, 2, 1, 0.5),
        (day(10), 0, 1, 1, 1.0),
        (day(10), 1, 1, 0, 0.0),
    ]


def test_highlight_hindsight(result_of):
    records = [
        record(1, 10, 1, fwci=5.0),
        record(2, 10, 2, fwci=1.0),
        record(3, 9, 3),
        record(4, 20, 8, fwci=1.0),
    ]
    current_catalog = [
        (1, 10, 2.0),
        (2, 9, 3.0),
        (3, 4, 3.0),
        (4, 8, 2.0),
        (5, 3, 9.0),
        (6, 8, math.nan),
        (7, 8, 0.0),
    ]
    works = [
        work(work_number, publication_date=day(publication_day), fwci=fwci)
        for work_number, publication_day, fwci in current_catalog
    ]
    assert result_of("highlight_hindsight", landed_works=records, works=works) == [
        (day(10), "None", "", url(1), 5.0, 2.0, 3, 2, 1, url(3)),
        (day(20), "None", "", url(8), 1.0, None, 0, 0, 0, None),
    ]
