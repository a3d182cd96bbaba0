"""Test that very long texts are processed in full, without truncation."""

import json

import pytest

from citewell.plans.catalog.replies import parse_work_details
from citewell.plans.collection.extract import extract_day_files
from citewell.plans.titles.related import related_titles_for_batch
from citewell.plans.titles.search import title_search, title_search_stemmed
from tests.builders import at, day, record, start, url, work
from tests.checks import assert_same_rows, rows, values

LONG_TITLE = (
    " ".join(f'w{number}"' for number in range(30_000))
    + " "
    + "a" * 5_000
    + " coral reef"
)


@pytest.fixture(scope="module")
def folder(inputs_of) -> str:
    body = (
        json.dumps({"display_name": LONG_TITLE, "other": ["x"] * 30_000})[:-1]
        + ', "doi": 10.50}'
    )
    works = [
        work(1, display_name=LONG_TITLE, publication_date=day(1)),
        work(2, display_name="Coral reef", keywords=[{"display_name": "coral reef"}]),
        work(3, display_name="Dark matter"),
        work(4, display_name="Gut flora"),
    ]
    return inputs_of(
        works=[row | {"lang": "en"} for row in works],
        landed_works=[record(1, 1, 1)],
        job_runs=[start(1)],
        detail_replies=[
            {
                "reply_id": 1,
                "work_url": url(1),
                "fetched_at": at(1),
                "http_status": 200,
                "body": body,
            }
        ],
    ).folder.path


@pytest.mark.parametrize("search", [title_search, title_search_stemmed])
def test_search_matches_phrase_at_end_of_long_title(spark, folder, search):
    assert values(search(spark, folder), "id") == [url(1), url(2)]


def test_similarity_includes_terms_at_end_of_long_title(spark, folder):
    assert_same_rows(
        rows(related_titles_for_batch(spark, folder)), [(url(1), 1, url(2), 1.0)]
    )


def test_day_files_preserve_full_title(spark, folder):
    assert values(extract_day_files(spark, folder), "display_name") == [LONG_TITLE]


def test_long_response_body_is_fully_parsed(spark, folder):
    assert rows(parse_work_details(spark, folder), "title", "doi") == [
        (LONG_TITLE, "10.50")
    ]
