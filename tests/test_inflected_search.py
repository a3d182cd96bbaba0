"""Test that works with the same form of a phrase are counted and ranked once across all matching queries."""

from itertools import product

from citewell.functions.inflection import Inflection
from citewell.plans.titles import search
from citewell.sources.scratch import materialize
from tests.builders import make_df
from tests.checks import rows


def test_works_are_not_materialized_per_query_inflection(spark, monkeypatch):
    row_counts = []

    def materialize_spy(df):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(search, "materialize", materialize_spy)
    titles = [
        "Sensor maps",
        "Sensors mapped, sensor map, sensors mapped",
        "Sensor map and sensor map",
        "Map sensor",
    ]
    work_rows = [(f"{n:03}", float(n), titles[n % 4]) for n in range(200)]
    work_rows += [
        ("198", 198.0, "Sensors mapping"),
        ("199", 199.0, "Maps and sensors"),
        ("200", 200.0, None),
    ]
    forms = sorted(
        map(
            " ".join,
            product(["sensor", "sensors"], ["map", "maps", "mapped", "mapping"]),
        )
    )
    works = make_df(spark, work_rows, "id string, fwci double, display_name string")
    hits_df = search.search_titles(
        works, make_df(spark, zip(forms), "phrase string"), Inflection(), limit=4
    )

    # A work with two titles is counted once but returns one row per title.
    top_hits = [(1, "198"), (1, "198"), (2, "197"), (3, "196"), (4, "194")]
    assert rows(hits_df, "phrase", "rank", "id", "matches") == [
        (form, *hit, 150) for form in forms for hit in top_hits
    ]
    assert max(row_counts) <= len(work_rows)
