"""Tests that compare the pruned similarity searches with brute-force all-pairs results."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest

from citewell.operators import cooccurrence, overlap
from citewell.operators.cooccurrence import top_cooccurring_items
from citewell.operators.neighbours import nearest_neighbours
from citewell.operators.overlap import find_overlapping_pairs
from citewell.operators.tiles import tiled_join, tiles
from citewell.plans.titles.related import approx_related_titles
from citewell.plans.titles.search import answered_title_searches, title_search_stemmed
from citewell.session import overridden
from citewell.sources.scratch import materialize
from tests.builders import make_df, url, work
from tests.checks import assert_same_rows, rows, run_spec_sql, values


def make_skewed_sets(
    seed: int, num_sets: int, items: int, longest: int
) -> list[set[int]]:
    """Generate random sets skewed towards low item IDs, plus duplicates and near-duplicates."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, items + 1)]
    sets = [
        set(rng.choices(range(items), weights, k=rng.randint(0, longest)))
        for _ in range(num_sets)
    ]
    largest = max(sets, key=len)
    sets += [largest] * 12 + [largest ^ {rng.randrange(items)} for _ in range(12)]
    rng.shuffle(sets)
    return sets


def best(pair_scores: dict[tuple, float], limit: int) -> list[tuple]:
    neighbours = defaultdict(list)
    for (item, other), score in sorted(
        pair_scores.items(), key=lambda entry: (-round(entry[1], 6), entry[0])
    ):
        neighbours[item].append((item, len(neighbours[item]) + 1, other, score))
    return [row for ranked in neighbours.values() for row in ranked[:limit]]


def test_tiles_respect_size_limit_and_preserve_all_members(spark):
    all_tiles = values(
        tiles(spark.range(1000).selectExpr("0 AS key", "id"), "key", "id", size=30),
        "tile",
    )
    assert max(map(len, all_tiles)) <= 30
    assert sorted(member for tile in all_tiles for member in tile) == list(range(1000))


@pytest.mark.parametrize(
    ("min_shared", "min_overlap", "key_cost"), [(5, 0.5, 1e9), (5, 0.5, 0), (2, 0.3, 8)]
)
def test_overlapping_pairs_match_brute_force(spark, min_shared, min_overlap, key_cost):
    sets = make_skewed_sets(1, 400, items=60, longest=30) + [
        set(range(size)) for size in (150, 200, 300, 301)
    ]
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if len(set_a & set_b) >= max(min_shared, min_overlap * len(set_a | set_b))
    ]
    sets_df = make_df(
        spark,
        enumerate([*map(str, items)] for items in sets),
        "id int, items array<string>",
    )
    assert_same_rows(
        rows(find_overlapping_pairs(sets_df, min_shared, min_overlap, key_cost)),
        expected,
    )


@pytest.mark.parametrize("short", [1, 10, 1000])
def test_cooccurring_items_are_independent_of_list_length_threshold(spark, short):
    lists = make_skewed_sets(2, 300, items=400, longest=25) + [
        set(range(0, 700, step)) for step in (1, 2, 2, 3)
    ]
    pair_counts = Counter(pair for items in lists for pair in permutations(items, 2))
    expected = best(
        {pair: count for pair, count in pair_counts.items() if count >= 2}, limit=5
    )

    entries = ((n, item) for n, items in enumerate(lists) for item in items)
    entries_df = make_df(spark, entries, "list bigint, item bigint")
    result_df = top_cooccurring_items(entries_df, limit=5, min_together=2, short=short)
    assert_same_rows(rows(result_df, "item", "rank", "other", "together"), expected)


@pytest.fixture
def stored_rows(monkeypatch) -> list[int]:
    """Record the row count of each DataFrame that the co-occurrence and overlap searches materialize."""
    counts = []

    def materialize_and_count(df):
        counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    for module in (cooccurrence, overlap):
        monkeypatch.setattr(module, "materialize", materialize_and_count)
    return counts


def test_materialized_rows_are_bounded_by_input_size_for_long_random_lists(
    spark, stored_rows
):
    rng = random.Random(5)
    lists = [rng.sample(range(3000), 200) for _ in range(150)]
    incidence = np.zeros((150, 3000))
    np.put_along_axis(incidence, np.array(lists), 1, axis=1)
    pair_counts = incidence.T @ incidence * (1 - np.eye(3000))
    expected = [
        (item, rank + 1, int(other), int(pair_counts[item, other]))
        for (item, rank), other in np.ndenumerate(
            np.argsort(-pair_counts, kind="stable")[:, :5]
        )
        if pair_counts[item, other] >= 2
    ]
    entries_df = make_df(
        spark,
        ((n, item) for n, items in enumerate(lists) for item in items),
        "list bigint, item bigint",
    )
    assert_same_rows(
        rows(
            top_cooccurring_items(entries_df, 5, 2), "item", "rank", "other", "together"
        ),
        expected,
    )
    assert max(stored_rows) <= 150 * 200


def test_long_list_of_frequent_items_gets_one_join_key_per_item(spark, stored_rows):
    # Every item of the long list appears in 1,001 other sets, each with too many unique items to match.
    common_expr = "transform(sequence(1, 1200), n -> string(n))"
    unique_expr = "transform(sequence(1, 1300), n -> concat(id, '-', n))"
    items_expr = f"if(id < 2, slice({common_expr}, 1, 1200 - id), concat({common_expr}, {unique_expr}))"
    sets_df = spark.range(1003).selectExpr("id", f"{items_expr} AS items")
    assert rows(find_overlapping_pairs(sets_df, 5, 0.5), "id_a", "id_b", "shared") == [
        (0, 1, 1199)
    ]
    assert max(stored_rows) <= 2 * 601


def test_tiled_join_spreads_skewed_key_across_tasks_and_preserves_all_pairs(spark):
    left_df, right_df = (
        spark.range(600).selectExpr("if(id < 500, 0, id) AS key", f"id AS {side}")
        for side in "ab"
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pairs_df = tiled_join(left_df, right_df, ["key"], "a", size=20).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        rows_per_task = values(pairs_df.groupBy("task").count(), "count")
    assert (
        sum(rows_per_task)
        == pairs_df.select("a", "b").distinct().count()
        == 500 * 500 + 100
    )
    assert max(rows_per_task) < sum(rows_per_task) / 2


@pytest.fixture(scope="module")
def vectors(spark):
    """Return TF-IDF weights and the exact cosine similarities for every query document."""
    rng = random.Random(3)
    documents = make_skewed_sets(3, 500, items=150, longest=8) + [set(range(140))]
    documents += [{0, 1, 1000 + i // 2} for i in range(80)]
    doc_freq = Counter(term for terms in documents for term in terms)
    weights = [
        {
            term: rng.choice([1] * 9 + [2])
            * (math.log(len(documents) / doc_freq[term]) + 1)
            for term in terms
        }
        for terms in documents
    ]
    norms = [math.hypot(*vector.values()) for vector in weights]
    similarities = {
        (a, b): sum(weights[a][term] * weights[b][term] for term in shared_terms)
        / (norms[a] * norms[b])
        for a, b in permutations(range(len(documents)), 2)
        if a % 5 and (shared_terms := documents[a] & documents[b])
    }
    records = [
        (doc, term, doc_freq[term], weight, doc % 5 > 0)
        for doc, vector in enumerate(weights)
        for term, weight in vector.items()
    ]
    schema = "doc bigint, term bigint, df bigint, weight double, is_query boolean"
    return make_df(spark, records, schema), similarities


def test_exact_search_matches_brute_force(vectors):
    weights_df, similarities = vectors
    result_df = nearest_neighbours(weights_df, limit=5)
    assert_same_rows(
        rows(result_df, "doc", "rank", "other", "similarity"),
        best(similarities, limit=5),
    )


def test_approximate_search_meets_accuracy_at_every_rank(vectors):
    weights_df, similarities = vectors
    result_df = nearest_neighbours(weights_df, limit=5, at_least=0.3, accuracy=0.7)
    similarity_by_rank = {}
    for doc, rank, other, similarity in rows(
        result_df, "doc", "rank", "other", "similarity"
    ):
        assert similarity == pytest.approx(similarities[doc, other])
        similarity_by_rank[doc, rank] = similarity

    exact = best(
        {pair: value for pair, value in similarities.items() if round(value, 6) >= 0.3},
        limit=5,
    )
    assert len(similarity_by_rank) == len(exact)
    assert all(
        similarity_by_rank[doc, rank] >= 0.7 * similarity
        for doc, rank, _, similarity in exact
    )


def test_approximate_search_meets_total_accuracy_for_every_query(vectors):
    weights_df, similarities = vectors
    result_df = nearest_neighbours(
        weights_df, limit=5, accuracy=0.1, total_accuracy=0.95
    )
    totals = dict(rows(result_df.groupBy("doc").sum("similarity")))

    exact_totals = Counter()
    for doc, _, _, similarity in best(similarities, limit=5):
        exact_totals[doc] += similarity
    assert all(totals[doc] >= 0.95 * total for doc, total in exact_totals.items())


def test_related_titles_have_exact_scores_and_are_near_optimal(spark, sample_dir):
    exact = [
        row
        for row in run_spec_sql(sample_dir, "title_similarities")
        if round(row[3], 6) >= 0.3
    ]
    similarities = {(doc, other): similarity for doc, _, other, similarity in exact}
    actual = rows(approx_related_titles(spark, str(sample_dir)))

    assert all(
        math.isclose(similarity, similarities[doc, other])
        for doc, _, other, similarity in actual
    )
    assert sum(row[3] for row in actual) >= 0.9 * sum(
        row[3] for row in exact if row[1] <= 5
    )


def test_stemmed_search_ignores_inflection_and_stop_words_but_not_order(
    spark, inputs_of
):
    titles = [
        "Mapping the sensor",
        "MAPS: sensors",
        "Sensor map",
        "Map many sensors",
        "Maple sensor",
        None,
    ]
    keywords = [{"display_name": name} for name in ("Map of sensors", "The", None)]
    inputs = inputs_of(
        works=[
            work(n, display_name=title, fwci=float(n), keywords=keywords)
            for n, title in enumerate(titles)
        ],
        stop_words=[{"word": word, "kind": "general"} for word in ("of", "the")],
    )
    result_df = title_search_stemmed(spark, inputs.folder.path)
    assert rows(result_df, "phrase", "rank", "id", "matches") == [
        ("map of sensors", 1, url(1), 2),
        ("map of sensors", 2, url(0), 2),
    ]


def test_title_search_answers_every_request_and_ignores_inflection(spark, inputs_of):
    titles = ["Greenhouse gases", "Selection biases", "Fake new coins"]
    keywords = [
        "greenhouse gas",
        ' "Selection-bias" ',
        "fake news",
        "greenhouse gas",
        "",
        None,
    ]
    inputs = inputs_of(
        works=[work(n, display_name=title) for n, title in enumerate(titles)],
        search_keywords=[
            {"search_id": n, "keyword": keyword} for n, keyword in enumerate(keywords)
        ],
        word_forms=[{"form": "news", "base": "news"}],
    )
    actual = rows(
        answered_title_searches(spark, inputs.folder.path), "search_id", "id", "matches"
    )
    assert actual == [
        (0, url(0), 1),
        (1, url(1), 1),
        (2, None, 0),
        (3, url(0), 1),
        (4, None, 0),
        (5, None, 0),
    ]
