"""Test that nearest-neighbour search shuffles documents and their top-k neighbours, but not candidate pairs."""

import numpy as np
import pytest

from citewell.functions.text import StopWords
from citewell.operators import neighbours, tfidf
from citewell.plans.titles.related import find_similar_titles
from citewell.sources.scratch import materialize
from tests.builders import make_df
from tests.checks import assert_same_rows, values
from tests.shuffles import measure_largest_shuffle


def documents(spark, doc_sizes: list[int], terms: int):
    """Return term weights and pairwise cosine similarities for random documents with the given term counts."""
    rng = np.random.default_rng(7)
    vectors = np.zeros((len(doc_sizes), terms))
    for vector, size in zip(vectors, doc_sizes, strict=True):
        vector[rng.choice(terms, size, replace=False)] = rng.choice(
            [1, 1, 1, 1, 2], size
        )
    doc_freq = (vectors > 0).sum(axis=0)
    entries = [
        (int(doc), int(term), int(doc_freq[term]), float(vectors[doc, term]), True)
        for doc, term in np.argwhere(vectors)
    ]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    weights = make_df(
        spark,
        entries,
        "doc bigint, term bigint, df bigint, weight double, is_query boolean",
    )
    return weights, vectors @ vectors.T * (1 - np.eye(len(doc_sizes)))


def test_long_documents_with_shared_terms_do_not_shuffle_candidate_pairs(spark):
    weights, similarities = documents(
        spark, [60] * 200 + [190] * 20 + [3, 10, 20, 32] * 20, terms=200
    )
    neighbours_df = neighbours.nearest_neighbours(
        weights, 5, at_least=0.3, accuracy=0.7, total_accuracy=0.91
    )
    actual, shuffle_size = measure_largest_shuffle(
        neighbours_df.select("doc", "rank", "other", "similarity")
    )

    top_scores = -np.sort(-similarities)[:, :5]
    assert len(actual) == (top_scores.round(6) >= 0.3).sum()
    for doc, rank, other, similarity in actual:
        assert (
            similarity == pytest.approx(similarities[doc, other])
            and similarity >= 0.91 * top_scores[doc, rank - 1]
        )
    assert shuffle_size <= 60 * len(similarities)


@pytest.mark.parametrize("tails_per_tile", [50_000, 100])
def test_short_documents_with_common_terms_get_exact_neighbours_without_pair_shuffle(
    spark, monkeypatch, tails_per_tile
):
    monkeypatch.setattr(neighbours, "_TAILS_PER_TILE", tails_per_tile)
    weights, similarities = documents(spark, [6] * 1200 + [1, 2, 3] * 100, terms=30)
    actual, shuffle_size = measure_largest_shuffle(
        neighbours.nearest_neighbours(weights, 5).select("doc", "rank", "other")
    )

    top_neighbours = np.argsort(-similarities.round(6), kind="stable")[:, :5]
    assert actual == [
        (doc, rank + 1, other) for (doc, rank), other in np.ndenumerate(top_neighbours)
    ]
    assert shuffle_size <= 5 * weights.count()


def test_long_document_blocks_are_not_replicated_per_block_pair(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_TERMS_PER_BLOCK", 600)
    weights, similarities = documents(spark, [60] * 300, terms=200)
    neighbours_df = neighbours.nearest_neighbours(weights, 5)
    actual, shuffle_size = measure_largest_shuffle(
        neighbours_df.select("doc", "rank", "other", "similarity")
    )

    top_neighbours = np.ndenumerate(
        np.argsort(-similarities.round(6), kind="stable")[:, :5]
    )
    expected = [
        (doc, rank + 1, int(other), similarities[doc, other])
        for (doc, rank), other in top_neighbours
    ]
    assert_same_rows(actual, expected)
    assert shuffle_size <= len(actual) * np.ceil(
        spark.sparkContext.defaultParallelism / 30
    )


def test_terms_absent_from_query_titles_affect_norm_but_are_not_searched(spark):
    titles = ["coral reef", "coral reef fish", "reef fish"]
    titles += [
        " ".join(f"w{n // 2}x{position}" for position in range(8)) for n in range(200)
    ]
    work_rows = [(f"W{n}", title, "en") for n, title in enumerate(titles)]
    works = make_df(spark, work_rows, "id string, display_name string, lang string")
    actual, shuffle_size = measure_largest_shuffle(
        find_similar_titles(works, StopWords(), wanted=works.where("id = 'W0'"))
    )

    assert_same_rows(actual, [("W0", 1, "W1", 2**-0.5)])
    assert shuffle_size <= len(titles)


def test_vectors_are_built_in_tasks_of_bounded_size(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(neighbours, "materialize", materialize_spy)
    monkeypatch.setattr(neighbours, "_ENTRIES_PER_TASK", 300)
    neighbours.nearest_neighbours(documents(spark, [6] * 1200, terms=30)[0], 5)

    sizes_df = materialized_dfs[0].selectExpr(
        "input_file_name() AS task", "array_size(terms) AS size"
    )
    entries_per_task = values(
        sizes_df.groupBy("task").sum("size").toDF("task", "entries"), "entries"
    )
    assert sum(entries_per_task) == 6 * 1200 and max(entries_per_task) <= 2 * 300


def test_vocabulary_join_spreads_skewed_term_across_partitions_without_sort(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(tfidf, "_ENTRIES_PER_TASK", 200)
    monkeypatch.setattr(tfidf, "_ENTRIES_PER_TILE", 20)
    frequencies = spark.range(4000).selectExpr(
        "id AS doc", "string(if(id < 2000, 0, id DIV 2)) AS term"
    )
    vocabulary = materialize(frequencies.groupBy("term").count().toDF("term", "df"))
    joined_df = tfidf.join_vocabulary(frequencies, vocabulary, 4000).selectExpr(
        "doc", "df", "spark_partition_id()"
    )

    actual = np.array(sorted(joined_df.collect()))
    assert actual[:, :2].tolist() == [
        [doc, 2000 if doc < 2000 else 2] for doc in range(4000)
    ]
    assert np.bincount(actual[:, 2]).max() <= 2 * 200
    joined_df.explain()
    assert "Sort" not in capsys.readouterr().out
