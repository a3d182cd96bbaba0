"""Tests that item pairs are generated in the partition that counts them, avoiding a shuffle of all pairs."""

from collections import Counter
from itertools import groupby, permutations

from citewell.operators.cooccurrence import top_cooccurring_items
from tests.builders import make_df
from tests.shuffles import measure_largest_shuffle


def test_shuffle_size_scales_with_entries_not_pairs(spark):
    # Using the rows and columns of a grid as lists makes each item occur twice and each pair once.
    lists = (
        [range(60 * n, 60 * n + 60) for n in range(60)]
        + [range(n, 3600, 60) for n in range(60)]
        + [range(50, 70)]
    )
    pair_counts = Counter(pair for items in lists for pair in permutations(items, 2))
    repeated = groupby(
        sorted(pair for pair, count in pair_counts.items() if count == 2),
        key=lambda pair: pair[0],
    )
    expected = [
        (*pair, 2, rank)
        for _, pairs in repeated
        for rank, pair in enumerate(pairs, start=1)
        if rank <= 5
    ]

    entries = [(list_id, item) for list_id, items in enumerate(lists) for item in items]
    cooccurrence_df = top_cooccurring_items(
        make_df(spark, entries, "list bigint, item bigint"), limit=5, min_together=2
    )
    actual, max_shuffle_size = measure_largest_shuffle(
        cooccurrence_df.select("item", "other", "together", "rank")
    )
    assert actual == expected and max_shuffle_size <= 2 * len(entries)
