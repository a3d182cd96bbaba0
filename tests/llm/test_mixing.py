import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from citewell.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    pivotal_round,
    source_mix,
)
from tests.checks import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def corpus() -> list[tuple]:
    rng = random.Random(8)
    sources = rng.choices(
        ["a", "B", "big", "é", "😀", "\uffee", None], [2, 2, 12, 4, 1, 9, 3], k=1200
    )
    docs = [
        (n, "word\n" * rng.randrange(1, 60), None, source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (2000 + n, text, None, "big") for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_cases += [
        docs[0],
        (None, "no id", None, "a"),
        (3000, "", None, "mute"),
        (3001, "w " * 9000, None, "big"),
    ]
    return docs + edge_cases


def redistribute_targets(sizes: dict, weights: dict, total: float) -> dict:
    targets = {
        source: total * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: 2 * sizes[source]
        for source in weights
        if targets[source] > 2 * sizes[source]
    }
    remaining_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | redistribute_targets(sizes, remaining_weights, total - sum(capped.values()))
        if capped
        else targets
    )


def assert_meets_targets(plan: list[tuple], docs: list[tuple]) -> None:
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    for _, text, _, source in docs:
        size = len((text or "").encode().split())
        sizes[source], max_doc_sizes[source] = sizes[source] + size, max(
            max_doc_sizes[source], size
        )
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistribute_targets(
        sizes,
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)},
        1.5 * sizes.total(),
    )

    assert Counter(row[0] for row in plan) == Counter(doc[0] for doc in docs)
    for _, size, source_size, target, word_count, copies, source in plan:
        assert (source_size, target) == (
            sizes[source],
            pytest.approx(targets[source], rel=1e-12),
        )
        assert word_count == copies * size <= 2 * size
        assert not size or abs(copies - target / source_size) < 1
        sampled_words[source] += word_count
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1e-6
        for source in sizes
    )


def reference_pivotal_sampling(members: list[tuple], sizes: dict, copies: dict) -> None:
    """Apply pivotal sampling to `copies` in place, using exact fractions.

    Each step transfers words between the pivot and the next document until one has an integer copy count.
    """
    (_, _, pivot), *others = members
    for _, draw, other in others:
        (pivot_excess, pivot_deficit), (other_excess, other_deficit) = (
            (copies[n] % 1 * sizes[n], (1 - copies[n] % 1) * sizes[n])
            for n in (pivot, other)
        )
        gain = min(pivot_deficit, other_excess)
        loss = min(pivot_excess, other_deficit)
        delta = gain if draw * (gain + loss) < loss else -loss
        copies[pivot] += delta / sizes[pivot]
        copies[other] -= delta / sizes[other]
        pivot = pivot if copies[pivot] % 1 else other


def test_tree_rounding_matches_reference_with_same_draws(spark):
    sizes = dict(enumerate(random.Random(4).choices(range(1, 90), k=60)))
    docs = documents(spark, [(doc_id, "w " * size) for doc_id, size in sizes.items()])
    config = MixConfig(scale=math.sqrt(2), seed=9, fan_in=4)
    copies = dict.fromkeys(sizes, Fraction(config.scale))
    for subtree_size in (4, 16, 64):
        hash_exprs = (
            f"xxhash64(doc_id, hash(text), 9, {subtree_size}, '{salt}') AS {salt}"
            for salt in ("node", "turn", "draw")
        )
        nodes = defaultdict(list)
        for doc_id, node, sort_key, draw in rows(docs, "doc_id", *hash_exprs):
            if copies[doc_id] % 1:
                nodes[node % math.ceil(len(sizes) / subtree_size)].append(
                    (sort_key, Fraction(draw % 2**64, 2**64), doc_id)
                )
        for members in nodes.values():
            reference_pivotal_sampling(sorted(members), sizes, copies)
    assert dict(rows(plan_mix(docs, config), "doc_id", "copies")) == {
        n: round(count) for n, count in copies.items()
    }


def test_final_remainder_of_one_half_rounds_up(spark):
    assert rows(
        plan_mix(documents(spark, [(1, "two words")]), MixConfig(scale=0.5)), "copies"
    ) == [(1,)]


def test_pivotal_round_preserves_weighted_sum_and_is_unbiased():
    rng = random.Random(0)
    copies = [0.3, 1.9, 0.5, 1.05, 0.6]
    sizes = [10, 1, 7, 300, 7]
    outcomes = np.array(
        [
            pivotal_round(copies, sizes, [rng.random() for _ in sizes])
            for _ in range(20_000)
        ]
    )
    assert outcomes @ sizes == pytest.approx(math.sumprod(copies, sizes))
    assert (outcomes % 1 != 0).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(copies, abs=0.015)


def test_deep_tree_meets_targets_and_mix_matches_plan_after_repartition(spark):
    docs = documents(spark, corpus())
    config = MixConfig(fan_in=8)
    plan = rows(plan_mix(docs, config))
    assert_meets_targets(plan, corpus())

    planned_copies = Counter(
        doc_id for doc_id, *_, copies, _ in plan for _ in range(copies)
    )
    mixed = rows(
        mix_sources(docs.repartition(7, "text"), config), "doc_id", "copy", "size"
    )
    expected = [
        (doc_id, n + 1, "untouched")
        for doc_id, copies in planned_copies.items()
        for n in range(copies)
    ]
    assert Counter(mixed) == Counter(expected)


def test_explicit_weights_exclude_unlisted_sources(spark):
    docs = documents(
        spark, [(n, "one word more", None, ["a", None, "c"][n % 3]) for n in range(90)]
    )
    mixed_df = mix_sources(
        docs, MixConfig({"a": 3, None: 1, "absent": 9}, scale=2 / 3, max_copies=4)
    )
    assert rows(mixed_df.groupBy("source").count()) == [("a", 45), (None, 15)]


@pytest.mark.parametrize(
    ("docs", "taken"),
    [([], []), ([(1, None)], [(0,)]), ([(1, "w " * 300_000)], [(600_000,)])],
)
def test_handles_empty_and_single_document_corpora(spark, docs, taken):
    assert rows(plan_mix(documents(spark, docs)), "taken") == taken


def test_source_mix_meets_targets(spark, sample_dir):
    docs = rows(spark.read.parquet(f"{sample_dir}/documents.parquet").drop("n_chars"))
    assert_meets_targets(rows(source_mix(spark, str(sample_dir))), docs)
