import random
from fractions import Fraction
from itertools import combinations

import pytest

from citewell.llm import minhash
from citewell.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_documents,
    near_duplicate_groups,
)
from tests.checks import assert_same_rows, rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    run_reference_sql,
    with_edge_case_rows,
    words,
)


def corpus() -> list[tuple]:
    rng = random.Random(2)
    base_text, passage, chain_text, long_text = (
        words(rng, count, 10**6) for count in (120, 60, 400, 80_000)
    )
    texts = [
        apply_random_edits(rng, base_text, rng.randrange(1, 7)) for _ in range(150)
    ]
    texts += [passage + words(rng, rng.randrange(25)) for _ in range(60)]
    texts += [chain_text[start : start + 100] for start in range(0, 300, 6)]
    texts += [words(rng, rng.randrange(1, 12), 2) for _ in range(40)]
    # These pairs share 17/20 and 16/19 three-word shingles: exactly at and just below the 0.85 Jaccard threshold.
    for size in (22, 21):
        tokens = words(rng, size, 10**6)
        texts += [tokens, tokens[:-3]]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 500),
        [word.replace("w", "W") for word in base_text],
        ["a", "b", "b", "c"],
    ]
    rng.shuffle(texts)
    return with_edge_case_rows([*(" ".join(text) for text in texts), "a b c", "É", "é"])


def reference_near_dedup(docs: list[tuple], similarity: SimilarityConfig):
    width, shingle_sets = similarity.shingle_words, []
    for _, text in docs:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[start : start + width])
                for start in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
    groups = [{row} for row in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and n_shared >= Fraction(str(similarity.threshold)) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            merged = groups[a] | groups[b]
            for row in merged:
                groups[row] = merged
    for (doc_id, _), shingles, group in zip(docs, shingle_sets, groups, strict=True):
        ids = [docs[row][0] for row in group if docs[row][0] is not None]
        yield doc_id, len(shingles), min(ids, default=None), doc_id == min(
            ids, default=None
        )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 0.85, block_shingles=2000), SimilarityConfig()]
)
def test_groups_match_brute_force(spark, similarity):
    groups_df = near_duplicate_groups(documents(spark, corpus()), similarity)
    assert_same_rows(rows(groups_df), reference_near_dedup(corpus(), similarity))


@pytest.fixture
def visits(monkeypatch) -> list[int]:
    """Record how many texts are compared in each pass: with a leader, a shortlisted candidate (if any), then a block."""
    counts = []
    original_confirmed_links = minhash._confirmed_links

    def confirmed_links_spy(candidates_df, *args):
        counts.append(candidates_df.count())
        return original_confirmed_links(candidates_df, *args)

    monkeypatch.setattr(minhash, "_confirmed_links", confirmed_links_spy)
    return counts


def test_deduplicates_large_cluster_with_one_comparison_per_text(spark, visits):
    rng = random.Random(5)
    base_text = words(rng, 300)
    unrelated_text = " ".join(words(rng, 300))
    docs = [
        (doc_id, " ".join(apply_random_edits(rng, base_text, 1)))
        for doc_id in range(1500)
    ]
    docs += [
        (2000, unrelated_text),
        (2000, unrelated_text),
        (2001, unrelated_text),
        (2002, None),
        (2003, ""),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, docs))
    assert rows(deduplicated_df, "doc_id", "id") == [
        (doc_id, "untouched") for doc_id in (0, 2000, 2002, 2003)
    ]
    assert visits == [1499, 0]


def test_pages_that_only_share_a_template_are_not_compared(spark, visits):
    rng = random.Random(7)
    template = words(rng, 150, 10**6)
    pages = [template + words(rng, 60, 10**6) for _ in range(1500)]
    pages.append(apply_random_edits(rng, pages[9], 1))
    groups_df = near_duplicate_groups(documents(spark, enumerate(map(" ".join, pages))))
    assert rows(groups_df.where("NOT kept"), "doc_id", "component_id") == [(1500, 9)]
    assert visits == [1, 0]


def templated_pages(count: int) -> list[tuple]:
    """Generate pages from a shared template, each followed by one near duplicate (three for every tenth page)."""
    rng = random.Random(8)
    template, pages = words(rng, 150, 10**6), []
    for index in range(count):
        page = template + words(rng, 60, 10**6)
        pages += [
            (10 * index + copy, apply_random_edits(rng, page, min(copy, 1)))
            for copy in range(2 if index % 10 else 4)
        ]
    return [(doc_id, " ".join(page)) for doc_id, page in pages]


def test_comparisons_scale_linearly_for_templated_pages_with_near_duplicates(
    spark, visits
):
    totals = []
    for pages in map(templated_pages, (1000, 2000)):
        groups_df = near_duplicate_groups(documents(spark, pages))
        assert_same_rows(
            rows(groups_df, "doc_id", "component_id"),
            [(doc_id, doc_id // 10 * 10) for doc_id, _ in pages],
        )
        totals.append(sum(visits) - sum(totals))
        assert totals[-1] < 3 * len(pages)
    assert totals[1] < 2.1 * totals[0]


def test_candidate_shortlists_miss_no_links_between_templated_pages(spark, visits):
    rng, pages = random.Random(9), templated_pages(60)
    texts = [text.split() for _, text in pages]
    texts += [text[: rng.randrange(150, 200)] for text in texts[::4]]
    texts += [
        left[:180] + right[180:]
        for left, right in zip(texts[:40], texts[7:], strict=False)
    ]
    docs = list(enumerate(map(" ".join, texts)))
    similarity = SimilarityConfig(block_shingles=2000)
    assert_same_rows(
        rows(near_duplicate_groups(documents(spark, docs), similarity)),
        reference_near_dedup(docs, similarity),
    )
    assert len(visits) == 3 and all(visits)


def test_empty_input_returns_no_groups(spark):
    assert rows(near_duplicate_groups(documents(spark, []))) == []


def test_jaccard_estimate_uses_only_bottom_k_values_of_union():
    sketches = [[1, 2, 3, 4], [1, 3, 5, 6], [3], [7, 8, 9, 10]]
    block_rows = [
        {"node": 0, "n_shingles": len(sketch), "sketch": sketch} for sketch in sketches
    ]
    block = minhash._ComparisonBlock(block_rows, SimilarityConfig(sketch_size=4))
    assert block.estimates([1, 2, 3, 6]).tolist() == [3 / 4, 2 / 4, 1 / 4, 0]
    assert block.estimates([3, 5]).tolist() == [1 / 4, 2 / 4, 1 / 2, 0]


def test_rejects_sketch_size_too_small_for_threshold(spark):
    with pytest.raises(ValueError, match="too small"):
        near_duplicate_groups(
            documents(spark, []), SimilarityConfig(threshold=0.5, sketch_size=16)
        )


def test_query_matches_reference_sql(spark, sample_dir):
    groups_df = near_duplicate_documents(spark, str(sample_dir))
    assert_same_rows(
        rows(groups_df), run_reference_sql(sample_dir, "near_duplicate_documents")
    )
