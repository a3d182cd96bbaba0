import math
import random

import pytest

from citewell.llm.corpus import select_keyed_text
from citewell.llm.substring_dedup import (
    _find_skewed_buckets,
    remove_duplicate_passages,
    seen_passage_digests,
)
from tests.checks import assert_same_rows, rows, values
from tests.llm.corpora import documents, run_reference_sql, with_edge_case_rows, words


def corpus() -> list[tuple]:
    rng = random.Random(9)
    passage = words(rng, 60)
    long_doc = words(rng, 120_000, 10**6)
    texts = [
        words(rng, 30) + passage[rng.randrange(30) :][: rng.randrange(5, 30)]
        for _ in range(90)
    ]
    texts += [passage[:40] + words(rng, 5) for _ in range(150)]
    texts += [words(rng, 200, 2) for _ in range(20)]
    texts += [
        ["echo"] * 3000,
        ["echo"] * 13,
        ["echo"] * 12,
        words(rng, 20) * 3,
        long_doc,
        long_doc[70_000:70_020],
    ]
    rng.shuffle(texts)
    return with_edge_case_rows(
        [
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in text)
            for text in texts
        ]
    )


def reference_substring_dedup(docs: list[tuple], window: int):
    tokenized = [
        (math.inf if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in docs
    ]
    first_seen = {}
    for rank, tokens in sorted(tokenized):
        for start in range(len(tokens) - window + 1):
            first_seen.setdefault(tuple(tokens[start : start + window]), rank)
    for (doc_id, _), (rank, tokens) in zip(docs, tokenized, strict=True):
        duplicate_starts = [
            start
            for start in range(len(tokens) - window + 1)
            if first_seen[tuple(tokens[start : start + window])] < rank
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(tokens), len(removed), [
            token for pos, token in enumerate(tokens) if pos not in removed
        ]


@pytest.mark.parametrize(
    ("window", "waves", "bucket_windows"), [(13, 2, 20_000), (13, 3, 100), (2, 1, 100)]
)
def test_dedup_matches_brute_force_regardless_of_bucket_splits(
    spark, window, waves, bucket_windows
):
    deduped_df = remove_duplicate_passages(
        documents(spark, corpus()), window, waves, bucket_windows
    )
    actual = rows(deduped_df, "doc_id", "n_words", "n_removed", "coalesce(text, '')")
    assert_same_rows(
        [(*row[:3], row[3].encode().split()) for row in actual],
        reference_substring_dedup(corpus(), window),
    )


def test_splits_skewed_bucket(spark):
    skewed_buckets = _find_skewed_buckets(
        select_keyed_text(
            documents(spark, [(n, "the same old story " * 25) for n in range(500)])
        ),
        13,
        1000,
    )
    assert skewed_buckets.parts.tolist() == [pytest.approx(500 * 88 / 1000, rel=0.1)]


def test_preserves_remaining_text_and_other_columns(spark):
    docs = documents(
        spark,
        [
            (1, "a b c"),
            (2, " x\n\na  b\tc y\n"),
            (3, "A b c"),
            (4, None),
            (5, "z a b c\n"),
        ],
    )
    deduped_df = remove_duplicate_passages(docs, window=3)
    assert rows(
        deduped_df, "doc_id", "text", "removed_spans.start", "removed_spans.stop"
    ) == [
        (1, "a b c", [], []),
        (2, " x\n\ny\n", [1], [4]),
        (3, "A b c", [], []),
        (4, None, [], []),
        (5, "z ", [1], [4]),
    ]
    assert set(values(deduped_df, "concat(id, row, spans, `a.b`)")) == {"untouched" * 4}


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_duplicate_passages(documents(spark, []))) == []


def test_seen_passage_digests_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        rows(seen_passage_digests(spark, str(sample_dir))),
        run_reference_sql(sample_dir, "seen_passage_digests"),
    )
