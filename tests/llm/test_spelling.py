import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citewell.llm import spelling
from citewell.llm.fm_index import WordIndex
from citewell.llm.spelling import count_words, group_variants, extract_words
from tests.checks import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
)

VOCABULARY_SCHEMA = "word string, n long"


def is_one_edit_away(word: str, other: str) -> bool:
    """Return whether substituting or deleting one character of `word` produces `other`."""
    if len(word) == len(other):
        return sum(a != b for a, b in zip(word, other, strict=True)) == 1
    return len(word) == len(other) + 1 and any(
        word[:i] + word[i + 1 :] == other for i in range(len(word))
    )


def reference_groups(counts: dict[str, int]) -> set[tuple]:
    """Compute the expected `group_variants` rows by masking each character of every word in turn."""
    words_by_mask = defaultdict(set)
    neighbours = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            words_by_mask[word[:i], word[i + 1 :]].add(word)
    for (prefix, suffix), words in words_by_mask.items():
        words = words | ({prefix + suffix} & counts.keys())
        for word in words:
            neighbours[word] |= words - {word}
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return {
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    }


@settings(max_examples=150, deadline=None)
@given(
    st.sets(st.text("abé😀", min_size=1, max_size=5), min_size=1, max_size=40),
    st.integers(0, 5),
)
def test_index_finds_each_edit_once_for_any_split_position(vocabulary, split_pos):
    words = list(vocabulary)
    spans = [
        (word_id, *span)
        for word_id, word in enumerate(words)
        for span in ((0, split_pos), (split_pos, len(word)))
    ]
    spans = [
        (word_id, start, min(stop, len(words[word_id])))
        for word_id, start, stop in spans
    ]
    matches = WordIndex(words).one_edit_away(
        *np.array([span for span in spans if span[1] < span[2]]).T
    )

    expected = [
        (word, other)
        for word in words
        for other in words
        if is_one_edit_away(word, other)
    ]
    assert sorted(
        (words[word_id], words[other_id]) for word_id, other_id in matches.T
    ) == sorted(expected)


@pytest.mark.parametrize("group_words", [3, 4096])
def test_variant_groups_match_reference(spark, group_words):
    rng = random.Random(1)
    vocabulary = {
        "".join(rng.choices("abßÉ😀", k=rng.randint(1, 7))) for _ in range(3000)
    }
    counts = {
        word: rng.choice([2, 2, 19, 20, 200, 2000, 20_000, 200_000])
        for word in sorted(vocabulary)
    }
    expected = reference_groups(counts)

    assert any(form and form != root for _, form, root, *_ in expected)
    actual = rows(
        group_variants(
            table(spark, counts.items(), VOCABULARY_SCHEMA), group_words=group_words
        )
    )
    assert Counter(actual) == Counter(expected)


def test_words_with_common_prefix_are_split_into_bounded_groups(spark):
    words = table(
        spark, [(f"international{i:04}", 2) for i in range(3000)], VOCABULARY_SCHEMA
    )
    group_sizes = spelling._assign_bounded_groups(words, 50).groupBy("group").count()
    max_size, total = group_sizes.selectExpr("max(count)", "sum(count)").first()
    assert max_size <= 50 and total <= 12 * 3000


def test_grouping_resolves_ties_and_chains_and_drops_invalid_rows(spark):
    chain_rows = [("a" * length, 10 ** (9 - length)) for length in range(3, 10)]
    tied_rows = [
        ("colour", 30),
        ("coloor", 10),
        ("coloor", 20),
        ("color", 3),
        ("colors", 4),
        ("alone", 7),
    ]
    invalid_rows = [(None, 5), ("", 5), ("colur", None), ("colr", 0)]
    vocabulary = with_conflicting_columns(
        table(
            spark,
            chain_rows + tied_rows + invalid_rows,
            f"{VOCABULARY_SCHEMA}, form int, root int",
        )
    )
    actual = {word: tuple(rest) for word, *rest in rows(group_variants(vocabulary))}

    assert actual.keys() == {word for word, _ in chain_rows + tied_rows}
    assert {actual[word][1] for word, _ in chain_rows} == {"aaa"}
    assert actual["color"] == ("coloor", "coloor", 3, 3, 30)
    assert actual["colors"] == (None, "colors", 4, 1, None)
    assert actual["alone"] == (None, "alone", 7, 0, None)


def test_long_words_are_compared_without_truncation(spark):
    long_prefix = "".join(random.Random(2).choices("ab", k=3000))
    unmatched_word = "z" * 500_000
    counts = {
        long_prefix + "x": 50,
        long_prefix + "y": 2,
        "x" + long_prefix[1:] + "z": 2,
        unmatched_word: 2,
    }
    actual = rows(
        group_variants(table(spark, counts.items(), VOCABULARY_SCHEMA)),
        "right(word, 1)",
        "right(form, 1)",
        "n_near",
    )
    assert actual == [("x", None, 1), ("y", "x", 1), ("z", None, 0), ("z", None, 0)]


def test_tokenizer_extracts_letter_runs_and_lowercases_only_ascii(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCOLIER, écolier;Écolier9ÉcolieR short",
        "word×word " * 50_000,
        "separate",
        "separate",
    ]
    docs = documents(spark, [(None, text) for text in texts])
    assert dict(rows(count_words(extract_words(docs)))) == {
        "Écolier": 3,
        "word×word": 50_000,
        "separate": 2,
    }


def test_empty_corpus_has_no_groups_and_invalid_dominance_raises(spark):
    assert rows(group_variants(count_words(extract_words(documents(spark, []))))) == []
    with pytest.raises(ValueError, match="more frequent"):
        group_variants(table(spark, [], VOCABULARY_SCHEMA), dominance=1)
