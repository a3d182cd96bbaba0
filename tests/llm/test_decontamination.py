import random
import re
from itertools import combinations, product

import pytest

from citewell.llm import decontamination
from citewell.llm.decontamination import (
    OverlapConfig,
    find_benchmark_overlaps,
    contaminated_documents,
    flag_contamination,
)
from tests.checks import assert_same_rows, rows, values
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    table,
    with_edge_case_rows,
    words,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[一-龥]|[^\W_一-龥]+", (text or "").lower())


def find_matching_spans(doc_tokens: list[str], item_tokens: list[str]):
    width, max_mismatches = (13, 2) if len(item_tokens) >= 13 else (len(item_tokens), 0)
    for offset in (
        range(-len(item_tokens), len(doc_tokens))
        if set(item_tokens) & set(doc_tokens)
        else ()
    ):
        aligned = range(max(offset, 0), min(offset + len(item_tokens), len(doc_tokens)))
        mismatches = [
            doc_tokens[position] != item_tokens[position - offset]
            for position in aligned
        ]
        starts = [
            aligned[n]
            for n in range(len(aligned) - width + 1)
            if sum(mismatches[n : n + width]) <= max_mismatches
        ]
        if starts:
            yield starts, width


def reference_overlaps(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    return [
        (doc_id, item_id, *span)
        for (doc_id, text), (item_id, item) in product(set(docs), set(items))
        for span in {
            (starts[0], starts[-1] + width - 1, len(starts))
            for starts, width in find_matching_spans(tokens(text), tokens(item))
        }
    ]


def reference_flags(docs: list[tuple], items: list[tuple]):
    for doc_id, text in docs:
        matches = [
            (item_id, *span)
            for item_id, item in items
            for span in find_matching_spans(tokens(text), tokens(item))
        ]
        windows = {(start, width) for _, starts, width in matches for start in starts}
        yield doc_id, bool(matches), min(
            (row[0] for row in matches if row[0] is not None), default=None
        ), len(windows)


@pytest.mark.parametrize("broadcast_seeds", [decontamination.BROADCAST_SEEDS, 0])
def test_overlaps_match_brute_force(spark, monkeypatch, broadcast_seeds):
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", broadcast_seeds)
    rng = random.Random(1)
    passages = [words(rng, count) for count in (40, 25, 14, 13, 12, 7, 6)] + [
        ["la"] * 20
    ]
    passages += [apply_random_edits(rng, passages[0], 4), passages[0][:11]]
    items = [
        *enumerate(map(" ".join, passages)),
        (20, None),
        (21, ""),
        (None, " ".join(passages[1])),
    ]
    items += [(22, passages[2][3]), (23, " ".join(passages[2][5:7]))]
    texts = [
        words(rng, rng.choice([0, 9]))
        + apply_random_edits(rng, passage, n_edits)[start:]
        + words(rng, rng.choice([0, 9]))
        for passage in passages
        for n_edits in (0, 1, 2, 3, 5)
        for start in (0, 4)
    ]
    docs = with_edge_case_rows(
        [rng.choice([" ", ",\n", " -- "]).join(text).title() for text in texts]
    )
    input_dfs = documents(spark, docs), table(
        spark, [*items, items[0]], BENCHMARK_SCHEMA
    )
    assert_same_rows(
        rows(find_benchmark_overlaps(*input_dfs)), reference_overlaps(docs, items)
    )
    flags = rows(
        flag_contamination(*input_dfs), "doc_id", "contaminated", "item_id", "n_windows"
    )
    assert_same_rows(flags, reference_flags(docs, items))


def test_detects_short_items_and_items_without_spaces(spark):
    # Both questions are synthetic.
    short_item = "Who first mapped the Zorian coast?"
    cjk_item = "下列哪一项最能说明这座城市在冬季降水量明显减少的原因？"
    items_df = table(spark, enumerate([short_item, cjk_item]), BENCHMARK_SCHEMA)
    texts = [
        short_item,
        f"练习：{cjk_item}答案如下",
        cjk_item.replace("冬", "夏").replace("项", "条"),
        "Who first mapped the coast?",
        "冬季降水",
    ]
    for config, expected in (
        (OverlapConfig(), [0, 1, 1, None, None]),
        (OverlapConfig(min_item_tokens=7), [None, 1, 1, None, None]),
    ):
        flagged_df = flag_contamination(
            documents(spark, enumerate(texts)), items_df, config
        )
        assert rows(flagged_df, "doc_id", "item_id") == list(enumerate(expected))


@pytest.mark.parametrize(("stem_words", "contaminated"), [(8, False), (14, True)])
def test_join_input_scales_linearly_when_items_and_documents_share_prefix(
    spark, monkeypatch, stem_words, contaminated
):
    row_counts = []
    original_join = decontamination.join_per_key

    def join_spy(left_df, *args):
        row_counts.append(left_df.count())
        return original_join(left_df, *args)

    monkeypatch.setattr(decontamination, "join_per_key", join_spy)
    rng = random.Random(4)
    prefix = words(rng, stem_words)
    for count in (500, 1000):
        docs, items = (
            [(n, " ".join(prefix + words(rng, 12, 10**9))) for n in range(count)]
            for _ in range(2)
        )
        flagged_df = flag_contamination(
            documents(spark, docs), table(spark, items, BENCHMARK_SCHEMA)
        )
        assert values(flagged_df, "contaminated") == [contaminated] * count

    n_verified, n_marked, n_verified_2x, n_marked_2x = row_counts
    assert (n_verified_2x, n_marked_2x) == pytest.approx(
        (2 * n_verified, 2 * n_marked), rel=0.05
    )
    assert n_marked <= 10 * 500 and n_verified <= (10 * 500 if contaminated else 0)


def test_matches_two_substitutions_at_any_position_but_not_three(spark):
    rng = random.Random(3)
    item = words(rng, 13)
    long_text = words(rng, 100_000)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join(
            "other" if position in positions else word
            for position, word in enumerate(item)
        )
        for positions in substitutions
    ]
    docs_df = documents(
        spark,
        enumerate([*texts, " ".join(long_text), " ".join(long_text + item), None]),
    )
    flagged_df = flag_contamination(
        docs_df, table(spark, [(1, " ".join(item))], BENCHMARK_SCHEMA)
    )
    expected = [len(positions) == 2 for positions in substitutions] + [
        False,
        True,
        False,
    ]
    assert dict(
        rows(flagged_df.where("start = 'untouched'"), "doc_id", "contaminated")
    ) == dict(enumerate(expected))


def test_rejects_masks_that_could_miss_overlaps(spark):
    with pytest.raises(ValueError, match="would miss"):
        flag_contamination(
            documents(spark, []),
            table(spark, [], BENCHMARK_SCHEMA),
            OverlapConfig(masks=("1111111",)),
        )


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = flag_contamination(
        documents(spark, [(1, "a " * 20)] * 2), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert (
        rows(flagged_df, "doc_id", "contaminated", "item_id", "n_windows")
        == [(1, False, None, 0)] * 2
    )


def test_empty_corpus_returns_no_rows(spark):
    assert (
        rows(
            flag_contamination(
                documents(spark, []), table(spark, [(1, "a b")], BENCHMARK_SCHEMA)
            ),
            "doc_id",
        )
        == []
    )


def test_query_flags_all_verbatim_matches_and_few_other_documents(spark, sample_dir):
    items = values(spark.read.parquet(f"{sample_dir}/benchmark.parquet"), "text")
    docs = rows(spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text")
    verbatim_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    flags = dict(
        rows(contaminated_documents(spark, str(sample_dir)), "doc_id", "contaminated")
    )
    assert len(flags) == len(docs)
    assert verbatim_ids and all(flags[doc_id] for doc_id in verbatim_ids)
    assert sum(flags.values()) < 2 * len(verbatim_ids)
