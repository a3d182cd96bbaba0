import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from citewell.llm.suffix_dedup import remove_repeated_strings, repeated_string_digests
from tests.checks import assert_same_rows, rows
from tests.llm.corpora import documents, with_edge_case_rows


def corpus(length: int) -> list[tuple]:
    rng = random.Random(4)

    def random_text(size: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz") -> str:
        return "".join(rng.choices(alphabet, k=size))

    passage = random_text(3 * length)
    long_text = random_text(600_000)
    texts = [
        random_text(rng.randrange(length))
        + passage
        + random_text(rng.randrange(length))
        for _ in range(60)
    ]
    texts += [
        random_text(9) + passage[rng.randrange(length) :][: length + delta] + "é"
        for delta in range(-9, 9)
    ]
    for shared in (
        random_text(length - 1),
        random_text(length),
        random_text(length + 1),
        random_text(length // 2, "äöü"),
    ):
        texts += [
            f"{random_text(length)}<{shared}>{random_text(length)}",
            f"({shared})",
        ]
    # Short variations around a shared core, whose duplicates may fall in any bucket.
    core = random_text(length - 6)
    texts += [random_text(5, "ab") + core + random_text(5, "ab") for _ in range(60)]
    text_to_split = random_text(length)
    texts += [
        text_to_split,
        text_to_split[: length // 2],
        text_to_split[length // 2 :],
        random_text(length + 3) * 2,
        long_text,
        long_text[300_000:300_900],
    ]
    return with_edge_case_rows(
        [*texts, "x" * length, "y" * (length + 1), "tick " * 2000, "\x00" * 3 * length]
    )


def reference_suffix_dedup(docs: list[tuple], length: int):
    encoded = [(text or "").encode() for _, text in docs]
    counts = Counter(
        text[start : start + length]
        for text in encoded
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(docs, encoded, strict=True):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        yield doc_id, bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        ), spans


@pytest.mark.parametrize(
    ("length", "bucket_suffixes"), [(200, 30_000), (200, 12), (50, 25)]
)
def test_dedup_matches_brute_force_regardless_of_bucket_boundaries(
    spark, length, bucket_suffixes
):
    deduped_df = remove_repeated_strings(
        documents(spark, corpus(length)), length, bucket_suffixes
    )
    assert_same_rows(
        rows(deduped_df, "doc_id", "kept_bytes", "removed_spans"),
        reference_suffix_dedup(corpus(length), length),
    )


@pytest.mark.parametrize("docs", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_inputs_shorter_than_window_are_unchanged(spark, docs):
    deduped_df = remove_repeated_strings(documents(spark, docs))
    assert rows(deduped_df, "kept_bytes", "spans") == [
        ((text or "").encode(), "untouched") for _, text in docs
    ]


def test_repeated_string_digests_matches_brute_force(spark, sample_dir):
    data_dir = sample_dir.with_name("sf0.001")
    docs = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(data_dir / "documents.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, kept_bytes, spans) in zip(
            docs, reference_suffix_dedup(docs, 200), strict=True
        )
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(rows(repeated_string_digests(spark, str(data_dir))), expected)
