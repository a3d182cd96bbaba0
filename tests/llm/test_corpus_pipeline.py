import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from citewell.llm.corpus import DOCUMENT_COLUMNS
from citewell.llm.steps import checkpoint_frame
from tests.checks import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    with_conflicting_columns,
    words,
)

rng = random.Random(11)
ITEM = words(rng, 30)
PASSAGE = words(rng, 55)
ORIGINAL = words(rng, 400)
CLEAN_DOCS = [
    (n, " ".join(words(rng, 80)), "xx", f"source{n % 3}", None) for n in range(100, 130)
]
SEEDED_CASES = {
    1: ORIGINAL,
    2: ORIGINAL,
    3: apply_random_edits(rng, ORIGINAL, 3),
    4: words(rng, 70) + PASSAGE,
    5: PASSAGE + words(rng, 70),
    6: PASSAGE,
    7: words(rng, 70) + apply_random_edits(rng, ITEM, 2),
    8: ["1", "2", "3"],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table({"item_id": [1], "text": [" ".join(ITEM)]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, data_dir):
    seeded_docs = [
        (doc_id, " ".join(text), "xx", "source0", -1)
        for doc_id, text in SEEDED_CASES.items()
    ]
    edge_cases = [(20 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "no id at all"),
        CLEAN_DOCS[0],
    ]
    docs_df, dropped_ids = documents(spark, CLEAN_DOCS + seeded_docs + edge_cases), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = checkpoint_frame(stage(spark, docs_df, data_dir))
        assert output_df.columns == list(DOCUMENT_COLUMNS)
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in rows(
                    docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
                )
            }
        )
        docs_df = with_conflicting_columns(output_df)

    assert dropped_ids == [{8, 20, 21, 22, 25}, {2, 3, 100}, {6}, {7}]
    trimmed_text = " ".join(SEEDED_CASES[5][len(PASSAGE) :])
    assert {
        *CLEAN_DOCS,
        seeded_docs[3],
        (5, trimmed_text, "xx", "source0", len(trimmed_text)),
    } <= set(rows(output_df))
    assert corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).columns == [
        *DOCUMENT_COLUMNS,
        "copy",
    ]


def test_processes_multilingual_corpus_end_to_end(spark, tmp_path):
    local_rng = random.Random(12)
    alphabets = {"low": "abcdefgh", "high": "stuvwxyz", "greek": "αβγδεζηθ"}

    def make_words(language: str, count: int) -> list[str]:
        return [
            "".join(local_rng.choices(alphabets[language], k=5)) for _ in range(count)
        ]

    clean_docs = {
        n: (language, make_words(language, local_rng.randint(150, 250)))
        for n, language in enumerate([*alphabets] * 20)
    }
    item = make_words("high", 30)
    long_text = make_words("low", 60_000)
    seeded_docs = {
        100: (
            None,
            [
                word
                for language in alphabets
                for word in make_words(language, 55 if language == "greek" else 100)
            ],
        ),
        101: clean_docs[0],
        102: ("high", apply_random_edits(local_rng, clean_docs[1][1], 1)),
        103: ("low", long_text + clean_docs[3][1][:60]),
        104: (
            "high",
            make_words("high", 50_000) + apply_random_edits(local_rng, item, 1),
        ),
    }
    input_rows = [
        (n, " ".join(text), language, language)
        for n, (language, text) in (clean_docs | seeded_docs).items()
    ]
    documents(spark, input_rows).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": [" ".join(item)]}),
        tmp_path / "benchmark.parquet",
    )
    mix = rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "source", "text", "copy"
    )

    expected_docs = clean_docs | {103: ("low", long_text)}
    assert {n: (source, text.split()) for n, source, text, _ in mix} == expected_docs
    assert len(set(mix)) == len(mix) and {copy for *_, copy in mix} == {1, 2}
    available_words = Counter()
    sampled_words = Counter()
    for n, source, text, copy in mix:
        available_words[source] += len(expected_docs[n][1]) * (copy == 1)
        sampled_words[source] += len(text.split())
    assert (sampled_words["greek"], sampled_words["high"]) == (
        2 * available_words["greek"],
        2 * available_words["high"],
    )
    assert sampled_words.total() == pytest.approx(
        1.5 * available_words.total(), abs=len(long_text) / 2
    )


def test_empty_corpus_returns_empty_mix(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, data_dir)) == []
