import os
import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark import cloudpickle

from citewell.llm.arrays import (
    ByteStrings,
    ngram_hashes,
    lengths_to_offsets,
    rebatch_by_key,
)
from citewell.llm.multikey import build_prefix_matrix, multikey_argsort
from citewell.llm.spans import Spans
from citewell.llm.words import Words

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
texts = some.lists(some.none() | some.text("ab \n\t\x1f\x00é", max_size=60), max_size=6)


@deterministic_settings
@given(texts)
def test_words_are_split_and_hashed_bytewise(column):
    expected = [(text or "").encode().split() for text in column]
    actual = Words.of(pa.array(column, pa.string()))
    all_words = sum(expected, [])
    assert actual.counts().tolist() == [len(text_words) for text_words in expected]
    assert actual.spaced().to_arrow().to_pylist() == [word + b" " for word in all_words]
    hashes = actual.hashes().tolist()
    assert (
        len(set(zip(all_words, hashes, strict=True)))
        == len(set(all_words))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(Words.of(pa.array(variants)).hashes())) == 41


def test_ngram_hashes_depend_on_order_and_width():
    ngrams = [(1, 2, 3), (3, 2, 1), (1, 2, 2, 3), (1, 2), (1,)]
    assert len(
        {ngram_hashes(np.array(ngram, np.uint64), len(ngram))[0] for ngram in ngrams}
    ) == len(ngrams)


@deterministic_settings
@given(
    some.lists(
        some.text("ab", max_size=30).map(lambda suffix: f"{'a' * 7}{suffix}".encode()),
        max_size=40,
    )
)
def test_multikey_argsort_matches_builtin_sort(strings):
    lengths = np.array([len(string) for string in strings], np.int64)
    prefixes = build_prefix_matrix(
        np.frombuffer(b"".join(strings), np.uint8),
        lengths_to_offsets(lengths)[:-1],
        lengths,
        40,
    )
    assert [strings[index] for index in multikey_argsort(prefixes)] == sorted(strings)


def test_spans_merge_within_but_not_across_texts():
    strings = ByteStrings.of(pa.array(["0123456789", None, "abcdef"]))
    raw_spans = [[(7, 10), (1, 3), (3, 4), (1, 2)], None, [(0, 2)]]
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    spans = Spans.merged(pa.array(raw_spans, spans_type), strings.offsets)
    assert spans.to_arrow() == pa.array([[(1, 4), (7, 10)], [], [(0, 2)]], spans_type)
    assert spans.cut_from(strings).to_arrow().to_pylist() == [b"0456", b"", b"cdef"]


def test_rebatch_by_key_keeps_each_key_in_one_batch():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3], [4])]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2] * 4,
        [3],
        [4],
    ]


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    script = "import pickle, sys, pyarrow; print(pickle.load(sys.stdin.buffer).of(pyarrow.array(['a b'])).counts())"
    isolation_kwargs = {"cwd": tmp_path, "env": os.environ | {"PYTHONPATH": ""}}
    output = subprocess.check_output(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(Words),
        **isolation_kwargs,
    )
    assert output.strip() == b"[2]"
