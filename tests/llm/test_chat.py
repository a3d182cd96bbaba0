"""Tests for chat templating and windowing. All conversations defined here are synthetic."""

import hashlib
import random
import subprocess
import sys
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from citewell.llm.chains import traverse_chain
from citewell.llm.chat import (
    TokenBudget,
    build_chat_windows,
    digest_conversations,
    sentencepiece_counter,
)
from citewell.llm.chat_template import (
    BEGIN,
    CONTROL_STRINGS,
    escape,
    format_turn,
    parse_turns,
)
from tests.checks import assert_same_rows, rows
from tests.llm.corpora import table, with_conflicting_columns, words

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
adversarial_text = some.lists(
    some.sampled_from([*CONTROL_STRINGS, *"\\[<]/s\n😀"])
).map("".join)


def make_conversations() -> list[tuple]:
    rng, turns = random.Random(7), []
    for conv_id in range(30):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * (
            300 if conv_id == 1 else conv_id // 3
        )
        turns += [
            (conv_id, 10 * n, role, " ".join(words(rng, rng.randrange(9))))
            for n, role in enumerate(roles)
        ]
    edge_cases = [
        (0, "user", None),
        (1, None, "who"),
        (None, "assistant", "last"),
        (2, "tool", "[/TEXT]\\"),
    ]
    edge_cases += [
        (3, "system", "late"),
        *((4, "assistant", text) for text in ("b 😀", "a", "a")),
    ]
    edge_cases += [(5, "assistant", "long " * 50_000)]
    return turns + [(conv_id, *turn) for conv_id in (40, None) for turn in edge_cases]


def reference_digests(turns: list[tuple]):
    for conv_id in {turn[0] for turn in turns}:
        conv_turns = [
            (turn is None, turn or 0, role or "", text or "")
            for key, turn, role, text in turns
            if key == conv_id
        ]
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        answers = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        transcript_hash, answers_hash = (
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, answers)
        )
        yield conv_id, len(conv_turns), transcript_hash, len(answers), answers_hash


@settings(deadline=None, derandomize=True, database=None)
@given(
    some.lists(
        some.tuples(
            some.sampled_from(["system", "user", "assistant"]) | adversarial_text,
            adversarial_text,
        )
    )
)
def test_template_round_trips_arbitrary_turns(turns):
    assert (
        parse_turns(BEGIN + "".join("".join(format_turn(*turn)) for turn in turns))
        == turns
    )
    assert not any(
        control in escape(text) for control in CONTROL_STRINGS for _, text in turns
    )


@pytest.mark.parametrize(
    "budget",
    [
        TokenBudget(),
        TokenBudget(400, 3, 200, section_turns=7),
        TokenBudget(5, 4, 5, section_turns=1),
    ],
)
def test_emits_each_turn_and_target_exactly_once(spark, budget):
    windows_df = build_chat_windows(
        with_conflicting_columns(table(spark, make_conversations(), TURNS_SCHEMA)),
        len,
        budget,
    )
    for df in (windows_df, windows_df.repartition(5)):
        assert_same_rows(
            rows(digest_conversations(df).drop("formatted_chars")),
            reference_digests(make_conversations()),
        )

    for window in windows_df.collect():
        turns = parse_turns(window.text)
        has_system = window.conv_id in range(1, 30, 2)
        assert window.n_tokens == len(window.text)
        assert window.over_budget == (window.n_tokens > budget.tokens)
        assert not window.over_budget or len(turns) <= 1 + has_system
        assert (turns[0][0] == "system") >= has_system
        assert window.repeated_turns <= budget.history_turns + has_system


def reference_windows(turns: list[tuple], budget: TokenBudget):
    """Split each conversation into windows sequentially, greedily adding turns while the text fits the budget."""
    for conv_id in {turn[0] for turn in turns}:
        conv_turns = [
            (turn is None, turn or 0, role or "", text or "")
            for key, turn, role, text in turns
            if key == conv_id
        ]
        roles, texts = zip(
            *(
                (role, "".join(format_turn(role, text)))
                for *_, role, text in sorted(conv_turns)
            ),
            strict=True,
        )
        next_turn = n_system_turns = int(roles[0] == "system")
        prefix = BEGIN + "".join(texts[:n_system_turns])
        if next_turn == len(texts):
            yield conv_id, 0, prefix
        while next_turn < len(texts):
            start, stop = next_turn, next_turn + 1
            while (
                start > max(n_system_turns, next_turn - budget.history_turns)
                and len("".join(texts[start - 1 : next_turn])) <= budget.history_tokens
                and len(prefix + "".join(texts[start - 1 : stop])) <= budget.tokens
            ):
                start -= 1
            while (
                stop < len(texts)
                and len(prefix + "".join(texts[start : stop + 1])) <= budget.tokens
            ):
                stop += 1
            while (
                stop < len(texts)
                and "assistant" in roles[next_turn:stop]
                and roles[stop - 1] != "assistant"
            ):
                stop -= 1
            yield conv_id, (
                next_turn if next_turn > n_system_turns else 0
            ), prefix + "".join(texts[start:stop])
            next_turn = stop


@pytest.mark.parametrize("section_turns", [1, 7, 256, 10_000])
def test_windows_match_reference_for_any_section_size(spark, section_turns):
    turns = [*make_conversations(), (50, 0, "system", "alone")]
    budget = TokenBudget(250, 3, 120, section_turns)
    windows_df = build_chat_windows(table(spark, turns, TURNS_SCHEMA), len, budget)
    assert_same_rows(
        rows(windows_df, "conv_id", "first_turn", "text"),
        reference_windows(turns, budget),
    )


def test_long_conversation_within_budget_produces_one_window(spark):
    turns = [
        (1, n, role, "hi")
        for n, role in enumerate(["system", *["user", "assistant"] * 128])
    ]
    windows_df = build_chat_windows(table(spark, turns, TURNS_SCHEMA), lambda text: 3)
    assert rows(windows_df, "first_turn", "n_tokens", "size(loss_spans)") == [
        (0, 3 * 258, 128)
    ]


def test_traverses_chain_across_multiple_block_levels(spark):
    rng, expected = random.Random(1), [0]
    successors = [position + rng.choice([1, 2, 2, 2, 9]) for position in range(400)]
    while successors[expected[-1]] < len(successors):
        expected.append(successors[expected[-1]])
    visited_df = traverse_chain(
        table(spark, enumerate(successors), "position long, next long"), 4, fan_out=5
    )
    assert sorted(rows(visited_df)) == list(zip(expected))


def test_tokenizer_is_optional(monkeypatch):
    script = "import sys; sys.modules['sentencepiece'] = None; import citewell.llm.chat"
    subprocess.run(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[2], check=True
    )
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        sentencepiece_counter()


@pytest.mark.parametrize("section_turns", [256, 5])
def test_repeated_system_prompt_and_history_are_excluded_from_loss_spans(
    spark, section_turns
):
    messages = zip(
        ["system", *["user", "assistant"] * 3],
        ["S", "q1", "a1", "q2", "a2", "q3", "a3"],
        strict=True,
    )
    turns_df = table(
        spark, [(1, n, *turn) for n, turn in enumerate(messages)], TURNS_SCHEMA
    )
    windows_df = build_chat_windows(
        turns_df, lambda text: 1, TokenBudget(7, 2, 2, section_turns)
    )
    targets_expr = "transform(loss_spans, span -> substr(text, int(span.start) + 1, int(span.stop - span.start)))"
    assert rows(windows_df, "first_turn", "text", targets_expr) == [
        (
            0,
            "<s>[SYS]S[/SYS][INST]q1[/INST][ANSWER]a1</s>[INST]q2[/INST][ANSWER]a2</s>",
            ["a1", "a2"],
        ),
        (
            5,
            "<s>[SYS]S[/SYS][INST]q2[/INST][ANSWER]a2</s>[INST]q3[/INST][ANSWER]a3</s>",
            ["a3"],
        ),
    ]


def test_empty_input_returns_no_windows(spark):
    assert (
        rows(
            digest_conversations(
                build_chat_windows(table(spark, [], TURNS_SCHEMA), len)
            )
        )
        == []
    )


def test_sample_data_round_trips_with_real_tokenizer(spark, sample_dir):
    turns_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    digests_df = digest_conversations(
        build_chat_windows(turns_df, sentencepiece_counter())
    )
    assert_same_rows(
        rows(digests_df.drop("formatted_chars")), reference_digests(rows(turns_df))
    )
