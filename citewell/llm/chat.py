"""Split conversations into training windows that fit a token budget.

Prefix sums over per-turn token counts select spans of whole turns. Every window starts with the conversation's
system turn and repeats a limited amount of history. The loss mask covers only the assistant turns that are new
in a window, so each is trained on exactly once.

Long conversations are distributed across tasks and produce the same windows as a single task would. Tasks use
only token counts to compute a candidate span starting at each turn. Following the chain of spans from the first
turn selects the windows, and only then is the text shuffled to them.
"""

import hashlib
import os
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, batched, groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citewell.functions.sql import named_aggregates
from citewell.llm.chains import traverse_chain
from citewell.llm.chat_template import BEGIN, format_turn, parse_turns, unescape
from citewell.llm.corpus import repartition_texts
from citewell.llm.spans import SPAN_LIST_TYPE
from citewell.llm.steps import checkpoint_frame, with_positions
from citewell.operators.joins import join_per_key
from citewell.operators.parallelism import spread

DEFAULT_TOKENIZER = "piece_bpe_32k.model"

_WINDOW_SCHEMA = f"""first_turn long, conversation_turns long, text string, loss_spans {SPAN_LIST_TYPE},
    repeated_turns int, n_tokens long, over_budget boolean"""
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 1000

TokenCounter = Callable[[str], int]


class TokenBudget(NamedTuple):
    """The token limit per window, and the turn and token limits on repeated history.

    Conversations longer than ``section_turns`` are distributed across tasks, which does not affect the output.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 256


class _Turn(NamedTuple):
    role: str
    opening: str
    text: str
    closing: str
    tokens: int


def sentencepiece_counter(model_file: str | None = None) -> TokenCounter:
    """Return a token counter backed by a SentencePiece model, by default the one in ``$TOKENIZER_DIR``.

    The model is read on the driver and serialized with the job, so executors do not need the file.
    """
    if not model_file and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a model file, or set TOKENIZER_DIR to a folder that holds {DEFAULT_TOKENIZER}"
        )
    # Imported lazily because this optional dependency is only needed here.
    from sentencepiece import SentencePieceProcessor

    path = (
        Path(model_file)
        if model_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    processor = SentencePieceProcessor(model_proto=path.read_bytes())
    return lambda text: len(processor.encode(text))


def _build_turn(count_tokens: TokenCounter, role: str, text: str) -> _Turn:
    parts = format_turn(role, text)
    return _Turn(role, *parts, max(count_tokens("".join(parts)), 1))


def _compute_window_span(
    first_new: int,
    prefix_sums: list[int],
    is_answer: list[bool],
    capacity: int,
    budget: TokenBudget,
) -> tuple[int, int]:
    """Return a window's start (including history) and exclusive stop. ``prefix_sums`` counts tokens before each turn."""
    history_budget = max(
        min(
            budget.history_tokens,
            capacity - (prefix_sums[first_new + 1] - prefix_sums[first_new]),
        ),
        0,
    )
    start = max(
        first_new - budget.history_turns,
        bisect_left(prefix_sums, prefix_sums[first_new] - history_budget),
    )
    stop = max(
        first_new + 1, bisect_right(prefix_sums, prefix_sums[start] + capacity) - 1
    )
    if stop < len(is_answer):
        # Prefer to end on an assistant turn, so that an unanswered prompt moves to the next window.
        stop = next(
            (end for end in range(stop, first_new, -1) if is_answer[end - 1]), stop
        )
    return start, stop


def _choose_spans(
    turns: list[_Turn], first_new: int, capacity: int, budget: TokenBudget
) -> Iterator[tuple[int, int, int]]:
    """Yield the indices of each window's history start, first new turn and exclusive stop."""
    prefix_sums = [0, *accumulate(turn.tokens for turn in turns)]
    is_answer = [turn.role == "assistant" for turn in turns]
    while first_new < len(turns):
        start, stop = _compute_window_span(
            first_new, prefix_sums, is_answer, capacity, budget
        )
        yield start, first_new, stop
        first_new = stop


def _build_window(
    turns: list[_Turn], repeated_turns: int, overhead: int, budget: TokenBudget
) -> dict:
    text, loss_spans = BEGIN, []
    for index, turn in enumerate(turns):
        start = len(text) + len(turn.opening)
        text += turn.opening + turn.text + turn.closing
        if index >= repeated_turns and turn.role == "assistant":
            loss_spans.append({"start": start, "stop": start + len(turn.text)})
    n_tokens = overhead + sum(turn.tokens for turn in turns)
    return {
        "text": text,
        "loss_spans": loss_spans,
        "repeated_turns": repeated_turns,
        "n_tokens": n_tokens,
        "over_budget": n_tokens > budget.tokens,
    }


def _split_into_windows(
    sections: Iterable[dict], count_tokens: TokenCounter, budget: TokenBudget
) -> Iterator[dict]:
    build_turn = partial(_build_turn, count_tokens)
    overhead = count_tokens(BEGIN)
    for section in sections:
        system_turns = (
            []
            if section["system"] is None
            else [build_turn("system", section["system"])]
        )
        raw_turns = [
            turn for turn in section["turns"] if turn["place"] >= len(system_turns)
        ]
        turns = [build_turn(turn["role"], turn["text"]) for turn in raw_turns]
        n_history_turns = sum(
            turn["place"] < section["first_place"] for turn in raw_turns
        )
        capacity = budget.tokens - overhead - sum(turn.tokens for turn in system_turns)
        metadata = {name: section[name] for name in ("conv_id", "conversation_turns")}

        if not turns and not section["first_place"]:
            yield metadata | {"first_turn": 0} | _build_window(
                system_turns, 0, overhead, budget
            )
        for start, first_new, stop in _choose_spans(
            turns, n_history_turns, capacity, budget
        ):
            is_first_window = first_new == section["first_place"] == 0
            repeated_turns = (
                0 if is_first_window else len(system_turns) + first_new - start
            )
            window = _build_window(
                system_turns + turns[start:stop], repeated_turns, overhead, budget
            )
            yield metadata | {
                "first_turn": 0 if is_first_window else raw_turns[first_new]["place"]
            } | window


def _map_conversations(
    rows: DataFrame, func: Callable[..., Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Stream each partition through ``func``, which yields rows with ``conv_id`` and the ``schema_ddl`` columns."""
    schema = StructType().add("conv_id", rows.schema["conv_id"].dataType)
    schema = StructType([*schema, *StructType.fromDDL(schema_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        for result_batch in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(result_batch, arrow_schema)

    return rows.mapInArrow(map_partition, schema)


def _build_short_sections(turns: DataFrame) -> DataFrame:
    """Aggregate each short conversation into one row with a sorted array of turns."""
    grouped = spread(turns, "conversation").groupBy("conversation")
    return grouped.agg(
        *named_aggregates(turns="sort_array(collect_list(turn))")
    ).selectExpr(
        "conversation.conv_id",
        "bigint(size(turns)) AS conversation_turns",
        "0L AS first_place",
        "if(turns[0].role = 'system', turns[0].text, NULL) AS system",
        "transform(turns, (turn, place) -> struct(bigint(place) AS place, turn.role, turn.text)) AS turns",
    )


def _build_candidate_spans(
    token_counts: DataFrame, overhead: int, budget: TokenBudget
) -> DataFrame:
    """For each ``position``, compute the ``start`` and exclusive stop (``next``) of a window whose new turns begin there.

    Sections overlap so that each has all the turns its windows can reach. A leading system turn links to the next turn.
    """

    def compute_spans(key: tuple, section: pa.Table) -> pa.Table:
        origin, system_tokens, section_index = (scalar.as_py() for scalar in key)
        columns = section.sort_by("position").to_pydict()
        spans = []
        n_skipped = int(system_tokens > 0 and columns["position"][0] == origin)
        if n_skipped and origin // budget.section_turns == section_index:
            spans.append((origin, origin, origin + 1))
        positions, tokens, is_answer = (
            columns[name][n_skipped:] for name in ("position", "tokens", "is_answer")
        )
        prefix_sums = [0, *accumulate(tokens)]
        capacity = budget.tokens - overhead - system_tokens
        for first_new, position in enumerate(positions):
            if position // budget.section_turns == section_index:
                start, stop = _compute_window_span(
                    first_new, prefix_sums, is_answer, capacity, budget
                )
                spans.append((position, positions[0] + start, positions[0] + stop))
        return pa.table(
            [*np.array(spans, np.int64).reshape(-1, 3).T], ["position", "start", "next"]
        )

    # Every turn has at least one token, so the token budget also bounds the number of turns in a window.
    position_bounds = (
        f"greatest(position - {budget.tokens + 1}, origin)",
        f"(position + {budget.history_turns})",
    )
    first, last = (
        f"{position} DIV {budget.section_turns}" for position in position_bounds
    )
    exploded = token_counts.drop("conversation", "system").selectExpr(
        "*", f"explode(sequence({first}, {last})) AS section"
    )
    key = ["origin", "system_tokens", "section"]
    return (
        spread(exploded, *key)
        .groupBy(key)
        .applyInArrow(compute_spans, "position long, start long, next long")
    )


def _build_long_sections(
    turns: DataFrame, count_tokens: TokenCounter, budget: TokenBudget
) -> DataFrame:
    """Split long conversations into one section per window, using global turn positions to distribute the work."""

    @F.arrow_udf("long")
    def count_turn_tokens(roles: pa.Array, texts: pa.Array) -> pa.Array:
        formatted_turns = map(
            partial(_build_turn, count_tokens), roles.to_pylist(), texts.to_pylist()
        )
        return pa.array([turn.tokens for turn in formatted_turns], pa.int64())

    indexed_turns = with_positions(turns, "conversation", "turn")
    token_counts = checkpoint_frame(
        repartition_texts(indexed_turns)
        .withColumn("tokens", count_turn_tokens("turn.role", "turn.text"))
        .selectExpr(
            "*",
            "turn.role = 'assistant' AS is_answer",
            "if(turn.role = 'system', turn.text, NULL) AS system",
        )
        .drop("turn")
    )
    metadata = checkpoint_frame(
        token_counts.groupBy("conversation").agg(
            *named_aggregates(
                conversation_turns="count(*)",
                origin="min(position)",
                system="min_by(system, position)",
                system_tokens="min_by(if(system IS NULL, 0, tokens), position)",
            )
        )
    )
    spans = checkpoint_frame(
        _build_candidate_spans(
            join_per_key(token_counts, metadata, ["conversation"]),
            count_tokens(BEGIN),
            budget,
        )
    )
    # The last window of a conversation links to the first turn of the next, so one chain covers all conversations.
    windows = spans.join(
        traverse_chain(spans, budget.section_turns), "position", "left_semi"
    )
    window_positions = windows.selectExpr(
        "position AS window", "explode(sequence(start, next - 1)) AS position"
    )
    window_turns = (
        spread(indexed_turns.join(window_positions.hint("merge"), "position"), "window")
        .groupBy("window", "conversation")
        .agg(
            *named_aggregates(
                turns="sort_array(collect_list(struct(position, turn.role, turn.text)))"
            )
        )
    )
    return (
        join_per_key(window_turns, metadata, ["conversation"], "left")
        .where("system IS NULL OR window > origin OR conversation_turns = 1")
        .selectExpr(
            "conversation.conv_id",
            "conversation_turns",
            "if(system IS NOT NULL AND window = origin + 1, 0, window - origin) AS first_place",
            "system",
            "transform(turns, turn -> struct(turn.position - origin AS place, turn.role, turn.text)) AS turns",
        )
    )


def _build_sections(
    rows: DataFrame, count_tokens: TokenCounter, budget: TokenBudget
) -> DataFrame:
    """Group each conversation into rows that hold a bounded number of turns."""
    # Struct keys still match in joins and groupings when the id is null, and structs sort field by field.
    turns = rows.selectExpr(
        "struct(conv_id) AS conversation",
        "struct(turn IS NULL AS is_last, turn, coalesce(role, '') AS role, coalesce(text, '') AS text) AS turn",
    )
    long_conversations = checkpoint_frame(
        turns.groupBy("conversation").count().where(f"count > {budget.section_turns}")
    )
    if long_conversations.isEmpty():
        return _build_short_sections(turns)
    short_df, long_df = (
        join_per_key(turns, long_conversations, ["conversation"], how)
        for how in ("left_anti", "left_semi")
    )
    return _build_short_sections(short_df).unionByName(
        _build_long_sections(long_df, count_tokens, budget)
    )


def build_chat_windows(
    turns: DataFrame, count_tokens: TokenCounter, budget: TokenBudget = TokenBudget()
) -> DataFrame:
    """Build training windows from conversation turns (``conv_id``, ``turn``, ``role``, ``text``).

    Each window has its formatted ``text``, its ``loss_spans`` (in code points), and ``n_tokens``, counted per turn
    with a minimum of 1. Its first ``repeated_turns`` turns appeared in an earlier window. ``first_turn`` is the position
    of the first new turn among all ``conversation_turns``, and is the sort key for windows. A conversation's first turn
    is its system turn if it has that role. Nothing is truncated: a turn that does not fit alongside the system turn
    gets its own window, flagged ``over_budget``.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows count as separate turns.
    A null role or text is treated as empty, and all rows with a null id form one conversation. Other columns
    are ignored, and an empty input produces no windows.
    """
    if budget.section_turns < 1 or min(budget) < 0:
        raise ValueError(f"{budget} is out of range")
    split_sections = partial(
        _split_into_windows, count_tokens=count_tokens, budget=budget
    )
    return _map_conversations(
        _build_sections(turns, count_tokens, budget), split_sections, _WINDOW_SCHEMA
    )


def _compute_digest(windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for window in windows:
        formatted_chars += len(window["text"])
        for role, text in parse_turns(window["text"])[window["repeated_turns"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["stop"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def _digest_complete_conversations(windows: Iterable[dict]) -> Iterator[dict]:
    """Yield a digest for each conversation contained in one contiguous batch, and pass other windows through."""
    for conv_id, group in groupby(windows, itemgetter("conv_id")):
        for batch in batched(group, _ROWS_PER_BATCH):
            digest = _compute_digest(sorted(batch, key=itemgetter("first_turn")))
            is_complete = digest["n_turns"] == batch[0]["conversation_turns"]
            yield from [{"conv_id": conv_id} | digest] if is_complete else batch


def _digest_remaining_conversations(rows: Iterable[dict]) -> Iterator[dict]:
    for (conv_id, is_window), group in groupby(
        rows, lambda row: (row["conv_id"], row["text"] is not None)
    ):
        yield from (
            [{"conv_id": conv_id} | _compute_digest(group)] if is_window else group
        )


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from the window text, for auditing against the source.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline. ``loss_sha256`` covers
    all text under the loss mask. Windows are shuffled only for conversations not contained in one contiguous
    batch. Hashing is sequential, so each of those conversations streams through a single task.
    """
    partly_digested = _map_conversations(
        windows, _digest_complete_conversations, f"{_WINDOW_SCHEMA}, {_DIGEST_SCHEMA}"
    )
    sorted_rows = spread(partly_digested, "conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return _map_conversations(
        sorted_rows, _digest_remaining_conversations, _DIGEST_SCHEMA
    )
