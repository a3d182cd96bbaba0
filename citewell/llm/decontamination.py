"""Detect benchmark contamination in training documents, using spaced seeds to tolerate token substitutions.

A seed is a hash of the tokens at a mask's set bits. A few short masks are applied at every position of every document,
and the resulting seeds are joined with the benchmark's distinct seeds. This finds candidate windows without pairing
them with items, so a question stem shared by many items is a single seed and does not fan out the join.

Each distinct candidate window is then hashed with every full-width mask that skips the allowed number of substitutions.
Only true overlaps share such a seed, and matches are verified by comparing tokens. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.sql import array_of, named_aggregates
from citewell.llm.corpus import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    UNSPACED_SCRIPTS,
    select_keyed_text,
    pack_rows,
    read_table,
    unpack_rows,
)
from citewell.llm.steps import checkpoint_frame
from citewell.operators.joins import join_per_key
from citewell.operators.parallelism import spread
from citewell.sources.control import collect_distinct_values
from citewell.sources.scratch import discard

# Maximum number of benchmark seeds to broadcast. Larger sets use a shuffle join.
BROADCAST_SEEDS = 1_000_000

# Normalize case, punctuation and whitespace, the most common differences between copies of a passage.
_SPACED_TEXT = f"regexp_replace(lower(text), r'[{UNSPACED_SCRIPTS}]', ' $0 ')"
_TOKENS = (
    rf"array_remove(split({_SPACED_TEXT}, r'[^\p{{L}}\p{{M}}\p{{N}}]+'), '') AS tokens"
)


class OverlapConfig(NamedTuple):
    """Settings for matching ``window`` aligned tokens with at most ``substitutions`` mismatches, using seed ``masks``.

    Items shorter than ``min_item_tokens`` are skipped. Increase it if the benchmark has single-word items.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")
    min_item_tokens: int = 1

    def gaps(self) -> list[tuple[int, ...]]:
        """Return all combinations of substitution positions in a window."""
        return list(combinations(range(self.window), self.substitutions))

    def is_lossless(self) -> bool:
        """Return whether every combination of substitution positions is avoided by some mask placement."""
        placements = [
            {shift + position for position in _set_bit_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        return all(
            any(placement.isdisjoint(substituted) for placement in placements)
            for substituted in self.gaps()
        )


def _set_bit_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


def _with_join_hint(seeds: DataFrame, max_rows: int) -> DataFrame:
    return seeds.hint("broadcast" if max_rows <= BROADCAST_SEEDS else "merge")


def _build_short_seeds(
    tokenized: DataFrame, masks: Sequence[str], *columns: str
) -> DataFrame:
    """Compute a ``seed`` per ``mask`` index and token position (``place``), or null where the mask does not fit."""
    seed_exprs = (
        f"if(place + {len(mask)} <= size(hashes), "
        f"xxhash64({mask_index}, {', '.join(f'hashes[place + {offset}]' for offset in _set_bit_positions(mask))}), NULL)"
        for mask_index, mask in enumerate(masks)
    )
    last_position = f"size(hashes) - {min(map(len, masks))}"
    return (
        tokenized.selectExpr(
            *columns, "transform(tokens, token -> xxhash64(token)) AS hashes"
        )
        .selectExpr(
            "*",
            f"explode(if({last_position} >= 0, sequence(0, {last_position}), NULL)) AS place",
        )
        .selectExpr(
            *columns,
            "place",
            f"posexplode(array({', '.join(seed_exprs)})) AS (mask, seed)",
        )
    )


def _build_spanning_seeds(
    windows: DataFrame, config: OverlapConfig, *columns: str
) -> DataFrame:
    """Compute a ``seed`` for each combination of skipped positions in ``tokens``. Short windows are hashed in full."""
    gaps_expr = f"array({', '.join(map(array_of, config.gaps()))})"
    xor_skipped = "".join(
        f" ^ hashes[gap[{index}]]" for index in range(config.substitutions)
    )
    return (
        windows.selectExpr(
            *columns,
            "transform(tokens, (token, place) -> xxhash64(place, token)) AS hashes",
        )
        .selectExpr(
            "*",
            "aggregate(hashes, bigint(size(hashes)), (mixed, hash) -> mixed ^ hash) AS whole",
        )
        .selectExpr(
            "*",
            f"explode_outer(if(size(hashes) = {config.window}, {gaps_expr}, NULL)) AS gap",
        )
        .selectExpr(*columns, f"coalesce(whole{xor_skipped}, whole) AS seed")
    )


def _build_item_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Split each ``item`` into sliding windows of ``tokens`` with unique ``context`` ids. Short items stay whole."""
    items = benchmark.selectExpr("item_id", _TOKENS).where(
        f"size(tokens) >= {max(config.min_item_tokens, 1)}"
    )
    positions_expr = f"explode(sequence(0, greatest(size(tokens) - {config.window}, 0))) AS item_place"
    return (
        items.distinct()
        .selectExpr("*", "xxhash64(item_id, tokens) AS item")
        .selectExpr("*", positions_expr)
        .selectExpr(
            "* EXCEPT (tokens)",
            f"slice(tokens, item_place + 1, {config.window}) AS tokens",
        )
        .selectExpr(
            "*", "size(tokens) AS width", "monotonically_increasing_id() AS context"
        )
    )


def _find_candidate_windows(
    texts: DataFrame, item_windows: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the ``start`` and ``tokens`` of document windows that share a seed with an item window at the same offset."""
    short_widths = collect_distinct_values(
        item_windows.where(f"width < {config.window}"), "width"
    )
    masks = [*config.masks, *("1" * width for width in short_widths)]
    widths = array_of([config.window] * len(config.masks) + short_widths)
    seeds = checkpoint_frame(
        _build_short_seeds(item_windows, masks, "width")
        .where(f"seed IS NOT NULL AND width = {widths}[mask]")
        .groupBy("seed", "width")
        .agg(*named_aggregates(leads="collect_set(place)"))
    )
    n_seeds = seeds.count()
    tokenized = texts.selectExpr(*DOC_KEY, _TOKENS)
    candidates = (
        _build_short_seeds(tokenized, masks, *DOC_KEY, "tokens")
        .join(_with_join_hint(seeds, n_seeds), "seed")
        .selectExpr(*DOC_KEY, "tokens", "place", "width", "explode(leads) AS lead")
        .where("lead <= place")
        .selectExpr(*DOC_KEY, "tokens", "place - lead AS start", "width")
    )
    if n_seeds > BROADCAST_SEEDS:
        # Avoid shuffling the document with every seed: join the spans back to it, at most one per token and width.
        spans = checkpoint_frame(
            candidates.groupBy(DOC_KEY).agg(
                *named_aggregates(marks="collect_set(struct(start, width))")
            )
        )
        candidates = (
            texts.join(spans, DOC_KEY)
            .selectExpr(*DOC_KEY, _TOKENS, "marks")
            .selectExpr(*DOC_KEY, "tokens", "inline(marks)")
        )
    windows = checkpoint_frame(
        candidates.where("start + width <= size(tokens)")
        .selectExpr(
            *DOC_KEY, "start", "width", "slice(tokens, start + 1, width) AS tokens"
        )
        .distinct()
        .selectExpr("*", "xxhash64(tokens) AS passage")
    )
    discard(seeds)
    return windows


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig, every_item: bool
) -> DataFrame:
    """Find document windows that match a benchmark item window within the substitution limit.

    With ``every_item``, return each matching ``item`` and its ``item_place``. Otherwise keep only the smallest ``item_id``.
    """
    if not config.is_lossless():
        raise ValueError(f"the masks of {config} would miss some overlaps")
    item_windows = checkpoint_frame(_build_item_windows(benchmark, config))
    windows = _find_candidate_windows(select_keyed_text(docs), item_windows, config)
    passages = checkpoint_frame(windows.select("passage", "tokens").distinct())

    item_seeds = _build_spanning_seeds(item_windows, config, "context", "item_id")
    if not every_item:
        item_seeds = item_seeds.groupBy("seed").agg(
            *named_aggregates(
                context="min(struct(item_id IS NULL, item_id, context)).context"
            )
        )
    max_mismatches = f"if(width = {config.window}, {config.substitutions}, 0)"
    verified = (
        _build_spanning_seeds(spread(passages, "passage"), config, "passage")
        .join(
            _with_join_hint(item_seeds, item_windows.count() * len(config.gaps())),
            "seed",
        )
        .select("passage", "context")
        .distinct()
        .join(passages.withColumnRenamed("tokens", "own"), "passage")
        .transform(join_per_key, item_windows, ["context"])
        .where(
            f"size(array_remove(zip_with(own, tokens, (a, b) -> a = b), true)) <= {max_mismatches}"
        )
    )
    if not every_item:
        verified = verified.groupBy("passage").agg(
            *named_aggregates(item_id="min(item_id)")
        )
    matched = checkpoint_frame(
        join_per_key(
            windows.drop("tokens"), verified.drop("own", "tokens", "width"), ["passage"]
        ).distinct()
    )
    discard(item_windows, windows, passages)
    return matched


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find every document span that overlaps an item in ``benchmark`` (``item_id``, ``text``).

    Each row has ``doc_id``, ``item_id``, the span's ``first_token`` and ``last_token`` in the document, and
    ``n_windows``, the number of matching windows in the span. Tokens are lowercased runs of letters and
    digits, or single characters in scripts without spaces. An item shorter than a window must match exactly
    and in full, and an item without tokens matches nothing. Each span is reported once per item, even if
    input rows are duplicated. Items with a null id are treated like any other.

    Output size scales with the number of overlaps, whereas ``flag_contamination`` scales only with input size.
    """
    return (
        _find_matching_windows(docs, benchmark, config, every_item=True)
        .selectExpr("*", "start - item_place AS shift")
        .groupBy(*DOC_KEY, "item", "item_id", "shift")
        .agg(
            *named_aggregates(
                first_token="min(start)",
                last_token="max(start + width - 1)",
                n_windows="int(count(*))",
            )
        )
        .drop("shift")
        .distinct()
        .selectExpr(
            f"nullif(id, {NULL_ID_SENTINEL}) AS doc_id",
            "item_id",
            "first_token",
            "last_token",
            "n_windows",
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag, the smallest matching ``item_id``, and the matching window count ``n_windows``.

    Null or empty text is never flagged, and an empty benchmark flags nothing. See ``find_benchmark_overlaps``
    for the definition of an overlap, and ``corpus`` for other edge cases.
    """
    matched = _find_matching_windows(docs, benchmark, config, every_item=False)
    totals = checkpoint_frame(
        matched.groupBy(DOC_KEY).agg(
            *named_aggregates(item_id="min(item_id)", windows="count(*)")
        )
    )
    discard(matched)
    return unpack_rows(
        pack_rows(docs).join(totals, DOC_KEY, "left"),
        contaminated="windows IS NOT NULL",
        item_id="item_id",
        n_windows="coalesce(windows, 0)",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how much each document overlaps with the benchmark."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "item_id", "n_windows"
    )
