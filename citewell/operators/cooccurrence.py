"""Exact top-N co-occurring items over a collection of lists of any length.

Pairwise counting is quadratic in list length, so it is used only while the cost per input entry stays
within a constant factor. Pairs are generated in the task that counts them and are never shuffled
individually. The remaining long lists are never exploded into item pairs. Items that appear in exactly
the same long lists are indistinguishable within them and form an *equivalence class*. Long-list
co-occurrences are therefore counted between classes, and only the smallest few items of a class can reach
the top N through long lists alone. One huge list, or many duplicates of a long one, thus reduces to a few
classes. When long lists overlap randomly, classes stay small and each class pair is counted once, but only
a few counts per class are materialized.
"""

from pyspark.sql import DataFrame

from citewell.functions.sql import named_aggregates
from citewell.operators.joins import join_per_key
from citewell.operators.parallelism import spread, get_task_count_for_rows
from citewell.operators.ranking import top_n_per_group
from citewell.operators.tiles import tiles
from citewell.sources.control import collect_small
from citewell.sources.scratch import materialize

MAX_SHORT_LIST_ITEMS = 128

_RANK_ORDER = ["together DESC", "other"]
# A list counted pairwise must fit in one row, so cap its length at this multiple of the short-list limit.
_LONGEST_IN_SHORTS = 16
_PAIRS_PER_TASK = 2_000_000


def _choose_pairwise_threshold(list_lengths: DataFrame, short: int) -> tuple[int, int]:
    """Return the maximum list length to count pairwise and the resulting number of pairs.

    Longer lists are included while the pair count is no higher than if all entries were in lists of ``short`` items.
    This is far cheaper than retaining every pair of their items that occurs just once in a short list.
    """
    levels = list_lengths.selectExpr(
        "items", f"least(ceil(items / {short}), {_LONGEST_IN_SHORTS + 1}) AS level"
    )
    size_aggs = named_aggregates(
        entries="sum(items)", pairs="sum(items * (items - 1) DIV 2)"
    )
    histogram = sorted(collect_small(levels.groupBy("level").agg(*size_aggs)))
    pair_budget = sum(row.entries for row in histogram) * short / 2
    max_length, pair_count = short, 0
    for row in histogram:
        if row.level > _LONGEST_IN_SHORTS or pair_count + row.pairs > pair_budget:
            break
        max_length = row.level * short
        pair_count = pair_count + row.pairs
    return max_length, pair_count


def _assign_equivalence_classes(long_entries: DataFrame) -> DataFrame:
    """Assign each item a ``class``: the smallest item whose set of long lists has the same 128-bit fingerprint."""
    fingerprints = long_entries.groupBy("item").agg(
        *named_aggregates(
            high="bit_xor(xxhash64(1, list))", low="bit_xor(xxhash64(2, list))"
        )
    )
    class_ids = fingerprints.groupBy("high", "low").agg(
        *named_aggregates(**{"class": "min(item)"})
    )
    return join_per_key(fingerprints, class_ids, ["high", "low"]).select(
        "item", "class"
    )


def _count_short_list_pairs(
    short_entries: DataFrame, classes: DataFrame, min_together: int, pairs: int
) -> DataFrame:
    """Count unordered pairs in short lists, keeping those that reach ``min_together`` or could with long lists.

    Each item is shuffled with only the more frequent items of its lists, which limits skew from frequent items.
    """
    # The lowest bit of ``code`` flags items that also appear in long lists.
    encoded_lists = (
        short_entries.join(classes, "item", "left")
        .selectExpr("list", "rarity", "item * 2 + int(class IS NOT NULL) AS code")
        .transform(spread, "list")
        .groupBy("list")
        .agg(
            *named_aggregates(
                codes="sort_array(collect_list(struct(rarity, code))).code"
            )
        )
    )
    return (
        encoded_lists.selectExpr("codes", "posexplode(codes) AS (place, b)")
        .where("place > 0")
        .selectExpr("b", "slice(codes, 1, place) AS commoner")
        .repartition(
            get_task_count_for_rows(encoded_lists.sparkSession, pairs, _PAIRS_PER_TASK),
            "b",
        )
        .selectExpr("b", "explode_outer(commoner) AS a")
        .groupBy("a", "b")
        .agg(*named_aggregates(together="count(*)"))
        .where(f"together >= {min_together} OR a & b & 1 = 1")
        .selectExpr("a DIV 2 AS item", "b DIV 2 AS other", "together")
    )


def _count_class_pairs(
    long_entries: DataFrame,
    classes: DataFrame,
    asked: DataFrame,
    best: int,
    min_together: int,
) -> DataFrame:
    """Count the long lists shared by each class pair that can affect the result.

    Returns each class's top ``best`` matches that reach ``min_together``, plus the pairs in ``asked``, which
    are flagged. A class's ID is its smallest item, so no lower-ranked class contains a better item.
    """
    class_tiles = tiles(
        long_entries.join(classes, "item").select("list", "class").distinct(),
        "list",
        "class",
    )
    class_tiles = materialize(class_tiles)
    # A list's tiles are disjoint, so comparing their first classes yields each tile pair exactly once.
    tile_pairs = class_tiles.join(class_tiles.toDF("list", "other_tile"), "list").where(
        "tile[0] <= other_tile[0]"
    )
    counts = (
        spread(tile_pairs, "tile", "other_tile")
        .selectExpr(
            "tile[0] < other_tile[0] AS apart", "explode(tile) AS a", "other_tile"
        )
        .selectExpr("apart", "a", "explode(other_tile) AS b")
        .where("apart OR a <= b")
        .selectExpr(
            "least(a, b) AS class",
            "greatest(a, b) AS other_class",
            "false AS is_question",
        )
        .union(asked.selectExpr("class", "other_class", "true"))
        .groupBy("class", "other_class")
        .agg(
            *named_aggregates(
                long_lists="count_if(NOT is_question)", asked="any(is_question)"
            )
        )
        .where(f"long_lists >= if(asked, 1, {min_together})")
    )
    # Rank each requested pair in its own group so the top-N filter never drops it.
    candidates = counts.selectExpr(
        "long_lists",
        """stack(3, class, other_class, -1L, nullif(other_class, class), class, -1L,
                    if(asked, class, NULL), other_class, other_class) AS (class, other_class, heat)""",
    ).where(f"class IS NOT NULL AND (heat >= 0 OR long_lists >= {min_together})")
    top_pairs = top_n_per_group(
        candidates, ["class", "heat"], ["long_lists DESC", "other_class"], best
    )
    return top_pairs.selectExpr(
        "class", "other_class", "long_lists", "heat >= 0 AS asked"
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, item, other, other, item) AS (item, other)", "together"
    )


def _merge_long_list_counts(
    short_counts: DataFrame,
    long_entries: DataFrame,
    classes: DataFrame,
    limit: int,
    min_together: int,
) -> DataFrame:
    """Add long-list counts to the short-list counts, including pairs that co-occur only in long lists."""
    short_counts = materialize(short_counts)
    pairs_with_classes = (
        short_counts.join(classes.toDF("item", "a"), "item")
        .join(classes.toDF("other", "b"), "other")
        .selectExpr(
            *short_counts.columns,
            "least(a, b) AS class",
            "greatest(a, b) AS other_class",
        )
    )
    class_counts = materialize(
        _count_class_pairs(
            long_entries, classes, pairs_with_classes, limit + 1, min_together
        )
    )
    combined_counts = pairs_with_classes.join(
        class_counts.where("asked"), ["class", "other_class"]
    ).selectExpr("item", "other", "together + long_lists AS together")
    top_members = top_n_per_group(classes, ["class"], ["item"], limit + 1).toDF(
        "other", "other_class", "place"
    )
    candidates = join_per_key(
        class_counts.where("NOT asked"), top_members, ["other_class"]
    )
    top_candidates = top_n_per_group(
        candidates.selectExpr("class", "other", "long_lists AS together"),
        ["class"],
        _RANK_ORDER,
        limit + 1,
    )
    top_long_pairs = join_per_key(classes, top_candidates, ["class"]).where(
        "item <> other"
    )
    top_short_pairs = top_n_per_group(
        _symmetrize_pairs(short_counts.where(f"together >= {min_together}")),
        ["item"],
        _RANK_ORDER,
        limit,
    )
    # A pair can appear with both a partial and a full count, so deduplicate by taking the maximum.
    return (
        top_short_pairs.drop("rank")
        .union(_symmetrize_pairs(combined_counts.where(f"together >= {min_together}")))
        .union(top_long_pairs.select("item", "other", "together"))
        .groupBy("item", "other")
        .agg(*named_aggregates(together="max(together)"))
    )


def top_cooccurring_items(
    entries: DataFrame, limit: int, min_together: int, short: int = MAX_SHORT_LIST_ITEMS
) -> DataFrame:
    """Return the ``other`` items that share the most lists with each item, with their rank and ``together`` count.

    ``entries`` must contain distinct (``list``, ``item``) pairs of non-negative bigints,
    and is read twice. Ties are broken by the smaller item.
    """
    frequent_items = entries.groupBy("item").count().where(f"count >= {min_together}")
    rarities = frequent_items.selectExpr("item", "-int(log2(count)) AS rarity")
    entries = materialize(join_per_key(entries, rarities, ["item"]))
    list_lengths = materialize(
        entries.groupBy("list").agg(*named_aggregates(items="count(*)"))
    )
    max_length, pair_count = _choose_pairwise_threshold(list_lengths, short)
    long_lists = materialize(list_lengths.where(f"items > {max_length}"))
    long_entries = entries.join(long_lists, "list", "left_semi")
    classes = materialize(_assign_equivalence_classes(long_entries))
    counts = _count_short_list_pairs(
        entries.join(long_lists, "list", "left_anti"), classes, min_together, pair_count
    )
    if long_lists.isEmpty():
        cooccurrences = _symmetrize_pairs(counts)
    else:
        cooccurrences = _merge_long_list_counts(
            counts, long_entries, classes, limit, min_together
        )
    return top_n_per_group(cooccurrences, ["item"], _RANK_ORDER, limit)
