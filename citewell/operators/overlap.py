"""Set similarity self-join using prefix filtering (Xiao et al., 2008).

With each set sorted by ascending item frequency, two sets that share at least k items must share one
outside their last k - 1. Only these prefixes are joined, and they rarely contain frequent items. When
one does, the item is combined with a second item into a composite join key if that is estimated to be
cheaper. Any remaining hot keys are split into tiles before the join.
"""

from pyspark.sql import DataFrame

from citewell.functions.sql import named_aggregates
from citewell.operators.joins import join_per_key
from citewell.operators.numbering import add_row_ids
from citewell.operators.parallelism import spread, repartition_if_small
from citewell.operators.ranking import first_per_group
from citewell.operators.tiles import tiled_join, tiles
from citewell.sources.scratch import materialize

# Approximate cost of shuffling one extra key, measured in set-pair comparisons.
KEY_COST = 100

_SET_SIGNATURE_COLUMNS = ("set", "size", "low_bits", "high_bits")


def _build_set_signatures(distinct_sets: DataFrame) -> DataFrame:
    """Return each set's hashed items, rarest first, and a 128-bit bitmap in which each item flips one bit."""
    entries = distinct_sets.selectExpr("set", "explode(items) AS item").selectExpr(
        "set", "xxhash64(item) AS item"
    )
    frequencies = entries.groupBy("item").agg(*named_aggregates(sets="count(*)"))
    return (
        join_per_key(entries, frequencies, ["item"], "left")
        .groupBy("set")
        .agg(
            *named_aggregates(
                size="int(count(*))",
                items="sort_array(collect_list(struct(sets, item)))",
                low_bits="bit_xor(if(item < 0, shiftleft(1L, int(item & 63)), 0))",
                high_bits="bit_xor(if(item < 0, 0, shiftleft(1L, int(item & 63))))",
            )
        )
    )


def _prefix_length_expr(min_fraction: float, min_shared: int) -> str:
    """Return SQL for the prefix length needed to match all sets sharing ``min_fraction`` of a set's items."""
    return (
        f"(size - greatest({min_shared}, int(ceil(size * {min_fraction}D - 1e-9))) + 1)"
    )


def _generate_prefix_keys(
    ordered: DataFrame, prefix_length: str, key_cost: float
) -> DataFrame:
    """Return one row per set and join ``key``, with the prefix ``depth`` that the key requires.

    A single-item key compares all pairs of sets with that item. Combining it with each later item trades comparisons
    for more keys. Composite keys are used, consistently across the item's sets, when they cost less.
    """
    entries = ordered.selectExpr(
        "set",
        f"{prefix_length} AS prefix",
        f"posexplode(slice(items, 1, {prefix_length})) AS (place, entry)",
    ).selectExpr("set", "place", "entry.*", "prefix - place AS followers")
    shared_entries = entries.where("sets > 1")
    costs = shared_entries.groupBy("item").agg(
        *named_aggregates(alone="pow(count(*), 2)", keys="sum(followers)")
    )
    key_strategies = join_per_key(shared_entries, costs, ["item"], "left").selectExpr(
        "set",
        f"if(alone > 1, struct(place, alone > keys * {key_cost}D AS paired), NULL) AS choice",
    )
    strategies_by_set = key_strategies.groupBy("set").agg(
        *named_aggregates(choices="collect_list(choice)")
    )
    return (
        ordered.join(strategies_by_set, "set")
        .selectExpr(*_SET_SIGNATURE_COLUMNS, "items.item AS items", "inline(choices)")
        .selectExpr(
            "*",
            f"explode(sequence(place + 1, if(paired, {prefix_length}, place + 1))) AS depth",
        )
        .selectExpr(
            *_SET_SIGNATURE_COLUMNS,
            "depth",
            "if(paired, xxhash64(items[place], items[depth]), items[place]) AS key",
        )
    )


def _find_candidate_pairs(
    distinct_sets: DataFrame, min_shared: int, min_overlap: float, key_cost: float
) -> DataFrame:
    signatures = materialize(_build_set_signatures(distinct_sets))
    keys = materialize(
        _generate_prefix_keys(
            signatures, _prefix_length_expr(min_overlap, min_shared), key_cost
        )
    )
    # The smaller set in a pair shares a larger fraction of its items, so a shorter prefix is sufficient.
    short_prefix_keys = keys.where(
        f"depth <= {_prefix_length_expr(2 * min_overlap / (1 + min_overlap), min_shared)}"
    )
    larger = keys.selectExpr(
        "key", *(f"{name} AS {name}_a" for name in _SET_SIGNATURE_COLUMNS)
    )
    smaller = short_prefix_keys.selectExpr(
        "key", *(f"{name} AS {name}_b" for name in _SET_SIGNATURE_COLUMNS)
    )
    # The Hamming distance between bitmaps is a lower bound on the size of the sets' symmetric difference.
    hamming_distance = (
        "bit_count(low_bits_a ^ low_bits_b) + bit_count(high_bits_a ^ high_bits_b)"
    )
    return (
        tiled_join(larger, smaller, ["key"], "set_a")
        .where("size_b < size_a OR size_b = size_a AND set_b < set_a")
        .where(f"size_b + 1e-9 >= size_a * {min_overlap}D")
        .where(
            f"{hamming_distance} <= (size_a + size_b) * {(1 - min_overlap) / (1 + min_overlap)}D + 1e-9"
        )
        .select("set_a", "set_b")
        .distinct()
    )


def find_overlapping_pairs(
    sets: DataFrame, min_shared: int, min_overlap: float, key_cost: float = KEY_COST
) -> DataFrame:
    """Return all pairs id_a < id_b whose ``shared`` item count and Jaccard ``overlap`` meet the thresholds.

    ``sets`` has a unique ``id`` and an array of distinct ``items``. Identical sets are deduplicated before
    the search and expanded back into ID pairs at the end, tile by tile.
    """
    if min_shared < 2 or not 0 < min_overlap <= 1:
        raise ValueError(
            "min_shared must be 2 or more, and min_overlap above 0 and at most 1"
        )
    hashed_sets = repartition_if_small(
        sets.where(f"array_size(items) >= {min_shared}")
    ).selectExpr(
        "id", "items", "unhex(sha2(to_json(sort_array(items)), 256)) AS content"
    )
    hashed_sets = add_row_ids(hashed_sets, "set")
    distinct_sets = materialize(
        first_per_group(hashed_sets.drop("id"), ["content"], ["set"])
    )

    def suffix_columns(suffix: str) -> DataFrame:
        return distinct_sets.selectExpr(
            *(f"{column} AS {column}_{suffix}" for column in distinct_sets.columns)
        )

    verified_pairs = (
        _find_candidate_pairs(distinct_sets, min_shared, min_overlap, key_cost)
        .join(suffix_columns("b"), "set_b")
        .join(suffix_columns("a"), "set_a")
        .selectExpr(
            "content_a",
            "content_b",
            "bigint(array_size(array_intersect(items_a, items_b))) AS shared",
            "shared / (array_size(items_a) + array_size(items_b) - shared) AS overlap",
        )
        .where(f"shared >= {min_shared} AND overlap >= {min_overlap}D")
    )
    duplicate_pairs = (
        hashed_sets.groupBy("content")
        .agg(
            *named_aggregates(
                owners="count(*)", shared="bigint(max(array_size(items)))"
            )
        )
        .where("owners > 1")
        .selectExpr(
            "content AS content_a", "content AS content_b", "shared", "1D AS overlap"
        )
    )
    pairs = verified_pairs.union(duplicate_pairs)
    id_tiles = tiles(hashed_sets, "content", "id")
    for suffix in "ab":
        pairs = pairs.join(
            id_tiles.toDF(f"content_{suffix}", f"tile_{suffix}"), f"content_{suffix}"
        )
    return (
        spread(pairs, "tile_a", "tile_b")
        .selectExpr("*", "explode(tile_a) AS a")
        .selectExpr("*", "explode(tile_b) AS b")
        .where("content_a <> content_b OR a < b")
        .selectExpr(
            "least(a, b) AS id_a", "greatest(a, b) AS id_b", "shared", "overlap"
        )
    )
