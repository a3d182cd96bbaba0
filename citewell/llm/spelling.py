"""Group rare spellings under a frequent word at edit distance 1.

A single edit leaves one half of a word unchanged, so that half is used as a blocking key to group words.
Each task builds a bidirectional FM-index over a batch of groups and searches it for every word, matching the
shared half exactly and the other half, its *edit zone*, with one error. The vocabulary is never broadcast, and
word pairs are aggregated within the task that finds them.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from citewell.functions.sql import named_aggregates
from citewell.functions.text import lower_ascii
from citewell.llm.arrays import duplicate_indices, rebatch_by_key
from citewell.llm.corpus import repartition_texts
from citewell.llm.fm_index import WordIndex
from citewell.llm.steps import checkpoint_frame
from citewell.operators.joins import join_per_key
from citewell.operators.parallelism import spread
from citewell.sources.scratch import discard

# Groups above this size are split by halving their edit zone again.
MAX_GROUP_WORDS = 4096

_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` Latin-1 letters.

    Only A-Z are lowercased. Null or empty texts produce no rows, duplicate rows are not deduplicated,
    and other columns are ignored.
    """
    tokens_expr = f"regexp_extract_all(text, r'{_LETTER_PATTERN}{{{min_length},}}', 0)"
    lowercase_expr = f"if(run RLIKE '[A-Z]', {lower_ascii('run')}, run)"
    tokens = repartition_texts(docs.select("doc_id", "text")).selectExpr(
        "doc_id", f"explode({tokens_expr}) AS run"
    )
    return tokens.selectExpr("doc_id", f"{lowercase_expr} AS word")


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return the row count ``n`` of each non-null ``word`` that meets ``min_length`` and ``min_count``."""
    word_counts = (
        occurrences.where(f"length(word) >= {min_length}")
        .groupBy("word")
        .agg(*named_aggregates(n="count(*)"))
    )
    return word_counts.where(f"n >= {min_count}")


def _split_groups(members: DataFrame) -> DataFrame:
    """Emit one row per half of each member's edit zone, with a ``group`` key hashing the letters outside that half."""
    midpoint_expr = "int((first + stop) DIV 2)"
    halves_expr = f"array(struct(first, {midpoint_expr} AS stop), struct({midpoint_expr} AS first, stop))"
    return (
        members.selectExpr("word", "n", "span", f"inline({halves_expr})")
        .where("first < stop")
        .selectExpr(
            "*",
            "xxhash64(span, first, stop, left(word, first), right(word, span - stop)) AS group",
        )
    )


def _assign_bounded_groups(words: DataFrame, group_words: int) -> DataFrame:
    """Assign words to groups so that two words one edit apart share the group whose edit zone contains the edit.

    ``span`` is the length of a group's longer words; the rest are one letter shorter. A single-letter zone
    is not split further, but its group size is bounded by the alphabet size.
    """
    spans = words.selectExpr(
        "*", "explode(array(length(word), length(word) + 1)) AS span"
    )
    members = _split_groups(spans.selectExpr("*", "0 AS first", "span AS stop"))
    bounded_groups = []
    while True:
        group_sizes = members.where("stop - first > 1").groupBy("group").count()
        oversized_groups = checkpoint_frame(
            group_sizes.where(f"count > {group_words}").select("group")
        )
        if oversized_groups.isEmpty():
            return reduce(DataFrame.unionByName, bounded_groups, members)
        bounded_groups.append(members.join(oversized_groups, "group", "left_anti"))
        members = checkpoint_frame(
            _split_groups(members.join(oversized_groups, "group", "left_semi"))
        )


def _count_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's neighbour count and most frequent neighbour within each batch of groups."""
    for members in rebatch_by_key(batches, "group"):
        members = members.take(duplicate_indices(members["group"].to_numpy()))
        if not members:
            continue
        words = (
            pa.table(members).group_by(["word", "n"], use_threads=False).aggregate([])
        )
        (words,) = (
            words.sort_by([("n", "descending"), ("word", "ascending")])
            .combine_chunks()
            .to_batches()
        )
        longer_words = members.filter(
            pc.equal(pc.utf8_length(members["word"]), members["span"])
        )
        queries = (
            pc.index_in(longer_words["word"], words["word"]),
            longer_words["first"],
            longer_words["stop"],
        )
        pairs = WordIndex(words["word"].to_pylist()).one_edit_away(
            *(column.to_numpy() for column in queries)
        )
        # Deduplicate pairs: a substitution is found from both words, a deletion only from the longer one.
        lengths = pc.utf8_length(words["word"]).to_numpy()[pairs]
        pairs = pairs[:, (lengths[0] > lengths[1]) | (pairs[0] < pairs[1])]

        neighbour_counts = np.bincount(pairs.ravel(), minlength=len(words))
        top_neighbours = np.full(len(words), len(words) - 1)
        np.minimum.at(top_neighbours, pairs.ravel(), pairs[::-1].ravel())
        columns = [
            *words.columns,
            pa.array(neighbour_counts),
            *words.take(top_neighbours).columns,
        ]
        yield pa.record_batch(
            columns, ["word", "n", "n_near", "near", "near_n"]
        ).filter(neighbour_counts > 0)


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a ``form`` by pointer jumping, doubling the path length each iteration."""
    paths = words.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = join_per_key(
            paths, paths.selectExpr("word AS root", "root AS further"), ["root"], "left"
        )
        updated_paths = checkpoint_frame(
            next_hops.selectExpr(
                "word",
                "coalesce(further, root) AS root",
                "further IS NOT NULL AS moved",
            )
        )
        paths = updated_paths.drop("moved")
        if updated_paths.where("moved").isEmpty():
            return paths


def group_variants(
    vocabulary: DataFrame, dominance: int = 10, group_words: int = MAX_GROUP_WORDS
) -> DataFrame:
    """Map each word in a vocabulary (``word``, ``n``) to its likely canonical spelling.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point; ``n_near`` is a
    word's neighbour count. Its ``form`` is its most frequent neighbour (ties go to the first in code point order),
    provided that the neighbour's count ``form_n`` is at least ``dominance`` times the word's own; otherwise both
    are null. Following ``form`` links transitively gives the ``root``, which identifies the word's variant group.
    ``group_words`` does not affect the result.

    Counts of duplicate words are summed. Rows with a null or empty word, or without a positive count, are dropped,
    as are all other columns. Words may have any length and any script. An empty vocabulary produces no rows.
    """
    if dominance <= 1:
        raise ValueError("a form must be more frequent than its variants")
    words = checkpoint_frame(
        vocabulary.where("word <> '' AND n > 0")
        .groupBy("word")
        .agg(*named_aggregates(n="bigint(sum(n))"))
    )
    neighbour_stats = (
        spread(_assign_bounded_groups(words, group_words), "group")
        .sortWithinPartitions("group")
        .mapInArrow(
            _count_neighbours,
            "word string, n long, n_near long, near string, near_n long",
        )
    )
    is_dominant = f"-best.rarity >= n * {dominance}"
    word_forms = checkpoint_frame(
        neighbour_stats.unionByName(
            words.selectExpr("*", "0L AS n_near", "0L AS near_n"),
            allowMissingColumns=True,
        )
        .groupBy("word", "n")
        .agg(
            *named_aggregates(
                n_near="sum(n_near)", best="min(struct(-near_n AS rarity, near))"
            )
        )
        .selectExpr(
            "* EXCEPT (best)",
            f"if({is_dominant}, best.near, NULL) AS form",
            f"if({is_dominant}, -best.rarity, NULL) AS form_n",
        )
    )
    discard(words)
    return word_forms.join(_resolve_roots(word_forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
