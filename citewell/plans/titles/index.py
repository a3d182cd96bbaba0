"""A persistent positional inverted index from word base forms to the works whose titles contain them.

Postings are bucketed and sorted by base form, so a search reads one bucket per base form in its keyword and scans no
titles. A changed title can touch almost any bucket, so updates never rewrite buckets. Instead they append a small
*generation* whose rows supersede older ones. Compaction merges generations of similar size, so the large first
generation is only rewritten once the accumulated changes contain as many titles as it does.

The titles are also stored as they were indexed, sorted by id, to detect changes and determine which postings to
delete. They are written last, and a generation is only visible once it exists in the titles table, which makes every
change atomic.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.functions.inflection import Inflection
from citewell.functions.sql import is_in, named_aggregates
from citewell.operators.parallelism import spread
from citewell.operators.ranking import first_per_group
from citewell.plans.catalog.replies import get_latest_usable_replies
from citewell.plans.titles.search import get_keyword_bases
from citewell.sources.control import collect_small, create_literal_df
from citewell.sources.inputs import Inputs
from citewell.sources.scratch import discard, materialize
from citewell.sources.tables import TableSpec, Warehouse
from citewell.sources.versions import parse_partition_values

# Postings with no positions and null titles are tombstones: they delete the matching row of an older generation.
TITLE_POSTINGS = TableSpec(
    "title_postings",
    "generation int, base string, id string, positions array<int>",
    partition_by="generation",
    bucket_by="base",
    buckets=32,
)
INDEXED_TITLES = TableSpec(
    "indexed_titles",
    "generation int, id string, title string, rules string",
    partition_by="generation",
    sorted_by=("id",),
)

# Generations of similar size are merged once there are more than this many.
MAX_GENERATIONS = 8
# Updates of up to this many works push down an id filter, reading only the title pages that may contain those ids.
LOOKED_UP_IDS = 2000
# A search broadcasts the candidate works (those containing a keyword's rarest word) if there are at most this many.
BROADCAST_CANDIDATES = 1_000_000


class StaleIndexError(RuntimeError):
    """The index was built with different stop words or word forms and must be rebuilt."""


def _get_latest_by_key(
    rows: DataFrame, key: Sequence[str], generations: Sequence[int]
) -> DataFrame:
    """Return each key's row from its latest generation. The large first generation is only anti-joined, never ranked."""
    if len(generations) < 2:
        return rows
    oldest, deltas = (
        rows.where(f"generation {operator} {generations[0]}") for operator in "=>"
    )
    return oldest.join(deltas, list(key), "left_anti").unionByName(
        first_per_group(deltas, key, ["generation DESC"])
    )


def _worth_merging(sizes: Mapping[int, int]) -> list[int]:
    """Select the generations to merge, starting at the oldest that is no larger than all later ones combined.

    Return an empty list unless more than ``MAX_GENERATIONS`` qualify. Earlier generations shrink geometrically, so
    both the generation count and the write amplification are logarithmic in the size of the index.
    """
    candidates = sorted(sizes)
    while candidates and sizes[candidates[0]] > sum(map(sizes.get, candidates[1:])):
        del candidates[0]
    return candidates if len(candidates) > MAX_GENERATIONS else []


def _with_rarest_word(postings: DataFrame) -> DataFrame:
    """Filter each ``keyword``'s postings to the works containing its rarest word; ``skipped`` is a word's offset.

    No other work can match, so postings of common words are dropped before the shuffle. The filter is skipped if
    there are too many candidates to broadcast.
    """
    posting_counts = postings.groupBy("keyword", "skipped").count()
    rarest_rows = collect_small(
        first_per_group(posting_counts, ["keyword"], ["count", "skipped"])
    )
    if sum(count for *_, count in rarest_rows) > BROADCAST_CANDIDATES:
        return postings
    rarest_words = create_literal_df(
        postings.sparkSession, rarest_rows, "keyword string, skipped int, count bigint"
    )
    candidates = postings.join(
        F.broadcast(rarest_words), ["keyword", "skipped"], "left_semi"
    ).select("keyword", "id")
    return postings.join(F.broadcast(candidates), ["keyword", "id"], "left_semi")


class TitleIndex:
    """A title index stored in a warehouse. Methods take titles as (``id``, ``title``), with one row per id."""

    def __init__(self, warehouse: Warehouse, inflection: Inflection):
        self._spark = warehouse.spark
        self._inflection = inflection
        self._postings = warehouse.table(TITLE_POSTINGS)
        self._titles = warehouse.table(INDEXED_TITLES)

    def generations(self) -> list[int]:
        return sorted(map(int, self._titles.partitions()))

    def titles(self) -> DataFrame:
        """Return the currently indexed non-null titles."""
        generations = self.generations()
        latest = _get_latest_by_key(self._titles.read(generations), ["id"], generations)
        return latest.where("title IS NOT NULL").select("id", "title")

    def postings(self, bases: Iterable[str] | None = None) -> DataFrame:
        """Return ``base``, ``id`` and ascending 1-based word ``positions`` for a small set of bases, or all by default."""
        generations = self.generations()
        rows = (
            self._postings.read(generations)
            if bases is None
            else self._postings.look_up(bases, generations)
        )
        latest = _get_latest_by_key(rows, ["base", "id"], generations)
        return latest.where("array_size(positions) > 0").select(
            "base", "id", "positions"
        )

    def build(self, titles: DataFrame) -> None:
        """Rebuild the index from these titles. Null titles and titles with no words produce no postings."""
        postings = self._analysed(titles.selectExpr("*", "true AS current"))
        self._add_generation(
            titles.where("title IS NOT NULL"), postings, in_place_of=self.generations()
        )

    def update(self, changes: DataFrame) -> int:
        """Upsert these titles, deleting works whose title is null. Return the number of works that actually changed.

        Only the old and new titles of changed works are tokenized, so updates are idempotent.
        """
        self._require_same_rules()
        existing = self._titles_of(changes.select("id")).withColumnRenamed(
            "title", "old"
        )
        changed = materialize(
            changes.select("id", "title")
            .join(existing, "id", "left")
            .where("NOT title <=> old")
        )
        if changed_count := changed.count():
            title_versions = changed.selectExpr(
                "id", "stack(2, title, true, old, false) AS (title, current)"
            )
            self._add_generation(changed, self._analysed(title_versions))
        discard(changed)
        if len(self.generations()) > MAX_GENERATIONS:
            self._merge(
                _worth_merging(
                    dict(
                        collect_small(self._titles.read().groupBy("generation").count())
                    )
                )
            )
        return changed_count

    def synchronize(self, titles: DataFrame) -> None:
        """Sync the index to exactly these titles, incrementally if possible and otherwise with a full rebuild."""
        if self.generations() and self._has_same_rules():
            joined = titles.join(
                self.titles().withColumnRenamed("title", "old"), "id", "full"
            )
            changes = materialize(joined.where("NOT title <=> old"))
            self.update(changes)
            discard(changes)
        else:
            self.build(titles)

    def fold(self) -> None:
        """Compact all generations into one without re-tokenizing any titles."""
        self._add_generation(
            self.titles(), self.postings(), in_place_of=self.generations()
        )

    def search(self, keywords: Iterable[str]) -> DataFrame:
        """Return ``keyword`` and ``id`` for works whose title contains one of a small set of keywords, in any inflection.

        Each posting position implies a start position for the keyword, and a match requires all of its words to agree
        on one. A keyword with no words matches nothing.
        """
        self._require_same_rules()
        term_rows = [
            (keyword, len(words), offset, base)
            for keyword, words in get_keyword_bases(
                self._spark, keywords, self._inflection
            ).items()
            for offset, bases in enumerate(words)
            for base in bases
        ]
        query_terms = create_literal_df(
            self._spark,
            term_rows,
            "keyword string, length int, skipped int, base string",
        )
        return (
            _with_rarest_word(
                self.postings({base for *_, base in term_rows}).join(
                    F.broadcast(query_terms), "base"
                )
            )
            .selectExpr(
                "keyword", "length", "id", "skipped", "explode(positions) AS position"
            )
            .groupBy("keyword", "length", "id", F.expr("position - skipped"))
            .agg(*named_aggregates(votes="count(DISTINCT skipped)"))
            .where("votes = length")
            .select("keyword", "id")
            .distinct()
        )

    def _analysed(self, titles: DataFrame) -> DataFrame:
        """Tokenize titles into postings. A title that is not ``current`` contributes its base forms but no positions."""
        # Repartition before exploding, to shuffle the titles rather than their far more numerous postings.
        words = spread(titles, "id").selectExpr(
            "id",
            "current",
            f"posexplode({self._inflection.words('title')}) AS (index, word)",
        )
        return (
            words.selectExpr("*", f"explode({self._inflection.bases('word')}) AS base")
            .groupBy("id", "base")
            .agg(
                *named_aggregates(
                    positions="sort_array(collect_list(index + 1) FILTER (WHERE current))"
                )
            )
        )

    def _titles_of(self, works: DataFrame) -> DataFrame:
        ids = sorted(row.id for row in works.dropna().take(LOOKED_UP_IDS + 1))
        if len(ids) <= LOOKED_UP_IDS:
            return self.titles().where(is_in("id", ids))
        return self.titles().join(works, "id", "left_semi")

    def _merge(self, generations: Sequence[int]) -> None:
        """Merge the given most recent generations into one. Tombstones are retained while an older generation exists."""
        if generations == self.generations():
            self.fold()
        elif generations:
            titles = _get_latest_by_key(
                self._titles.read(generations), ["id"], generations
            )
            postings = _get_latest_by_key(
                self._postings.read(generations), ["base", "id"], generations
            )
            self._add_generation(
                titles, postings.drop("generation"), in_place_of=generations
            )

    def _add_generation(
        self, titles: DataFrame, postings: DataFrame, in_place_of: Sequence[int] = ()
    ) -> None:
        """Write the next generation's postings, overwriting any aborted attempt, then commit by publishing its titles."""
        generation = max(self.generations(), default=0) + 1
        base_version = self._titles.versions.newest()
        self._postings.replace_partitions(
            postings.selectExpr("*", f"{generation} AS generation"), [generation]
        )

        rows = titles.selectExpr(
            "id",
            "title",
            f"{generation} AS generation",
            f"'{self._inflection.fingerprint()}' AS rules",
        )
        retained_folders = {
            folder
            for folder in base_version.folders
            if int(parse_partition_values(folder)[1]) not in in_place_of
        }
        self._titles.publish(
            base_version,
            retained_folders
            | self._titles.write(
                base_version, rows.repartitionByRange("id"), as_divided=True
            ),
        )
        if (
            orphaned_partitions := self._postings.partitions()
            - self._titles.partitions()
        ):
            self._postings.clear(orphaned_partitions)

    def _has_same_rules(self) -> bool:
        return all(
            row.rules == self._inflection.fingerprint()
            for row in self._titles.read().select("rules").take(1)
        )

    def _require_same_rules(self) -> None:
        if not self._has_same_rules():
            raise StaleIndexError(
                "the stop words or word forms have changed since the title index was built"
            )


def get_catalog_titles(works: DataFrame) -> DataFrame:
    return works.selectExpr("id", "display_name AS title")


def get_reply_titles(replies: DataFrame) -> DataFrame:
    """Return each work's title from its latest usable lookup reply, or null if the reply reports the work as deleted."""
    return get_latest_usable_replies(replies).selectExpr(
        "id", "if(problem IS NULL, title, NULL) AS title"
    )


def refresh_title_index(
    inputs: Inputs, warehouse: Warehouse, look_up: bool = False
) -> TitleIndex:
    """Sync the warehouse's index with the catalog. With ``look_up``, titles from lookup replies take precedence."""
    index = TitleIndex(warehouse, inputs.inflection)
    titles = get_catalog_titles(inputs.works)
    if look_up:
        reply_titles = materialize(get_reply_titles(inputs.detail_replies))
        titles = titles.join(reply_titles, "id", "left_anti").union(reply_titles)
    index.synchronize(titles)
    return index


def title_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all catalog titles, update the stored index from the lookup replies, and return its postings."""
    inputs = Inputs(spark, data_dir)
    index = refresh_title_index(inputs, Warehouse.scratch(spark))
    index.update(materialize(get_reply_titles(inputs.detail_replies)))
    return index.postings()
