"""Unsupervised clustering of English titles into research themes.

Titles are too short to mix topics, so each is assumed to come from one theme with its own word
distribution (Nigam et al., 2000). The model is fitted by expectation maximization (EM): in each pass,
tasks compute theme probabilities for their titles, and only the aggregated word counts are collected.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.functions.dates import week_start
from citewell.functions.sql import array_of, named_aggregates
from citewell.functions.text import StopWords, contains_any_word, words
from citewell.functions.works import HAS_ENGLISH_TITLE
from citewell.operators.ranking import first_per_group
from citewell.operators.tfidf import extract_terms
from citewell.sources.control import collect_small, create_literal_df
from citewell.sources.inputs import Inputs
from citewell.sources.scratch import materialize

# Words are hashed into this many buckets. Together with the number of themes, this bounds the model size,
# and therefore everything that is broadcast or collected, without dropping any words.
NUM_HASH_BUCKETS = 1 << 18
_SMOOTHING = 0.1
_PHRASES_PER_NAME = 3


@dataclass(frozen=True)
class ThemeModel:
    """Hash buckets of the words that occur more than once, and their counts per theme (buckets x themes)."""

    vocabulary: np.ndarray
    counts: np.ndarray

    @classmethod
    def train(cls, titles: DataFrame, themes: int, passes: int, seed: int) -> Self:
        """Fit the model to the ``words`` column (arrays of hash buckets), which is scanned once per pass."""
        word_counts = (
            titles.selectExpr("explode(words) AS word").groupBy("word").count()
        )
        vocab_counts = word_counts.where("count > 1").toArrow().sort_by("word")
        initial_weights = np.random.default_rng(seed).dirichlet(
            np.full(themes, 10.0), len(vocab_counts)
        )
        model = cls(
            vocab_counts["word"].to_numpy(),
            vocab_counts["count"].to_numpy()[:, None] * initial_weights,
        )
        for _ in range(passes if len(vocab_counts) else 0):
            model = model._refitted(titles)
        return model

    def _weigher(
        self,
    ) -> Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Build the E-step, which returns each in-vocabulary word's row and index, and each row's theme posteriors.

        It is a closure over plain arrays, so executors do not need this package installed.
        """
        vocabulary = pa.array(self.vocabulary, pa.int32())
        smoothed = self.counts + _SMOOTHING
        log_frequencies = np.log(smoothed / smoothed.sum(axis=0)).T.copy()

        def e_step(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            indices = pc.index_in(pc.list_flatten(batch["words"]), vocabulary)
            row_ids = (
                pc.list_parent_indices(batch["words"])
                .filter(indices.is_valid())
                .to_numpy()
            )
            word_ids = indices.drop_null().to_numpy()
            log_likelihoods = np.array(
                [
                    np.bincount(row_ids, theme[word_ids], len(batch))
                    for theme in log_frequencies
                ]
            )
            likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
            return row_ids, word_ids, likelihoods / likelihoods.sum(axis=0)

        return e_step

    def _refitted(self, titles: DataFrame) -> Self:
        e_step, (vocab_size, num_themes) = self._weigher(), self.counts.shape
        theme_cols = [f"theme_{theme}" for theme in range(num_themes)]

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((num_themes, vocab_size))
            for row_ids, word_ids, posteriors in map(e_step, batches):
                counts += [
                    np.bincount(word_ids, posterior[row_ids], vocab_size)
                    for posterior in posteriors
                ]
            seen_word_ids = np.flatnonzero(counts.any(axis=0))
            yield pa.record_batch(
                [seen_word_ids, *counts[:, seen_word_ids].copy()], ["word", *theme_cols]
            )

        total_counts = (
            titles.select("words")
            .mapInArrow(
                count_words,
                ", ".join(["word bigint", *(f"{name} double" for name in theme_cols)]),
            )
            .groupBy("word")
            .sum(*theme_cols)
            .toArrow()
            .sort_by("word")
        )
        return type(self)(self.vocabulary, np.column_stack(total_counts.columns[1:]))

    def assign(self, titles: DataFrame) -> DataFrame:
        """Add the most likely ``theme`` (1-based). Titles with no in-vocabulary words get the largest theme."""
        e_step = self._weigher()
        largest_theme = self.counts.sum(axis=0).argmax()

        def assign_themes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_ids, _, posteriors = e_step(batch)
                has_vocab_words = np.bincount(row_ids, minlength=len(batch)) > 0
                theme = (
                    np.where(has_vocab_words, posteriors.argmax(axis=0), largest_theme)
                    + 1
                )
                yield batch.append_column("theme", pa.array(theme, pa.int32()))

        return titles.mapInArrow(assign_themes, f"{titles.schema.toDDL()}, theme int")


def generate_theme_names(assignments: DataFrame, stop_words: StopWords) -> DataFrame:
    """Name each theme using phrases that are frequent in it, rare elsewhere, and share no words with each other."""
    phrases = materialize(
        extract_terms(assignments.select("theme", "title"), stop_words.general)
        .selectExpr("theme", "explode_outer(array_distinct(terms)) AS term")
        .groupBy("theme", "term")
        .agg(*named_aggregates(titles="double(count(*))"))
        .where(f"NOT {contains_any_word('term', stop_words.academic)}")
        .selectExpr(
            "theme",
            "split(term, ' ') AS phrase",
            "titles * titles / sum(titles) OVER (PARTITION BY term) AS salience",
        )
    )
    order_by = ["salience * array_size(phrase) DESC", "phrase"]
    phrases_by_theme: dict[int, list[list[str]]] = {}
    for _ in range(_PHRASES_PER_NAME):
        for theme, phrase in collect_small(
            first_per_group(phrases, ["theme"], order_by).drop("salience")
        ):
            phrases_by_theme.setdefault(theme, []).append(phrase)
            phrases = phrases.where(
                f"theme <> {theme} OR NOT arrays_overlap(phrase, {array_of(phrase)})"
            )
    names = (
        (theme, ", ".join(map(" ".join, top_phrases)))
        for theme, top_phrases in phrases_by_theme.items()
    )
    return create_literal_df(assignments.sparkSession, names, "theme int, name string")


def weekly_themes(
    works: DataFrame,
    stop_words: StopWords,
    themes: int = 12,
    passes: int = 12,
    seed: int = 1,
) -> DataFrame:
    """Return the title count per theme and publication week, and its share of the weekly total.

    Every English title with at least one non-stop word is assigned to exactly one theme.
    """
    content_words = words(
        "display_name", without=stop_words.general + stop_words.academic, min_length=2
    )
    titles = materialize(
        works.where(HAS_ENGLISH_TITLE).selectExpr(
            "display_name AS title",
            f"{week_start('publication_date')} AS week_start",
            f"array_distinct(transform({content_words}, word -> pmod(hash(word), {NUM_HASH_BUCKETS}))) AS words",
        )
    ).where("array_size(words) > 0")
    assignments = materialize(
        ThemeModel.train(titles, themes, passes, seed).assign(titles).drop("words")
    )
    return (
        assignments.where("week_start IS NOT NULL")
        .groupBy("theme", "week_start")
        .agg(*named_aggregates(titles="count(*)"))
        .join(
            F.broadcast(generate_theme_names(assignments, stop_words)), "theme", "left"
        )
        .selectExpr(
            "theme",
            "coalesce(name, concat('theme ', theme)) AS name",
            "week_start",
            "titles",
            "titles / sum(titles) OVER (PARTITION BY week_start) AS share",
        )
    )


def discover_title_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster English titles into twelve themes and return each theme's name and weekly share."""
    inputs = Inputs(spark, data_dir)
    return weekly_themes(inputs.works, inputs.stop_words)
