"""Classify titles as English or non-English."""

from typing import Self

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession

from citewell.functions.sql import named_aggregates
from citewell.functions.text import lower_ascii
from citewell.models.training import IS_HELD_OUT, TokenClassifier
from citewell.operators.parallelism import repartition_if_small
from citewell.sources.inputs import Inputs
from citewell.sources.tables import Warehouse

MIN_CONFIDENCE = 0.65

_NORMALIZED_TITLE = lower_ascii(
    r"regexp_replace(concat(' ', coalesce(display_name, ''), ' '), r'\P{L}+', ' ')"
)


class EnglishDetector(TokenClassifier):
    """Naive Bayes over the character trigrams of the whole title.

    Training is a single counting pass and is robust to a few incorrect language labels.
    """

    name = "english_titles"
    model_type = NaiveBayesModel
    tokens = f"regexp_extract_all({_NORMALIZED_TITLE}, '(?=(...)).', 1)"
    slots = 1 << 15

    @classmethod
    def train(cls, works: DataFrame) -> Self:
        labelled = repartition_if_small(
            works.select("id", "display_name", "lang").dropna()
        )
        return cls(
            NaiveBayes(smoothing=0.1).fit(
                cls.examples(labelled, "lang = 'en'", classes=2)
            )
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``confidence`` and ``is_english``. A title without letters has confidence 0."""
        confidence = r"if(display_name RLIKE r'\p{L}', beliefs[1], 0)"
        scored = self.beliefs(repartition_if_small(df)).selectExpr(
            "* EXCEPT (beliefs)", f"{confidence} AS confidence"
        )
        return scored.selectExpr("*", f"confidence >= {MIN_CONFIDENCE}D AS is_english")

    def quality(self, works: DataFrame) -> dict[str, float | None]:
        """Compute recall for the held-out English and non-English titles."""
        held_out = works.where(
            f"{IS_HELD_OUT} AND display_name IS NOT NULL AND lang IS NOT NULL"
        )
        summary = self.score(held_out.select("display_name", "lang")).agg(
            *named_aggregates(
                works="count(*)",
                english_recall="avg(int(is_english)) FILTER (WHERE lang = 'en')",
                other_recall="avg(int(NOT is_english)) FILTER (WHERE lang <> 'en')",
            )
        )
        return summary.first().asDict()


def english_title_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the detector, then score every title in the catalog with the saved model."""
    works = Inputs(spark, data_dir).works
    warehouse = Warehouse.scratch(spark)
    detector = EnglishDetector.retrain(works, warehouse)
    scored = detector.score(works.select("id", "display_name"))
    return scored.selectExpr(
        "id", f"{IS_HELD_OUT} AS held_out", "confidence", "is_english"
    )
