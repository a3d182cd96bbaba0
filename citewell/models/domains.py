"""Predict the domain of works that have no topic yet."""

from typing import Self

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession

from citewell.functions.sql import array_of, is_in, named_aggregates
from citewell.functions.text import lower_ascii
from citewell.functions.works import DOMAIN, MAIN_DOMAINS
from citewell.models.training import IS_HELD_OUT, TokenClassifier
from citewell.sources.inputs import Inputs
from citewell.sources.tables import Warehouse

_HAS_LABEL = is_in(DOMAIN, MAIN_DOMAINS)


def _distinct_words(text: str) -> str:
    return rf"array_distinct(regexp_extract_all({lower_ascii(text)}, r'[\p{{L}}\p{{N}}]{{2,}}', 0))"


class DomainClassifier(TokenClassifier):
    """Naive Bayes over title and keyword tokens; a token that appears in both counts twice."""

    name = "domains"
    model_type = NaiveBayesModel
    tokens = "concat({}, {})".format(
        _distinct_words("coalesce(display_name, '')"),
        _distinct_words("concat_ws(' ', keywords.display_name)"),
    )
    slots = 1 << 16

    @classmethod
    def train(cls, works: DataFrame) -> Self:
        label_expr = f"array_position({array_of(MAIN_DOMAINS)}, {DOMAIN}) - 1"
        examples = cls.examples(works.where(_HAS_LABEL), label_expr, len(MAIN_DOMAINS))
        return cls(NaiveBayes(smoothing=0.1).fit(examples))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the most likely ``predicted_domain`` and its probability as ``confidence``."""
        argmax_expr = "int(array_position(beliefs, array_max(beliefs)))"
        return self.beliefs(df).selectExpr(
            "* EXCEPT (beliefs)",
            f"element_at({array_of(MAIN_DOMAINS)}, {argmax_expr}) AS predicted_domain",
            "array_max(beliefs) AS confidence",
        )

    def quality(self, works: DataFrame) -> dict[str, float | None]:
        """Compute accuracy on the held-out works."""
        summary = self.score(works.where(f"{_HAS_LABEL} AND {IS_HELD_OUT}")).agg(
            *named_aggregates(
                works="count(*)", accuracy=f"avg(int(predicted_domain = {DOMAIN}))"
            )
        )
        return summary.first().asDict()


def fill_unknown_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, then score the held-out works and those without a domain."""
    works = Inputs(spark, data_dir).works
    warehouse = Warehouse.scratch(spark)
    classifier = DomainClassifier.retrain(works, warehouse)
    scored = classifier.score(
        works.where(f"{DOMAIN} IS NULL OR {_HAS_LABEL} AND {IS_HELD_OUT}")
    )
    return scored.selectExpr(
        "id", f"{DOMAIN} IS NOT NULL AS held_out", "predicted_domain", "confidence"
    )
