"""Predict which works will reach a high impact score, before they have any citations."""

from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.functions.sql import named_aggregates
from citewell.functions.works import DOMAIN, FIELD, IMPACT
from citewell.models.training import IS_HELD_OUT, TokenClassifier
from citewell.sources.inputs import Inputs
from citewell.sources.tables import Warehouse

HIGH_IMPACT_THRESHOLD = 2

_HAS_LABEL = f"{IMPACT} IS NOT NULL"
_IS_HIGH_IMPACT = f"fwci >= {HIGH_IMPACT_THRESHOLD}"
_SCORE_BINS = 10_000

# Features available at publication time. Lengths and counts are binned on a log scale.
_FEATURE_EXPRS = {
    "type": "type",
    "open": "is_oa",
    "lang": "lang",
    "domain": DOMAIN,
    "field": FIELD,
    "period": "year(publication_date) DIV 5",
    "title": "floor(log2(1 + length(display_name)))",
    "keywords": "floor(log2(1 + array_size(keywords)))",
    "authors": "floor(1.5 * log2(1 + array_size(authorships)))",
    "references": "floor(log2(1 + array_size(referenced_works)))",
}


class ImpactModel(TokenClassifier):
    """Logistic regression over a work's metadata features that outputs a calibrated probability."""

    name = "high_impact"
    model_type = LogisticRegressionModel
    tokens = "array({})".format(
        ", ".join(
            f"concat_ws('=', '{feature}', string({expr}))"
            for feature, expr in _FEATURE_EXPRS.items()
        )
    )
    slots = 1 << 13

    @classmethod
    def train(cls, works: DataFrame) -> Self:
        estimator = LogisticRegression(regParam=0.03, maxIter=30, tol=1e-4)
        return cls(
            estimator.fit(
                cls.examples(works.where(_HAS_LABEL), _IS_HIGH_IMPACT, classes=2)
            )
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of a high impact score."""
        return self.beliefs(df).selectExpr(
            "* EXCEPT (beliefs)", "beliefs[1] AS probability"
        )

    def quality(self, works: DataFrame) -> dict[str, float | None]:
        """Compute ``auc`` and calibration metrics from a fixed-size histogram of the held-out scores."""
        bins = (
            self.score(works.where(f"{_HAS_LABEL} AND {IS_HELD_OUT}"))
            .groupBy(F.expr(f"floor(probability * {_SCORE_BINS}) AS bin"))
            .agg(
                *named_aggregates(
                    high=f"double(count_if({_IS_HIGH_IMPACT}))",
                    other=f"double(count_if(NOT {_IS_HIGH_IMPACT}))",
                    expected="sum(probability)",
                )
            )
        )
        summary = bins.selectExpr(
            "*", "sum(other) OVER (ORDER BY bin) - other / 2 AS outscored"
        ).agg(
            *named_aggregates(
                works="sum(high + other)",
                auc="try_divide(sum(high * outscored), sum(high) * sum(other))",
                share_high="sum(high) / sum(high + other)",
                mean_probability="sum(expected) / sum(high + other)",
            )
        )
        return summary.first().asDict()


def predict_high_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, then score the held-out works and those without an impact score."""
    works = Inputs(spark, data_dir).works
    warehouse = Warehouse.scratch(spark)
    model = ImpactModel.retrain(works, warehouse)
    scored = model.score(works.where(f"NOT {_HAS_LABEL} OR {IS_HELD_OUT}"))
    return scored.selectExpr("id", f"{_HAS_LABEL} AS held_out", "probability")
