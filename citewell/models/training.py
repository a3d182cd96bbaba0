"""Shared code for the supervised models: the held-out split, persistence and evaluation metrics."""

import logging
from abc import ABC, abstractmethod
from typing import ClassVar, Self

from pyspark.ml import Model
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from citewell.sources.control import create_literal_df
from citewell.sources.tables import TableSpec, Warehouse

log = logging.getLogger(__name__)

IS_HELD_OUT = "(right(id, 1) IN ('0', '5'))"

MODEL_QUALITY = TableSpec(
    "model_quality",
    "model string, measure string, value double",
    partition_by="model",
    few_rows=True,
)


class TokenClassifier(ABC):
    """A persisted MLlib classifier over hashed tokens, extracted from each row by the ``tokens`` SQL expression."""

    name: ClassVar[str]
    model_type: ClassVar[type[Model]]
    tokens: ClassVar[str]
    slots: ClassVar[int]

    def __init__(self, model: Model):
        self.model = model

    @classmethod
    @abstractmethod
    def train(cls, works: DataFrame) -> Self:
        """Train on the works that are not held out."""

    @abstractmethod
    def quality(self, works: DataFrame) -> dict[str, float | None]:
        """Return evaluation metrics on the held-out works, keyed by name."""

    @classmethod
    def _hashed(cls, df: DataFrame) -> DataFrame:
        return HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=cls.slots
        ).transform(df)

    @classmethod
    def examples(cls, labelled: DataFrame, label_expr: str, classes: int) -> DataFrame:
        """Build the training set of labels and features, excluding held-out works.

        One example without tokens is added per class, so that classes with no works are still represented.
        """
        train_df = labelled.where(f"NOT {IS_HELD_OUT}").selectExpr(
            f"double({label_expr}) AS label", f"{cls.tokens} AS tokens"
        )
        placeholder_df = create_literal_df(
            labelled.sparkSession,
            ((label, []) for label in range(classes)),
            "label double, tokens array<string>",
        )
        return cls._hashed(train_df.union(placeholder_df)).drop("tokens")

    def beliefs(self, df: DataFrame) -> DataFrame:
        """Add ``beliefs``, an array of class probabilities."""
        scored = self.model.transform(
            self._hashed(df.selectExpr("*", f"{self.tokens} AS tokens"))
        )
        return scored.select(
            *df.columns, vector_to_array("probability").alias("beliefs")
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> Self:
        """Load the most recently saved model from the warehouse."""
        return cls(cls.model_type.load(cls._path(warehouse)))

    @classmethod
    def retrain(cls, works: DataFrame, warehouse: Warehouse) -> Self:
        """Train and overwrite the saved model, then reload it, record its metrics and return it."""
        cls.train(works).model.write().overwrite().save(cls._path(warehouse))
        classifier = cls.load(warehouse)
        classifier._report(works, warehouse)
        return classifier

    @classmethod
    def _path(cls, warehouse: Warehouse) -> str:
        return (warehouse.folder / "models" / cls.name).path

    def _report(self, works: DataFrame, warehouse: Warehouse) -> None:
        metrics = self.quality(works)
        log.info("held-out quality of %s: %s", self.name, metrics)
        rows = ((self.name, metric, value) for metric, value in metrics.items())
        warehouse.table(MODEL_QUALITY).replace_partitions(
            create_literal_df(warehouse.spark, rows, MODEL_QUALITY.schema), [self.name]
        )
