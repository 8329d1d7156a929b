"""Base class and shared helpers for binary classifiers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from finpanel.storage import read_json, write_json

DECISION_THRESHOLD = 0.5


class Classifier(ABC):
    """A fitted model that predicts a 0/1 label from ``features``. Subclasses must be dataclasses."""

    @abstractmethod
    def with_probability(self, samples: DataFrame) -> DataFrame:
        """Add a ``probability`` column for the positive class."""

    def predict(self, samples: DataFrame) -> DataFrame:
        """Add ``probability`` and the 0/1 ``prediction``, and drop ``features``."""
        return with_prediction(self.with_probability(samples).drop("features"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``."""
        write_json(spark, f"{folder}/model.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(**read_json(spark, f"{folder}/model.json"))


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column: 1 where ``probability`` exceeds ``DECISION_THRESHOLD``, otherwise 0."""
    return scored_df.withColumn(
        "prediction", (col("probability") > DECISION_THRESHOLD).cast("int")
    )


@dataclass(frozen=True)
class ConstantClassifier(Classifier):
    """A model that always predicts ``label``, used when the training data is empty or has only one class."""

    label: int

    def with_probability(self, samples: DataFrame) -> DataFrame:
        return samples.withColumn("probability", lit(float(self.label)))
