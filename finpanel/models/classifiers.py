"""Registry of binary classifiers, with helpers to fit them by name and generate predictions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from finpanel.models.base import Classifier, ConstantClassifier, with_prediction
from finpanel.models.boosting import (
    BoostedTrees,
    fit_boosted_trees,
    predict_tree_probabilities,
)
from finpanel.models.logistic import fit_logistic
from finpanel.models.neighbors import nearest_neighbors
from finpanel.models.perceptron import fit_perceptron
from finpanel.models.shards import TrainingSet, with_targets
from finpanel.models.svm import fit_kernel_svm
from finpanel.operators.sets import stack
from finpanel.scenarios import require_one_of
from finpanel.schemas import PANEL_KEY
from finpanel.storage import read_json, write_json, write_table


@dataclass(frozen=True)
class NeighborClassifier(Classifier):
    """A k-nearest-neighbours classifier using majority vote."""

    training: DataFrame
    neighbors: int

    def with_probability(self, samples: DataFrame) -> DataFrame:
        """Add ``probability`` and ``last_distance``, the distance to the farthest of the k neighbours."""
        pairs_df = nearest_neighbors(
            samples,
            self.training,
            self.neighbors,
            query_keys=PANEL_KEY,
            neighbor_columns=[*PANEL_KEY, "label"],
        )
        votes_df = pairs_df.groupBy("query").agg(
            avg("neighbor.label").alias("probability"),
            F.max("distance").alias("last_distance"),
        )
        return samples.join(
            votes_df.select("query.*", "probability", "last_distance"), list(PANEL_KEY)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        write_json(spark, f"{folder}/model.json", {"neighbors": self.neighbors})
        write_table(self.training, f"{folder}/training")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NeighborClassifier:
        return cls(
            spark.read.parquet(f"{folder}/training"),
            **read_json(spark, f"{folder}/model.json"),
        )


def _fit_knn(training: TrainingSet, neighbors: int = 5) -> dict[int, Classifier]:
    def get_labelled_samples(model_id: int) -> DataFrame:
        samples = training.rows.selectExpr(
            *PANEL_KEY, f"int(targets[{model_id}]) AS label", "features"
        )
        return samples.filter("label IS NOT NULL")

    return {
        model_id: NeighborClassifier(get_labelled_samples(model_id), neighbors)
        for model_id in training.learnable()
    }


CLASSIFIERS = {
    "logistic": fit_logistic,
    "knn": _fit_knn,
    "svm": fit_kernel_svm,
    "trees": fit_boosted_trees,
    "mlp": fit_perceptron,
}


def fit_classifiers(
    kind: str, training: TrainingSet, **hyperparams
) -> list[Classifier]:
    """Fit one classifier of the given ``kind`` per target, with ``hyperparams`` overriding its defaults.

    A single-class target gets a constant model that predicts that class; a target with no samples predicts 0.
    """
    require_one_of("model type", kind, CLASSIFIERS)
    fitted = CLASSIFIERS[kind](training, **hyperparams) if training.learnable() else {}
    fallbacks = [ConstantClassifier(int(target.mean)) for target in training.targets]
    return [
        fitted.get(model_id, fallback) for model_id, fallback in enumerate(fallbacks)
    ]


def predict_targets(models: Sequence[Classifier], df: DataFrame) -> DataFrame:
    """Score each model on the rows where its element of ``targets`` is non-null.

    The output includes the model's index as ``model`` and the target value as ``label``.
    """

    def predict(model_id: int, model: Classifier) -> DataFrame:
        samples = df.selectExpr(
            *PANEL_KEY,
            f"{model_id} AS model",
            f"targets[{model_id}] AS label",
            "features",
        )
        return model.predict(samples.filter("label IS NOT NULL"))

    tree_models = {
        model_id: model
        for model_id, model in enumerate(models)
        if isinstance(model, BoostedTrees)
    }
    non_tree_dfs = [
        predict(model_id, model)
        for model_id, model in enumerate(models)
        if model_id not in tree_models
    ]
    return stack(
        [*non_tree_dfs, _predict_tree_models(tree_models, df)]
        if tree_models
        else non_tree_dfs
    )


def _predict_tree_models(
    models: Mapping[int, BoostedTrees], df: DataFrame
) -> DataFrame:
    """Score all tree models in a single scan, since sending a vector to the UDF costs more than scoring it."""
    scored_df = df.select(
        *PANEL_KEY,
        "targets",
        predict_tree_probabilities(list(models.values())).alias("chances"),
    )
    struct_exprs = ", ".join(
        f"struct({model_id} AS model, targets[{model_id}] AS label, chances[{i}] AS probability)"
        for i, model_id in enumerate(models)
    )
    return with_prediction(
        scored_df.selectExpr(*PANEL_KEY, f"inline(array({struct_exprs}))").filter(
            "label IS NOT NULL"
        )
    )


def to_training_set(samples: DataFrame) -> TrainingSet:
    """Convert samples with the panel key, ``features`` and ``label`` into a single-target training set."""
    return TrainingSet.of(with_targets(samples, ["label"]), models=1)
