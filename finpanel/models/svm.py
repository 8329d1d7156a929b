"""A support vector classifier with an RBF kernel and calibrated probabilities.

The kernel is approximated with random Fourier features (Rahimi and Recht, 2007). With the squared hinge loss,
Newton's method then converges in about ten passes (Keerthi and DeCoste, 2005), far fewer than a
quasi-Newton solver needs with the standard hinge loss.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from finpanel.models.base import Classifier
from finpanel.models.logistic import FeatureExpansion, fit_linear_models
from finpanel.models.shards import Shard, TrainingSet
from finpanel.workers import register_pickle_by_value, sigmoid, to_matrix

_SEED = 42
_SHARD_ROWS = 2048
_CALIBRATION_C = 100.0


@dataclass(frozen=True)
class KernelSvm(Classifier):
    """A linear model over Fourier features, calibrated so that its score is the log-odds of label 1."""

    gamma: float
    clip: float
    weights: list[float]
    intercept: float
    iterations: int

    def with_probability(self, samples_df: DataFrame) -> DataFrame:
        project = partial(fourier_features, len(self.weights), self.gamma, self.clip)
        weights = np.array(self.weights)
        intercept = self.intercept

        def predict_probability(vectors: pa.Array) -> pa.Array:
            return pa.array(sigmoid(project(vectors) @ weights + intercept))

        return samples_df.withColumn(
            "probability", arrow_udf(predict_probability, "double")("features")
        )


def fourier_features(
    components: int, gamma: float, clip: float, vectors: pa.Array
) -> np.ndarray:
    """Compute random Fourier features whose dot products approximate the RBF kernel ``exp(-gamma |x - y|^2)``.

    Input values are first clipped to ``[-clip, clip]``.
    """
    return _project(components, gamma, clip, to_matrix(vectors))


def _project(
    components: int, gamma: float, clip: float, matrix: np.ndarray
) -> np.ndarray:
    inputs = np.clip(matrix, -clip, clip)
    rng = np.random.RandomState(_SEED)
    phases = rng.uniform(0, 2 * np.pi, components)
    frequencies = rng.normal(0, math.sqrt(2 * gamma), (inputs.shape[1], components))
    return math.sqrt(2 / components) * np.cos(inputs @ frequencies + phases)


def fit_kernel_svm(
    training: TrainingSet,
    c: float = 1.0,
    gamma: float | None = None,
    components: int = 512,
    balanced: bool = True,
    max_iter: int = 1000,
    clip: float = 3.0,
) -> dict[int, Classifier]:
    """Fit one SVM per trainable target and calibrate it with non-decreasing Platt scaling (Platt, 1999)."""
    gamma, targets = gamma or 1 / training.width, training.learnable()
    positive_rates = {
        model: target.mean if balanced else 0.5 for model, target in targets.items()
    }
    # Fourier features are several times larger than the input vectors, so compute them per task instead of storing them.
    project = partial(_project, components, gamma, clip)
    loss_fn = partial(_squared_hinge_loss, positive_rates)
    with training.pack("features", to_matrix, _SHARD_ROWS) as shards:
        svms = fit_linear_models(
            shards, "inputs", components, targets, c, max_iter, loss_fn, project
        )
        shards.update(
            partial(_replace_inputs_with_margins, project),
            {model: svm.weights for model, svm in svms.items()},
        )
        calibrators = fit_linear_models(
            shards, "margins_{model}", 1, targets, _CALIBRATION_C, max_iter
        )

    def build_calibrated_svm(model: int) -> KernelSvm:
        slope, intercept, positive_rate = (
            calibrators[model].weights[0],
            calibrators[model].intercept,
            targets[model].mean,
        )
        if slope < 0:
            slope, intercept = 0.0, math.log(positive_rate / (1 - positive_rate))
        weights = [slope * weight for weight in svms[model].weights]
        return KernelSvm(gamma, clip, weights, intercept, svms[model].iterations)

    return {model: build_calibrated_svm(model) for model in targets}


def _squared_hinge_loss(
    positive_rates: Mapping[int, float],
    model: int,
    margins: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, ...]:
    signs = 2 * labels - 1
    weights = 0.5 / np.where(
        labels == 1, positive_rates[model], 1 - positive_rates[model]
    )
    slack = np.maximum(1 - signs * margins, 0)
    # A small floor on the Hessian keeps the intercept well defined when no sample violates the margin.
    return (
        weights * slack**2,
        -2 * weights * signs * slack,
        2 * weights * np.maximum(slack > 0, 1e-12),
    )


def _replace_inputs_with_margins(project: FeatureExpansion, shard: Shard) -> dict:
    features = project(shard.arrays["inputs"])
    margins = {
        f"margins_{model}": features @ np.c_[weights]
        for model, weights in shard.states.items()
    }
    return {"inputs": None, **margins}


register_pickle_by_value(__name__)
