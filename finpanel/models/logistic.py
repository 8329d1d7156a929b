"""L2-regularised logistic regression by Newton's method, with one pass over the samples per iteration.

After robust scaling, financial features still have tails that span nine orders of magnitude. Spark ML's
quasi-Newton solver needs several hundred passes on them, while Newton's method is scale-invariant
and needs one or two dozen. The trade-off is that each task computes a features x features Hessian.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from finpanel.models.base import Classifier
from finpanel.models.shards import (
    Shard,
    ShardedDataset,
    TargetStats,
    ModelTerms,
    TrainingSet,
)
from finpanel.workers import register_pickle_by_value, to_matrix

_SHARD_ROWS = 4096
# A fit has converged when the predicted decrease from a full Newton step is below this fraction of the objective.
_TOLERANCE = 1e-10
# Keeps the equilibrated Hessian invertible when features are collinear.
_DAMPING = 1e-12

# Maps (model index, margins, labels) to the per-sample loss and its first and second derivatives.
LossFunction = Callable[[int, np.ndarray, np.ndarray], tuple[np.ndarray, ...]]
# Maps a shard's stored matrix to the feature matrix used for fitting.
FeatureExpansion = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LogisticClassifier(Classifier):
    """A fitted logistic regression model and the number of iterations used to fit it."""

    weights: list[float]
    intercept: float
    iterations: int

    def with_probability(self, samples: DataFrame) -> DataFrame:
        weights_sql = f"array({', '.join(f'{weight!r}D' for weight in self.weights)})"
        terms_sql = (
            f"zip_with(features, {weights_sql}, (value, weight) -> value * weight)"
        )
        margin_sql = f"aggregate({terms_sql}, {self.intercept!r}D, (total, term) -> total + term)"
        return samples.withColumn("probability", expr(f"1 / (1 + exp(-{margin_sql}))"))


def _log_loss(
    model: int, margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    pos_loss = np.logaddexp(0, -margins)
    neg_loss = np.logaddexp(0, margins)
    gradients = np.where(labels == 1, -np.exp(-neg_loss), np.exp(-pos_loss))
    return (
        np.where(labels == 1, pos_loss, neg_loss),
        gradients,
        np.exp(-neg_loss - pos_loss),
    )


def _compute_loss_derivatives(
    name: str, loss: LossFunction, expand: FeatureExpansion, shards: Iterable[Shard]
) -> ModelTerms:
    """Yield the summed loss, gradient and Hessian as one flat array for each shard and model."""
    for shard in shards:
        matrices = {
            key: expand(shard.arrays[key])
            for key in {name.format(model=model) for model in shard.states}
        }
        for model, weights in shard.states.items():
            rows, labels = shard.samples_of(model)
            inputs = np.column_stack(
                [matrices[name.format(model=model)][rows], np.ones(len(rows))]
            )
            losses, gradients, hessians = loss(model, inputs @ weights, labels)
            yield model, np.concatenate(
                [
                    [losses.sum()],
                    gradients @ inputs,
                    ((inputs.T * hessians) @ inputs).ravel(),
                ]
            )


class _OptimizerState:
    """Newton solver state for one model: the best coefficients so far (intercept last) and the next trial step."""

    def __init__(self, num_features: int, positive_rate: float, c: float):
        self.penalty = np.append(np.full(num_features, 1 / c), 0)
        self.point = np.append(
            np.zeros(num_features), math.log(positive_rate / (1 - positive_rate))
        )
        self.step = np.zeros(num_features + 1)
        self.objective = self.promise = math.inf
        self.iterations = 0

    @property
    def converged(self) -> bool:
        return self.iterations > 0 and self.promise <= _TOLERANCE * max(
            self.objective, 1
        )

    def advance(self, derivatives: np.ndarray) -> None:
        """Accept the trial step and compute the next one if the objective decreased; otherwise halve the step."""
        self.iterations += 1
        trial_point = self.point + self.step
        num_params = len(self.point)
        objective = derivatives[0] + self.penalty @ np.square(trial_point) / 2
        if not objective < self.objective:
            self.step, self.promise = self.step / 2, self.promise / 2
            return
        gradient = derivatives[1 : num_params + 1] + self.penalty * trial_point
        hessian = derivatives[num_params + 1 :].reshape(
            num_params, num_params
        ) + np.diag(self.penalty)
        scale = 1 / np.sqrt(np.diag(hessian))
        equilibrated = hessian * scale * scale[:, None] + _DAMPING * np.eye(num_params)
        self.step = -scale * np.linalg.solve(equilibrated, scale * gradient)
        self.point, self.objective, self.promise = (
            trial_point,
            objective,
            -gradient @ self.step / 2,
        )


def fit_linear_models(
    shards: ShardedDataset,
    array_name: str,
    num_features: int,
    targets: Mapping[int, TargetStats],
    c: float,
    max_iter: int,
    loss: LossFunction = _log_loss,
    expand: FeatureExpansion = np.asarray,
) -> dict[int, LogisticClassifier]:
    """Fit one model per target on the shard array ``array_name``, which may contain a ``{model}`` placeholder.

    ``expand`` recomputes the ``num_features`` features from that array on every pass to avoid storing them.
    """
    states = {
        model: _OptimizerState(num_features, target.mean, c)
        for model, target in targets.items()
    }
    for _ in range(max_iter):
        trial_points = {
            model: state.point + state.step
            for model, state in states.items()
            if not state.converged
        }
        if not trial_points:
            break
        sums = shards.total(
            partial(_compute_loss_derivatives, array_name, loss, expand),
            trial_points,
            8 * (num_features + 2) ** 2,
        )
        for model, derivatives in sums.items():
            states[model].advance(derivatives)
    return {
        model: LogisticClassifier(
            state.point[:-1].tolist(), float(state.point[-1]), state.iterations
        )
        for model, state in states.items()
    }


def fit_logistic(
    training: TrainingSet, c: float = 0.001, max_iter: int = 2000
) -> dict[int, Classifier]:
    """Fit one model per target, minimising ``c`` times the summed log loss plus half the squared L2 norm of the weights."""
    with training.pack("features", to_matrix, _SHARD_ROWS) as shards:
        return fit_linear_models(
            shards, "inputs", training.width, training.learnable(), c, max_iter
        )


register_pickle_by_value(__name__)
