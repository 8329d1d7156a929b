"""A Spark ML multilayer perceptron, fitted by L-BFGS with one pass over the packed samples per step.

Spark ML's built-in solver restacks and recaches the samples after every early-stopping check, and without
native BLAS its matrix multiplication is several times slower than running NumPy inside the tasks.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from finpanel.models.base import Classifier
from finpanel.models.shards import (
    Shard,
    ShardedDataset,
    TargetStats,
    ModelTerms,
    TrainingSet,
)
from finpanel.schemas import SHARE_KEY
from finpanel.session import run_concurrently
from finpanel.storage import read_json, write_json
from finpanel.workers import register_pickle_by_value, sigmoid, to_matrix

SEED = 42

_SHARD_ROWS = 8192
_BATCH_SIZE = 512
# L-BFGS history size, maximum step halvings per line search, and required fraction of the predicted decrease.
_LBFGS_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_STEPS = 20
_ARMIJO_CONSTANT = 1e-4
_TOLERANCE = 1e-6
# Securities are hashed into buckets. One bucket is held out, and its loss is evaluated every few iterations.
_VALIDATION_BUCKETS = 10
_VALIDATION_INTERVAL = 15
_MIN_IMPROVEMENT = 1e-4


@dataclass(frozen=True)
class Perceptron(Classifier):
    """A fitted multilayer perceptron whose input features are clipped to ``[-clip, clip]``."""

    clip: float
    network: MultilayerPerceptronClassificationModel

    def with_probability(self, samples: DataFrame) -> DataFrame:
        scored = self.network.transform(
            samples.select("*", _to_clipped_vector(self.clip))
        )
        return scored.select(
            *samples.columns, vector_to_array("_classes")[1].alias("probability")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        write_json(spark, f"{folder}/model.json", {"clip": self.clip})
        self.network.save(f"{folder}/network")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Perceptron:
        network = MultilayerPerceptronClassificationModel.load(f"{folder}/network")
        return cls(network=network, **read_json(spark, f"{folder}/model.json"))


def _to_clipped_vector(clip: float) -> Column:
    return array_to_vector(
        expr(f"transform(features, x -> greatest(least(x, {clip}D), -{clip}D))")
    ).alias("_vector")


def _to_clipped_matrix(clip: float, vectors: pa.ChunkedArray) -> np.ndarray:
    return np.clip(to_matrix(vectors), -clip, clip).astype(np.float32)


def _compute_loss_and_gradient(
    layers: Sequence[int], weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
):
    """Return the summed log loss followed by its gradient. As in Spark ML, each layer stores weights, then biases."""
    layer_ends = np.cumsum(
        [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(layers)]
    )
    matrices = [
        params.reshape(-1, fan_out)
        for params, fan_out in zip(np.split(weights, layer_ends[:-1]), layers[1:])
    ]
    activations = [inputs]
    for matrix in matrices[:-1]:
        activations.append(sigmoid(activations[-1] @ matrix[:-1] + matrix[-1]))
    logit_weights = matrices[-1][:, 1] - matrices[-1][:, 0]
    margins = activations[-1] @ logit_weights[:-1] + logit_weights[-1]
    errors = sigmoid(margins) - labels
    deltas = np.column_stack([-errors, errors])
    gradients = []
    for matrix, layer_input in zip(matrices[::-1], activations[::-1]):
        gradients[:0] = (layer_input.T @ deltas).ravel(), deltas.sum(axis=0)
        if layer_input is not inputs:
            deltas = deltas @ matrix[:-1].T * layer_input * (1 - layer_input)
    return np.concatenate(
        [[np.logaddexp(0, (1 - 2 * labels) * margins, dtype=float).sum()], *gradients]
    )


def _sum_losses(
    layers: Sequence[int], lots: range, shards: Iterable[Shard]
) -> ModelTerms:
    """Yield the sample count, summed loss and gradient per model and batch, for samples in the hash buckets ``lots``."""
    for shard in shards:
        for model, weights in shard.states.items():
            rows = shard.samples_of(model)[0]
            targets = shard.targets_of(model)
            rows = rows[
                np.isin(shard.arrays["shares"][rows] % _VALIDATION_BUCKETS, lots)
            ]
            for batch_rows in np.split(
                rows, range(_BATCH_SIZE, len(rows), _BATCH_SIZE)
            ):
                sums = _compute_loss_and_gradient(
                    layers,
                    weights,
                    shard.arrays["inputs"][batch_rows],
                    targets[batch_rows],
                )
                yield model, np.append(len(batch_rows), sums)


def _direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS direction by two-loop recursion over past (step, gradient change) pairs (Nocedal, 1980)."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple], point: np.ndarray, iterations: int
) -> np.ndarray:
    """Run L-BFGS from ``point`` and return the final iterate. ``objective`` returns the loss and its gradient."""
    (loss, gradient), history = objective(point), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(iterations):
        if np.linalg.norm(gradient) <= _TOLERANCE * loss:
            break
        step = _direction(gradient, history)
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            new_loss, new_gradient = objective(point + step)
            if new_loss <= loss + _ARMIJO_CONSTANT * (gradient @ step):
                break
            step = step / 2
        else:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        loss = new_loss
        gradient = new_gradient
    return point


def _train_with_early_stopping(
    total: Callable,
    weights: np.ndarray,
    *,
    fitted_on: range,
    watched: range,
    max_iter: int,
    patience: int,
) -> np.ndarray:
    """Train on the ``fitted_on`` buckets and return the weights with the lowest loss on the ``watched`` buckets.

    ``total`` returns the sample count, summed loss and gradient for the given buckets and weights.
    """

    def compute_mean_loss(lots: range, point: np.ndarray) -> tuple[float, np.ndarray]:
        sums = total(lots, point.astype(np.float32))
        return sums[1] / sums[0], sums[2:] / sums[0]

    best_weights = weights
    best_loss = math.inf
    checks_since_best = 0
    for iteration in range(0, max_iter, _VALIDATION_INTERVAL):
        weights = _minimize_lbfgs(
            partial(compute_mean_loss, fitted_on),
            weights,
            min(_VALIDATION_INTERVAL, max_iter - iteration),
        )
        loss = compute_mean_loss(watched, weights)[0]
        checks_since_best = checks_since_best + 1
        if loss < best_loss - _MIN_IMPROVEMENT:
            best_weights = weights
            best_loss = loss
            checks_since_best = 0
        if checks_since_best == patience:
            break
    return best_weights


def _train_in_single_task(
    train: Callable, layers: Sequence[int], shards: Iterable[Shard]
) -> ModelTerms:
    """Run the whole training loop inside one task that holds all the samples, avoiding a Spark job per pass."""
    local_shards = [shard for shard in shards if shard.states]

    def aggregate_losses(model: int, lots: range, weights: np.ndarray) -> np.ndarray:
        updated_shards = (
            shard._replace(states={model: weights}) for shard in local_shards
        )
        return sum(term for _, term in _sum_losses(layers, lots, updated_shards))

    for model, weights in local_shards[0].states.items() if local_shards else ():
        yield model, train(partial(aggregate_losses, model), weights)


def fit_perceptron(
    training: TrainingSet,
    hidden: Sequence[int] = (100,),
    max_iter: int = 1000,
    patience: int = 2,
    clip: float = 3.0,
) -> dict[int, Classifier]:
    """Fit one feed-forward network per target, using log loss and early stopping.

    Training stops after ``patience`` consecutive checks without improvement on the held-out securities, and the
    best weights are kept. If there are too few securities for a validation split, the training loss is monitored.
    """
    layers = [training.width, *hidden, 2]
    column_params = {
        "featuresCol": "_vector",
        "probabilityCol": "_classes",
        "predictionCol": "",
        "rawPredictionCol": "",
    }
    validation_df = training.rows.filter(
        pmod(xxhash64(*SHARE_KEY), lit(_VALIDATION_BUCKETS)) == 0
    )
    # Spark ML only creates a model through fit(). With maxIter=0 it keeps the initial weights regardless of the data.
    dummy_df = training.rows.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"array_repeat(0D, {training.width}) AS features"
    )
    dummy_df = dummy_df.select(_to_clipped_vector(clip), lit(0.0).alias("label"))

    def fit_target(
        shards: ShardedDataset, model: int, target: TargetStats
    ) -> Perceptron:
        def aggregate_losses(lots: range, weights: np.ndarray) -> np.ndarray:
            return shards.total(
                partial(_sum_losses, layers, lots), {model: weights}, 8 * len(weights)
            )[model]

        train_buckets = range(1, _VALIDATION_BUCKETS)
        validation_buckets = range(1)
        if validation_df.filter(f"targets[{model}] IS NOT NULL").count() in (
            0,
            target.samples,
        ):
            train_buckets = validation_buckets = range(_VALIDATION_BUCKETS)
        estimator = MultilayerPerceptronClassifier(
            layers=layers, seed=SEED, maxIter=0, **column_params
        )
        initial_weights = estimator.fit(dummy_df).weights.toArray()
        train = partial(
            _train_with_early_stopping,
            fitted_on=train_buckets,
            watched=validation_buckets,
            max_iter=max_iter,
            patience=patience,
        )
        if shards.parts == 1:
            best_weights = shards.total(
                partial(_train_in_single_task, train, layers),
                {model: initial_weights},
                initial_weights.nbytes,
            )[model]
        else:
            best_weights = train(aggregate_losses, initial_weights)
        return Perceptron(
            clip, estimator.setInitialWeights(Vectors.dense(best_weights)).fit(dummy_df)
        )

    targets = training.learnable()
    with training.pack(
        "features", partial(_to_clipped_matrix, clip), _SHARD_ROWS
    ) as shards:
        fit_jobs = [partial(fit_target, shards, *item) for item in targets.items()]
        return dict(
            zip(targets, run_concurrently(training.rows.sparkSession, fit_jobs))
        )


register_pickle_by_value(__name__)
