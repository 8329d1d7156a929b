"""Test classifiers against reference implementations, on synthetic signals, and on held-out tickers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from finpanel.models.base import ConstantClassifier
from finpanel.models.classifiers import fit_classifiers, to_training_set
from finpanel.models.preprocessor import Preprocessor
from finpanel.models.shards import COLLECT_LIMIT_SETTING, TrainingSet, with_targets
from finpanel.models.svm import fourier_features
from finpanel.session import create_small_dataframe
from finpanel.workers import sigmoid, to_matrix, to_arrow_list_array
from tests.helpers import settings

NO_FEATURES = Preprocessor((), (), (), ())


def samples(spark, inputs, labels):
    rows = [
        (n // 10, "T", n % 10, int(label), row)
        for n, (label, row) in enumerate(zip(labels, inputs))
    ]
    return create_small_dataframe(
        spark,
        rows,
        "cik bigint, ticker string, row_no int, label int, features array<double>",
    )


def probabilities(model, samples_df) -> np.ndarray:
    return np.array(
        [
            row.probability
            for row in model.predict(samples_df).orderBy("cik", "row_no").collect()
        ]
    )


def test_total_aggregates_all_shards_on_driver_or_executors(spark):
    inputs = np.arange(3000.0).reshape(-1, 2)
    samples_df = with_targets(
        samples(spark, inputs, np.ones(1500)), ["label", "IF(row_no = 0, 1, NULL)"]
    )
    training = TrainingSet.of(samples_df, 2)

    def sum_columns(partition_shards):
        for shard in partition_shards:
            for model_id, factor in shard.states.items():
                yield model_id, factor * shard.arrays["inputs"][
                    shard.samples_of(model_id)[0]
                ].sum(axis=0)

    for collect_limit in (1 << 20, 1):
        with settings(spark, {COLLECT_LIMIT_SETTING: collect_limit}), training.pack(
            "features", to_matrix, 1
        ) as shards:
            totals = shards.total(sum_columns, {0: 1, 1: -1}, term_bytes=16)
        np.testing.assert_array_equal(
            [totals[0], totals[1]], [inputs.sum(axis=0), -inputs[::10].sum(axis=0)]
        )


def test_logistic_regression_matches_spark_ml(spark):
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(500, 3))
    samples_df = samples(
        spark, inputs, rng.random(500) < sigmoid(inputs @ [2, -1, 0] - 1)
    )
    (model,) = fit_classifiers("logistic", to_training_set(samples_df), c=0.1)
    estimator = LogisticRegression(
        regParam=1 / (0.1 * 500), standardization=False, tol=1e-12
    )
    spark_model = estimator.fit(
        samples_df.withColumn("features", array_to_vector("features"))
    )
    assert [*model.weights, model.intercept] == pytest.approx(
        [*spark_model.coefficients, spark_model.intercept], abs=1e-4
    )


def test_logistic_regression_converges_on_heavy_tails_and_collinear_features(spark):
    rng = np.random.default_rng(1)
    sparse_feature = np.where(
        rng.random(9000) < 0.1, rng.standard_cauchy(9000) * 1e9, 0
    )
    inputs = np.column_stack(
        [rng.standard_cauchy(9000), sparse_feature, sparse_feature, np.zeros(9000)]
    )
    labels = rng.random(9000) < sigmoid(inputs[:, 0] + sparse_feature / 1e9)
    (model,) = fit_classifiers(
        "logistic", to_training_set(samples(spark, inputs, labels)), c=1.0
    )
    errors = sigmoid(inputs @ model.weights + model.intercept) - labels
    assert model.iterations < 40
    assert abs(errors.mean()) < 1e-6
    np.testing.assert_allclose(
        (errors @ inputs + model.weights) / [1, 1e9, 1e9, 1], 0, atol=0.05
    )


def test_svm_matches_gradient_descent_solution(spark):
    inputs = np.random.default_rng(5).normal(size=(200, 2))
    labels = np.linalg.norm(inputs, axis=1) < 1
    (model,) = fit_classifiers(
        "svm",
        to_training_set(samples(spark, inputs, labels)),
        components=32,
        balanced=False,
    )

    features = np.column_stack(
        [fourier_features(32, 0.5, 3, to_arrow_list_array(inputs)), np.ones(200)]
    )
    signed_features, params = features * np.where(labels, 1, -1)[:, None], np.zeros(33)
    for _ in range(20_000):
        params -= 2e-3 * (
            np.append(params[:-1], 0)
            - 2 * np.maximum(1 - signed_features @ params, 0) @ signed_features
        )
    assert model.iterations < 20
    directions = [
        weights / np.linalg.norm(weights)
        for weights in (np.array(model.weights), params[:-1])
    ]
    np.testing.assert_allclose(*directions, atol=1e-6)


def reference_tree_predictions(inputs, gradients, hessians, depth) -> np.ndarray:
    """Return each row's leaf value (Newton step) from a tree built by exhaustive split search."""

    def compute_gain(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)

    splits = (
        [
            column <= threshold
            for column in inputs.T
            for threshold in np.unique(column)[:-1]
        ]
        if depth
        else []
    )
    splits = [
        left for left in splits if min(hessians[left].sum(), hessians[~left].sum()) >= 1
    ]
    best_split = max(
        splits, key=lambda left: compute_gain(left) + compute_gain(~left), default=None
    )
    predictions = np.full(len(inputs), -gradients.sum() / (hessians.sum() + 1))
    if best_split is not None and compute_gain(best_split) + compute_gain(
        ~best_split
    ) > compute_gain(...):
        for mask in (best_split, ~best_split):
            predictions[mask] = reference_tree_predictions(
                inputs[mask], gradients[mask], hessians[mask], depth - 1
            )
    return predictions


@pytest.mark.parametrize(("trees", "depth"), [(1, 4), (45, 1)])
def test_boosting_matches_exhaustive_split_search(spark, trees, depth):
    rng = np.random.default_rng(2)
    inputs = np.column_stack(
        [rng.integers(-3, 4, (9000, 3)), rng.random(9000) < 0.01, np.ones(9000)]
    )
    labels = rng.random(9000) < sigmoid(
        inputs[:, 0] * inputs[:, 1] / 3 + inputs[:, 2] / 4 + 4 * inputs[:, 3] - 1
    )
    samples_df = samples(spark, inputs, labels)
    (model,) = fit_classifiers(
        "trees",
        to_training_set(samples_df),
        trees=trees,
        depth=depth,
        learning_rate=0.3,
    )

    margins = np.full(9000, np.log(labels.mean() / (1 - labels.mean())))
    for _ in range(trees):
        probs = sigmoid(margins)
        margins += 0.3 * reference_tree_predictions(
            inputs, probs - labels, probs * (1 - probs), depth
        )
    np.testing.assert_allclose(probabilities(model, samples_df), sigmoid(margins))


def test_leaf_values_are_newton_steps_given_all_previous_trees(spark):
    rng = np.random.default_rng(4)
    inputs = rng.normal(size=(2000, 3))
    labels = rng.random(2000) < sigmoid(inputs[:, 0] * inputs[:, 1] + inputs[:, 2])
    training = to_training_set(samples(spark, inputs, labels))
    (model,) = fit_classifiers("trees", training, trees=23, depth=3, learning_rate=0.1)

    margins = np.full(2000, model.base)
    for features, thresholds, leaves in zip(
        *map(np.array, (model.features, model.limits, model.leaves))
    ):
        nodes, probs = np.zeros(2000, int), sigmoid(margins)
        for _ in range(3):
            nodes = (
                2 * nodes
                + 1
                + (inputs[np.arange(2000), features[nodes]] > thresholds[nodes])
            )
        gradient, hessian = (
            np.bincount(nodes - 7, term, 8)
            for term in (probs - labels, probs * (1 - probs))
        )
        np.testing.assert_allclose(leaves, -0.1 * gradient / (hessian + 1), atol=1e-10)
        margins += leaves[nodes - 7]


@pytest.mark.parametrize(("kind", "quick"), [("logistic", {}), ("trees", {"trees": 2})])
def test_single_class_or_null_targets_give_constant_classifiers(spark, kind, quick):
    samples_df = with_targets(
        samples(spark, np.zeros((4, 1)), [0, 1, 1, 1]), ["0", "label", "1", "NULL"]
    )
    zeros_model, mixed_model, ones_model, nulls_model = fit_classifiers(
        kind, TrainingSet.of(samples_df, 4), **quick
    )
    assert (zeros_model, ones_model, nulls_model) == tuple(
        map(ConstantClassifier, (0, 1, 0))
    )
    np.testing.assert_allclose(probabilities(mixed_model, samples_df), 0.75)
