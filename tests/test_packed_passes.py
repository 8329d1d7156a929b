"""Test that MLP and kernel SVM training pack samples once and reuse them across passes."""

from __future__ import annotations

import pickle

import numpy as np

from finpanel.models import perceptron, shards
from finpanel.models.classifiers import fit_classifiers, to_training_set
from tests.helpers import spy_on, reference_roc_auc
from tests.test_classifiers import probabilities, samples

INPUTS = np.random.default_rng(0).normal(size=(300, 3))
LABELS = INPUTS[:, 0] - INPUTS[:, 1] > 0.5


def test_mlp_gradient_matches_finite_differences():
    weights = np.random.default_rng(1).normal(size=4 * 5 + 6 * 4 + 5 * 2)

    def evaluate(params):
        return perceptron._compute_loss_and_gradient(
            [3, 5, 4, 2], params, INPUTS[:9], 1.0 * LABELS[:9]
        )

    numeric_grad = [
        (evaluate(weights + step)[0] - evaluate(weights - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(evaluate(weights)[1:], numeric_grad, atol=1e-7)


def test_distributed_mlp_packs_once_and_matches_single_task_fit(spark, monkeypatch):
    samples_df = samples(spark, INPUTS, LABELS)
    (single_task_model,) = fit_classifiers(
        "mlp", to_training_set(samples_df), hidden=(5,), max_iter=4
    )
    monkeypatch.setattr(perceptron, "_SHARD_ROWS", 150)
    materialize_calls = spy_on(monkeypatch, shards, "materialize")
    (distributed_model,) = fit_classifiers(
        "mlp", to_training_set(samples_df), hidden=(5,), max_iter=4
    )
    assert len(materialize_calls) == 1
    np.testing.assert_allclose(
        distributed_model.network.weights.toArray(),
        single_task_model.network.weights.toArray(),
        atol=1e-3,
    )
    assert reference_roc_auc(LABELS, probabilities(distributed_model, samples_df)) > 0.9


def test_kernel_svm_stores_input_vectors_instead_of_fourier_features(
    spark, monkeypatch
):
    materialize_calls = spy_on(monkeypatch, shards, "materialize")
    fit_classifiers("svm", to_training_set(samples(spark, INPUTS, LABELS)), max_iter=1)
    (shard,) = materialize_calls[0][1].collect()
    assert pickle.loads(shard.arrays)["inputs"].shape == INPUTS.shape
