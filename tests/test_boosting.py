"""Test pipelined gradient boosting against a reference that searches all splits on the unbinned rows."""

from __future__ import annotations

import numpy as np

from finpanel.models.classifiers import fit_classifiers, to_training_set
from finpanel.session import create_small_dataframe
from finpanel.workers import sigmoid


def reference_probabilities(
    inputs: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float,
) -> np.ndarray:
    """Fit pipelined boosted trees and return the predicted probabilities for the training rows.

    Each step adds a level to every in-progress tree using gradients from the completed trees, then finalizes the oldest.
    """

    def find_best_right_mask(node_mask: np.ndarray) -> np.ndarray:
        right_masks = [
            node_mask & (column > threshold)
            for column in inputs.T
            for threshold in np.unique(column)
        ]
        valid_masks = [
            mask
            for mask in right_masks
            if min(hessian @ mask, hessian @ (node_mask ^ mask)) >= 1
        ]
        return max(
            [*valid_masks, node_mask & False],
            key=lambda mask: compute_gain(mask) + compute_gain(node_mask ^ mask),
        )

    def compute_gain(mask: np.ndarray) -> float:
        return (gradient @ mask) ** 2 / (hessian @ mask + 1)

    margins = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    nodes = np.zeros((n_trees, len(labels)), int)
    for oldest_tree in range(1 - depth, n_trees):
        probs = sigmoid(margins)
        gradient, hessian = probs - labels, probs * (1 - probs)
        for tree_nodes in nodes[max(oldest_tree, 0) : oldest_tree + depth]:
            tree_nodes[:] = 2 * tree_nodes + sum(
                find_best_right_mask(tree_nodes == node)
                for node in np.unique(tree_nodes)
            )
        if oldest_tree >= 0:
            leaves = nodes[oldest_tree]
            margins -= (
                learning_rate
                * (np.bincount(leaves, gradient) / (np.bincount(leaves, hessian) + 1))[
                    leaves
                ]
            )
    return sigmoid(margins)


def test_upper_splits_use_stale_gradients_and_leaves_use_latest(spark):
    rng = np.random.default_rng(0)
    inputs = rng.integers(0, 5, (900, 4)).astype(float)
    labels = (
        rng.random(900)
        < sigmoid((inputs[:, 0] - 2) * (inputs[:, 1] - 1) + inputs[:, 2] - 3)
    ).astype(int)
    rows = [
        (cik, "T", 1, vector.tolist(), int(label))
        for cik, (vector, label) in enumerate(zip(inputs, labels))
    ]
    samples_df = create_small_dataframe(
        spark,
        rows,
        "cik bigint, ticker string, row_no int, features array<double>, label int",
    )
    (model,) = fit_classifiers(
        "trees", to_training_set(samples_df), trees=24, depth=3, learning_rate=0.3
    )
    actual = [
        row.probability for row in model.predict(samples_df).orderBy("cik").collect()
    ]
    np.testing.assert_allclose(
        actual, reference_probabilities(inputs, labels, 24, 3, 0.3), atol=1e-9
    )
