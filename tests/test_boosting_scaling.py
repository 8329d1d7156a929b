"""Test how gradient boosting scales: memory per sample and data collected per pass."""

from __future__ import annotations

import pickle

import numpy as np

from finpanel.models import boosting, shards
from finpanel.models.base import ConstantClassifier
from finpanel.models.classifiers import (
    fit_classifiers,
    to_training_set,
    predict_targets,
)
from finpanel.workers import sigmoid, to_matrix, to_arrow_list_array
from tests.helpers import assert_rows_equal, spy_on
from tests.test_classifiers import samples
from tests.test_plans import explain_plan


def test_collects_only_selected_splits_to_driver(spark, monkeypatch):
    inputs = np.random.default_rng(0).normal(size=(400, 10))
    training = to_training_set(
        samples(spark, inputs, inputs[:, 0] + inputs[:, 1] > 0).coalesce(1)
    )
    (single_task_model,) = fit_classifiers("trees", training, trees=2, depth=2)
    monkeypatch.setattr(boosting, "_SHARD_ROWS", 100)
    to_arrow_calls = spy_on(monkeypatch, type(training.rows), "toArrow")
    (distributed_model,) = fit_classifiers("trees", training, trees=2, depth=2)
    assert max(table.nbytes for _, table in to_arrow_calls) < 1000
    assert distributed_model.features == single_task_model.features
    np.testing.assert_allclose(distributed_model.leaves, single_task_model.leaves)


def test_single_model_shards_store_one_target(spark):
    training = to_training_set(samples(spark, np.ones((20, 2)), np.arange(20) % 2))
    with shards.ShardedDataset.pack_apart(
        [training] * 3, "features", [to_matrix] * 3, 100
    ) as dataset:
        assert [
            pickle.loads(row.arrays)["targets"].shape for row in dataset.rows.collect()
        ] == [(20, 1)] * 3


def test_one_hot_columns_use_sparse_storage():
    vectors = np.eye(60)[np.random.default_rng(0).integers(0, 60, 2000)]
    split_candidates = boosting._SplitCandidates(
        np.append(np.arange(60), 0), np.zeros(61), np.arange(61)
    )
    bins = split_candidates.to_bins(to_arrow_list_array(vectors))
    assert len(pickle.dumps(bins)) < vectors.size / 10
    np.testing.assert_array_equal(
        boosting._BinnedFeatures(*bins).unfolded(60), vectors.T
    )


def test_deep_trees_with_shared_upper_splits_reach_correct_leaves():
    rng = np.random.default_rng(1)
    columns = rng.normal(size=(4, 300))
    leaves = rng.normal(size=(3, 256))
    features = rng.integers(0, 4, (3, 255))
    thresholds = rng.normal(size=(3, 255))
    features[1:, :7], thresholds[1, :7] = features[0, :7], thresholds[0, :7]
    expected = np.zeros(300)
    for tree_features, tree_thresholds, tree_leaves in zip(
        features, thresholds, leaves
    ):
        nodes = np.zeros(300, int)
        for _ in range(8):
            nodes = (
                2 * nodes
                + 1
                + (
                    columns[tree_features[nodes], np.arange(300)]
                    > tree_thresholds[nodes]
                )
            )
        expected += tree_leaves[nodes - 255]
    np.testing.assert_array_equal(
        boosting._compute_margins(columns, features, thresholds, leaves), expected
    )


def test_large_shards_bundle_features_for_histograms(monkeypatch):
    rng = np.random.default_rng(2)
    bin_counts = [33, 33, 33, 33, 12, 5, 2, 2]
    columns = np.uint8([rng.integers(0, n_bins, 9000) for n_bins in bin_counts])
    offsets = np.cumsum([1, *bin_counts]) - range(1, 10)
    group_ids = rng.integers(0, 7, 9000)
    grad_hess = rng.integers(-9, 9, 9000) + 1j * rng.integers(0, 9, 9000)
    bundle_calls = spy_on(monkeypatch, boosting, "_bundles")
    gradients, hessians = boosting._BinnedFeatures(
        np.arange(8), columns, *np.zeros((3, 0), np.uint8)
    ).sums(offsets, group_ids, grad_hess)
    bin_masks = [
        column == value
        for column, n_bins in zip(columns, bin_counts)
        for value in range(1, n_bins)
    ]
    expected = [
        [grad_hess[mask & (group_ids == group_id)].sum() for mask in [*bin_masks, True]]
        for group_id in range(7)
    ]
    np.testing.assert_array_equal(gradients + 1j * hessians, expected)
    assert [len(bundles) for _, bundles in bundle_calls] == [3]


def test_trees_with_reordered_splits_read_each_column_once():
    accessed_features = []

    class AccessTrackingArray(np.ndarray):
        def __getitem__(self, features):
            accessed_features.extend(np.ravel(features))
            return np.asarray(self)[features]

    features = np.array([[0, 1, 2], [1, 2, 0], [2, 0, 1]])
    margins = boosting._compute_margins(
        np.eye(3).view(AccessTrackingArray),
        features,
        np.zeros((3, 3)),
        np.tile([1.0, 2, 4, 8], (3, 1)),
    )
    assert margins.tolist() == [7, 7, 7]
    assert sorted(accessed_features) == [0, 1, 2]


def make_long_shard_bins(rng) -> tuple[boosting._BinnedFeatures, np.ndarray]:
    columns = rng.integers(0, 33, (4, 9000), np.uint8)
    return (
        boosting._BinnedFeatures(np.arange(4), columns, *np.zeros((3, 0), np.uint8)),
        np.arange(5) * 32,
    )


def test_large_groups_use_feature_bundling_despite_many_small_groups(monkeypatch):
    rng = np.random.default_rng(3)
    (bins, offsets), bundle_calls = make_long_shard_bins(rng), spy_on(
        monkeypatch, boosting, "_bundles"
    )
    group_ids = rng.permutation(np.append(np.arange(300), rng.choice([7, 250], 8700)))
    grad_hess = rng.integers(-9, 9, 9000) + 1j * rng.integers(0, 9, 9000)
    gradients, hessians = bins.sums(offsets, group_ids, grad_hess)
    bin_masks = np.array(
        [
            *(column == value for column in bins.columns for value in range(1, 33)),
            np.ones(9000),
        ]
    )
    expected = [
        bin_masks[:, group_ids == group_id] @ grad_hess[group_ids == group_id]
        for group_id in range(300)
    ]
    np.testing.assert_array_equal(gradients + 1j * hessians, expected)
    assert [len(bundles) for _, bundles in bundle_calls] == [2]


def test_models_on_same_shard_share_feature_bundles(monkeypatch):
    rng = np.random.default_rng(4)
    (bins, offsets), bundle_calls = make_long_shard_bins(rng), spy_on(
        monkeypatch, boosting, "_bundles"
    )
    targets = rng.integers(0, 2, (9000, 3)).astype(np.float32)
    root = np.zeros((1, 1), int)
    states = dict.fromkeys(range(3), (0.0, (root[:0],) * 3, (root, root)))
    shard = shards.Shard(0, {"inputs": bins, "targets": targets}, states)
    histograms = dict(
        boosting._build_histograms(dict.fromkeys(states, offsets), [0], [shard])
    )
    for model_id in states:
        expected = np.bincount(bins.columns[0], 0.5 - targets[:, model_id])[1:]
        np.testing.assert_array_equal(histograms[model_id][0, 0, :32], expected)
    assert len(bundle_calls) == 1


def test_all_tree_models_are_scored_in_one_udf_pass(spark):
    stumps = [
        boosting.BoostedTrees(0.0, [[feature]], [[0.5]], [[-1.0, 2.0]])
        for feature in range(2)
    ]
    samples_df = samples(spark, np.eye(2), [1, 0]).selectExpr(
        "*", "array(1D, 0D, nullif(double(label), 1D)) AS targets"
    )
    scored_df = predict_targets(
        [stumps[0], ConstantClassifier(1), stumps[1]], samples_df
    )
    assert explain_plan(scored_df).count("ArrowEvalPython") == 1
    low, high = sigmoid(np.array([-1.0, 2.0])).tolist()
    assert_rows_equal(
        scored_df.select("row_no", "model", "label", "probability", "prediction"),
        [
            (0, 0, 1.0, high, 1),
            (1, 0, 1.0, low, 0),
            (0, 1, 0.0, 1.0, 1),
            (1, 1, 0.0, 1.0, 1),
            (1, 2, 0.0, high, 1),
        ],
    )
