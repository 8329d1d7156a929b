"""Histogram-based second-order gradient boosting with logistic loss (Chen and Guestrin, 2016).

Tasks aggregate gradients by tree node and feature bin, and executors choose splits from those histograms.
Training is pipelined: each pass grows several trees by one level and completes the oldest. Upper splits
therefore use slightly stale gradients, but each tree's final splits and leaf values reflect all earlier trees.

Spark ML's boosting needs one pass per level, tree and model, and it gives the first tree full weight, so
it underperforms the base rate on rare labels at a small learning rate. Here 200 trees take 204
passes, regardless of the number of models.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, percentile_approx

from finpanel.models.base import Classifier
from finpanel.models.shards import Shard, ShardedDataset, ModelTerms, TrainingSet
from finpanel.session import run_concurrently
from finpanel.workers import (
    register_pickle_by_value,
    sigmoid,
    to_matrix,
    to_arrow_list_array,
)

L2_REGULARIZATION = 1.0
MIN_LEAF_HESSIAN = 1.0

_NUM_BINS = 32
_MAX_COLUMNWISE_LEVELS = 6
_SHARD_ROWS = 8192
_MAX_SHARD_ROWS = 131_072
# Features are bundled into a joint histogram as long as it has at most this many bins.
_MAX_JOINT_BINS = (_NUM_BINS + 1) ** 2
# Below this row count, a joint histogram costs more than the additions it saves.
_MIN_JOINT_ROWS = _MAX_JOINT_BINS // 3
# A column is treated as sparse, and only its nonzero bins are aggregated, if their fraction of rows is below this.
_SPARSE_DENSITY_THRESHOLD = 0.2
# Tasks re-evaluate every tree completed since the margins were last cached; this interval bounds that work.
_MARGIN_CACHE_INTERVAL = 20

# Bin counts of the bundled features, keyed by dense column index, and each row's joint bin code.
_FeatureBundle = tuple[dict[int, int], np.ndarray]


def _get_split_mask(
    columns: np.ndarray, feature: int, threshold: np.number, cache: dict
) -> np.ndarray | None:
    """Return a bitmask of the samples above the threshold, or None if there are none. Memoized in ``cache``."""
    if (feature, threshold) not in cache:
        is_above = columns[feature] > threshold
        cache[feature, threshold] = np.packbits(is_above) if is_above.any() else None
    return cache[feature, threshold]


def _traverse_tree(
    columns: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    levels: int,
    cache: dict,
) -> np.ndarray:
    """Return the node each sample reaches after ``levels`` splits, as an index within that level.

    ``columns`` has one row per feature. ``features`` and ``thresholds`` are in heap order; values above the threshold
    go right. Upper levels track node membership with bitmasks, which is much faster than a per-sample lookup. Trees
    share most splits, so ``cache`` keeps all split masks and each level's latest node assignments for the next call.
    """
    bitmask_levels = min(levels, _MAX_COLUMNWISE_LEVELS)
    num_samples = columns.shape[1]
    nodes = np.uint8(0)
    node_masks = {0: np.uint8(255)}
    for level in range(bitmask_levels):
        stop = 2 ** (level + 1) - 1
        splits_key = features[:stop].tobytes(), thresholds[:stop].tobytes()
        if level not in cache or cache[level][0] != splits_key:
            goes_right = np.zeros(math.ceil(num_samples / 8), np.uint8)
            child_masks = {}
            for node, node_mask in node_masks.items():
                split_mask = _get_split_mask(
                    columns, features.item(node), thresholds[node], cache
                )
                if split_mask is None:
                    child_masks[2 * node + 1] = node_mask
                else:
                    right_mask = node_mask & split_mask
                    child_masks[2 * node + 1], child_masks[2 * node + 2] = (
                        node_mask ^ right_mask,
                        right_mask,
                    )
                    goes_right |= right_mask
            child_nodes = np.unpackbits(goes_right, count=num_samples)
            child_nodes += nodes + nodes
            cache[level] = splits_key, child_nodes, child_masks
        _, nodes, node_masks = cache[level]
    for level in range(bitmask_levels, levels):
        nodes = nodes.astype(np.intp, copy=False)
        heap_idx = nodes + 2**level - 1
        nodes = 2 * nodes + (
            columns[features[heap_idx], np.arange(num_samples)] > thresholds[heap_idx]
        )
    return nodes if levels else np.zeros(num_samples, np.uint8)


def _compute_margins(
    columns: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    leaves: np.ndarray,
    cache: dict | None = None,
) -> np.ndarray:
    margins = np.zeros(columns.shape[1])
    cache = {} if cache is None else cache
    for *splits, leaf_values in zip(features, thresholds, leaves):
        margins += leaf_values.take(
            _traverse_tree(columns, *splits, features.shape[1].bit_length(), cache),
            mode="clip",
        )
    return margins


@dataclass(frozen=True)
class BoostedTrees(Classifier):
    """A fitted ensemble: the base margin and each tree's split features, thresholds (``limits``) and leaf values."""

    base: float
    features: list[list[int]]
    limits: list[list[float]]
    leaves: list[list[float]]

    def with_probability(self, samples: DataFrame) -> DataFrame:
        return samples.withColumn("probability", predict_tree_probabilities([self])[0])


def predict_tree_probabilities(models: Sequence[BoostedTrees]) -> Column:
    """Return an array column of each model's positive-class probability, reading ``features`` only once."""
    ensembles = [
        (model.base, *map(np.array, (model.features, model.limits, model.leaves)))
        for model in models
    ]

    def probabilities(vectors: pa.Array) -> pa.Array:
        columns, cache = to_matrix(vectors).T.copy(), {}
        probs = [
            sigmoid(base + _compute_margins(columns, *trees, cache))
            for base, *trees in ensembles
        ]
        return to_arrow_list_array(np.column_stack(probs))

    return arrow_udf(probabilities, "array<double>")("features")


@dataclass(frozen=True)
class _SplitCandidates:
    """The candidate splits of all features as flat arrays, sorted by feature and threshold.

    The last candidate is a sentinel meaning "no split". A histogram has one slot per candidate, covering
    the rows in the bin just above its threshold; the sentinel's slot covers all rows.
    """

    features: np.ndarray
    limits: np.ndarray
    starts: np.ndarray

    @classmethod
    def at_quantiles(cls, df: DataFrame) -> _SplitCandidates:
        quantiles = percentile_approx(
            "value", [i / _NUM_BINS for i in range(_NUM_BINS + 1)], 100 * _NUM_BINS
        )
        quantiles_df = (
            df.selectExpr("posexplode(features) AS (place, value)")
            .groupBy("place")
            .agg(quantiles)
        )
        thresholds = [
            np.unique(values)[:-1] for _, values in sorted(quantiles_df.collect())
        ]
        sizes = [len(feature_thresholds) for feature_thresholds in thresholds]
        features = np.append(np.repeat(np.arange(len(sizes)), sizes), 0)
        return cls(
            features,
            np.concatenate([*thresholds, [np.finfo(float).max]]),
            np.cumsum([0, *sizes]),
        )

    @property
    def bins(self) -> np.ndarray:
        """Each candidate's threshold as a bin index."""
        return np.append(
            np.arange(self.starts[-1]) - self.starts[self.features[:-1]], _NUM_BINS
        ).astype(np.uint8)

    def to_bins(self, vectors: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
        """Bin each value by the number of thresholds below it and return the fields of :class:`_BinnedFeatures`."""
        thresholds = np.split(self.limits, self.starts[1:])
        columns = to_matrix(vectors).T
        bins = np.array(
            [
                np.searchsorted(*pair).astype(np.uint8)
                for pair in zip(thresholds, columns)
            ]
        )
        is_dense = (
            np.count_nonzero(bins, axis=1) >= _SPARSE_DENSITY_THRESHOLD * bins.shape[1]
        )
        rows, features = np.nonzero(bins.T * ~is_dense)
        downcast_indices = (
            idx.astype(np.min_scalar_type(size))
            for idx, size in zip((features, rows), bins.shape)
        )
        return (
            np.flatnonzero(is_dense),
            bins[is_dense],
            *downcast_indices,
            bins[features, rows],
        )


def _bundles(sizes: Sequence[int], max_product: int) -> list[list[int]]:
    """Group the indices of ``sizes`` so the sizes in any multi-item group multiply to at most ``max_product``."""
    bundles, products = [], []
    for col_idx, size in sorted(enumerate(sizes), key=lambda item: -item[1]):
        bundle_idx = next(
            (i for i, product in enumerate(products) if product * size <= max_product),
            len(bundles),
        )
        if bundle_idx == len(bundles):
            bundles.append([])
            products.append(1)
        bundles[bundle_idx].append(col_idx)
        products[bundle_idx] *= size
    return bundles


def _sum_by_column(
    columns: np.ndarray, group_ids: np.ndarray, grad_hess: np.ndarray, count: int
) -> np.ndarray:
    """Sum ``grad_hess`` by column, row group and bin, using one addition per row and column."""
    sums = np.zeros((len(columns), count, _NUM_BINS + 1), complex)
    offsets = group_ids.astype(np.min_scalar_type(count * (_NUM_BINS + 1))) * (
        _NUM_BINS + 1
    )
    for column_sums, column in zip(sums, columns):
        np.add.at(column_sums.ravel(), offsets + column, grad_hess)
    return sums


def _sum_by_bundle(
    bundles: Sequence[_FeatureBundle],
    group_ids: np.ndarray,
    grad_hess: np.ndarray,
    count: int,
) -> np.ndarray:
    """Compute the same sums as :func:`_sum_by_column`, using one addition per row and bundle.

    Rows whose group ID equals ``count`` are excluded.
    """
    sums = np.zeros(
        (sum(len(bin_counts) for bin_counts, _ in bundles), count, _NUM_BINS + 1),
        complex,
    )
    ones = np.ones(_MAX_JOINT_BINS)
    for bin_counts, codes in bundles:
        num_joint_bins = math.prod(bin_counts.values())
        joint_hist = np.zeros((count + 1) * num_joint_bins, complex)
        np.add.at(joint_hist, group_ids * num_joint_bins + codes, grad_hess)
        joint_hist = joint_hist[:-num_joint_bins]
        for col_idx, size in bin_counts.items():
            joint_hist = joint_hist.reshape(count * size, -1)
            sums[col_idx, :, :size] = joint_hist.dot(
                ones[: joint_hist.shape[1]]
            ).reshape(count, size)
            if joint_hist.shape[1] > 1:
                joint_hist = (
                    ones[:size] @ joint_hist.view(float).reshape(count, size, -1)
                ).view(complex)
    return sums


class _HistogramIndex(NamedTuple):
    """The histogram slots for a shard's sparse entries and dense bins, plus its bundles of dense columns."""

    sparse_rows: np.ndarray
    sparse_slots: np.ndarray
    dense_places: np.ndarray
    dense_bins: np.ndarray
    dense_slots: np.ndarray
    bundles: list[_FeatureBundle]


class _BinnedFeatures(NamedTuple):
    """A shard's bin indices: full ``columns`` for the ``dense`` features, and nonzero COO entries for the rest."""

    dense: np.ndarray
    columns: np.ndarray
    features: np.ndarray
    rows: np.ndarray
    values: np.ndarray

    def unfolded(self, width: int) -> np.ndarray:
        """Return all bin indices as a dense matrix of shape (features, samples)."""
        columns = np.zeros((width, self.columns.shape[1]), np.uint8)
        columns[self.dense], columns[self.features, self.rows] = (
            self.columns,
            self.values,
        )
        return columns

    def cells(self, starts: np.ndarray) -> _HistogramIndex:
        """Build the histogram index, which is shared by all models of the shard."""
        sizes = np.diff(starts)[self.dense] + 1
        bundles = []
        if self.columns.shape[1] >= _SHARD_ROWS:
            for bundle in _bundles(sizes.tolist(), _MAX_JOINT_BINS):
                bin_counts = dict(zip(bundle, sizes[bundle].tolist()))
                codes = np.uint16(0)
                for col_idx, size in bin_counts.items():
                    codes = codes * size + self.columns[col_idx]
                bundles.append((bin_counts, codes))
        dense_idx, split_idx = np.nonzero(np.arange(1, _NUM_BINS + 1) < sizes[:, None])
        sparse_index = (
            self.rows.astype(np.intp),
            (starts - 1).take(self.features) + self.values,
        )
        return _HistogramIndex(
            *sparse_index,
            dense_idx,
            split_idx + 1,
            starts[self.dense[dense_idx]] + split_idx,
            bundles,
        )

    def sums(
        self,
        starts: np.ndarray,
        group_ids: np.ndarray,
        grad_hess: np.ndarray,
        index: _HistogramIndex | None = None,
    ) -> np.ndarray:
        """Sum gradients and Hessians by row group and histogram slot.

        They are packed as the real and imaginary parts of ``grad_hess``, so one addition accumulates both.
        For large groups in a large shard, bundling lets one addition also cover several features.
        """
        index = index or self.cells(starts)
        group_sizes = np.bincount(group_ids)
        num_slots = starts[-1] + 1
        sums = np.zeros((len(group_sizes), num_slots), complex)
        offsets = group_ids * num_slots
        # A feature's lowest bin can be derived from the totals, so the zeros of one-hot columns are skipped.
        np.add.at(sums[:, -1], group_ids, grad_hess)
        np.add.at(
            sums.ravel(),
            offsets.take(index.sparse_rows) + index.sparse_slots,
            grad_hess.take(index.sparse_rows),
        )
        large_groups = np.flatnonzero(group_sizes >= _MIN_JOINT_ROWS)
        if index.bundles and len(large_groups):
            ranks = np.full(
                len(group_sizes),
                len(large_groups),
                np.min_scalar_type((len(large_groups) + 1) * _MAX_JOINT_BINS),
            )
            ranks[large_groups] = np.arange(len(large_groups))
            ranks = ranks.take(group_ids)
            other_rows = np.flatnonzero(ranks == len(large_groups))
            dense_sums = _sum_by_column(
                self.columns.take(other_rows, axis=1),
                group_ids.take(other_rows),
                grad_hess.take(other_rows),
                len(group_sizes),
            )
            dense_sums[:, large_groups] = _sum_by_bundle(
                index.bundles, ranks, grad_hess, len(large_groups)
            )
        else:
            dense_sums = _sum_by_column(
                self.columns, group_ids, grad_hess, len(group_sizes)
            )
        sums[:, index.dense_slots] = dense_sums[
            index.dense_places, :, index.dense_bins
        ].T
        return np.stack([sums.real, sums.imag])


def _find_best_splits(
    starts_of: Mapping[int, np.ndarray], model: int, histograms: np.ndarray
) -> np.ndarray:
    """Return one row per node with the index of the highest-gain split and the Newton steps of its two children."""
    starts = starts_of[model]
    suffix_sums = np.cumsum(histograms[..., ::-1], axis=-1)[..., ::-1]
    right_sums = (
        suffix_sums
        - suffix_sums[..., np.append(starts[1:].repeat(np.diff(starts)), -1)]
    )
    gradient, hessian = np.stack(
        [histograms[..., -1:] - right_sums, right_sums], axis=1
    )
    newton_steps = -gradient / (hessian + L2_REGULARIZATION)
    gains = -(gradient * newton_steps).sum(axis=0)
    gains[:, :-1][hessian.min(axis=0)[:, :-1] < MIN_LEAF_HESSIAN] = -np.inf
    best_idx = gains.argmax(axis=1)
    return np.column_stack(
        [best_idx, newton_steps[:, np.arange(len(best_idx)), best_idx].T]
    )


def _get_current_margins(
    shard: Shard, columns: np.ndarray, model: int, cache: dict
) -> np.ndarray:
    base, uncached_trees, _ = shard.states[model]
    return shard.arrays.get(f"margins_{model}", base) + _compute_margins(
        columns, *uncached_trees, cache
    )


def _cache_margins(width: int, shard: Shard) -> dict[str, np.ndarray]:
    columns = _BinnedFeatures(*shard.arrays["inputs"]).unfolded(width)
    cache = {}
    return {
        f"margins_{model}": _get_current_margins(shard, columns, model, cache)
        for model in shard.states
    }


def _group_rows_by_node(
    columns: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    levels: list[int],
    cache: dict,
):
    """Group rows that reach the same node in every growing tree. Successive trees are similar, so groups are few.

    Returns each row's group ID and a 0/1 membership matrix of shape (nodes across all trees, groups).
    """
    group_ids, num_groups = np.zeros(columns.shape[1], np.uint8), 1
    nodes_by_tree = [
        _traverse_tree(columns, *tree, cache)
        for tree in zip(features, thresholds, levels)
    ]
    for nodes, level in zip(nodes_by_tree, levels):
        num_groups <<= level
        group_ids = (
            group_ids.astype(np.min_scalar_type(num_groups), copy=False) << level
        ) + nodes
        if num_groups > len(group_ids) or nodes is nodes_by_tree[-1]:
            group_ids = group_ids.astype(np.intp)
            dense_ranks = np.cumsum(np.bincount(group_ids) > 0)
            group_ids, num_groups = (dense_ranks - 1).take(group_ids), int(
                dense_ranks[-1]
            )
    representative_rows = np.empty(num_groups, int)
    memberships = [np.zeros((2**level, num_groups)) for level in levels]
    representative_rows[group_ids] = np.arange(len(group_ids))
    for matrix, nodes in zip(memberships, nodes_by_tree):
        matrix[nodes[representative_rows], np.arange(num_groups)] = 1
    return group_ids, np.vstack(memberships)


def _build_histograms(
    starts_of: Mapping[int, np.ndarray], levels: list[int], shards: Iterable[Shard]
) -> ModelTerms:
    """Yield each model's gradient and Hessian histograms for the deepest nodes of its growing trees."""
    for shard in (shard for shard in shards if shard.states):
        # All models of a shard use the same bins.
        starts = starts_of[min(shard.states)]
        bins = _BinnedFeatures(*shard.arrays["inputs"])
        columns = bins.unfolded(len(starts) - 1)
        index = bins.cells(starts)
        cache = {}
        grad_hess = np.empty(columns.shape[1], complex)
        for model, (_, _, growing_trees) in shard.states.items():
            probs = sigmoid(_get_current_margins(shard, columns, model, cache))
            targets = shard.targets_of(model).copy()
            np.subtract(probs, targets, out=grad_hess.real)
            np.multiply(probs, 1 - probs, out=grad_hess.imag)
            grad_hess[np.flatnonzero(np.isnan(targets))] = 0
            group_ids, membership = _group_rows_by_node(
                columns, *growing_trees, levels, cache
            )
            yield model, membership @ bins.sums(starts, group_ids, grad_hess, index)


class _EnsembleBuilder:
    """The training state of one model: each tree's selected splits and leaf values."""

    def __init__(
        self, candidates: _SplitCandidates, positive_rate: float, trees: int, depth: int
    ):
        self.cuts = candidates
        self.base = math.log(positive_rate / (1 - positive_rate))
        self.chosen = np.zeros((trees, 2**depth - 1), int)
        self.leaves = np.zeros((trees, 2**depth))

    def state(self, uncached: slice, growing: list[int]) -> tuple:
        """Return the task state: the base margin, completed trees not yet in the cached margins, and growing trees."""
        candidates = self.cuts
        completed_splits = self.chosen[uncached]
        growing_splits = self.chosen[growing]
        completed_trees = (
            candidates.features[completed_splits],
            candidates.bins[completed_splits],
            self.leaves[uncached],
        )
        return (
            self.base,
            completed_trees,
            (candidates.features[growing_splits], candidates.bins[growing_splits]),
        )

    def deepen(self, levels: dict[int, int], splits: np.ndarray, rate: float) -> None:
        """Split the deepest nodes of each growing tree. ``levels`` maps a tree index to its current level."""
        split_idx = splits[:, 0].astype(int)
        newton_steps = splits[:, 1:]
        offset = 0
        for tree, level in levels.items():
            nodes = slice(offset, offset + 2**level)
            self.chosen[tree, 2**level - 1 : 2 ** (level + 1) - 1] = split_idx[nodes]
            self.leaves[tree, : 2 ** (level + 1)] = rate * newton_steps[nodes].ravel()
            offset = nodes.stop

    def finish(self) -> BoostedTrees:
        arrays = (
            self.cuts.features[self.chosen],
            self.cuts.limits[self.chosen],
            self.leaves,
        )
        return BoostedTrees(self.base, *(array.tolist() for array in arrays))


def _grow_trees(
    shards: ShardedDataset,
    builders: dict[int, _EnsembleBuilder],
    trees: int,
    depth: int,
    rate: float,
) -> None:
    def get_states(uncached: slice, growing: Iterable[int]) -> dict[int, tuple]:
        return {
            model: builder.state(uncached, list(growing))
            for model, builder in builders.items()
        }

    starts_of = {model: builder.cuts.starts for model, builder in builders.items()}
    width = max(map(len, starts_of.values())) - 1
    histogram_bytes = (
        2 * 2**depth * max(builder.cuts.limits.nbytes for builder in builders.values())
    )
    find_splits = partial(_find_best_splits, starts_of)
    num_cached = 0
    for step in range(trees + depth - 1):
        num_completed = max(step - depth + 1, 0)
        if num_completed - num_cached == _MARGIN_CACHE_INTERVAL:
            shards.update(
                partial(_cache_margins, width),
                get_states(slice(num_cached, num_completed), []),
            )
            num_cached = num_completed
        levels = {
            tree: step - tree for tree in range(num_completed, min(step + 1, trees))
        }
        task = partial(_build_histograms, starts_of, list(levels.values()))
        splits = shards.total(
            task,
            get_states(slice(num_cached, num_completed), levels),
            histogram_bytes,
            find_splits,
        )
        for model, builder in builders.items():
            builder.deepen(levels, splits[model], rate)


def _choose_rows_per_shard(*training_sets: TrainingSet) -> int:
    """Return the shard size. Larger shards aggregate faster, so the size grows once every core has a shard."""
    num_cores = training_sets[0].rows.sparkSession.sparkContext.defaultParallelism
    return min(
        max(
            math.ceil(sum(training.size for training in training_sets) / num_cores),
            _SHARD_ROWS,
        ),
        _MAX_SHARD_ROWS,
    )


def fit_boosted_trees(
    training: TrainingSet, trees: int = 200, learning_rate: float = 0.01, depth: int = 5
) -> dict[int, Classifier]:
    """Fit an ensemble of ``trees`` trees for each learnable target, initialized from its positive rate."""
    candidates = _SplitCandidates.at_quantiles(training.rows)
    builders = {
        model: _EnsembleBuilder(candidates, target.mean, trees, depth)
        for model, target in training.learnable().items()
    }
    with training.pack(
        "features", candidates.to_bins, _choose_rows_per_shard(training)
    ) as shards:
        _grow_trees(shards, builders, trees, depth, learning_rate)
    return {model: builder.finish() for model, builder in builders.items()}


def fit_independent_boosted_trees(
    training_sets: Sequence[TrainingSet],
    trees: int = 200,
    learning_rate: float = 0.01,
    depth: int = 5,
) -> list[Classifier]:
    """Fit one ensemble per training set, equivalent to :func:`fit_boosted_trees` but sharing the training passes.

    Each set must have one learnable target. The sets share neither samples nor candidate splits, and their
    feature vector layouts may differ.
    """
    candidate_sets = run_concurrently(
        training_sets[0].rows.sparkSession,
        [
            partial(_SplitCandidates.at_quantiles, training.rows)
            for training in training_sets
        ],
    )
    builders = [
        _EnsembleBuilder(candidates, training.targets[0].mean, trees, depth)
        for candidates, training in zip(candidate_sets, training_sets)
    ]
    with ShardedDataset.pack_apart(
        training_sets,
        "features",
        [candidates.to_bins for candidates in candidate_sets],
        _choose_rows_per_shard(*training_sets),
    ) as shards:
        _grow_trees(shards, dict(enumerate(builders)), trees, depth, learning_rate)
    return [builder.finish() for builder in builders]


register_pickle_by_value(__name__)
