"""An inverted file index with product-quantised residuals (IVF-PQ; Jegou et al., 2011) for unit vectors.

The coarse quantiser has one codebook for each half of a vector, so k centroids give k * k inverted lists
(Babenko and Lempitsky, 2012), which keeps lists short on very large tables. A vector is stored as its list id plus
one byte for every four residual dimensions. Centroids are ordered so that nearby centroids get nearby ids, so the
lists that a vector probes fall into a few contiguous id ranges.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

SUBSPACE_WIDTH = 4
CODEBOOK_SIZE = 256
_CHUNK_ROWS = 1024
_CODEBOOK_ROWS = 16 * CODEBOOK_SIZE
_CALIBRATION_PAIRS = 8192
_MIN_DENSE_CLUSTER_SAMPLES = 8


class IvfPqIndex(NamedTuple):
    """A trained IVF-PQ index.

    ``coarse`` has shape (half, centroid, dimension) and ``codebooks`` has shape (subspace, code, dimension).
    ``crowds`` holds the unit-length centres of the dense near-duplicate clusters found in the training sample.
    """

    coarse: np.ndarray
    codebooks: np.ndarray
    probes: int
    crowds: np.ndarray

    @property
    def width(self) -> int:
        """The number of indexed dimensions."""
        return 2 * self.coarse.shape[2]

    def nearest_lists(self, points: np.ndarray) -> np.ndarray:
        """Return the list ids to probe for each point, nearest first. A point is stored in its first list."""
        half_distances = [
            _squared_distances(half, centroids)
            for half, centroids in zip(np.hsplit(points, 2), self.coarse)
        ]
        left, right = (
            np.argsort(half, axis=1)[:, : self.probes] for half in half_distances
        )
        # Prune centroid pairs by rank: for ranks i and j, i * j - 1 other lists are at least as close.
        ranks = np.arange(1, left.shape[1] + 1)
        rows, columns = np.nonzero(np.outer(ranks, ranks) <= self.probes)
        left, right = left[:, rows], right[:, columns]
        distances = np.take_along_axis(half_distances[0], left, 1) + np.take_along_axis(
            half_distances[1], right, 1
        )
        return np.take_along_axis(
            left * self.coarse.shape[1] + right,
            np.argsort(distances, axis=1)[:, : self.probes],
            1,
        )

    def cores(self, points: np.ndarray, threshold: float) -> np.ndarray:
        """Return the 1-based id of the dense cluster whose core contains each float64 point, or 0 if there is none.

        A core covers the points within half the threshold angle of the cluster centre. By the triangle
        inequality, any two points in the same core meet the similarity threshold.
        """
        in_core = points @ self.crowds.T > math.sqrt((1 + threshold) / 2) + 1e-9
        return np.pad(in_core, [(0, 0), (1, 0)]).argmax(axis=1)

    def residuals(self, points: np.ndarray, list_ids: np.ndarray | int) -> np.ndarray:
        """Return each point minus its list centroid, with shape (subspace, point, dimension)."""
        left, right = np.divmod(list_ids, self.coarse.shape[1])
        residuals = points - np.concatenate(
            [self.coarse[0, left], self.coarse[1, right]], axis=-1
        )
        return np.ascontiguousarray(
            residuals.reshape(len(points), -1, SUBSPACE_WIDTH).swapaxes(0, 1)
        )

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's PQ codes within its list and the norm of its quantisation error."""
        residuals = self.residuals(points, list_ids)
        codes = np.stack(
            [
                _find_nearest_centroids(subvectors, codebook)
                for subvectors, codebook in zip(residuals, self.codebooks)
            ]
        )
        errors = residuals - np.take_along_axis(self.codebooks, codes[:, :, None], 1)
        return codes.T.astype(np.uint8), np.sqrt((errors * errors).sum(axis=(0, 2)))

    def asymmetric_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from one list's encoded vectors to unquantised queries, using lookup tables.

        The result has shape (encoded vector, query).
        """
        residuals = self.residuals(queries, list_id)
        squared_norms = np.take_along_axis(
            np.einsum("sck,sck->sc", self.codebooks, self.codebooks), codes.T, 1
        ).sum(axis=0)
        distances = squared_norms[:, None] + np.einsum(
            "sqk,sqk->q", residuals, residuals
        )
        for subvectors, codebook, subspace_codes in zip(
            -2 * residuals, self.codebooks, codes.T
        ):
            distances += (codebook @ subvectors.T)[subspace_codes]
        return distances


def fit_index(
    sample: np.ndarray, n_lists: int, threshold: float, recall: float, seed: int = 0
) -> IvfPqIndex:
    """Fit an index with about ``n_lists`` lists and enough probes to reach ``recall`` on pairs exactly at ``threshold``."""
    rng = np.random.default_rng(seed)
    # Train without near duplicates: a large cluster of them would attract many centroids and be split across lists.
    is_duplicate = _flag_near_duplicates(sample, threshold)
    deduplicated = sample[~is_duplicate]
    n_centroids = max(1, min(math.ceil(math.sqrt(n_lists)), len(deduplicated) // 8))
    coarse = np.stack(
        [
            _order_by_locality(_fit_kmeans(half, n_centroids, rng))
            for half in np.hsplit(deduplicated, 2)
        ]
    )
    index = IvfPqIndex(
        coarse,
        np.empty(0),
        1,
        _find_dense_cluster_centres(sample[is_duplicate], threshold),
    )
    pq_sample = deduplicated[:_CODEBOOK_ROWS]
    residuals = index.residuals(pq_sample, index.nearest_lists(pq_sample)[:, 0])
    index = index._replace(
        codebooks=np.stack(
            [
                _fit_kmeans(subvectors, min(CODEBOOK_SIZE, len(pq_sample)), rng)
                for subvectors in residuals
            ]
        )
    )

    points = sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)]
    orthogonal = rng.normal(size=points.shape).astype(np.float32)
    orthogonal -= (orthogonal * points).sum(axis=1, keepdims=True) * points
    neighbours = threshold * points + math.sqrt(
        1 - threshold**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
    while (
        index.probes < n_centroids * n_centroids
        and _estimate_recall(index, points, neighbours) < recall
    ):
        index = index._replace(
            probes=min(math.ceil(1.25 * index.probes), n_centroids * n_centroids)
        )
    return index


def _order_by_locality(points: np.ndarray) -> np.ndarray:
    """Order points by recursively bisecting them along their first principal component."""
    if len(points) <= 2:
        return points
    projections = np.linalg.svd(points - points.mean(axis=0), full_matrices=False).U[
        :, 0
    ]
    return np.concatenate(
        [
            _order_by_locality(half)
            for half in np.array_split(points[np.argsort(projections)], 2)
        ]
    )


def _estimate_recall(index: IvfPqIndex, left: np.ndarray, right: np.ndarray) -> float:
    """Return the fraction of pairs in which either point probes the list that stores the other."""
    n_found = 0
    for chunk_pair in zip(_chunks(left), _chunks(right)):
        left_lists, right_lists = map(index.nearest_lists, chunk_pair)
        n_found += (
            ((left_lists == right_lists[:, :1]) | (right_lists == left_lists[:, :1]))
            .any(axis=1)
            .sum()
        )
    return n_found / len(left)


def _flag_near_duplicates(points: np.ndarray, threshold: float) -> np.ndarray:
    flags = []
    for chunk_index, chunk in enumerate(_chunks(points)):
        start = chunk_index * _CHUNK_ROWS
        flags.append(
            np.tril(chunk @ points[: start + len(chunk)].T >= threshold, start - 1).any(
                axis=1
            )
        )
    return np.concatenate(flags)


def _find_dense_cluster_centres(duplicates: np.ndarray, threshold: float) -> np.ndarray:
    """Greedily cluster the highest-degree remaining point with its neighbours, and return the unit-length centres."""
    degrees = np.concatenate(
        [
            (chunk @ duplicates.T >= threshold).sum(axis=1)
            for chunk in _chunks(duplicates)
        ]
    )
    remaining = duplicates[
        np.argsort(-degrees)[: (degrees >= _MIN_DENSE_CLUSTER_SAMPLES).sum()]
    ].astype(np.float64)
    cluster_sums = []
    while len(remaining):
        leader, remaining = remaining[0], remaining[1:]
        is_neighbour = remaining @ leader >= threshold
        cluster_sums.append(leader + remaining[is_neighbour].sum(axis=0))
        remaining = remaining[~is_neighbour]
    centres = np.reshape(cluster_sums, (-1, duplicates.shape[1]))
    return centres / np.linalg.norm(centres, axis=1, keepdims=True)


def _fit_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator, n_iterations: int = 8
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(n_iterations):
        assignments = _find_nearest_centroids(points, centroids)
        counts = np.bincount(assignments, minlength=n_clusters)
        sums = np.stack(
            [np.bincount(assignments, column, n_clusters) for column in points.T],
            axis=1,
        )
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _squared_distances(chunk, centroids).argmin(axis=1)
            for chunk in _chunks(points)
        ]
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centroids.T)
    distances += (points * points).sum(axis=1)[:, None]
    distances += (centroids * centroids).sum(axis=1)
    return distances


def _chunks(points: np.ndarray) -> list[np.ndarray]:
    return np.split(points, range(_CHUNK_ROWS, len(points), _CHUNK_ROWS))
