"""A linear-chain conditional random field with two labels (Lafferty et al., 2001).

Items have named binary features. Each item also has a transition type, 0 or 1, that describes its boundary
with the previous item. Each type has its own matrix of transition weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from finpanel.llm.fitting import minimize_with_adam

# Training splits longer sequences into chunks of this length so that they can all be batched in one array.
MAX_CHAIN_LENGTH = 48


class LabelledSequence(NamedTuple):
    """A training sequence with the features, transition type (``joints``) and label of each item."""

    features: Sequence[Sequence[str]]
    joints: Sequence[int]
    labels: Sequence[int]

    def pieces(self) -> list[LabelledSequence]:
        """Split the sequence into chunks of at most ``MAX_CHAIN_LENGTH`` items."""
        starts = range(0, len(self.labels), MAX_CHAIN_LENGTH)
        return [
            LabelledSequence(
                *(values[start : start + MAX_CHAIN_LENGTH] for values in self)
            )
            for start in starts
        ]


class ChainModel(NamedTuple):
    """CRF parameters: each feature's weight for label 1 over label 0, and ``transitions[type][prev_label][label]``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], transition_types: Sequence[int]
    ) -> list[int]:
        """Return the most probable label sequence using the Viterbi algorithm. Ties resolve to label 0."""
        best_scores, backpointers = (0.0, 0.0), []
        for feature_names, transition_type in zip(features, transition_types):
            (w00, w01), (w10, w11) = (
                self.transitions[transition_type] if backpointers else ((0, 0), (0, 0))
            )
            to_0 = (best_scores[0] + w00, best_scores[1] + w10)
            to_1 = (best_scores[0] + w01, best_scores[1] + w11)
            backpointers.append((int(to_0[1] > to_0[0]), int(to_1[1] > to_1[0])))
            best_scores = max(to_0), max(to_1) + sum(
                self.weights.get(name, 0.0) for name in feature_names
            )
        labels = []
        label = int(best_scores[1] > best_scores[0])
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


def fit_crf(
    sequences: Sequence[LabelledSequence], l2_penalty: float = 0.3, num_steps: int = 150
) -> ChainModel:
    """Fit a CRF by maximising the conditional log-likelihood minus ``l2_penalty`` times half the squared weights."""
    feature_names = sorted(
        {name for sequence in sequences for item in sequence.features for name in item}
    )
    feature_index = {name: index for index, name in enumerate(feature_names)}
    chunks = [
        list(zip(*chunk)) for sequence in sequences for chunk in sequence.pieces()
    ]
    items = [item for chunk in chunks for item in chunk]
    mask = (
        np.arange(MAX_CHAIN_LENGTH)
        < np.array([len(chunk) for chunk in chunks], int)[:, None]
    )
    features = np.zeros((len(items), len(feature_names)), np.float32)
    for row, (item, _, _) in enumerate(items):
        features[row, [feature_index[name] for name in item]] = 1
    transition_types, labels = np.zeros((2, *mask.shape), int)
    transition_types[mask], labels[mask] = [item[1] for item in items], [
        item[2] for item in items
    ]
    types_one_hot = np.eye(2)[transition_types[:, 1:]] * mask[:, 1:, None]
    observed_counts = np.einsum(
        "ctk,cta,ctb->kab",
        types_one_hot,
        np.eye(2)[labels[:, :-1]],
        np.eye(2)[labels[:, 1:]],
    )
    weights = np.zeros(len(feature_names), np.float32)
    transitions = np.zeros((2, 2, 2))

    def compute_gradients() -> list[np.ndarray]:
        scores = np.zeros(mask.shape)
        scores[mask] = features @ weights
        unary, pairwise = compute_marginals(
            scores, transitions[transition_types] * mask[:, :, None, None]
        )
        return [
            (unary - labels)[mask].astype(np.float32) @ features + l2_penalty * weights,
            np.tensordot(types_one_hot, pairwise, ([0, 1], [0, 1]))
            - observed_counts
            + l2_penalty * transitions,
        ]

    minimize_with_adam([weights, transitions], compute_gradients, num_steps, rate=0.3)
    return ChainModel(dict(zip(feature_names, weights.tolist())), transitions.tolist())


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get the marginal probability of label 1 at each item and of each adjacent label pair.

    ``scores`` has shape (sequence, item) and ``transitions`` has shape (sequence, item, previous label, label).
    Zero padding does not affect the result.
    """
    potentials = np.exp(transitions)
    potentials[:, 0] = 1
    potentials[..., 1] *= np.exp(np.clip(scores, -200, 200))[..., None]
    forward, backward = np.ones((2, *scores.shape, 2))
    for t in range(scores.shape[1]):
        message = np.einsum("ca,cab->cb", forward[:, t - 1], potentials[:, t])
        forward[:, t] = message / (message[:, :1] + message[:, 1:])
    for t in range(scores.shape[1] - 1, 0, -1):
        message = np.einsum("cab,cb->ca", potentials[:, t], backward[:, t])
        backward[:, t - 1] = message / (message[:, :1] + message[:, 1:])
    unary = forward * backward
    pairwise = forward[:, :-1, :, None] * potentials[:, 1:] * backward[:, 1:, None, :]
    return unary[..., 1] / unary.sum(axis=-1), pairwise / pairwise.sum(
        axis=(-2, -1), keepdims=True
    )
