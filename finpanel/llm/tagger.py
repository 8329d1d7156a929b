"""A linear-chain conditional random field (CRF) for tagging spans of several kinds (Lafferty et al., 2001).

Labels use BIO encoding: 0 is outside any span, 2k + 1 begins a span of kind k, and 2k + 2 continues it. A token's
label is scored from its own features and those of its neighbours. Line breaks are always labelled outside, so
multiple texts can be concatenated and processed as one sequence.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import cycle, islice
from random import Random
from typing import NamedTuple

import numpy as np

from finpanel.llm.texts import lengths_to_offsets, offsets_to_segment_ids
from finpanel.llm.word_shapes import Tokens, tokenize

CONTEXT_RADIUS = 3
# The context window cannot cross this separator, so a text's labels are independent of adjacent texts.
TEXT_SEPARATOR = "\n" * CONTEXT_RADIUS
BATCH_CHARS = 1 << 19
LANE_TOKENS = 256

_CONTEXT_OFFSETS = range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
_WARMUP_TOKENS = 16
_MINIBATCH_SIZE = 200
_MIN_STEPS = 50
# Rarer words and shapes get no weight, which trains the model to handle out-of-vocabulary ones.
_MIN_FEATURE_COUNT = 4
# Sums of multiples of this step are exact in float32, so they do not depend on summation order.
_WEIGHT_QUANTIZATION_STEP = 2.0**-10


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


Example = tuple[str, Sequence[Span]]


class Tagger(NamedTuple):
    """A trained CRF. ``weights`` has shape (context offset, label, feature); ``transitions`` (prev label, label)."""

    kinds: list[str]
    features: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def spans(self, text: str, batch_chars: int = BATCH_CHARS) -> Iterator[Span]:
        """Yield the most probable spans in ``text``.

        Decoding needs a few hundred bytes per token, so whole lines are processed in batches of about ``batch_chars``.
        Each batch includes the surrounding lines as context, so the result does not depend on batch boundaries.
        """
        batch_start = 0
        while batch_start < len(text):
            low, high = batch_start, (
                batch_end := text.find("\n", batch_start + batch_chars) + 1 or len(text)
            )
            for _ in range(CONTEXT_RADIUS):
                low = text.rfind("\n", 0, max(low - 1, 0)) + 1
                high = text.find("\n", high) + 1 or len(text)
            offset = low - len(TEXT_SEPARATOR)
            for kind, start, end in self._decode(
                TEXT_SEPARATOR + text[low:high] + TEXT_SEPARATOR
            ):
                if batch_start <= start + offset < batch_end:
                    yield Span(kind, start + offset, end + offset)
            batch_start = batch_end

    def _decode(self, text: str) -> Iterator[Span]:
        design = _DesignMatrix.of(text, self.features)
        tokens = design.tokens
        labels = viterbi(design.scores(self.weights), self.transitions)
        first_indices = np.flatnonzero(labels % 2)
        boundaries = np.flatnonzero((labels % 2 == 1) | (labels == 0))
        last_indices = (
            boundaries[np.searchsorted(boundaries, first_indices, "right")] - 1
        )
        kinds = (self.kinds[label // 2] for label in labels[first_indices])
        return map(
            Span,
            kinds,
            tokens.starts[first_indices].tolist(),
            tokens.ends[last_indices].tolist(),
        )


def concatenate_texts(texts: Sequence[str]) -> tuple[str, np.ndarray]:
    """Join the texts with separators around each, and return the result with their start offsets."""
    return TEXT_SEPARATOR.join(["", *texts, TEXT_SEPARATOR]), lengths_to_offsets(
        [len(text) + len(TEXT_SEPARATOR) for text in texts]
    ) + len(TEXT_SEPARATOR)


class _DesignMatrix(NamedTuple):
    """Tokens and the known feature ids of each token type, stored in CSR layout and indexed by ``offsets``."""

    tokens: Tokens
    features: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, text: str, feature_names: Sequence[str]) -> _DesignMatrix:
        """Build the design matrix for ``text``. Every token type has feature 0, the bias."""
        tokens = tokenize(
            text,
            [
                name.removeprefix("word:")
                for name in feature_names
                if name.startswith("word:")
            ],
        )
        name_to_id = {name: feature_id for feature_id, name in enumerate(feature_names)}
        ids_by_type = [
            [0, *(name_to_id[name] for name in names if name in name_to_id)]
            for names in tokens.features
        ]
        return cls(
            tokens,
            np.concatenate(ids_by_type),
            lengths_to_offsets(list(map(len, ids_by_type))),
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the emission scores with shape (token, label)."""
        scores = np.zeros((len(self.tokens.types), weights.shape[1]), weights.dtype)
        for offset, offset_weights in zip(_CONTEXT_OFFSETS, weights):
            type_scores = np.add.reduceat(
                offset_weights.take(self.features, axis=1), self.offsets[:-1], axis=1
            ).T.copy()
            scores += type_scores.take(np.roll(self.tokens.types, -offset), axis=0)
        scores[self.tokens.breaks] = _outside_label_scores(weights.shape[1])
        return scores


class NegativeLogLikelihood:
    """The negative conditional log-likelihood of labelled texts, and its gradients."""

    def __init__(
        self, examples: Sequence[Example], kinds: Sequence[str], features: Sequence[str]
    ):
        text, text_offsets = concatenate_texts(
            [example_text for example_text, _ in examples]
        )
        self._design = _DesignMatrix.of(text, features)
        tokens = self._design.tokens

        self._labels = np.zeros(len(tokens.types), int)
        for offset, (example_text, spans) in zip(text_offsets, examples):
            for kind, start, end in spans:
                first = np.searchsorted(tokens.ends, offset + max(start, 0), "right")
                span_labels = self._labels[
                    first : np.searchsorted(
                        tokens.starts, offset + min(end, len(example_text))
                    )
                ]
                span_labels[:] = 2 * kinds.index(kind) + 2
                span_labels[:1] -= 1
        self._labels[tokens.breaks] = 0
        # A span interrupted by a line break or another span resumes with a begin label.
        self._labels[1:] -= np.isinf(
            _build_transition_mask(len(kinds))[self._labels[:-1], self._labels[1:]]
        )

        token_indices = np.arange(len(tokens.types))
        pos_in_line = token_indices - np.maximum.accumulate(
            token_indices * tokens.breaks
        )
        self._steps = np.split(
            np.argsort(pos_in_line, kind="stable"),
            np.cumsum(np.bincount(pos_in_line))[:-1],
        )[1:]
        self._of_types = _ColumnGroups.of(tokens.types, token_indices)
        self._of_features = _ColumnGroups.of(
            self._design.features, offsets_to_segment_ids(self._design.offsets)
        )

    def __call__(
        self, weights: np.ndarray, transitions: np.ndarray, margin: float = 0
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the loss and its weight and transition gradients with the forward-backward algorithm.

        Each step advances all sufficiently long lines by one token. False positives get a score advantage of
        ``margin``, which the weights must learn to overcome.
        """
        scores = self._design.scores(weights)
        labels = self._labels
        scores[labels == 0, 0] -= margin
        scores -= scores.max(axis=1, keepdims=True)
        potentials = np.exp(scores, dtype=float)
        exp_transitions = np.exp(transitions, dtype=float)
        alpha, beta = potentials.copy(), potentials.copy()
        log_partition = 0.0
        for indices in self._steps:
            unnormalized = alpha[indices - 1] @ exp_transitions * potentials[indices]
            scale = unnormalized.sum(axis=1, keepdims=True)
            alpha[indices], log_partition = (
                unnormalized / scale,
                log_partition + np.log(scale).sum(),
            )
        for indices in reversed(self._steps):
            unnormalized = beta[indices + 1] @ exp_transitions.T * potentials[indices]
            beta[indices] = unnormalized / unnormalized.sum(axis=1, keepdims=True)
        forward_messages = alpha[:-1] @ exp_transitions
        log_partition += np.log(
            forward_messages[self._design.tokens.breaks[1:], 0]
        ).sum()
        beta[1:] /= np.einsum("tl,tl->t", forward_messages, beta[1:])[:, None]

        score_grad = np.zeros(scores.shape[::-1], weights.dtype)
        score_grad[:, 1:] = (forward_messages * beta[1:]).T
        score_grad[labels[1:], np.arange(1, len(labels))] -= 1
        transition_grad = exp_transitions * (alpha[:-1].T @ beta[1:])
        np.subtract.at(transition_grad, (labels[:-1], labels[1:]), 1)
        gold_score = (
            scores[np.arange(len(labels)), labels].sum()
            + transitions[labels[:-1], labels[1:]].sum()
        )
        return (
            log_partition - gold_score,
            self._by_feature(score_grad, weights.shape),
            transition_grad,
        )

    def _by_feature(self, score_grad: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
        weight_grad = np.zeros(shape, score_grad.dtype)
        for offset, grad in zip(_CONTEXT_OFFSETS, weight_grad):
            grad[:, self._of_features.names] = self._of_features.sums(
                self._of_types.sums(np.roll(score_grad, offset, 1))
            )
        return weight_grad


class _ColumnGroups(NamedTuple):
    """Column indices sorted by group, with the id and start offset of each group."""

    members: np.ndarray
    names: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, group_ids: np.ndarray, column_indices: np.ndarray) -> _ColumnGroups:
        order = np.argsort(group_ids, kind="stable")
        return cls(
            column_indices[order], *np.unique(group_ids[order], return_index=True)
        )

    def sums(self, matrix: np.ndarray) -> np.ndarray:
        return np.add.reduceat(matrix.take(self.members, axis=1), self.starts, axis=1)


def select_feature_names(examples: Sequence[Example]) -> list[str]:
    """Return the bias plus the word and shape features that occur at least ``_MIN_FEATURE_COUNT`` times."""
    text, _ = concatenate_texts([example_text for example_text, _ in examples])
    word_counts = Counter(
        text[start:end].lower() for start, end in zip(*tokenize(text)[:2])
    )
    tokens = tokenize(
        text,
        [
            word
            for word, count in word_counts.items()
            if count >= _MIN_FEATURE_COUNT and word[0].isalpha()
        ],
    )
    feature_counts = Counter()
    for type_features, count in zip(
        tokens.features, np.bincount(tokens.types).tolist()
    ):
        feature_counts.update(dict.fromkeys(type_features, count))
    return [
        "bias",
        *sorted(
            name
            for name, count in feature_counts.items()
            if count >= _MIN_FEATURE_COUNT
        ),
    ]


def train_tagger(
    examples: Sequence[Example],
    epochs: int = 5,
    learning_rate: float = 0.5,
    margin: float = 2,
) -> Tagger:
    """Train a tagger by maximum likelihood with minibatch AdaGrad. A larger ``margin`` favours precision."""
    kinds = sorted({kind for _, spans in examples for kind, _, _ in spans})
    features = select_feature_names(examples)
    n_batches = math.ceil(len(examples) / _MINIBATCH_SIZE)
    mask = _build_transition_mask(len(kinds))
    # Without shuffling, each minibatch could contain a single span kind, and later updates would undo earlier ones.
    shuffled = Random(0).sample(examples, len(examples))
    loss_fns = [
        NegativeLogLikelihood(shuffled[i::n_batches], kinds, features)
        for i in range(n_batches)
    ]
    weights = np.zeros((len(_CONTEXT_OFFSETS), len(mask), len(features)), np.float32)
    transitions = np.zeros_like(mask)
    squared_grad_sums = [np.ones_like(weights), np.ones_like(transitions)]
    for loss_fn in islice(cycle(loss_fns), max(epochs * n_batches, _MIN_STEPS)):
        _, *gradients = loss_fn(weights, transitions + mask, margin)
        for params, gradient, squared_grad_sum in zip(
            (weights, transitions), gradients, squared_grad_sums
        ):
            squared_grad_sum += gradient * gradient
            params -= learning_rate * gradient / np.sqrt(squared_grad_sum)
    quantized = (
        np.round(params / _WEIGHT_QUANTIZATION_STEP) * _WEIGHT_QUANTIZATION_STEP
        for params in (weights, transitions + mask)
    )
    return Tagger(kinds, features, *quantized)


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, lane_tokens: int = LANE_TOKENS
) -> np.ndarray:
    """Return the highest-scoring label sequence for ``scores`` of shape (token, label).

    The sequence is assumed to be preceded and followed by label 0. Ties resolve to the lower label.

    The sequence is split into lanes that are decoded together as one batch. Each lane starts from a guess of its
    neighbour's final state and is rerun if the guess was wrong, so the result is exact (Maleki et al., 2014).
    """
    n_tokens, n_labels = scores.shape
    n_lanes = math.ceil((n_tokens + 1) / lane_tokens)
    padding = np.tile(
        _outside_label_scores(n_labels), (n_lanes * lane_tokens - n_tokens, 1)
    )
    scores = (
        np.concatenate([scores, padding])
        .reshape(n_lanes, lane_tokens, n_labels)
        .transpose(1, 2, 0)
        .copy()
    )
    forward = partial(_viterbi_forward, transitions)
    backtrack = partial(_viterbi_backtrack, transitions)

    warmup = forward(
        np.zeros((n_labels, n_lanes), scores.dtype), scores[-_WARMUP_TOKENS:]
    )
    trellis = _run_lanes_until_consistent(
        forward, scores, np.roll(warmup[-1], 1, axis=-1), direction=1
    )
    path = _run_lanes_until_consistent(
        backtrack, trellis[::-1], np.zeros((1, n_lanes), int), direction=-1
    )
    return path[::-1, 0].T.ravel()[:n_tokens]


def _run_lanes_until_consistent(
    run: Callable, inputs: np.ndarray, initial: np.ndarray, direction: int
) -> np.ndarray:
    """Run all lanes, then rerun them as needed until each initial state matches the neighbour's final state."""
    states = run(initial, inputs)
    while True:
        incoming = np.roll(states[-1], direction, axis=-1)
        stale_lanes = np.flatnonzero((incoming != initial).any(axis=0))
        if not len(stale_lanes):
            return states
        states[..., stale_lanes], initial = (
            run(incoming[:, stale_lanes], inputs[..., stale_lanes]),
            incoming,
        )


def _viterbi_forward(
    transitions: np.ndarray, best: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the (step, label, lane) trellis of best path scores, relative to the top label at each step."""
    trellis = np.empty_like(scores)
    for step, step_scores in enumerate(scores):
        best = (best[:, None] + transitions[:, :, None]).max(axis=0) + step_scores
        trellis[step] = best = best - best.max(axis=0)
    return trellis


def _viterbi_backtrack(
    transitions: np.ndarray, following: np.ndarray, trellis: np.ndarray
) -> np.ndarray:
    path = np.empty((len(trellis), *following.shape), int)
    for step, best in enumerate(trellis):
        path[step] = following = (best + transitions[:, following[0]]).argmax(
            axis=0, keepdims=True
        )
    return path


def _outside_label_scores(n_labels: int) -> np.ndarray:
    return np.float32([0] + [-np.inf] * (n_labels - 1))


def _build_transition_mask(n_kinds: int) -> np.ndarray:
    """Return a mask that is ``-inf`` for transitions that continue a span without beginning it, and 0 elsewhere."""
    prev_label, label = np.ogrid[: 2 * n_kinds + 1, : 2 * n_kinds + 1]
    allowed = (
        (label == 0)
        | (label % 2 == 1)
        | (prev_label == label)
        | (prev_label == label - 1)
    )
    return np.where(allowed, 0, -np.inf).astype(np.float32)
