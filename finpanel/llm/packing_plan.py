"""Bin packing of piece lengths into sequences. Planning needs only the number of pieces of each length,
so its cost scales with the sequence capacity rather than the corpus size."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

Lengths = tuple[int, ...]


class ComplementIndex:
    """Hash index from a target sum to the singles, pairs and triples of available lengths that add up to it.

    Each entry is a cursor over the combinations for its sum. Remaining counts only decrease, so an exhausted
    combination is never revisited. With ``balanced_first``, combinations of similar lengths come first,
    which conserves short pieces; otherwise combinations with the longest piece come first.
    """

    def __init__(
        self, remaining_counts: np.ndarray, sizes: tuple[int, ...], balanced_first: bool
    ):
        self._stock = remaining_counts
        self._direction = 1 if balanced_first else -1
        self._tables: dict[int, dict[int, tuple[Lengths | None, Iterator[Lengths]]]] = {
            size: {} for size in sizes
        }

    def find(self, gap: int, reserved: Lengths) -> Lengths | None:
        """Return the fewest lengths that sum to ``gap`` and are available in addition to the ``reserved`` lengths."""
        for size, table in self._tables.items():
            if gap not in table:
                cursor = self._combinations(gap, size, gap)
                table[gap] = next(cursor, None), cursor
            current, cursor = table[gap]
            while current and not count_available_copies(
                self._stock, reserved + current
            ):
                current = next(cursor, None)
            table[gap] = current, cursor
            if current:
                return current
        return None

    def _combinations(
        self, total: int, size: int, max_length: int
    ) -> Iterator[Lengths]:
        """Yield descending tuples of ``size`` lengths, each at most ``max_length``, that sum to ``total``."""
        min_first = -(-total // size)
        candidates = min_first + np.flatnonzero(
            self._stock[min_first : min(max_length, total) + 1]
        )
        if size == 2:
            candidates = candidates[self._stock[total - candidates] > 0]
        for first in candidates[:: self._direction].tolist():
            for rest in (
                self._combinations(total - first, size - 1, first) if size > 1 else [()]
            ):
                yield first, *rest


def count_available_copies(remaining_counts: np.ndarray, lengths: Lengths) -> int:
    """Return how many copies of the combination ``lengths`` can be built from the remaining pieces."""
    return int(
        min(remaining_counts[length] // lengths.count(length) for length in lengths)
    )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> dict[Lengths, int]:
    """Return a plan that packs all pieces, as the number of sequences per combination of lengths.

    Whether short or long pieces are scarce depends on the corpus, so complements are searched in both
    orders, and once using only single pieces. The plan with the fewest sequences is returned.
    """
    strategies = [((1, 2, 3), True), ((1, 2, 3), False), ((1,), False)]
    return dict(
        min(
            (
                _plan_exact_fit(length_counts, capacity, *strategy)
                for strategy in strategies
            ),
            key=Counter.total,
        )
    )


def _plan_exact_fit(
    length_counts: Mapping[int, int],
    capacity: int,
    sizes: tuple[int, ...],
    balanced_first: bool,
) -> Counter[Lengths]:
    """Match each piece, longest first, with one to three others that fill its sequence exactly.

    Pieces longer than half the capacity each need their own sequence anyway, so they get the tightest fit
    immediately, before shorter pieces consume their complements. Best-fit decreasing packs the unmatched pieces.
    """
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(length_counts)] = list(length_counts.values())
    index = ComplementIndex(remaining_counts, sizes, balanced_first)
    plan = Counter()

    def allocate(lengths: Lengths) -> None:
        copies = count_available_copies(remaining_counts, lengths)
        np.subtract.at(remaining_counts, list(lengths), copies)
        plan[lengths] += copies

    for length in range(capacity - 1, 0, -1):
        gap = capacity - length
        for target_sum in range(gap, 0, -1) if length > gap else [gap]:
            while remaining_counts[length] and (
                complement := index.find(target_sum, (length,))
            ):
                allocate((length, *complement))
            if not remaining_counts[length]:
                break
    return best_fit_decreasing(remaining_counts, capacity, begun=plan)


def best_fit_decreasing(
    length_counts: np.ndarray, capacity: int, begun: Mapping[Lengths, int] | None = None
) -> Counter[Lengths]:
    """Pack each piece, longest first, into the fullest sequence with room. Identical sequences are updated in bulk."""
    sequences_by_gap: dict[int, Counter[Lengths]] = defaultdict(Counter)
    for lengths, copies in (begun or {}).items():
        sequences_by_gap[capacity - sum(lengths)][lengths] = copies
    for length in range(capacity, 0, -1):
        remaining = int(length_counts[length])
        while remaining:
            gap = next(
                (gap for gap in range(length, capacity) if sequences_by_gap[gap]),
                capacity,
            )
            lengths, available = (
                sequences_by_gap[gap].popitem() if gap < capacity else ((), remaining)
            )
            per_sequence = min(gap // length, remaining)
            copies = min(available, remaining // per_sequence)
            if lengths and copies < available:
                sequences_by_gap[gap][lengths] = available - copies
            sequences_by_gap[gap - per_sequence * length][
                lengths + (length,) * per_sequence
            ] += copies
            remaining -= per_sequence * copies
    return Counter(
        {
            lengths: copies
            for group in sequences_by_gap.values()
            for lengths, copies in group.items()
        }
    )
