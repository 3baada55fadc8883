"""Build a bin-packing plan from a histogram of piece lengths.

Runtime depends on the sequence capacity rather than the number of pieces, because each step applies
one combination of lengths to as many sequences as the counts allow.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENTS = 3


class PackingPattern(NamedTuple):
    """A combination of ``pieces`` (counts by length) and the number of ``sequences`` using it."""

    pieces: Counter[int]
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that exactly cover ``counts``. Lengths must be between 1 and ``capacity``.

    Start each sequence with the longest remaining piece, then look up one to three more that fill
    it exactly. Pieces with no exact fit are packed last, using best-fit decreasing.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    inventory = _PieceInventory(counts, capacity)
    patterns, residual = [], {}
    for length in sorted(counts, reverse=True):
        while inventory.counts[length] and (pieces := inventory.exact_fill(length)):
            patterns.append(PackingPattern(pieces, inventory.take_all(pieces)))
        if inventory.counts[length]:
            residual[length] = inventory.take_all(Counter([length]))
    return patterns + _best_fit_decreasing(residual, capacity)


class _PieceInventory:
    """Counts of unassigned pieces, with a subset-sum table over their lengths.

    ``_ways[n, total]`` counts the combinations of ``n`` available lengths that sum to ``total``.
    Totals are small integers, so they index the table directly.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self._capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_COMPLEMENTS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.counts[length] = count
        for length in np.flatnonzero(self.counts):
            for size in range(1, _MAX_COMPLEMENTS + 1):
                self._ways[size, length:] += self._ways[size - 1, :-length]

    def take_all(self, pieces: Counter[int]) -> int:
        """Remove as many copies of the combination as are available, and return that number."""
        num_copies = int(
            min(self.counts[length] // count for length, count in pieces.items())
        )
        for length, count in pieces.items():
            self.counts[length] -= num_copies * count
            if not self.counts[length]:
                for size in range(_MAX_COMPLEMENTS, 0, -1):
                    self._ways[size, length:] -= self._ways[size - 1, :-length]
        return num_copies

    def exact_fill(self, max_length: int) -> Counter[int] | None:
        """Find available pieces, including one of ``max_length``, that fill a sequence exactly.

        Greedily add the longest piece that fits until the remaining gap has an exact complement.
        Return None if no exact fit is found.
        """
        selected = Counter([max_length])
        gap = self._capacity - max_length
        while gap:
            for size in range(1, _MAX_COMPLEMENTS + 1):
                if completion := next(self._completions(selected, gap, size, 1), None):
                    return completion
            candidates = np.flatnonzero(self.counts[: gap + 1])[::-1]
            next_length = next(
                (int(n) for n in candidates if self.counts[n] > selected[n]), None
            )
            if next_length is None:
                return None
            selected[next_length] += 1
            gap -= next_length
        return selected

    def _completions(
        self, selected: Counter[int], gap: int, size: int, min_length: int
    ) -> Iterator[Counter[int]]:
        """Yield ``selected`` plus ``size`` pieces of at least ``min_length`` that sum to ``gap``.

        The most balanced combination comes first, which saves short pieces for later gaps.
        """
        if not self._ways[size, gap]:
            return
        if not size:
            yield selected
            return
        candidates = np.arange(gap // size, min_length - 1, -1)
        is_feasible = (self.counts[candidates] > 0) & (
            self._ways[size - 1, gap - candidates] > 0
        )
        for length in candidates[is_feasible].tolist():
            if self.counts[length] > selected[length]:
                yield from self._completions(
                    selected + Counter([length]), gap - length, size - 1, length
                )


def _best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces by best-fit decreasing, batching sequences with the same remaining capacity."""
    patterns_by_gap: list[tuple[int, PackingPattern]] = []

    def add_pattern(gap: int, pieces: Counter[int], num_sequences: int) -> None:
        if num_sequences:
            insort(
                patterns_by_gap,
                (gap, PackingPattern(pieces, num_sequences)),
                key=lambda entry: entry[0],
            )

    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            best_index = bisect_left(
                patterns_by_gap, length, key=lambda entry: entry[0]
            )
            is_new = best_index == len(patterns_by_gap)
            gap, target = (
                (capacity, PackingPattern(Counter(), remaining))
                if is_new
                else patterns_by_gap.pop(best_index)
            )
            per_sequence = min(gap // length, remaining)
            num_filled = min(target.sequences, remaining // per_sequence)
            add_pattern(
                gap - per_sequence * length,
                target.pieces + Counter({length: per_sequence}),
                num_filled,
            )
            add_pattern(
                gap, target.pieces, 0 if is_new else target.sequences - num_filled
            )
            remaining -= per_sequence * num_filled
    return [pattern for _, pattern in patterns_by_gap]
