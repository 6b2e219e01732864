"""Build a bin-packing plan from a histogram of piece lengths.

Pieces of equal length are interchangeable, so they are assigned in bulk. The plan's size and the time to
build it depend only on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A layout shared by ``copies`` sequences, with ``(length, count)`` contents and ``free`` unused tokens each."""

    free: int
    contents: tuple[tuple[int, int], ...]
    copies: int


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Apply dominance reduction, then pack the remaining pieces with best-fit decreasing."""
    fixed_patterns, remaining_counts = fix_dominant_sets(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining_counts, capacity)


def fix_dominant_sets(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return patterns of up to three pieces that belong to some optimal packing, and the remaining counts.

    Implements the reduction from Martello and Toth, "Lower bounds and reduction procedures for the bin packing
    problem" (1990). Removing pieces only removes alternatives, so each dominant set is fixed as many times as
    the counts allow.
    """
    remaining = _RemainingPieces(counts)
    fixed_patterns = []
    changed = True
    while changed:
        changed = False
        for length in remaining.lengths[::-1]:
            while remaining.counts[length] and (
                members := _find_dominant_set(remaining, length, capacity)
            ):
                contents = Counter(members)
                copies = min(
                    remaining.counts[member] // per_sequence
                    for member, per_sequence in contents.items()
                )
                for member, per_sequence in contents.items():
                    remaining.remove(member, per_sequence * copies)
                fixed_patterns.append(
                    PackingPattern(
                        capacity - sum(members), tuple(contents.items()), copies
                    )
                )
                changed = True
    return fixed_patterns, dict(+remaining.counts)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence that has room for it."""
    patterns: list[PackingPattern] = []
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            best_index = bisect_left(patterns, (length,))
            best_fit = (
                patterns.pop(best_index)
                if best_index < len(patterns)
                else PackingPattern(capacity, (), remaining)
            )
            # A sequence that takes one piece stays the best fit for the next until it runs out of space.
            per_sequence = min(best_fit.free // length, remaining)
            num_filled = min(best_fit.copies, remaining // per_sequence)
            insort(
                patterns,
                PackingPattern(
                    best_fit.free - per_sequence * length,
                    (*best_fit.contents, (length, per_sequence)),
                    num_filled,
                ),
            )
            if best_fit.contents and num_filled < best_fit.copies:
                insort(patterns, best_fit._replace(copies=best_fit.copies - num_filled))
            remaining -= per_sequence * num_filled
    return patterns


class _RemainingPieces:
    """A multiset of the piece lengths not yet assigned to a pattern."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = +Counter(counts)
        self.lengths = sorted(self.counts)

    def remove(self, length: int, count: int) -> None:
        self.counts[length] -= count
        if not self.counts[length]:
            self.lengths.remove(length)

    def longest(self, limit: int, reserved: tuple[int, ...]) -> int:
        """Return the longest length up to ``limit`` after excluding the ``reserved`` pieces, or 0 if there is none."""
        candidates = (
            self.lengths[index]
            for index in reversed(range(bisect_right(self.lengths, limit)))
        )
        return next(
            (
                length
                for length in candidates
                if self.counts[length] > reserved.count(length)
            ),
            0,
        )

    def holds(
        self, count: int, free_space: int, reserved: int, longer_than: int = 0
    ) -> bool:
        """Check if ``count`` pieces longer than ``longer_than`` fit in ``free_space``, excluding one ``reserved`` piece."""
        shortest = list(islice(self._ascending(longer_than, reserved), count))
        return len(shortest) == count and sum(shortest) <= free_space

    def _ascending(self, longer_than: int, reserved: int) -> Iterator[int]:
        for length in islice(
            self.lengths, bisect_right(self.lengths, longer_than), None
        ):
            for _ in range(self.counts[length] - (length == reserved)):
                yield length


def _find_dominant_set(
    remaining: _RemainingPieces, length: int, capacity: int
) -> tuple[int, ...] | None:
    """Return a feasible set containing a piece of ``length`` that dominates all other such sets, or None."""
    free_space = capacity - length
    longest_fit = remaining.longest(free_space, (length,))
    if not longest_fit:
        return (length,)
    if longest_fit == free_space or not remaining.holds(2, free_space, length):
        return length, longest_fit
    if remaining.holds(3, free_space, length):
        return None

    candidates = (
        first
        for first in remaining.lengths
        if first <= longest_fit and remaining.counts[first] > (first == length)
    )
    max_pair_length = max(
        first + remaining.longest(free_space - first, (length, first))
        for first in candidates
    )
    if max_pair_length <= longest_fit:
        return length, longest_fit
    third = remaining.longest(free_space - longest_fit, (length, longest_fit))
    if third and not remaining.holds(2, free_space, length, longer_than=third):
        return length, longest_fit, third
    return None
