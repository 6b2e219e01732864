"""MinHash signatures of word shingles, and collision counting by merging posting lists."""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postloom.llm.kernels.arrays import (
    RollingHash,
    enumerate_groups,
    counts_to_offsets,
    run_starts,
    splitmix64,
)
from postloom.llm.kernels.words import Words

NUM_PERMUTATIONS = 64

_MULTIPLIERS = splitmix64(np.arange(NUM_PERMUTATIONS)) | np.uint64(1)


class SimilarityCriterion(NamedTuple):
    """The Jaccard threshold for near duplicates, and the minimum signature collisions for a candidate pair."""

    shingle_words: int
    min_percent: int
    min_collisions: int

    def is_met[Number](self, intersection_size: Number, size_sum: Number) -> Number:
        """Check the Jaccard threshold, given two sets' intersection size and the sum of their sizes."""
        return 100 * intersection_size >= self.min_percent * (
            size_sum - intersection_size
        )

    def links(self, left: set, right: set) -> bool:
        """Check whether two full shingle sets meet the Jaccard threshold."""
        return self.is_met(len(left & right), len(left) + len(right))


def shingle_set(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ASCII-lowercased n-grams of ``shingle_words`` words; a shorter text is one shingle."""
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
    )


def hash_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's ``shingle_set``, concatenated, and the per-text offsets."""
    words = Words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_idx, positions = enumerate_groups(counts)
    starts = words.offsets[text_idx] + positions
    shingles = RollingHash(words.hashes()).between(starts, starts + widths[text_idx])
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    distinct_mask = run_starts(text_idx, shingles)
    return shingles[distinct_mask], counts_to_offsets(
        np.bincount(text_idx[distinct_mask], minlength=len(texts))
    )


def compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one signature row per non-empty set. Each key is a minimum hash with its coordinate in the low bits."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    minima = np.column_stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in _MULTIPLIERS
        ]
    )
    return (
        minima * np.uint64(NUM_PERMUTATIONS)
        + np.arange(NUM_PERMUTATIONS, dtype=np.uint64)
    ).view(np.int64)


def compute_match_threshold(similarity: float, max_miss_rate: float) -> int:
    """Return the highest collision threshold whose false-negative rate at ``similarity`` is within ``max_miss_rate``."""
    binomial_pmf = (
        math.comb(NUM_PERMUTATIONS, k)
        * similarity**k
        * (1 - similarity) ** (NUM_PERMUTATIONS - k)
        for k in range(NUM_PERMUTATIONS)
    )
    return sum(miss_rate <= max_miss_rate for miss_rate in accumulate(binomial_pmf))


def merge_skip(
    posting_lists: list[list[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(id, count)`` for each id that occurs in at least ``threshold`` of the ascending posting lists.

    Implements MergeSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
    Searches" (2008): no id below the ``threshold``-th smallest head can qualify, so all lists skip ahead to it.
    """
    heap = [
        (postings[0], list_idx, 0) for list_idx, postings in enumerate(posting_lists)
    ]
    heapify(heap)
    while len(heap) >= threshold:
        min_id, popped = heap[0][0], []
        while heap and heap[0][0] == min_id:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            yield min_id, len(popped)
            target = min_id + 1
        else:
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, list_idx, position in popped:
            position = bisect_left(posting_lists[list_idx], target, position)
            if position < len(posting_lists[list_idx]):
                heappush(heap, (posting_lists[list_idx][position], list_idx, position))
