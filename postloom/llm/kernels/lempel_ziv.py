"""Word-level relative Lempel-Ziv parsing, and the minimizer-based passages used to index texts for it."""

from typing import NamedTuple

import numpy as np

from postloom.llm.kernels.arrays import (
    RollingHash,
    enumerate_groups,
    run_starts,
    splitmix64,
)
from postloom.llm.kernels.words import Words


class Passages(NamedTuple):
    """Parallel arrays of each passage's text index, first word position, word count, minimizer and content hash."""

    text: np.ndarray
    first_word: np.ndarray
    n_words: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray


class Factor(NamedTuple):
    """A word range ``[start, end)`` of a text that also occurs in the reference ``block``."""

    start: int
    end: int
    block: int


def split_passages(words: Words, window_size: int, ngram_size: int) -> Passages:
    """Split texts into passages so that every window of ``window_size`` words is covered by one passage.

    A window's minimizer (``anchor``) is the smallest hash of its ``ngram_size``-word n-grams, so equal windows
    have equal minimizers in any text. Adjacent windows usually share a minimizer, and are then merged into
    one passage of fewer than ``2 * window_size`` words.
    """
    rolling_hash = RollingHash(words.hashes())
    ngrams_per_window = window_size - ngram_size + 1
    min_hashes = rolling_hash.windows(ngram_size)
    covered = 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    text_idx, positions = enumerate_groups(
        np.maximum(words.counts - window_size + 1, 0)
    )
    starts = words.offsets[text_idx] + positions
    minimizers = min_hashes[starts]
    # Repetitive text can keep the same minimizer indefinitely, so split long runs.
    _, run_positions = enumerate_groups(
        np.diff(np.flatnonzero(run_starts(text_idx, minimizers)), append=len(text_idx))
    )
    first_idx = np.flatnonzero(run_positions % ngrams_per_window == 0)
    n_words = np.diff(first_idx, append=len(text_idx)) + window_size - 1
    digests = rolling_hash.between(starts[first_idx], starts[first_idx] + n_words)
    return Passages(
        text_idx[first_idx],
        positions[first_idx],
        n_words,
        minimizers[first_idx].view(np.int64),
        digests.view(np.int64),
    )


class Factorizer:
    """Factorizes texts in a batch, using other texts in the same batch as reference blocks."""

    def __init__(self, words: Words, min_words: int):
        self._offsets = words.offsets
        self._min_words = min_words
        self._codes = words.codes()
        self._windows = RollingHash(splitmix64(self._codes)).windows(min_words)

    def long_factors(self, text_idx: int, blocks: range) -> list[Factor]:
        """Parse a text greedily from left to right, taking the longest match in any of the blocks.

        Only factors of at least ``min_words`` matter, so the parser skips positions with no match in the
        sorted index of reference window hashes. A greedy factor may end inside another long match and leave
        a remainder too short to qualify. Parsing therefore resumes ``min_words - 1`` words before each
        boundary, and factors may overlap. Hashes only identify candidates; matches are verified word by word.
        """
        text_start, text_end = self._offsets[text_idx : text_idx + 2]
        block_bounds = self._offsets[blocks.start : blocks.stop + 1]
        block_idx, positions = enumerate_groups(
            np.maximum(np.diff(block_bounds) - self._min_words + 1, 0)
        )
        order = np.argsort(self._windows[block_bounds[block_idx] + positions])
        block_idx, ref_starts = (
            block_idx[order],
            (block_bounds[block_idx] + positions)[order],
        )
        ref_hashes = self._windows[ref_starts]

        query_hashes = self._windows[
            text_start : max(text_start, text_end - self._min_words + 1)
        ]
        low = np.searchsorted(ref_hashes, query_hashes)
        high = np.searchsorted(ref_hashes, query_hashes, "right")
        candidate_starts = np.flatnonzero(low < high)

        factors, cursor = [], 0
        while (candidate_idx := np.searchsorted(candidate_starts, cursor)) < len(
            candidate_starts
        ):
            start = int(candidate_starts[candidate_idx])
            hits = slice(low[start], high[start])
            length, block = self._longest_match(
                text_start + start,
                text_end,
                ref_starts[hits],
                block_idx[hits] + blocks.start,
            )
            if length >= self._min_words:
                factors.append(Factor(start, start + length, block))
            cursor = start + max(length - self._min_words, 0) + 1
        return factors

    def _longest_match(
        self, start: int, end: int, ref_starts: np.ndarray, blocks: np.ndarray
    ) -> tuple[int, int]:
        best_len, best_block = 0, -1
        for ref_start, block in sorted(zip(ref_starts.tolist(), blocks.tolist())):
            max_len = min(end - start, self._offsets[block + 1] - ref_start)
            if (
                max_len > best_len
                and self._codes[start + best_len] == self._codes[ref_start + best_len]
            ):
                mismatches = np.flatnonzero(
                    self._codes[start : start + max_len]
                    != self._codes[ref_start : ref_start + max_len]
                )
                length = int(mismatches[0] if len(mismatches) else max_len)
                if length > best_len:
                    best_len, best_block = length, block
        return best_len, best_block
