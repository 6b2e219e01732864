"""Chunk splitting and caching, so each distinct chunk of text is tokenised only once.

A tokenizer never merges across certain byte pairs, so texts can be split there into roughly word-sized
chunks. A small set of chunks makes up most of any corpus, so their results cache well.
"""

from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np

from postloom.llm.kernels.arrays import binary_array

MAX_CACHED_CHUNKS = 600_000
MAX_CACHED_CHUNK_BYTES = 48


def split_distinct_chunks(
    data: np.ndarray, text_bounds: np.ndarray, split_after: np.ndarray
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Split texts after each byte ``i`` where ``split_after[i]`` is true, and dictionary-encode the chunks.

    Returns the distinct chunks, each chunk's dictionary index, and the per-text chunk offsets.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(split_after) + 1] = split_after
    is_boundary[text_bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = binary_array(data, boundaries).dictionary_encode()
    return (
        encoded.dictionary.to_pylist(),
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, text_bounds),
    )


class ChunkCache[Result]:
    """Cache of ``compute`` results for short chunks. When full, evicts the newer half, which tends to be rarer."""

    def __init__(self, compute: Callable[[list[str]], Iterable[Result]]):
        self._compute = compute
        self._known: dict[bytes, Result] = {}

    def results(self, chunks: list[bytes]) -> list[Result]:
        """Return the result for each chunk, computing only the cache misses."""
        if len(self._known) > MAX_CACHED_CHUNKS:
            self._known = dict(islice(self._known.items(), MAX_CACHED_CHUNKS // 2))
        results = list(map(self._known.get, chunks))
        misses = [idx for idx, result in enumerate(results) if result is None]
        for idx, result in zip(
            misses,
            self._compute([chunks[idx].decode(errors="replace") for idx in misses]),
        ):
            results[idx] = result
            if len(chunks[idx]) <= MAX_CACHED_CHUNK_BYTES:
                self._known[chunks[idx]] = result
        return results
