"""Vectorised whitespace tokenisation, representing words as UTF-8 byte offsets."""

import numpy as np
import pyarrow as pa

from postloom.llm.kernels.arrays import (
    binary_array,
    byte_view,
    enumerate_groups,
    counts_to_offsets,
    splitmix64,
)

_LOW_BYTES = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words:
    """Words delimited by ASCII whitespace. Text ``i`` spans the word indices ``[offsets[i], offsets[i + 1])``."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = byte_view(texts)
        is_word_byte = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks. Words are read in eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = ends - starts
            return splitmix64(
                splitmix64(uint64_view[starts] & _LOW_BYTES[np.minimum(remaining, 8)])
                + remaining.view(np.uint64)
            )

        hashes = hash_blocks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        tail_block_counts = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        word_idx, block_idx = enumerate_groups(tail_block_counts)
        tail_hashes = hash_blocks(
            self.starts[long_words][word_idx] + 8 * (block_idx + 1),
            self.ends[long_words][word_idx],
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, counts_to_offsets(tail_block_counts)[:-1]
        )
        return hashes

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Codes are collision-free, but only comparable within this batch."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words = binary_array(self.data, boundaries).take(
            np.arange(len(self.starts)) * 2
        )
        return words.dictionary_encode().indices.to_numpy()
