"""Word shape and repetition features for text quality scoring."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa

from postloom.llm.kernels.arrays import RollingHash, counts_to_offsets, splitmix64
from postloom.llm.kernels.words import Words

# The most common function words in English, German, French, Spanish, Italian, Portuguese and Dutch.
FUNCTION_WORDS = (
    "the of and to in a is that it for on was with as be by are this at from have "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine "
    "de la le et les en un du une que est pour qui dans par pas sur "
    "el y los del se las por con no una su para al es lo "
    "di e il che non per o da do em um não het een van dat op te"
).split()

LOWER, UPPER, OTHER_LETTER, DIGIT, PUNCTUATION, SYMBOL = (1 << bit for bit in range(6))
LETTER = LOWER | UPPER | OTHER_LETTER

_BYTE_CLASSES = np.full(256, SYMBOL, np.uint8)
_BYTE_CLASSES[128:] = OTHER_LETTER
for _kind, _characters in (
    (LOWER, string.ascii_lowercase),
    (UPPER, string.ascii_uppercase),
    (DIGIT, string.digits),
    (PUNCTUATION, ".,;:!?'\"()-"),
    (0, string.whitespace),
):
    _BYTE_CLASSES[list(_characters.encode())] = _kind

_FUNCTION_WORD_HASHES = np.sort(Words(pa.array(FUNCTION_WORDS)).hashes())


class WordFeatures:
    """Feature arrays with one element per word of the given texts."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts)
        self.text = np.repeat(np.arange(len(texts)), words.counts)
        self.hashes = words.hashes()
        self.size = words.ends - words.starts
        self.kinds = np.bitwise_or.reduceat(
            _BYTE_CLASSES.take(words.data), words.starts
        )
        self.last_byte = words.data[words.ends - 1]

    def has(self, class_mask: int) -> np.ndarray:
        """Return whether each word contains a character from any class in ``class_mask``."""
        return self.kinds & class_mask > 0

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average per-word values for each text, returning 0 for texts with no words."""
        return np.bincount(self.text, values, len(self.words.counts)) / np.maximum(
            self.words.counts, 1
        )

    @cached_property
    def is_other_script(self) -> np.ndarray:
        """Whether the word has non-ASCII characters and no ASCII letters, so Latin-script heuristics do not apply."""
        return self.kinds & LETTER == OTHER_LETTER

    @cached_property
    def is_function_word(self) -> np.ndarray:
        """Whether the word is in ``FUNCTION_WORDS``."""
        nearest = _FUNCTION_WORD_HASHES.take(
            np.searchsorted(_FUNCTION_WORD_HASHES, self.hashes), mode="clip"
        )
        return nearest == self.hashes

    @cached_property
    def ends_in_sign(self) -> np.ndarray:
        """Whether the word ends in punctuation or a symbol."""
        return _BYTE_CLASSES[self.last_byte] >= PUNCTUATION

    @cached_property
    def ends_in_doubled_sign(self) -> np.ndarray:
        """Whether the word ends in a repeated punctuation mark or symbol, as in ``wow!!``."""
        is_doubled = (
            self.words.data.take(self.words.ends - 2, mode="clip") == self.last_byte
        )
        return self.ends_in_sign & is_doubled & (self.size > 1)

    @cached_property
    def word_gap(self) -> np.ndarray:
        """Distance in words to the word's previous occurrence in the same text, or 0 if there is none."""
        return self._gaps(self.hashes)

    @cached_property
    def phrase_gap(self) -> np.ndarray:
        """Like ``word_gap``, but for the trigram ending at this word (truncated at the start of the text)."""
        ends = np.arange(len(self.hashes)) + 1
        return self._gaps(
            RollingHash(self.hashes).between(
                np.maximum(ends - 3, self.words.offsets[self.text]), ends
            )
        )

    def hashed_features(self, n_features: int) -> list[np.ndarray]:
        """Return three hashed feature indices below ``n_features`` per word: identity, shape and repetition."""
        suffix_code = (
            np.where(self.ends_in_sign, self.last_byte, 0).astype(np.int64) * 2
            + self.ends_in_doubled_sign
        )
        shape = (suffix_code * 64 + self.kinds) * 4 + np.minimum(self.size // 4, 3)
        repetition = -1 - (
            _bucketize_gaps(self.word_gap) * 4 + _bucketize_gaps(self.phrase_gap)
        )
        feature_hashes = (self.hashes, splitmix64(shape), splitmix64(repetition))
        return [
            (hashes % np.uint64(n_features)).astype(np.int64)
            for hashes in feature_hashes
        ]

    def feature_shares(
        self, n_features: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text features in CSR form: sorted indices, counts divided by word count, and row offsets."""
        flat_idx = np.concatenate(
            [
                self.text * n_features + features
                for features in self.hashed_features(n_features)
            ]
        )
        flat_idx, counts = np.unique(flat_idx, return_counts=True)
        text_idx, features = np.divmod(flat_idx, n_features)
        offsets = counts_to_offsets(
            np.bincount(text_idx, minlength=len(self.words.counts))
        )
        return features, counts / self.words.counts[text_idx], offsets

    def _gaps(self, hashes: np.ndarray) -> np.ndarray:
        # Pack the word index into the low bits so a single sort orders by hash, then by position.
        index_bits = np.uint64(len(hashes).bit_length())
        keys = np.sort(hashes << index_bits | np.arange(len(hashes), dtype=np.uint64))
        word_idx = (keys - (keys >> index_bits << index_bits)).astype(np.int64)
        keys = keys >> index_bits
        is_repeat = (keys[1:] == keys[:-1]) & (
            self.text[word_idx[1:]] == self.text[word_idx[:-1]]
        )
        gaps = np.zeros(len(hashes), np.int64)
        gaps[word_idx[1:][is_repeat]] = np.diff(word_idx)[is_repeat]
        return gaps


def _bucketize_gaps(gaps: np.ndarray) -> np.ndarray:
    return (gaps > 0).astype(np.int64) + (gaps > 1) + (gaps > 64)
