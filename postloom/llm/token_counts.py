"""Token counting for unigram tokenizers, without materializing the tokens.

An Aho-Corasick automaton finds the vocabulary pieces that end at each character, and a Viterbi pass tracks
only the best score and its token count, so no lattice or backtracking is needed.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from postloom.llm.kernels.arrays import byte_view, counts_to_offsets
from postloom.llm.kernels.chunks import ChunkCache, split_distinct_chunks
from postloom.llm.tasks import SLICE_BYTES, make_text_udf

# The vocabulary's space symbol, and the penalty subtracted from the lowest piece score for unknown characters.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces with their log probabilities, plus the tokenizer's leading-space and byte-fallback options."""

    scores: tuple[tuple[str, float], ...]
    adds_leading_space: bool = True
    byte_fallback: bool = True

    @classmethod
    def of(cls, scores: Mapping[str, float], **options: bool) -> "UnigramVocabulary":
        """Build a vocabulary, rounding scores to float32 as in model files so that their float64 sums are exact."""
        return cls(
            tuple(
                (piece, float(np.float32(score)))
                for piece, score in scores.items()
                if piece
            ),
            **options
        )

    @classmethod
    def from_sentencepiece(cls, model_bytes: bytes) -> "UnigramVocabulary":
        """Load the ``NORMAL`` pieces of a SentencePiece model that does not normalize its input.

        A BPE model ranks its pieces instead of scoring them, so probabilities are derived from the ranks
        using Zipf's law. The resulting counts are those of a unigram tokenizer over the same pieces, and
        only approximate the BPE model's counts.
        """
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        normalizer = model.normalizer_spec
        trainer = model.trainer_spec
        if (
            normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or trainer.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "The model rewrites texts. Normalise them first, and pass its scores to `of`."
            )
        scores = {
            entry.piece: entry.score
            for entry in model.pieces
            if entry.type == entry.NORMAL
        }
        if trainer.model_type != trainer.UNIGRAM:
            harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece: -math.log(rank * harmonic)
                for rank, piece in enumerate(scores, 1)
            }
        return cls.of(
            scores,
            adds_leading_space=normalizer.add_dummy_prefix,
            byte_fallback=trainer.byte_fallback,
        )


def with_token_counts(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the most probable segmentation of each full ``text``.

    Ties are broken as in unigram tokenizers: among equally scored paths to a character, the one with the
    longest last piece is chosen. An out-of-vocabulary character may be treated as unknown. It then counts as
    one token per UTF-8 byte with byte fallback; otherwise each run of unknown characters counts as one token.

    Null or empty text has zero tokens. Rows are processed independently, so duplicate rows, nulls in other
    columns and empty input pass through. An existing ``n_tokens`` column is overwritten.
    """
    if not vocabulary.scores:
        raise ValueError("The vocabulary has no pieces.")
    spark = documents.sparkSession
    count_fn = partial(_count_tokens, spark.sparkContext.broadcast(vocabulary))
    return documents.withColumn(
        "n_tokens", make_text_udf(spark, count_fn, "bigint", 4 * SLICE_BYTES)("text")
    )


class PieceCounter:
    """Counts tokens per chunk. No piece can span a chunk boundary, so chunk counts sum to the exact total."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._vocabulary = vocabulary
        scores = {
            piece.replace(SPACE_MARK, " "): score for piece, score in vocabulary.scores
        }
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._memory = ChunkCache(partial(map, self._viterbi))

        self._automaton = ahocorasick.Automaton()
        self._may_cut = np.zeros((256, 256), bool)
        self._may_cut[:, [ord(char) for char in self._characters if char.isascii()]] = (
            True
        )
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, False))
            for byte_pair in pairwise(piece.encode()):
                self._may_cut[byte_pair] = False
        self._automaton.make_automaton()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._vocabulary.adds_leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        data, offsets = byte_view(texts)
        chunks, indices, chunk_offsets = split_distinct_chunks(
            data, offsets, self._may_cut[data[:-1], data[1:]]
        )
        return np.diff(
            counts_to_offsets(
                np.array(self._memory.results(chunks), np.int64)[indices]
            )[chunk_offsets]
        )

    def _viterbi(self, chunk: str) -> int:
        # The automaton yields matches ordered by end position, longest first at each position.
        matches = self._automaton.iter(chunk)
        if not self._characters.issuperset(chunk):
            unknown_positions = [
                pos for pos, char in enumerate(chunk) if char not in self._characters
            ]
            matches = [
                *matches,
                *((pos, (1, self._unknown_score, True)) for pos in unknown_positions),
            ]
            matches.sort(key=lambda match: match[0])

        scores = [0.0] + [-math.inf] * len(chunk)
        counts = [0] * len(scores)
        ends_unknown = [False] * len(scores)
        for last_pos, (length, score, is_unknown) in matches:
            start, end = last_pos + 1 - length, last_pos + 1
            if scores[start] + score > scores[end]:
                n_added = (
                    self._unknown_tokens(chunk[last_pos], ends_unknown[start])
                    if is_unknown
                    else 1
                )
                scores[end], counts[end], ends_unknown[end] = (
                    scores[start] + score,
                    counts[start] + n_added,
                    is_unknown,
                )
        return counts[-1]

    def _unknown_tokens(self, char: str, follows_unknown: bool) -> int:
        if self._vocabulary.byte_fallback:
            return len(char.replace(" ", SPACE_MARK).encode())
        return int(not follows_unknown)


_get_cached_counter = lru_cache(maxsize=1)(PieceCounter)


def _count_tokens(vocabulary: Broadcast, texts: pa.Array) -> np.ndarray:
    return _get_cached_counter(vocabulary.value).count(texts)
