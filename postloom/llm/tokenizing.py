"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

import os
import string
from array import array
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from postloom.llm.corpus import select_id_and_text
from postloom.llm.kernels.arrays import binary_array, byte_view, enumerate_groups
from postloom.llm.kernels.chunks import ChunkCache, split_distinct_chunks
from postloom.llm.tasks import SLICE_BYTES, Columns, map_slices

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    return f"{directory}/{name}"


def read_vocabulary_file(spark: SparkSession, path: str) -> bytes:
    """Read a file from local disk or from any file system that Spark can access."""
    if os.path.isfile(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Return one row per document piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each text is encoded in full with the ``tokenizers`` file, and ``end_id`` is appended. Only documents longer
    than ``max_length`` ids are split; the first piece may be shorter, and the rest are full length.
    ``ids`` holds little-endian unsigned 32-bit integers.

    Null or empty text yields only ``end_id``. Rows are processed independently, including duplicates and rows
    with a null id. Other columns are ignored, and empty input yields no pieces.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive.")
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(
        read_vocabulary_file(spark, tokenizer_file)
    )
    tokenize_fn = partial(_tokenize_batch, definition, max_length, end_id)
    return map_slices(
        select_id_and_text(documents), tokenize_fn, PIECE_SCHEMA, 4 * SLICE_BYTES
    )


class Encoder:
    """Encodes texts by tokenizing their distinct chunks, producing the same ids as tokenizing each full text."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._memory = ChunkCache(self._encode_chunks)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._has_known_cuts = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = byte_view(texts)
        can_split = np.full(len(texts), self._has_known_cuts)
        for token in self._added:
            can_split &= ~pc.fill_null(
                pc.match_substring(texts, token), False
            ).to_numpy(zero_copy_only=False)
        is_boundary = (
            _find_byte_level_boundaries(data)
            & np.repeat(can_split, np.diff(offsets))[:-1]
        )
        chunks, indices, chunk_offsets = split_distinct_chunks(
            data, offsets, is_boundary
        )
        ids, id_offsets = byte_view(
            pa.array(self._memory.results(chunks), pa.large_binary()).take(indices)
        )
        return ids.view("<u4"), id_offsets[chunk_offsets] // 4

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        return [
            array(
                "I", self._tokenizer.encode(chunk, add_special_tokens=False).ids
            ).tobytes()
            for chunk in chunks
        ]


def _find_byte_level_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes after which the byte-level regex is guaranteed to split, regardless of context."""

    def is_in(byte_values: bytes) -> np.ndarray:
        table = bytes(value in byte_values for value in range(256))
        return np.frombuffer(data.tobytes().translate(table), bool)

    # ASCII whitespace and separators, plus the UTF-8 lead bytes of the other whitespace characters.
    may_start_whitespace = is_in(b" \t\n\v\f\r\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3")
    is_boundary = (
        is_in(string.ascii_letters.encode())[:-1]
        & is_in(string.punctuation.encode())[1:]
    )
    is_boundary |= (
        (data[:-1] > ord(" ")) & (data[:-1] <= ord("~")) & (data[1:] == ord("\n"))
    )
    is_boundary[:-1] |= (data[1:-1] == ord(" ")) & ~may_start_whitespace[2:]
    return is_boundary


_get_cached_encoder = lru_cache(maxsize=1)(Encoder)


def _tokenize_batch(
    definition: Broadcast, max_length: int, end_id: int, rows: pa.RecordBatch
) -> Columns:
    ids, offsets = _get_cached_encoder(definition.value).encode(rows["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    doc_lengths = np.diff(offsets)

    piece_counts = -(-doc_lengths // max_length)
    doc_index, piece_index = enumerate_groups(piece_counts)
    ends = doc_lengths[doc_index] - max_length * (
        piece_counts[doc_index] - piece_index - 1
    )
    starts = np.maximum(ends - max_length, 0)
    return {
        "doc_id": rows["doc_id"].take(doc_index),
        "piece": piece_index,
        "start": starts,
        "length": ends - starts,
        "ids": binary_array(ids, np.append(offsets[doc_index] + starts, len(ids))),
    }
