"""Substring deduplication using relative Lempel-Ziv parsing.

Each document is greedily factorized against reference blocks retrieved from an index of all earlier
documents. Factors of at least ``min_words`` words, extended across their boundaries, are its
duplicate spans. The first occurrence of a passage is therefore always kept.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from postloom.llm.corpus import select_id_and_text
from postloom.llm.kernels.arrays import counts_to_offsets
from postloom.llm.kernels.lempel_ziv import Factor, Factorizer
from postloom.llm.kernels.words import Words
from postloom.llm.reference_blocks import with_reference_blocks
from postloom.llm.tasks import Columns, map_slices

MIN_WORDS = 50

_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "spans array<struct<first_word: bigint, n_words: bigint, source_id: bigint>>, kept_text string"
)


def remove_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` and ``kept_text`` for each row.

    A word is removed if it is part of ``min_words`` consecutive words that also occur in the original text
    of a document with a smaller id. Words are compared exactly, ignoring the whitespace between them.
    Spans do not overlap; each has ``first_word``, ``n_words`` and the ``source_id`` of an earlier document
    containing those words. ``kept_text`` preserves the original whitespace, except after removed words.

    Null texts are treated as empty, and texts are never truncated. Repetition within a document is kept.
    Rows that share an id are each deduplicated, but not against each other. A row with a null id is neither
    deduplicated nor used as a source. Other columns are ignored, and empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive.")
    return map_slices(
        with_reference_blocks(select_id_and_text(documents), min_words),
        partial(_remove_passages_in_batch, min_words),
        _SCHEMA,
    )


def _remove_passages_in_batch(min_words: int, rows: pa.RecordBatch) -> Columns:
    texts = rows["text"]
    blocks = rows["blocks"].flatten()
    block_counts = pc.fill_null(rows["blocks"].value_lengths(), 0).to_numpy()
    candidate_rows = np.flatnonzero(block_counts)
    words = Words(pa.concat_arrays([texts.take(candidate_rows), blocks.field("text")]))
    factorizer = Factorizer(words, min_words)
    source_ids = blocks.field("source_id").to_pylist()
    block_offsets = counts_to_offsets(block_counts) + len(candidate_rows)

    spans = [[] for _ in range(len(texts))]
    deduplicated_texts = []
    for text_index, row_index in enumerate(candidate_rows):
        factors = _trim_overlaps(
            factorizer.long_factors(
                text_index, range(*block_offsets[row_index : row_index + 2])
            )
        )
        spans[row_index] = [
            (start, end - start, source_ids[block - len(candidate_rows)])
            for start, end, block in factors
        ]
        deduplicated_texts.append(_remove_spans(factors, words, text_index))
    return {
        "doc_id": rows["doc_id"],
        "n_words": Words(texts).counts,
        "n_removed": [sum(length for _, length, _ in row_spans) for row_spans in spans],
        "spans": spans,
        "kept_text": pc.replace_with_mask(
            texts, block_counts > 0, pa.array(deduplicated_texts, texts.type)
        ),
    }


def _trim_overlaps(factors: list[Factor]) -> list[Factor]:
    previous_ends = [0, *(factor.end for factor in factors)]
    return [
        factor._replace(start=max(factor.start, end))
        for factor, end in zip(factors, previous_ends)
    ]


def _remove_spans(factors: list[Factor], words: Words, text_index: int) -> str:
    text_start, text_end = words.text_bounds[text_index : text_index + 2]
    word_starts = np.append(
        words.starts[words.offsets[text_index] : words.offsets[text_index + 1]],
        text_end,
    )
    bounds = [
        text_start,
        *(
            word_starts[word]
            for factor in factors
            for word in (factor.start, factor.end)
        ),
        text_end,
    ]
    return b"".join(
        words.data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    ).decode(errors="replace")
