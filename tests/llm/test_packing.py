"""Test tokenization round trips with the real tokenizer, and packing plans against exhaustive search."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from postloom.llm import queries
from postloom.llm.packing import assemble_sequences, pack_pieces
from postloom.llm.packing_plan import (
    best_fit_decreasing,
    fix_dominant_sets,
    plan_packing,
)
from postloom.llm.tokenizing import Encoder, tokenize_into_pieces, tokenizer_path
from tests.llm import brute_force
from tests.llm.support import make_documents_df, random_text, with_clashing_columns
from tests.support import collect_dicts, read_input_rows

FRAGMENTS = [
    *" \n\t\r'.,!<|>_1aAzé가🚀\xa0\u3000\u2003\x85\x1c\0",
    "  ",
    "'s",
    "'re",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = tokenizer_path(request.param)
    return Encoder(Path(path).read_bytes()), Tokenizer.from_file(path)


def sequence_count(patterns):
    return sum(pattern.copies for pattern in patterns)


def assert_gapless(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    return len(sequences)


@settings(max_examples=400, deadline=None)
@given(
    texts=strategies.lists(
        strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=14).map("".join)
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            token_ids[start:end].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_sample_documents_are_split_correctly_and_packed_near_optimally(
    spark, sample_dir
):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    expected = []
    for row in read_input_rows(sample_dir, "documents"):
        token_ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(range(len(token_ids), 0, -1024)[::-1]):
            start = max(end - 1024, 0)
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    pieces = collect_dicts(queries.packed_pieces(spark, sample_dir))
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)
    assert (
        assert_gapless(pieces, 1024)
        <= 1.005 * sum(piece["length"] for piece in pieces) / 1024
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    path = tokenizer_path(queries.PACKING_TOKENIZER)
    rows = [(1, None), (2, ""), (None, "no id"), (3, "twice"), (3, "twice")]
    rows += [(4, " a" * 15), (5, random_text(Random(1), 30_000))]
    pieces_df = tokenize_into_pieces(
        with_clashing_columns(make_documents_df(spark, rows)), path, 16, 2
    )
    packed_df = pack_pieces(with_clashing_columns(pieces_df), 16)
    assert (
        packed_df.columns[-2:] == ["sequence_id", "offset"]
        and "bucket" in packed_df.columns
    )
    pieces = collect_dicts(packed_df)
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    assert assert_gapless(pieces, 16) == len(sequences)

    actual = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["piece"]):
        token_ids = np.frombuffer(sequences[piece["sequence_id"]], "<u4")
        actual[piece["doc_id"]] += token_ids[piece["offset"] :][
            : piece["length"]
        ].tolist()
    tokenizer = Tokenizer.from_file(path)
    expected = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id] += [*tokenizer.encode(text or "").ids, 2]
    assert actual == expected


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert queries.sequence_layout(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
                "doc_id long, piece int, length long",
            ),
            8,
        )


@settings(max_examples=500, deadline=None)
@given(
    strategies.lists(
        strategies.integers(3, 17) | strategies.integers(1, 30), max_size=8
    )
)
def test_fixing_dominant_sets_preserves_optimality(lengths):
    fixed_patterns, remainder = fix_dominant_sets(Counter(lengths), 30)
    remaining_bin_count = brute_force.optimal_bin_count(
        list(Counter(remainder).elements()), 30
    )
    assert sequence_count(
        fixed_patterns
    ) + remaining_bin_count == brute_force.optimal_bin_count(lengths, 30)


@settings(deadline=None)
@given(strategies.dictionaries(strategies.integers(1, 40), strategies.integers(1, 25)))
def test_bulk_planning_matches_per_piece_placement(counts):
    loads = [
        40 - pattern.free
        for pattern in best_fit_decreasing(counts, 40)
        for _ in range(pattern.copies)
    ]
    assert sorted(loads) == brute_force.best_fit_loads(Counter(counts).elements(), 40)
    planned_counts = Counter()
    for pattern in plan_packing(counts, 40):
        assert (
            sum(length * count for length, count in pattern.contents)
            == 40 - pattern.free
            <= 40
        )
        for length, count in pattern.contents:
            planned_counts[length] += count * pattern.copies
    assert planned_counts == counts


def test_reduction_fixes_singles_pairs_and_triples():
    fixed_patterns, remainder = fix_dominant_sets(
        {99: 1, 70: 2, 30: 2, 35: 1, 33: 1, 31: 1}, 100
    )
    assert [(dict(pattern.contents), pattern.copies) for pattern in fixed_patterns] == [
        ({99: 1}, 1),
        ({70: 1, 30: 1}, 2),
        ({35: 1, 33: 1, 31: 1}, 1),
    ]
    assert not remainder


def test_plan_size_is_bounded_for_a_trillion_pieces():
    rng = Random(1)
    assert (
        len(
            plan_packing(
                {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}, 1024
            )
        )
        < 4 * 1024
    )
