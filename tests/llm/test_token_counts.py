"""Test token counts against the Hugging Face and SentencePiece unigram tokenizers with the same vocabulary."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer, models

from postloom.llm import queries
from postloom.llm.token_counts import PieceCounter, UnigramVocabulary, with_token_counts
from postloom.llm.tokenizing import tokenizer_path
from tests.llm.support import make_documents_df, random_text, with_clashing_columns
from tests.support import read_input_rows, collect_tuples


@pytest.fixture(scope="module")
def model_file():
    return Path(tokenizer_path(queries.COUNTING_VOCABULARY)).read_bytes()


def tokenizer_counts(vocabulary, texts):
    max_score = max(score for _, score in vocabulary.scores)
    pieces = [
        ("<unk>", max_score),
        *((f"<0x{byte:02X}>", max_score) for byte in range(256)),
        *vocabulary.scores,
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    normalized_texts = [
        (" " * vocabulary.adds_leading_space + text).replace(" ", "▁") if text else ""
        for text in texts
    ]
    return [len(tokenizer.encode(text).ids) for text in normalized_texts]


@settings(max_examples=400, deadline=None)
@given(
    scores=strategies.dictionaries(
        strategies.text("ab▁é", min_size=1, max_size=3),
        strategies.integers(-4, -1),
        min_size=1,
    ),
    texts=strategies.lists(
        strategies.text("aab ▁éz가", max_size=15), min_size=1, max_size=5
    ),
    leading=strategies.booleans(),
    fallback=strategies.booleans(),
)
def test_tie_breaking_and_unknown_characters_match_reference_tokenizer(
    scores, texts, leading, fallback
):
    vocabulary = UnigramVocabulary.of(
        scores, adds_leading_space=leading, byte_fallback=fallback
    )
    assert PieceCounter(vocabulary).count(pa.array(texts)).tolist() == tokenizer_counts(
        vocabulary, texts
    )


def test_tie_breaking_prefers_longest_last_piece_over_fewer_pieces():
    vocabulary = UnigramVocabulary.of(
        {"a": -1, "b": -1, "cd": -1, "abc": -2, "d": -1}, adds_leading_space=False
    )
    assert PieceCounter(vocabulary).count(pa.array(["abcd"])).tolist() == [3]


def test_sample_document_counts_match_reference_tokenizer(
    spark, sample_dir, model_file
):
    doc_ids, texts = zip(
        *(
            (row["doc_id"], row["text"])
            for row in read_input_rows(sample_dir, "documents")
        )
    )
    expected = tokenizer_counts(UnigramVocabulary.from_sentencepiece(model_file), texts)
    assert collect_tuples(queries.document_token_counts(spark, sample_dir)) == sorted(
        zip(doc_ids, expected)
    )
    encoded = SentencePieceProcessor(model_proto=model_file).encode(
        list(texts), num_threads=1
    )
    assert sum(expected) == pytest.approx(sum(map(len, encoded)), rel=0.05)


def test_unigram_model_counts_match_sentencepiece(model_file):
    model = sentencepiece_model_pb2.ModelProto.FromString(model_file)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for rank, piece in enumerate(model.pieces):
        piece.score = -rank.bit_length()
    rng = Random(1)
    texts = [random_text(rng, 200) for _ in range(50)] + [
        "  two  spaces ",
        "<s> 🜁\n",
        "",
    ]
    counter = PieceCounter(
        UnigramVocabulary.from_sentencepiece(model.SerializeToString())
    )
    encoded = SentencePieceProcessor(model_proto=model.SerializeToString()).encode(
        texts
    )
    assert counter.count(pa.array(texts)).tolist() == list(map(len, encoded))


def test_handles_edge_cases_column_collisions_and_empty_input(spark):
    vocabulary = UnigramVocabulary.of({"▁": -1, "a": -2, "aa": -3})
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "a" * 400_001)]
        )
    )
    counts_df = with_token_counts(docs_df, vocabulary)
    assert counts_df.columns == docs_df.columns
    assert collect_tuples(counts_df, "doc_id", "n_tokens") == [
        (None, 200_002),
        (1, 0),
        (2, 0),
        (3, 2),
        (3, 2),
    ]
    assert with_token_counts(make_documents_df(spark, []), vocabulary).isEmpty()
