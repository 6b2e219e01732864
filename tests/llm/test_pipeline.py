"""Tests for the corpus pipeline stages, individually and end to end."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm.support import (
    write_documents,
    make_documents_df,
    replace_random_words,
    random_text,
    random_words,
    with_clashing_columns,
)
from tests.support import collect_tuples


def test_pipeline_drops_low_quality_and_duplicate_documents(spark, tmp_path):
    rng = Random(1)
    originals = [random_words(rng, 200) for _ in range(60)]
    texts = [" ".join(words) for words in originals]
    texts += texts[:10] + [
        " ".join(replace_random_words(rng, words, 2)) for words in originals[5:20]
    ]
    # Synthetic low-quality documents.
    texts += ["!! ".join(random_words(rng, 99)).upper() for _ in range(10)]
    data_dir = write_documents(
        tmp_path, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )
    doc_counts = Counter(
        doc_id
        for (doc_id,) in collect_tuples(
            corpus_pipeline.run(spark, data_dir).filter("piece = 0"), "doc_id"
        )
    )
    assert sorted(doc_counts) == list(range(60))
    assert Counter(doc_counts.values()) == {1: 30, 2: 30}


@pytest.mark.parametrize(
    "name, expected_ids",
    [
        ("quality", [None, 3, 3, 4]),
        ("exact_dedup", [None, 1, 3, 4]),
        ("near_dedup", [None, 1, 2, 3, 3, 4]),
        ("mixing", [None, None, 3, 3, 3, 3, 4]),
        ("packing", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, name, expected_ids
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rng = Random(1)
    duplicate_row = (3, random_text(rng, 50), "a")
    rows = [
        (1, None, None),
        (2, "", "a"),
        duplicate_row,
        duplicate_row,
        (None, random_text(rng, 50), None),
        (4, random_text(rng, 100_000), "b"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    result_df = stage(spark, docs_df, "")
    if name == "packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert [doc_id for (doc_id,) in collect_tuples(result_df, "doc_id")] == expected_ids
    assert stage(spark, docs_df.limit(0), "").isEmpty()
