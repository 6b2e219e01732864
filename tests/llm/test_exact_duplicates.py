"""Test exact deduplication against reference SQL and hand-computed results."""

from collections import Counter

import duckdb
import pytest

from postloom.llm import queries
from postloom.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
    ignoring_case_and_spacing,
)
from tests.llm.support import write_documents, make_documents_df, with_clashing_columns
from tests.support import collect_tuples

LONG_TEXT = "x" * 2_000_000
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "a"),
    (3, "a"),
    (4, "a"),
    (None, "a"),
    (None, "b"),
    (None, "b"),
    (3, "c"),
]
EDGE_CASE_ROWS += [(5, LONG_TEXT + "1"), (6, LONG_TEXT + "2"), (7, LONG_TEXT + "1")]


@pytest.fixture(params=["realistic", "odd", "skewed"])
def corpus_dir(request, sample_dir, tmp_path):
    prefix = "an opening that is longer than a splitter"
    skewed_rows = [
        (doc_id, f"{prefix} {doc_id % 3 and doc_id // 6}") for doc_id in range(3000)
    ]
    corpora = {"odd": EDGE_CASE_ROWS, "skewed": skewed_rows}
    return (
        write_documents(tmp_path, corpora[request.param])
        if request.param in corpora
        else sample_dir
    )


def test_groups_match_sql_across_ranges_and_batches(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{corpus_dir}/documents.parquet'"
        )
        expected = connection.execute(queries.EXACT_DUPLICATES_SQL).fetchall()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert Counter(
            collect_tuples(queries.exact_duplicate_groups(spark, corpus_dir))
        ) == Counter(expected)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark):
    df = with_clashing_columns(
        make_documents_df(
            spark,
            [(*row, f"source{-index}") for index, row in enumerate(EDGE_CASE_ROWS)],
        )
    )
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = [
        (None, "source-6"),
        (1, "source0"),
        (3, "source-2"),
        (3, "source-8"),
        (5, "source-9"),
        (6, "source-10"),
    ]
    assert collect_tuples(deduplicated_df, "doc_id", "source") == expected


def test_finds_duplicates_after_normalization(spark):
    df = make_documents_df(spark, [(3, " Ünd\xa0 so "), (2, "ünd\nSO"), (1, "und so")])
    groups_df = find_exact_duplicates(df, ignoring_case_and_spacing)
    assert collect_tuples(groups_df, "doc_id", "keep_id", "group_size") == [
        (1, 1, 1),
        (2, 2, 2),
        (3, 2, 2),
    ]


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
