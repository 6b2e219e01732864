"""Test substring deduplication against a brute-force reference that indexes every window."""

from collections import Counter
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest

from postloom.llm import queries
from postloom.llm.kernels.lempel_ziv import Factor, Factorizer, split_passages
from postloom.llm.kernels.words import Words
from postloom.llm.substrings import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    random_text,
    random_words,
    with_clashing_columns,
)
from tests.support import collect_dicts, read_input_rows, collect_tuples


def assert_trimmed_like_brute_force(docs_df, rows, window):
    result = collect_dicts(remove_repeated_passages(docs_df, window))
    actual = [
        (
            r["doc_id"],
            r["n_words"],
            r["n_removed"],
            tuple(brute_force.words(r["kept_text"])),
        )
        for r in result
    ]
    expected = [
        (
            doc_id,
            len(brute_force.words(text)),
            len(brute_force.words(text)) - len(kept_words),
            tuple(kept_words),
        )
        for (doc_id, text), kept_words in zip(
            rows, brute_force.deduplicate_substrings(rows, window)
        )
    ]
    assert Counter(actual) == Counter(expected)
    return result


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(sample_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            len(brute_force.words(text)) - len(kept_words),
            sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for (doc_id, text), kept_words in zip(
            rows, brute_force.deduplicate_substrings(rows, 50)
        )
    ]
    result_df = queries.repeated_passages(spark, sample_dir)
    assert collect_tuples(result_df, "doc_id", "n_removed", "kept_sha256") == sorted(
        expected
    )
    assert sum(n_removed > 0 for _, n_removed, _ in expected) > 50


@pytest.mark.parametrize("window, vocabulary", [(1, 3000), (4, 9), (13, 2)])
def test_handles_small_vocabulary_with_frequently_shared_anchors(
    spark, window, vocabulary
):
    rng = Random(window)
    texts = [
        " ".join(map(str, rng.choices(range(vocabulary), k=rng.randrange(150))))
        for _ in range(60)
    ]
    rows = list(enumerate(texts))
    assert_trimmed_like_brute_force(make_documents_df(spark, rows), rows, window)


def test_handles_shared_passages_near_duplicates_and_long_texts(spark):
    rng = Random(1)
    passage = random_words(rng, 70)
    below_window_text = random_text(rng, 49)
    long_doc_words = random_words(rng, 40_000)
    texts = [
        f"{random_text(rng, 30)} {' '.join(passage[rng.randrange(30) :])}\n{random_text(rng, 9)} {below_window_text}"
        for _ in range(120)
    ]
    texts += [
        " ".join(long_doc_words),
        "\t".join(replace_random_words(rng, long_doc_words, 400)),
        "la " * 5000,
        "x " + "la " * 700,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_trimmed_like_brute_force(make_documents_df(spark, rows), rows, 50)


def test_handles_edge_cases_and_column_collisions(spark):
    rows = [
        (None, "a b c d"),
        (1, "a b c"),
        (1, "a b c"),
        (1, "x y z"),
        (2, "q\n a  b\tc  r x y z"),
        (2, "A b c"),
    ]
    rows += [
        (3, None),
        (4, ""),
        (5, " \n"),
        (6, "k l m k l m"),
        (7, "b c d"),
        (None, "x y z"),
        (8, "a\xa0b c"),
    ]
    result = assert_trimmed_like_brute_force(
        with_clashing_columns(make_documents_df(spark, rows)), rows, 3
    )
    (trimmed_row,) = (row for row in result if row["spans"])
    assert trimmed_row["kept_text"] == "q\n r "
    assert [tuple(span.values()) for span in trimmed_row["spans"]] == [
        (1, 3, 1),
        (5, 3, 1),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()


def test_finds_match_across_factor_boundary():
    words = Words(pa.array(["a b c d e f g", "x a b c d e", "c d e f y", "a b c d"]))
    assert Factorizer(words, 4).long_factors(0, range(1, 4)) == [
        Factor(0, 5, 1),
        Factor(2, 6, 2),
    ]


def test_passages_cover_each_window_once_with_bounded_length():
    passages = split_passages(
        Words(pa.array([random_text(Random(1), 500), "short", "la " * 500])), 50, 16
    )
    covered_windows = [
        (text_index, start + offset)
        for text_index, start, n_words in zip(*passages[:3])
        for offset in range(n_words - 49)
    ]
    assert covered_windows == [
        (text_index, start) for text_index in (0, 2) for start in range(451)
    ]
    assert passages.n_words.max() < 100 and len(passages.text) < 60


def test_text_column_is_scanned_once(spark, sample_dir):
    trimmed_df = remove_repeated_passages(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), 5
    ).drop("kept_text")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        trimmed_df.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = (
        trimmed_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert (
        sum("FileScan" in line and "text#" in line for line in plan.splitlines()) == 1
    )
