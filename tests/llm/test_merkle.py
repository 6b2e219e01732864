"""Test Merkle tree equality, similarity and edit location."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from postloom.llm.merkle import (
    find_first_difference,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
    with_fingerprints,
)
from tests.llm.support import make_documents_df, with_clashing_columns
from tests.support import assert_column_cases, collect_dicts, collect_tuples

PARAGRAPHS = [f"line {number:04}\n" for number in range(100)]
PAIR_SCHEMA = "text string, other string"


def digest(*parts):
    return sha256(" ".join(parts).encode()).hexdigest()


def test_nodes_hash_their_children_and_roots_are_unique_per_text(spark, sample_dir):
    rows = collect_dicts(
        with_fingerprints(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    for row in rows:
        sections = row["tree"]["sections"]
        leaves = [
            f"{digest(line)[:32]}:{len(line)}"
            for line in row["text"].splitlines(keepends=True)
        ]
        assert [
            leaf for section in sections for leaf in section["paragraphs"]
        ] == leaves
        assert all(
            section["digest"] == digest("section", *section["paragraphs"])
            for section in sections
        )
        assert row["tree"]["root"] == digest(
            "document", *(section["digest"] for section in sections)
        )
    assert (
        len({row["tree"]["root"] for row in rows})
        == len({row["text"] for row in rows})
        < len(rows)
    )


def test_handles_edge_cases_column_name_collisions_and_empty_input(spark):
    texts = [
        None,
        "",
        "a",
        "a",
        "a\n",
        "\na",
        "a\n\nb",
        "a\nb",
        "b\na",
        "\n",
        "".join(PARAGRAPHS) * 1000,
    ]
    df = with_clashing_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    assert with_fingerprints(df).columns == df.columns
    roots = dict(collect_tuples(with_fingerprints(df), "text", "tree.root"))
    assert roots[None] == roots[""] and len(set(roots.values())) == len(texts) - 2
    assert with_fingerprints(make_documents_df(spark, [])).isEmpty()


def test_similarity_weights_shared_paragraphs_by_length(spark):
    cases = {
        ("abc\nd", "abc\ne"): 0.8,
        ("a", "b"): 0.0,
        ("", None): 1.0,
        ("", "a"): 0.0,
        ("🚀\nab", "🚀\ncd"): 0.5,
    }
    assert_column_cases(
        spark,
        lambda text, other: tree_similarity(
            build_merkle_tree(text), build_merkle_tree(other)
        ),
        cases,
        PAIR_SCHEMA,
    )


def test_finds_first_difference_in_any_section(spark):
    full_text = "".join(PARAGRAPHS)
    cases = {(full_text, full_text): None, ("", "a"): 0}
    for index in range(100):
        prefix = "".join(PARAGRAPHS[:index])
        cases |= dict.fromkeys(
            [
                (full_text, full_text.replace(PARAGRAPHS[index], "new\n")),
                (full_text, prefix),
                (prefix, full_text),
            ],
            index,
        )
    assert_column_cases(
        spark,
        lambda text, other: find_first_difference(
            build_merkle_tree(text), build_merkle_tree(other)
        ),
        cases,
        PAIR_SCHEMA,
    )


@pytest.mark.parametrize("place", [0, 41, 99])
def test_insertion_changes_only_its_own_section(spark, place):
    texts = [
        "".join(PARAGRAPHS),
        "".join([*PARAGRAPHS[:place], "new\n", *PARAGRAPHS[place:]]),
    ]
    digests_df = with_fingerprints(make_documents_df(spark, enumerate(texts))).select(
        "doc_id", col("tree.sections.digest")
    )
    (_, before), (_, after) = collect_tuples(digests_df)
    assert len(before) > 10 and len(set(before) - set(after)) <= 1


def test_locates_edits_between_corpus_versions(spark):
    edited_paragraphs = [
        *PARAGRAPHS[:10],
        "new\n",
        *PARAGRAPHS[10:70],
        *PARAGRAPHS[71:],
    ]
    before_df = with_fingerprints(
        make_documents_df(
            spark, [(1, "".join(PARAGRAPHS)), (2, "same"), (3, "gone"), (None, "a")]
        )
    )
    after_df = with_fingerprints(
        make_documents_df(
            spark, [(1, "".join(edited_paragraphs)), (2, "same"), (None, "a")]
        )
    )
    edits = collect_tuples(
        locate_edits(before_df, after_df), "doc_id", "change", "paragraph", "characters"
    )
    assert edits == [(1, "added", 10, 4), (1, "removed", 70, 10), (3, "removed", 0, 4)]
