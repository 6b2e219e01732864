"""Test near-duplicate detection against a brute-force all-pairs comparison."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies

from postloom.llm import crowds, linking, queries
from postloom.llm.kernels import minhash
from postloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm import brute_force
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    random_text,
    random_words,
    with_clashing_columns,
)
from tests.support import read_input_rows, collect_tuples

EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, None),
        (4, "One two"),
        (5, "one\tTWO "),
        (5, "one\tTWO "),
    ],
    *[
        (6, "É"),
        (7, "é"),
        (None, "É"),
        (None, "alone"),
        (8, "twice over"),
        (8, "twice over"),
        (7, "twice  over"),
    ],
]


def test_sample_groups_match_brute_force_connected_components(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(sample_dir, "documents")
    ]
    expected = brute_force.near_duplicates(rows, 2)
    assert collect_tuples(queries.near_duplicate_groups(spark, sample_dir)) == sorted(
        expected
    )
    assert sum(is_kept for *_, is_kept in expected) < len({text for _, text in rows})


def test_handles_large_groups_chains_and_borderline_pairs(spark, monkeypatch):
    monkeypatch.setattr(crowds, "STRIP_SHINGLES", 24_000)
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 100)
    rng = Random(1)
    base_words = random_words(rng, 100)
    shared_prefix = random_text(rng, 80)
    long_doc_words = random_words(rng, 50_000)
    texts = [
        " ".join(replace_random_words(rng, base_words, rng.choice([1, 2, 5, 6, 7, 9])))
        for _ in range(250)
    ]
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randrange(8, 30))}" for _ in range(100)
    ]
    chain_words = random_words(rng, 100)
    for _ in range(40):
        texts.append(" ".join(chain_words := replace_random_words(rng, chain_words, 4)))
    texts += [
        " ".join(long_doc_words),
        " ".join(replace_random_words(rng, long_doc_words, 1000)),
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert collect_tuples(
        find_near_duplicates(make_documents_df(spark, rows), 2)
    ) == sorted(brute_force.near_duplicates(rows, 2))


def test_handles_edge_cases_and_pair_exactly_at_threshold(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a b c d e f g h i"),
        (21, "a b c d e f g h"),
        (22, "a b c d e f g"),
    ]
    expected = brute_force.near_duplicates(rows, 5)
    assert Counter(
        collect_tuples(find_near_duplicates(make_documents_df(spark, rows)))
    ) == Counter(expected)
    assert expected[-2:] == [(21, 4, 20, False), (22, 3, 22, True)]


def test_deduplication_preserves_columns_despite_name_collisions(spark):
    df = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(df)
    expected = [
        row
        for row, (*_, is_kept) in zip(
            EDGE_CASE_ROWS, brute_force.near_duplicates(EDGE_CASE_ROWS, 5)
        )
        if is_kept
    ]
    assert deduplicated_df.columns == df.columns
    assert Counter(collect_tuples(deduplicated_df, "doc_id", "text")) == Counter(
        expected
    )


def test_handles_empty_input_and_rejects_too_low_threshold(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        find_near_duplicates(make_documents_df(spark, []), min_percent=5)


@given(
    strategies.lists(strategies.sets(strategies.integers(0, 15), min_size=1)),
    strategies.integers(1, 6),
)
def test_merge_skip_matches_brute_force_counts(id_sets, threshold):
    counts = Counter(member for members in id_sets for member in members)
    expected = sorted(item for item in counts.items() if item[1] >= threshold)
    assert (
        list(minhash.merge_skip([sorted(members) for members in id_sets], threshold))
        == expected
    )


def test_collisions_follow_binomial_distribution_assumed_by_threshold():
    texts = [
        " ".join(f"{pair}-{word}" for word in range(offset, offset + 90))
        for pair in range(3000)
        for offset in (0, 10)
    ]
    signatures = minhash.compute_signatures(
        *minhash.hash_shingle_sets(pa.array(texts), 1)
    )
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(0.8 * 64, abs=0.25)
    assert collisions.std() == pytest.approx(np.sqrt(64 * 0.8 * 0.2), abs=0.2)
    assert collisions.min() >= minhash.compute_match_threshold(0.8, 1e-6) > 32
