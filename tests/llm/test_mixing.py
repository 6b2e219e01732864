"""Test mixing targets, sampled word counts and ordering against numerical integration and hand-computed results."""

from collections import Counter

import numpy as np
import pytest

from postloom.llm import queries
from postloom.llm.mixing import (
    explode_in_training_order,
    named_schedules,
    round_robin_schedules,
    with_positions,
)
from tests.llm import brute_force
from tests.llm.support import make_documents_df, with_clashing_columns
from tests.support import collect_dicts, read_input_rows, collect_tuples


def expected_targets(sizes, weights, budget, max_epochs):
    shares = {
        source: budget * weights[source] / sum(weights.values()) for source in weights
    }
    capped = {
        source: max_epochs * sizes[source]
        for source in weights
        if shares[source] > max_epochs * sizes[source]
    }
    remaining_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | expected_targets(
            sizes, remaining_weights, budget - sum(capped.values()), max_epochs
        )
        if capped
        else shares
    )


def test_sampled_word_counts_are_within_half_a_document_of_targets(spark, sample_dir):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    for row in read_input_rows(sample_dir, "documents"):
        sizes[row["source"]] += len(brute_force.words(row["text"]))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    targets = expected_targets(sizes, weights, 1.5 * sizes.total(), 2)

    mix = collect_dicts(queries.source_mix(spark, sample_dir))
    assert sorted(row["doc_id"] for row in mix) == sorted(
        row["doc_id"] for row in read_input_rows(sample_dir, "documents")
    )
    for row in mix:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_words[row["source"]] += row["taken"]
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], row["size"])
    assert all(
        abs(sampled_words[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )

    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert collect_dicts(queries.source_mix(spark, sample_dir)) == mix
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_mix_follows_schedules_throughout_training(spark):
    schedules = {"fading": (4, 0), "late": (0, 0, 1, 6), "steady": (1,)}
    df = make_documents_df(
        spark,
        [
            (doc_id, "one two", source)
            for doc_id, source in enumerate([*schedules] * 1000)
        ],
    )
    samples = collect_dicts(
        explode_in_training_order(
            with_positions(df, named_schedules(schedules), max_epochs=3)
        )
    )

    midpoints = (np.arange(100_000) + 0.5) / 100_000
    cumulative_weights = {
        name: np.interp(midpoints, np.linspace(0, 1, len(w)), w).cumsum()
        for name, w in schedules.items()
    }
    scale = 6000 / sum(cumulative_weights.values())[-1]
    positions = np.array([sample["position"] for sample in samples])
    assert (
        np.all(np.diff(positions) >= 0)
        and np.abs(positions - 2 * np.arange(len(samples))).max() < 5
    )
    for name in schedules:
        sampled_words = 2 * np.cumsum([sample["source"] == name for sample in samples])
        assert (
            np.abs(
                sampled_words
                - scale
                * np.interp(
                    positions,
                    scale * sum(cumulative_weights.values()),
                    cumulative_weights[name],
                )
            ).max()
            < 1.5
        )


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (1, None, "a"),
        (2, "", "b"),
        (3, "x y", "c"),
        (3, "x y", "c"),
        (None, "z", "d"),
        (4, "w " * 300_000, None),
    ]
    df = with_clashing_columns(make_documents_df(spark, rows))
    mixed_df = with_positions(
        df,
        round_robin_schedules([(1,), (1,), (1,), (0,)]),
        budget_ratio=9,
        max_epochs=2,
    )
    assert set(mixed_df.columns) == {*df.columns, "source_size"}
    actual = sorted(
        (row["size"], row["source_size"], row["target"], len(row["positions"]))
        for row in collect_dicts(mixed_df)
    )
    assert actual == [(0, 0, 0, 0)] * 2 + [(1, 1, 0, 0)] + [(2, 4, 8, 2)] * 2 + [
        (300_000, 300_000, 600_000, 2)
    ]
    assert collect_tuples(explode_in_training_order(mixed_df), "doc_id", "epoch") == [
        (3, 0),
        (3, 0),
        (3, 1),
        (3, 1),
        (4, 0),
        (4, 1),
    ]


def test_handles_empty_input_and_rejects_negative_weight(spark):
    assert explode_in_training_order(
        queries.curriculum_positions(make_documents_df(spark, []))
    ).isEmpty()
    with pytest.raises(ValueError):
        named_schedules({"a": (1, -1)})
