"""Test the label model on votes of known accuracy and the quality classifier against held-out labels."""

from random import Random
from statistics import mean

import numpy as np
import pytest

from postloom.llm.corpus import read_corpus_table
from postloom.llm.label_model import fit_label_model
from postloom.llm.quality import drop_low_quality, fit_quality_model, with_quality_score
from tests.llm.support import make_documents_df, random_text, with_clashing_columns
from tests.support import read_input_rows, collect_tuples


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_quality_model(
        read_corpus_table(spark, sample_dir), max_training_documents=500
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.9, 0.8, 0.95, 0.5])
    accuracy_on_junk = np.array([0.6, 0.9, 0.7, 0.8, 0.5])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((50_000, 5)) < np.where(
        true_labels == 1, accuracy_on_good, accuracy_on_junk
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((50_000, 5)) < 0.8
    )
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    assert [
        *label_model.accuracy_on_good,
        *label_model.accuracy_on_junk,
    ] == pytest.approx([*accuracy_on_good, *accuracy_on_junk], abs=0.02)
    is_good = true_labels[:, 0] == 1
    assert np.mean((label_model.posterior(votes) > 0.5) == is_good) > np.mean(
        (votes.sum(axis=1) >= 0) == is_good
    )


def test_keeps_high_quality_and_drops_low_quality_documents(spark, sample_dir, model):
    retained_ids = {
        doc_id
        for (doc_id,) in collect_tuples(
            drop_low_quality(read_corpus_table(spark, sample_dir), model), "doc_id"
        )
    }
    labels = read_input_rows(sample_dir, "labels")
    assert (
        mean(row["doc_id"] in retained_ids for row in labels if row["quality"]) >= 0.99
    )
    assert (
        mean(row["doc_id"] in retained_ids for row in labels if not row["quality"])
        <= 0.1
    )


def test_handles_edge_cases_and_column_collisions(spark, model):
    good_text = random_text(Random(1), 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Short."),
        (4, "Short."),
        (None, good_text),
    ]
    # Synthetic low-quality documents.
    rows += [(5, "BUY!! " * 99), (6, "a | " * 99)]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_tuples(filtered_df, "doc_id", "quality_score") == [
        (None, "extra"),
        (4, "extra"),
        (4, "extra"),
    ]
    assert (
        collect_tuples(
            with_quality_score(docs_df, model).filter("doc_id < 4"), "quality_score"
        )
        == [(0.0,)] * 3
    )


@pytest.mark.parametrize("count", [0, 1, 200])
def test_clean_corpus_retains_all_documents(spark, count):
    rng = Random(1)
    docs_df = make_documents_df(
        spark,
        [(doc_id, random_text(rng, rng.randrange(1, 300))) for doc_id in range(count)],
    )
    assert drop_low_quality(docs_df, fit_quality_model(docs_df)).count() == count
