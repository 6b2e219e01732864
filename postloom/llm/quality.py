"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document, and expectation-maximisation over the vote pattern
counts estimates each function's accuracy. The resulting probabilities serve as soft labels for a linear
scorer over hashed word, word shape and repetition features. It then scores every document, including those
on which the labelling functions abstain or disagree.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from postloom.llm.corpus import select_id_and_text, row_hash, unique_column_name
from postloom.llm.kernels.arrays import list_array
from postloom.llm.kernels.word_traits import WordFeatures
from postloom.llm.label_model import LabelModel, fit_label_model
from postloom.llm.labellers import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    apply_labelling_functions,
)
from postloom.llm.linear import LinearScorer, fit_logistic, sigmoid
from postloom.llm.tasks import Columns, map_slices, make_text_udf

NUM_FEATURES = 2**14
REG_PARAM = 1e-4
MAX_TRAINING_DOCUMENTS = 5_000
MIN_SCORE = 0.5


class QualityModel(NamedTuple):
    """A label model with the labelling functions' estimated accuracies, and the scorer trained on its soft labels."""

    labels: LabelModel
    scorer: LinearScorer


def fit_quality_model(
    documents: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_training_documents: int = MAX_TRAINING_DOCUMENTS,
) -> QualityModel:
    """Fit the label model on all documents and train the scorer on a sample.

    The sample has at most ``max_training_documents`` untruncated texts, selected by a hash of id and text.
    Duplicate rows and null ids get no special treatment. Empty input produces a model that scores 0.5 for
    any text containing words.
    """
    texts = select_id_and_text(documents)
    votes = map_slices(
        texts.select("text"), partial(_compute_votes, labellers), "votes array<tinyint>"
    )
    # This collects at most 3 ** len(labellers) rows to the driver.
    pattern_counts = sorted(votes.groupBy("votes").count().collect())
    counts = np.array([count for _, count in pattern_counts], np.int64)
    label_model = fit_label_model(
        np.array([pattern for pattern, _ in pattern_counts]).reshape(
            -1, len(labellers)
        ),
        counts,
    )

    sample_key = F.abs(row_hash() / 2.0**63)
    sample = texts.withColumn("lot", sample_key).filter(
        sample_key <= max_training_documents / max(int(counts.sum()), 1)
    )
    schema = "lot double, indices array<int>, values array<float>, probability double"
    examples = map_slices(
        sample, partial(_build_training_examples, labellers, label_model), schema
    ).filter(size("indices") > 0)
    examples = examples.orderBy("lot").limit(max_training_documents).toArrow()
    return QualityModel(label_model, fit_logistic(examples, NUM_FEATURES, REG_PARAM))


def with_quality_score(
    documents: DataFrame, model: QualityModel, output_col: str = "quality_score"
) -> DataFrame:
    """Add ``output_col`` with the probability that each untruncated ``text`` is high quality.

    Null texts and texts without words score 0. Features are relative frequencies, so length does not bias
    the score. Rows are scored independently: identical texts get the same score, and duplicate rows, nulls
    in other columns and empty input pass through. An existing ``output_col`` is replaced.
    """
    score_udf = make_text_udf(
        documents.sparkSession, partial(_score_texts, model.scorer), "double"
    )
    return documents.withColumn(output_col, score_udf("text"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns."""
    score_col = unique_column_name(documents, "quality_score")
    return (
        with_quality_score(documents, model, score_col)
        .filter(col(score_col) >= min_score)
        .drop(score_col)
    )


def _compute_votes(
    labellers: Sequence[LabellingFunction], rows: pa.RecordBatch
) -> Columns:
    votes = apply_labelling_functions(WordFeatures(rows["text"]), labellers)
    return {
        "votes": list_array(votes.ravel(), np.arange(len(votes) + 1) * len(labellers))
    }


def _build_training_examples(
    labellers: Sequence[LabellingFunction], labels: LabelModel, rows: pa.RecordBatch
) -> Columns:
    features = WordFeatures(rows["text"])
    indices, frequencies, offsets = features.feature_shares(NUM_FEATURES)
    return {
        "lot": rows["lot"],
        "indices": list_array(indices, offsets),
        "values": list_array(frequencies.astype(np.float32), offsets),
        "probability": labels.posterior(apply_labelling_functions(features, labellers)),
    }


def _score_texts(scorer: LinearScorer, texts: pa.Array) -> np.ndarray:
    features = WordFeatures(texts)
    word_scores = sum(
        scorer.weights[indices]
        for indices in features.hashed_features(len(scorer.weights))
    )
    return np.where(
        features.words.counts > 0,
        sigmoid(scorer.bias + features.mean(word_scores)),
        0.0,
    )
