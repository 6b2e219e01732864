"""Shared workflow for supervised models: split, train, save, evaluate and predict."""

import logging
from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when

from postloom.storage import files
from postloom.storage.scratch import materialize
from postloom.storage.tables import VersionedFolder

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
HOLDOUT_MODULUS = 5

# Korean attaches particles to foreign words (SQL을), so split tokens at script boundaries.
FEATURE_WORD_PATTERN = "[가-힣]+|[a-z0-9+#]+"


def used_for(is_labelled: Column) -> Column:
    """Mark each posting as train, test or unlabelled. The train/test split depends only on ``row_id``."""
    is_held_out = pmod("row_id", lit(HOLDOUT_MODULUS)) == 0
    return (
        when(is_labelled, when(is_held_out, TEST).otherwise(TRAIN))
        .otherwise(UNLABELLED)
        .alias("used_for")
    )


class Learner(VersionedFolder, ABC):
    """Base class for versioned models. Each version stores a ``model`` and its test metrics in ``quality``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._loaded: dict[str, Any] = {}

    def train(self, postings: DataFrame) -> dict:
        """Fit and save a new model on the training set, and return its test metrics."""
        # Materialize once: fitting takes several passes, and tokenisation would dominate the cost of each.
        examples = materialize(
            self.examples(postings).filter(col("used_for") != UNLABELLED), "examples"
        )
        train_df = examples.filter(col("used_for") == TRAIN)
        with self.new_version() as version_path:
            if train_count := train_df.count():
                self.fit(train_df, train_count, f"{version_path}/model")
            predictions = self._predict_with(
                version_path, examples.filter(col("used_for") == TEST)
            )
            self.measure(predictions).withColumn(
                "training_rows", lit(train_count)
            ).write.parquet(f"{version_path}/quality")
        metrics = self.quality()
        log.info("%s: %s", type(self).__name__, metrics)
        return metrics

    def predict(self, postings: DataFrame) -> DataFrame:
        """Return predictions from the latest saved model, along with labels where available."""
        return self._predict_with(self.latest(), self.examples(postings))

    def quality(self) -> dict:
        """Return the test metrics of the latest saved model."""
        return self.spark.read.parquet(f"{self.latest()}/quality").first().asDict()

    @abstractmethod
    def examples(self, postings: DataFrame) -> DataFrame:
        """Build examples with ``row_id``, ``used_for``, the label and the feature columns."""

    @abstractmethod
    def fit(self, train_df: DataFrame, train_count: int, model_path: str) -> None:
        """Fit a model on the training set and save it."""

    @abstractmethod
    def load(self, model_path: str) -> Any:
        """Load a saved model."""

    @abstractmethod
    def apply(self, examples: DataFrame, model: Any | None) -> DataFrame:
        """Predict with a loaded model. ``model`` is ``None`` if the training set was empty."""

    @abstractmethod
    def measure(self, predictions: DataFrame) -> DataFrame:
        """Compute a single row of evaluation metrics from predictions on labelled examples."""

    def _predict_with(self, version_path: str, examples: DataFrame) -> DataFrame:
        if version_path not in self._loaded:
            model_path = f"{version_path}/model"
            self._loaded = {
                version_path: (
                    self.load(model_path)
                    if files.exists(self.spark, model_path)
                    else None
                )
            }
        return self.apply(examples, self._loaded[version_path])
