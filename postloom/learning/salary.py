"""Annual salary estimation for postings that do not disclose pay."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    exp,
    greatest,
    least,
    lit,
    ln,
    log1p,
    lower,
    substring_index,
)

from postloom.functions.experience import UNKNOWN_YEARS, parse_whole_years
from postloom.functions.salary import MAX_AMOUNT_DIGITS, yearly_pay
from postloom.functions.skills import normalize_skill_set
from postloom.functions.text import add_prefix, words
from postloom.learning.base import FEATURE_WORD_PATTERN, Learner, used_for

FEATURE_COLUMNS = [
    "source",
    "industry",
    "region",
    "employment_type",
    "years",
    "log_years",
    "years_unknown",
]
NUM_ATTRIBUTE_FEATURES = 512
NUM_TERM_FEATURES = 512

# Shrinks the coefficients of rare features. Regularisation weakens as the training set grows.
RIDGE_PENALTY = 1.0
MAX_LOG_PAY = MAX_AMOUNT_DIGITS * math.log(10)


class SalaryEstimator(Learner):
    """Ridge regression of log pay on experience, source, industry, region, employment type, title and skills.

    Feature hashing fixes the dimensionality, so the normal equations can be computed in a single pass.
    """

    def examples(self, postings: DataFrame) -> DataFrame:
        years = greatest(parse_whole_years("experience"), lit(0))
        terms = concat(
            words(lower("title"), FEATURE_WORD_PATTERN),
            add_prefix("skill", normalize_skill_set("skills")),
        )
        return postings.select(
            "row_id",
            used_for(yearly_pay("salary").isNotNull()),
            yearly_pay("salary").alias("pay"),
            "source",
            "industry",
            "employment_type",
            substring_index("location", " ", 1).alias("region"),
            years.alias("years"),
            log1p(years).alias("log_years"),
            (parse_whole_years("experience") == UNKNOWN_YEARS).alias("years_unknown"),
            terms.alias("terms"),
        )

    def fit(self, train_df: DataFrame, train_count: int, model_path: str) -> None:
        stages = [
            FeatureHasher(
                inputCols=FEATURE_COLUMNS,
                outputCol="trait_features",
                numFeatures=NUM_ATTRIBUTE_FEATURES,
            ),
            HashingTF(
                inputCol="terms",
                outputCol="term_features",
                numFeatures=NUM_TERM_FEATURES,
                binary=True,
            ),
            VectorAssembler(
                inputCols=["trait_features", "term_features"], outputCol="features"
            ),
            LinearRegression(
                solver="normal",
                standardization=False,
                regParam=RIDGE_PENALTY / train_count,
            ),
        ]
        Pipeline(stages=stages).fit(train_df.withColumn("label", ln("pay"))).save(
            model_path
        )

    def load(self, model_path: str) -> PipelineModel:
        return PipelineModel.load(model_path)

    def apply(self, examples: DataFrame, model: PipelineModel | None) -> DataFrame:
        estimate = lit(None).cast("double")
        if model:
            examples = model.transform(examples)
            estimate = F.round(
                exp(least(greatest("prediction", lit(0.0)), lit(MAX_LOG_PAY)))
            )
        return examples.select(
            "row_id", "used_for", "pay", estimate.alias("estimated_pay")
        )

    def measure(self, predictions: DataFrame) -> DataFrame:
        abs_error = F.abs(col("estimated_pay") - col("pay"))
        return predictions.agg(
            count("*").alias("test_rows"),
            avg(abs_error).alias("mean_absolute_error"),
            avg(abs_error / col("pay")).alias("mean_relative_error"),
        )
