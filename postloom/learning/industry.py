"""Industry classification for all postings, including those the keyword rules cannot classify."""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    avg,
    col,
    concat,
    count_if,
    element_at,
    exp,
    explode,
    explode_outer,
    lit,
    log1p,
    lower,
    size,
    sqrt,
    transform,
    zeroifnull,
)

from postloom.functions.expressions import nested_literal, let
from postloom.functions.text import (
    character_ngrams,
    company_key,
    add_prefix,
    join_with_spaces,
    words,
)
from postloom.learning.base import FEATURE_WORD_PATTERN, Learner, used_for
from postloom.model import AGENCY, OTHER_INDUSTRY
from postloom.operators.distribution import LookupTable
from postloom.operators.frames import create_small_df

SMOOTHING = 0.05
# Evidence is stored as fixed-point integers (millionths), so sums do not depend on aggregation order.
EVIDENCE_UNIT = 1e-6


class IndustryClassifier(Learner):
    """Naive Bayes classifier over title and description tokens and company name n-grams.

    Training is count-based and non-iterative. The model is a lookup table of all terms in the training
    set, and postings are scored by joining their terms to it. Out-of-vocabulary terms are ignored.
    """

    def examples(self, postings: DataFrame) -> DataFrame:
        company = company_key("company")
        terms = concat(
            words(
                lower(join_with_spaces("title", "description")), FEATURE_WORD_PATTERN
            ),
            add_prefix("company", array_append(character_ngrams(company, 2), company)),
        )
        is_labelled = ~col("industry").isin("", OTHER_INDUSTRY, AGENCY)
        return postings.select(
            "row_id",
            used_for(is_labelled),
            "industry",
            array_distinct(terms).alias("terms"),
        )

    def fit(self, train_df: DataFrame, train_count: int, model_path: str) -> None:
        industries = sorted(
            train_df.groupBy("industry")
            .agg(F.count("*"), F.sum(size("terms")))
            .collect()
        )
        doc_freqs = (
            count_if(col("industry") == industry) for industry, _, _ in industries
        )
        evidence = array(
            *(
                (log1p(count / SMOOTHING) / EVIDENCE_UNIT).cast("long")
                for count in doc_freqs
            )
        )
        by_term = train_df.select("industry", explode("terms").alias("term")).groupBy(
            "term"
        )
        by_term.agg(evidence.alias("evidence")).write.parquet(f"{model_path}/terms")

        vocabulary_size = self.spark.read.parquet(f"{model_path}/terms").count()
        class_params = [
            (
                industry,
                math.log(posting_count / train_count),
                -math.log(term_count / SMOOTHING + vocabulary_size),
            )
            for industry, posting_count, term_count in industries
        ]
        schema = "industry string, prior double, per_term double"
        create_small_df(self.spark, class_params, schema).write.parquet(
            f"{model_path}/industries"
        )

    def load(self, model_path: str) -> tuple[list[Row], LookupTable]:
        industries = sorted(
            self.spark.read.parquet(f"{model_path}/industries").collect()
        )
        return industries, LookupTable(self.spark.read.parquet(f"{model_path}/terms"))

    def apply(
        self, examples: DataFrame, model: tuple[list[Row], LookupTable] | None
    ) -> DataFrame:
        posting_cols = ("row_id", "used_for", "industry")
        predicted = lit(None)
        confidence = lit(None)
        if model:
            industries, term_lookup = model
            terms_df = examples.select(
                *posting_cols, explode_outer("terms").alias("term")
            )
            terms_df = term_lookup.join(
                terms_df, ["term"], spread_by="row_id", how="left"
            )
            scores = (
                prior
                + per_term * F.count("evidence")
                + EVIDENCE_UNIT * zeroifnull(F.sum(col("evidence")[index]))
                for index, (_, prior, per_term) in enumerate(industries)
            )
            examples = terms_df.groupBy(*posting_cols).agg(
                array(*scores).alias("scores"), F.count("*").alias("terms")
            )
            best_position = array_position("scores", array_max("scores")).cast("int")
            predicted = element_at(
                nested_literal([row.industry for row in industries], "array<string>"),
                best_position,
            )
            confidence = _tempered_probability(col("scores"), col("terms"))
        return examples.select(
            *posting_cols,
            predicted.cast("string").alias("predicted_industry"),
            confidence.cast("double").alias("confidence"),
        )

    def measure(self, predictions: DataFrame) -> DataFrame:
        is_correct = (col("predicted_industry") == col("industry")).cast("double")
        return predictions.agg(
            F.count("*").alias("test_rows"),
            avg(is_correct).alias("accuracy"),
            avg("confidence").alias("mean_confidence"),
        )


def _tempered_probability(log_scores: Column, term_count: Column) -> Column:
    """Return the top class's softmax probability, temperature-scaled because terms are not independent."""

    def compute_probability(temperature: Column) -> Column:
        odds = transform(
            log_scores, lambda score: exp((score - array_max(log_scores)) / temperature)
        )
        return F.round(1 / aggregate(odds, lit(0.0), lambda acc, x: acc + x), 4)

    return let(sqrt(term_count) / 2, compute_probability)
