"""Extraction and scoring of cue terms: unigrams and bigrams that predict a skill."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    col,
    count,
    explode,
    explode_outer,
    lower,
    sqrt,
)

from postloom.functions.expressions import ColumnOrName, let
from postloom.functions.text import word_bigrams, words
from postloom.learning.base import FEATURE_WORD_PATTERN

# Sentinel appended to every posting's skills to compute each term's document frequency in the same pass.
ANY_SKILL = ""
WILSON_Z_SCORE = 2.0


def extract_cue_terms(text: ColumnOrName) -> Column:
    """Return the distinct lowercase unigrams and bigrams in the text."""
    return let(
        words(lower(text), FEATURE_WORD_PATTERN),
        lambda tokens: array_union(tokens, word_bigrams(tokens)),
    )


def compute_cue_strengths(examples: DataFrame) -> DataFrame:
    """Score how reliably each term predicts each skill, given examples with ``terms`` and ``skills``.

    ``postings`` is the co-occurrence count and ``term_postings`` is the term's document frequency.
    ``confidence`` is the Wilson lower bound of their ratio, so a high score needs both precision and support.
    """
    counts = (
        examples.select(
            explode(array_append("skills", ANY_SKILL)).alias("skill"), "terms"
        )
        .select("skill", explode_outer("terms").alias("term"))
        .groupBy("term", "skill")
        .agg(count("term").alias("postings"))
        .filter(col("postings") > 0)
        .withColumn("term_postings", F.max("postings").over(Window.partitionBy("term")))
    )
    confidence = _wilson_lower_bound(col("postings"), col("term_postings"))
    return counts.filter(col("skill") != ANY_SKILL).withColumn("confidence", confidence)


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    z_squared = WILSON_Z_SCORE**2
    margin = WILSON_Z_SCORE * sqrt(successes * (1 - successes / trials) + z_squared / 4)
    return (successes + z_squared / 2 - margin) / (trials + z_squared)
