"""Token and phrase frequency analysis for job descriptions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    ln,
    pmod,
    size,
    spark_partition_id,
    when,
)

from postloom.analytics.capabilities import STUDIED_INDUSTRIES
from postloom.functions.expressions import let
from postloom.functions.text import (
    TERM_PATTERN,
    TOKEN_PATTERN,
    WORD_PATTERN,
    or_empty,
    word_bigrams,
    words,
)
from postloom.operators.distribution import LookupTable
from postloom.operators.ranking import (
    most_frequent,
    most_frequent_per_group,
    top_n_per_group,
)
from postloom.storage.scratch import materialize

INDUSTRIES = tuple(STUDIED_INDUSTRIES.values())
TOP_WORDS = 15
TOP_TERMS = 100

# Sentinel counted once per posting with at least one token. Real tokens are never empty.
ANY_TOKEN = ""


def top_tokens(
    postings: DataFrame,
    stopwords: Sequence[str],
    industries: Sequence[str] = INDUSTRIES,
    limit: int = TOP_WORDS,
) -> DataFrame:
    """Return the most frequent description tokens per industry."""
    tokens = _explode_tokens(
        postings.filter(col("industry").isin(*industries)), TOKEN_PATTERN, stopwords
    )
    return most_frequent_per_group(tokens, "industry", "token", "occurrences", limit)


def top_phrases(
    postings: DataFrame,
    stopwords: Sequence[str],
    industries: Sequence[str] = INDUSTRIES,
    limit: int = TOP_WORDS,
) -> DataFrame:
    """Return the most frequent bigrams per industry. Bigrams are built after stopword removal."""
    industry_postings = postings.filter(col("industry").isin(*industries))
    bigrams = industry_postings.select("industry", _explode_bigrams(stopwords))
    return most_frequent_per_group(bigrams, "industry", "phrase", "occurrences", limit)


def top_terms(
    postings: DataFrame, stopwords: Sequence[str], limit: int = TOP_TERMS
) -> DataFrame:
    """Return the most frequent terms, excluding digits, across all descriptions."""
    return most_frequent(
        _explode_tokens(postings, TERM_PATTERN, stopwords),
        "token",
        "occurrences",
        limit,
    )


def distinctive_terms(
    postings: DataFrame, stopwords: Sequence[str], limit: int = 15
) -> DataFrame:
    """Find the tokens most overrepresented in each industry relative to the overall market.

    The score is ``p * ln(p / q)``, where ``p`` is the fraction of the industry's postings containing the
    token and ``q`` is the fraction across all postings. Postings with no tokens are excluded from both.
    """
    tokens_with_sentinel = let(
        array_distinct(words("description", TOKEN_PATTERN, stopwords)),
        lambda tokens: when(size(tokens) > 0, array_append(tokens, ANY_TOKEN)),
    )
    posting_tokens = postings.select(
        or_empty("industry").alias("industry"),
        explode(tokens_with_sentinel).alias("token"),
    )
    # Each window partition has at most one row per industry, so common tokens do not cause skew.
    token_counts = materialize(
        posting_tokens.groupBy("industry", "token")
        .agg(count("*").alias("postings"))
        .withColumn("in_market", F.sum("postings").over(Window.partitionBy("token"))),
        "token-counts",
    )
    industry_sizes = token_counts.filter(col("token") == ANY_TOKEN).select(
        "industry",
        col("postings").alias("industry_size"),
        col("in_market").alias("market_size"),
    )
    p = col("postings") / col("industry_size")
    q = col("in_market") / col("market_size")
    counts_with_sizes = LookupTable(industry_sizes).join(
        token_counts, ["industry"], spread_by="token"
    )
    scored = counts_with_sizes.filter(p > q).withColumn("score", p * ln(p / q))
    top_ranked = top_n_per_group(scored, ["industry"], [desc("score"), "token"], limit)
    return top_ranked.select("industry", "place", "token", "postings", "score")


def find_frequent_phrases(
    postings: DataFrame,
    stopwords: Sequence[str],
    min_share: float = 0.001,
    max_error: float = 0.0001,
) -> DataFrame:
    """Find bigrams with at least ``min_share`` of all occurrences, in one pass that shuffles only sketches.

    Frequent-item sketches never undercount, and overcount by at most ``max_error`` of the total. They
    are merged by tree aggregation, so no task has to receive a sketch from every input partition.
    """
    max_items_tracked = math.ceil(3 / max_error)
    max_candidates = math.ceil(1 / (min_share - max_error))

    def merge_sketches(sketches: DataFrame, num_groups: int) -> DataFrame:
        return sketches.groupBy(pmod("part", lit(num_groups)).alias("part")).agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("total_phrases").alias("total_phrases"),
        )

    sketches = (
        postings.withColumn("part", pmod(spark_partition_id(), lit(1024)))
        .select("part", _explode_bigrams(stopwords))
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(phrase, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("total_phrases"),
        )
    )
    return (
        merge_sketches(merge_sketches(sketches, 32), 1)
        .select(
            inline(expr(f"approx_top_k_estimate(sketch, {max_candidates})")),
            "total_phrases",
        )
        .toDF("phrase", "occurrences", "total_phrases")
        .filter(col("occurrences") / col("total_phrases") >= min_share)
    )


def _explode_tokens(
    postings: DataFrame, pattern: str, stopwords: Sequence[str]
) -> DataFrame:
    tokens = postings.select(
        "industry", explode(words("description", pattern)).alias("token")
    )
    return tokens.filter(~col("token").isin(*stopwords))


def _explode_bigrams(stopwords: Sequence[str]) -> Column:
    return explode(word_bigrams(words("description", WORD_PATTERN, stopwords))).alias(
        "phrase"
    )
