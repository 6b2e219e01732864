"""Demand for each job capability category by industry."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, row_number

from postloom.analytics.skills import MAIN_INDUSTRIES, pivot_industries
from postloom.functions.expressions import rounded_quotient
from postloom.functions.keywords import count_keyword_occurrences
from postloom.functions.text import join_with_spaces
from postloom.model import EDUCATION, HEALTH
from postloom.operators.frames import create_small_df
from postloom.operators.periods import WHOLE_TABLE, Periods
from postloom.operators.ranking import copies
from postloom.sources.rules import RuleBook

# Industries covered by the market report's text analysis, keyed by output column name.
STUDIED_INDUSTRIES = MAIN_INDUSTRIES | {"health": HEALTH, "education": EDUCATION}


def count_capabilities(
    postings: DataFrame,
    rules: RuleBook,
    industries: Sequence[str] = tuple(STUDIED_INDUSTRIES.values()),
) -> DataFrame:
    """Count keyword occurrences (total and per posting) by industry and category, and rank the categories."""
    industry_postings = postings.filter(col("industry").isin(*industries))
    return rank_capabilities(
        industry_postings.select("industry", inline(match_capability_keywords(rules))),
        postings,
        rules,
        industries,
    )


def match_capability_keywords(rules: RuleBook) -> Column:
    """Return the ``label`` and ``occurrences`` of each capability keyword in a posting's text fields."""
    return count_keyword_occurrences(
        join_with_spaces("title", "description", "skills"), rules.labelled("capability")
    )


def rank_capabilities(
    matches: DataFrame,
    postings: DataFrame,
    rules: RuleBook,
    industries: Sequence[str],
    periods: Periods = WHOLE_TABLE,
) -> DataFrame:
    """Build the ``count_capabilities`` result from precomputed keyword matches.

    Each row of ``matches`` holds an ``industry`` and one match. ``postings`` needs ``industry`` but no text columns.
    """
    industry_postings = postings.filter(col("industry").isin(*industries))
    keys = [*periods.keys, "industry"]
    posting_counts = industry_postings.groupBy(*keys).agg(
        F.sum(copies(postings)).alias("postings")
    )
    occurrence_counts = matches.groupBy(*keys, col("label").alias("category")).agg(
        F.sum("occurrences").alias("occurrences")
    )
    industry_categories = product(
        industries, sorted({category for _, category in rules.labelled("capability")})
    )
    rank_window = Window.partitionBy(*keys).orderBy(desc("per_posting"), "category")
    return (
        periods.repeat(
            create_small_df(
                postings.sparkSession,
                industry_categories,
                "industry string, category string",
            )
        )
        .join(occurrence_counts, [*keys, "category"], "left")
        .join(posting_counts, keys, "left")
        .fillna(0)
        .withColumn("per_posting", rounded_quotient("occurrences", "postings", 2))
        .withColumn("place", row_number().over(rank_window))
    )


def capability_pivot(
    counts: DataFrame,
    industries: Mapping[str, str] = STUDIED_INDUSTRIES,
    periods: Periods = WHOLE_TABLE,
) -> DataFrame:
    """Pivot the per-posting rates from ``count_capabilities`` to one column per industry."""
    return pivot_industries(
        counts, [*periods.keys, "category"], "per_posting", industries
    )


def top_capabilities(counts: DataFrame, limit: int = 3) -> DataFrame:
    """Filter the ``count_capabilities`` result to the top ``limit`` categories per industry."""
    return counts.filter(col("place") <= limit)
