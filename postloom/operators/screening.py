"""Filter search results to analyst postings by title."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from postloom.functions.keywords import contains_any, first_matching_keyword
from postloom.model import TITLE_ONLY_SITE
from postloom.operators.frames import with_materialized_column
from postloom.sources.rules import RuleBook


def drop_unsuitable_titles(postings: DataFrame, rules: RuleBook) -> DataFrame:
    """Drop postings whose title is excluded or off topic."""
    return postings.filter(
        ~contains_any("title", rules.keywords("title_exclude")) & ~_is_off_topic(rules)
    )


def with_title_verdict(postings: DataFrame, rules: RuleBook) -> DataFrame:
    """Add ``verdict`` (excluded, off_topic or kept) and ``excluded_by``, the matching exclusion keyword."""
    verdict = (
        when(col("excluded_by").isNotNull(), "excluded")
        .when(_is_off_topic(rules), "off_topic")
        .otherwise("kept")
    )
    excluded_by = first_matching_keyword("title", rules.keywords("title_exclude"))
    return with_materialized_column(postings, "excluded_by", excluded_by).withColumn(
        "verdict", verdict
    )


def _is_off_topic(rules: RuleBook) -> Column:
    """Flag postings from the title-only source with no analyst keyword in the title; there is no description to check."""
    return (col("source") == TITLE_ONLY_SITE) & ~contains_any(
        "title", rules.keywords("title_include")
    )
