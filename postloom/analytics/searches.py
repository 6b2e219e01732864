"""Effectiveness reports for maintainers of the collectors' searches and the title filter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from postloom.functions.keywords import contains_any
from postloom.functions.text import join_with_spaces
from postloom.operators.screening import with_title_verdict
from postloom.sources.rules import RuleBook

SEARCH_KEYS = ["source", "search"]


def search_yield(listings: DataFrame) -> DataFrame:
    """Count the postings found per site and search, and how many no other search on that site found.

    A search is identified by its keyword, or by job category on sites browsed by category. A search with no
    ``exclusive_postings`` can be removed to save requests without losing postings. ``listings`` must come
    from the landed pages, because a site's table keeps only the first search that found a posting.
    """
    search_results = listings.filter(col("posting_ref") != "").select(
        "source", col("keyword").alias("search"), "posting_ref"
    )
    search_results = search_results.distinct()
    posting_counts = search_results.groupBy(*SEARCH_KEYS).agg(
        count("*").alias("postings")
    )
    exclusive_counts = (
        search_results.groupBy("source", "posting_ref")
        .agg(F.min("search").alias("search"), count("*").alias("searches"))
        .filter(col("searches") == 1)
        .groupBy(*SEARCH_KEYS)
        .agg(count("*").alias("exclusive_postings"))
    )
    return (
        posting_counts.join(exclusive_counts, SEARCH_KEYS, "left")
        .fillna(0)
        .withColumn("exclusive_share", col("exclusive_postings") / col("postings"))
    )


def audit_exclusions(source_rows: DataFrame, rules: RuleBook) -> DataFrame:
    """Count excluded rows and likely false positives for each title exclusion keyword that matched.

    ``on_topic`` rows have an analyst role in their title, ``with_skill`` rows mention a dictionary
    skill, and ``doubtful`` rows meet both conditions. A keyword with a high ``doubtful_share`` is too broad.
    """
    excluded_rows = with_title_verdict(source_rows, rules).filter(
        col("excluded_by").isNotNull()
    )
    flagged_rows = excluded_rows.select(
        col("excluded_by").alias("keyword"),
        contains_any("title", rules.keywords("title_include")).alias("on_topic"),
        contains_any(
            join_with_spaces("title", "description", "skills"), rules.keywords("skill")
        ).alias("with_skill"),
    )
    counts = flagged_rows.groupBy("keyword").agg(
        count("*").alias("excluded"),
        count_if("on_topic").alias("on_topic"),
        count_if("with_skill").alias("with_skill"),
        count_if(col("on_topic") & col("with_skill")).alias("doubtful"),
    )
    return counts.withColumn("doubtful_share", col("doubtful") / col("excluded"))
