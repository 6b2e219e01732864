"""Keyword dictionary coverage of the postings. Dictionaries are passed as DataFrames and may be of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    nullif,
    sort_array,
    struct,
)

from postloom.functions.skills import normalize_skill_set
from postloom.functions.text import join_with_spaces
from postloom.operators.substring_join import substring_join
from postloom.storage.scratch import materialize

TAGGING_RULE_SETS = ("skill", "industry", "capability")


def tag_postings_by_keyword(
    postings: DataFrame,
    keyword_rules: DataFrame,
    rule_sets: Sequence[str] = TAGGING_RULE_SETS,
) -> DataFrame:
    """Return the first matching rule and all matching keywords for each posting and rule set with a match."""
    matches = _match_rules(
        postings, keyword_rules.filter(col("rule_set").isin(*rule_sets))
    )
    sorted_rules = sort_array(collect_list(struct("rule_id", "label", "keyword")))
    return (
        matches.groupBy("row_id", "rule_set")
        .agg(count("*").alias("hits"), sorted_rules.alias("rules"))
        .select(
            "row_id",
            "rule_set",
            "hits",
            col("rules")[0]["rule_id"].alias("first_rule_id"),
            col("rules")[0]["label"].alias("first_label"),
            array_join("rules.keyword", ", ").alias("keywords"),
        )
    )


def audit_rule_matches(
    postings: DataFrame,
    keyword_rules: DataFrame,
    rule_sets: Sequence[str] = TAGGING_RULE_SETS,
) -> DataFrame:
    """Count the postings each rule matches as a substring, as a whole word, and as the first match in its rule set."""
    rules = keyword_rules.filter(col("rule_set").isin(*rule_sets)).select(
        "rule_id", "rule_set", "keyword"
    )
    first_rule_id = F.min("rule_id").over(Window.partitionBy("row_id", "rule_set"))
    match_counts = (
        _match_rules(postings, rules)
        .withColumn("is_first", col("rule_id") == first_rule_id)
        .groupBy("rule_id")
        .agg(
            count("*").alias("postings"),
            count_if("whole_word").alias("whole_word_postings"),
            count_if("is_first").alias("first_hits"),
        )
    )
    return rules.join(match_counts, "rule_id", "left").fillna(0)


def find_unlisted_skills(postings: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    """Find skill tags missing from the dictionary and count descriptions that mention them without the tag."""
    dictionary_skills = keyword_rules.filter(col("rule_set") == "skill").select(
        lower("keyword").alias("skill")
    )
    tag_counts = (
        postings.select(
            explode(normalize_skill_set("skills")).alias("skill"), "company"
        )
        .groupBy("skill")
        .agg(
            count("*").alias("tagged_postings"),
            count_distinct(nullif("company", lit(""))).alias("companies"),
        )
    )
    unlisted_skills = materialize(
        tag_counts.join(dictionary_skills, "skill", "left_anti"), "unlisted-skills"
    )
    descriptions = postings.filter(col("description") != "").select(
        "description", normalize_skill_set("skills").alias("tags")
    )
    untagged_counts = (
        substring_join(
            descriptions, unlisted_skills.select("skill"), "description", "skill"
        )
        .filter(col("whole_word") & ~array_contains("tags", col("skill")))
        .groupBy("skill")
        .agg(count("*").alias("missed_postings"))
    )
    return unlisted_skills.join(untagged_counts, "skill", "left").fillna(0)


def _match_rules(postings: DataFrame, rules: DataFrame) -> DataFrame:
    texts = postings.select(
        "row_id", join_with_spaces("title", "description").alias("text")
    )
    return substring_join(texts, rules, "text", "keyword")
