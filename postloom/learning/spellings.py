"""Discovery of alternative spellings for dictionary skills, such as 파이썬 for Python."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_if,
    desc,
    element_at,
    lower,
    posexplode,
    size,
    split,
    when,
    zeroifnull,
)

from postloom.functions.expressions import nested_literal, let
from postloom.functions.keywords import contains_any
from postloom.functions.skills import normalize_skill_set
from postloom.functions.text import join_with_spaces
from postloom.learning.cues import compute_cue_strengths, extract_cue_terms
from postloom.model import SITE_WITH_TAGS
from postloom.operators.frames import with_materialized_column
from postloom.operators.ranking import first_per_group
from postloom.operators.substring_join import substring_join
from postloom.sources.rules import RuleBook
from postloom.storage.scratch import materialize

# Prefer a phrase over one of its words if it covers at least this fraction of the word's supporting postings.
PHRASE_COVERAGE = 0.9


def discover_spellings(
    postings: DataFrame, rules: RuleBook, min_confidence: float = 0.5
) -> DataFrame:
    """Propose new keywords, returning each ``spelling`` with its dictionary ``skill`` and supporting statistics.

    A posting that is tagged with a skill but lacks its dictionary spelling is assumed to use another one.
    Terms that are frequent in and specific to those postings are proposed. Related skills do not qualify,
    because they also co-occur with the dictionary spelling. ``gained_postings`` counts the postings
    across all sites that lack the skill and would gain it from the new keyword.
    """
    keywords = rules.keywords("skill")
    documents = with_materialized_column(
        postings.filter(col("description") != ""), "tags", normalize_skill_set("skills")
    )
    proposals = materialize(
        _propose_spellings(documents, keywords, min_confidence), "spellings"
    )
    descriptions = documents.select("description", "tags")
    mentions = substring_join(
        descriptions, proposals.select("term", "skill"), "description", "term"
    )
    gains = mentions.groupBy("term").agg(
        count_if(~array_contains("tags", col("skill"))).alias("gained_postings")
    )
    canonical_names = nested_literal(
        {keyword.lower(): keyword for keyword in reversed(keywords)},
        "map<string, string>",
    )
    return proposals.join(gains, "term", "left").select(
        element_at(canonical_names, col("skill")).alias("skill"),
        col("term").alias("spelling"),
        "postings",
        (col("postings") / col("term_postings")).alias("precision"),
        "confidence",
        zeroifnull("gained_postings").alias("gained_postings"),
    )


def _propose_spellings(
    documents: DataFrame, keywords: Sequence[str], min_confidence: float
) -> DataFrame:
    """Propose spellings from employer-provided tags only, since extracted skills always use the dictionary spelling."""
    known_skills = nested_literal(
        [keyword.lower() for keyword in keywords], "array<string>"
    )
    unmatched_tags = let(
        lower(join_with_spaces("title", "description")),
        lambda text: F.filter(
            "tags", lambda tag: array_contains(known_skills, tag) & ~text.contains(tag)
        ),
    )
    tagged_postings = documents.filter(
        (col("source") == SITE_WITH_TAGS) & (size("tags") > 0)
    )
    examples = tagged_postings.select(
        extract_cue_terms("description").alias("terms"), unmatched_tags.alias("skills")
    )
    confident_cues = compute_cue_strengths(examples).filter(
        col("confidence") >= min_confidence
    )
    candidates = materialize(
        first_per_group(confident_cues, ["term"], [desc("confidence"), "skill"]),
        "spellings",
    )
    return candidates.join(
        _find_redundant_terms(candidates), "term", "left_anti"
    ).filter(~contains_any("term", keywords))


def _find_redundant_terms(candidates: DataFrame) -> DataFrame:
    """Return terms made redundant by an overlapping candidate for the same skill."""
    phrase_words = candidates.filter(col("term").contains(" ")).select(
        "skill",
        col("term").alias("phrase"),
        col("postings").alias("phrase_postings"),
        posexplode(split("term", " ")).alias("side", "term"),
    )
    is_covered = col("phrase_postings") >= PHRASE_COVERAGE * col("postings")
    redundant_term = when(is_covered, col("term")).otherwise(col("phrase"))
    subsumed_terms = phrase_words.join(candidates, ["skill", "term"]).select(
        redundant_term.alias("term")
    )

    # A bigram that starts where a more frequent one ends, or vice versa, is just half of it plus an adjacent word.
    opposite_side = phrase_words.withColumn("side", 1 - col("side")).groupBy(
        "skill", "term", "side"
    )
    overlaps = phrase_words.join(
        opposite_side.agg(F.max("phrase_postings").alias("postings")),
        ["skill", "term", "side"],
    )
    return subsumed_terms.union(
        overlaps.filter(col("phrase_postings") < col("postings")).select("phrase")
    )
