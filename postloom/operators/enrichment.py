"""Enrich postings with industry, skills, experience and employment type derived from their text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from postloom.functions.employment import employment
from postloom.functions.experience import extract_min_years
from postloom.functions.expressions import let
from postloom.functions.keywords import contains_any, first_matching_label
from postloom.functions.skills import fill_missing_skills
from postloom.functions.text import or_empty, join_with_spaces
from postloom.model import AGENCY, OTHER_INDUSTRY, TITLE_ONLY_SITE
from postloom.operators.conform import conform
from postloom.operators.duplicates import LANDING_ORDER, drop_duplicates
from postloom.operators.frames import with_materialized_column
from postloom.sources.rules import RuleBook

ENRICHED_FLAG = "_enriched"


def merge_postings(
    df: DataFrame, rules: RuleBook, order_by: Sequence[str] = LANDING_ORDER
) -> DataFrame:
    """Deduplicate and enrich each run date's postings, dropping those that require no skills."""
    deduplicated = drop_duplicates(df, order_by)
    postings = (
        deduplicated if ENRICHED_FLAG in df.columns else enrich(deduplicated, rules)
    )
    return conform(postings.filter(is_relevant()), keep=["run_date"])


def enrich(df: DataFrame, rules: RuleBook) -> DataFrame:
    """Derive skills, industry and employment terms, and flag the rows so ``merge_postings`` skips enrichment.

    Enrichment is row-wise and does not affect deduplication, so it can run before any number of merges.
    """
    return with_employment_terms(
        with_industry(with_skills(df, rules), rules)
    ).withColumn(ENRICHED_FLAG, lit(True))


def with_skills(postings: DataFrame, rules: RuleBook) -> DataFrame:
    """Fill in missing ``skills`` from the skill dictionary."""
    skills = fill_missing_skills(
        "skills", "title", "description", "source", rules.keywords("skill")
    )
    return with_materialized_column(postings, "skills", skills)


def is_relevant() -> Column:
    """Return whether a posting lists a skill or comes from the title-only source. Apply after ``with_skills``."""
    return (col("skills") != "") | (col("source") == TITLE_ONLY_SITE)


def with_employment_terms(postings: DataFrame) -> DataFrame:
    """Normalize ``experience`` to minimum years and fill in an undisclosed ``employment_type``."""
    return postings.withColumns(
        {
            "experience": extract_min_years("experience", "title", "description"),
            "employment_type": employment("employment_type", "title", "description"),
        }
    )


def with_industry(postings: DataFrame, rules: RuleBook) -> DataFrame:
    """Standardize ``industry`` and record the matching classification step in ``decided_by``.

    Cheap, reliable rules run first; descriptions are searched only if none of them match.
    """
    full_text = join_with_spaces("description", "title", "company", lit(""))
    labels_by_step = {
        "company": col("company_industry"),
        "headhunter": when(
            contains_any("company", rules.keywords("headhunter")), AGENCY
        ),
        "source_industry": first_matching_label(
            "industry", rules.labelled("source_industry"), ignore_case=False
        ),
        "keyword": first_matching_label(full_text, rules.labelled("industry")),
        "fallback": lit(OTHER_INDUSTRY),
    }
    return (
        _with_company_industry(postings, rules)
        .withColumn(
            "decision",
            coalesce(
                *(
                    _build_decision_struct(step, label)
                    for step, label in labels_by_step.items()
                )
            ),
        )
        .withColumns(
            {"industry": col("decision.industry"), "decided_by": col("decision.step")}
        )
        .drop("company_industry", "decision")
    )


def _build_decision_struct(step: str, label: Column) -> Column:
    def to_struct(industry: Column) -> Column:
        return when(
            industry.isNotNull(),
            struct(industry.alias("industry"), lit(step).alias("step")),
        )

    return let(label, to_struct)


def _with_company_industry(postings: DataFrame, rules: RuleBook) -> DataFrame:
    if rules.company_industries is None:
        return postings.withColumn("company_industry", lit(None).cast("string"))
    normalized = postings.withColumn("company", or_empty("company"))
    return rules.company_industries.join(
        normalized, ["company"], struct("title", length("description")), "left"
    )
