"""Site 4: JSON search responses that contain complete postings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, substring

from postloom.functions.experience import experience_range
from postloom.functions.expressions import first_element
from postloom.functions.json_text import decode_json
from postloom.functions.keywords import extract_keywords
from postloom.functions.salary import salary_range
from postloom.functions.text import (
    join_with_commas,
    default_if_blank,
    join_non_blank,
    or_empty,
    join_with_spaces,
    trimmed,
)
from postloom.model import ALWAYS_OPEN, POSTING_COLUMNS
from postloom.operators.frames import with_materialized_column
from postloom.operators.ranking import first_per_group
from postloom.operators.screening import drop_unsuitable_titles
from postloom.sources import landed
from postloom.sources.rules import RuleBook

SITE = "site4"
URL_PREFIX = "https://site4.example/job/postings/"
COLUMNS = (
    "keyword",
    "job_label",
    *(name for name in POSTING_COLUMNS if name != "employment_type"),
)

PAGE_SCHEMA = """
    data array<struct<
        id: bigint,
        title: string,
        organization: struct<name: string>,
        industries: array<struct<name: string>>,
        addresses: array<struct<address_level1: string, address_level2: string>>,
        job_categories: array<struct<level1: string, level2: string>>,
        min_experience: bigint,
        max_experience: bigint,
        min_salary: bigint,
        max_salary: bigint,
        ends_at: string,
        job_description: string,
        qualifications: string,
        preferred_qualifications: string>>
"""


def listings(list_pages: DataFrame) -> DataFrame:
    """Parse valid list pages into one row of flattened posting fields per item."""
    address = first_element("item.addresses")
    category = first_element("item.job_categories")
    fields = {
        "posting_ref": or_empty(col("item.id").cast("string")),
        "title": or_empty("item.title"),
        "company": or_empty("item.organization.name"),
        "industry": join_with_commas("item.industries.name"),
        "location": trimmed(
            join_with_spaces(address["address_level1"], address["address_level2"])
        ),
        "job_label": default_if_blank(category["level2"], or_empty(category["level1"])),
        "experience": experience_range("item.min_experience", "item.max_experience"),
        "salary": salary_range("item.min_salary", "item.max_salary"),
        "deadline": default_if_blank(substring("item.ends_at", 1, 10), ALWAYS_OPEN),
        "description": join_non_blank(
            "item.job_description",
            "item.qualifications",
            "item.preferred_qualifications",
        ),
    }
    return _parse_items(list_pages).withColumns(fields).drop("item")


def source_table(list_pages: DataFrame, rules: RuleBook) -> DataFrame:
    """Build the site's postings from the first suitable listing that mentions a skill, per run date and URL."""
    suitable_df = drop_unsuitable_titles(
        listings(list_pages).filter(col("posting_ref") != ""), rules
    )
    with_skills_df = (
        with_materialized_column(
            suitable_df,
            "skills",
            extract_keywords("description", rules.keywords("skill")),
        )
        .filter(col("skills") != "")
        .withColumns(
            {
                "url": concat(lit(URL_PREFIX), "posting_ref"),
                "description": substring(
                    "description", 1, landed.STORED_DESCRIPTION_CHARS
                ),
            }
        )
        .select("run_date", *landed.LISTING_ORDER, *COLUMNS)
    )
    return first_per_group(with_skills_df, ["run_date", "url"], landed.LISTING_ORDER)


def rejected_items() -> Column:
    """Return validation errors for list page items with a missing id."""
    return landed.missing_id_errors(decode_json("body", PAGE_SCHEMA)["data"])


def _parse_items(list_pages: DataFrame) -> DataFrame:
    return landed.explode_page_items(
        landed.filter_site_pages(list_pages, SITE),
        decode_json("body", PAGE_SCHEMA)["data"],
    )
