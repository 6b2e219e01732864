"""Site 1: JSON list pages, and one JSON detail response per posting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, concat, lit, when

from postloom.functions.employment import map_employment_code
from postloom.functions.json_text import decode_json
from postloom.functions.keywords import extract_keywords
from postloom.functions.text import (
    join_with_commas,
    default_if_blank,
    join_non_blank,
    or_empty,
    join_with_spaces,
    trimmed,
)
from postloom.model import ALWAYS_OPEN, POSTING_COLUMNS, UNDISCLOSED
from postloom.operators.frames import with_materialized_column
from postloom.operators.ranking import first_per_group
from postloom.operators.screening import drop_unsuitable_titles
from postloom.sources import landed
from postloom.sources.rules import RuleBook

SITE = "site1"
URL_PREFIX = "https://site1.example/wd/"
COLUMNS = ("job_label", *POSTING_COLUMNS)

ADDRESS = "struct<location: string, district: string>"
PAGE_SCHEMA = f"""
    data array<struct<
        id: bigint, position: string, company: struct<name: string>, address: {ADDRESS}, due_time: string>>
"""
DETAIL_SCHEMA = f"""
    data struct<job: struct<
        skill_tags: array<struct<title: string>>,
        company: struct<industry_name: string>,
        detail: struct<main_tasks: string, requirements: string, preferred_points: string>,
        address: {ADDRESS},
        annual_from: bigint,
        employment_type: string>>
"""


def listings(list_pages: DataFrame) -> DataFrame:
    """Parse valid list pages into one row per item."""
    return (
        _parse_items(list_pages)
        .withColumns(
            {
                "posting_ref": or_empty(col("item.id").cast("string")),
                "title": or_empty("item.position"),
                "company": or_empty("item.company.name"),
                "listed_location": or_empty(_place(col("item.address"))),
                "deadline": default_if_blank("item.due_time", ALWAYS_OPEN),
            }
        )
        .drop("item")
    )


def suitable_listings(list_pages: DataFrame, rules: RuleBook) -> DataFrame:
    """Return the listings that need a detail fetch: the first with a suitable title per run date and posting."""
    suitable_df = drop_unsuitable_titles(
        listings(list_pages).filter(col("posting_ref") != ""), rules
    )
    deduplicated_df = first_per_group(
        suitable_df, landed.POSTING_KEY, landed.LISTING_ORDER
    )
    return deduplicated_df.withColumn("url", concat(lit(URL_PREFIX), "posting_ref"))


def parse_details(detail_fetches: DataFrame, rules: RuleBook) -> DataFrame:
    """Parse posting fields from the first valid detail response per run date and posting.

    Skills come from the employer's tags, falling back to skill keywords found in the requirements.
    """
    successful_df = detail_fetches.filter(col("http_status") == landed.HTTP_OK)
    decoded_df = with_materialized_column(
        successful_df, "response", decode_json("body", DETAIL_SCHEMA)
    )
    jobs_df = decoded_df.filter(col("response").isNotNull()).withColumn(
        "job", col("response.data.job")
    )
    skills = when(
        array_size("job.skill_tags") > 0, join_with_commas("job.skill_tags.title")
    ).otherwise(
        extract_keywords("job.detail.requirements", rules.keywords("skill_site1"))
    )
    description = join_non_blank(
        "job.detail.main_tasks",
        "job.detail.requirements",
        "job.detail.preferred_points",
    )
    flattened_df = jobs_df.select(
        "run_date",
        "posting_ref",
        "fetch_id",
        or_empty("job.company.industry_name").alias("industry"),
        _place(col("job.address")).alias("location"),
        skills.alias("skills"),
        or_empty(col("job.annual_from").cast("string")).alias("experience"),
        map_employment_code("job.employment_type").alias("employment_type"),
        description.alias("description"),
    )
    return first_per_group(flattened_df, landed.POSTING_KEY, ["fetch_id"])


def source_table(
    list_pages: DataFrame, detail_fetches: DataFrame, rules: RuleBook
) -> DataFrame:
    """Build the site's postings per run date by left-joining suitable listings to their details."""
    details_df = parse_details(detail_fetches, rules).withColumnRenamed(
        "fetch_id", "detail_fetch_id"
    )
    return (
        suitable_listings(list_pages, rules)
        .join(details_df, landed.POSTING_KEY, "left")
        .withColumns(
            {
                "job_label": col("keyword"),
                "location": coalesce("location", "listed_location"),
                "employment_type": coalesce("employment_type", lit(UNDISCLOSED)),
                "salary": lit(""),
            }
        )
        .select("run_date", *landed.LISTING_ORDER, "detail_fetch_id", *COLUMNS)
        .fillna("")
    )


def rejected_items() -> Column:
    """Return validation errors for list page items with a missing id."""
    return landed.missing_id_errors(decode_json("body", PAGE_SCHEMA)["data"])


def _parse_items(list_pages: DataFrame) -> DataFrame:
    return landed.explode_page_items(
        landed.filter_site_pages(list_pages, SITE),
        decode_json("body", PAGE_SCHEMA)["data"],
    )


def _place(address: Column) -> Column:
    """Concatenate city and district; return null if both are null so callers can fall back to another address."""
    city = address["location"]
    district = address["district"]
    return when(
        city.isNotNull() | district.isNotNull(),
        trimmed(join_with_spaces(city, district)),
    )
