"""Shared helpers for validating landed responses and quarantining invalid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)

from postloom.functions.expressions import let
from postloom.functions.json_text import is_json_object
from postloom.functions.text import is_blank, format_to_minute

LANDED_TABLES = ("list_pages", "site1_details", "site3_details")
DETAIL_SOURCES = {"site1_details": "site1", "site3_details": "site3"}
HTML_SITE = "site3"

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429
OUTCOME_OK = "ok"

# Descriptions from sites 3 and 4 are truncated to this length after skills are extracted from the full text.
STORED_DESCRIPTION_CHARS = 2000

# Arrival order of a site's listings: by page, then by position within the page.
LISTING_ORDER = ("fetch_id", "item_no")
# Join key between a listing and its detail fetches.
POSTING_KEY = ["run_date", "posting_ref"]
# Columns that a listing inherits from its page.
PAGE_COLUMNS = ("run_date", "source", "keyword", "crawled_at")

QUARANTINE_SCHEMA = "run_date date, landed_table string, fetch_id bigint, item_no int, reason string, content string"


def source_column(table: str) -> Column:
    """Return the source site column for a landed table."""
    return lit(DETAIL_SOURCES[table]) if table in DETAIL_SOURCES else col("source")


def fetch_outcome(table: str) -> Column:
    """Return the failure reason for each fetch in a landed table, or ``OUTCOME_OK`` if it is valid."""
    outcome = when(col("http_status").isNull(), "no_response").when(
        col("http_status") != HTTP_OK, "http_error"
    )
    if table == "site3_details":
        has_no_spans = coalesce(array_size("spans"), lit(0)) == 0
        return outcome.when(has_no_spans & is_blank("body_text"), "empty").otherwise(
            OUTCOME_OK
        )
    return (
        outcome.when(is_blank("body"), "empty")
        .when((source_column(table) != HTML_SITE) & ~is_json_object("body"), "bad_json")
        .otherwise(OUTCOME_OK)
    )


def filter_site_pages(list_pages: DataFrame, site: str) -> DataFrame:
    """Return a site's list pages with HTTP status 200; pages with an invalid body yield no rows when parsed.

    Duplicate fetches are kept here and deduplicated after parsing, when rows are much smaller.
    """
    ok_pages = list_pages.filter(
        (col("source") == site) & (col("http_status") == HTTP_OK)
    )
    return ok_pages.withColumn("crawled_at", format_to_minute("fetched_at")).select(
        "fetch_id", *PAGE_COLUMNS, "body"
    )


def explode_page_items(pages: DataFrame, items: Column) -> DataFrame:
    """Explode each page's ``items`` array into one row per ``item``, with a 1-based ``item_no``."""
    exploded = pages.select("*", posexplode(items).alias("index", "item"))
    item_no = (col("index") + 1).alias("item_no")
    return exploded.select("fetch_id", item_no, *PAGE_COLUMNS, "item")


def build_quarantine_rows(
    fetches: DataFrame, table: str, rejected_items: Column | None = None
) -> DataFrame:
    """Build quarantine rows for a landed table's invalid fetches and for the ``rejected_items`` of valid ones.

    Both come from a single scan. A page whose items were decoded is valid, so it is not parsed again for validation.
    """
    content = (
        to_json(struct("spans", "body_text"))
        if table == "site3_details"
        else col("body")
    )

    def build_fetch_errors(reason: Column) -> Column:
        return when(
            reason != OUTCOME_OK, array(_error_struct(lit(None), reason, content))
        )

    errors = let(fetch_outcome(table), build_fetch_errors)
    if rejected_items is not None:
        errors = coalesce(when(col("http_status") == HTTP_OK, rejected_items), errors)
    return fetches.select(
        "run_date", lit(table).alias("landed_table"), "fetch_id", inline(errors)
    )


def missing_id_errors(items: Column) -> Column:
    """Return errors for JSON list page items that lack the ID needed to build a URL, or null if ``items`` is null."""

    def validate_item(item: Column, index: Column) -> Column:
        return when(
            item["id"].isNull(),
            _error_struct(index + 1, lit("missing_id"), to_json(item)),
        )

    return array_compact(transform(items, validate_item))


def _error_struct(item_no: Column, reason: Column, content: Column) -> Column:
    return struct(
        item_no.cast("int").alias("item_no"),
        reason.alias("reason"),
        content.alias("content"),
    )
