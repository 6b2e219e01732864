"""Site 3: HTML list pages, and detail pages ingested as summary texts and a description."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    nullif,
    regexp_extract,
    size,
    struct,
    substring,
    transform,
    when,
)

from postloom.functions import markup
from postloom.functions.deadlines import OPEN_LABELS, parse_summary_deadline
from postloom.functions.experience import ENTRY_LEVEL, EXPERIENCED
from postloom.functions.expressions import nested_literal
from postloom.functions.keywords import contains_any, extract_keywords
from postloom.functions.text import default_if_blank, or_empty, trimmed
from postloom.model import ALWAYS_OPEN, POSTING_COLUMNS
from postloom.operators.frames import with_materialized_column
from postloom.operators.ranking import first_per_group
from postloom.operators.screening import drop_unsuitable_titles
from postloom.sources import landed
from postloom.sources.rules import RuleBook

SITE = "site3"
POSTING_PATH = "/Recruit/GI_Read/"
# Captures the posting id between the first posting path in an href and the query string or end of the URL.
POSTING_REF_PATTERN = rf"(?s)\A(?>.*?{POSTING_PATH})([0-9]++)(?:\?|\z)"
URL_PREFIX = f"https://site3.example{POSTING_PATH}"
COLUMNS = ("keyword", *POSTING_COLUMNS)

CARD_TAGS = ("div", "span", "a")
# The site's CSS classes. Menu labels use the same font size as company names, but a different colour.
TITLE_CLASS = "text-typo-b1-18"
LABEL_CLASS = "text-typo-b2-16"
COMPANY_CLASSES = ("text-gray700", LABEL_CLASS)

SLOTS = ("experience", "location", "salary", "deadline")
# Keywords that identify a summary text as salary information.
SALARY_WORDS = ("만원", "연봉", "내규", "협의", "면접 후")


def listings(list_pages: DataFrame) -> DataFrame:
    """Return one row per page and posting whose first link is inside a card with a title.

    ``item_no`` is the position among all of a page's posting links. Link variants normalise to the same ``url``.
    """
    pages_df = _with_links(landed.filter_site_pages(list_pages, SITE))
    # A link's card is its innermost enclosing div.
    links_df = (
        pages_df.withColumns(
            {"link_numbers": col("links.number"), "link_refs": col("links.posting_ref")}
        )
        .withColumn("card", explode(markup.select_all("page", "div")))
        .filter(col("card").contains(TITLE_CLASS))
        .withColumn(
            "number",
            explode(markup.get_element_ids(markup.remove_elements("card", "div"))),
        )
        .withColumn(
            "item_no", array_position("link_numbers", col("number")).cast("int")
        )
        .withColumn("posting_ref", get("link_refs", col("item_no") - 1))
    )
    first_links_df = links_df.filter(
        array_position("link_refs", col("posting_ref")) == col("item_no")
    )
    return (
        with_materialized_column(
            first_links_df, "title", _span_text("card", TITLE_CLASS)
        )
        .filter(col("title") != "")
        .select(
            *landed.LISTING_ORDER,
            *landed.PAGE_COLUMNS,
            "posting_ref",
            "title",
            _span_text("card", *COMPANY_CLASSES).alias("company"),
            concat(lit(URL_PREFIX), "posting_ref").alias("url"),
        )
    )


def suitable_listings(list_pages: DataFrame, rules: RuleBook) -> DataFrame:
    """Return the listings that need a detail fetch: the first per run date and posting, if its title is suitable."""
    return drop_unsuitable_titles(
        first_per_group(listings(list_pages), landed.POSTING_KEY, landed.LISTING_ORDER),
        rules,
    )


def details(detail_fetches: DataFrame, rules: RuleBook) -> DataFrame:
    """Parse posting fields from the first successful detail fetch per run date and posting."""
    successful_df = detail_fetches.filter(col("http_status") == landed.HTTP_OK)
    texts = F.filter(
        transform("spans", lambda span: trimmed(span)), lambda text: text != ""
    )
    return (
        first_per_group(successful_df, landed.POSTING_KEY, ["fetch_id"])
        .withColumn("texts", coalesce(texts, array()))
        .withColumn(
            "slots",
            _assign_summary_fields(
                F.slice("texts", 3, size("texts")), rules.keywords("region")
            ),
        )
        .select(
            "run_date",
            "posting_ref",
            "fetch_id",
            or_empty(get("texts", 1)).alias("employment_type"),
            "slots.experience",
            "slots.location",
            "slots.salary",
            parse_summary_deadline("slots.deadline", "run_date").alias("deadline"),
            extract_keywords("body_text", rules.keywords("skill")).alias("skills"),
            substring(or_empty("body_text"), 1, landed.STORED_DESCRIPTION_CHARS).alias(
                "description"
            ),
        )
    )


def source_table(
    list_pages: DataFrame, detail_fetches: DataFrame, rules: RuleBook
) -> DataFrame:
    """Build the site's postings per run date by left-joining suitable listings to their details."""
    details_df = details(detail_fetches, rules).withColumnRenamed(
        "fetch_id", "detail_fetch_id"
    )
    return (
        suitable_listings(list_pages, rules)
        .join(details_df, landed.POSTING_KEY, "left")
        .withColumns(
            {"industry": lit(""), "deadline": coalesce("deadline", lit(ALWAYS_OPEN))}
        )
        .select("run_date", *landed.LISTING_ORDER, "detail_fetch_id", *COLUMNS)
        .fillna("")
    )


def audit_company_labels(list_pages: DataFrame, rules: RuleBook) -> DataFrame:
    """Check that each page's company label count, excluding known menu labels, matches its posting count.

    A mismatch suggests a new menu label or a layout change.
    """
    texts = transform(
        markup.select_all("page", "span", LABEL_CLASS),
        lambda span: markup.get_rendered_text(span),
    )
    menu_labels = nested_literal(rules.keywords("ui_label"), "array<string>")
    posting_refs = array_distinct(array_compact("links.posting_ref"))
    counts_df = (
        _with_links(landed.filter_site_pages(list_pages, SITE))
        .withColumn("labels", array_remove(texts, ""))
        .withColumns(
            {
                "labels_before": _count("labels"),
                "labels_removed": _count(
                    F.filter("labels", lambda text: array_contains(menu_labels, text))
                ),
                "postings": _count(posting_refs),
            }
        )
        .withColumn("labels_after", col("labels_before") - col("labels_removed"))
    )
    return counts_df.select(
        "fetch_id",
        "run_date",
        "labels_before",
        "labels_removed",
        "labels_after",
        "postings",
        (col("labels_after") == col("postings")).alias("aligned"),
    ).distinct()


def _with_links(pages_df: DataFrame) -> DataFrame:
    """Add the parsed ``page`` and its posting ``links``, each with an element id and posting id (null if malformed)."""

    def parse_link(link: Column) -> Column:
        return struct(
            markup.get_element_ids(link)[0].alias("number"),
            markup.get_attribute(link, "href").alias("target"),
        )

    def extract_posting_ref(link: Column) -> Column:
        posting_ref = regexp_extract(link["target"], POSTING_REF_PATTERN, 1)
        return struct(
            link["number"].alias("number"),
            nullif(posting_ref, lit("")).alias("posting_ref"),
        )

    all_links = transform(markup.select_all("page", "a"), parse_link)
    posting_links = transform(
        F.filter(all_links, lambda link: link["target"].contains(POSTING_PATH)),
        extract_posting_ref,
    )
    page = markup.with_element_ids(markup.parse_html(or_empty("body"), CARD_TAGS), "a")
    return with_materialized_column(
        with_materialized_column(pages_df, "page", page), "links", posting_links
    )


def _span_text(element: str, *classes: str) -> Column:
    return markup.get_rendered_text(markup.select_first(element, "span", *classes))


def _count(values: Column | str) -> Column:
    return size(values).cast("bigint")


def _assign_summary_fields(texts: Column, regions: list[str]) -> Column:
    """Assign each text to the first empty field it matches, so a missing value does not shift the other fields."""

    def assign_field(acc: Column, text: Column) -> Column:
        def can_assign(field: str, is_match: Column) -> Column:
            return (acc[field] == "") & is_match

        is_entry_level = text.contains(ENTRY_LEVEL)
        years = default_if_blank(
            regexp_extract(text, "[0-9]+", 0), when(is_entry_level, "0").otherwise("")
        )
        is_experience = is_entry_level | text.contains(EXPERIENCED)
        is_location = contains_any(text, regions, ignore_case=False)
        is_deadline = text.contains("~") | text.isin(*OPEN_LABELS)
        return (
            when(
                can_assign("experience", is_experience),
                acc.withField("experience", years),
            )
            .when(can_assign("location", is_location), acc.withField("location", text))
            .when(
                can_assign("salary", contains_any(text, SALARY_WORDS)),
                acc.withField("salary", text),
            )
            .when(can_assign("deadline", is_deadline), acc.withField("deadline", text))
            .otherwise(acc)
        )

    return aggregate(
        texts, struct(*(lit("").alias(field) for field in SLOTS)), assign_field
    )
