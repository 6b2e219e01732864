"""Site 2: search results as HTML cards inside a JSON response; it has no usable descriptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    explode,
    lit,
    size,
    struct,
    transform,
    when,
)

from postloom.functions.deadlines import parse_card_deadline
from postloom.functions.experience import ENTRY_LEVEL, EXPERIENCED
from postloom.functions.json_text import decode_json
from postloom.functions.keywords import contains_any, extract_keywords
from postloom.functions.markup import (
    get_attribute,
    get_stripped_text,
    parse_html,
    select_all,
    select_first,
)
from postloom.functions.text import default_if_blank, trimmed
from postloom.model import (
    DISPATCHED,
    FIXED_TERM,
    FREELANCE,
    INTERN,
    POSTING_COLUMNS,
    REGULAR,
)
from postloom.operators.ranking import first_per_group
from postloom.operators.screening import drop_unsuitable_titles
from postloom.sources import landed
from postloom.sources.rules import RuleBook

SITE = "site2"
URL_PREFIX = "https://site2.example/view?rec_idx="
COLUMNS = ("keyword", *POSTING_COLUMNS)

PAGE_SCHEMA = "innerHTML string"
CARD_TAGS = ("div", "h2", "strong", "span", "a")

CONDITION_FIELDS = ("location", "experience", "employment_type")
EMPLOYMENT_WORDS = (REGULAR, FIXED_TERM, INTERN, FREELANCE, DISPATCHED)
# Korean for "education". A condition containing it is an education requirement, even if it also says "experience".
SCHOOLING = "학력"


def listings(list_pages: DataFrame) -> DataFrame:
    """Parse list pages into one row per card with a heading link; ``item_no`` is its position among all page cards.

    The title comes from the link's ``title`` attribute, which has no search highlights, falling back to the link text.
    """
    page = parse_html(decode_json("body", PAGE_SCHEMA)["innerHTML"], CARD_TAGS)
    cards_df = landed.explode_page_items(
        landed.filter_site_pages(list_pages, SITE),
        select_all(page, "div", "item_recruit"),
    )
    heading_links = select_all(select_first("item", "h2", "job_tit"), "a")
    return (
        cards_df.withColumn("link", explode(F.slice(heading_links, 1, 1)))
        .withColumns(
            {
                "posting_ref": get_attribute("item", "value"),
                "title": default_if_blank(
                    trimmed(get_attribute("link", "title")), get_stripped_text("link")
                ),
                "company": get_stripped_text(
                    select_first("item", "strong", "corp_name")
                ),
                "date_label": get_stripped_text(select_first("item", "span", "date")),
                "conditions": _parse_conditions(
                    select_first("item", "div", "job_condition")
                ),
            }
        )
        .select("*", "conditions.*")
        .drop("item", "link", "conditions")
    )


def source_table(list_pages: DataFrame, rules: RuleBook) -> DataFrame:
    """Build the site's postings from the first suitable card per run date and URL, extracting skills from the title."""
    url = when(
        col("posting_ref") != "", concat(lit(URL_PREFIX), "posting_ref")
    ).otherwise("")
    suitable_df = drop_unsuitable_titles(listings(list_pages), rules).withColumn(
        "url", url
    )
    return (
        first_per_group(suitable_df, ["run_date", "url"], landed.LISTING_ORDER)
        .withColumns(
            {
                "industry": lit(""),
                "salary": lit(""),
                "skills": extract_keywords("title", rules.keywords("skill")),
                "deadline": parse_card_deadline("date_label", "run_date"),
                "description": lit(""),
            }
        )
        .select("run_date", *landed.LISTING_ORDER, *COLUMNS)
    )


def _parse_conditions(container: Column) -> Column:
    """Classify unlabelled spans into fields, keeping the first match for location and the last for other fields."""

    def parse_span(span: Column) -> Column:
        link_texts = transform(
            select_all(span, "a"), lambda link: get_stripped_text(link)
        )
        return struct(get_stripped_text(span).alias("text"), link_texts.alias("links"))

    def assign_field(acc: Column, span: Column) -> Column:
        text, links = span["text"], span["links"]
        is_location = (size(links) > 0) & (acc["location"] == "")
        is_experience = (
            text.contains(ENTRY_LEVEL) | text.contains(EXPERIENCED)
        ) & ~text.contains(SCHOOLING)
        is_employment = contains_any(text, EMPLOYMENT_WORDS, ignore_case=False)
        return (
            when(is_location, acc.withField("location", array_join(links, " ")))
            .when(is_experience, acc.withField("experience", text))
            .when(is_employment, acc.withField("employment_type", text))
            .otherwise(acc)
        )

    empty_fields = struct(*(lit("").alias(name) for name in CONDITION_FIELDS))
    return aggregate(
        transform(select_all(container, "span"), parse_span), empty_fields, assign_field
    )
