"""Queries that parse the raw responses from the four sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from postloom.functions.deadlines import parse_card_deadline, real_date
from postloom.operators.calendar import collect_distinct_dates
from postloom.plans.site_tables import SiteTable
from postloom.queries.sql_terms import matched_keywords, matching_rules, trim
from postloom.sources import site1, site2, site3, site4
from postloom.sources.rules import RuleBook
from postloom.sources.tables import read_table
from postloom.storage.scratch import create_scratch_folder

_ANSWERED_WITH_OBJECT = "http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END"


def _items_sql(site: str) -> str:
    return f"""(
        SELECT fetch_id, run_date, keyword, strftime(fetched_at, '%Y-%m-%d %H:%M') AS crawled_at,
               unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no
        FROM (SELECT DISTINCT *, json_extract(body, '$.data[*]') AS items
              FROM list_pages WHERE source = '{site}' AND {_ANSWERED_WITH_OBJECT}))"""


def _json_string_sql(json_col: str, path: str) -> str:
    return f"coalesce(json_extract_string({json_col}, '$.{path}'), '')"


def _concat_fields_sql(json_col: str, *paths: str) -> str:
    field_exprs = ", ".join(
        f"nullif({_json_string_sql(json_col, path)}, '')" for path in paths
    )
    return f"concat_ws(' ', {field_exprs})"


def _names_sql(json_col: str, path: str, field: str) -> str:
    names_expr = f"list_transform(json_extract({json_col}, '$.{path}[*]'), lambda one: {_json_string_sql('one', field)})"
    return f"coalesce(array_to_string({names_expr}, ', '), '')"


def site1_detail_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten site 1's detail responses into posting fields, one row per run date and posting."""
    return site1.parse_details(
        read_table(spark, data_dir, "site1_details", spread=True),
        RuleBook.read(spark, data_dir),
    )


SITE1_DETAIL_PARSE_SQL = f"""
    SELECT run_date, posting_ref, fetch_id, {_json_string_sql("job", "company.industry_name")} AS industry,
           CASE WHEN coalesce(job ->> '$.address.location', job ->> '$.address.district') IS NOT NULL
                THEN {trim(_concat_fields_sql("job", "address.location", "address.district"))} END AS location,
           CASE WHEN json_array_length(job, '$.skill_tags') > 0 THEN {_names_sql("job", "skill_tags", "title")}
                ELSE {matched_keywords("skill_site1", _json_string_sql("job", "detail.requirements"))} END AS skills,
           {_json_string_sql("job", "annual_from")} AS experience,
           CASE job ->> '$.employment_type' WHEN 'regular' THEN '정규직' WHEN 'contract' THEN '계약직'
                WHEN 'intern' THEN '인턴' WHEN 'freelance' THEN '프리랜서' ELSE '미공개' END AS employment_type,
           {_concat_fields_sql("job", "detail.main_tasks", "detail.requirements", "detail.preferred_points")} AS description
    FROM (SELECT *, json_extract(body, '$.data.job') AS job FROM site1_details WHERE {_ANSWERED_WITH_OBJECT}
          QUALIFY row_number() OVER (PARTITION BY run_date, posting_ref ORDER BY fetch_id) = 1)
"""


def site1_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build site 1's source table and return its postings for every ingested run date."""
    return _build_source_table(spark, data_dir, site1.SITE)


SITE1_POSTINGS = f"""
    WITH listed AS (
        SELECT *, item ->> '$.id' AS posting_ref, {_json_string_sql("item", "position")} AS title FROM {_items_sql("site1")}
    ), firsts AS (
        SELECT * FROM listed
        WHERE posting_ref IS NOT NULL AND NOT EXISTS (SELECT 1 {matching_rules("title_exclude", "title")})
        QUALIFY row_number() OVER (PARTITION BY run_date, posting_ref ORDER BY fetch_id, item_no) = 1
    )
    SELECT run_date, keyword AS job_label, 'site1' AS source, {_json_string_sql("item", "company.name")} AS company, title,
           coalesce(industry, '') AS industry,
           coalesce(location, {trim(_concat_fields_sql("item", "address.location", "address.district"))}) AS location,
           coalesce(experience, '') AS experience, coalesce(employment_type, '미공개') AS employment_type,
           '' AS salary, coalesce(skills, '') AS skills,
           coalesce(nullif(item ->> '$.due_time', ''), '상시채용') AS deadline,
           'https://site1.example/wd/' || posting_ref AS url, coalesce(description, '') AS description, crawled_at,
           firsts.fetch_id, item_no
    FROM firsts LEFT JOIN ({SITE1_DETAIL_PARSE_SQL}) USING (run_date, posting_ref)
"""

SITE1_SOURCE_TABLE_SQL = f"SELECT * EXCLUDE (fetch_id, item_no) FROM ({SITE1_POSTINGS})"


def site2_card_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract posting cards from site 2's raw list pages."""
    return _read_site2_cards(
        spark, data_dir, "run_date", "posting_ref", "title", "company", "date_label"
    )


def site2_condition_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract location, experience and employment type from each site 2 card's unlabelled conditions."""
    return _read_site2_cards(spark, data_dir, *site2.CONDITION_FIELDS)


def normalize_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site 2's cards by run date and deadline label, and parse each label into a date."""
    return (
        _read_site2_cards(spark, data_dir, "run_date", "date_label")
        .groupBy("run_date", "date_label")
        .agg(count("*").alias("cards"))
        .withColumn("deadline", parse_card_deadline("date_label", "run_date"))
        .select(
            "run_date",
            "date_label",
            "deadline",
            real_date("deadline").alias("deadline_date"),
            "cards",
        )
    )


def site2_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build site 2's source table and return its postings for every ingested run date."""
    return _build_source_table(spark, data_dir, site2.SITE)


def site3_card_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract posting cards from site 3's raw list pages, normalizing link variants to a canonical URL."""
    cards_df = site3.listings(_read_list_pages(spark, data_dir)).withColumnRenamed(
        "item_no", "link_no"
    )
    return cards_df.select(
        "fetch_id", "link_no", "run_date", "posting_ref", "url", "title", "company"
    ).distinct()


def site3_slot_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the unlabelled summary values on site 3's detail pages to fields based on their content."""
    details_df = site3.details(
        read_table(spark, data_dir, "site3_details"), RuleBook.read(spark, data_dir)
    )
    return details_df.drop("skills", "description")


def site3_company_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each site 3 page's company labels align with its postings after excluding menu items."""
    return site3.audit_company_labels(
        _read_list_pages(spark, data_dir), RuleBook.read(spark, data_dir)
    )


def site3_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build site 3's source table and return its postings for every ingested run date."""
    return _build_source_table(spark, data_dir, site3.SITE)


def site4_item_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the items in site 4's search responses into posting fields."""
    return (
        site4.listings(_read_list_pages(spark, data_dir))
        .drop("source", "keyword", "crawled_at")
        .distinct()
    )


_SITE4_ITEMS = f"""(
    SELECT fetch_id, item_no, run_date, {_json_string_sql("item", "id")} AS posting_ref, {_json_string_sql("item", "title")} AS title,
           {_json_string_sql("item", "organization.name")} AS company, {_names_sql("item", "industries", "name")} AS industry,
           {trim(_concat_fields_sql("item", "addresses[0].address_level1", "addresses[0].address_level2"))} AS location,
           coalesce(nullif(item ->> '$.job_categories[0].level2', ''),
                    {_json_string_sql("item", "job_categories[0].level1")}) AS job_label,
           CASE WHEN least_years = '0' THEN '신입'
                ELSE coalesce(least_years || '~' || most_years || '년', least_years || '년 이상', '') END AS experience,
           coalesce(least_pay || '~' || most_pay || '만원', least_pay || '만원 이상', '') AS salary,
           coalesce(nullif(left(item ->> '$.ends_at', 10), ''), '상시채용') AS deadline,
           {_concat_fields_sql("item", "job_description", "qualifications", "preferred_qualifications")} AS description,
           keyword, crawled_at
    FROM (SELECT *, item ->> '$.min_experience' AS least_years, item ->> '$.max_experience' AS most_years,
                 nullif(item ->> '$.min_salary', '0') AS least_pay, nullif(item ->> '$.max_salary', '0') AS most_pay
          FROM {_items_sql("site4")}))"""

SITE4_ITEM_PARSE_SQL = f"SELECT * EXCLUDE (keyword, crawled_at) FROM {_SITE4_ITEMS}"


def site4_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build site 4's source table and return its postings for every ingested run date."""
    return _build_source_table(spark, data_dir, site4.SITE)


SITE4_POSTINGS = f"""
    SELECT run_date, keyword, job_label, 'site4' AS source, company, title, industry, location, experience, salary,
           skills, deadline, 'https://site4.example/job/postings/' || posting_ref AS url,
           left(description, 2000) AS description, crawled_at, fetch_id, item_no
    FROM (SELECT *, {matched_keywords("skill", "description")} AS skills FROM {_SITE4_ITEMS})
    WHERE posting_ref <> '' AND skills <> '' AND NOT EXISTS (SELECT 1 {matching_rules("title_exclude", "title")})
    QUALIFY row_number() OVER (PARTITION BY run_date, posting_ref ORDER BY fetch_id, item_no) = 1
"""

SITE4_SOURCE_TABLE_SQL = f"SELECT * EXCLUDE (fetch_id, item_no) FROM ({SITE4_POSTINGS})"


def _read_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "list_pages", spread=True)


def _read_site2_cards(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    cards_df = site2.listings(_read_list_pages(spark, data_dir))
    return cards_df.select(
        "fetch_id", col("item_no").alias("card_no"), *fields
    ).distinct()


def _build_source_table(spark: SparkSession, data_dir: str, site: str) -> DataFrame:
    table = SiteTable(spark, create_scratch_folder(spark, "sources"), site)
    run_dates = collect_distinct_dates(
        read_table(spark, data_dir, "list_pages"), "run_date"
    )
    table.build(data_dir, run_dates, RuleBook.read(spark, data_dir))
    return table.postings.read().select("run_date", *table.parser.COLUMNS)
