"""Queries on collector output and its data quality."""

from pyspark.sql import DataFrame, SparkSession

from postloom.analytics import collection, searches
from postloom.operators.calendar import collect_distinct_dates
from postloom.operators.frames import union_by_name
from postloom.plans.file_merge import load_files
from postloom.plans.landing import validate_landing
from postloom.plans.site_tables import PARSERS
from postloom.queries.sql_terms import matching_rules, trim
from postloom.sources import collector_files
from postloom.sources.landed import DETAIL_SOURCES, LANDED_TABLES
from postloom.sources.rules import RuleBook
from postloom.sources.tables import read_table
from postloom.storage.scratch import create_scratch_folder

_OUTCOME = """
    CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status <> 200 THEN 'http_error'
         WHEN coalesce(body, '') = '' THEN 'empty' WHEN source = 'site3' THEN 'ok'
         WHEN NOT json_valid(body) THEN 'bad_json' WHEN json_type(body) <> 'OBJECT' THEN 'bad_json' ELSE 'ok' END
"""


def read_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived collector files to a scratch inbox and load them into the posting schema."""
    scratch_dir = create_scratch_folder(spark, "files")
    collector_files.write_inbox_files(
        read_table(spark, data_dir, "source_files", spread=True), f"{scratch_dir}/inbox"
    )
    days = collect_distinct_dates(
        read_table(spark, data_dir, "source_files"), "run_date"
    )
    return load_files(
        collector_files.read_inbox(spark, f"{scratch_dir}/inbox", days),
        scratch_dir,
        days,
    )


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each collector file for header drift and corruption."""
    return collector_files.audit(
        read_table(spark, data_dir, "source_files", spread=True)
    )


def landing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid fetches and return fetch counts per landed table, day, site and outcome."""
    days = collect_distinct_dates(
        union_by_name(
            read_table(spark, data_dir, name).select("run_date")
            for name in LANDED_TABLES
        ),
        "run_date",
    )
    return validate_landing(
        spark, data_dir, create_scratch_folder(spark, "landing"), days
    )


LANDING_VALIDATION_SQL = f"""
    WITH fetches AS (
        SELECT 'list_pages' AS landed_table, fetch_id, run_date, source, fetched_at, http_status, body FROM list_pages
        UNION ALL
        SELECT 'site1_details', fetch_id, run_date, 'site1', fetched_at, http_status, body FROM site1_details
        UNION ALL
        SELECT 'site3_details', fetch_id, run_date, 'site3', fetched_at, http_status,
               CASE WHEN len(spans) > 0 THEN 'spans' ELSE body_text END
        FROM site3_details
    )
    SELECT landed_table, run_date, source, {_OUTCOME} AS outcome, count(DISTINCT fetch_id) AS fetches,
           count(DISTINCT fetch_id) FILTER (fetched_at::DATE > run_date) AS late_fetches,
           count(*) - count(DISTINCT fetch_id) AS repeated_rows
    FROM fetches GROUP BY ALL
"""


def crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result pages that need to be refetched for each search."""
    return collection.crawl_gaps(read_table(spark, data_dir, "list_pages"))


CRAWL_GAPS_SQL = f"""
    WITH pages AS (
        SELECT run_date, source, keyword, page_no, bool_or({_OUTCOME} = 'ok') AS is_good,
               count(DISTINCT fetch_id) AS fetches
        FROM list_pages GROUP BY ALL
    ), searches AS (
        SELECT run_date, source, keyword, max(page_no) AS last_page, count(*) FILTER (is_good) AS good_pages,
               count(*) FILTER (fetches > 1) AS retried_pages, coalesce(list(page_no) FILTER (is_good), []) AS good
        FROM pages GROUP BY ALL
    )
    SELECT * EXCLUDE (good),
           coalesce(array_to_string(list_filter(range(1, last_page + 1), lambda n: n NOT IN good), ','), '')
           AS missing_pages
    FROM searches
"""


def missing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible listings from sites 1 and 3 whose detail page needs to be fetched or retried."""
    pages = read_table(spark, data_dir, "list_pages", spread=True)
    rules = RuleBook.read(spark, data_dir)
    return union_by_name(
        collection.find_missing_details(
            PARSERS[site].suitable_listings(pages, rules),
            read_table(spark, data_dir, table),
            table,
        )
        for table, site in DETAIL_SOURCES.items()
    )


def stale_source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows each run would merge, and their age, if sites with no data fell back to their last batch."""
    effective_rows = collection.with_stale_fallback(
        read_table(spark, data_dir, "source_postings")
    )
    return effective_rows.select(
        "run_date", "row_id", "source", "url", "collected_on", "age_days"
    ).fillna("")


STALE_SOURCE_FALLBACK_SQL = """
    WITH deliveries AS (SELECT DISTINCT run_date, source FROM source_postings), latest AS (
        SELECT run.run_date, earlier.source, max(earlier.run_date) AS collected_on
        FROM deliveries run JOIN deliveries earlier ON earlier.run_date <= run.run_date GROUP BY ALL
    )
    SELECT latest.run_date, row_id, p.source, coalesce(url, '') AS url, collected_on,
           (latest.run_date - collected_on)::INT AS age_days
    FROM latest JOIN source_postings p ON p.source = latest.source AND p.run_date = collected_on
"""


def source_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each field per day and site."""
    return collection.profile_fields(
        read_table(spark, data_dir, "source_postings", spread=True)
    )


SOURCE_FIELD_PROFILE_SQL = f"""
    WITH cells AS (
        SELECT run_date, source, field_name, CASE WHEN {trim("cell")} NOT IN ('', 'nan') THEN cell END AS present
        FROM source_postings UNPIVOT INCLUDE NULLS (cell FOR field_name IN ({", ".join(collection.PROFILED_FIELDS)}))
    )
    SELECT run_date, source, field_name, count(*) AS row_count, count(*) - count(present) AS missing,
           missing / row_count AS missing_share,
           count(*) FILTER (present IN ('미공개', '미확인', '상시채용')) AS placeholders,
           count(DISTINCT present) AS distinct_values, max(length(present))::INT AS max_chars
    FROM cells GROUP BY run_date, source, field_name
"""


def source_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's daily row count with its median over the previous seven days."""
    return collection.check_daily_volume(read_table(spark, data_dir, "source_postings"))


SOURCE_VOLUME_CHECK_SQL = """
    WITH days AS (
        SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
        FROM source_postings
    ), counts AS (
        SELECT run_date, source, count(row_id) AS row_count, count(*) FILTER (landed_at::DATE > run_date) AS late_rows
        FROM (SELECT run_date, unnest(['site1', 'site2', 'site3', 'site4']) AS source FROM days)
        LEFT JOIN source_postings USING (run_date, source) GROUP BY ALL
    )
    SELECT *, median(nullif(row_count, 0)::DOUBLE) OVER (
                  PARTITION BY source ORDER BY run_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual,
           row_count / usual AS ratio
    FROM counts
"""


def search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings returned by each search on each site, and those that no other search returns."""
    pages = read_table(spark, data_dir, "list_pages", spread=True)
    listings = (
        parser.listings(pages).select("source", "keyword", "posting_ref")
        for parser in PARSERS.values()
    )
    return searches.search_yield(union_by_name(listings))


def title_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each exclusion keyword, and how many of them are likely analyst jobs."""
    return searches.audit_exclusions(
        read_table(spark, data_dir, "source_postings"), RuleBook.read(spark, data_dir)
    )


TITLE_EXCLUSION_AUDIT_SQL = f"""
    WITH judged AS (
        SELECT (SELECT arg_min(k.keyword, k.rule_id) {matching_rules("title_exclude", "title")}) AS keyword,
               EXISTS (SELECT 1 {matching_rules("title_include", "title")}) AS names_job,
               EXISTS (SELECT 1 {matching_rules("skill", "concat(title, ' ', description, ' ', skills)")}) AS names_skill
        FROM source_postings
    )
    SELECT keyword, count(*) AS excluded, count(*) FILTER (names_job) AS on_topic,
           count(*) FILTER (names_skill) AS with_skill, count(*) FILTER (names_job AND names_skill) AS doubtful,
           doubtful / count(*) AS doubtful_share
    FROM judged WHERE keyword IS NOT NULL GROUP BY keyword
"""
