"""Queries that track vacancies and employers across sites and days."""

from pyspark.sql import DataFrame, SparkSession

from postloom.analytics import employers, lifetimes, vacancies
from postloom.operators.calendar import Calendar, collect_distinct_dates
from postloom.plans.reach import ReachSummaries
from postloom.queries.merge import DEDUPE_TWO_STAGE_SQL
from postloom.queries.sql_terms import COMPANY_KEY, SNAPSHOT_DAYS, trim
from postloom.sources.tables import read_table
from postloom.storage.scratch import create_scratch_folder


def reposted_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that repost a closed posting with the same site, company and title."""
    return vacancies.reposted_postings(read_table(spark, data_dir, "source_postings"))


REPOSTED_POSTINGS_SQL = """
    WITH urls AS (
        SELECT url, source, company, title, run_date AS first_seen, max(run_date) OVER (PARTITION BY url) AS last_seen
        FROM source_postings WHERE url <> ''
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY run_date, row_id) = 1
    )
    SELECT later.url, source, company, title, later.first_seen, earlier.url AS previous_url,
           (later.first_seen - earlier.last_seen)::INT AS gap_days
    FROM urls later JOIN urls earlier USING (source, company, title)
    WHERE company <> '' AND title <> '' AND earlier.last_seen < later.first_seen
    QUALIFY row_number() OVER (PARTITION BY later.url ORDER BY earlier.last_seen DESC, earlier.url) = 1
"""


def posting_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival curves per industry, treating open postings as right-censored."""
    snapshots = read_table(spark, data_dir, "posting_snapshots")
    return lifetimes.estimate_survival_curves(
        snapshots, Calendar.of(snapshots, "snapshot_date")
    )


POSTING_SURVIVAL_SQL = f"""
    WITH lives AS (
        SELECT arg_min(coalesce(industry, ''), day_no) AS industry, bool_or(next_date IS NULL) AS is_open,
               (max(coalesce(next_date, snapshot_date)) - min(snapshot_date))::INT AS age_days
        FROM posting_snapshots JOIN {SNAPSHOT_DAYS} USING (snapshot_date)
        WHERE url <> '' GROUP BY url HAVING min(day_no) > 1
    ), ages AS (
        SELECT industry, age_days,
               (sum(count(*)) OVER (PARTITION BY industry ORDER BY age_days DESC))::BIGINT AS at_risk,
               count(*) FILTER (NOT is_open) AS closed, count(*) FILTER (is_open) AS still_open
        FROM lives GROUP BY industry, age_days
    )
    SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY industry ORDER BY age_days) AS survival FROM ages
"""


def deadline_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per site that closed before their deadline, stayed listed past it or had it extended."""
    snapshots = read_table(spark, data_dir, "posting_snapshots")
    return lifetimes.deadline_outcomes(
        snapshots, Calendar.of(snapshots, "snapshot_date")
    )


DEADLINE_OUTCOMES_SQL = f"""
    WITH dated AS (
        SELECT *, CASE WHEN regexp_matches(deadline, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND deadline >= '0001'
                       THEN try_cast(left(deadline, 10) AS DATE) END AS due
        FROM posting_snapshots JOIN {SNAPSHOT_DAYS} USING (snapshot_date) WHERE url <> ''
    ), lives AS (
        SELECT source, list(due ORDER BY day_no) FILTER (due IS NOT NULL) AS dues, max(snapshot_date) AS last_seen,
               arg_max_null(next_date, day_no) AS closed_on
        FROM dated GROUP BY source, url
    )
    SELECT source, count(*) AS closed, count(*) FILTER (closed_on <= dues[-1]) AS closed_early,
           avg(dues[-1] - closed_on + 1) FILTER (closed_on <= dues[-1]) AS mean_days_lost,
           count(*) FILTER (last_seen > dues[-1]) AS overstayed, count(*) FILTER (dues[-1] > dues[1]) AS extended
    FROM lives WHERE len(dues) > 0 AND closed_on IS NOT NULL GROUP BY source
"""


def company_hiring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employer's hiring across sites and days, grouped by normalized company name."""
    return employers.build_hiring_profiles(
        read_table(spark, data_dir, "source_postings")
    )


COMPANY_HIRING_PROFILE_SQL = f"""
    WITH sightings AS (
        SELECT *, count(*) OVER (PARTITION BY company) AS spelled,
               count(DISTINCT url) OVER (PARTITION BY company_key, run_date) AS listed
        FROM (SELECT *, {COMPANY_KEY} AS company_key FROM source_postings) WHERE company_key <> '' AND url <> ''
    )
    SELECT company_key, first(s.company ORDER BY spelled DESC, s.company) AS company,
           count(DISTINCT s.company) AS spellings, count(DISTINCT source) AS sources,
           count(DISTINCT url) AS postings, count(DISTINCT nullif(title, '')) AS titles,
           min(run_date) AS first_seen, max(run_date) AS last_seen, max(listed) AS peak_postings,
           first(run_date ORDER BY listed DESC, run_date) AS peak_date
    FROM sightings s GROUP BY company_key
"""


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily vacancy overlap for each pair of sites."""
    return vacancies.compute_source_overlap(
        read_table(spark, data_dir, "source_postings")
    )


SOURCE_OVERLAP_SQL = """
    WITH sites AS (
        SELECT run_date, source, list(DISTINCT [company, title]) AS listed FROM source_postings
        WHERE company <> '' AND title <> '' GROUP BY ALL
    )
    SELECT run_date, a.source AS source_a, b.source AS source_b, len(a.listed) AS vacancies_a,
           len(b.listed) AS vacancies_b, len(list_intersect(a.listed, b.listed)) AS shared,
           shared / (vacancies_a + vacancies_b - shared) AS jaccard
    FROM sites a JOIN sites b USING (run_date) WHERE a.source < b.source
"""


def site_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each site lists a shared vacancy first and its lag in days behind the earliest listing."""
    return vacancies.site_lead_times(read_table(spark, data_dir, "source_postings"))


SITE_LEAD_TIMES_SQL = """
    WITH shared AS (
        SELECT company, title, min(run_date) AS earliest FROM source_postings WHERE company <> '' AND title <> ''
        GROUP BY ALL HAVING count(DISTINCT source) > 1 AND earliest > (SELECT min(run_date) FROM source_postings)
    ), delays AS (
        SELECT source, min(run_date - earliest)::INT AS days_behind
        FROM source_postings JOIN shared USING (company, title) GROUP BY source, company, title
    )
    SELECT source, count(*) AS shared_vacancies, count(*) FILTER (days_behind = 0) AS listed_first,
           avg(days_behind) AS mean_days_behind, max(days_behind) AS max_days_behind
    FROM delays GROUP BY source
"""


def recoverable_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields missing from merged postings (salary, description, etc.) that a dropped duplicate can backfill."""
    return vacancies.recoverable_fields(read_table(spark, data_dir, "source_postings"))


RECOVERABLE_FIELDS_SQL = f"""
    WITH cells AS (
        SELECT *, {trim("coalesce(cell, '')")} NOT IN ('', 'nan') AND cell NOT IN ('미공개', '미확인', '상시채용') AS known
        FROM (SELECT * FROM source_postings WHERE company <> '' AND title <> '')
        UNPIVOT INCLUDE NULLS (cell FOR field_name IN ({", ".join(vacancies.RECOVERABLE_FIELDS)}))
    )
    SELECT run_date, gap.row_id, gap.source, field_name, donor.cell AS value, donor.source AS donor_source,
           donor.row_id AS donor_row_id
    FROM cells gap JOIN cells donor USING (run_date, company, title, field_name)
    WHERE donor.known AND NOT gap.known
      AND gap.row_id IN (SELECT row_id FROM ({DEDUPE_TWO_STAGE_SQL}) WHERE verdict = 'kept')
    QUALIFY row_number() OVER (PARTITION BY gap.row_id, field_name ORDER BY donor.source, donor.row_id) = 1
"""


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster URLs that refer to the same vacancy across sites, days, title edits and reposts."""
    return vacancies.find_duplicate_clusters(
        read_table(spark, data_dir, "source_postings")
    )


DUPLICATE_CLUSTERS_SQL = """
    WITH RECURSIVE names AS (SELECT DISTINCT url, company, title FROM source_postings WHERE url <> ''), links AS (
        SELECT DISTINCT a.url AS origin, b.url AS target FROM names a JOIN names b USING (company, title)
        WHERE company <> '' AND title <> ''
    ), reached AS (
        SELECT url, url AS origin FROM names
        UNION
        SELECT url, target FROM reached JOIN links USING (origin)
    )
    SELECT url, min(origin) AS cluster_url, count(*) AS cluster_size FROM reached GROUP BY url
"""


def fuzzy_cross_site_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-site duplicates that exact matching misses because the company's legal form or the title differs."""
    return vacancies.find_cross_site_matches(
        read_table(spark, data_dir, "market_postings")
    )


def approx_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct posting and company counts per day, per week and overall from stored daily summaries."""
    postings = read_table(spark, data_dir, "source_postings")
    summaries = ReachSummaries(spark, create_scratch_folder(spark, "summaries"))
    summaries.update(postings, collect_distinct_dates(postings, "run_date"))
    return summaries.by_period()


def approx_deadline_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of days until the application deadline, per site and day."""
    return lifetimes.compute_days_left_percentiles(
        read_table(spark, data_dir, "source_postings")
    )


APPROX_DEADLINE_QUANTILES_SQL = """
    WITH dated AS (
        SELECT run_date, unnest([source, 'all']) AS source,
               (try_cast(left(deadline, 10) AS DATE) - run_date)::INT AS days_left
        FROM source_postings WHERE regexp_matches(deadline, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
    )
    SELECT run_date, source, count(*) AS dated_rows, quantile_disc(days_left, 0.1) AS p10,
           quantile_disc(days_left, 0.5) AS p50, quantile_disc(days_left, 0.9) AS p90
    FROM dated WHERE days_left IS NOT NULL GROUP BY ALL
"""
