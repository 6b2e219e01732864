"""Queries that replay a table through a streaming job, restarting the job between input batches."""

from pyspark.sql import DataFrame, SparkSession

from postloom.queries.merge import MERGED_ROWS
from postloom.queries.sql_terms import coalesce_to_empty
from postloom.sources.rules import RuleBook
from postloom.sources.tables import read_table
from postloom.storage.scratch import create_scratch_folder
from postloom.streaming.base import StreamJob
from postloom.streaming.pages import CrawlMonitor, ListingIngest
from postloom.streaming.sightings import (
    CurrentPostings,
    ListingSpells,
    StreamingDailyMerge,
    NewPostingAlerts,
)


def stream_landed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate listings for all four sites from the stream of landed pages."""
    return _replay_job(
        ListingIngest(spark, create_scratch_folder(spark, "ingest")),
        data_dir,
        spread=True,
    )


def stream_crawl_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, failed and throttled fetches per site in ten-minute windows."""
    return _replay_job(
        CrawlMonitor(spark, create_scratch_folder(spark, "monitor")), data_dir
    )


STREAM_CRAWL_MONITOR_SQL = """
    SELECT time_bucket(INTERVAL 10 MINUTES, fetched_at) AS window_start, source, count(*) AS fetches,
           count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
           count(*) FILTER (http_status = 429) AS throttled,
           sum(length(coalesce(body, '')))::BIGINT AS body_chars
    FROM (SELECT DISTINCT * FROM list_pages) GROUP BY ALL
"""


def stream_new_posting_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each URL that is not in any stored snapshot."""
    job = NewPostingAlerts(spark, create_scratch_folder(spark, "alerts"))
    job.mark_known(read_table(spark, data_dir, "posting_snapshots"))
    return _replay_job(job, data_dir)


STREAM_NEW_POSTING_ALERTS_SQL = f"""
    SELECT url, row_id, run_date, landed_at, {coalesce_to_empty("source", "company", "title")}
    FROM source_postings ANTI JOIN posting_snapshots USING (url) WHERE url <> ''
    QUALIFY row_id = min(row_id) OVER (PARTITION BY url)
"""


def stream_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge and classify each day's postings from the stream of collected rows."""
    job = StreamingDailyMerge(
        spark,
        create_scratch_folder(spark, "live-merge"),
        RuleBook.read(spark, data_dir),
    )
    return _replay_job(job, data_dir, spread=True)


STREAM_DAILY_MERGE_SQL = f"""
    SELECT run_date, url, row_id, source, company, title, industry, skills, experience, employment_type
    FROM {MERGED_ROWS}
"""


def stream_current_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each URL from the stream of collected rows."""
    return _replay_job(
        CurrentPostings(spark, create_scratch_folder(spark, "current")), data_dir
    )


STREAM_CURRENT_POSTINGS_SQL = f"""
    SELECT url, row_id, {coalesce_to_empty("source", "company", "title", "salary", "deadline")},
           min(run_date) OVER (PARTITION BY url) AS first_seen, run_date AS last_seen,
           count(*) OVER (PARTITION BY url) AS sightings
    FROM source_postings WHERE url <> ''
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY run_date DESC, row_id) = 1
"""


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each URL's observations into listing periods, tolerating short gaps, and flag closed periods."""
    return _replay_job(
        ListingSpells(spark, create_scratch_folder(spark, "spells")), data_dir
    )


STREAM_LISTING_SPELLS_SQL = """
    WITH steps AS (
        SELECT url, run_date, run_date - lag(run_date) OVER (PARTITION BY url ORDER BY run_date) AS gap
        FROM (SELECT DISTINCT url, run_date FROM source_postings WHERE url <> '')
    )
    SELECT url, min(run_date) AS first_seen, max(run_date) AS last_seen, count(*) AS days_seen,
           (SELECT max(run_date) FROM source_postings) - max(run_date) > 3 AS closed
    FROM (SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY url ORDER BY run_date) AS spell_no FROM steps)
    GROUP BY url, spell_no
"""


def _replay_job(job: StreamJob, data_dir: str, *, spread: bool = False) -> DataFrame:
    return job.replay(read_table(job.spark, data_dir, job.input_table, spread=spread))
