"""Compare daily snapshots of merged postings.

URLs are unique within a snapshot, so every join here uses a unique key and is free of skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lag,
    length,
    lit,
    nullif,
    sha2,
    struct,
    unhex,
    when,
)

from postloom.functions.deadlines import is_active
from postloom.model import FINANCE, POSTING_COLUMNS
from postloom.operators.calendar import Calendar
from postloom.operators.conform import conform
from postloom.operators.positions import position_columns, filter_by_positions

HEADLINE_COLUMNS = ("source", "company", "title", "deadline")
TRACKED_COLUMNS = sorted(set(POSTING_COLUMNS) - {"url", "crawled_at"})


def carried_over(snapshots: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the previous snapshot's URLs for each ``snapshot_date``."""
    urls = snapshots.select(
        calendar.following("snapshot_date").alias("snapshot_date"), "url"
    )
    return urls.filter(col("snapshot_date").isNotNull())


def diff_snapshot_urls(
    snapshots: DataFrame, calendar: Calendar, days: Sequence[date] | None = None
) -> DataFrame:
    """Return a narrow row per URL in a snapshot (``is_listed``) or the previous one (``was_listed``); null means false.

    ``days`` selects the snapshot dates (default: all). Row positions, if present, are kept for new postings.
    """
    position_cols = position_columns(snapshots)
    in_finance = col("industry").contains(FINANCE).alias("in_finance")
    current = _filter_snapshot_dates(snapshots, days).select(
        "snapshot_date", "url", "source", in_finance, *position_cols
    )
    previous = _filter_snapshot_dates(
        carried_over(snapshots, calendar), days
    ).withColumn("was_listed", lit(True))
    return (
        current.withColumn("is_listed", lit(True))
        .join(previous, ["snapshot_date", "url"], "full")
        .withColumns(
            {
                name: when(col("was_listed").isNull(), col(name))
                for name in position_cols
            }
        )
        .drop("url")
    )


def new_postings(
    snapshots: DataFrame,
    calendar: Calendar,
    days: Sequence[date] | None = None,
    url_diff: DataFrame | None = None,
) -> DataFrame:
    """Return postings whose URL is not in the previous snapshot. All postings in the first snapshot are new.

    ``days`` selects the snapshot dates (default: all). If the snapshots include row positions, only URLs
    are shuffled. Passing the result of ``diff_snapshot_urls`` as ``url_diff`` avoids that shuffle too.
    """
    current = _filter_snapshot_dates(snapshots, days)
    if position_columns(current):
        url_diff = (
            diff_snapshot_urls(snapshots, calendar, days)
            if url_diff is None
            else url_diff
        )
        added = filter_by_positions(
            current, url_diff.filter(col("was_listed").isNull())
        )
    else:
        added = current.join(
            carried_over(snapshots, calendar), ["snapshot_date", "url"], "left_anti"
        )
    return conform(added, keep=["snapshot_date"])


def closed_postings(snapshots: DataFrame, calendar: Calendar) -> DataFrame:
    """Return postings missing from the next snapshot, with their ``last_seen`` and ``closed_on`` dates."""
    candidates = snapshots.filter(col("snapshot_date") < calendar.last()).select(
        calendar.following("snapshot_date").alias("closed_on"),
        "url",
        col("snapshot_date").alias("last_seen"),
        *HEADLINE_COLUMNS,
    )
    still_listed = snapshots.select(col("snapshot_date").alias("closed_on"), "url")
    return candidates.join(still_listed, ["closed_on", "url"], "left_anti").fillna("")


def active_postings(snapshots: DataFrame) -> DataFrame:
    """Return postings that were open to applicants on their snapshot date."""
    return conform(
        snapshots.filter(is_active("deadline", "snapshot_date")), keep=["snapshot_date"]
    )


def posting_versions(snapshots: DataFrame, calendar: Calendar) -> DataFrame:
    """Build an SCD Type 2 history with one row per URL and run of consecutive unchanged snapshots.

    All windows share one shuffle by URL and hold at most one row per day. Descriptions are compared by
    SHA-256 digest, which keeps most of the data out of that shuffle.
    """
    date_window = Window.partitionBy("url").orderBy("snapshot_date")
    version_window = Window.partitionBy("url").orderBy("version_no")
    daily_records = (
        snapshots.fillna("")
        .withColumn("description", unhex(sha2("description", 256)))
        .select(
            "url",
            "snapshot_date",
            calendar.following("snapshot_date").alias("next_date"),
            struct(*TRACKED_COLUMNS).alias("content"),
        )
    )
    is_same_version = (lag("next_date").over(date_window) == col("snapshot_date")) & (
        lag("content").over(date_window) == col("content")
    )
    versions = (
        daily_records.withColumn(
            "starts_version", ~coalesce(is_same_version, lit(False))
        )
        .withColumn(
            "version_no", count_if("starts_version").over(date_window).cast("int")
        )
        .groupBy("url", "version_no", "content")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            calendar.following(F.max("snapshot_date")).alias("valid_to"),
        )
        .withColumn("former", lag("content").over(version_window))
    )
    changed_cols = (
        when(col("content")[name] != col("former")[name], name)
        for name in TRACKED_COLUMNS
    )
    return versions.select(
        "url",
        "version_no",
        "valid_from",
        "valid_to",
        "content.title",
        "content.salary",
        "content.deadline",
        when(col("version_no") > 1, concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
    )


def snapshot_inventory(snapshots: DataFrame, calendar: Calendar) -> DataFrame:
    """Return size statistics for each snapshot, with the previous snapshot date and an ``is_current`` flag."""
    stats = (
        snapshots.fillna("")
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("postings"),
            count_distinct(nullif("company", lit(""))).alias("companies"),
            F.sum(length("description")).alias("description_chars"),
        )
    )
    return stats.withColumns(
        {
            "former_date": calendar.preceding("snapshot_date"),
            "is_current": col("snapshot_date") == calendar.last(),
        }
    )


def _filter_snapshot_dates(rows: DataFrame, days: Sequence[date] | None) -> DataFrame:
    return rows if days is None else rows.filter(col("snapshot_date").isin(*days))
