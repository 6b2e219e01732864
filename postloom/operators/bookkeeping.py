"""Build the run log and history rows for the daily merge."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from postloom.functions.skills import split_skills
from postloom.model import SITES, count_fields_ddl
from postloom.operators.calendar import Calendar
from postloom.operators.frames import create_single_column_df
from postloom.operators.ranking import copies, most_frequent_per_group
from postloom.operators.snapshots import diff_snapshot_urls
from postloom.sources.tables import HISTORY_COUNTS, SCHEMAS

# Run output metrics. The history holds their current values; the run log holds their values as of each run.
RUN_METRIC_COLUMNS = ("total_jobs", "new_jobs", "closed_jobs")
RUN_LOG_SCHEMA = f"ran_at timestamp_ntz, {SCHEMAS['run_log']}, {count_fields_ddl(RUN_METRIC_COLUMNS)}"

TOP_SKILLS = 5
TOP_SKILLS_TYPE = "array<struct<skill: string, mentions: bigint>>"
HISTORY_SCHEMA = f"history_date date, {count_fields_ddl(HISTORY_COUNTS)}, top_skills {TOP_SKILLS_TYPE}"

# Legacy history tables store top skills as a string such as {'SQL': 12, 'KPI': 9}.
SKILL_COUNT_PATTERN = "'([^']*)': ([0-9]+)"
SKILL_COUNTS_PATTERN = (
    rf"\A\{{(?:{SKILL_COUNT_PATTERN}(?:, {SKILL_COUNT_PATTERN})*+)?\}}\z"
)


def build_run_log_rows(source_df: DataFrame, run_time: str) -> DataFrame:
    """Count each site's rows per run date, before deduplication. Accepts raw or pre-aggregated rows."""

    def count_site_rows(*sites: str) -> Column:
        return F.sum(when(col("source").isin(*sites), copies(source_df)).otherwise(0))

    counts = source_df.groupBy("run_date").agg(
        *(count_site_rows(site).alias(site) for site in SITES),
        count_site_rows(*SITES).alias("total"),
    )
    return counts.select("run_date", lit(run_time).alias("run_time"), *SITES, "total")


def build_history_rows(
    snapshots: DataFrame, calendar: Calendar, url_diff: DataFrame | None = None
) -> DataFrame:
    """Build one summary row per date in ``calendar``: total, new, closed, per-site and finance counts, and top skills.

    Pass a precomputed ``diff_snapshot_urls`` result to skip the comparison; only the dates it covers are then counted.
    """
    url_diff = diff_snapshot_urls(snapshots, calendar) if url_diff is None else url_diff
    counts = url_diff.groupBy("snapshot_date").agg(
        count("is_listed").alias("total_jobs"),
        count_if(col("was_listed").isNull()).alias("new_jobs"),
        count_if(col("is_listed").isNull()).alias("closed_jobs"),
        *(count_if(col("source") == site).alias(f"{site}_count") for site in SITES),
        count_if("in_finance").alias("insurance_jobs"),
    )
    return (
        create_single_column_df(
            snapshots.sparkSession, "snapshot_date", calendar.days, "date"
        )
        .join(counts, "snapshot_date", "left")
        .join(_top_skills(snapshots), "snapshot_date", "left")
        .select(
            col("snapshot_date").alias("history_date"),
            *(zeroifnull(name).alias(name) for name in HISTORY_COUNTS),
            coalesce("top_skills", array()).cast(TOP_SKILLS_TYPE).alias("top_skills"),
        )
    )


def upsert_history(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the history by date, keeping columns that exist only in the history."""
    unchanged_df = _parse_top_skills(history).join(updates, "history_date", "left_anti")
    return updates.unionByName(unchanged_df, allowMissingColumns=True)


def _top_skills(snapshots: DataFrame) -> DataFrame:
    """Return each day's top skills, including placeholders so that days with many unreadable postings are visible."""
    skills = snapshots.filter(col("skills") != "").select(
        "snapshot_date", explode(split_skills("skills")).alias("skill")
    )
    top_skills = most_frequent_per_group(
        skills, "snapshot_date", "skill", "mentions", TOP_SKILLS
    )
    sorted_skills = sort_array(
        collect_list(struct("place", struct("skill", "mentions").alias("entry")))
    )
    return top_skills.groupBy("snapshot_date").agg(
        sorted_skills["entry"].alias("top_skills")
    )


def _parse_top_skills(history: DataFrame) -> DataFrame:
    if dict(history.dtypes).get("top_skills") != "string":
        return history

    def extract_group(group: int) -> Column:
        return regexp_extract_all("top_skills", lit(SKILL_COUNT_PATTERN), group)

    parsed = arrays_zip(extract_group(1), extract_group(2)).try_cast(TOP_SKILLS_TYPE)
    return history.withColumn(
        "top_skills", when(col("top_skills").rlike(SKILL_COUNTS_PATTERN), parsed)
    )
