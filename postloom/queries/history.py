"""Queries on stored snapshots: change detection, history tables and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postloom.model import POSTING_COLUMNS
from postloom.operators import snapshots as snapshot_ops
from postloom.operators.bookkeeping import build_history_rows, build_run_log_rows
from postloom.operators.calendar import Calendar
from postloom.operators.conform import conform
from postloom.operators.frames import union_by_name
from postloom.plans.handoff import CsvExporter
from postloom.plans.notifications import ActiveSheet, AlertOutbox
from postloom.plans.registry import PostingRegistry
from postloom.plans.warehouse import Warehouse
from postloom.queries.sql_terms import (
    CONFORMED,
    SKILL_ENTRIES,
    SNAPSHOT_DAYS,
    coalesce_to_empty,
    is_active,
)
from postloom.sources.tables import SCHEMAS, read_table
from postloom.storage.journal import AppendOnlyTable
from postloom.storage.scratch import ensure_partitioned, create_scratch_folder

SCHEDULED_RUN_TIME = "09:30"

_HEADLINE = coalesce_to_empty(*snapshot_ops.HEADLINE_COLUMNS)
_AUDIT_SCHEMA = (
    "publish_no int, export_name string, requested_date date, served_date date, "
    "postings bigint, urls bigint, text_chars bigint"
)


def new_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings in each snapshot that are absent from the previous one."""
    return snapshot_ops.new_postings(*_read_snapshots(spark, data_dir))


NEW_POSTINGS_SQL = f"""
    SELECT snapshot_date, {CONFORMED} FROM posting_snapshots s JOIN {SNAPSHOT_DAYS} USING (snapshot_date)
    WHERE NOT EXISTS (SELECT 1 FROM posting_snapshots o WHERE o.snapshot_date = previous_date AND o.url = s.url)
"""


def closed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings in each snapshot that are absent from the next one."""
    return snapshot_ops.closed_postings(*_read_snapshots(spark, data_dir))


CLOSED_POSTINGS_SQL = f"""
    SELECT next_date AS closed_on, url, snapshot_date AS last_seen, {_HEADLINE}
    FROM posting_snapshots s JOIN {SNAPSHOT_DAYS} USING (snapshot_date)
    WHERE next_date IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM posting_snapshots o WHERE o.snapshot_date = next_date AND o.url = s.url)
"""


def active_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings that were still active as of their snapshot date."""
    return snapshot_ops.active_postings(
        read_table(spark, data_dir, "posting_snapshots")
    )


ACTIVE_POSTINGS_SQL = f"SELECT snapshot_date, {CONFORMED} FROM posting_snapshots WHERE {is_active('snapshot_date')}"


def daily_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each snapshot: total, new, closed, per-site and finance posting counts, plus top skills."""
    return build_history_rows(*_read_snapshots(spark, data_dir))


DAILY_HISTORY_ROWS_SQL = f"""
    WITH mentions AS (
        SELECT snapshot_date, skill, count(*) AS mentions
        FROM (SELECT snapshot_date, unnest({SKILL_ENTRIES}) AS skill FROM posting_snapshots WHERE skills <> '')
        GROUP BY ALL
    )
    SELECT snapshot_date AS history_date, count(*) AS total_jobs,
           (SELECT count(*) FROM ({NEW_POSTINGS_SQL}) n WHERE n.snapshot_date = p.snapshot_date) AS new_jobs,
           (SELECT count(*) FROM ({CLOSED_POSTINGS_SQL}) WHERE closed_on = p.snapshot_date) AS closed_jobs,
           count(*) FILTER (source = 'site1') AS site1_count, count(*) FILTER (source = 'site2') AS site2_count,
           count(*) FILTER (source = 'site3') AS site3_count, count(*) FILTER (source = 'site4') AS site4_count,
           count(*) FILTER (contains(industry, '금융·보험')) AS insurance_jobs,
           coalesce((SELECT list(struct_pack(skill, mentions) ORDER BY mentions DESC, skill)[:5]
                     FROM mentions m WHERE m.snapshot_date = p.snapshot_date), []) AS top_skills
    FROM posting_snapshots p GROUP BY snapshot_date
"""


def posting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each posting, with the columns changed in each version."""
    return snapshot_ops.posting_versions(*_read_snapshots(spark, data_dir))


_CHANGES = ", ".join(
    f"CASE WHEN {name} <> lag({name}) OVER by_day THEN '{name}' END"
    for name in snapshot_ops.TRACKED_COLUMNS
)

POSTING_VERSIONS_SQL = f"""
    WITH compared AS (
        SELECT *, concat_ws(',', {_CHANGES}) AS changes,
               changes <> '' OR lag(day_no) OVER by_day IS DISTINCT FROM day_no - 1 AS starts
        FROM (SELECT snapshot_date, {coalesce_to_empty(*POSTING_COLUMNS)} FROM posting_snapshots)
        JOIN {SNAPSHOT_DAYS} USING (snapshot_date)
        WINDOW by_day AS (PARTITION BY url ORDER BY day_no)
    ), numbered AS (
        SELECT *, (sum(starts::INT) OVER (PARTITION BY url ORDER BY day_no))::INT AS version_no FROM compared
    )
    SELECT url, version_no, min(snapshot_date) AS valid_from, arg_max_null(next_date, day_no) AS valid_to,
           title, salary, deadline, CASE WHEN version_no > 1 THEN arg_min(changes, day_no) END AS changed_columns
    FROM numbered GROUP BY url, version_no, title, salary, deadline
"""


def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all snapshots, rewrite the latest one, and return per-date statistics of the stored data."""
    snapshots, calendar = _read_snapshots(spark, data_dir)
    table = _create_temp_warehouse(spark).all_jobs
    table.replace(snapshots.fillna(""), calendar.days)
    table.replace(snapshots.fillna(""), calendar.days[-1:])
    return snapshot_ops.snapshot_inventory(table.read(), Calendar(table.days()))


SNAPSHOT_WRITE_SQL = f"""
    SELECT snapshot_date, count(*) AS postings, count(DISTINCT nullif(company, '')) AS companies,
           sum(length(coalesce(description, '')))::BIGINT AS description_chars,
           previous_date AS former_date, next_date IS NULL AS is_current
    FROM posting_snapshots JOIN {SNAPSHOT_DAYS} USING (snapshot_date) GROUP BY ALL
"""


def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one row per source run date to the run log and return the log."""
    run_log = AppendOnlyTable(
        spark, create_scratch_folder(spark, "run-log"), SCHEMAS["run_log"]
    )
    run_log.append(read_table(spark, data_dir, "run_log"))
    run_log.append(
        build_run_log_rows(
            read_table(spark, data_dir, "source_postings"), SCHEDULED_RUN_TIME
        )
    )
    return run_log.read()


RUN_LOG_APPEND_SQL = """
    SELECT run_date, run_time, site1, site2, site3, site4, total FROM run_log
    UNION ALL
    SELECT run_date, '09:30', count(*) FILTER (source = 'site1') AS site1, count(*) FILTER (source = 'site2') AS site2,
           count(*) FILTER (source = 'site3') AS site3, count(*) FILTER (source = 'site4') AS site4,
           site1 + site2 + site3 + site4
    FROM source_postings GROUP BY run_date
"""


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all snapshot summaries into the daily history and return the result."""
    warehouse = _create_temp_warehouse(spark)
    warehouse.history.replace(read_table(spark, data_dir, "daily_history"))
    warehouse.record_history(daily_history_rows(spark, data_dir))
    return warehouse.history.read()


HISTORY_UPSERT_SQL = rf"""
    WITH fresh AS ({DAILY_HISTORY_ROWS_SQL})
    SELECT * FROM fresh
    UNION ALL BY NAME
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(top_skills, $$\{{('[^']*': [0-9]+(, '[^']*': [0-9]+)*)?\}}$$) THEN list_transform(
            regexp_extract_all(top_skills, $$'[^']*': [0-9]+$$),
            lambda pair: struct_pack(skill := split_part(pair, '''', 2), mentions := split_part(pair, ' ', -1)::BIGINT)
        ) END AS top_skills)
    FROM daily_history ANTI JOIN fresh USING (history_date)
"""


def handoff_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each snapshot's all, new and active posting sets to CSV and read them back."""
    snapshots, calendar = _read_snapshots(spark, data_dir)
    exporter = CsvExporter(spark, create_scratch_folder(spark, "handoff"))
    exporter.publish(calendar.days, **_build_posting_sets(snapshots, calendar))
    return union_by_name(
        df.select("snapshot_date", lit(name).alias("export_name"), *POSTING_COLUMNS)
        for name, df in exporter.read().items()
    )


HANDOFF_CSV_EXPORT_SQL = f"""
    SELECT snapshot_date, 'all_jobs' AS export_name, {CONFORMED} FROM posting_snapshots
    UNION ALL BY NAME SELECT 'new_jobs' AS export_name, * FROM ({NEW_POSTINGS_SQL})
    UNION ALL BY NAME SELECT 'active_jobs' AS export_name, * FROM ({ACTIVE_POSTINGS_SQL})
"""


def current_handoff_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each day in order, then republish the last and first, auditing the fixed export paths each time."""
    snapshots, calendar = _read_snapshots(spark, data_dir)
    exporter = CsvExporter(spark, create_scratch_folder(spark, "handoff"))
    audits = AppendOnlyTable(spark, f"{exporter.folder}/audits", _AUDIT_SCHEMA)
    # Each publish scans the snapshots four times. Partition by date to avoid reading other days in the same files.
    with ensure_partitioned(snapshots, "snapshots", "snapshot_date") as partitioned:
        for publish_no, day in enumerate(
            [*calendar.days, *calendar.days[-1:], *calendar.days[:1]], 1
        ):
            publish_calendar = Calendar([day, *calendar.before_each([day])])
            exporter.publish(
                [day],
                **_build_posting_sets(
                    partitioned.filter(
                        col("snapshot_date").isin(publish_calendar.days)
                    ),
                    publish_calendar,
                ),
            )
            audits.append(
                exporter.audit().withColumns(
                    {"publish_no": lit(publish_no), "requested_date": lit(day)}
                )
            )
    return audits.read()


CURRENT_HANDOFF_PUBLISH_SQL = f"""
    WITH requests AS (
        SELECT unnest(days) AS requested_date, generate_subscripts(days, 1)::INT AS publish_no
        FROM (SELECT list(snapshot_date ORDER BY snapshot_date) || [max(snapshot_date), min(snapshot_date)] AS days
              FROM {SNAPSHOT_DAYS} HAVING count(*) > 0)
    ), served AS (
        SELECT publish_no, unnest(['all_jobs', 'new_jobs', 'active_jobs']) AS export_name, requested_date,
               max(requested_date) OVER (ORDER BY publish_no) AS served_date
        FROM requests
    )
    SELECT served.*, count(url) AS postings, count(DISTINCT url) AS urls,
           coalesce(sum(length({" || ".join(POSTING_COLUMNS)})), 0)::BIGINT AS text_chars
    FROM served LEFT JOIN ({HANDOFF_CSV_EXPORT_SQL}) e
         ON e.snapshot_date = served_date AND e.export_name = served.export_name
    GROUP BY ALL
"""


def active_sheet_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the active postings sheet from each snapshot in order and return its final contents."""
    snapshots, calendar = _read_snapshots(spark, data_dir)
    sheet = ActiveSheet(spark, create_scratch_folder(spark, "sheet"))
    for day in calendar.days:
        sheet.refresh(snapshots, day)
    return sheet.read()


ACTIVE_SHEET_REFRESH_SQL = f"""
    SELECT * EXCLUDE (snapshot_date) FROM ({ACTIVE_POSTINGS_SQL})
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM posting_snapshots)
"""


def new_posting_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue a chat message for every new posting in each snapshot and return the outbox."""
    snapshots, calendar = _read_snapshots(spark, data_dir)
    outbox = AlertOutbox(spark, create_scratch_folder(spark, "outbox"))
    outbox.announce(snapshots, calendar, calendar.days)
    return outbox.read()


NEW_POSTING_ALERTS_SQL = f"""
    SELECT snapshot_date, url, source, company, title, deadline,
           concat_ws(chr(10), '[새 공고] ' || company || ' | ' || title,
                     '마감: ' || coalesce(nullif(deadline, ''), '상시채용'), url) AS message
    FROM ({NEW_POSTINGS_SQL})
"""


def posting_registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all snapshots into the posting registry and return it, with one row per URL."""
    registry = PostingRegistry(spark, create_scratch_folder(spark, "registry"))
    registry.catch_up(read_table(spark, data_dir, "posting_snapshots"))
    return registry.read()


POSTING_REGISTRY_MERGE_SQL = f"""
    SELECT url, {_HEADLINE}, min(snapshot_date) OVER life AS first_seen, snapshot_date AS last_seen,
           count(*) OVER life AS snapshots_seen, count(*) FILTER (step > 1) OVER life AS reopened,
           next_date AS closed_on
    FROM (SELECT *, day_no - lag(day_no) OVER (PARTITION BY url ORDER BY day_no) AS step
          FROM posting_snapshots JOIN {SNAPSHOT_DAYS} USING (snapshot_date))
    WINDOW life AS (PARTITION BY url)
    QUALIFY day_no = max(day_no) OVER life
"""


def _read_snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Calendar]:
    snapshots = read_table(spark, data_dir, "posting_snapshots")
    return snapshots, Calendar.of(snapshots, "snapshot_date")


def _build_posting_sets(
    snapshots: DataFrame, calendar: Calendar
) -> dict[str, DataFrame]:
    return {
        "all_jobs": conform(snapshots, keep=["snapshot_date"]),
        "new_jobs": snapshot_ops.new_postings(snapshots, calendar),
        "active_jobs": snapshot_ops.active_postings(snapshots),
    }


def _create_temp_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.at(spark, create_scratch_folder(spark, "warehouse"))
