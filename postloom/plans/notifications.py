"""Outputs for job seekers: a sheet of active postings and a chat alert for each new posting.

Both are written as tables for a downstream connector to consume; this module sends nothing itself.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from postloom.functions.text import default_if_blank
from postloom.model import ALWAYS_OPEN, POSTING_COLUMNS, string_fields_ddl
from postloom.operators.calendar import Calendar
from postloom.operators.snapshots import HEADLINE_COLUMNS, active_postings, new_postings
from postloom.storage.journal import AppendOnlyTable
from postloom.storage.tables import OverwriteTable

# Korean for "[New posting] <company> | <title>\nDeadline: <deadline>\n<url>".
MESSAGE_FORMAT = "[새 공고] %s | %s\n마감: %s\n%s"


class ActiveSheet(OverwriteTable):
    """Table backing the shared sheet of currently active postings."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, string_fields_ddl(POSTING_COLUMNS))

    def refresh(self, snapshots: DataFrame, day: date) -> None:
        """Overwrite the sheet with the active postings for ``day``, unless it already holds a later snapshot."""
        if str(day) >= self._latest_note():
            active_df = active_postings(snapshots.filter(col("snapshot_date") == day))
            with self.new_version(lambda version: str(day)) as version_dir:
                active_df.select(*POSTING_COLUMNS).write.parquet(version_dir)


class AlertOutbox(AppendOnlyTable):
    """Outbox table with one chat message per snapshot date and new posting."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"snapshot_date date, {string_fields_ddl(('url', *HEADLINE_COLUMNS, 'message'))}"
        super().__init__(spark, path, schema, partition_by="snapshot_date")

    def announce(
        self, snapshots: DataFrame, calendar: Calendar, days: Sequence[date]
    ) -> None:
        """Append alerts for the new postings on ``days`` that are not already in the outbox.

        When backfilling a missed day, skip postings that already have an alert on the next snapshot date.
        """
        snapshots_to_compare = snapshots.filter(
            col("snapshot_date").isin(*days, *calendar.before_each(days))
        )
        message = format_string(
            MESSAGE_FORMAT,
            "company",
            "title",
            default_if_blank("deadline", ALWAYS_OPEN),
            "url",
        )
        alerts = new_postings(snapshots_to_compare, calendar).filter(
            col("snapshot_date").isin(*days)
        )
        next_day_alerts = self.read(calendar.after_each(days))
        next_day_alerts = next_day_alerts.withColumn(
            "snapshot_date", calendar.preceding("snapshot_date")
        )
        alerts = alerts.join(next_day_alerts, ["snapshot_date", "url"], "left_anti")
        self.append_missing(
            alerts.withColumn("message", message),
            ["snapshot_date", "url"],
            partitions=days,
        )
