"""Registry of every posting ever seen, updated incrementally from the daily snapshots."""

from collections.abc import Sequence
from datetime import date
from itertools import batched, chain, groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lit, max_by

from postloom.model import string_fields_ddl
from postloom.operators.calendar import Calendar, collect_distinct_dates
from postloom.operators.snapshots import HEADLINE_COLUMNS
from postloom.storage.tables import DatePartitionedTable

SCHEMA = (
    f"applied_through date, url string, {string_fields_ddl(HEADLINE_COLUMNS)}, "
    "first_seen date, last_seen date, snapshots_seen bigint, reopened bigint, closed_on date"
)
SNAPSHOTS_PER_STEP = 7


class PostingRegistry:
    """Cumulative table with one row per URL, holding its latest headline columns and lifecycle metrics.

    Snapshots are applied in batches. Each resulting state is stored in the partition for the batch's last
    date, with empty partitions for its other dates. This commits the applied dates atomically with the
    rows, so each snapshot is applied exactly once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.states = DatePartitionedTable(spark, path, SCHEMA)

    def last_applied(self) -> date | None:
        """Return the date of the latest snapshot applied to the registry."""
        return max(chain(*self._steps()), default=None)

    def read(self) -> DataFrame:
        """Read the current registry state."""
        return self._after(self._steps())

    def catch_up(
        self, snapshots: DataFrame, snapshots_per_step: int = SNAPSHOTS_PER_STEP
    ) -> None:
        """Merge unapplied snapshots in batches, rewriting the registry once per batch.

        Backfilling a gap rebuilds the registry from its last state before the gap, so ``snapshots`` must
        contain every snapshot after that state.
        """
        batches, available_days = self._steps(), set(
            collect_distinct_dates(snapshots, "snapshot_date")
        )
        applied_days = set(chain(*batches))
        first_new_day = min(available_days - applied_days, default=date.max)
        batches = [batch for batch in batches if batch[-1] < first_new_day]
        pending_days = sorted((available_days | applied_days).difference(*batches))
        if missing_days := sorted(set(pending_days) - available_days):
            raise ValueError(
                f"Filling in {first_new_day} needs the snapshots of {', '.join(map(str, missing_days))} too."
            )
        for batch in batched(pending_days, snapshots_per_step):
            batch_snapshots = snapshots.filter(col("snapshot_date").isin(*batch))
            merged_df = merge_snapshots(
                self._after(batches), batch_snapshots, Calendar(batch)
            )
            self.states.replace(
                merged_df.withColumn("applied_through", lit(batch[-1])), batch
            )
            batches.append(batch)

    def _steps(self) -> list[Sequence[date]]:
        """Return each applied batch's dates, stopping at the first stale state (written before its predecessor)."""
        batches = []
        latest_version = 0
        version_by_day = self.states.written_in()
        for version, days in groupby(sorted(version_by_day), version_by_day.get):
            if version < latest_version:
                break
            batches.append(list(days))
            latest_version = version
        return batches

    def _after(self, batches: list[Sequence[date]]) -> DataFrame:
        return self.states.read([batch[-1] for batch in batches[-1:]]).drop(
            "applied_through"
        )


def merge_snapshots(
    registry: DataFrame, snapshots: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the registry updated with the snapshots that immediately follow its current state.

    Each snapshot row becomes a single-day entry that closes on the next snapshot date. Entries are then
    aggregated per URL, and a gap between one entry's close and the next one's start counts as a reopening.
    """
    existing_entries = registry.withColumn(
        "closed_on", coalesce("closed_on", calendar.first())
    )
    new_entries = snapshots.fillna("").select(
        "url",
        *HEADLINE_COLUMNS,
        col("snapshot_date").alias("first_seen"),
        col("snapshot_date").alias("last_seen"),
        lit(1).alias("snapshots_seen"),
        lit(0).alias("reopened"),
        calendar.following("snapshot_date").alias("closed_on"),
    )
    is_reopened = lag("closed_on").over(
        Window.partitionBy("url").orderBy("last_seen")
    ) < col("first_seen")
    return (
        existing_entries.unionByName(new_entries)
        .withColumn("after_gap", is_reopened)
        .groupBy("url")
        .agg(
            *(
                max_by(name, "last_seen").alias(name)
                for name in (*HEADLINE_COLUMNS, "closed_on")
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("snapshots_seen").alias("snapshots_seen"),
            (F.sum("reopened") + count_if("after_gap")).alias("reopened"),
        )
    )
