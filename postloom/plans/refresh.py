"""Daily merge: build the snapshot, new and active postings, history and run log from the sites' rows.

A run takes a list of days, usually just one. Multiple days are batched into the same Spark jobs,
with the same result as running them sequentially.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from postloom.functions.expressions import timestamp_ntz_literal
from postloom.model import SITES
from postloom.operators.bookkeeping import (
    RUN_METRIC_COLUMNS,
    build_history_rows,
    build_run_log_rows,
)
from postloom.operators.calendar import Calendar
from postloom.operators.distribution import fine_splits
from postloom.operators.duplicates import LANDING_ORDER
from postloom.operators.enrichment import merge_postings
from postloom.operators.frames import create_small_df
from postloom.operators.positions import with_row_positions
from postloom.operators.snapshots import (
    active_postings,
    new_postings,
    diff_snapshot_urls,
)
from postloom.plans.concurrency import run_concurrently
from postloom.plans.warehouse import Warehouse
from postloom.sources.rules import RuleBook
from postloom.sources.tables import SCHEMAS, has_table, read_table
from postloom.storage.scratch import held_on_disk, materialize

log = logging.getLogger(__name__)


class EmptyRunError(RuntimeError):
    """Raised when a day has no source rows. Merging would mark every posting as closed, so nothing is written."""


@dataclass(frozen=True)
class Refresh:
    """Job that merges source rows into a warehouse.

    ``order`` ranks duplicates and uniquely identifies a row within its day. ``earlier_snapshots`` are
    externally stored snapshots that provide a baseline for the warehouse's first day. ``run_time``, if set,
    overrides the wall-clock time of day in the run log.
    """

    warehouse: Warehouse
    rules: RuleBook
    order: Sequence[str] = LANDING_ORDER
    earlier_snapshots: DataFrame | None = None
    run_time: time | None = None
    _former_days: dict[date, date | None] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def between(
        cls,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str,
        run_time: time | None = None,
    ) -> "Refresh":
        """Create a merge job from the rules in ``data_dir``, using any snapshots there as the baseline."""
        has_snapshots = has_table(spark, data_dir, "posting_snapshots")
        return cls(
            Warehouse.at(spark, warehouse_dir),
            RuleBook.read(spark, data_dir),
            earlier_snapshots=(
                read_table(spark, data_dir, "posting_snapshots")
                if has_snapshots
                else None
            ),
            run_time=run_time,
        )

    def run(
        self,
        source_rows: DataFrame,
        days: Sequence[date],
        ran_at: datetime | None = None,
        tally: DataFrame | None = None,
    ) -> None:
        """Merge the rows for ``days``. A rerun overwrites the results and appends a row to the run log.

        The log row is timestamped with ``ran_at``, which defaults to the run's start time. It is written last,
        so an interrupted and resumed run is logged once, with its final counts.
        Merging a day changes the baseline of the next stored snapshot, so that snapshot's new postings and
        history row are recomputed.
        Pass precomputed row counts (``copies`` by ``run_date`` and ``source``) as ``tally`` to avoid a recount.
        """
        if not days:
            return
        warehouse = self.warehouse
        ran_at = ran_at or (
            datetime.combine(date.today(), self.run_time)
            if self.run_time
            else datetime.now()
        )
        source_counts = self._count_deliveries(
            source_rows if tally is None else tally, days, ran_at
        )
        self.store_snapshots(source_rows, days)

        stored_calendar = Calendar(warehouse.all_jobs.days())
        affected_days = sorted({*days, *stored_calendar.after_each(days)})
        snapshots, calendar = self._with_former_state(affected_days, stored_calendar)
        with held_on_disk(
            diff_snapshot_urls(snapshots, calendar, affected_days)
        ) as url_diff:
            history_df = build_history_rows(snapshots, calendar, url_diff).filter(
                col("history_date").isin(*affected_days)
            )
            history_rows = [
                row.asDict(recursive=True).values() for row in history_df.collect()
            ]
            summaries = create_small_df(
                warehouse.spark, history_rows, history_df.schema
            )
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.new_jobs.replace(
                    new_postings(snapshots, calendar, affected_days, url_diff),
                    affected_days,
                ),
                lambda: warehouse.active_jobs.replace(active_postings(snapshots), days),
                lambda: warehouse.record_history(summaries),
            )
        run_metrics = summaries.select(
            col("history_date").alias("run_date"), *RUN_METRIC_COLUMNS
        )
        warehouse.run_log.append(source_counts.join(run_metrics, "run_date"))

    def store_snapshots(self, source_rows: DataFrame, days: Sequence[date]) -> None:
        """Write the merged postings for ``days``. This is the first phase of a run."""
        merged_df = merge_postings(
            source_rows.filter(col("run_date").isin(*days)), self.rules, self.order
        )
        # Use small input splits: enrichment runs in the scan tasks, and these days may span only a few files.
        with fine_splits(self.warehouse.spark):
            self.warehouse.all_jobs.replace(
                merged_df.withColumnRenamed("run_date", "snapshot_date"), days
            )

    def _count_deliveries(
        self, source_rows: DataFrame, days: Sequence[date], ran_at: datetime
    ) -> DataFrame:
        counts = build_run_log_rows(
            source_rows.filter(col("run_date").isin(*days)), f"{ran_at:%H:%M}"
        ).collect()
        if empty_days := sorted(set(days) - {row.run_date for row in counts}):
            raise EmptyRunError(
                f"No source rows for {', '.join(map(str, empty_days))}."
            )
        for row in counts:
            if missing_sites := [site for site in SITES if not row[site]]:
                log.warning(
                    "No rows from %s on %s.", ", ".join(missing_sites), row.run_date
                )
        return create_small_df(
            self.warehouse.spark, counts, SCHEMAS["run_log"]
        ).withColumn("ran_at", timestamp_ntz_literal(ran_at))

    def _with_former_state(
        self, days: Sequence[date], stored_calendar: Calendar
    ) -> tuple[DataFrame, Calendar]:
        """Read only the snapshots for ``days`` and the one preceding each, and return them with their calendar."""
        required_days = [*days, *stored_calendar.before_each(days)]
        snapshots = self.warehouse.all_jobs.read_with_positions(required_days)
        if self.warehouse.all_jobs.file_format == "csv":
            # Materialize once; otherwise each downstream scan would reparse every CSV column.
            snapshots = with_row_positions(materialize(snapshots, "snapshots"))
        if self.earlier_snapshots is not None and stored_calendar.days[0] in days:
            if baseline_day := self._earlier_day_before(stored_calendar.days[0]):
                required_days.append(baseline_day)
                baseline_df = self.earlier_snapshots.filter(
                    col("snapshot_date") == baseline_day
                )
                # A literal date lets Spark prune this scan from queries that filter on other dates.
                baseline_df = baseline_df.withColumn("snapshot_date", lit(baseline_day))
                snapshots = snapshots.unionByName(baseline_df, allowMissingColumns=True)
        return snapshots, Calendar(required_days)

    def _earlier_day_before(self, day: date) -> date | None:
        """Return the latest date before ``day`` in ``earlier_snapshots``, cached across repeated merges."""
        if day not in self._former_days:
            prior_snapshots = self.earlier_snapshots.filter(col("snapshot_date") < day)
            self._former_days[day] = prior_snapshots.agg(
                F.max("snapshot_date")
            ).first()[0]
        return self._former_days[day]


def combine_posting_sets(
    all_jobs: DataFrame, new_jobs: DataFrame, active_jobs: DataFrame
) -> DataFrame:
    """Combine the three posting sets into one DataFrame by ``run_date``, with ``is_new`` and ``is_active`` flags."""
    join_keys = ["snapshot_date", "url"]

    def build_flag_df(postings: DataFrame, flag_name: str) -> DataFrame:
        # Force a shuffle hash join: compressed file sizes make full days of URLs look small enough to broadcast.
        return postings.select(*join_keys, lit(True).alias(flag_name)).hint(
            "shuffle_hash"
        )

    return (
        all_jobs.join(build_flag_df(new_jobs, "is_new"), join_keys, "left")
        .join(build_flag_df(active_jobs, "is_active"), join_keys, "left")
        .select(*all_jobs.columns, "is_new", "is_active")
        .fillna(False)
        .withColumnRenamed("snapshot_date", "run_date")
    )
