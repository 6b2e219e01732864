"""Backfill missed daily merges in resumable batches."""

import logging
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from postloom.operators.calendar import collect_distinct_dates
from postloom.plans.refresh import Refresh
from postloom.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

DAYS_PER_STEP = 14
TURNOVER_COLUMNS = ("new_jobs", "closed_jobs")


def backfill(
    refresh: Refresh,
    source_df: DataFrame,
    first_day: date | None = None,
    last_day: date | None = None,
    days_per_step: int = DAYS_PER_STEP,
) -> list[date]:
    """Merge the incomplete dates in the range that have source data, oldest first, and return those dates.

    A date is marked complete only after all of its tables are written. Every write is idempotent,
    so an interrupted batch can safely be rerun.
    """
    completed_dates = refresh.warehouse.completed_days()
    available_dates = collect_distinct_dates(source_df, "run_date", first_day, last_day)
    pending_dates = sorted(set(available_dates) - set(completed_dates))
    for batch in batched(pending_dates, days_per_step):
        refresh.run(source_df, batch)
        log.info("Merged %s to %s.", batch[0], batch[-1])
    return pending_dates


def summarize_runs(warehouse: Warehouse) -> DataFrame:
    """Summarize warehouse counts per run date. A completed date has one run log row and one history row."""

    def count_by_date(postings: DataFrame, count_col: str) -> DataFrame:
        return postings.groupBy(col("snapshot_date").alias("run_date")).agg(
            count("*").alias(count_col)
        )

    run_log_stats = (
        warehouse.run_log.read()
        .groupBy("run_date")
        .agg(
            max_by("total", struct("ran_at", "total")).alias("loaded"),
            count("*").alias("log_rows"),
        )
    )
    history_stats = (
        warehouse.history.read()
        .groupBy(col("history_date").alias("run_date"))
        .agg(
            *(F.max(name).alias(name) for name in TURNOVER_COLUMNS),
            count("*").alias("history_rows")
        )
    )
    return (
        run_log_stats.join(history_stats, "run_date", "full")
        .join(
            count_by_date(warehouse.all_jobs.read(), "total_jobs"), "run_date", "full"
        )
        .join(
            count_by_date(warehouse.active_jobs.read(), "active_jobs"),
            "run_date",
            "left",
        )
        .select(
            "run_date",
            "loaded",
            "total_jobs",
            "active_jobs",
            *TURNOVER_COLUMNS,
            "log_rows",
            "history_rows"
        )
        .fillna(0)
    )
