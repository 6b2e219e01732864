"""Warehouse tables maintained by the daily merge."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from postloom.model import POSTING_COLUMNS
from postloom.operators.bookkeeping import (
    HISTORY_SCHEMA,
    RUN_LOG_SCHEMA,
    upsert_history,
)
from postloom.operators.calendar import collect_distinct_dates
from postloom.sources.tables import SCHEMAS
from postloom.storage import files
from postloom.storage.csv_table import CsvTable
from postloom.storage.journal import AppendOnlyTable
from postloom.storage.tables import DatePartitionedTable, OverwriteTable

POSTING_SETS = ("all_jobs", "new_jobs", "active_jobs")


class PostingTable(DatePartitionedTable):
    """A date-partitioned Parquet table of postings.

    Uses zstd because the data is mostly free text and every rerun rewrites that day's partition.
    """

    options = {"compression": "zstd"}


@dataclass(frozen=True)
class Warehouse:
    """Daily snapshots of all, new and active postings, plus the run log and daily history tables."""

    spark: SparkSession
    folder: str
    all_jobs: DatePartitionedTable
    new_jobs: DatePartitionedTable
    active_jobs: DatePartitionedTable
    run_log: AppendOnlyTable
    history: OverwriteTable

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        folder: str,
        posting_table_cls: type[DatePartitionedTable] | None = None,
    ) -> "Warehouse":
        """Open the warehouse in ``folder``, which may be empty.

        ``posting_table_cls`` sets the postings' file format. By default the format is detected from the
        existing data, falling back to Parquet.
        """
        if posting_table_cls is None:
            partition_dirs = DatePartitionedTable(
                spark, f"{folder}/all_jobs", SCHEMAS["posting_snapshots"]
            ).folders()
            posting_table_cls = (
                CsvTable
                if partition_dirs
                and files.find(spark, partition_dirs[max(partition_dirs)], "*.csv")
                else PostingTable
            )
        return cls(
            spark,
            folder,
            *(
                posting_table_cls(
                    spark, f"{folder}/{name}", SCHEMAS["posting_snapshots"]
                )
                for name in POSTING_SETS
            ),
            AppendOnlyTable(spark, f"{folder}/run_log", RUN_LOG_SCHEMA),
            OverwriteTable(spark, f"{folder}/history", HISTORY_SCHEMA),
        )

    def posting_sets(self, days: Sequence[date] | None = None) -> dict[str, DataFrame]:
        """Read the all, new and active posting tables for ``days``, or for every day by default."""
        return {name: getattr(self, name).read(days) for name in POSTING_SETS}

    def open_postings(self, day: date) -> DataFrame:
        """Read a day's active postings as input for reports and models; ``row_id`` is a hash of the URL."""
        return self.active_jobs.read([day]).select(
            xxhash64("url").alias("row_id"), *POSTING_COLUMNS
        )

    def completed_days(self) -> list[date]:
        """Return the days for which all tables were written. The run log entry is written last and marks completion."""
        return sorted(
            set(collect_distinct_dates(self.run_log.read(), "run_date"))
            & set(self.all_jobs.days())
        )

    def record_history(self, summaries: DataFrame) -> None:
        """Upsert daily summaries by date."""
        self.history.replace(upsert_history(self.history.read(), summaries))
