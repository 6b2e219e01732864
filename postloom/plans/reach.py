"""Persist the daily summaries used for approximate distinct counts of postings and employers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from postloom.analytics.reach import (
    SUMMARY_SCHEMA,
    build_daily_summaries,
    estimate_reach_by_period,
)
from postloom.storage.tables import DatePartitionedTable


class ReachSummaries(DatePartitionedTable):
    """Table with one summary per day and site. Longer periods are rolled up without rescanning the source rows."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SUMMARY_SCHEMA)

    def update(self, source_rows: DataFrame, days: Sequence[date]) -> None:
        """Build the summaries for ``days``, overwriting any existing partitions for those days."""
        self.replace(build_daily_summaries(source_rows), days)

    def by_period(self) -> DataFrame:
        """Return daily, weekly and overall estimates from the stored summaries."""
        return estimate_reach_by_period(self.read())
