"""Daily pipeline: build the four site tables, merge them, and publish the CSV exports."""

import logging
from collections.abc import Sequence
from datetime import date, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from postloom.model import SITES
from postloom.operators.calendar import collect_distinct_dates
from postloom.operators.conform import conform
from postloom.operators.frames import create_small_df, union_by_name
from postloom.operators.positions import position_columns
from postloom.operators.ranking import COPIES
from postloom.plans.handoff import CsvExporter
from postloom.plans.refresh import Refresh
from postloom.plans.site_tables import SiteTable
from postloom.plans.stages import StageLog
from postloom.plans.warehouse import Warehouse
from postloom.sources.landed import LISTING_ORDER
from postloom.sources.rules import RuleBook

log = logging.getLogger(__name__)


class DailyRun:
    """Pipeline that reads landed tables and rules from ``data_dir`` and writes to ``output_dir``.

    A failed stage aborts the run, so an incomplete merge is never published. A rerun resumes with the
    stages that are not marked as done in the stage log.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        run_time: time | None = None,
    ):
        self.data_dir = data_dir
        self.rules = RuleBook.read(spark, data_dir)
        self.sites = {
            site: SiteTable(spark, f"{output_dir}/sources", site) for site in SITES
        }
        self.warehouse = Warehouse.at(spark, f"{output_dir}/warehouse")
        self.refresh = Refresh(
            self.warehouse, self.rules, ("source", *LISTING_ORDER), run_time=run_time
        )
        self.handoff = CsvExporter(spark, f"{output_dir}/handoff")
        self.stage_log = StageLog(spark, f"{output_dir}/stage_log")

    def run(self, days: Sequence[date], *, redo: bool = False) -> list[date]:
        """Run all stages for ``days``. Set ``redo`` to rerun completed stages, e.g. after late-arriving fetches.

        Returns the days with no postings from any site. These stay pending and are retried on the next run.
        """
        build_tasks = {
            site: partial(table.build, self.data_dir, rules=self.rules)
            for site, table in self.sites.items()
        }
        stages = [*build_tasks, "merge", "publish"]
        if redo:
            self.stage_log.reopen(stages, days)
        completed = self.stage_log.done()
        self.stage_log.run(build_tasks, days, skip=completed)

        row_counts = self._tally(days)
        days_with_data = collect_distinct_dates(row_counts, "run_date")
        if pending_days := sorted(set(days) - set(days_with_data)):
            log.warning(
                "No site has postings on %s.", ", ".join(map(str, pending_days))
            )
            self.stage_log.reopen(stages, pending_days)
        self.stage_log.run(
            {"merge": partial(self.merge, tally=row_counts)},
            days_with_data,
            skip=completed,
        )
        self.stage_log.run(
            {"publish": partial(self.handoff.publish_from, self.warehouse)},
            days_with_data,
            skip=completed,
        )
        return pending_days

    def merge(self, days: Sequence[date], tally: DataFrame | None = None) -> None:
        """Merge the stored site tables for ``days``. Pass precomputed row counts as ``tally`` to avoid a recount."""
        self.refresh.run(self._site_rows(days), days, tally=tally)

    def _tally(self, days: Sequence[date]) -> DataFrame:
        """Count stored postings per day and site. Used both to select the days to merge and for the run log."""
        counts = (
            self._site_rows(days)
            .groupBy("run_date", "source")
            .agg(count("*").alias(COPIES))
        )
        return create_small_df(counts.sparkSession, counts.collect(), counts.schema)

    def _site_rows(self, days: Sequence[date]) -> DataFrame:
        site_dfs = [
            table.postings.read_with_positions(days) for table in self.sites.values()
        ]
        common_position_cols = min(map(position_columns, site_dfs), key=len)
        return union_by_name(
            conform(df, keep=["run_date", *LISTING_ORDER, *common_position_cols])
            for df in site_dfs
        )
