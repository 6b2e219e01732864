"""Track the status of job stages for monitoring and for skipping completed stages on restart."""

import logging
from collections.abc import Callable, Container, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, current_timestamp, desc

from postloom.operators.frames import create_small_df
from postloom.operators.ranking import first_per_group
from postloom.plans.concurrency import run_concurrently
from postloom.storage.journal import AppendOnlyTable

log = logging.getLogger(__name__)

DONE = "done"
FAILED = "failed"
PENDING = "pending"
ENTRY_SCHEMA = "run_date date, stage string, outcome string, detail string"

Stage = Callable[[Sequence[date]], None]


class StageLog(AppendOnlyTable):
    """A log with one row per stage, day and attempt; the latest row holds the stage's current status."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, f"{ENTRY_SCHEMA}, logged_at timestamp")

    def run(
        self,
        stages: Mapping[str, Stage],
        days: Sequence[date],
        skip: Container[tuple[str, date]] = (),
    ) -> None:
        """Run independent stages concurrently for ``days``, excluding the (stage, day) pairs in ``skip``.

        All outcomes are logged before any failure is re-raised.
        """
        entries = []

        def run_stage(name: str, stage: Stage) -> None:
            stage_days = [day for day in days if (name, day) not in skip]
            if not stage_days:
                return
            try:
                stage(stage_days)
            except Exception as error:
                entries.extend((day, name, FAILED, repr(error)) for day in stage_days)
                log.error("Stage %s failed: %r", name, error)
                raise
            entries.extend((day, name, DONE, "") for day in stage_days)
            log.info("Stage %s is done for %d day(s).", name, len(stage_days))

        try:
            run_concurrently(
                self.spark,
                *(partial(run_stage, name, stage) for name, stage in stages.items()),
            )
        finally:
            self._record(entries)

    def reopen(self, stages: Sequence[str], days: Sequence[date]) -> None:
        """Mark stages as pending for ``days`` so that they are rerun."""
        self._record([(day, stage, PENDING, "") for stage in stages for day in days])

    def done(self) -> frozenset[tuple[str, date]]:
        """Return the (stage, day) pairs whose latest attempt succeeded."""
        latest = first_per_group(
            self.read(), ["stage", "run_date"], [desc("logged_at")]
        )
        return frozenset(
            map(
                tuple,
                latest.filter(col("outcome") == DONE)
                .select("stage", "run_date")
                .collect(),
            )
        )

    def _record(self, entries: list[tuple]) -> None:
        if entries:
            self.append(
                create_small_df(self.spark, entries, ENTRY_SCHEMA).withColumn(
                    "logged_at", current_timestamp()
                )
            )
