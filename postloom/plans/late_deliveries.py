"""Reprocess run dates that receive late-arriving data.

Rows are processed in one pass per landing date. Each pass merges only the run dates that received rows on
that date, using all rows that had landed for them by then.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, sort_array, when

from postloom.functions.expressions import timestamp_ntz_literal
from postloom.model import POSTING_COLUMNS, SITES
from postloom.operators.distribution import fine_splits
from postloom.operators.enrichment import ENRICHED_FLAG, enrich
from postloom.operators.frames import create_small_df
from postloom.operators.positions import position_columns
from postloom.operators.ranking import COPIES
from postloom.plans.refresh import Refresh
from postloom.storage.scratch import partitioned_table

log = logging.getLogger(__name__)


class Delivery(NamedTuple):
    """One landing date's batch: its latest ``landed_at`` timestamp and the run dates that received rows."""

    closed_at: datetime
    run_dates: list[date]


def collect_deliveries(
    source_rows: DataFrame, watermark: datetime | None = None
) -> list[Delivery]:
    """Return one delivery per landing date, oldest first, using only rows landed after ``watermark`` if given."""
    if watermark:
        source_rows = source_rows.filter(
            col("landed_at") > timestamp_ntz_literal(watermark)
        )
    by_landing_date = source_rows.groupBy(col("landed_at").cast("date"))
    delivery_rows = by_landing_date.agg(
        F.max("landed_at"), sort_array(collect_set("run_date"))
    ).collect()
    return sorted(
        Delivery(closed_at, run_dates) for _, closed_at, run_dates in delivery_rows
    )


def merge_deliveries(
    refresh: Refresh,
    source_rows: DataFrame,
    watermark: datetime | None = None,
    *,
    replay: bool = False
) -> None:
    """Run one merge pass per delivery.

    Runs are logged with the wall-clock time. With ``replay``, they use the delivery's ``closed_at`` instead,
    reproducing the run log that a pass at the end of each day would have written.
    """
    row_counts = _count_by_landing_date(source_rows)
    deliveries = collect_deliveries(row_counts, watermark)
    with _stage_rows_for_passes(deliveries, refresh, source_rows) as staged_df:
        for closed_at, run_dates in deliveries:
            has_landed = col("landed_at") <= timestamp_ntz_literal(closed_at)
            refresh.run(
                staged_df.filter(has_landed),
                run_dates,
                closed_at if replay else None,
                row_counts.filter(has_landed),
            )
            log.info(
                "Merged %d day(s) with the rows landed by %s.",
                len(run_dates),
                closed_at.isoformat(),
            )


def _count_by_landing_date(source_rows: DataFrame) -> DataFrame:
    """Return the row count and latest ``landed_at`` per landing date, run date and site.

    Unknown sources are grouped together, so the result size is bounded by the date range, not the data volume.
    """
    site = when(col("source").isin(*SITES), col("source")).alias("source")
    groups = source_rows.groupBy(
        col("landed_at").cast("date").alias("landed_on"), "run_date", site
    )
    counts = groups.agg(F.max("landed_at").alias("landed_at"), count("*").alias(COPIES))
    return create_small_df(source_rows.sparkSession, counts.collect(), counts.schema)


@contextmanager
def _stage_rows_for_passes(
    passes: Sequence[Delivery], refresh: Refresh, source_rows: DataFrame
) -> Iterator[DataFrame]:
    """Enrich the rows once and stage them partitioned by run date, so each pass reads only its own partitions.

    Staging only pays off if each date is merged at least twice on average. Otherwise, yield the rows unchanged.
    """
    merged_days = [day for delivery in passes for day in delivery.run_dates]
    distinct_days = sorted(set(merged_days))
    if not distinct_days or len(merged_days) < 2 * len(distinct_days):
        yield source_rows
        return
    required_cols = {
        "run_date",
        "landed_at",
        *refresh.order,
        *POSTING_COLUMNS,
        *position_columns(source_rows),
        ENRICHED_FLAG,
    }
    enriched_df = enrich(
        source_rows.filter(col("run_date").isin(*distinct_days)), refresh.rules
    )
    with ExitStack() as stack:
        with fine_splits(source_rows.sparkSession):
            staged_df = stack.enter_context(
                partitioned_table(
                    enriched_df.select(*sorted(required_cols)), "enriched", "run_date"
                )
            )
        yield staged_df
