"""File-based daily merge: read the collectors' CSV files and write the merged postings as CSV."""

import logging
from collections.abc import Sequence
from datetime import date, time

from pyspark.sql import DataFrame

from postloom.operators.calendar import collect_distinct_dates
from postloom.plans.concurrency import run_concurrently
from postloom.plans.refresh import Refresh
from postloom.plans.warehouse import Warehouse
from postloom.sources import collector_files
from postloom.sources.rules import RuleBook
from postloom.storage.csv_table import CsvTable
from postloom.storage.scratch import materialize
from postloom.storage.tables import DatePartitionedTable

log = logging.getLogger(__name__)

FILE_ORDER = ("source", "file_id", "record_no")


def load_files(
    lines: DataFrame, output_dir: str, days: Sequence[date], *, positions: bool = False
) -> DataFrame:
    """Parse the collector files for ``days`` into the ``loaded`` and ``quarantine`` tables; return the loaded rows."""
    spark = lines.sparkSession
    records = materialize(collector_files.parse_records(lines), "file-records")
    loaded_table = DatePartitionedTable(
        spark, f"{output_dir}/loaded", collector_files.RECORD_SCHEMA
    )
    quarantine_table = DatePartitionedTable(
        spark, f"{output_dir}/quarantine", collector_files.QUARANTINE_SCHEMA
    )
    run_concurrently(
        spark,
        lambda: loaded_table.replace(collector_files.postings(records), days),
        lambda: quarantine_table.replace(records.filter("reason IS NOT NULL"), days),
    )
    return (
        loaded_table.read_with_positions(days) if positions else loaded_table.read(days)
    )


def merge_files(
    lines: DataFrame,
    output_dir: str,
    days: Sequence[date],
    rules: RuleBook,
    run_time: time | None = None,
) -> Warehouse:
    """Merge the files for ``days`` into a CSV-backed warehouse, skipping days with no valid records.

    ``lines`` comes from ``collector_files.read_inbox`` or ``collector_files.read_files``.
    """
    records = load_files(lines, output_dir, days, positions=True)
    days_with_data = collect_distinct_dates(records, "run_date")
    for day in sorted(set(days) - set(days_with_data)):
        log.warning("No readable records on %s; the day is skipped.", day)
    warehouse = Warehouse.at(lines.sparkSession, output_dir, CsvTable)
    Refresh(warehouse, rules, FILE_ORDER, run_time=run_time).run(
        records, days_with_data
    )
    return warehouse
