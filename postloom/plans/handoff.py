"""Export all, new and active postings as CSV files for consumers outside Spark."""

import json
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    length,
    lit,
    when,
    zeroifnull,
)

from postloom.model import POSTING_COLUMNS, string_fields_ddl
from postloom.operators.calendar import Calendar
from postloom.operators.frames import union_by_name, create_single_column_df
from postloom.plans.stages import StageLog
from postloom.plans.warehouse import POSTING_SETS, Warehouse
from postloom.sources.tables import SCHEMAS
from postloom.storage import files
from postloom.storage.csv_table import CsvTable

LATEST_MANIFEST = "latest.json"


class CsvExporter:
    """Export directory with one CSV table per posting set and a ``log`` of each export's status.

    The tables retain superseded files, so external consumers use a manifest: ``latest.json`` for the latest day,
    or ``days/<day>.json``. A manifest holds the ``snapshot_date`` and each posting set's current files, relative
    to this directory. It is updated only after all three sets are written.

    Each set also has a symlink manifest at a stable path (see ``address``) for consumers such as Hive and Trino
    external tables. It lists the latest day's CSV files, one absolute path per line, and is replaced atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.exports = {
            name: CsvTable(spark, f"{folder}/{name}", SCHEMAS["posting_snapshots"])
            for name in POSTING_SETS
        }
        self.log = StageLog(spark, f"{folder}/log")

    def publish(
        self,
        days: Sequence[date],
        all_jobs: DataFrame,
        new_jobs: DataFrame,
        active_jobs: DataFrame,
    ) -> None:
        """Overwrite the three exports for ``days``. An empty export is written as a header-only file."""
        posting_sets = dict(zip(POSTING_SETS, (all_jobs, new_jobs, active_jobs)))
        self.log.run(
            {
                name: partial(table.replace, posting_sets[name])
                for name, table in self.exports.items()
            },
            days,
        )

        partition_dirs = {name: table.folders() for name, table in self.exports.items()}
        latest_day = max([*days, self.served_day() or date.min])
        for day in days:
            files_by_export = {
                name: self._files_in(dir_by_day[day])
                for name, dir_by_day in partition_dirs.items()
            }
            manifest = json.dumps(
                {"snapshot_date": str(day)} | files_by_export, indent=1
            )
            files.write_file_atomically(
                self.spark, f"{self.folder}/days/{day}.json", manifest
            )
            if day == latest_day:
                files.write_file_atomically(
                    self.spark, f"{self.folder}/{LATEST_MANIFEST}", manifest
                )
        self._switch_addresses()

    def publish_from(self, warehouse: Warehouse, days: Sequence[date]) -> None:
        """Export ``days`` and re-export each one's next snapshot, if published, as its new postings may change."""
        next_days = set(Calendar(warehouse.all_jobs.days()).after_each(days)) & set(
            self.exports["new_jobs"].days()
        )
        affected_days = sorted({*days, *next_days})
        self.publish(affected_days, **warehouse.posting_sets(affected_days))

    def read(self) -> dict[str, DataFrame]:
        """Read each export into a DataFrame, keyed by export name."""
        return {name: table.read() for name, table in self.exports.items()}

    def address(self, name: str) -> str:
        """Return the stable path of the symlink manifest that lists an export's current files."""
        return f"{self.folder}/current/{name}/manifest"

    def served_day(self) -> date | None:
        """Return the latest published snapshot date, which the symlink manifests point to, or None."""
        manifest = self._newest_manifest()
        return date.fromisoformat(manifest["snapshot_date"]) if manifest else None

    def audit(self) -> DataFrame:
        """Count records, distinct URLs and characters per export, as read through its symlink manifest."""
        if not (latest_day := self.served_day()):
            raise FileNotFoundError(f"Nothing has been published to {self.folder} yet.")
        # Placeholder rows with a null URL keep empty exports in the result without affecting the counts.
        placeholders = create_single_column_df(self.spark, "export_name", self.exports)
        records = self._served_records().unionByName(
            placeholders, allowMissingColumns=True
        )
        return records.groupBy("export_name").agg(
            count("url").alias("postings"),
            count_distinct("url").alias("urls"),
            zeroifnull(F.sum("chars")).alias("text_chars"),
            lit(latest_day).alias("served_date"),
        )

    def _served_records(self) -> DataFrame:
        """Scan the files in the symlink manifests once and return ``export_name``, ``url`` and ``chars`` per record.

        Non-empty files are named after the write that produced them, so the file name identifies the export.
        """
        paths_by_export = {
            name: files.read_text(self.spark, self.address(name)).splitlines()
            for name in self.exports
        }

        def is_in_export(name: str) -> Column:
            return col("_metadata.file_name").isin(
                [path.rpartition("/")[2] for path in paths_by_export[name]]
            )

        paths = [path for name in paths_by_export for path in paths_by_export[name]]
        records = self.spark.read.load(
            paths, "csv", string_fields_ddl(POSTING_COLUMNS), **CsvTable.options
        )
        return (
            records.withColumn(
                "export_name",
                coalesce(*(when(is_in_export(name), name) for name in paths_by_export)),
            )
            .fillna("", POSTING_COLUMNS)
            .select(
                "export_name", "url", length(concat(*POSTING_COLUMNS)).alias("chars")
            )
        )

    def _newest_manifest(self) -> dict:
        return json.loads(
            files.read_text(self.spark, f"{self.folder}/{LATEST_MANIFEST}") or "{}"
        )

    def _switch_addresses(self) -> None:
        """Sync the symlink manifests with ``latest.json``. Runs on every publish, repairing any interrupted sync."""
        if manifest := self._newest_manifest():
            root = files.absolute_path(self.spark, self.folder)
            for name in self.exports:
                files.write_file_atomically(
                    self.spark,
                    self.address(name),
                    "".join(f"{root}/{file}\n" for file in manifest[name]),
                )

    def _files_in(self, folder: str) -> list[str]:
        relative_dir = folder.removeprefix(f"{self.folder}/")
        return [
            f"{relative_dir}/{name}" for name in files.find(self.spark, folder, "*.csv")
        ]
