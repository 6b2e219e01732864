"""Versioned output tables that can be overwritten without deleting any files.

Every write goes to a new ``version=N`` folder and is committed once its marker file exists. Readers see
the previous state until then, so a job can read the table it is overwriting and an interrupted write
never exposes partial data. Each table supports one writer at a time. Cleanup of old versions is left to the
storage retention policy; ``superseded`` returns the folders that are no longer read. Reads and writes avoid listing
versions: a small file holds the latest version number, and a date-partitioned table's marker indexes its partitions.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_first, lit
from pyspark.sql.types import DateType, StructType

from postloom.operators.frames import create_empty_df
from postloom.operators.positions import POSITION, with_row_positions
from postloom.operators.ranking import first_per_group
from postloom.storage import files

COMMITTED_MARKER = "_COMMITTED"
COMPACTED_MARKER = "_COMPACTED"
LAST_STARTED_MARKER = "_LAST_STARTED"

MAX_PARTS = 16


class VersionedFolder:
    """A folder of numbered versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[str]:
        """Return the folders of all committed versions, oldest first."""
        versions = sorted(
            map(
                _version_number,
                files.find(self.spark, self.path, f"version=*/{COMMITTED_MARKER}"),
            )
        )
        return [f"{self.path}/version={version}" for version in versions]

    def latest(self) -> str:
        """Return the folder of the latest committed version."""
        if folder := next(self._newest_first(), None):
            return folder
        raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")

    def superseded(self) -> list[str]:
        """Return the folders that readers no longer need."""
        return self.versions()[:-1]

    @contextmanager
    def new_version(
        self, build_metadata: Callable[[int], str] = lambda version: ""
    ) -> Iterator[str]:
        """Yield a new version folder and commit it on success, writing ``build_metadata(version)`` to its marker."""
        version = self._last_started() + 1
        files.write_file_atomically(
            self.spark, f"{self.path}/{LAST_STARTED_MARKER}", str(version)
        )
        folder = f"{self.path}/version={version}"
        yield folder
        files.write_file_atomically(
            self.spark, f"{folder}/{COMMITTED_MARKER}", build_metadata(version)
        )

    def _latest_note(self) -> str:
        folder = next(self._newest_first(), None)
        return (
            files.read_text(self.spark, f"{folder}/{COMMITTED_MARKER}")
            if folder
            else ""
        )

    def _newest_first(self) -> Iterator[str]:
        folders = (
            f"{self.path}/version={version}"
            for version in range(self._last_started(), 0, -1)
        )
        return (
            folder
            for folder in folders
            if files.exists(self.spark, f"{folder}/{COMMITTED_MARKER}")
        )

    def _last_started(self) -> int:
        if marker_text := files.read_text(
            self.spark, f"{self.path}/{LAST_STARTED_MARKER}"
        ):
            return int(marker_text)
        return max(
            map(_version_number, files.find(self.spark, self.path, "version=*")),
            default=0,
        )


class _Table(VersionedFolder):
    file_format = "parquet"
    options: dict[str, str] = {}

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema)

    def _load(self, folders: Sequence[str]) -> DataFrame:
        """Load the given table folders, including each row's ``version``."""
        schema = StructType([*self.schema]).add("version", "integer")
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(
            list(folders), self.file_format, schema, basePath=self.path, **self.options
        )


class OverwriteTable(_Table):
    """A table that is fully overwritten on each write; ``schema`` applies only until the first write."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        with self.new_version() as folder:
            df.write.parquet(folder)

    def read(self) -> DataFrame:
        """Read the latest version with the schema it was written with."""
        folder = next(self._newest_first(), None)
        return (
            self.spark.read.parquet(folder)
            if folder
            else create_empty_df(self.spark, self.schema)
        )


class DatePartitionedTable(_Table):
    """A table partitioned by its first date column, with per-partition overwrites."""

    @property
    def date_column(self) -> str:
        """The name of the partition column."""
        return next(field.name for field in self.schema if field.dataType == DateType())

    def replace(self, df: DataFrame, days: Sequence[date]) -> None:
        """Overwrite only the partitions for ``days``; those with no rows in ``df`` become empty."""
        if days:
            self._write(
                df.filter(col(self.date_column).isin(*days)), {day: [] for day in days}
            )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the current rows for ``days`` (all days by default), skipping missing partitions."""
        return self._load_parts(self._parts(days)).select(*self.schema.names)

    def read_with_positions(self, days: Sequence[date]) -> DataFrame:
        """Read ``days``, adding each row's position in its file if every partition is a single Parquet part."""
        parts = self._parts(days)
        if self.file_format != "parquet" or set(map(len, parts.values())) != {1}:
            return self.read(days)
        return with_row_positions(self._load_parts(parts)).select(
            *self.schema.names, POSITION
        )

    def days(self) -> list[date]:
        """Return the sorted partition dates, including those of empty partitions."""
        return sorted(self._parts())

    def written_in(self) -> dict[date, int]:
        """Return the latest version number of each partition."""
        return {day: versions[-1] for day, versions in self._parts().items()}

    def folders(self) -> dict[date, str]:
        """Return the most recently written folder of each partition."""
        return {
            day: self._folder(day, version)
            for day, version in self.written_in().items()
        }

    def superseded(self) -> list[str]:
        active_parts = {
            self._folder(day, version)
            for day, versions in self._parts().items()
            for version in versions
        }
        active_versions = set(map(_parent, active_parts))
        all_parts = (
            self._folder(day, version) for day, version in self._all_partitions()
        )
        stale_parts = [
            part
            for part in all_parts
            if part not in active_parts and _parent(part) in active_versions
        ]
        return [
            folder for folder in self.versions() if folder not in active_versions
        ] + stale_parts

    def _write(self, df: DataFrame, retained_parts: dict[date, list[int]]) -> None:
        """Write ``df`` as a new part of each partition in ``retained_parts``, retaining only the listed older parts."""

        def build_manifest(version: int) -> str:
            parts = self._parts() | {
                day: [*retained, version] for day, retained in retained_parts.items()
            }
            return json.dumps(
                {str(day): versions for day, versions in sorted(parts.items())}
            )

        with self.new_version(build_manifest) as folder:
            writer = df.select(*self.schema.names).write
            writer.save(
                folder, self.file_format, partitionBy=self.date_column, **self.options
            )
            written_partitions = files.find(self.spark, folder, f"{self.date_column}=*")
            for partition in {
                f"{self.date_column}={day}" for day in retained_parts
            }.difference(written_partitions):
                self._write_empty_day(f"{folder}/{partition}")

    def _parts(self, days: Iterable[date] | None = None) -> dict[date, list[int]]:
        """Return each partition's active versions from the manifest, falling back to a directory listing."""
        if manifest := self._latest_note():
            parts = {
                date.fromisoformat(day): versions
                for day, versions in json.loads(manifest).items()
            }
        else:
            parts = {day: [version] for day, version in self._all_partitions()}
        return (
            parts
            if days is None
            else {day: parts[day] for day in sorted(parts.keys() & set(days))}
        )

    def _all_partitions(self) -> list[tuple[date, int]]:
        committed_versions = set(map(_version_number, self.versions()))
        paths = (
            files.find(self.spark, self.path, f"version=*/{self.date_column}=*")
            if committed_versions
            else []
        )
        partitions = (
            (date.fromisoformat(path.rpartition("=")[2]), _version_number(path))
            for path in paths
        )
        return sorted(
            partition for partition in partitions if partition[1] in committed_versions
        )

    def _load_parts(self, parts: dict[date, list[int]]) -> DataFrame:
        return self._load(
            [
                self._folder(day, version)
                for day, versions in parts.items()
                for version in versions
            ]
        )

    def _folder(self, day: date, version: int) -> str:
        return f"{self.path}/version={version}/{self.date_column}={day}"

    def _write_empty_day(self, folder: str) -> None:
        files.make_folder(self.spark, folder)


class DatePartitionedKeyedTable(DatePartitionedTable):
    """A date-partitioned table with one row per date and key, where upserts write only the changed rows.

    Once a partition has ``max_parts`` parts, its next upsert compacts them. The base part is excluded while
    it holds the bulk of the data, so a large partition is not rewritten for a few small changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(spark, path, schema)
        self.keys = [self.date_column, key]
        self.max_parts = max_parts

    def upsert(self, df: DataFrame, days: Sequence[date]) -> None:
        """Upsert ``df`` into the partitions for ``days``. Its keys must be unique within each partition."""
        retained_parts = {day: [] for day in days} | self._parts(days)
        parts_to_compact = {}
        for day, versions in retained_parts.items():
            if len(versions) >= self.max_parts:
                base_size, *delta_sizes = (
                    files.total_bytes(self.spark, self._folder(day, v))
                    for v in versions
                )
                compact_from = int(base_size > 2 * sum(delta_sizes))
                retained_parts[day], parts_to_compact[day] = (
                    versions[:compact_from],
                    versions[compact_from:],
                )
        if parts_to_compact:
            df = self._newest_per_key(
                self._load_parts(parts_to_compact).unionByName(
                    df, allowMissingColumns=True
                )
            )
        if days:
            self._write(df, retained_parts)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        return self._newest_per_key(self._load_parts(self._parts(days)))

    def find(self, lookup: DataFrame, days: Iterable[date]) -> DataFrame:
        """Return the current rows for ``days`` that match ``lookup`` on its columns, ranking only candidate keys."""
        stored = self._load_parts(self._parts(days))
        candidates = stored.join(lookup, lookup.columns, "left_semi")
        if lookup.columns == self.keys:
            return self._newest_per_key(candidates)
        current = self._newest_per_key(
            stored.join(candidates.select(*self.keys), self.keys, "left_semi")
        )
        return current.join(lookup, lookup.columns, "left_semi")

    def _newest_per_key(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, self.keys, [desc_nulls_first("version")]).select(
            *self.schema.names
        )


class KeyedTable(_Table):
    """A merge-on-read table with one row per key, designed for frequent, small upserts.

    An upsert writes only the changed rows, and readers select the latest row per key. Once there are
    ``max_parts`` parts, the next upsert compacts the whole table, which bounds the read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.max_parts = max_parts

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` into the table. Its keys must be unique."""
        df = df.select(*self.schema.names)
        parts = self._parts()
        with self.new_version() as folder:
            if len(parts) < self.max_parts:
                df.write.parquet(folder)
            else:
                updates = df.withColumn("version", lit(_version_number(folder)))
                self._newest_per_key(
                    self._load(parts).unionByName(updates)
                ).write.parquet(folder)
                files.create_file(self.spark, f"{folder}/{COMPACTED_MARKER}")

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return self._newest_per_key(self._load(self._parts()))

    def superseded(self) -> list[str]:
        parts = self._parts()
        return [folder for folder in self.versions() if folder not in parts]

    def _parts(self) -> list[str]:
        parts = []
        for folder in self._newest_first():
            parts.insert(0, folder)
            if files.exists(self.spark, f"{folder}/{COMPACTED_MARKER}"):
                break
        return parts

    def _newest_per_key(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, self.keys, [desc("version")]).drop("version")


def _parent(folder: str) -> str:
    return folder.rpartition("/")[0]


def _version_number(path: str) -> int:
    return int(path.rpartition("version=")[2].partition("/")[0])
