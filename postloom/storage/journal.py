"""Append-only Parquet tables for logs and outboxes."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postloom.operators.frames import create_empty_df
from postloom.storage import files


class AppendOnlyTable:
    """An append-only table, created by its first append."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table, or only the given ``partitions`` without listing the others."""
        paths = (
            [self.path]
            if partitions is None
            else [f"{self.path}/{self.partition_by}={value}" for value in partitions]
        )
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if not existing_paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.load(
            existing_paths, "parquet", self.schema, basePath=self.path
        ).select(*self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without checking for duplicates."""
        df.select(*self.schema.names).write.parquet(
            self.path, "append", self.partition_by
        )

    def append_missing(
        self, df: DataFrame, keys: Sequence[str], partitions: Iterable | None = None
    ) -> None:
        """Append only rows whose key is not already in the table, making retries idempotent.

        Pass the ``partitions`` that the rows belong to in order to avoid a full table scan.
        """
        self.append(df.join(self.read(partitions), list(keys), "left_anti"))
