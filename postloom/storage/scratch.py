"""Scratch tables for intermediate results, written to the shared storage at ``spark.checkpoint.dir``.

They survive executor loss and are deleted on application exit. Results reused by only the next few
actions can be persisted to executor disks instead, where lost partitions are recomputed.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from postloom.session import default_setting
from postloom.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
CACHED_PLAN_PARTITIONING_SETTING = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)

# A task writes to this many table partitions concurrently before falling back to sorting the remaining rows.
MAX_OPEN_FILES = 8


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty temporary folder accessible to all executors and return its path."""
    folder = f"{_shared_root(spark)}/postloom-{purpose}-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, folder)
    return folder


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage."""
    return _read_scratch_table(
        rows, f"{create_scratch_folder(rows.sparkSession, purpose)}/rows"
    )


@contextmanager
def temporary_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function whose tables are deleted on context exit, for repeated work in long jobs."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield lambda rows: _read_scratch_table(rows, f"{folder}/{uuid.uuid4().hex}")
    finally:
        files.remove_temporary_folder(spark, folder)


@contextmanager
def partitioned_table(
    rows: DataFrame, purpose: str, partition_by: str
) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a scratch table that supports partition pruning and is deleted on context exit."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, purpose)
    try:
        with default_setting(spark, OPEN_FILES_SETTING, MAX_OPEN_FILES):
            rows.write.parquet(
                f"{folder}/rows", partitionBy=partition_by, compression="zstd"
            )
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    finally:
        files.remove_temporary_folder(spark, folder)


def ensure_partitioned(
    source_df: DataFrame, purpose: str, partition_by: str
) -> AbstractContextManager[DataFrame]:
    """Use ``source_df`` as is if its files are partitioned by ``partition_by``, or create a ``partitioned_table``."""
    if all(f"/{partition_by}=" in path for path in source_df.inputFiles()):
        return nullcontext(source_df)
    return partitioned_table(source_df, purpose, partition_by)


@contextmanager
def held_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to disk until context exit; the first action populates the cache and later ones reuse it."""
    # Let AQE coalesce partitions; otherwise the cache keeps every shuffle partition, however small the data is.
    with default_setting(rows.sparkSession, CACHED_PLAN_PARTITIONING_SETTING, True):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def _read_scratch_table(rows: DataFrame, table_path: str) -> DataFrame:
    rows.write.parquet(table_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
    )
