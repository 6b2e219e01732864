"""Spark session setup for the CLI, and temporary configuration for individual job steps."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streaming jobs accept arbitrarily late data, so use RocksDB to let their state grow beyond the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = STATE_SETTINGS | {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column costs more than building the plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Postings are mostly joined to key-only tables. If their partitions are small, a shuffled hash join avoids a sort.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
}


def get_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's settings, leaving master and resources to ``spark-submit``."""
    return (
        SparkSession.builder.appName("postloom")
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def default_setting(
    spark: SparkSession, name: str, value: int | bool
) -> Iterator[None]:
    """Temporarily set a Spark config value unless it is already set on the session."""
    if spark.conf.get(name, None):
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
