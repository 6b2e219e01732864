"""Shared streaming logic: starting a job from an input directory and replaying a stored table through it.

None of the jobs sets a watermark, because collectors retry for days and late rows must not be dropped.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, percentile_approx, struct
from pyspark.sql.streaming import StreamingQuery

from postloom.session import STATE_SETTINGS
from postloom.sources.tables import SCHEMAS


class StreamJob(ABC):
    """A job that streams one input table's Parquet files into tables under ``output_dir``.

    Progress and state are checkpointed in ``<output_dir>/checkpoint``. After a failure Spark retries the
    last micro-batch, so ``store`` must be idempotent.
    """

    input_table: str
    landing_order: str

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    def changes(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream before it is stored; by default, return it unchanged."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``changes`` to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output as of the last stored micro-batch."""

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Process new files at an ``interval`` such as ``"1 minute"``; by default, process available files and stop.

        Uses the RocksDB state store unless the session configures another one.
        """
        for setting, value in STATE_SETTINGS.items():
            self.spark.conf.set(setting, self.spark.conf.get(setting, value))
        reader = self.spark.readStream.schema(SCHEMAS[self.input_table])
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return (
            self.changes(reader.parquet(input_dir))
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    def replay(self, df: DataFrame, num_chunks: int = 3) -> DataFrame:
        """Replay ``df`` through the job in arrival order and return the job's output.

        The stream stops after each chunk and restarts from its checkpoint for the next.
        """
        input_dir = f"{self.output_dir}/inbox"
        order_col = col(self.landing_order)
        quantiles = [i / num_chunks for i in range(1, num_chunks + 1)]
        upper_bounds = sorted(
            set(df.agg(percentile_approx(order_col, quantiles)).first()[0] or ())
        )
        for lower_bound, upper_bound in pairwise([None, *upper_bounds]):
            chunk = df.filter(order_col <= upper_bound)
            if lower_bound is not None:
                chunk = chunk.filter(order_col > lower_bound)
            chunk.write.parquet(input_dir, "append")
            self.start(input_dir).awaitTermination()
        return self.read()


def deduplicate_stream(
    stream: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Emit each key once, in the first micro-batch containing it, choosing the row that sorts first by ``columns``.

    Unlike ``dropDuplicates``, this picks a deterministic row, and it pre-aggregates heavily duplicated keys before
    the shuffle. In a stream, ``current_timestamp`` is the micro-batch timestamp and is stable across retries.
    """
    aggregated = (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(key)
        .agg(
            F.min(struct(*columns)).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    return aggregated.filter("is_new").select(key, "first.*")
