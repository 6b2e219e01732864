"""Streaming jobs that process raw list pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    lit,
    struct,
    window,
    zeroifnull,
)

from postloom.model import count_fields_ddl
from postloom.operators.calendar import collect_distinct_dates
from postloom.operators.frames import union_by_name
from postloom.plans.concurrency import run_concurrently
from postloom.plans.site_tables import PARSERS
from postloom.sources import landed
from postloom.storage.journal import AppendOnlyTable
from postloom.storage.tables import KeyedTable
from postloom.streaming.base import StreamJob, deduplicate_stream

LISTING_SCHEMA = "fetch_id bigint, item_no int, run_date date, source string, posting_ref string, title string, company string"

WINDOW_LENGTH = "10 minutes"
WINDOW_KEY = ["window_start", "source"]
WINDOW_TOTALS = ("fetches", "failed", "throttled", "body_chars")
WINDOW_SCHEMA = f"window_start timestamp_ntz, source string, {count_fields_ddl(WINDOW_TOTALS)}, batch_id bigint"


class PageStreamJob(StreamJob):
    """Base class for streaming jobs that read list pages."""

    input_table = "list_pages"
    landing_order = "fetch_id"


class ListingIngest(PageStreamJob):
    """Ingest deduplicated listings from all sites into one table and quarantine unparseable pages.

    Batches are deduplicated against the output tables, so the stream has no growing state. Duplicates of
    a fetch share its run date, so a batch is only compared with the keys in those partitions.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.listings = AppendOnlyTable(
            spark, f"{output_dir}/listings", LISTING_SCHEMA, partition_by="run_date"
        )
        self.quarantine = AppendOnlyTable(
            spark,
            f"{output_dir}/quarantine",
            landed.QUARANTINE_SCHEMA,
            partition_by="run_date",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        days = collect_distinct_dates(batch, "run_date")
        listings = union_by_name(
            parser.listings(batch).select(*self.listings.schema.names)
            for parser in PARSERS.values()
        )
        quarantine_rows = landed.build_quarantine_rows(batch, "list_pages")
        run_concurrently(
            self.spark,
            lambda: self.listings.append_missing(
                listings.distinct(), landed.LISTING_ORDER, partitions=days
            ),
            lambda: self.quarantine.append_missing(
                quarantine_rows.distinct(), ["fetch_id"], partitions=days
            ),
        )

    def read(self) -> DataFrame:
        return self.listings.read()


class CrawlMonitor(PageStreamJob):
    """Aggregate fetches, failures, throttling and volume per site in ten-minute tumbling windows.

    Each window stores the ID of the last batch added to its totals, so a retried batch is not double-counted.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.windows = KeyedTable(
            spark, f"{output_dir}/windows", WINDOW_SCHEMA, WINDOW_KEY
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        fetches = stream.withColumn("body_chars", zeroifnull(length("body")))
        return deduplicate_stream(
            fetches, "fetch_id", ["fetched_at", "source", "http_status", "body_chars"]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        status = col("http_status")
        increments = batch.groupBy(
            window("fetched_at", WINDOW_LENGTH)["start"].alias("window_start"), "source"
        ).agg(
            count("*").alias("fetches"),
            count_if(~status.eqNullSafe(landed.HTTP_OK)).alias("failed"),
            count_if(status == landed.HTTP_TOO_MANY_REQUESTS).alias("throttled"),
            F.sum("body_chars").alias("body_chars"),
        )
        stored = self.windows.read().select(
            *WINDOW_KEY, struct(*WINDOW_TOTALS, "batch_id").alias("stored")
        )
        totals = {
            name: col(name) + zeroifnull(f"stored.{name}") for name in WINDOW_TOTALS
        }
        self.windows.upsert(
            increments.join(stored, WINDOW_KEY, "left")
            .filter(~col("stored.batch_id").eqNullSafe(batch_id))
            .withColumns(totals | {"batch_id": lit(batch_id).cast("bigint")})
        )

    def read(self) -> DataFrame:
        return self.windows.read().drop("batch_id")
