"""Record-level lineage: each published posting's origin and the duplicates dropped in its favor.

Lineage is derived from the stored site tables and snapshots, without reparsing pages or reading
response bodies or descriptions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, collect_list, sort_array, struct

from postloom.model import string_fields_ddl
from postloom.operators.distribution import salted_join
from postloom.operators.duplicates import (
    URL_DEDUP_KEYS,
    VACANCY_DEDUP_KEYS,
    deduplicate_by_url,
)
from postloom.operators.frames import union_by_name
from postloom.plans.concurrency import run_concurrently
from postloom.plans.daily_run import DailyRun
from postloom.sources.tables import read_table
from postloom.storage.tables import DatePartitionedTable

HEADLINE_COLUMNS = ("url", "source", "company", "title", "industry")
PAGE_METADATA_COLUMNS = ("keyword", "page_no", "fetched_at")

ORIGIN_SCHEMA = (
    f"run_date date, {string_fields_ddl(HEADLINE_COLUMNS)}, list_fetch_id bigint, item_no int, "
    "keyword string, page_no int, fetched_at timestamp_ntz, detail_fetch_id bigint"
)
DROPPED_DUPLICATES_SCHEMA = "run_date date, winner_url string, source string, url string, list_fetch_id bigint, item_no int"


class Lineage:
    """Lineage tables: ``origins`` has one row per posting, and ``displaced`` one row per dropped duplicate.

    ``displaced`` is stored flat so that a heavily duplicated vacancy can be written by many tasks.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.origins = DatePartitionedTable(spark, f"{folder}/origins", ORIGIN_SCHEMA)
        self.displaced = DatePartitionedTable(
            spark, f"{folder}/displaced", DROPPED_DUPLICATES_SCHEMA
        )

    def trace(self, run: DailyRun, days: Sequence[date]) -> None:
        """Rebuild the lineage partitions for ``days`` from the postings stored by ``run``."""
        listings = union_by_name(table.origins(days) for table in run.sites.values())
        listings = deduplicate_by_url(listings, run.refresh.order).withColumnRenamed(
            "fetch_id", "list_fetch_id"
        )
        postings = run.warehouse.all_jobs.read(days).select(
            col("snapshot_date").alias("run_date"), *HEADLINE_COLUMNS
        )
        pages = read_table(self.spark, run.data_dir, "list_pages").filter(
            col("run_date").isin(*days)
        )
        run_concurrently(
            self.spark,
            lambda: self.origins.replace(
                _build_origins(postings, listings, pages), days
            ),
            lambda: self.displaced.replace(
                _find_dropped_duplicates(postings, listings), days
            ),
        )

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return each posting's origin and dropped duplicates (``displaced``), sorted by site and listing order."""
        listing = struct("url", "list_fetch_id", "item_no").alias("listing")
        sorted_listings = sort_array(
            collect_list(struct("source", "list_fetch_id", "item_no", listing))
        )
        duplicates = (
            self.displaced.read(days)
            .groupBy("run_date", "winner_url")
            .agg(sorted_listings["listing"].alias("displaced"))
        )
        lineage_df = self.origins.read(days).join(
            duplicates.withColumnRenamed("winner_url", "url"),
            list(URL_DEDUP_KEYS),
            "left",
        )
        return lineage_df.withColumn("displaced", coalesce("displaced", array()))


def _build_origins(
    postings: DataFrame, listings: DataFrame, pages: DataFrame
) -> DataFrame:
    fetches = listings.select(
        *URL_DEDUP_KEYS, "list_fetch_id", "item_no", "detail_fetch_id"
    )
    page_metadata = pages.select(
        col("fetch_id").alias("list_fetch_id"), *PAGE_METADATA_COLUMNS
    ).distinct()
    return postings.join(fetches, list(URL_DEDUP_KEYS)).join(
        page_metadata, "list_fetch_id"
    )


def _find_dropped_duplicates(postings: DataFrame, listings: DataFrame) -> DataFrame:
    retained_postings = postings.select(
        *VACANCY_DEDUP_KEYS, col("url").alias("winner_url")
    )
    return salted_join(
        listings, retained_postings, VACANCY_DEDUP_KEYS, spread_by="url"
    ).filter("url <> winner_url")
