"""Parse landed responses into one postings table per site, partitioned by run date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postloom.model import string_fields_ddl
from postloom.operators.duplicates import DEDUP_COLUMNS
from postloom.operators.frames import union_by_name
from postloom.plans.concurrency import run_concurrently
from postloom.sources import landed, site1, site2, site3, site4
from postloom.sources.rules import RuleBook
from postloom.sources.tables import read_table
from postloom.storage.tables import DatePartitionedTable

PARSERS = {parser.SITE: parser for parser in (site1, site2, site3, site4)}
DETAIL_TABLES = {site: table for table, site in landed.DETAIL_SOURCES.items()}
SITES_REQUIRING_IDS = (site1.SITE, site4.SITE)


class SiteTable:
    """One site's ``postings`` and ``quarantine`` tables under ``<output_dir>/<site>``.

    Each posting records its list page (``fetch_id``), its position on that page (``item_no``) and a nullable
    ``detail_fetch_id``.
    """

    def __init__(self, spark: SparkSession, output_dir: str, site: str):
        self.spark = spark
        self.site = site
        self.parser = PARSERS[site]
        schema = f"run_date date, fetch_id long, item_no int, detail_fetch_id long, {string_fields_ddl(self.parser.COLUMNS)}"
        self.postings = DatePartitionedTable(
            spark, f"{output_dir}/{site}/postings", schema
        )
        self.quarantine = DatePartitionedTable(
            spark, f"{output_dir}/{site}/quarantine", landed.QUARANTINE_SCHEMA
        )

    def build(self, data_dir: str, days: Sequence[date], rules: RuleBook) -> None:
        """Parse the landed responses in ``data_dir`` for ``days`` and overwrite those partitions in both tables."""

        def read_landed(table: str) -> DataFrame:
            return read_table(self.spark, data_dir, table, spread=True).filter(
                col("run_date").isin(*days)
            )

        inputs = {
            "list_pages": read_landed("list_pages").filter(col("source") == self.site)
        }
        if self.site in DETAIL_TABLES:
            inputs[DETAIL_TABLES[self.site]] = read_landed(DETAIL_TABLES[self.site])
        postings = self.parser.source_table(*inputs.values(), rules)
        if self.site not in DETAIL_TABLES:
            postings = postings.withColumn("detail_fetch_id", lit(None).cast("long"))
        item_errors = (
            {"list_pages": self.parser.rejected_items()}
            if self.site in SITES_REQUIRING_IDS
            else {}
        )
        quarantine_dfs = [
            landed.build_quarantine_rows(fetches, table, item_errors.get(table))
            for table, fetches in inputs.items()
        ]
        run_concurrently(
            self.spark,
            lambda: self.postings.replace(postings, days),
            lambda: self.quarantine.replace(
                union_by_name(quarantine_dfs).distinct(), days
            ),
        )

    def origins(self, days: Sequence[date]) -> DataFrame:
        """Return the fetch lineage and deduplication columns of each stored posting for ``days``."""
        postings = self.postings.read(days)
        return postings.select(
            "run_date",
            "source",
            *DEDUP_COLUMNS,
            *landed.LISTING_ORDER,
            "detail_fetch_id",
        )
