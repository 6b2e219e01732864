"""Streaming jobs that process collector output, where each row is one observation (sighting) of a posting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    first,
    inline,
    lag,
    lit,
    min_by,
    row_number,
    struct,
    unix_date,
)

from postloom.functions.text import or_empty
from postloom.model import string_fields_ddl
from postloom.operators.calendar import collect_distinct_dates
from postloom.operators.duplicates import (
    URL_DEDUP_KEYS,
    VACANCY_DEDUP_KEYS,
    deduplicate_by_url,
    deduplicate_by_vacancy,
)
from postloom.operators.enrichment import (
    is_relevant,
    with_industry,
    with_skills,
    with_employment_terms,
)
from postloom.sources.rules import RuleBook
from postloom.storage import files
from postloom.storage.journal import AppendOnlyTable
from postloom.storage.scratch import temporary_tables
from postloom.storage.tables import DatePartitionedKeyedTable, KeyedTable
from postloom.streaming.base import StreamJob, deduplicate_stream

ALERT_SCHEMA = (
    "url string, row_id bigint, run_date date, landed_at timestamp_ntz, "
    "source string, company string, title string, batch_id bigint"
)
ALERT_FIELDS = ("row_id", "run_date", "landed_at", "source", "company", "title")

MERGED_FIELDS = (
    "source",
    "company",
    "title",
    "industry",
    "skills",
    "experience",
    "employment_type",
)
MERGED_SCHEMA = (
    f"run_date date, url string, row_id bigint, {string_fields_ddl(MERGED_FIELDS)}"
)

CURRENT_FIELDS = ("source", "company", "title", "salary", "deadline")
CURRENT_SCHEMA = f"url string, row_id bigint, {string_fields_ddl(CURRENT_FIELDS)}, first_seen date, last_seen date, sightings bigint"

SPELL_TYPE = "struct<first_seen: date, last_seen: date, days_seen: bigint>"
SPELLS_SCHEMA = f"url string, last_sighted date, spells array<{SPELL_TYPE}>"
MAX_GAP_DAYS = 3


class SightingStreamJob(StreamJob):
    """Base class for streaming jobs that read source postings."""

    input_table = "source_postings"
    landing_order = "row_id"


class NewPostingAlerts(SightingStreamJob):
    """Write the first observation of each previously unknown URL to an outbox table.

    Known URLs seed the streaming state once, as rows that take precedence and trigger no alert.
    Each batch therefore only looks up its own URLs instead of joining against every URL ever seen.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.known_urls = AppendOnlyTable(
            spark, f"{output_dir}/known_urls", "url string"
        )
        self.outbox = AppendOnlyTable(
            spark, f"{output_dir}/outbox", ALERT_SCHEMA, partition_by="batch_id"
        )

    def mark_known(self, postings: DataFrame) -> None:
        """Suppress alerts for the URLs in ``postings``."""
        self.known_urls.append_missing(postings.select("url").distinct(), ["url"])

    def changes(self, stream: DataFrame) -> DataFrame:
        files.make_folder(self.spark, self.known_urls.path)
        known_urls = self.spark.readStream.schema(self.known_urls.schema).parquet(
            self.known_urls.path
        )
        postings = (
            stream.filter(col("url") != "").fillna("").select("url", *ALERT_FIELDS)
        )
        # Known URLs take precedence because their null row_id sorts first.
        first_seen = deduplicate_stream(
            postings.unionByName(known_urls, allowMissingColumns=True),
            "url",
            ALERT_FIELDS,
        )
        return first_seen.filter(col("row_id").isNotNull())

    def store(self, batch: DataFrame, batch_id: int) -> None:
        alerts = batch.withColumn("batch_id", lit(batch_id))
        self.outbox.append_missing(alerts, ["url"], partitions=[batch_id])

    def read(self) -> DataFrame:
        return self.outbox.read().drop("batch_id")


class StreamingDailyMerge(SightingStreamJob):
    """Maintain each day's merged postings, updating them when a late row changes which duplicate is kept.

    A row dropped by URL deduplication can never be selected again, so only the top-ranked row per URL is
    stored, already enriched and without its description. A row dropped by company and title deduplication
    can be selected later, so it is stored with ``is_kept`` set to false. Each batch re-evaluates only the
    company and title groups that gained or lost a top-ranked row, and upserts only changed rows in one commit.
    """

    def __init__(self, spark: SparkSession, output_dir: str, rules: RuleBook):
        super().__init__(spark, output_dir)
        self.rules = rules
        self.postings = DatePartitionedKeyedTable(
            spark, f"{output_dir}/postings", f"{MERGED_SCHEMA}, is_kept boolean", "url"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        enriched = with_employment_terms(
            with_industry(with_skills(batch.fillna(""), self.rules), self.rules)
        )
        batch = enriched.select(*URL_DEDUP_KEYS, "row_id", *MERGED_FIELDS)
        with temporary_tables(self.spark, "live-merge") as materialize:
            # A null is_kept distinguishes incoming rows from stored rows until the flag is computed.
            incoming = materialize(
                deduplicate_by_url(batch).withColumn(
                    "is_kept", lit(None).cast("boolean")
                )
            )
            days = collect_distinct_dates(incoming, "run_date")
            combined = incoming.unionByName(
                self.postings.find(incoming.select(*URL_DEDUP_KEYS), days)
            )
            by_url = Window.partitionBy(*URL_DEDUP_KEYS).orderBy(
                "source", "row_id", asc_nulls_last("is_kept")
            )
            ranked = combined.withColumns(
                {
                    "place": row_number().over(by_url),
                    "mark": first("is_kept").over(by_url),
                }
            )
            url_changes = materialize(ranked.filter("mark IS NULL").drop("mark"))

            vacancy_matches = self.postings.find(
                url_changes.select(*VACANCY_DEDUP_KEYS), days
            ).join(url_changes, [*URL_DEDUP_KEYS], "left_anti")
            candidates = vacancy_matches.unionByName(
                url_changes.filter("place = 1").drop("place")
            )
            retained_keys = (
                deduplicate_by_vacancy(candidates)
                .filter(is_relevant())
                .select(*URL_DEDUP_KEYS, lit(True).alias("survives"))
            )
            flagged = candidates.join(retained_keys, [*URL_DEDUP_KEYS], "left").fillna(
                False, ["survives"]
            )
            updates = flagged.filter("NOT is_kept <=> survives").withColumn(
                "is_kept", col("survives")
            )
            self.postings.upsert(updates.drop("survives"), days)

    def read(self) -> DataFrame:
        return self.postings.read().filter("is_kept").drop("is_kept")


class CurrentPostings(SightingStreamJob):
    """Maintain one row per URL with its latest values by run date, regardless of arrival order."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.postings = KeyedTable(
            spark, f"{output_dir}/postings", CURRENT_SCHEMA, ["url"]
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        latest_record = min_by(
            struct("row_id", *CURRENT_FIELDS), struct(-unix_date("run_date"), "row_id")
        )
        return (
            stream.filter(col("url") != "")
            .fillna("")
            .groupBy("url")
            .agg(
                latest_record.alias("newest"),
                F.min("run_date").alias("first_seen"),
                F.max("run_date").alias("last_seen"),
                count("*").alias("sightings"),
            )
            .select("url", "newest.*", "first_seen", "last_seen", "sightings")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.postings.upsert(batch)

    def read(self) -> DataFrame:
        return self.postings.read()


class ListingSpells(SightingStreamJob):
    """Sessionize each URL into listing periods (spells), treating gaps of up to ``max_gap_days`` as outages.

    The state holds each URL's distinct dates, so a late row can extend a period or merge two. Whether a
    period is closed depends on the latest date across all URLs and is computed at read time, which avoids
    rewriting every URL each day.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, max_gap_days: int = MAX_GAP_DAYS
    ):
        super().__init__(spark, output_dir)
        self.max_gap_days = max_gap_days
        self.spells = KeyedTable(spark, f"{output_dir}/spells", SPELLS_SCHEMA, ["url"])

    def changes(self, stream: DataFrame) -> DataFrame:
        # Rows without a URL have no listing periods, but they still advance the latest collection date.
        return stream.groupBy(or_empty("url").alias("url")).agg(
            collect_set("run_date").alias("days")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        by_day = Window.partitionBy("url").orderBy("day")
        periods = (
            batch.select("url", explode("days").alias("day"))
            .withColumn(
                "after_gap",
                datediff("day", lag("day").over(by_day)) > self.max_gap_days,
            )
            .withColumn("spell_no", count_if("after_gap").over(by_day))
            .groupBy("url", "spell_no")
            .agg(
                F.min("day").alias("first_seen"),
                F.max("day").alias("last_seen"),
                count("*").alias("days_seen"),
            )
            .groupBy("url")
            .agg(
                F.max("last_seen").alias("last_sighted"),
                collect_list(struct("first_seen", "last_seen", "days_seen")).alias(
                    "spells"
                ),
            )
        )
        self.spells.upsert(periods)

    def read(self) -> DataFrame:
        urls = self.spells.read()
        latest_date = urls.agg(F.max("last_sighted")).scalar()
        periods = urls.filter(col("url") != "").select("url", inline("spells"))
        return periods.withColumn(
            "closed", datediff(latest_date, "last_seen") > self.max_gap_days
        )
