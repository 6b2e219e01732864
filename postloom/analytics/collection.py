"""Data collection health reports: landed volume, missing data and row counts through the merge."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    get,
    lead,
    length,
    lit,
    max_by,
    nullifzero,
    octet_length,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    unix_date,
    when,
)

from postloom.functions.deadlines import is_active
from postloom.functions.text import has_content
from postloom.model import PLACEHOLDERS, POSTING_COLUMNS, SITES
from postloom.operators.distribution import LookupTable
from postloom.operators.duplicates import deduplicate_by_url, deduplicate_by_vacancy
from postloom.operators.enrichment import is_relevant, with_skills
from postloom.sources import landed
from postloom.sources.rules import RuleBook

PROFILED_FIELDS = [name for name in POSTING_COLUMNS if name != "source"]
DIGEST_BYTES = 64
DELIVERY_KEYS = ["run_date", "source"]
NEVER_FETCHED = "never_fetched"


def summarize_fetch_outcomes(fetches: DataFrame, table: str) -> DataFrame:
    """Count fetches, late fetches and duplicate rows per day, site and outcome.

    ``fetches`` has one row per fetch in the landed table, with ``outcome`` and ``copies`` columns.
    """
    source = landed.source_column(table).alias("source")
    return fetches.groupBy(
        lit(table).alias("landed_table"), "run_date", source, "outcome"
    ).agg(
        count("*").alias("fetches"),
        count_if(_is_late("fetched_at")).alias("late_fetches"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
    )


def crawl_gaps(list_pages: DataFrame) -> DataFrame:
    """Find each search's result pages with no successful fetch, up to the last page fetched."""
    search_keys = [*DELIVERY_KEYS, "keyword"]
    pages = list_pages.groupBy(*search_keys, "page_no").agg(
        bool_or(landed.fetch_outcome("list_pages") == landed.OUTCOME_OK).alias(
            "is_good"
        ),
        (F.min("fetch_id") != F.max("fetch_id")).alias("was_retried"),
    )
    successful_pages = collect_list(when(col("is_good"), col("page_no")))
    expected_pages = when(F.max("page_no") >= 1, sequence(lit(1), F.max("page_no")))
    return pages.groupBy(*search_keys).agg(
        F.max("page_no").alias("last_page"),
        count_if("is_good").alias("good_pages"),
        count_if("was_retried").alias("retried_pages"),
        concat_ws(
            ",", array_except(expected_pages, successful_pages).cast("array<string>")
        ).alias("missing_pages"),
    )


def find_missing_details(
    listings: DataFrame, detail_fetches: DataFrame, table: str
) -> DataFrame:
    """Return listings with no successful fetch in a landed detail table, with their ``attempts`` so far.

    These postings reach the merge without a description, and most are dropped there because they mention no skill.
    """
    attempts = (
        detail_fetches.withColumn("outcome", landed.fetch_outcome(table))
        .groupBy(*landed.POSTING_KEY)
        .agg(
            bool_or(col("outcome") == landed.OUTCOME_OK).alias("has_landed"),
            count_distinct("fetch_id").alias("attempts"),
            max_by("outcome", "fetch_id").alias("last_outcome"),
        )
    )
    return (
        listings.join(attempts, landed.POSTING_KEY, "left")
        .fillna({"has_landed": False, "attempts": 0, "last_outcome": NEVER_FETCHED})
        .filter(~col("has_landed"))
        .select(
            *DELIVERY_KEYS, "posting_ref", "url", "title", "attempts", "last_outcome"
        )
    )


def check_daily_volume(source_rows: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Compare each site's row count on every calendar day with its median nonzero count in the lookback window."""
    daily_counts = source_rows.groupBy(*DELIVERY_KEYS).agg(
        count("*").alias("row_count"),
        count_if(_is_late("landed_at")).alias("late_rows"),
    )
    date_spine = (
        source_rows.agg(sequence(F.min("run_date"), F.max("run_date")).alias("days"))
        .select(explode("days").alias("run_date"))
        .withColumn("source", explode(lit(list(SITES))))
    )
    lookback_window = (
        Window.partitionBy("source")
        .orderBy(unix_date("run_date"))
        .rangeBetween(-lookback_days, -1)
    )
    recent_counts = sort_array(
        collect_list(nullifzero("row_count")).over(lookback_window)
    )
    return (
        date_spine.join(daily_counts, DELIVERY_KEYS, "left")
        .fillna(0)
        .withColumn("usual", _median_of_sorted(recent_counts))
        .withColumn("ratio", col("row_count") / col("usual"))
    )


def profile_fields(source_rows: DataFrame) -> DataFrame:
    """Compute missing, placeholder and distinct value counts and the maximum length per day, site and field.

    Long values are compared by SHA-256 digest to avoid shuffling full descriptions.
    """
    value = col("value")
    distinct_key = when(octet_length(value) < DIGEST_BYTES, value).otherwise(
        sha2(value, 256)
    )
    return (
        source_rows.unpivot(DELIVERY_KEYS, PROFILED_FIELDS, "field_name", "value")
        .withColumn("value", when(has_content(value), value))
        .groupBy(*DELIVERY_KEYS, "field_name")
        .agg(
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("missing"),
            (count_if(value.isNull()) / count("*")).alias("missing_share"),
            count_if(value.isin(*PLACEHOLDERS)).alias("placeholders"),
            count_distinct(distinct_key).alias("distinct_values"),
            F.max(length(value)).alias("max_chars"),
        )
    )


def compute_merge_funnel(source_rows: DataFrame, rules: RuleBook) -> DataFrame:
    """Count the rows remaining after each stage of the daily merge, per day and site.

    Text predicates are evaluated during the scan, so only the keys and two flags are shuffled.
    """
    flagged_rows = with_skills(source_rows, rules).withColumns(
        {"is_relevant": is_relevant(), "is_active": is_active("deadline", "run_date")}
    )
    loaded_counts = source_rows.groupBy(*DELIVERY_KEYS).agg(count("*").alias("loaded"))
    url_dedup_counts = (
        deduplicate_by_url(source_rows)
        .groupBy(*DELIVERY_KEYS)
        .agg(count("*").alias("after_url"))
    )
    later_stage_counts = (
        deduplicate_by_vacancy(deduplicate_by_url(flagged_rows))
        .groupBy(*DELIVERY_KEYS)
        .agg(
            count("*").alias("after_company_title"),
            count_if("is_relevant").alias("after_skills"),
            count_if(col("is_relevant") & col("is_active")).alias("still_active"),
        )
    )
    return (
        loaded_counts.join(url_dedup_counts, DELIVERY_KEYS, "left")
        .join(later_stage_counts, DELIVERY_KEYS, "left")
        .fillna(0)
    )


def with_stale_fallback(source_rows: DataFrame) -> DataFrame:
    """Return each run's input, forward-filling sites with no data from their most recent earlier delivery.

    ``run_date`` becomes the run that uses the row, ``collected_on`` its original date, and ``age_days`` the difference.
    """
    deliveries = source_rows.select(*DELIVERY_KEYS).distinct()
    run_dates = deliveries.agg(collect_set("run_date")).scalar()
    next_delivery_date = lead("run_date").over(
        Window.partitionBy("source").orderBy("run_date")
    )

    def is_effective_on(run_date: Column) -> Column:
        return (run_date >= col("run_date")) & coalesce(
            run_date < col("replaced_on"), lit(True)
        )

    delivery_runs = deliveries.withColumns(
        {"runs": run_dates, "replaced_on": next_delivery_date}
    ).select(
        "source",
        col("run_date").alias("collected_on"),
        explode(F.filter("runs", is_effective_on)).alias("run_date"),
    )
    collected_rows = source_rows.withColumnRenamed("run_date", "collected_on")
    effective_rows = LookupTable(delivery_runs).join(
        collected_rows, ["source", "collected_on"], spread_by="row_id"
    )
    return effective_rows.withColumn("age_days", datediff("run_date", "collected_on"))


def _is_late(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date") > col("run_date")


def _median_of_sorted(values: Column) -> Column:
    lower_index = shiftright(size(values) - 1, 1)
    upper_index = shiftright(size(values), 1)
    return (get(values, lower_index) + get(values, upper_index)) / 2
