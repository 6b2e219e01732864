"""Hiring activity by employer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    min_by,
    nullif,
    struct,
)

from postloom.functions.text import company_key
from postloom.operators.frames import with_materialized_column


def build_hiring_profiles(source_rows: DataFrame) -> DataFrame:
    """Return one row per normalized employer name with its distinct counts, active date range and peak day.

    Every distinct count includes the counted value in the shuffle key to avoid skew: a dominant
    employer's rows are spread across all tasks and only its partial aggregates are combined.
    """
    keyed_rows = with_materialized_column(
        source_rows, "company_key", company_key("company")
    )
    valid_rows = keyed_rows.filter((col("company_key") != "") & (col("url") != ""))
    name_variants = (
        valid_rows.groupBy("company_key", "company")
        .count()
        .groupBy("company_key")
        .agg(
            min_by("company", struct(-col("count"), "company")).alias("company"),
            count("*").alias("spellings"),
        )
    )
    distinct_counts = valid_rows.groupBy("company_key").agg(
        count_distinct("source").alias("sources"),
        count_distinct("url").alias("postings"),
        count_distinct(nullif("title", lit(""))).alias("titles"),
    )
    activity_stats = (
        valid_rows.groupBy("company_key", "run_date")
        .agg(count_distinct("url").alias("listed"))
        .groupBy("company_key")
        .agg(
            F.min("run_date").alias("first_seen"),
            F.max("run_date").alias("last_seen"),
            F.max("listed").alias("peak_postings"),
            min_by("run_date", struct(-col("listed"), "run_date")).alias("peak_date"),
        )
    )
    return name_variants.join(distinct_counts, "company_key").join(
        activity_stats, "company_key"
    )
