"""Distinct posting and employer counts over any period, computed from daily summaries instead of raw rows.

The summaries are theta sketches: exact up to 16,384 values and accurate to about 1% beyond that. They
are mergeable, and the result is unaffected by row order or duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    lit,
    nullif,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from postloom.model import ALL_SITES

LOG2_SKETCH_SIZE = 14
DISTINCT_COUNT_COLUMNS = {"postings": "url", "companies": "company"}
SUMMARY_SCHEMA = (
    "run_date date, source string, sightings bigint, postings binary, companies binary"
)


def build_daily_summaries(source_rows: DataFrame) -> DataFrame:
    """Build one mergeable summary per day and site."""
    return source_rows.groupBy("run_date", "source").agg(
        count("*").alias("sightings"),
        *(
            theta_sketch_agg(nullif(input_col, lit("")), LOG2_SKETCH_SIZE).alias(name)
            for name, input_col in DISTINCT_COUNT_COLUMNS.items()
        ),
    )


def estimate_reach_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up row counts and estimated distinct counts by day, week and full period, per site and across all sites."""
    period_start_by_grain = create_map(
        lit("day"),
        col("run_date"),
        lit("week"),
        trunc("run_date", "week"),
        lit("all"),
        col("first_date"),
    )
    return (
        summaries.withColumn("first_date", summaries.agg(F.min("run_date")).scalar())
        .select("*", explode(period_start_by_grain).alias("grain", "period_start"))
        .withColumn("source", explode(array("source", lit(ALL_SITES))))
        .groupBy("grain", "period_start", "source")
        .agg(
            F.sum("sightings").alias("sightings"),
            *(
                theta_sketch_estimate(theta_union_agg(name, LOG2_SKETCH_SIZE)).alias(
                    name
                )
                for name in DISTINCT_COUNT_COLUMNS
            ),
        )
    )
