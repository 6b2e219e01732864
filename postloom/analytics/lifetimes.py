"""Posting lifetime and application deadline statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    max_by,
    min_by,
    product,
    substring,
    when,
)

from postloom.functions.deadlines import real_date
from postloom.functions.text import or_empty
from postloom.model import ALL_SITES
from postloom.operators.calendar import Calendar

DAYS_LEFT_PERCENTILES = (10, 50, 90)


def estimate_survival_curves(snapshots: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of postings still listed at each age, per industry.

    URLs in the first snapshot are excluded because their start date is unknown. URLs in the last snapshot
    are right-censored: they count as at risk up to their age, but not as closed.
    """
    lifetimes = (
        snapshots.filter(col("url") != "")
        .groupBy("url")
        .agg(
            min_by(or_empty("industry"), "snapshot_date").alias("industry"),
            F.min("snapshot_date").alias("first_seen"),
            calendar.following(F.max("snapshot_date")).alias("closed_on"),
        )
        .filter(col("first_seen") > calendar.first())
    )
    age_days = datediff(coalesce("closed_on", calendar.last()), "first_seen")
    counts_by_age = lifetimes.groupBy("industry", age_days.alias("age_days")).agg(
        count("closed_on").alias("closed"),
        count_if(col("closed_on").isNull()).alias("still_open"),
    )
    industry_window = Window.partitionBy("industry")
    at_risk = F.sum(col("closed") + col("still_open")).over(
        industry_window.orderBy(desc("age_days"))
    )
    survival = product(1 - col("closed") / col("at_risk")).over(
        industry_window.orderBy("age_days")
    )
    return counts_by_age.withColumn("at_risk", at_risk).select(
        "industry",
        "age_days",
        "at_risk",
        "closed",
        "still_open",
        survival.alias("survival"),
    )


def deadline_outcomes(snapshots: DataFrame, calendar: Calendar) -> DataFrame:
    """Summarize the reliability of posting deadlines per site.

    ``closed`` counts delisted URLs that ever had a deadline date. Of these, ``closed_early`` were delisted on
    or before their last deadline, by ``mean_days_lost`` days on average (deadline day included), ``overstayed``
    were still listed after it, and ``extended`` had a last deadline later than their first.
    """
    snapshot_date_if_dated = when(col("due").isNotNull(), col("snapshot_date"))
    closed_postings = (
        snapshots.filter(col("url") != "")
        .withColumn("due", _parse_deadline_date())
        .groupBy("source", "url")
        .agg(
            min_by("due", snapshot_date_if_dated).alias("first_due"),
            max_by("due", snapshot_date_if_dated).alias("last_due"),
            F.max("snapshot_date").alias("last_seen"),
        )
        .filter(col("last_due").isNotNull() & (col("last_seen") < calendar.last()))
    )
    days_lost = datediff("last_due", calendar.following("last_seen")) + 1
    return closed_postings.groupBy("source").agg(
        count("*").alias("closed"),
        count_if(days_lost > 0).alias("closed_early"),
        avg(when(days_lost > 0, days_lost)).alias("mean_days_lost"),
        count_if(col("last_seen") > col("last_due")).alias("overstayed"),
        count_if(col("last_due") > col("first_due")).alias("extended"),
    )


def compute_days_left_percentiles(source_rows: DataFrame) -> DataFrame:
    """Compute daily percentiles of the days until the deadline date, per site and across all sites.

    ``days_left`` has low cardinality, so value counts are both exact and smaller than a quantile sketch.
    """
    days_left = datediff(_parse_deadline_date(), "run_date")
    counts = (
        source_rows.withColumn("days_left", days_left)
        .groupBy("run_date", "source", "days_left")
        .agg(count("days_left").alias("dated_rows"))
        .filter(col("dated_rows") > 0)
        .withColumn("source", explode(array("source", lit(ALL_SITES))))
    )
    window = Window.partitionBy("run_date", "source")
    cumulative_percent = (
        100
        * F.sum("dated_rows").over(window.orderBy("days_left"))
        / F.sum("dated_rows").over(window)
    )
    return (
        counts.withColumn("percent_reached", cumulative_percent)
        .groupBy("run_date", "source")
        .agg(
            F.sum("dated_rows").alias("dated_rows"),
            *(
                F.min(
                    when(col("percent_reached") >= percentile, col("days_left"))
                ).alias(f"p{percentile}")
                for percentile in DAYS_LEFT_PERCENTILES
            ),
        )
    )


def _parse_deadline_date() -> Column:
    return real_date(substring("deadline", 1, 10))
