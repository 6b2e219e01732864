"""Job market statistics by site, industry, location, experience and salary."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    get,
    grouping_id,
    lit,
    map_from_entries,
    percentile,
    regexp_substr,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from postloom.functions.experience import parse_numeric_years, parse_whole_years
from postloom.functions.salary import yearly_pay
from postloom.functions.skills import normalize_skill_set
from postloom.functions.text import or_empty
from postloom.operators.distribution import salted_join
from postloom.operators.frames import create_single_column_df
from postloom.operators.periods import WHOLE_TABLE, Periods
from postloom.operators.ranking import copies
from postloom.storage.scratch import materialize

# Pay is only compared between postings that match on these columns.
PEER_GROUP_KEYS = ["industry", "years"]


def posting_count(postings: DataFrame, periods: Periods = WHOLE_TABLE) -> Column:
    """Return the posting count as a scalar subquery for use in row-level expressions."""
    return coalesce(periods.value(postings, F.sum(copies(postings))), lit(0))


def count_by_source_industry(
    postings: DataFrame, periods: Periods = WHOLE_TABLE
) -> DataFrame:
    """Compute posting counts and shares overall, by site, by industry and by both."""
    keys = periods.keys
    count_expr = F.sum(copies(postings))
    pair_counts = (
        postings.fillna("")
        .groupBy(*keys, "source", "industry")
        .agg(count_expr.alias("count"))
    )
    breakdown = array(*map(lit, ("both", "source", "industry")))[
        grouping_id().cast("int")
    ]
    grouping_sets = [
        [*keys, "source", "industry"],
        [*keys, "source"],
        [*keys, "industry"],
    ]
    subtotals = pair_counts.groupingSets(
        grouping_sets, *keys, "source", "industry"
    ).agg(breakdown.alias("breakdown"), F.sum("count").alias("postings"))
    total = (
        periods.summarise(postings, count_expr.alias("postings"))
        .fillna(0)
        .withColumn("breakdown", lit("total"))
    )
    share = try_divide("postings", posting_count(postings, periods))
    return (
        subtotals.unionByName(total, allowMissingColumns=True)
        .fillna("")
        .select(
            *keys, "breakdown", "source", "industry", "postings", share.alias("share")
        )
    )


def top_locations(
    postings: DataFrame, limit: int = 15, periods: Periods = WHOLE_TABLE
) -> DataFrame:
    """Return the locations with the most postings, without normalizing the location text."""
    return periods.most_frequent(postings.fillna(""), "location", "postings", limit)


def regional_demand(postings: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Count postings per region and industry, ignoring any district or street in the location.

    The region is the first one found in the location, or empty if none matches. ``share`` is the industry's
    share of the region's postings; a ``concentration`` above 1 means it exceeds the industry's overall share.
    """
    region_pattern = "|".join(
        map(re.escape, sorted(filter(None, regions), key=len, reverse=True))
    )
    region = or_empty(regexp_substr("location", lit(region_pattern))).alias("region")
    counts = postings.groupBy(region, or_empty("industry").alias("industry")).agg(
        F.count("*").alias("postings")
    )
    region_totals = counts.groupBy("region").agg(F.sum("postings").alias("size"))
    region_totals_map = region_totals.agg(
        map_from_entries(collect_list(struct("region", "size")))
    ).scalar()
    market_share = F.sum("postings").over(Window.partitionBy("industry")) / col(
        "market_size"
    )
    return (
        counts.withColumns(
            {"region_sizes": region_totals_map, "market_size": posting_count(postings)}
        )
        .withColumn(
            "share", col("postings") / element_at("region_sizes", col("region"))
        )
        .select(
            "region",
            "industry",
            "postings",
            "share",
            (col("share") / market_share).alias("concentration"),
        )
    )


def experience_summary(
    postings: DataFrame, periods: Periods = WHOLE_TABLE
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, range and exact quartiles of required experience years."""
    counts = _count_by_experience_years(postings, periods)
    years = col("years")
    weight = col("postings")
    mean = F.sum(years * weight) / F.sum(weight)
    sum_of_squares = F.sum((years - col("mean")) ** 2 * weight)
    summary = periods.summarise(
        counts.withColumn("mean", periods.value(counts, mean)),
        F.sum(weight).alias("postings"),
        mean.alias("mean_years"),
        sqrt(try_divide(sum_of_squares, F.sum(weight) - 1)).alias("std_years"),
        F.min(years).alias("min_years"),
        F.max(years).alias("max_years"),
        percentile(years, [0.25, 0.5, 0.75], weight).alias("quartiles"),
    )
    return summary.select(
        *periods.keys,
        zeroifnull("postings").alias("postings"),
        "mean_years",
        "std_years",
        "min_years",
        *(
            get("quartiles", index).alias(name)
            for index, name in enumerate(("p25", "p50", "p75"))
        ),
        "max_years",
    )


def experience_histogram(
    postings: DataFrame, bins: int = 10, periods: Periods = WHOLE_TABLE
) -> DataFrame:
    """Count postings in equal-width bins over the range of required years; the last bin includes its upper edge."""
    keys = periods.keys
    counts = _count_by_experience_years(postings, periods)
    edges = periods.value(counts, _bin_edges(F.min("years"), F.max("years"), bins))
    bin_no = size(
        F.filter(
            F.slice("edges", 1, bins), lambda lower_edge: lower_edge <= col("years")
        )
    )
    binned_counts = counts.withColumn("edges", edges).select(
        *keys, bin_no.alias("bin_no"), "postings"
    )
    all_bins = periods.repeat(
        create_single_column_df(
            postings.sparkSession, "bin_no", range(1, bins + 1), "int"
        )
    )
    return (
        binned_counts.unionByName(all_bins.withColumn("postings", lit(0)))
        .groupBy(*keys, "bin_no")
        .agg(F.sum("postings").alias("postings"))
        .withColumns(
            {
                "bin_from": get(edges, col("bin_no") - 1),
                "bin_to": get(edges, col("bin_no")),
            }
        )
        .filter(col("bin_from").isNotNull())
        .select(*keys, "bin_no", "bin_from", "bin_to", "postings")
    )


def salary_benchmarks(postings: DataFrame) -> DataFrame:
    """Compute the mean and exact median of disclosed annual pay per industry and whole years of experience.

    The median is computed from value counts, so memory use does not grow with the number of postings.
    """
    pay_counts = _with_pay(postings).groupBy(*PEER_GROUP_KEYS, "pay").count()
    count = col("count")
    disclosed_count = F.sum(when(col("pay").isNotNull(), count).otherwise(0))
    return pay_counts.groupBy(*PEER_GROUP_KEYS).agg(
        F.sum(count).alias("postings"),
        disclosed_count.alias("disclosed"),
        try_divide(F.sum(col("pay").cast("double") * count), disclosed_count).alias(
            "mean_pay"
        ),
        percentile("pay", 0.5, count).alias("median_pay"),
    )


def skill_pay_premiums(postings: DataFrame) -> DataFrame:
    """Compare the disclosed pay of postings that require each skill with the pay of their peer groups.

    ``peer_pay`` is what the same postings would offer at the mean for their industry and years of
    experience. This baseline prevents a skill from showing a premium just because senior jobs list it.
    """
    pay_rows = (
        _with_pay(postings)
        .filter(col("pay").isNotNull())
        .select(*PEER_GROUP_KEYS, "pay", "skills")
    )
    disclosed_pay = materialize(pay_rows, "disclosed-pay")
    peer_pay = disclosed_pay.groupBy(*PEER_GROUP_KEYS).agg(avg("pay").alias("peer_pay"))
    skill_pay = (
        disclosed_pay.withColumn("skill", explode(normalize_skill_set("skills")))
        .groupBy(*PEER_GROUP_KEYS, "skill")
        .agg(F.count("*").alias("postings"), avg("pay").alias("mean_pay"))
    )

    def weighted_mean(mean_col: str) -> Column:
        return (F.sum(col(mean_col) * col("postings")) / F.sum("postings")).alias(
            mean_col
        )

    return (
        salted_join(skill_pay, peer_pay, PEER_GROUP_KEYS, spread_by="skill")
        .groupBy("skill")
        .agg(
            F.sum("postings").alias("postings"),
            weighted_mean("mean_pay"),
            weighted_mean("peer_pay"),
        )
        .withColumn("premium", col("mean_pay") / col("peer_pay") - 1)
    )


def _with_pay(postings: DataFrame) -> DataFrame:
    return postings.withColumns(
        {
            "industry": or_empty("industry"),
            "years": parse_whole_years("experience"),
            "pay": yearly_pay("salary"),
        }
    )


def _count_by_experience_years(postings: DataFrame, periods: Periods) -> DataFrame:
    required_years = postings.select(
        *periods.keys,
        parse_numeric_years("experience").alias("years"),
        copies(postings),
    )
    non_null_count = F.sum(when(col("years").isNotNull(), copies(required_years)))
    return (
        required_years.groupBy(*periods.keys, "years")
        .agg(non_null_count.alias("postings"))
        .filter("postings > 0")
    )


def _bin_edges(min_value: Column, max_value: Column, bins: int) -> Column:
    margin = when(min_value == max_value, 0.5).otherwise(0.0)
    low, high = min_value - margin, max_value + margin
    return array(*(low + (high - low) * step / bins for step in range(bins)), high)
