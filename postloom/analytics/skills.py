"""Skill demand: overall frequency, industry breakdowns, co-occurrence and trends."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    inline,
    lag,
    lower,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from postloom.analytics.market import posting_count
from postloom.functions.expressions import nested_literal, percentage
from postloom.functions.skills import parse_valid_skills, normalize_skill_set
from postloom.functions.text import or_empty
from postloom.model import COMMERCE, FINANCE, IT_PLATFORM, MEDIA
from postloom.operators.distribution import LookupTable, get_parallelism
from postloom.operators.frames import create_single_column_df, with_materialized_column
from postloom.operators.nearest_sets import find_nearest_sets
from postloom.operators.periods import WHOLE_TABLE, Periods
from postloom.operators.ranking import copies, most_frequent_per_group
from postloom.storage.scratch import materialize

# Industries (keyed by output column name) and skills compared in the market report.
MAIN_INDUSTRIES = {
    "finance": FINANCE,
    "commerce": COMMERCE,
    "it_platform": IT_PLATFORM,
    "media": MEDIA,
}
KEY_SKILLS = (
    "SQL",
    "Python",
    "통계",
    "Tableau",
    "A/B",
    "KPI",
    "Power BI",
    "ETL",
    "퍼널",
    "GA4",
)


def skill_frequency(
    postings: DataFrame, limit: int = 10, periods: Periods = WHOLE_TABLE
) -> DataFrame:
    """Return the most mentioned skills, with their mentions as a percentage of all postings."""
    top_skills = periods.most_frequent(
        _explode_skill_mentions(postings, periods), "skill", "mentions", limit
    )
    return top_skills.withColumn(
        "ratio", percentage("mentions", posting_count(postings, periods))
    )


def top_skills_by_industry(
    postings: DataFrame, limit: int = 5, periods: Periods = WHOLE_TABLE
) -> DataFrame:
    """Return the most mentioned skills in each industry."""
    return most_frequent_per_group(
        _explode_skill_mentions(postings, periods),
        [*periods.keys, "industry"],
        "skill",
        "mentions",
        limit,
    )


def build_skill_matrix(
    postings: DataFrame,
    industries: Sequence[str] = tuple(MAIN_INDUSTRIES.values()),
    skills: Sequence[str] = KEY_SKILLS,
    periods: Periods = WHOLE_TABLE,
) -> DataFrame:
    """Count postings per industry and skill by substring match on the skills text, so MySQL counts as SQL."""
    industry_postings = postings.filter(col("industry").isin(*industries)).withColumn(
        "skills", lower("skills")
    )
    skill_count_exprs = (
        F.sum(when(col("skills").contains(skill.lower()), copies(postings)))
        for skill in skills
    )
    keys = [*periods.keys, "industry"]
    counts = industry_postings.groupBy(*keys).agg(
        F.sum(copies(postings)).alias("industry_postings"),
        array(*skill_count_exprs).alias("asking"),
    )
    return (
        periods.repeat(
            create_single_column_df(postings.sparkSession, "industry", industries)
        )
        .join(counts, keys, "left")
        .select(
            "*",
            posexplode(nested_literal(skills, "array<string>")).alias("index", "skill"),
        )
        .withColumn("postings", zeroifnull(get("asking", "index")))
        .select(
            *keys,
            "skill",
            "postings",
            percentage("postings", "industry_postings").alias("ratio"),
        )
    )


def skill_pivot(
    matrix: DataFrame,
    industries: Mapping[str, str] = MAIN_INDUSTRIES,
    periods: Periods = WHOLE_TABLE,
) -> DataFrame:
    """Pivot the ratios from ``build_skill_matrix`` to one column per industry."""
    return pivot_industries(matrix, [*periods.keys, "skill"], "ratio", industries)


def pivot_industries(
    df: DataFrame, keys: Sequence[str], value_col: str, industries: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and pivot ``value_col`` by industry, using the column names in ``industries``."""
    pivoted = (
        df.groupBy(*keys)
        .pivot("industry", list(industries.values()))
        .agg(first(value_col))
    )
    return pivoted.toDF(*keys, *industries)


def compute_skill_cooccurrence(postings: DataFrame) -> DataFrame:
    """Compute the posting count and lift for each pair of skills that appear in the same posting.

    Identical skill lists are aggregated first, so pairs are generated once per list rather than per posting.
    """
    sorted_skills = sort_array(array_distinct(parse_valid_skills("skills")))
    skill_list_counts = materialize(
        postings.groupBy(sorted_skills.alias("skills")).count(), "skill-lists"
    ).filter(size("skills") > 0)
    exploded_skills = skill_list_counts.select(
        "*", posexplode("skills").alias("index", "skill_a")
    )
    skill_counts = LookupTable(
        exploded_skills.groupBy(col("skill_a").alias("skill")).agg(
            F.sum("count").alias("holders")
        )
    )
    remaining_skills = F.slice("skills", col("index") + 2, size("skills"))
    pairs = (
        exploded_skills.withColumn("skill_b", explode(remaining_skills))
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("count").alias("postings"))
    )
    total_with_skills = skill_list_counts.agg(F.sum("count").cast("double")).scalar()
    lift = (
        col("postings")
        * total_with_skills
        / (col("postings_a").cast("double") * col("postings_b"))
    )
    for side, other_side in ("ab", "ba"):
        pairs = skill_counts.join(
            pairs.withColumn("skill", col(f"skill_{side}")),
            ["skill"],
            f"skill_{other_side}",
        )
        pairs = pairs.withColumnRenamed("holders", f"postings_{side}")
    return pairs.select(
        "skill_a", "skill_b", "postings", "postings_a", "postings_b", lift.alias("lift")
    )


def mine_frequent_skill_sets(
    postings: DataFrame, min_support: float = 0.005, min_postings: int = 2
) -> DataFrame:
    """Mine frequent skill sets with parallel FP-growth. Support is relative to the postings that list skills."""
    skill_sets = with_materialized_column(
        postings, "items", normalize_skill_set("skills")
    ).filter(size("items") > 0)
    baskets = materialize(skill_sets.select("items"), "baskets")
    basket_count = baskets.count()
    min_count = max(min_postings, math.ceil(Fraction(str(min_support)) * basket_count))
    # FPGrowth takes a fraction; subtract 0.5 so that its rounding cannot push the threshold above min_count.
    fp_growth = FPGrowth(
        minSupport=min(1.0, (min_count - 0.5) / max(basket_count, 1)),
        numPartitions=get_parallelism(baskets),
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(col("freq") >= min_count)
        .select(
            array_join(sort_array("items"), ", ").alias("skill_set"),
            size("items").alias("set_size"),
            col("freq").alias("postings"),
            (col("freq") / basket_count).alias("support"),
        )
    )


def find_similar_postings(postings: DataFrame, limit: int = 3) -> DataFrame:
    """Find each posting's nearest neighbors within its industry by skill set similarity."""
    skill_sets = postings.select(
        "row_id",
        or_empty("industry").alias("block"),
        normalize_skill_set("skills").alias("items"),
    )
    return find_nearest_sets(skill_sets, limit)


def skill_trend(snapshots: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute each skill's share per snapshot, its change from the previous snapshot, and its rolling share."""
    skill_mentions = snapshots.select(
        "snapshot_date",
        explode(array_distinct(parse_valid_skills("skills"))).alias("skill"),
    )
    skill_time_series = (
        skill_mentions.groupBy("skill", "snapshot_date")
        .count()
        .groupBy("skill")
        .agg(
            map_from_entries(collect_list(struct("snapshot_date", "count"))).alias(
                "postings_on"
            )
        )
    )
    snapshot_totals = snapshots.groupBy("snapshot_date").agg(count("*").alias("size"))
    snapshot_totals_array = snapshot_totals.agg(
        collect_list(struct("snapshot_date", "size"))
    ).scalar()
    skill_window = Window.partitionBy("skill").orderBy(unix_date("snapshot_date"))
    rolling_window = skill_window.rangeBetween(1 - window_days, 0)
    return (
        skill_time_series.withColumn("days", snapshot_totals_array)
        .select("skill", "postings_on", inline("days"))
        .withColumn(
            "postings", zeroifnull(try_element_at("postings_on", "snapshot_date"))
        )
        .withColumn("share", col("postings") / col("size"))
        .select(
            "snapshot_date",
            "skill",
            "postings",
            "share",
            (col("share") - lag("share").over(skill_window)).alias("share_change"),
            (
                F.sum("postings").over(rolling_window)
                / F.sum("size").over(rolling_window)
            ).alias("week_share"),
        )
    )


def _explode_skill_mentions(postings: DataFrame, periods: Periods) -> DataFrame:
    skill = explode(parse_valid_skills("skills")).alias("skill")
    return postings.select(
        *periods.keys, or_empty("industry").alias("industry"), skill, copies(postings)
    )
