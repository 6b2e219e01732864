"""Test sketch-based estimates against exact counts."""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    format_string,
    lit,
    pmod,
    sequence,
)

from postloom.analytics.reach import build_daily_summaries, estimate_reach_by_period
from postloom.analytics.wording import find_frequent_phrases
from postloom.queries.skills import approx_top_phrases
from postloom.queries.vacancies import approx_distinct_postings
from tests.brute_force import keywords
from tests.support import DAY, read_input_rows, collect_tuples


def assert_heavy_hitters(result_df, exact_counts):
    total = exact_counts.total()
    estimates = collect_tuples(result_df)
    assert {phrase for phrase, *_ in estimates} >= {
        phrase for phrase in exact_counts if 1000 * exact_counts[phrase] >= total
    }
    for phrase, occurrences, total_phrases in estimates:
        assert total_phrases == total
        assert exact_counts[phrase] >= 0.0008 * total
        assert abs(occurrences - exact_counts[phrase]) <= 0.0002 * total


def test_frequent_phrases_are_within_error_bounds(spark, data_dir):
    stopwords = set(keywords(data_dir, "stopword"))
    exact_counts = Counter()
    for row in read_input_rows(data_dir, "source_postings"):
        words = re.findall("[가-힣a-zA-Z0-9+#]{2,}", row["description"] or "")
        exact_counts.update(
            map(" ".join, pairwise(word for word in words if word not in stopwords))
        )
    assert_heavy_hitters(approx_top_phrases(spark, data_dir), exact_counts)


def test_frequent_phrases_when_cardinality_exceeds_sketch_capacity(spark):
    n_rare = 400_000
    exact_counts = Counter({"aa hot": 200_000, "aa above": 602, "aa below": 470})
    frequent_df = spark.createDataFrame(
        list(exact_counts.items()), "description string, copies int"
    )
    postings_df = frequent_df.select(
        "description", explode(sequence(lit(1), "copies"))
    ).select("description")
    postings_df = postings_df.union(
        spark.range(n_rare).select(format_string("aa w%d", "id"))
    ).repartition(4)
    exact_counts.update(f"aa w{i}" for i in range(n_rare))
    assert_heavy_hitters(find_frequent_phrases(postings_df, stopwords=[]), exact_counts)


def test_low_cardinality_distinct_counts_are_exact(spark, data_dir):
    rows = read_input_rows(data_dir, "source_postings")
    groups = defaultdict(list)
    first_day = min(row["run_date"] for row in rows)
    for row in rows:
        day = row["run_date"]
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", first_day),
        ):
            for source in (row["source"], "all"):
                groups[*period, source].append(row)
    assert collect_tuples(approx_distinct_postings(spark, data_dir)) == sorted(
        (
            *key,
            len(group),
            *(
                len({row[name] for row in group} - {None, ""})
                for name in ("url", "company")
            ),
        )
        for key, group in groups.items()
    )


def test_high_cardinality_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    postings_df = spark.range(300_000).select(
        date_add(lit(DAY), (col("id") / 150_000).cast("int")).alias("run_date"),
        lit("site1").alias("source"),
        col("id").cast("string").alias("url"),
        pmod("id", lit(50_000)).cast("string").alias("company"),
    )

    def collect_estimates(df):
        return collect_tuples(
            estimate_reach_by_period(build_daily_summaries(df)).drop("sightings")
        )

    baseline = collect_estimates(postings_df)
    assert baseline == collect_estimates(postings_df.union(postings_df).repartition(3))
    for grain, _, _, n_postings, n_companies in baseline:
        assert abs(n_postings / (150_000 if grain == "day" else 300_000) - 1) < 0.05
        assert abs(n_companies / 50_000 - 1) < 0.05
