"""Test the optimizations that core operators rely on at scale: scan pruning, minimal shuffles and skew handling."""

import re
from datetime import timedelta
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col, count, count_if, spark_partition_id, when

from postloom.operators.calendar import Calendar
from postloom.operators.distribution import salted_join, with_group_size
from postloom.operators.duplicates import explain_duplicates, deduplicate_by_url
from postloom.operators.enrichment import merge_postings
from postloom.operators.overlap_join import generate_candidate_pairs, build_ordered_sets
from postloom.operators.rarity import hash_set_items, rank_items_by_rarity
from postloom.operators.snapshots import closed_postings
from postloom.plans.landing import split_valid_and_quarantined
from postloom.plans.report import MarketReport
from postloom.plans.site_tables import (
    DETAIL_TABLES,
    PARSERS,
    SITES_REQUIRING_IDS,
    SiteTable,
)
from postloom.queries.merge import late_delivery_reruns
from postloom.sources.rules import RuleBook
from postloom.sources.tables import read_table
from postloom.storage.tables import DatePartitionedTable
from tests.awkward import RUN_DAYS, SNAPSHOT_DAYS
from tests.support import DAY, TIMESTAMP, collect_tuples, write_tables

PARTITIONS = 16


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large tables by disabling automatic broadcast joins and AQE."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", PARTITIONS)
    return session


@pytest.fixture
def steps(capsys):
    """Return a helper that extracts the descriptions of physical plan nodes whose names match a pattern."""

    def find_plan_nodes(df, pattern):
        df.explain("formatted")
        return re.findall(
            rf"(?ms)^\(\d+\) (?:{pattern}).*?\n\n", capsys.readouterr().out
        )

    return find_plan_nodes


def test_daily_merge_pushes_down_date_filter_and_shuffles_descriptions_once(
    large, awkward_dir, steps
):
    df = read_table(large, awkward_dir, "source_postings").filter(
        col("run_date") == RUN_DAYS[0]
    )
    merged = merge_postings(df, RuleBook.read(large, awkward_dir))
    scans = steps(merged, "Scan parquet")
    assert all(f"EqualTo(run_date,{RUN_DAYS[0]})" in scan for scan in scans)
    assert sum("description" in scan for scan in scans) == 1
    assert sum("description" in shuffle for shuffle in steps(merged, "Exchange")) == 1
    assert not steps(merged, r"\w*(?:Python|Arrow|Cartesian|NestedLoop)")


def test_daily_merge_rerun_does_not_shuffle_descriptions(
    large, tmp_path, steps, monkeypatch
):
    on_time = {"url": "a", "title": "a", "skills": "SQL"}
    late = {
        "url": "b",
        "title": "b",
        "skills": "SQL",
        "landed_at": TIMESTAMP + timedelta(days=1),
    }
    previous = {"snapshot_date": DAY - timedelta(days=1), "url": "a"}
    data_dir = write_tables(
        tmp_path, source_postings=[on_time, on_time, late], posting_snapshots=[previous]
    )
    original_replace = DatePartitionedTable.replace
    written = []

    def replace_and_capture(table, rows, days):
        written.append(rows)
        original_replace(table, rows, days)

    monkeypatch.setattr(DatePartitionedTable, "replace", replace_and_capture)
    assert collect_tuples(
        late_delivery_reruns(large, data_dir), "total", "total_jobs", "new_jobs"
    ) == [(2, 1, 0), (3, 2, 1)]
    assert [
        sum("description" in shuffle for shuffle in steps(df, "Exchange"))
        for df in written
    ] == [0] * 6


@pytest.mark.parametrize("site", PARSERS)
def test_page_parsing_pushes_down_filters_and_avoids_shuffles_and_udfs(
    large, awkward_dir, steps, site
):
    listings = PARSERS[site].listings(read_table(large, awkward_dir, "list_pages"))
    (scan,) = steps(listings, "Scan parquet")
    assert f"EqualTo(source,{site})" in scan and "EqualTo(http_status,200)" in scan
    assert not steps(listings, r"\w*(?:Exchange|Python|Arrow)")


@pytest.mark.parametrize("site", SITES_REQUIRING_IDS)
def test_site_quarantine_scans_each_landed_table_once(
    large, awkward_dir, tmp_path, steps, monkeypatch, site
):
    table = SiteTable(large, str(tmp_path), site)
    written = {}
    monkeypatch.setattr(
        DatePartitionedTable,
        "replace",
        lambda target, rows, days: written.update({target: rows}),
    )
    table.build(awkward_dir, RUN_DAYS, RuleBook.read(large, awkward_dir))
    assert len(steps(written[table.quarantine], "Scan parquet")) == 1 + (
        site in DETAIL_TABLES
    )


def test_key_comparisons_prune_description_column(large, awkward_dir, steps):
    closed = closed_postings(
        read_table(large, awkward_dir, "posting_snapshots"), Calendar(SNAPSHOT_DAYS)
    )
    for result in (
        closed,
        explain_duplicates(read_table(large, awkward_dir, "source_postings")),
    ):
        scans = steps(result, "Scan parquet")
        assert scans and not any("description" in scan for scan in scans)


def test_url_duplicates_are_dropped_before_shuffle(large, awkward_dir, steps):
    deduplicated = deduplicate_by_url(read_table(large, awkward_dir, "source_postings"))
    assert "Partial" in steps(deduplicated, "WindowGroupLimit|Exchange")[0]


def test_partitions_stay_balanced_with_skewed_key(large):
    df = large.range(30_000).withColumn(
        "key", when(col("id") < 10_000, -1).otherwise(col("id"))
    )
    lookup_df = df.select("key").distinct()
    for result in (
        salted_join(df, lookup_df, ["key"], "id"),
        with_group_size(df, ["key"], "size", "id"),
    ):
        rows_per_task = [
            row["count"]
            for row in result.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(rows_per_task) == 30_000
        assert max(rows_per_task) < 1.5 * 30_000 / PARTITIONS


def test_market_report_scans_postings_twice(spark, awkward_dir, tmp_path):
    postings = read_table(spark, awkward_dir, "market_postings")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    report = MarketReport(spark, str(tmp_path))
    report.publish(
        postings.mapInArrow(count_rows, postings.schema),
        RuleBook.read(spark, awkward_dir),
    )
    assert rows_read.value == 2 * postings.count()


def test_validation_does_not_partition_by_body_or_revalidate_on_write(
    large, awkward_dir, steps
):
    for df in split_valid_and_quarantined(
        read_table(large, awkward_dir, "list_pages"), "list_pages"
    ).values():
        assert not any(
            re.search(r"partitioning\([^)]*body", shuffle)
            for shuffle in steps(df, "Exchange")
        )
        assert not any("json" in node for node in steps(df, "Filter|Project"))


def test_large_sets_with_uniform_item_frequency_generate_few_candidate_pairs(spark):
    rng, num_sets = Random(1), 2000
    rows = [
        (set_id, "", rng.sample(range(43), rng.randint(10, 15)))
        for set_id in range(num_sets)
    ]
    sets = hash_set_items(
        spark.createDataFrame(rows, "set_id long, block string, items array<int>")
    )
    ordered = build_ordered_sets(sets, rank_items_by_rarity(sets))
    candidates = generate_candidate_pairs(
        ordered, ordered, product(range(10, 16), repeat=2), 0.6
    ).filter("set_id <> other_id")
    num_candidates, num_comparisons = candidates.agg(
        count("*"), count_if("may_match")
    ).first()
    assert num_candidates < 0.15 * num_sets**2 and num_comparisons < 0.005 * num_sets**2
