"""Test streaming jobs with out-of-order input and a crash between writing a batch and committing it."""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from postloom.queries import streams
from postloom.sources.rules import RuleBook
from postloom.streaming.pages import CrawlMonitor, ListingIngest
from postloom.streaming.sightings import (
    CurrentPostings,
    ListingSpells,
    StreamingDailyMerge,
    NewPostingAlerts,
)
from tests import brute_force
from tests.awkward import RUN_DAYS
from tests.support import (
    assert_same_rows,
    make_df,
    collect_dicts,
    make_rule_book,
    sql_records,
    read_input_rows,
    collect_tuples,
)


def ingest_rows(job, rows):
    """Append rows to the job's input directory and run the job to completion."""
    make_df(job.spark, job.input_table, rows).write.parquet(
        f"{job.output_dir}/inbox", "append"
    )
    job.start(f"{job.output_dir}/inbox").awaitTermination()


def run_with_crash_recovery(job, data_dir, monkeypatch, in_order=False):
    """Ingest a table in two halves, simulating a crash so that the second half is written again on restart."""
    rows = read_input_rows(data_dir, job.input_table)
    if not in_order:
        Random(1).shuffle(rows)
    ingest_rows(job, rows[: len(rows) // 2])
    original_store = job.store

    def store_and_crash(batch, batch_id):
        original_store(batch, batch_id)
        raise TimeoutError("provoked by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="provoked"
    ):
        patch.setattr(job, "store", store_and_crash)
        ingest_rows(job, rows[len(rows) // 2 :])
    job.start(f"{job.output_dir}/inbox").awaitTermination()
    return job.read()


@pytest.mark.parametrize(
    "kind, statement",
    [
        pytest.param(CrawlMonitor, streams.STREAM_CRAWL_MONITOR_SQL, id="monitor"),
        pytest.param(
            CurrentPostings, streams.STREAM_CURRENT_POSTINGS_SQL, id="current"
        ),
        pytest.param(ListingSpells, streams.STREAM_LISTING_SPELLS_SQL, id="spells"),
    ],
)
def test_results_are_unaffected_by_arrival_order_and_crashes(
    spark, awkward_dir, tmp_path, monkeypatch, kind, statement
):
    result = run_with_crash_recovery(
        kind(spark, str(tmp_path)), awkward_dir, monkeypatch
    )
    assert_same_rows(collect_dicts(result), sql_records(statement, awkward_dir))


def test_streaming_merge_converges_to_daily_batch_merge(
    spark, awkward_dir, tmp_path, monkeypatch
):
    result = run_with_crash_recovery(
        StreamingDailyMerge(spark, str(tmp_path), RuleBook.read(spark, awkward_dir)),
        awkward_dir,
        monkeypatch,
    )
    assert_same_rows(
        collect_dicts(result), sql_records(streams.STREAM_DAILY_MERGE_SQL, awkward_dir)
    )


def test_crash_recovery_does_not_duplicate_alerts(
    spark, awkward_dir, tmp_path, monkeypatch
):
    alerts = NewPostingAlerts(spark, str(tmp_path))
    alerts.mark_known(
        make_df(
            spark,
            "posting_snapshots",
            read_input_rows(awkward_dir, "posting_snapshots"),
        )
    )
    result = run_with_crash_recovery(alerts, awkward_dir, monkeypatch, in_order=True)
    assert_same_rows(
        collect_dicts(result),
        sql_records(streams.STREAM_NEW_POSTING_ALERTS_SQL, awkward_dir),
    )


def test_listings_and_quarantined_pages_are_stored_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    ingest = ListingIngest(spark, str(tmp_path))
    result = run_with_crash_recovery(ingest, awkward_dir, monkeypatch)
    expected = [
        {name: row[name] for name in result.columns}
        for row in brute_force.listings(awkward_dir)
    ]
    assert_same_rows(collect_dicts(result), expected)
    quarantined_ids = [
        fetch_id for (fetch_id,) in collect_tuples(ingest.quarantine.read(), "fetch_id")
    ]
    failed_ids = {
        page["fetch_id"]
        for page in read_input_rows(awkward_dir, "list_pages")
        if page["http_status"] != 200
    }
    assert len(quarantined_ids) == len(set(quarantined_ids)) and failed_ids < set(
        quarantined_ids
    )


def test_late_row_replaces_posting_and_restores_duplicate_without_rewriting_other_partitions(
    spark, tmp_path
):
    def make_row(row_id, source, url, title, day=RUN_DAYS[0]):
        return {
            "row_id": row_id,
            "source": source,
            "url": url,
            "title": title,
            "skills": "SQL",
            "run_date": day,
        }

    merge = StreamingDailyMerge(spark, str(tmp_path), make_rule_book(spark))
    ingest_rows(
        merge,
        [
            make_row(1, "site2", "a", "A"),
            make_row(2, "site3", "b", "A"),
            make_row(3, "site1", "c", "C", RUN_DAYS[1]),
        ],
    )
    assert collect_tuples(merge.read(), "row_id") == [(1,), (3,)]
    other_partition = merge.postings.folders()[RUN_DAYS[1]]
    ingest_rows(merge, [make_row(4, "site1", "a", "retitled")])
    assert collect_tuples(merge.read(), "row_id") == [(2,), (3,), (4,)]
    assert merge.postings.folders()[RUN_DAYS[1]] == other_partition


def test_single_row_batch_writes_only_changed_postings(spark, tmp_path):
    initial_rows = [
        {"source": "site2", "url": f"u{i}", "title": f"t{i // 2}"} for i in range(2000)
    ]
    merge = StreamingDailyMerge(spark, str(tmp_path), make_rule_book(spark))
    ingest_rows(merge, initial_rows)
    ingest_rows(
        merge,
        [
            {
                "row_id": 9999,
                "source": "site1",
                "url": "u0",
                "title": "t1",
                "skills": "SQL",
            }
        ],
    )
    written = collect_tuples(
        spark.read.parquet(merge.postings.latest()), "url", "is_kept"
    )
    assert written == [("u0", True), ("u1", True), ("u2", False)]
    assert merge.read().count() == 1000
