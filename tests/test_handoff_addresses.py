"""Test the stable CSV export paths by reading them with only the Python standard library."""

import csv
from datetime import timedelta
from pathlib import Path

import pytest

from postloom.model import POSTING_COLUMNS
from postloom.plans.handoff import CsvExporter
from postloom.queries import history
from postloom.sources.tables import read_table
from postloom.storage.scratch import ensure_partitioned
from tests.support import DAY, make_df, with_row_counter, collect_tuples, write_tables

NEXT_DAY = DAY + timedelta(days=1)


@pytest.fixture
def handoff(spark, tmp_path):
    return CsvExporter(spark, f"{tmp_path}/hand off")


def publish(exporter, day, *urls):
    snapshot_df = make_df(
        exporter.spark,
        "posting_snapshots",
        [{"snapshot_date": day, "url": url} for url in urls],
    )
    exporter.publish(
        [day],
        all_jobs=snapshot_df,
        new_jobs=snapshot_df.limit(0),
        active_jobs=snapshot_df,
    )


def read_export_urls(exporter, export_name):
    urls = []
    paths = (
        Path(exporter.folder, "current", export_name, "manifest")
        .read_text()
        .splitlines()
    )
    assert paths
    for path in paths:
        with open(path.removeprefix("file:"), encoding="utf-8", newline="") as file:
            reader = csv.DictReader(file)
            assert reader.fieldnames == list(POSTING_COLUMNS)
            urls += [record["url"] for record in reader]
    return sorted(urls)


def test_republish_overwrites_current_export_but_older_date_does_not(handoff):
    publish(handoff, NEXT_DAY, "a", "b")
    publish(handoff, NEXT_DAY, "b", "c")
    publish(handoff, DAY, "old")
    assert (
        read_export_urls(handoff, "all_jobs")
        == read_export_urls(handoff, "active_jobs")
        == ["b", "c"]
    )
    assert read_export_urls(handoff, "new_jobs") == []
    assert handoff.served_day() == NEXT_DAY


def test_next_publish_completes_interrupted_manifest_switch(handoff, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(CsvExporter, "_switch_addresses", lambda self: None)
        publish(handoff, NEXT_DAY, "new")
    publish(handoff, DAY, "old")
    assert read_export_urls(handoff, "all_jobs") == ["new"]


def test_audit_uses_single_scan_and_handles_blank_and_duplicate_urls(handoff, capsys):
    publish(handoff, DAY, "ab", "ab", "", None)
    expected_stats = (4, 2, 4 * len("site1") + 2 * len("ab"), DAY)
    assert collect_tuples(handoff.audit()) == [
        ("active_jobs", *expected_stats),
        ("all_jobs", *expected_stats),
        ("new_jobs", 0, 0, 0, DAY),
    ]
    handoff.audit().explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)


def test_snapshots_are_scanned_twice_regardless_of_publish_count(
    spark, tmp_path, monkeypatch
):
    rows = [
        {"snapshot_date": day, "url": url}
        for day in (DAY, NEXT_DAY)
        for url in ("a", "a", None)
    ]
    data_dir = write_tables(tmp_path, posting_snapshots=rows)
    snapshots_df, rows_read = with_row_counter(
        read_table(spark, data_dir, "posting_snapshots")
    )
    monkeypatch.setattr(history, "read_table", lambda *_: snapshots_df)
    new_jobs_df = history.current_handoff_publish(spark, data_dir).filter(
        "export_name = 'new_jobs'"
    )
    assert collect_tuples(new_jobs_df, "publish_no", "postings", "urls") == [
        (1, 3, 2),
        (2, 1, 1),
        (3, 1, 1),
        (4, 1, 1),
    ]
    assert rows_read.value == 2 * len(rows)


def test_date_partitioned_snapshots_are_not_copied(spark, tmp_path):
    input_df = make_df(spark, "posting_snapshots", [{"url": "a"}])
    input_df.write.parquet(
        f"{tmp_path}/posting_snapshots.parquet", partitionBy="snapshot_date"
    )
    snapshots_df = read_table(spark, str(tmp_path), "posting_snapshots")
    with ensure_partitioned(
        snapshots_df, "snapshots", "snapshot_date"
    ) as partitioned_df:
        assert partitioned_df is snapshots_df


def test_audit_raises_before_first_publish(handoff):
    with pytest.raises(FileNotFoundError):
        handoff.audit()
