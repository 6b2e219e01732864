"""Test that filtering by row position returns the same rows as joining on keys."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from postloom.operators import positions
from postloom.operators.calendar import Calendar
from postloom.operators.distribution import MIN_SPLITS_SETTING, fine_splits
from postloom.operators.duplicates import drop_duplicates
from postloom.operators.positions import (
    POSITION,
    filter_by_positions,
    with_row_positions,
)
from postloom.operators.snapshots import new_postings
from postloom.plans.warehouse import Warehouse
from postloom.sources.tables import SCHEMAS, read_table
from postloom.storage.tables import DatePartitionedTable
from tests.awkward import SNAPSHOT_DAYS
from tests.support import DAY, assert_result, make_df, collect_dicts, collect_tuples


@pytest.mark.parametrize("max_bitmaps", [positions.MAX_BROADCAST_BITMAPS, 1])
def test_filters_by_position_across_files_row_groups_and_bitmaps(
    spark, tmp_path, monkeypatch, max_bitmaps
):
    monkeypatch.setattr(positions, "MAX_BROADCAST_BITMAPS", max_bitmaps)
    for start in (0, 70_000):
        ids = pa.table({"id": range(start, start + 70_000)})
        pq.write_table(ids, tmp_path / f"from {start}.parquet", row_group_size=10_000)
    df = with_row_positions(spark.read.parquet(str(tmp_path)))
    for target_ids in ([], [0, 7, 8, 32_767, 32_768, 65_536, 69_999, 70_001, 139_999]):
        assert collect_tuples(
            filter_by_positions(df, df.filter(col("id").isin(target_ids))), "id"
        ) == list(zip(target_ids))


def test_row_positions_do_not_affect_deduplication_or_new_postings(spark, awkward_dir):
    transforms = {
        "source_postings": drop_duplicates,
        "posting_snapshots": lambda snapshots: new_postings(
            snapshots, Calendar(SNAPSHOT_DAYS)
        ),
    }
    for table, transform in transforms.items():
        by_position = transform(
            read_table(spark, awkward_dir, table, spread=True, positions=True)
        )
        assert_result(
            by_position.drop(POSITION),
            collect_dicts(transform(read_table(spark, awkward_dir, table))),
        )


def test_fine_splits_resets_on_exit_and_respects_explicit_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    num_files = 4 * spark.sparkContext.defaultParallelism
    for i in range(num_files):
        pq.write_table(pa.table({"id": [i]}), tmp_path / f"{i}.parquet")

    def count_partitions():
        return session.read.parquet(str(tmp_path)).rdd.getNumPartitions()

    with fine_splits(session):
        assert count_partitions() == num_files
    assert count_partitions() < num_files
    session.conf.set(MIN_SPLITS_SETTING, 1)
    with fine_splits(session):
        assert count_partitions() == 1
    assert count_partitions() == 1


def test_postings_are_written_with_zstd_alongside_partitions_with_another_codec(
    spark, tmp_path
):
    days = [DAY, DAY + timedelta(days=1)]
    df = make_df(
        spark, "posting_snapshots", [{"snapshot_date": day, "url": "a"} for day in days]
    )
    DatePartitionedTable(
        spark, f"{tmp_path}/all_jobs", SCHEMAS["posting_snapshots"]
    ).replace(df, days[:1])
    table = Warehouse.at(spark, str(tmp_path)).all_jobs
    table.replace(df, days[1:])
    (parquet_file,) = tmp_path.glob("all_jobs/version=2/*/*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "ZSTD"
    stored = table.read_with_positions(days)
    assert collect_tuples(stored, "snapshot_date", f"{POSITION}.row_index") == [
        (day, 0) for day in days
    ]
