"""Test output tables: non-destructive overwrites and recovery from interrupted writes."""

import csv
from datetime import date
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, upper

from postloom.storage import files
from postloom.storage.csv_table import CsvTable
from postloom.storage.journal import AppendOnlyTable
from postloom.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    temporary_tables,
)
from postloom.storage.tables import (
    DatePartitionedKeyedTable,
    DatePartitionedTable,
    KeyedTable,
    OverwriteTable,
)
from tests.awkward import BOM, NBSP
from tests.support import collect_tuples

SCHEMA = "day date, text string"
MONDAY = date(2026, 6, 8)
TUESDAY = date(2026, 6, 9)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


def test_replace_affects_only_target_partition_and_keeps_previous_version_readable(
    spark, tmp_path, rows
):
    table = DatePartitionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows((MONDAY, "a"), (TUESDAY, "b")), [MONDAY, TUESDAY])
    previous_df = table.read()
    table.replace(previous_df.withColumn("text", upper("text")), [TUESDAY])
    assert collect_tuples(table.read()) == [(MONDAY, "a"), (TUESDAY, "B")]
    assert collect_tuples(previous_df) == [(MONDAY, "a"), (TUESDAY, "b")]
    assert table.superseded() == [f"{tmp_path}/version=1/day={TUESDAY}"]


def test_partition_can_be_replaced_with_empty_dataframe(spark, tmp_path, rows):
    table = DatePartitionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows((MONDAY, "a")), [MONDAY])
    table.replace(rows(), [MONDAY])
    assert (table.days(), collect_tuples(table.read())) == ([MONDAY], [])
    assert table.superseded() == [f"{tmp_path}/version=1"]


def test_uncommitted_version_is_never_read(spark, tmp_path, rows):
    table = DatePartitionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows((MONDAY, "a")), [MONDAY])
    with pytest.raises(TimeoutError), table.new_version() as folder:
        rows((MONDAY, "half")).write.partitionBy("day").parquet(folder)
        raise TimeoutError
    table.replace(rows((TUESDAY, "b")), [TUESDAY])
    assert collect_tuples(table.read()) == [(MONDAY, "a"), (TUESDAY, "b")]


def test_overwrite_preserves_unrelated_files_in_output_folder(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("mine")
    table = OverwriteTable(spark, str(tmp_path), SCHEMA)
    assert collect_tuples(table.read()) == []
    for text in "ab":
        table.replace(rows((MONDAY, text)))
    assert collect_tuples(table.read()) == [(MONDAY, "b")]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_upserts_survive_compaction(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["day"], max_parts=2)
    table.upsert(rows((MONDAY, "kept")))
    for text in "abc":
        table.upsert(rows((TUESDAY, text)))
        assert collect_tuples(table.read()) == [(MONDAY, "kept"), (TUESDAY, text)]
    assert table.superseded() == [f"{tmp_path}/version=1", f"{tmp_path}/version=2"]


def test_small_upserts_are_compacted_without_rewriting_entire_partition(
    spark, tmp_path
):
    def make_batch(count, text):
        return spark.range(count).select(
            lit(MONDAY).alias("day"), "id", lit(text).alias("text")
        )

    table = DatePartitionedKeyedTable(
        spark, str(tmp_path), "day date, id bigint, text string", "id", max_parts=3
    )
    for count, text in ((50_000, "bulk"), (3, "a"), (2, "b"), (1, "c")):
        table.upsert(make_batch(count, text), [MONDAY])
    assert collect_tuples(table.read().filter("id < 4"), "id", "text") == [
        (0, "c"),
        (1, "b"),
        (2, "a"),
        (3, "bulk"),
    ]
    assert collect_tuples(
        table.find(make_batch(1, "a").select("text"), [MONDAY]), "id"
    ) == [(2,)]
    assert table.superseded() == [f"{tmp_path}/version=2", f"{tmp_path}/version=3"]


def test_old_versions_are_not_listed(spark, tmp_path, rows, monkeypatch):
    partitioned = DatePartitionedTable(spark, f"{tmp_path}/dated", SCHEMA)
    keyed = KeyedTable(spark, f"{tmp_path}/keyed", SCHEMA, ["day"])
    patterns, original_find = [], files.find
    for day in (MONDAY, TUESDAY):
        partitioned.replace(rows((day, "a")), [day])
        keyed.upsert(rows((day, "a")))
        monkeypatch.setattr(
            files,
            "find",
            lambda *args: patterns.append(args[-1]) or original_find(*args),
        )
    assert (
        collect_tuples(partitioned.read())
        == collect_tuples(keyed.read())
        == [(MONDAY, "a"), (TUESDAY, "a")]
    )
    assert patterns == ["day=*"]


def test_table_with_empty_commit_markers_is_readable_and_writable(
    spark, tmp_path, rows
):
    rows((MONDAY, "a")).write.partitionBy("day").parquet(f"{tmp_path}/version=7")
    (tmp_path / "version=7" / "_COMMITTED").touch()
    table = DatePartitionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows((TUESDAY, "b")), [TUESDAY])
    assert table.written_in() == {MONDAY: 7, TUESDAY: 8}


def test_cleanup_removes_only_folders_created_as_temporary(spark, tmp_path):
    with temporary_tables(spark, "test") as materialize_temp:
        (file,) = materialize_temp(spark.range(1, numPartitions=1)).inputFiles()
    files.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists() and not files.exists(spark, file)


def test_retried_append_writes_only_missing_rows(spark, tmp_path, rows):
    table = AppendOnlyTable(spark, f"{tmp_path}/log", SCHEMA, partition_by="day")
    table.append_missing(rows((MONDAY, "a")), ["day", "text"])
    table.append_missing(rows((MONDAY, "a"), (MONDAY, "b")), ["day", "text"])
    assert collect_tuples(table.read()) == [(MONDAY, "a"), (MONDAY, "b")]
    for _ in range(2):
        table.append_missing(rows((TUESDAY, "a")), ["text"], partitions=[TUESDAY])
    assert collect_tuples(table.read([TUESDAY])) == [(TUESDAY, "a")]


def test_csv_round_trip_is_lossless_with_spark_and_python_readers(spark, tmp_path):
    rng = Random(1)
    tokens = [*'",\\\r\n\t #a\0', '""', "\r\n", '\\"', NBSP, BOM, "🚀", "null"]
    texts = [
        "",
        *tokens,
        "가" * 100_000,
        *("".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(2000)),
    ]
    expected = sorted(
        (MONDAY, first, last)
        for first, last in [("", ""), *zip(texts, reversed(texts))]
    )
    table = CsvTable(spark, str(tmp_path), "day date, first string, last string")
    table.replace(spark.createDataFrame(expected, table.schema), [MONDAY, TUESDAY])
    assert collect_tuples(table.read()) == expected

    def read_csv_files(day):
        for path in Path(table.folders()[day]).glob("*.csv"):
            with path.open(encoding="utf-8", newline="") as file:
                yield list(csv.reader(file))

    assert all(records[0] == ["first", "last"] for records in read_csv_files(MONDAY))
    assert (
        sorted(
            (MONDAY, *record)
            for records in read_csv_files(MONDAY)
            for record in records[1:]
        )
        == expected
    )
    assert list(read_csv_files(TUESDAY)) == [[["first", "last"]]]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1), "test").inputFiles()
    assert spark.conf.get(CHECKPOINT_SETTING, "checkpoints") in file


def test_create_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")
