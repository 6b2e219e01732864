"""End-to-end CLI tests, from argument parsing to stored output."""

import shutil
from datetime import datetime, timedelta

import pytest

from postloom.cli import main
from postloom.plans.notifications import ActiveSheet, AlertOutbox
from postloom.plans.registry import PostingRegistry
from postloom.plans.report import MarketReport
from postloom.plans.warehouse import Warehouse
from postloom.queries.streams import STREAM_NEW_POSTING_ALERTS_SQL
from postloom.storage.csv_table import CsvTable
from postloom.streaming.sightings import NewPostingAlerts
from tests.awkward import RUN_DAYS
from tests.support import (
    assert_same_rows,
    collect_dicts,
    sql_records,
    read_input_rows,
    collect_tuples,
    write_tables,
)


def run(command, data_dir, output_dir):
    return main(
        [*command.split(), "--data", str(data_dir), "--output", str(output_dir)]
    )


def test_backfill_refresh_and_publish(spark, awkward_dir, tmp_path):
    first_day, second_day = RUN_DAYS[:2]
    start_time = datetime.now()
    assert (
        run(f"backfill --last-day {first_day}", awkward_dir, tmp_path / "warehouse")
        == 0
    )
    assert (
        run(
            f"refresh --run-date {second_day} --run-time 10:15",
            awkward_dir,
            tmp_path / "warehouse",
        )
        == 0
    )
    assert (
        run(f"publish --run-date {second_day}", tmp_path / "warehouse", tmp_path) == 0
    )

    warehouse = Warehouse.at(spark, f"{tmp_path}/warehouse")
    posting_sets = warehouse.posting_sets([second_day])
    run_times = dict(collect_tuples(warehouse.run_log.read(), "run_date", "run_time"))
    assert run_times.pop(first_day) in (
        f"{start_time:%H:%M}",
        f"{start_time + timedelta(seconds=5):%H:%M}",
    )
    assert run_times == {second_day: "10:15"}
    assert collect_tuples(
        ActiveSheet(spark, f"{tmp_path}/sheet").read(), "url"
    ) == collect_tuples(posting_sets["active_jobs"], "url")
    assert collect_tuples(
        AlertOutbox(spark, f"{tmp_path}/outbox").read(), "url"
    ) == collect_tuples(posting_sets["new_jobs"], "url")
    assert PostingRegistry(spark, f"{tmp_path}/registry").last_applied() == second_day


@pytest.mark.parametrize("command", ["refresh", "publish"])
def test_run_date_without_input_exits_with_error(spark, awkward_dir, tmp_path, command):
    assert run(f"{command} --run-date 2030-01-01", awkward_dir, tmp_path) == 1
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    "commands, table",
    [
        ([f"validate --run-date {RUN_DAYS[0]}"], "list_pages/usable"),
        ([f"site-table site1 --run-date {RUN_DAYS[0]}"], "site1/postings"),
        (["train skills", "predict skills"], "predictions"),
        ([f"reach --run-date {RUN_DAYS[0]}"], ""),
        (["roles"], "version=1/roles"),
        (["query top_locations"], ""),
    ],
)
def test_commands_write_output_table(spark, awkward_dir, tmp_path, commands, table):
    for command in commands:
        assert run(command, awkward_dir, tmp_path / "out") == 0
    assert not spark.read.parquet(str(tmp_path / "out" / table)).isEmpty()


def test_reuse_stale_falls_back_to_latest_batch_for_missing_site(spark, tmp_path):
    rows = [
        {"run_date": day, "source": site, "url": site, "title": site, "skills": "SQL"}
        for day, site in zip(RUN_DAYS, ("site1", "site4"))
    ]
    data_dir = write_tables(tmp_path / "in", source_postings=rows)
    assert (
        run(
            f"refresh --run-date {RUN_DAYS[1]} --reuse-stale",
            data_dir,
            tmp_path / "out",
        )
        == 0
    )
    assert collect_tuples(
        Warehouse.at(spark, f"{tmp_path}/out").all_jobs.read(), "url"
    ) == [("site1",), ("site4",)]


def test_merge_files_applies_csv_rules_and_export_is_queryable(spark, tmp_path):
    (tmp_path / "keyword_rules.csv").write_text(
        "keyword,rule_set,rule_id\nPower BI,skill,10\nSQL,skill,9", "utf-8-sig"
    )
    (tmp_path / "jobs.csv").write_text(
        'url,description\na,"power bi,\n""sql"""\nb,nothing\n'
    )
    merge_command = (
        f"merge-files --run-date {RUN_DAYS[0]} --file site1 {tmp_path}/absent.csv"
    )
    assert run(merge_command, tmp_path, tmp_path / "out") == 1
    assert (
        run(
            f"{merge_command} --file site3 {tmp_path}/jobs.csv",
            tmp_path,
            tmp_path / "out",
        )
        == 0
    )
    active_table = Warehouse.at(spark, f"{tmp_path}/out", CsvTable).active_jobs
    assert collect_tuples(active_table.read(), "source", "url", "skills") == [
        ("site3", "a", "SQL, Power BI")
    ]

    assert run(f"report --warehouse {tmp_path}/out", tmp_path, tmp_path / "report") == 0
    assert collect_tuples(
        MarketReport(spark, f"{tmp_path}/report").table("skill"), "skill"
    ) == [("Power BI",), ("SQL",)]

    shutil.copytree(
        active_table.folders()[RUN_DAYS[0]], tmp_path / "market_postings.csv"
    )
    assert run("query skill_frequency", tmp_path, tmp_path / "skills") == 0
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/skills"), "skill", "ratio"
    ) == [("Power BI", 100.0), ("SQL", 100.0)]


def test_missing_row_ids_are_assigned_in_file_order(spark, tmp_path):
    (tmp_path / "market_postings.csv").mkdir()
    (tmp_path / "market_postings.csv" / "a.csv").write_text('skills\nSQL\n"SQL, R"\n')
    (tmp_path / "market_postings.csv" / "b.csv").write_text("skills\nR\n")
    assert run("query similar_postings", tmp_path, tmp_path / "out") == 0
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out"), "row_id", "similar_row_id"
    ) == [(1, 2), (2, 1), (2, 3), (3, 2)]


def test_daily_run_without_landed_pages_exits_with_error(spark, empty_dir, tmp_path):
    assert run("daily-run --run-date 2030-01-01", empty_dir, tmp_path) == 1


def test_merge_files_rejects_unknown_site(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="Unknown site Site1"):
        run(
            f"merge-files --run-date {RUN_DAYS[0]} --file Site1 jobs.csv",
            awkward_dir,
            tmp_path,
        )


def test_restores_archived_files_byte_for_byte(spark, awkward_dir, tmp_path):
    assert run(f"restore-files --run-date {RUN_DAYS[0]}", awkward_dir, tmp_path) == 0
    archived = [
        file
        for file in read_input_rows(awkward_dir, "source_files")
        if file["run_date"] == RUN_DAYS[0]
    ]
    restored = {
        int(path.stem): path.read_bytes().decode() for path in tmp_path.rglob("*.csv")
    }
    assert (
        restored == {file["file_id"]: file["csv_text"] or "" for file in archived} != {}
    )


def test_stream_alerts_match_reference_sql(spark, awkward_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{awkward_dir}/source_postings.parquet", tmp_path / "inbox")
    assert (
        run(f"stream alerts --inbox {tmp_path}/inbox", awkward_dir, tmp_path / "out")
        == 0
    )
    alerts_df = NewPostingAlerts(spark, f"{tmp_path}/out").read()
    assert_same_rows(
        collect_dicts(alerts_df),
        sql_records(STREAM_NEW_POSTING_ALERTS_SQL, awkward_dir),
    )
