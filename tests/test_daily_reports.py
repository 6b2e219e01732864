"""Test multi-day reports against the single-report SQL run separately for each day."""

from datetime import timedelta

from postloom.cli import main
from postloom.plans.report import DailyReports
from postloom.queries.market import MARKET_REPORT_SQL, refresh_to_report
from postloom.queries.merge import DAILY_REFRESH_SQL
from tests.support import (
    DAY,
    assert_result,
    make_rule_rows,
    sql_records,
    read_input_rows,
    collect_tuples,
    write_tables,
)

NEXT_DAY = DAY + timedelta(days=1)


def run_daily_reports(data_dir, export_root):
    merged_postings = sql_records(DAILY_REFRESH_SQL, data_dir)
    rules = read_input_rows(data_dir, "keyword_rules")
    for day in {
        row["run_date"] for row in read_input_rows(data_dir, "source_postings")
    }:
        active_postings = [
            posting
            for posting in merged_postings
            if posting["run_date"] == day and posting["is_active"]
        ]
        export_dir = write_tables(
            export_root / str(day), market_postings=active_postings, keyword_rules=rules
        )
        yield from (
            metric_row | {"run_date": day}
            for metric_row in sql_records(MARKET_REPORT_SQL, export_dir)
        )


def test_each_report_uses_active_postings_for_its_run_date(spark, data_dir, tmp_path):
    assert_result(
        refresh_to_report(spark, data_dir), run_daily_reports(data_dir, tmp_path)
    )


def test_day_with_no_active_postings_is_reported_without_rewriting_other_days(
    spark, tmp_path
):
    posting = {"url": "a", "skills": "SQL", "experience": "3", "deadline": str(DAY)}
    rows = [posting, posting | {"run_date": NEXT_DAY}]
    rules = make_rule_rows(capability=[("SQL", "querying")])
    data_dir = write_tables(tmp_path / "in", source_postings=rows, keyword_rules=rules)
    path_args = [
        "--data",
        data_dir,
        "--output",
        f"{tmp_path}/warehouse",
        "--reports",
        f"{tmp_path}/reports",
    ]
    for day in (DAY, NEXT_DAY):
        assert main(["refresh", "--run-date", str(day), *path_args]) == 0

    reports = DailyReports(spark, f"{tmp_path}/reports")
    assert all(
        table.written_in() == {DAY: 1, NEXT_DAY: 2} for table in reports.tables.values()
    )
    assert collect_tuples(reports.tables["total"].read(), "run_date", "postings") == [
        (DAY, 1),
        (NEXT_DAY, 0),
    ]
    assert collect_tuples(
        reports.tables["skill_pivot"].read().groupBy("run_date").count()
    ) == [(DAY, 10), (NEXT_DAY, 10)]
    assert_result(reports.figures(), run_daily_reports(data_dir, tmp_path / "exports"))
