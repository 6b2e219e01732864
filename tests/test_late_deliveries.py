"""Tests for merging late-arriving data: which partitions are rewritten and which runs are logged."""

from datetime import datetime, time, timedelta

from postloom.cli import main
from postloom.operators import snapshots
from postloom.plans.late_deliveries import merge_deliveries
from postloom.plans.refresh import Refresh, combine_posting_sets
from postloom.plans.warehouse import Warehouse
from postloom.queries.merge import DAILY_REFRESH_SQL
from postloom.sources.tables import read_table
from tests.support import (
    DAY,
    assert_result,
    with_row_counter,
    make_rule_rows,
    sql_records,
    collect_tuples,
    write_tables,
)

FIRST, SECOND, THIRD = (DAY + timedelta(days=offset) for offset in range(3))
ON_TIME = datetime.combine(THIRD, time(9, 5))
LATE = ON_TIME + timedelta(days=1, hours=8, microseconds=1)

ARRIVALS = [
    (FIRST, ON_TIME, "a"),
    (SECOND, ON_TIME, "b"),
    (THIRD, ON_TIME, "b"),
    (FIRST, LATE, "b"),
]
ROWS = [
    {"run_date": day, "landed_at": landed_at, "url": url, "title": url, "skills": "SQL"}
    for day, landed_at, url in ARRIVALS
]


def test_late_row_updates_its_day_and_next_day_without_rewriting_run_log(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "in", source_postings=ROWS)
    refresh = Refresh.between(spark, data_dir, f"{tmp_path}/out")
    merge_deliveries(
        refresh, read_table(spark, data_dir, "source_postings"), replay=True
    )

    warehouse = refresh.warehouse
    count_columns = ("total_jobs", "new_jobs", "closed_jobs")
    assert collect_tuples(
        warehouse.run_log.read(), "ran_at", "run_date", "run_time", *count_columns
    ) == [
        (ON_TIME, FIRST, "09:05", 1, 1, 0),
        (ON_TIME, SECOND, "09:05", 1, 1, 1),
        (ON_TIME, THIRD, "09:05", 1, 0, 0),
        (LATE, FIRST, "17:05", 2, 2, 0),
    ]
    history = collect_tuples(warehouse.history.read(), "history_date", *count_columns)
    assert history == [(FIRST, 2, 2, 0), (SECOND, 1, 0, 1), (THIRD, 1, 0, 0)]
    assert (
        warehouse.all_jobs.written_in()
        == warehouse.active_jobs.written_in()
        == {FIRST: 2, SECOND: 1, THIRD: 1}
    )
    assert warehouse.new_jobs.written_in() == {FIRST: 2, SECOND: 2, THIRD: 1}
    assert_result(
        combine_posting_sets(**warehouse.posting_sets()),
        sql_records(DAILY_REFRESH_SQL, data_dir),
    )


def test_replay_scans_source_twice_in_total_and_compares_urls_once_per_run(
    spark, tmp_path, monkeypatch
):
    rows = [
        {
            "landed_at": ON_TIME + timedelta(days=offset),
            "url": url,
            "title": url,
            "description": "SQL, 경력 3년",
        }
        for offset, url in enumerate("abc")
    ]
    data_dir = write_tables(
        tmp_path / "in",
        source_postings=rows,
        keyword_rules=make_rule_rows(skill=["SQL"]),
    )
    source_df, rows_read = with_row_counter(
        read_table(spark, data_dir, "source_postings", positions=True)
    )
    original_carried_over = snapshots.carried_over
    compared_days = []

    def spy_carried_over(stored_df, calendar):
        compared_days.append(calendar.days)
        return original_carried_over(stored_df, calendar)

    monkeypatch.setattr(snapshots, "carried_over", spy_carried_over)
    refresh = Refresh.between(spark, data_dir, f"{tmp_path}/out")
    merge_deliveries(refresh, source_df, replay=True)
    assert rows_read.value == 2 * len(rows)
    assert compared_days == [[DAY]] * 3
    assert_result(
        combine_posting_sets(**refresh.warehouse.posting_sets()),
        sql_records(DAILY_REFRESH_SQL, data_dir),
    )


def test_replay_matches_single_merge_for_nulls_duplicates_and_missing_skills(
    spark, tmp_path
):
    on_time_rows = [
        *[
            {
                "row_id": 1,
                "url": "twice",
                "company": "acme",
                "title": "twice",
                "skills": "SQL",
            }
        ]
        * 2,
        {"source": "elsewhere", "description": "SQL"},
        {"source": "site4", "url": "b", "title": "shared", "skills": "R"},
        {"source": "site3", "url": "a", "title": "shared", "skills": "R"},
    ]
    # The first row has no skills but still supersedes "a" during deduplication, which restores "b".
    # The second row's empty strings are treated as equal to the nulls above.
    late_rows = [
        {"url": "a", "title": "plain"},
        {"source": None, "url": "", "company": "", "title": "", "skills": "R"},
    ]
    previous_snapshot = [
        {"snapshot_date": DAY - timedelta(days=1), "url": url}
        for url in ("b", "b", None)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        source_postings=[
            *on_time_rows,
            *(row | {"landed_at": LATE} for row in late_rows),
        ],
        posting_snapshots=previous_snapshot,
        keyword_rules=make_rule_rows(skill=["SQL"]),
        company_industries=[{"company": "acme", "industry": "교육"}] * 2,
    )
    source_df = read_table(spark, data_dir, "source_postings", positions=True)
    replay_refresh, single_refresh = (
        Refresh.between(spark, data_dir, f"{tmp_path}/{name}")
        for name in ("rerun", "single")
    )
    merge_deliveries(replay_refresh, source_df, replay=True)
    single_refresh.run(source_df, [DAY])

    log_entries = collect_tuples(
        replay_refresh.warehouse.run_log.read(),
        "site1",
        "total",
        "total_jobs",
        "new_jobs",
        "closed_jobs",
    )
    assert log_entries == [(2, 4, 4, 4, 3), (3, 5, 5, 3, 1)]
    assert collect_tuples(replay_refresh.warehouse.all_jobs.read(), "url") == [
        ("",),
        ("b",),
        ("twice",),
        ("twice",),
    ]
    assert collect_tuples(replay_refresh.warehouse.history.read()) == collect_tuples(
        single_refresh.warehouse.history.read()
    )
    for name, postings_df in replay_refresh.warehouse.posting_sets().items():
        assert collect_tuples(postings_df) == collect_tuples(
            single_refresh.warehouse.posting_sets()[name]
        )


def test_merge_late_processes_only_days_with_newer_rows_and_logs_wall_clock_time(
    spark, tmp_path
):
    path_args = [
        "--data",
        write_tables(tmp_path / "in", source_postings=ROWS),
        "--output",
        f"{tmp_path}/out",
    ]
    started_at = datetime.now()
    assert main(["merge-late", "--landed-after", ON_TIME.isoformat(), *path_args]) == 0
    (log_entry,) = Warehouse.at(spark, f"{tmp_path}/out").run_log.read().collect()
    assert (log_entry.run_date, log_entry.total, log_entry.run_time) == (
        FIRST,
        2,
        f"{log_entry.ran_at:%H:%M}",
    )
    assert started_at <= log_entry.ran_at <= datetime.now()
