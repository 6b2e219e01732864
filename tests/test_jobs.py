"""Tests for batch job outputs, idempotency, empty input handling and failure recovery."""

import csv
import json
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, substring_index

from postloom.cli import main
from postloom.operators.calendar import Calendar
from postloom.plans.backfill import backfill, summarize_runs
from postloom.plans.daily_run import DailyRun
from postloom.plans.file_merge import merge_files
from postloom.plans.landing import validate_landing
from postloom.plans.lineage import Lineage
from postloom.plans.notifications import ActiveSheet, AlertOutbox
from postloom.plans.refresh import EmptyRunError, Refresh, combine_posting_sets
from postloom.plans.registry import PostingRegistry
from postloom.plans.report import SECTIONS, MarketReport
from postloom.plans.site_tables import SiteTable
from postloom.plans.warehouse import Warehouse
from postloom.queries.history import POSTING_REGISTRY_MERGE_SQL
from postloom.queries.merge import DAILY_REFRESH_SQL, REFRESH_BACKFILL_RESUME_SQL
from postloom.sources import collector_files
from postloom.sources.collector_files import write_inbox_files, read_inbox
from postloom.sources.rules import RuleBook
from postloom.sources.tables import read_table
from postloom.storage.journal import AppendOnlyTable
from tests.awkward import RUN_DAYS, SNAPSHOT_DAYS
from tests.support import (
    DAY,
    assert_same_rows,
    make_df,
    with_row_counter,
    collect_dicts,
    make_rule_book,
    make_rule_rows,
    sql_records,
    collect_tuples,
    write_tables,
)

NEXT_DAY = DAY + timedelta(days=1)
THIRD_DAY = DAY + timedelta(days=2)


class InjectedFailure(Exception):
    """Raised by tests to simulate a job failure."""


def fail(*_, **__):
    raise InjectedFailure


def make_posting(url, day=DAY, **overrides):
    return {
        "run_date": day,
        "snapshot_date": day,
        "url": url,
        "title": url,
        "skills": "SQL",
    } | overrides


def make_site4_page(day, *posting_ids):
    items = [
        {"id": posting_id, "title": f"분석가 {posting_id}", "job_description": "SQL"}
        for posting_id in posting_ids
    ]
    return {"run_date": day, "source": "site4", "body": json.dumps({"data": items})}


@pytest.fixture
def landed_dir(spark, tmp_path):
    # The last two pages are intentionally invalid.
    pages = [make_site4_page(DAY, 1, 2, None), make_site4_page(NEXT_DAY, 2, 3)]
    pages += [
        {"source": "site4", "body": '{"data": ['},
        {"source": "site4", "run_date": THIRD_DAY, "http_status": 503},
    ]
    return write_tables(
        tmp_path / "landed",
        list_pages=pages,
        keyword_rules=make_rule_rows(skill=["SQL"]),
    )


@pytest.fixture
def refresh(spark, tmp_path):
    return Refresh(Warehouse.at(spark, f"{tmp_path}/warehouse"), make_rule_book(spark))


def test_incremental_merge_matches_full_merge(spark, awkward_dir, tmp_path):
    refresh = Refresh.between(spark, awkward_dir, str(tmp_path))
    for day in [*RUN_DAYS, RUN_DAYS[-1]]:
        refresh.run(read_table(spark, awkward_dir, "source_postings"), [day])
    stored_df = combine_posting_sets(**refresh.warehouse.posting_sets())
    assert_same_rows(
        collect_dicts(stored_df), sql_records(DAILY_REFRESH_SQL, awkward_dir)
    )
    run_summary = sql_records(REFRESH_BACKFILL_RESUME_SQL, awkward_dir)
    summary_after_rerun = [
        row | {"log_rows": 2} if row["run_date"] == RUN_DAYS[-1] else row
        for row in run_summary
    ]
    assert_same_rows(
        collect_dicts(summarize_runs(refresh.warehouse)), summary_after_rerun
    )


def test_empty_run_raises_and_writes_nothing(spark, refresh, tmp_path):
    with pytest.raises(EmptyRunError, match=str(NEXT_DAY)):
        refresh.run(
            make_df(spark, "source_postings", [make_posting("a")]), [DAY, NEXT_DAY]
        )
    assert list(tmp_path.iterdir()) == []


def test_empty_snapshot_is_used_as_baseline_for_next_day(spark, refresh, caplog):
    rows = [
        make_posting("a"),
        make_posting("a", NEXT_DAY, skills=""),
        make_posting("a", THIRD_DAY),
    ]
    refresh.run(make_df(spark, "source_postings", rows), [DAY, NEXT_DAY, THIRD_DAY])
    history = collect_tuples(
        refresh.warehouse.history.read(),
        "history_date",
        "total_jobs",
        "new_jobs",
        "closed_jobs",
    )
    assert history == [(DAY, 1, 1, 0), (NEXT_DAY, 0, 0, 1), (THIRD_DAY, 1, 1, 0)]
    assert f"No rows from site2, site3, site4 on {DAY}." in caplog.messages


def test_backfilling_missed_day_recomputes_next_day(spark, refresh):
    source_df = make_df(
        spark,
        "source_postings",
        [make_posting("a"), make_posting("b", NEXT_DAY), make_posting("b", THIRD_DAY)],
    )
    refresh.run(source_df, [DAY, THIRD_DAY])
    refresh.run(source_df, [NEXT_DAY])
    assert collect_tuples(
        refresh.warehouse.new_jobs.read(), "snapshot_date", "url"
    ) == [(DAY, "a"), (NEXT_DAY, "b")]
    turnover = collect_tuples(
        refresh.warehouse.history.read(), "history_date", "new_jobs", "closed_jobs"
    )
    assert turnover == [(DAY, 1, 0), (NEXT_DAY, 1, 1), (THIRD_DAY, 0, 0)]


@pytest.mark.parametrize(
    "owner, method", [(Warehouse, "record_history"), (AppendOnlyTable, "append")]
)
def test_backfill_resumes_after_failure(spark, refresh, monkeypatch, owner, method):
    source_df = make_df(
        spark,
        "source_postings",
        [
            make_posting("a"),
            make_posting("a"),
            make_posting("b", NEXT_DAY, deadline="2020-01-01"),
        ],
    )
    assert backfill(refresh, source_df, last_day=DAY) == [DAY]
    completed_partition = refresh.warehouse.all_jobs.folders()[DAY]
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(owner, method, fail)
        backfill(refresh, source_df)
    assert backfill(refresh, source_df) == [NEXT_DAY]
    assert backfill(refresh, source_df) == []
    assert refresh.warehouse.all_jobs.folders()[DAY] == completed_partition
    assert collect_tuples(summarize_runs(refresh.warehouse)) == [
        (DAY, 2, 1, 1, 1, 0, 1, 1),
        (NEXT_DAY, 1, 1, 0, 1, 1, 1, 1),
    ]


def test_completed_and_resumed_runs_are_each_logged_once(spark, refresh, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Warehouse, "record_history", fail)
        backfill(refresh, make_df(spark, "source_postings", [make_posting("a")]))
    with_late_row_df = make_df(
        spark, "source_postings", [make_posting("a"), make_posting("late")]
    )
    backfill(refresh, with_late_row_df)
    assert collect_tuples(refresh.warehouse.run_log.read(), "total") == [(2,)]
    refresh.run(with_late_row_df, [DAY])
    assert collect_tuples(refresh.warehouse.run_log.read(), "total") == [(2,), (2,)]


def test_backfill_skips_days_completed_by_regular_runs(spark, refresh):
    source_df = make_df(spark, "source_postings", [make_posting("a")])
    refresh.run(source_df, [DAY])
    assert backfill(refresh, source_df) == []


def test_site_table_quarantines_invalid_rows_and_overwrites_only_target_partition(
    spark, landed_dir, tmp_path
):
    table = SiteTable(spark, f"{tmp_path}/out", "site4")
    rules = RuleBook.read(spark, landed_dir)
    table.build(landed_dir, [DAY, NEXT_DAY], rules)
    quarantined = collect_tuples(
        table.quarantine.read(), "fetch_id", "item_no", "reason"
    )
    assert quarantined == [(1, 3, "missing_id"), (3, None, "bad_json")]

    table.build(
        write_tables(tmp_path / "again", list_pages=[make_site4_page(DAY, 9)]),
        [DAY],
        rules,
    )
    titles = collect_tuples(table.postings.read(), "run_date", "title")
    assert titles == [(DAY, "분석가 9"), (NEXT_DAY, "분석가 2"), (NEXT_DAY, "분석가 3")]
    assert table.quarantine.read().isEmpty()


@pytest.mark.parametrize("site", ["site1", "site4"])
def test_each_invalid_page_or_item_is_quarantined_once(spark, tmp_path, site):
    # These responses are synthetic, and most are intentionally invalid.
    list_body = '{"data": [{"id": 1}, {}, null]}'
    pages = [{"fetch_id": 1, "body": list_body}] * 2
    pages += [
        {"body": body}
        for body in (
            None,
            "",
            " ",
            f"{list_body} x",
            "[]",
            "{}",
            '{"data": []}',
            '{"data": 7}',
        )
    ]
    pages += [{"http_status": status, "body": list_body} for status in (None, 503)]
    data_dir = write_tables(
        tmp_path / "in", list_pages=[page | {"source": site} for page in pages]
    )
    table = SiteTable(spark, f"{tmp_path}/out", site)
    table.build(data_dir, [DAY], make_rule_book(spark))
    assert collect_tuples(
        table.quarantine.read(), "fetch_id", "item_no", "reason", "content"
    ) == [
        (1, 2, "missing_id", "{}"),
        (1, 3, "missing_id", None),
        (3, None, "empty", None),
        (4, None, "empty", ""),
        (5, None, "bad_json", " "),
        (6, None, "bad_json", f"{list_body} x"),
        (7, None, "bad_json", "[]"),
        (11, None, "no_response", list_body),
        (12, None, "http_error", list_body),
    ]


def test_daily_run_counts_site_tables_once(spark, landed_dir, tmp_path, monkeypatch):
    original_site_rows = DailyRun._site_rows
    row_counters = []

    def read_site_rows_with_counter(run, days):
        df, rows_read = with_row_counter(original_site_rows(run, days))
        row_counters.append(rows_read)
        return df

    monkeypatch.setattr(DailyRun, "_site_rows", read_site_rows_with_counter)
    run = DailyRun(spark, landed_dir, f"{tmp_path}/out")
    assert run.run([DAY, THIRD_DAY]) == [THIRD_DAY]
    assert collect_tuples(run.warehouse.run_log.read(), "site1", "site4", "total") == [
        (0, 2, 2)
    ]
    # Both postings are scanned three times: for the count, the key comparison and the write.
    assert sum(counter.value for counter in row_counters) == 3 * 2


def test_daily_run_stops_on_stage_failure_and_completes_on_restart(
    spark, landed_dir, tmp_path, monkeypatch
):
    days = [DAY, NEXT_DAY, THIRD_DAY]
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Warehouse, "record_history", fail)
        DailyRun(spark, landed_dir, f"{tmp_path}/out").run(days)
    assert not (tmp_path / "out" / "handoff").exists()

    run = DailyRun(spark, landed_dir, f"{tmp_path}/out")
    run.run(days)
    assert collect_tuples(
        combine_posting_sets(**run.handoff.read()), "run_date", "title", "is_new"
    ) == [
        (DAY, "분석가 1", True),
        (DAY, "분석가 2", True),
        (NEXT_DAY, "분석가 2", False),
        (NEXT_DAY, "분석가 3", True),
    ]
    assert run.handoff.exports["all_jobs"].days() == [DAY, NEXT_DAY]
    assert collect_tuples(run.warehouse.run_log.read(), "run_date", "total") == [
        (DAY, 2),
        (NEXT_DAY, 2),
    ]
    assert collect_tuples(
        run.stage_log.read().filter(col("run_date") == DAY), "stage", "outcome"
    ) == [
        ("merge", "done"),
        ("merge", "failed"),
        *((stage, "done") for stage in ("publish", "site1", "site2", "site3", "site4")),
    ]


def test_redo_ingests_late_fetches_even_if_first_attempt_fails(
    spark, landed_dir, tmp_path, monkeypatch
):
    DailyRun(spark, landed_dir, f"{tmp_path}/out").run([DAY])
    late_data_dir = write_tables(
        tmp_path / "later",
        list_pages=[make_site4_page(DAY, 7)],
        keyword_rules=make_rule_rows(skill=["SQL"]),
    )
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(SiteTable, "build", fail)
        DailyRun(spark, late_data_dir, f"{tmp_path}/out").run([DAY], redo=True)
    run = DailyRun(spark, late_data_dir, f"{tmp_path}/out")
    run.run([DAY])
    assert collect_tuples(run.handoff.read()["all_jobs"], "title") == [("분석가 7",)]


def test_empty_day_stays_pending_and_backfill_republishes_next_day(spark, tmp_path):
    def read_exported_titles(manifest, export):
        for path in json.loads((tmp_path / "out/handoff" / manifest).read_text())[
            export
        ]:
            with (tmp_path / "out/handoff" / path).open(
                encoding="utf-8", newline=""
            ) as file:
                yield from (row["title"] for row in csv.DictReader(file))

    pages = [make_site4_page(DAY, 1), make_site4_page(THIRD_DAY, 2, 3)]
    rules = make_rule_rows(skill=["SQL"])
    initial_data_dir = write_tables(
        tmp_path / "early", list_pages=pages, keyword_rules=rules
    )
    assert DailyRun(spark, initial_data_dir, f"{tmp_path}/out").run(
        [DAY, NEXT_DAY, THIRD_DAY]
    ) == [NEXT_DAY]
    late_data_dir = write_tables(
        tmp_path / "late",
        list_pages=[*pages, make_site4_page(NEXT_DAY, 2)],
        keyword_rules=rules,
    )
    assert DailyRun(spark, late_data_dir, f"{tmp_path}/out").run([NEXT_DAY]) == []

    assert list(read_exported_titles(f"days/{NEXT_DAY}.json", "new_jobs")) == [
        "분석가 2"
    ]
    assert list(read_exported_titles("latest.json", "new_jobs")) == ["분석가 3"]
    assert sorted(read_exported_titles("latest.json", "all_jobs")) == [
        "분석가 2",
        "분석가 3",
    ]


def test_validation_deduplicates_fetches_and_preserves_body(spark, tmp_path):
    pages = [{"fetch_id": 1, "body": "{}"}] * 3 + [
        {"fetch_id": 2, "body": "<html>"}
    ] * 2
    validate_landing(
        spark, write_tables(tmp_path / "in", list_pages=pages), f"{tmp_path}/out", [DAY]
    )
    for subdir, expected_row in (
        ("usable", ("ok", "{}", 3)),
        ("quarantine", ("bad_json", "<html>", 2)),
    ):
        stored_df = spark.read.parquet(f"{tmp_path}/out/list_pages/{subdir}")
        assert collect_tuples(stored_df, "outcome", "body", "copies") == [expected_row]


def test_file_merge_compares_against_previous_day(spark, tmp_path):
    # The overlong record and the unclosed quote are synthetic, intentionally malformed input.
    inbox_files = {
        (DAY, "site1", "1.csv"): "url,title,skills\na,A,SQL\nb,B,SQL,stray\n",
        (DAY, "site1", "notes.csv"): "url,title,skills\nz,Z,SQL\n",
        (NEXT_DAY, "site4", "2.csv"): "skills,title,url\r\nSQL,A,a\r\nSQL,C,c",
        (THIRD_DAY, "site1", "3.csv"): 'url,title\na,"A',
    }
    for (day, site, filename), csv_text in inbox_files.items():
        partition_dir = tmp_path / "inbox" / f"run_date={day}" / f"source={site}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / filename).write_bytes(csv_text.encode())
    for day in (DAY, NEXT_DAY, THIRD_DAY, date(2030, 1, 1)):
        lines_df = read_inbox(spark, f"{tmp_path}/inbox", [day])
        warehouse = merge_files(
            lines_df, f"{tmp_path}/out", [day], make_rule_book(spark)
        )

    is_new_flags = collect_tuples(
        combine_posting_sets(**warehouse.posting_sets()), "run_date", "url", "is_new"
    )
    assert is_new_flags == [
        (DAY, "a", True),
        (NEXT_DAY, "a", False),
        (NEXT_DAY, "c", True),
    ]
    assert collect_tuples(warehouse.run_log.read(), "site1", "site4") == [
        (0, 2),
        (1, 0),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    quarantined = collect_tuples(
        quarantine_df.withColumn("name", substring_index("path", "/", -1)),
        "name",
        "record_no",
        "reason",
    )
    assert quarantined == [
        ("1.csv", 2, "overlong_record"),
        ("3.csv", None, "cut_file"),
        ("notes.csv", None, "misnamed_file"),
    ]


def test_multiline_records_stay_intact_and_ordered_across_input_splits(spark, tmp_path):
    records = [
        (record_no, f'line "one"\r\n\nline {record_no}' * (record_no % 4))
        for record_no in range(1, 2001)
    ]
    with (tmp_path / "jobs.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("url", "description"), *records])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    lines_df = collector_files.read_files(
        session, [("site1", f"{tmp_path}/jobs.csv")], DAY
    )
    assert lines_df.select("split").distinct().count() > 10
    assert (
        collect_tuples(
            collector_files.postings(collector_files.parse_records(lines_df)),
            "record_no",
            "description",
        )
        == records
    )


def test_archived_files_with_unsafe_source_names_stay_inside_inbox(spark, tmp_path):
    sources = ["", "../../../elsewhere", "새 사이트 100%+:*"]
    archive_df = make_df(
        spark,
        "source_files",
        [{"source": source, "csv_text": "url"} for source in sources],
    )
    write_inbox_files(archive_df, f"{tmp_path}/in box")
    lines_df = read_inbox(spark, f"{tmp_path}/in box", [DAY])
    assert collect_tuples(
        lines_df, *collector_files.FILE_COLUMNS, "line"
    ) == collect_tuples(archive_df)
    assert [path.name for path in tmp_path.iterdir()] == ["in box"]


def test_active_sheet_clears_without_open_postings_and_ignores_older_days(
    spark, tmp_path
):
    snapshots_df = make_df(
        spark,
        "posting_snapshots",
        [make_posting("a", day, deadline=str(DAY)) for day in (DAY, NEXT_DAY)],
    )
    sheet = ActiveSheet(spark, str(tmp_path))
    for day, expected_urls in (
        (DAY, [("a",)]),
        (DAY, [("a",)]),
        (NEXT_DAY, []),
        (DAY, []),
    ):
        sheet.refresh(snapshots_df, day)
        assert collect_tuples(sheet.read(), "url") == expected_urls


def test_alerts_are_idempotent_and_write_no_files_without_new_postings(spark, tmp_path):
    snapshots_df = make_df(
        spark,
        "posting_snapshots",
        [make_posting("100%s", day, company="가나") for day in (DAY, NEXT_DAY)],
    )
    outbox = AlertOutbox(spark, str(tmp_path))
    for day in (DAY, DAY, NEXT_DAY):
        outbox.announce(snapshots_df, Calendar([DAY, NEXT_DAY]), [day])
    assert collect_tuples(outbox.read(), "message") == [
        ("[새 공고] 가나 | 100%s\n마감: 상시채용\n100%s",)
    ]
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


def test_registry_resumes_without_double_counting_snapshots(
    spark, awkward_dir, tmp_path
):
    snapshots_df = read_table(spark, awkward_dir, "posting_snapshots")
    initial_snapshots_df = snapshots_df.filter(col("snapshot_date") <= SNAPSHOT_DAYS[3])
    PostingRegistry(spark, str(tmp_path)).catch_up(
        initial_snapshots_df, snapshots_per_step=1
    )
    registry = PostingRegistry(spark, str(tmp_path))
    assert registry.last_applied() == SNAPSHOT_DAYS[3]
    for _ in range(2):
        registry.catch_up(snapshots_df, snapshots_per_step=3)
    assert_same_rows(
        collect_dicts(registry.read()),
        sql_records(POSTING_REGISTRY_MERGE_SQL, awkward_dir),
    )


def test_backfilled_day_does_not_duplicate_next_day_alerts(spark, tmp_path):
    rows = [
        make_posting("a"),
        make_posting("b", NEXT_DAY),
        make_posting("c", NEXT_DAY),
        make_posting("b", THIRD_DAY),
    ]
    snapshots_df = make_df(spark, "posting_snapshots", rows)
    outbox = AlertOutbox(spark, str(tmp_path))
    outbox.announce(snapshots_df, Calendar([DAY, THIRD_DAY]), [THIRD_DAY])
    outbox.announce(snapshots_df, Calendar([DAY, NEXT_DAY, THIRD_DAY]), [NEXT_DAY])
    assert collect_tuples(outbox.read(), "url") == [("b",), ("c",)]


def test_registry_rebuilds_from_state_before_backfilled_day(
    spark, awkward_dir, tmp_path
):
    snapshots_df = read_table(spark, awkward_dir, "posting_snapshots")
    registry = PostingRegistry(spark, str(tmp_path))
    registry.catch_up(
        snapshots_df.filter(col("snapshot_date") != SNAPSHOT_DAYS[3]),
        snapshots_per_step=2,
    )
    with pytest.raises(ValueError, match="needs the snapshots"):
        registry.catch_up(snapshots_df.filter(col("snapshot_date") == SNAPSHOT_DAYS[3]))
    registry.catch_up(snapshots_df)
    assert registry.states.written_in()[SNAPSHOT_DAYS[1]] == 1
    assert_same_rows(
        collect_dicts(registry.read()),
        sql_records(POSTING_REGISTRY_MERGE_SQL, awkward_dir),
    )


def test_republishing_report_replaces_all_tables(spark, tmp_path):
    report = MarketReport(spark, str(tmp_path))
    rules = make_rule_book(spark, capability=[("SQL", "Data")])
    for skill in ("SQL", "Python"):
        report.publish(
            make_df(
                spark, "market_postings", [{"skills": skill, "industry": "금융·보험"}]
            ),
            rules,
        )
    assert collect_tuples(report.table("skill"), "skill", "ratio") == [
        ("Python", 100.0)
    ]
    assert collect_tuples(
        report.table("skill_pivot").filter("finance > 0"), "skill"
    ) == [("Python",)]
    assert collect_tuples(report.table("capability_pivot"), "finance", "media") == [
        (0.0, None)
    ]
    assert {path.name for path in (tmp_path / "version=2").iterdir()} >= set(SECTIONS)


def test_lineage_rerun_overwrites_only_target_partition(spark, tmp_path):
    duplicate_items = [
        {"id": posting_id, "title": "분석가 2", "job_description": "SQL"}
        for posting_id in (9, 8)
    ]
    pages = [
        make_site4_page(DAY, 1, 2),
        make_site4_page(NEXT_DAY, 2),
        {"source": "site4", "body": json.dumps({"data": duplicate_items})},
    ]
    data_dir = write_tables(
        tmp_path / "in", list_pages=pages, keyword_rules=make_rule_rows(skill=["SQL"])
    )
    command = [
        "lineage",
        "--run-date",
        str(DAY),
        "--data",
        data_dir,
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(command) == 1

    run = DailyRun(spark, data_dir, f"{tmp_path}/out")
    lineage = Lineage(spark, f"{tmp_path}/out/lineage")
    run.run([DAY, NEXT_DAY])
    lineage.trace(run, [DAY, NEXT_DAY])
    assert main(command) == 0
    assert (
        lineage.origins.written_in()
        == lineage.displaced.written_in()
        == {DAY: 2, NEXT_DAY: 1}
    )
    lineage_rows = collect_tuples(
        lineage.read(), "run_date", "list_fetch_id", "item_no", "displaced.item_no"
    )
    assert lineage_rows == [(DAY, 1, 1, []), (DAY, 1, 2, [1, 2]), (NEXT_DAY, 2, 1, [])]
