"""Command-line interface with one subcommand per job, each taking a data folder, an output folder and any dates."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postloom.analytics.collection import with_stale_fallback
from postloom.learning.industry import IndustryClassifier
from postloom.learning.roles import RoleReport
from postloom.learning.salary import SalaryEstimator
from postloom.learning.skill_tags import SkillTagger
from postloom.model import SITES
from postloom.operators.calendar import Calendar
from postloom.plans.backfill import DAYS_PER_STEP, backfill
from postloom.plans.daily_run import DailyRun
from postloom.plans.file_merge import merge_files
from postloom.plans.handoff import CsvExporter
from postloom.plans.landing import validate_landing
from postloom.plans.late_deliveries import merge_deliveries
from postloom.plans.lineage import Lineage
from postloom.plans.notifications import ActiveSheet, AlertOutbox
from postloom.plans.reach import ReachSummaries
from postloom.plans.refresh import EmptyRunError, Refresh
from postloom.plans.registry import PostingRegistry
from postloom.plans.report import MarketReport, refresh_and_report
from postloom.plans.rule_replay import replay_rule_change
from postloom.plans.site_tables import SiteTable
from postloom.plans.warehouse import Warehouse
from postloom.queries.catalog import QUERIES
from postloom.session import get_session
from postloom.sources.collector_files import write_inbox_files, read_files, read_inbox
from postloom.sources.rules import Rule, RuleBook, RuleChange
from postloom.sources.tables import has_table, read_table
from postloom.storage.tables import VersionedFolder
from postloom.streaming.pages import CrawlMonitor, ListingIngest
from postloom.streaming.sightings import (
    CurrentPostings,
    ListingSpells,
    StreamingDailyMerge,
    NewPostingAlerts,
)

log = logging.getLogger(__name__)

LEARNERS = {
    "industry": IndustryClassifier,
    "salary": SalaryEstimator,
    "skills": SkillTagger,
}
STREAMS = {
    "ingest": ListingIngest,
    "monitor": CrawlMonitor,
    "alerts": NewPostingAlerts,
    "merge": StreamingDailyMerge,
    "current": CurrentPostings,
    "spells": ListingSpells,
}
MAX_DISPLAY_ROWS = 100

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the process exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("postloom").setLevel(logging.INFO)
    try:
        options.run(get_session(), options)
    except EmptyRunError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="postloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Options], None],
        requires_date: bool = False,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--data", required=True, help="folder of input tables")
        subparser.add_argument("--output", required=True, help="folder to write to")
        if requires_date:
            subparser.add_argument(
                "--run-date",
                required=True,
                type=date.fromisoformat,
                help="as yyyy-mm-dd",
            )
        return subparser

    add_command("validate", _validate, requires_date=True)
    add_command("site-table", _build_site_table, requires_date=True).add_argument(
        "site", choices=SITES
    )
    daily_parser = add_command("daily-run", _run_daily, requires_date=True)
    daily_parser.add_argument(
        "--redo", action="store_true", help="also repeat the stages that are done"
    )
    refresh_parser = add_command("refresh", _refresh, requires_date=True)
    refresh_parser.add_argument(
        "--reports", help="also write the day's market report to this folder"
    )
    merge_late_parser = add_command("merge-late", _merge_late)
    merge_late_parser.add_argument(
        "--landed-after",
        type=datetime.fromisoformat,
        help="as yyyy-mm-ddThh:mm; default: any time",
    )
    merge_late_parser.add_argument(
        "--replay",
        action="store_true",
        help="log each run at the time when its last row landed",
    )
    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument(
        "--first-day", type=date.fromisoformat, help="default: the earliest with rows"
    )
    backfill_parser.add_argument(
        "--last-day", type=date.fromisoformat, help="default: the latest with rows"
    )
    backfill_parser.add_argument(
        "--days-per-step",
        type=int,
        default=DAYS_PER_STEP,
        help="days merged in the same jobs",
    )
    merge_files_parser = add_command("merge-files", _merge_files, requires_date=True)
    input_group = merge_files_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--inbox", help="folder of the collectors' CSV files by day and site"
    )
    input_group.add_argument(
        "--file",
        nargs=2,
        action="append",
        metavar=("SITE", "PATH"),
        help="one CSV file; repeatable",
    )
    for subparser in (refresh_parser, backfill_parser):
        subparser.add_argument(
            "--reuse-stale",
            action="store_true",
            help="for a silent site, take its last delivery",
        )
    for subparser in (
        daily_parser,
        refresh_parser,
        backfill_parser,
        merge_files_parser,
    ):
        subparser.add_argument(
            "--run-time",
            type=time.fromisoformat,
            help="as hh:mm, for the run log; default: now",
        )
    add_command("lineage", _trace_lineage, requires_date=True)
    replay_parser = add_command("replay-rules", _replay_rules)
    add_rule_option = partial(
        replay_parser.add_argument, action="append", default=[], help="repeatable"
    )
    add_rule_option("--remove", dest="removed", nargs=2, metavar=("SET", "KEYWORD"))
    add_rule_option("--add", dest="added", nargs=2, metavar=("SET", "KEYWORD"))
    add_rule_option(
        "--add-labelled", dest="added", nargs=3, metavar=("SET", "KEYWORD", "LABEL")
    )
    add_command("restore-files", _restore_files, requires_date=True)
    add_command("publish", _publish, requires_date=True)
    add_command("reach", _update_reach, requires_date=True)
    for name, handler in {
        "report": _report,
        "roles": _cluster_roles,
        "train": _train,
        "predict": _predict,
    }.items():
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--warehouse",
            help="take a day's active postings from here instead of market_postings",
        )
        subparser.add_argument(
            "--run-date", type=date.fromisoformat, help="that day; default: the newest"
        )
        if handler in (_train, _predict):
            subparser.add_argument("model", choices=LEARNERS)
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="folder in which Parquet files of the job's input land",
    )
    stream_parser.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    add_command("query", _query).add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    return parser


def _validate(spark: SparkSession, options: Options) -> None:
    """Validate a day's landed responses, quarantine invalid ones and show the counts."""
    validate_landing(spark, options.data, options.output, [options.run_date]).show(
        MAX_DISPLAY_ROWS
    )


def _build_site_table(spark: SparkSession, options: Options) -> None:
    """Build one site's postings table from a day's landed responses."""
    rules = RuleBook.read(spark, options.data)
    SiteTable(spark, options.output, options.site).build(
        options.data, [options.run_date], rules
    )


def _run_daily(spark: SparkSession, options: Options) -> None:
    """Run the daily pipeline from landed responses to export files, resuming any incomplete run."""
    if DailyRun(spark, options.data, options.output, options.run_time).run(
        [options.run_date], redo=options.redo
    ):
        raise EmptyRunError(
            f"Nothing usable has landed for {options.run_date}; the day stays pending."
        )


def _refresh(spark: SparkSession, options: Options) -> None:
    """Merge a day's collected rows into the warehouse and optionally report on its active postings."""
    refresh = _create_refresh(spark, options)
    source_rows = _load_collected_rows(spark, options)
    if options.reports:
        refresh_and_report(refresh, source_rows, [options.run_date], options.reports)
    else:
        refresh.run(source_rows, [options.run_date])


def _merge_late(spark: SparkSession, options: Options) -> None:
    """Reprocess each day with rows that landed after a given time, and correct the following day."""
    refresh = Refresh.between(spark, options.data, options.output)
    source_rows = read_table(spark, options.data, "source_postings", positions=True)
    merge_deliveries(refresh, source_rows, options.landed_after, replay=options.replay)


def _trace_lineage(spark: SparkSession, options: Options) -> None:
    """Trace the postings of a completed daily run in --output to their source fetches and dropped duplicates."""
    daily_run = DailyRun(spark, options.data, options.output)
    if options.run_date not in daily_run.warehouse.all_jobs.days():
        raise EmptyRunError(f"No daily run has stored postings of {options.run_date}.")
    Lineage(spark, f"{options.output}/lineage").trace(daily_run, [options.run_date])


def _replay_rules(spark: SparkSession, options: Options) -> None:
    """Write the merged postings that a keyword rule change would add, remove or relabel, and show the counts."""
    change = RuleChange(
        [Rule(*rule) for rule in options.removed],
        [Rule(*rule) for rule in options.added],
    )
    effects = replay_rule_change(spark, options.data, options.output, change)
    effects.groupBy("effect", "source").count().orderBy("effect", "source").show(
        MAX_DISPLAY_ROWS
    )


def _backfill(spark: SparkSession, options: Options) -> None:
    """Backfill the warehouse's missing or incomplete days within a date range."""
    refresh = _create_refresh(spark, options)
    source_rows = _load_collected_rows(spark, options)
    backfill(
        refresh, source_rows, options.first_day, options.last_day, options.days_per_step
    )


def _merge_files(spark: SparkSession, options: Options) -> None:
    """Merge a day's collector files into CSV files of all, new and active postings."""
    day = options.run_date
    lines = (
        read_inbox(spark, options.inbox, [day])
        if options.inbox
        else read_files(spark, options.file, day)
    )
    warehouse = merge_files(
        lines,
        options.output,
        [day],
        RuleBook.read(spark, options.data),
        options.run_time,
    )
    if day not in warehouse.all_jobs.days():
        raise EmptyRunError(f"No collector file of {day} has a readable record.")


def _restore_files(spark: SparkSession, options: Options) -> None:
    """Restore a day's archived collector files to an inbox for inspection or reprocessing."""
    archive = read_table(spark, options.data, "source_files")
    write_inbox_files(
        archive.filter(archive["run_date"] == options.run_date), options.output
    )


def _publish(spark: SparkSession, options: Options) -> None:
    """Update the CSV exports, sheet, alert outbox and registry from a daily snapshot of the warehouse in --data."""
    warehouse = Warehouse.at(spark, options.data)
    day = options.run_date
    calendar = Calendar(warehouse.all_jobs.days())
    registry = PostingRegistry(spark, f"{options.output}/registry")
    if day not in calendar.days:
        raise EmptyRunError(f"The warehouse has no snapshot of {day}.")
    last_day = max([day, *registry.states.days()])
    snapshots = warehouse.all_jobs.read(
        snapshot_day for snapshot_day in calendar.days if snapshot_day <= last_day
    )
    CsvExporter(spark, f"{options.output}/handoff").publish_from(warehouse, [day])
    ActiveSheet(spark, f"{options.output}/sheet").refresh(snapshots, day)
    AlertOutbox(spark, f"{options.output}/outbox").announce(snapshots, calendar, [day])
    registry.catch_up(snapshots)


def _report(spark: SparkSession, options: Options) -> None:
    """Write all market report tables."""
    MarketReport(spark, options.output).publish(
        _load_open_postings(spark, options), RuleBook.read(spark, options.data)
    )


def _update_reach(spark: SparkSession, options: Options) -> None:
    """Add a day's summary of distinct postings and employers, and show weekly and overall estimates."""
    summaries = ReachSummaries(spark, options.output)
    summaries.update(
        read_table(spark, options.data, "source_postings"), [options.run_date]
    )
    summaries.by_period().filter("grain <> 'day'").orderBy(
        "grain", "period_start", "source"
    ).show(MAX_DISPLAY_ROWS)


def _cluster_roles(spark: SparkSession, options: Options) -> None:
    """Cluster open postings into roles by their skills and profile each cluster."""
    RoleReport(spark, options.output).publish(_load_open_postings(spark, options))


def _train(spark: SparkSession, options: Options) -> None:
    """Train a model on the open postings, save it and log its holdout metrics."""
    LEARNERS[options.model](spark, f"{options.output}/models").train(
        _load_open_postings(spark, options)
    )


def _predict(spark: SparkSession, options: Options) -> None:
    """Score the open postings with the latest model saved in the output folder."""
    learner = LEARNERS[options.model](spark, f"{options.output}/models")
    with VersionedFolder(
        spark, f"{options.output}/predictions"
    ).new_version() as version_path:
        learner.predict(_load_open_postings(spark, options)).write.parquet(version_path)


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job over the files in an inbox, resuming from its checkpoint."""
    job_class = STREAMS[options.job]
    extra_args = (
        [RuleBook.read(spark, options.data)] if job_class is StreamingDailyMerge else []
    )
    job = job_class(spark, options.output, *extra_args)
    if job_class is NewPostingAlerts and has_table(
        spark, options.data, "posting_snapshots"
    ):
        job.mark_known(read_table(spark, options.data, "posting_snapshots"))
    job.start(options.inbox, options.every).awaitTermination()


def _query(spark: SparkSession, options: Options) -> None:
    """Write the result of a named query to a new Parquet folder."""
    QUERIES[options.name](spark, options.data).write.parquet(options.output)


def _load_open_postings(spark: SparkSession, options: Options) -> DataFrame:
    if not options.warehouse:
        return read_table(spark, options.data, "market_postings")
    warehouse = Warehouse.at(spark, options.warehouse)
    days = [
        day for day in warehouse.active_jobs.days() if options.run_date in (day, None)
    ]
    if not days:
        raise EmptyRunError(
            f"The warehouse has no snapshot of {options.run_date or 'any day'}."
        )
    return warehouse.open_postings(days[-1])


def _load_collected_rows(spark: SparkSession, options: Options) -> DataFrame:
    # A stale row is reused for several days, so its position would not be a unique identifier.
    source_rows = read_table(
        spark, options.data, "source_postings", positions=not options.reuse_stale
    )
    return with_stale_fallback(source_rows) if options.reuse_stale else source_rows


def _create_refresh(spark: SparkSession, options: Options) -> Refresh:
    return Refresh.between(spark, options.data, options.output, options.run_time)
