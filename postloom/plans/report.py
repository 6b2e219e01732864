"""Build the job market report tables from an export of active postings or from daily warehouse snapshots.

The postings are scanned twice regardless of the number of days: once to count categorical values and once
to count text features. All report sections are derived from these aggregates.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    explode,
    flatten,
    lit,
    map_from_arrays,
    transform,
    when,
)

from postloom.analytics import capabilities, market, skills, wording
from postloom.functions.text import (
    TERM_PATTERN,
    TOKEN_PATTERN,
    WORD_PATTERN,
    word_bigrams,
    words,
)
from postloom.operators.frames import union_by_name
from postloom.operators.periods import WHOLE_TABLE, DailyPeriods, Periods
from postloom.operators.ranking import COPIES, most_frequent_per_group
from postloom.plans.concurrency import run_concurrently
from postloom.plans.refresh import Refresh
from postloom.plans.warehouse import Warehouse
from postloom.sources.rules import RuleBook
from postloom.storage.scratch import materialize
from postloom.storage.tables import DatePartitionedTable, VersionedFolder


class MetricSpec(NamedTuple):
    """Names of the columns in a section table that hold a metric's value, item and scope."""

    value: str
    item: str | None = None
    scope: str | None = None


SECTIONS = {
    "total": MetricSpec("postings"),
    "source": MetricSpec("postings", "source"),
    "industry": MetricSpec("postings", "industry"),
    "location": MetricSpec("postings", "location"),
    "skill": MetricSpec("ratio", "skill"),
    "industry_skill": MetricSpec("mentions", "skill", "industry"),
    "skill_matrix": MetricSpec("ratio", "skill", "industry"),
    "capability": MetricSpec("per_posting", "category", "industry"),
    "top_capability": MetricSpec("per_posting", "category", "industry"),
    "experience": MetricSpec("value", "statistic"),
    "histogram": MetricSpec("postings", "bin_no"),
    "token": MetricSpec("occurrences", "token", "industry"),
    "phrase": MetricSpec("occurrences", "phrase", "industry"),
    "term": MetricSpec("occurrences", "token"),
}


_SHARES_SCHEMA = (
    "breakdown string, source string, industry string, postings bigint, share double"
)
_CAPABILITIES_SCHEMA = "industry string, category string, occurrences bigint, postings bigint, per_posting double, place int"

TABLE_SCHEMAS = {
    "source_industry": _SHARES_SCHEMA,
    "total": _SHARES_SCHEMA,
    "source": _SHARES_SCHEMA,
    "industry": _SHARES_SCHEMA,
    "location": "place int, location string, postings bigint",
    "skill": "place int, skill string, mentions bigint, ratio double",
    "industry_skill": "industry string, place int, skill string, mentions bigint",
    "skill_matrix": "industry string, skill string, postings bigint, ratio double",
    "skill_pivot": "skill string"
    + "".join(f", {name} double" for name in skills.MAIN_INDUSTRIES),
    "capability": _CAPABILITIES_SCHEMA,
    "top_capability": _CAPABILITIES_SCHEMA,
    "capability_pivot": "category string"
    + "".join(f", {name} double" for name in capabilities.STUDIED_INDUSTRIES),
    "experience": "statistic string, value double",
    "histogram": "bin_no int, bin_from double, bin_to double, postings bigint",
    "token": "industry string, place int, token string, occurrences bigint",
    "phrase": "industry string, place int, phrase string, occurrences bigint",
    "term": "place int, token string, occurrences bigint",
}

Tables = Iterator[tuple[str, DataFrame]]


class MarketReport(VersionedFolder):
    """A versioned report with one table per section, plus ``skill_pivot`` and ``capability_pivot``."""

    def publish(self, postings: DataFrame, rules: RuleBook) -> None:
        """Write all tables and atomically replace the previous report."""
        with self.new_version() as version_dir:
            _write_tables(
                postings,
                rules,
                WHOLE_TABLE,
                lambda name, df: df.write.parquet(f"{version_dir}/{name}"),
            )

    def table(self, name: str) -> DataFrame:
        """Read a table from the latest report version."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.latest()}/{name}"
        )

    def figures(self) -> DataFrame:
        """Return the latest report's metrics in long format: ``section``, ``scope``, ``item`` and ``figure``."""
        return _union_section_metrics(self.table)


class DailyReports:
    """A directory of ``MarketReport`` tables, each partitioned by ``run_date``."""

    def __init__(self, spark: SparkSession, report_dir: str):
        self.tables = {
            name: DatePartitionedTable(
                spark, f"{report_dir}/{name}", f"run_date date, {schema}"
            )
            for name, schema in TABLE_SCHEMAS.items()
        }

    def publish(
        self, warehouse: Warehouse, days: Sequence[date], rules: RuleBook
    ) -> None:
        """Build reports from the stored active postings for ``days``, overwriting only those partitions."""
        if days:
            postings = warehouse.active_jobs.read(days).withColumnRenamed(
                "snapshot_date", "run_date"
            )
            _write_tables(
                postings,
                rules,
                DailyPeriods(days),
                lambda name, df: self.tables[name].replace(df, days),
            )

    def figures(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the ``MarketReport.figures`` metrics per ``run_date``, for all reported days by default."""
        return _union_section_metrics(
            lambda name: self.tables[name].read(days), "run_date"
        )


def refresh_and_report(
    refresh: Refresh, source_rows: DataFrame, days: Sequence[date], report_dir: str
) -> DailyReports:
    """Merge the source rows for ``days``, then build each day's report from its stored active postings."""
    refresh.run(source_rows, days)
    reports = DailyReports(source_rows.sparkSession, report_dir)
    reports.publish(refresh.warehouse, days, refresh.rules)
    return reports


def count_values(postings: DataFrame, periods: Periods) -> DataFrame:
    """Count rows as ``copies`` for each grouping set the report needs; columns outside a row's set are null."""
    grouping_sets = [
        ["industry", "source"],
        ["industry", "skills"],
        ["location"],
        ["experience"],
    ]
    columns = (*periods.keys, "industry", "source", "skills", "location", "experience")
    grouped = postings.fillna("").groupingSets(
        [[*periods.keys, *names] for names in grouping_sets], *columns
    )
    return grouped.agg(count("*").alias(COPIES))


def count_texts(postings: DataFrame, rules: RuleBook, periods: Periods) -> DataFrame:
    """Count each ``item`` (term, token, phrase or capability label) as ``copies`` per ``industry`` and ``kind``."""
    stopwords = rules.keywords("stopword")
    is_target_industry = col("industry").isin(*wording.INDUSTRIES)
    capability_labels = transform(
        capabilities.match_capability_keywords(rules),
        lambda hit: array_repeat(hit["label"], hit["occurrences"].cast("int")),
    )
    items = {
        "term": words("description", TERM_PATTERN, stopwords),
        "token": when(
            is_target_industry, words("description", TOKEN_PATTERN, stopwords)
        ),
        "phrase": when(
            is_target_industry,
            word_bigrams(words("description", WORD_PATTERN, stopwords)),
        ),
        "label": when(is_target_industry, flatten(capability_labels)),
    }
    items_by_kind = map_from_arrays(lit(list(items)), array(*items.values()))
    keys = [*periods.keys, "industry"]
    item_arrays = postings.select(*keys, explode(items_by_kind).alias("kind", "items"))
    exploded_items = item_arrays.select("kind", *keys, explode("items").alias("item"))
    return exploded_items.groupBy("kind", *keys, "item").agg(count("*").alias(COPIES))


def _write_tables(
    postings: DataFrame,
    rules: RuleBook,
    periods: Periods,
    write_table: Callable[[str, DataFrame], None],
) -> None:
    spark = postings.sparkSession
    value_counts = materialize(count_values(postings, periods), "value-counts")

    def write_concurrently(tables: Tables) -> None:
        run_concurrently(
            spark, *(partial(write_table, name, df) for name, df in tables)
        )

    table_groups = (
        _build_value_tables(value_counts, periods),
        _build_text_tables(postings, value_counts, rules, periods),
    )
    run_concurrently(
        spark, *(partial(write_concurrently, tables) for tables in table_groups)
    )


def _union_section_metrics(
    read_section: Callable[[str], DataFrame], *keys: str
) -> DataFrame:
    def to_label(column: str | None) -> Column:
        return col(column).cast("string") if column else lit("")

    return union_by_name(
        read_section(section).select(
            *keys,
            lit(section).alias("section"),
            to_label(spec.scope).alias("scope"),
            to_label(spec.item).alias("item"),
            col(spec.value).cast("double").alias("figure"),
        )
        for section, spec in SECTIONS.items()
    )


def _build_value_tables(value_counts: DataFrame, periods: Periods) -> Tables:
    def get_counts(column: str) -> DataFrame:
        return value_counts.filter(col(column).isNotNull())

    counts = market.count_by_source_industry(get_counts("source"), periods)
    yield "source_industry", counts
    for breakdown in ("total", "source", "industry"):
        yield breakdown, counts.filter(col("breakdown") == breakdown)
    yield "location", market.top_locations(get_counts("location"), periods=periods)
    summary = market.experience_summary(get_counts("experience"), periods)
    yield "experience", summary.unpivot(list(periods.keys), None, "statistic", "value")
    yield "histogram", market.experience_histogram(
        get_counts("experience"), periods=periods
    )

    matrix = skills.build_skill_matrix(get_counts("skills"), periods=periods)
    yield "skill_matrix", matrix
    yield "skill_pivot", skills.skill_pivot(matrix, periods=periods)
    yield "skill", skills.skill_frequency(get_counts("skills"), periods=periods)
    yield "industry_skill", skills.top_skills_by_industry(
        get_counts("skills"), periods=periods
    )


def _build_text_tables(
    postings: DataFrame, value_counts: DataFrame, rules: RuleBook, periods: Periods
) -> Tables:
    text_counts = materialize(count_texts(postings, rules, periods), "text-counts")

    def get_counts(kind: str, item_column: str) -> DataFrame:
        return text_counts.filter(col("kind") == kind).withColumnRenamed(
            "item", item_column
        )

    mentions = get_counts("label", "label").withColumnRenamed(COPIES, "occurrences")
    posting_counts = value_counts.filter("source IS NOT NULL")
    ranked = capabilities.rank_capabilities(
        mentions, posting_counts, rules, wording.INDUSTRIES, periods
    )
    yield "capability", ranked
    yield "top_capability", capabilities.top_capabilities(ranked)
    yield "capability_pivot", capabilities.capability_pivot(ranked, periods=periods)

    group_keys = [*periods.keys, "industry"]
    for kind in ("token", "phrase"):
        yield kind, most_frequent_per_group(
            get_counts(kind, kind), group_keys, kind, "occurrences", wording.TOP_WORDS
        )
    yield "term", periods.most_frequent(
        get_counts("term", "token"), "token", "occurrences", wording.TOP_TERMS
    )
