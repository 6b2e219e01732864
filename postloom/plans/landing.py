"""Validate landed responses before parsing."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from postloom.analytics.collection import summarize_fetch_outcomes
from postloom.operators.distribution import broadcast_if_small
from postloom.operators.frames import union_by_name
from postloom.operators.ranking import first_per_group
from postloom.plans.concurrency import run_concurrently
from postloom.sources import landed
from postloom.sources.tables import SCHEMAS, read_table
from postloom.storage.scratch import materialize
from postloom.storage.tables import DatePartitionedTable


def validate_landing(
    spark: SparkSession, data_dir: str, output_dir: str, days: Sequence[date]
) -> DataFrame:
    """Deduplicate the fetches for ``days`` and write them to ``<table>/usable`` or ``<table>/quarantine``.

    Output rows keep their original columns and add ``outcome`` and ``copies``, the count before deduplication.
    Returns the counts per table, day, site and outcome.
    """
    write_tasks, output_tables = [], []
    for name in landed.LANDED_TABLES:
        fetches = read_table(spark, data_dir, name).filter(col("run_date").isin(*days))
        for split_name, split_df in split_valid_and_quarantined(fetches, name).items():
            table = DatePartitionedTable(
                spark,
                f"{output_dir}/{name}/{split_name}",
                f"{SCHEMAS[name]}, outcome string, copies bigint",
            )
            write_tasks.append(partial(table.replace, split_df, days))
            output_tables.append((name, table))
    run_concurrently(spark, *write_tasks)
    return union_by_name(
        summarize_fetch_outcomes(table.read(days), name)
        for name, table in output_tables
    )


def split_valid_and_quarantined(
    fetches: DataFrame, table_name: str
) -> dict[str, DataFrame]:
    """Deduplicate a landed table's fetches and split them into ``usable`` and ``quarantine``.

    A single validation pass flags invalid or duplicate fetches, shuffling only IDs and outcomes.
    All other rows pass through as read.
    """
    is_valid = col("outcome") == landed.OUTCOME_OK
    outcomes = fetches.select(
        "fetch_id", landed.fetch_outcome(table_name).alias("outcome")
    )
    fetch_stats = outcomes.groupBy("fetch_id").agg(
        F.min("outcome").alias("outcome"), count("*").alias("copies")
    )
    flagged_ids = broadcast_if_small(
        materialize(fetch_stats.filter(~is_valid | (col("copies") > 1)), "odd-fetches")
    )

    flagged_df = first_per_group(
        fetches.join(flagged_ids, "fetch_id"), ["fetch_id", "outcome"], ["fetched_at"]
    )
    clean_df = fetches.join(flagged_ids, "fetch_id", "left_anti")
    clean_df = clean_df.withColumns(
        {"outcome": lit(landed.OUTCOME_OK), "copies": lit(1)}
    )
    return {
        "usable": clean_df.unionByName(flagged_df.filter(is_valid)),
        "quarantine": flagged_df.filter(~is_valid),
    }
