"""Dry-run a keyword rule change against the source rows to preview its impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from postloom.operators.duplicates import drop_duplicates
from postloom.operators.enrichment import is_relevant, with_industry, with_skills
from postloom.operators.frames import with_materialized_column
from postloom.sources.rules import RuleBook, RuleChange
from postloom.sources.tables import read_table
from postloom.storage.tables import OverwriteTable

# Columns derived from the rules, which also determine whether a posting is filtered out.
DERIVED_COLUMNS = ("industry", "skills")


def compute_rule_change_impact(
    source_rows: DataFrame, rules: RuleBook, change: RuleChange
) -> DataFrame:
    """Return the merged postings that ``change`` would add, remove or relabel, with their old and new values.

    Deduplication does not depend on the rules, so it runs once. Both rule sets are then evaluated on each
    remaining row in the same task, which avoids joining the two results.
    """
    deduplicated = drop_duplicates(source_rows).fillna("", ["url"])
    evaluated = _with_outcome(
        _with_outcome(deduplicated, "old", rules), "new", rules.changed(change)
    )
    old, new = col("old"), col("new")
    return evaluated.filter(~old.eqNullSafe(new)).select(
        "run_date",
        "url",
        "row_id",
        "source",
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("effect"),
        *(
            col(version)[name].alias(f"{version}_{name}")
            for name in DERIVED_COLUMNS
            for version in ("old", "new")
        ),
    )


def replay_rule_change(
    spark: SparkSession, data_dir: str, output_dir: str, change: RuleChange
) -> DataFrame:
    """Write and return the impact of ``change`` on all days in ``data_dir``, without modifying the input."""
    source_rows = read_table(
        spark, data_dir, "source_postings", spread=True, positions=True
    )
    impact = compute_rule_change_impact(
        source_rows, RuleBook.read(spark, data_dir), change
    )
    table = OverwriteTable(spark, output_dir, impact.schema.toDDL())
    table.replace(impact)
    return table.read()


def _with_outcome(df: DataFrame, output_column: str, rules: RuleBook) -> DataFrame:
    """Add a struct of the values derived by ``rules`` (null if the merge drops the row), preserving source values."""
    enriched = with_industry(
        with_skills(df.withColumn("collected", struct(*DERIVED_COLUMNS)), rules), rules
    )
    evaluated = with_materialized_column(
        enriched, output_column, when(is_relevant(), struct(*DERIVED_COLUMNS))
    )
    return evaluated.withColumns(
        {column: col("collected")[column] for column in DERIVED_COLUMNS}
    ).drop("collected")
