"""Deduplicate each day's postings in two stages: first by URL, then by company and title.

The stages cannot be combined into one filter, because a row dropped as a URL duplicate must not cause
another row to be dropped as a title duplicate. Blank keys are treated as regular values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from postloom.operators.distribution import with_group_min
from postloom.operators.positions import position_columns, filter_by_positions
from postloom.operators.ranking import first_per_group

URL_DEDUP_KEYS = ("run_date", "url")
VACANCY_DEDUP_KEYS = ("run_date", "company", "title")
DEDUP_COLUMNS = ["url", "company", "title"]

# Determines which duplicate is kept: site priority first, then ingestion order.
LANDING_ORDER = ("source", "row_id")


def deduplicate_by_url(
    rows: DataFrame, order: Sequence[str] = LANDING_ORDER
) -> DataFrame:
    """Keep the first row per run date and URL (stage one)."""
    return first_per_group(rows.fillna("", DEDUP_COLUMNS), URL_DEDUP_KEYS, order)


def deduplicate_by_vacancy(
    rows: DataFrame, order: Sequence[str] = LANDING_ORDER
) -> DataFrame:
    """Keep the first row per run date, company and title (stage two)."""
    return first_per_group(rows.fillna("", DEDUP_COLUMNS), VACANCY_DEDUP_KEYS, order)


def drop_duplicates(rows: DataFrame, order: Sequence[str] = LANDING_ORDER) -> DataFrame:
    """Apply both deduplication stages. ``order`` must uniquely identify a row within its run date.

    The stages run on the key columns only, so descriptions are shuffled once instead of twice,
    and not at all if the rows were read with position columns.
    """
    id_cols = ["run_date", *order]
    position_cols = position_columns(rows)
    deduped_df = deduplicate_by_vacancy(
        deduplicate_by_url(
            rows.select(*id_cols, *DEDUP_COLUMNS, *position_cols), order
        ),
        order,
    )
    return (
        filter_by_positions(rows, deduped_df)
        if position_cols
        else rows.join(deduped_df, id_cols, "left_semi")
    )


def explain_duplicates(rows: DataFrame) -> DataFrame:
    """Return each row's deduplication ``verdict`` and ``winner_row_id``, the id of the row kept at that stage."""
    keys_df = rows.select("run_date", *LANDING_ORDER, *DEDUP_COLUMNS).fillna(
        "", DEDUP_COLUMNS
    )
    url_duplicates = _label_duplicates(keys_df, URL_DEDUP_KEYS, "same_url").filter(
        col("verdict") != "kept"
    )
    return url_duplicates.unionByName(
        _label_duplicates(
            deduplicate_by_url(keys_df), VACANCY_DEDUP_KEYS, "same_company_title"
        )
    )


def _label_duplicates(
    rows: DataFrame, keys: Sequence[str], duplicate_verdict: str
) -> DataFrame:
    rows_with_min = with_group_min(
        rows, keys, struct(*LANDING_ORDER), "winner", spread_by="row_id"
    )
    verdict = when(col("winner.row_id") == col("row_id"), "kept").otherwise(
        duplicate_verdict
    )
    return rows_with_min.select(
        "row_id",
        "run_date",
        verdict.alias("verdict"),
        col("winner.row_id").alias("winner_row_id"),
    )
