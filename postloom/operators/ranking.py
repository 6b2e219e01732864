"""Top-N selection over a whole table or per group.

Spark applies these limits in each task before the shuffle, so every task shuffles at most ``limit``
rows per group, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
)

from postloom.functions.expressions import ColumnOrName

COPIES = "copies"


def copies(df: DataFrame) -> Column:
    """Return each row's weight: the ``copies`` column if ``df`` is pre-aggregated, otherwise 1."""
    return col(COPIES) if COPIES in df.columns else lit(1).cast("long").alias(COPIES)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in a new ``place`` column."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def most_frequent(
    df: DataFrame, item_col: str, count_col: str, limit: int
) -> DataFrame:
    """Return the most frequent values of ``item_col`` with rank (``place``) and count; smaller values win ties."""
    counts = df.groupBy(item_col).agg(F.sum(copies(df)).alias(count_col))
    top_counts = counts.orderBy(desc(count_col), item_col).limit(limit)
    sorted_counts = sort_array(
        collect_list(struct(-col(count_col), item_col, count_col))
    )
    return (
        top_counts.agg(sorted_counts.alias("leaders"))
        .select(posexplode("leaders").alias("index", "leader"))
        .select(
            (col("index") + 1).alias("place"),
            f"leader.{item_col}",
            f"leader.{count_col}",
        )
    )


def most_frequent_per_group(
    df: DataFrame,
    group_by: str | Sequence[str],
    item_col: str,
    count_col: str,
    limit: int,
) -> DataFrame:
    """Compute ``most_frequent`` for each group defined by the ``group_by`` column or columns."""
    keys = [group_by] if isinstance(group_by, str) else group_by
    counts = df.groupBy(*keys, item_col).agg(F.sum(copies(df)).alias(count_col))
    return top_n_per_group(counts, keys, [desc(count_col), item_col], limit).select(
        *keys, "place", item_col, count_col
    )
