"""Running totals and predecessor lookups that avoid moving a whole group or table into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

MIN_BUCKETS = 256
MAX_BUCKETS = 2**20


def bucket_count(df: DataFrame) -> int:
    """Return the number of buckets per group: a power of two, several times the session's shuffle partitions."""
    target_buckets = 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(MIN_BUCKETS, 1 << (target_buckets - 1).bit_length()), MAX_BUCKETS)


def hash_range_bucket(hashes: Column, num_buckets: int) -> Column:
    """Map each 64-bit hash to one of ``num_buckets`` ranges, preserving hash order for any bucket count."""
    return shiftright(hashes, 65 - num_buckets.bit_length())


def exclusive_running_sum(
    amount: Column, keys: Sequence[str], order_by: Sequence[str | Column]
) -> Column:
    """Sum ``amount`` over the preceding rows with the same keys, excluding the current row."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(amount).over(window) - amount


def with_earlier_row(
    df: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct of the ``order_by`` columns of some earlier row with the same key, or null for a key's first row.

    Each row points to its predecessor within a salt bucket, and the first rows of the buckets are then chained
    together. No row is referenced by more than two others, and each task handles only a fraction of a key's rows.
    """
    previous = lag(struct(*order_by))
    salt = pmod(xxhash64(order_by[0]), lit(bucket_count(df)))

    def repartition_with_salt(input_df: DataFrame, salt_col: Column) -> DataFrame:
        return input_df.withColumn("_lane", salt_col).repartition(key, "_lane")

    salted_window = Window.partitionBy(key, "_lane").orderBy(*order_by)
    chained = repartition_with_salt(df, salt).withColumn(
        output_col, previous.over(salted_window)
    )
    first_rows_colocated = repartition_with_salt(
        chained, when(col(output_col).isNotNull(), salt)
    )
    return first_rows_colocated.withColumn(
        output_col, coalesce(output_col, previous.over(salted_window))
    ).drop("_lane")
