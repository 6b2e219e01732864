"""Skew-resistant joins and aggregations for data with hot keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, pmod, xxhash64

from postloom.functions.expressions import ColumnOrName
from postloom.session import default_setting

SALT = "_salt"
MIN_SALTS = 256

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 2**20

MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
SPLITS_PER_SLOT = 16


def get_parallelism(rows: DataFrame) -> int:
    """Return the default parallelism of the Spark context that ``rows`` belongs to."""
    return rows.sparkSession.sparkContext.defaultParallelism


@contextmanager
def fine_splits(spark: SparkSession) -> Iterator[None]:
    """Read files in many small partitions, so that heavy work on a subset of a table uses all cores without a shuffle.

    A minimum partition count already set on the session takes precedence.
    """
    with default_setting(
        spark,
        MIN_SPLITS_SETTING,
        SPLITS_PER_SLOT * spark.sparkContext.defaultParallelism,
    ):
        yield


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Mark a narrow lookup table for broadcast if it fits the row and byte limits; otherwise return it unchanged."""
    head = lookup_df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > MAX_BROADCAST_BYTES:
        return lookup_df
    return broadcast(lookup_df.sparkSession.createDataFrame(head, lookup_df.schema))


class LookupTable:
    """A narrow lookup table whose size is checked once. Uses a broadcast join if small and a salted join otherwise."""

    def __init__(self, lookup_df: DataFrame):
        self._table = broadcast_if_small(lookup_df, MAX_BROADCAST_ROWS)
        self._is_small = self._table is not lookup_df

    def join(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        spread_by: ColumnOrName,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``rows`` to the lookup table."""
        if self._is_small:
            return rows.join(self._table, list(keys), how)
        return salted_join(rows, self._table, keys, spread_by, how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, salting on ``spread_by`` to distribute each join key across many tasks.

    Each lookup row is replicated only for the salts that actually occur with its key, so rare keys add
    no overhead and hot keys need not be known in advance.
    """
    salted_df = _with_salt(rows, spread_by)
    replicated_df = salted_df.select(*keys, SALT).distinct().join(lookup_df, list(keys))
    return salted_df.join(replicated_df, [*keys, SALT], how).drop(SALT)


def with_group_min(
    rows: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    name: str,
    spread_by: ColumnOrName,
) -> DataFrame:
    """Add the minimum ``value`` of each row's group as the column ``name``."""
    return _with_salted_aggregate(rows, keys, F.min(value), F.min, name, spread_by)


def with_group_size(
    rows: DataFrame, keys: Sequence[str], name: str, spread_by: ColumnOrName
) -> DataFrame:
    """Add the number of rows in each row's group as the column ``name``."""
    return _with_salted_aggregate(rows, keys, count("*"), F.sum, name, spread_by)


def _with_salted_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    partial_agg: Column,
    final_agg: Callable[[str], Column],
    name: str,
    spread_by: ColumnOrName,
) -> DataFrame:
    """Add a group aggregate, pre-aggregating per salt so that the window does not send a whole group to one task."""
    salted_df = _with_salt(rows, spread_by)
    partial_df = salted_df.groupBy(*keys, SALT).agg(partial_agg.alias(name))
    combined_df = partial_df.withColumn(
        name, final_agg(name).over(Window.partitionBy(*keys))
    )
    return salted_df.join(combined_df, [*keys, SALT]).drop(SALT)


def _with_salt(rows: DataFrame, spread_by: ColumnOrName) -> DataFrame:
    n_salts = max(MIN_SALTS, get_parallelism(rows))
    return rows.withColumn(SALT, pmod(xxhash64(spread_by), lit(n_salts)))
