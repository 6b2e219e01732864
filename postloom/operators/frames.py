"""Helpers for building DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline
from pyspark.sql.types import StructType

from postloom.functions.expressions import nested_literal


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows. Reading it requires no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = nested_literal(
        [dict(zip(struct_type.names, row)) for row in rows],
        f"array<{struct_type.simpleString()}>",
    )
    return spark.range(1, numPartitions=1).select(inline(records))


def create_single_column_df(
    spark: SparkSession, name: str, values: Iterable, data_type: str = "string"
) -> DataFrame:
    """Create a single-column DataFrame from a few local values."""
    return create_small_df(spark, zip(values), f"{name} {data_type}")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty at planning time."""
    return create_small_df(spark, [], schema).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def with_materialized_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream operators reuse it instead of recomputing it.

    Spark inlines a projected expression into the filters that use it, and re-evaluates it for each
    row produced by a later ``explode``. Neither applies to the output of a generator.
    """
    return df.withColumn(name, explode(array(expr)))
