"""Corpus table loading and column helpers shared by all operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, translate, xxhash64

from postloom.functions.expressions import ColumnOrName
from postloom.functions.text import or_empty
from postloom.operators.frames import with_materialized_column
from postloom.sources.tables import repartition_if_small

MAX_BROADCAST_KEYS = 1_000_000


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``, repartitioning it across all cores if it is small."""
    path = f"{data_dir}/{table_name}.parquet"
    return repartition_if_small(spark.read.parquet(path), path)


def document_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long")


def document_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return or_empty(col("text").cast("string"))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return documents.select(
        document_id().alias("doc_id"), document_text().alias("text")
    )


def row_hash() -> Column:
    """Hash the id and text. Used alongside the id to distinguish rows with duplicate or null ids."""
    return xxhash64(document_id(), document_text())


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def with_derived_columns(
    df: DataFrame, expr: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Add or replace the columns that ``derive`` builds from ``expr``, evaluating ``expr`` only once per row."""
    temp_col = unique_column_name(df, "_value")
    return (
        with_materialized_column(df, temp_col, expr)
        .withColumns(dict(derive(col(temp_col))))
        .drop(temp_col)
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a materialized table of short, fixed-size keys and add a broadcast hint if it is small enough."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys
