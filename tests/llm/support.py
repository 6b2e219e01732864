"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "row key lot bucket size length count rank node other hash head content run place kept digest blocks tree "
    "target position positions epoch origin document start offset piece ids quality_score n_words n_tokens "
    "licenses host path rule verdict _value _salt _lane"
).split()

_SYLLABLES = "ka lo mi ne ru sa te vi wo ze ber ung tion él ça".split()
_FUNCTION_WORDS = "the of and to in a is that".split()


def random_words(rng: Random, count: int) -> list[str]:
    """Generate random words that resemble prose and rarely form repeated n-grams."""
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def random_text(rng: Random, count: int) -> str:
    """Return the output of ``random_words`` joined with spaces."""
    return " ".join(random_words(rng, count))


def replace_random_words(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return words


def table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from tuples of ID, text and optional source."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from the tuples that ``table`` accepts."""
    return spark.createDataFrame(table(rows))


def write_documents(data_dir, rows: Iterable[tuple]) -> str:
    """Write the rows to ``documents.parquet`` in ``data_dir`` and return the directory path."""
    pq.write_table(table(rows), data_dir / "documents.parquet")
    return str(data_dir)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own, plus a dotted column name and a map column."""
    extra_columns = [
        lit("extra").alias(name)
        for name in (*CLASHING_NAMES, "a.b")
        if name not in df.columns
    ]
    return df.select("*", *extra_columns, create_map(lit("a"), lit(1)).alias("tags"))
