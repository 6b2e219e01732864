"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve the columns of ``docs``, including extra columns of any name. Empty input produces empty
output at every stage, and texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from postloom.llm import exact_duplicates, mixing, near_duplicates, quality, queries
from postloom.llm.corpus import read_corpus_table
from postloom.session import get_session
from postloom.storage.scratch import create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on ``docs`` and drop the documents it rejects, including null and empty texts.

    Only the text is scored, so duplicate rows are kept or dropped together and nulls in other columns are ignored.
    """
    return quality.drop_low_quality(docs, quality.fit_quality_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id (nulls last). Null and empty texts are treated as equal."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (at least 80% similarity on five-word shingles), keeping the smallest id per group.

    Texts without words are always kept, duplicate rows are kept or dropped together, and null ids sort last.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice according to the curriculum and return the rows in training order.

    Null is treated as a separate source, texts without words are dropped, and duplicate rows count individually.
    """
    positions = queries.curriculum_positions(
        docs.select("doc_id", "text", "source", struct("*").alias("document"))
    )
    return mixing.explode_in_training_order(positions).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each document chunk.

    Duplicate rows are packed separately, a null text yields only the end token, and null ids are preserved.
    """
    return queries.sequence_layout(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the shared scratch space."""
    scratch_dir = create_scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}.parquet")
        docs = read_corpus_table(spark, scratch_dir, name)
    return docs


def main() -> None:
    """Write the layout of the training sequences for the documents of a data folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args()
    run(get_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
