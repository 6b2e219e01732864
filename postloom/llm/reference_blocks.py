"""An index of the blocks from earlier documents that each document must be factorized against.

Every document is split into overlapping reference blocks and indexed by the anchors of its passages. A
long factor has the same anchor in the document and in its source, so blocks that share no anchor with a
document can be skipped. Blocks that would supply the same words are also deduplicated:

* A passage that appears verbatim in earlier documents needs a block from only one of them.
* Any other passage needs one block for each earlier variant with the same anchor.
* If an anchor is too frequent for that, its variants are re-indexed by sliding window.

Each document is therefore matched with every earlier window it repeats, using a number of blocks bounded by
its own length, however many documents share a passage. Only hashes are shuffled until blocks are extracted.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
)

from postloom.functions.expressions import let
from postloom.llm.kernels.lempel_ziv import split_passages
from postloom.llm.kernels.words import Words
from postloom.llm.ordering import with_earlier_row
from postloom.llm.tasks import Columns, map_slices
from postloom.operators.frames import union_by_name
from postloom.storage.scratch import materialize

BLOCK_WORDS = 256
FREQUENT_PASSAGE_THRESHOLD = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_POSITION_COLUMNS = ("doc_id", "first_word")
_PASSAGE_SCHEMA = (
    "doc_id bigint, first_word int, n_words int, anchor bigint, digest bigint"
)


def with_reference_blocks(texts: DataFrame, min_words: int) -> DataFrame:
    """Add ``blocks`` to ``(doc_id, text)`` rows: an array of ``(source_id, text)`` structs, or null if none match."""
    block_ranges = _find_candidate_sources(texts, min_words).select(
        col("source.doc_id").alias("doc_id"),
        expr(f"int(source.first_word div {BLOCK_WORDS} * {BLOCK_WORDS})").alias(
            "first_word"
        ),
        lit(BLOCK_WORDS + 2 * min_words).alias("n_words"),
        col("doc_id").alias("reader"),
    )
    blocks = _extract_excerpts(texts, block_ranges).select(
        col("reader").alias("doc_id"),
        struct(col("doc_id").alias("source_id"), "text").alias("block"),
    )
    return _join_doc_aggregate(
        texts, blocks, sort_array(collect_list("block")).alias("blocks")
    )


def _find_candidate_sources(texts: DataFrame, min_words: int) -> DataFrame:
    """Return ``(doc_id, source)`` rows, where ``source`` locates a possibly matching passage in an earlier document."""
    full_texts = texts.filter("doc_id IS NOT NULL").withColumn("first_word", lit(0))
    passages = materialize(
        _extract_passages(full_texts, min_words, anchor_words=max(min_words // 3, 1)),
        "passages",
    )

    has_variants = F.min("digest") != F.max("digest")
    anchors = passages.groupBy("anchor").agg(
        count("*").alias("holders"), has_variants.alias("is_varied")
    )
    # Materialize both sides so that Spark can split skewed join partitions.
    shared_passages = passages.join(
        materialize(anchors.filter("holders > 1"), "anchors"), "anchor"
    )
    shared_passages = materialize(
        with_earlier_row(shared_passages, "digest", _POSITION_COLUMNS, "source"),
        "shared-passages",
    )

    variants = shared_passages.filter("source IS NULL AND is_varied")
    is_frequent = col("holders") > FREQUENT_PASSAGE_THRESHOLD
    cumulative_positions = collect_list(struct(*_POSITION_COLUMNS)).over(
        Window.partitionBy("anchor").orderBy(*_POSITION_COLUMNS)
    )
    rare_variants = (
        variants.filter(~is_frequent)
        .withColumn("sources", cumulative_positions)
        .withColumn("source", explode("sources"))
    )
    frequent_variants = _extract_excerpts(
        texts, variants.filter(is_frequent).select(*_POSITION_COLUMNS, "n_words")
    )
    windows = with_earlier_row(
        _extract_passages(frequent_variants, min_words, anchor_words=min_words),
        "digest",
        _POSITION_COLUMNS,
        "source",
    )

    return union_by_name(
        df.select("doc_id", "source")
        for df in (shared_passages, rare_variants, windows)
    ).filter("source.doc_id < doc_id")


def _extract_passages(
    excerpts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    return map_slices(
        excerpts.select(*_POSITION_COLUMNS, "text"),
        partial(_split_passage_batch, min_words, anchor_words),
        _PASSAGE_SCHEMA,
    )


def _split_passage_batch(
    min_words: int, anchor_words: int, rows: pa.RecordBatch
) -> Columns:
    passages = split_passages(Words(rows["text"]), min_words, anchor_words)
    first_word = passages.first_word + rows["first_word"].to_numpy()[passages.text]
    return passages._asdict() | {
        "doc_id": rows["doc_id"].take(passages.text),
        "first_word": first_word,
    }


def _extract_excerpts(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Deduplicate ``ranges`` and add the ``text`` of the ``n_words`` words starting at ``first_word``."""

    def extract_ranges(words: Column) -> Column:
        def with_excerpt(word_range: Column) -> Column:
            excerpt_words = F.slice(
                words, word_range["first_word"] + 1, word_range["n_words"]
            )
            return word_range.withField("text", array_join(excerpt_words, " "))

        return transform("ranges", with_excerpt)

    texts_with_ranges = _join_doc_aggregate(
        texts, ranges, collect_set(struct(*ranges.columns)).alias("ranges"), "inner"
    )
    return texts_with_ranges.select(
        inline(let(regexp_extract_all("text", lit(_WORD_PATTERN), 0), extract_ranges))
    )


def _join_doc_aggregate(
    texts: DataFrame, rows: DataFrame, agg_expr: Column, how: str = "left"
) -> DataFrame:
    """Aggregate ``rows`` by ``doc_id`` and join the result to ``texts``.

    A null-safe join adds no not-null filter to ``texts``, so all such joins in a plan reuse the same shuffle of it.
    """
    aggregated = rows.groupBy(col("doc_id").alias("owner")).agg(agg_expr)
    return texts.join(aggregated, col("doc_id").eqNullSafe(col("owner")), how).drop(
        "owner"
    )
