"""Pack document pieces into as few training sequences as possible without splitting them further.

Spark computes a histogram of piece lengths, which has at most ``capacity`` entries. Dominance reduction and
best-fit decreasing turn it into a single packing plan for the whole corpus. Spark then ranks the pieces
within each length, and each piece's rank determines its slot in the plan.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from postloom.llm.ordering import bucket_count, hash_range_bucket, exclusive_running_sum
from postloom.llm.packing_plan import PackingPattern, plan_packing
from postloom.operators.frames import create_small_df
from postloom.storage.scratch import materialize

_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, each bigint, first_sequence bigint, at bigint"


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequence ids start at 0, and the pieces in each sequence are contiguous from offset 0. Pieces of equal
    length are ordered by a hash of their id, so the assignment is deterministic on any cluster.

    Every row gets its own slot, including duplicates and rows with null ids. Existing ``sequence_id`` and
    ``offset`` columns are replaced; other columns are preserved. Empty input produces empty output. Raises
    ``ValueError`` if a length is null, below 1 or above ``capacity``, which ``tokenize_into_pieces`` never produces.
    """
    piece_hash = xxhash64("doc_id", "piece")
    rows = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"),
        col("length").cast("long").alias("length"),
        piece_hash.alias("lot"),
        hash_range_bucket(piece_hash, bucket_count(pieces)).alias("bucket"),
    )
    rows = materialize(rows, "pieces")

    is_valid_length = col("length").between(1, capacity)
    counts = dict(rows.groupBy(when(is_valid_length, col("length"))).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}."
        )
    slots = create_small_df(
        pieces.sparkSession,
        _generate_slots(plan_packing(counts, capacity)),
        _SLOT_SCHEMA,
    )

    buckets = rows.groupBy("length", "bucket").count()
    buckets = buckets.withColumn(
        "earlier", exclusive_running_sum(col("count"), ["length"], ["bucket"])
    )
    rank = col("earlier") + exclusive_running_sum(
        lit(1), ["length", "bucket"], ["lot", "row.doc_id", "row.piece"]
    )
    ranked = rows.join(buckets, ["length", "bucket"]).withColumn("rank", rank)

    # The plan is safe to broadcast: with a few patterns per length, its size is bounded by the capacity.
    packed = ranked.join(broadcast(slots), "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    return packed.select(
        "row.*",
        expr("first_sequence + (rank - first_rank) div each").alias("sequence_id"),
        expr("at + (rank - first_rank) % each * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id`` with ``doc_ids``, ``lengths`` and token ``ids``."""
    sorted_parts = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_parts)
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def _generate_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield rows mapping each length's rank ranges to sequences, ``each`` pieces per sequence from offset ``at``."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.contents:
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * pattern.copies, per_sequence, first_sequence, offset
            next_rank[length] += per_sequence * pattern.copies
            offset += per_sequence * length
        first_sequence += pattern.copies
