"""Match each row to one sufficiently similar row from an earlier source, with no false negatives.

Rows with identical sets are grouped and matched within their group. Distinct sets are indexed by
their rarest items, in classes of equal size and item position, and whole classes are pruned with the
positional filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Each set is first compared with one representative per class, which resolves near-duplicate clusters in
linear time. Only unmatched sets that still have a candidate class go through a full similarity join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    least,
    size,
    struct,
    when,
)

from postloom.functions.sets import jaccard_similarity
from postloom.operators.distribution import salted_join
from postloom.operators.overlap_join import build_ordered_sets, find_similar_pairs
from postloom.operators.ranking import first_per_group
from postloom.operators.rarity import hash_set_items, rank_items_by_rarity
from postloom.storage.scratch import materialize

CLASS_KEYS = ["item", "other_size", "other_room"]
TOLERANCE = 1e-9


def find_similar_match(df: DataFrame, threshold: float) -> DataFrame:
    """Find one match per row within its block, given ``row_id``, ``source``, ``block`` and distinct ``items``.

    Returns ``row_id``, ``match_row_id`` and their Jaccard ``similarity``, which is at least ``threshold``.
    """
    df = hash_set_items(df)
    earliest_rows = first_per_group(df, ["items"], ["source", "row_id"])
    sets = materialize(earliest_rows.withColumnRenamed("row_id", "set_id"), "sets")
    set_matches = sets.withColumnRenamed("source", "set_source").join(
        _match_distinct_sets(sets, threshold), "set_id", "left"
    )
    has_exact_match = col("set_source") < col("source")
    return (
        salted_join(df, set_matches, ["items"], spread_by="row_id")
        .select(
            "row_id",
            when(has_exact_match, col("set_id"))
            .otherwise(col("match_row_id"))
            .alias("match_row_id"),
            when(has_exact_match, 1.0).otherwise(col("similarity")).alias("similarity"),
        )
        .filter(col("match_row_id").isNotNull())
    )


def _match_distinct_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return one match per distinct set, if any exists. A set uses the id and source of its earliest row."""
    ranked_items = materialize(rank_items_by_rarity(sets, min_holders=2), "items")
    shared_items = ranked_items.join(sets, "set_id").withColumn("size", size("items"))
    prefixes = materialize(
        shared_items.filter(col("room") >= col("size") * threshold - TOLERANCE),
        "prefixes",
    )
    prefix_index = prefixes.select(
        "item",
        col("set_id").alias("match_row_id"),
        *(
            col(name).alias(f"other_{name}")
            for name in ("size", "room", "source", "items")
        ),
    )
    representatives = first_per_group(
        prefix_index, CLASS_KEYS, ["other_source", "match_row_id"]
    )
    min_overlap = (col("size") + col("other_size")) * threshold / (
        1 + threshold
    ) - TOLERANCE
    is_earlier_source = col("other_source") < col("source")

    candidates = salted_join(prefixes, representatives, ["item"], spread_by="part")
    first_pass = candidates.filter(
        is_earlier_source & (least("room", "other_room") >= min_overlap)
    ).groupBy("set_id", "size")
    best_match = F.max(
        struct(
            jaccard_similarity("items", "other_items").alias("similarity"),
            "match_row_id",
        )
    )
    first_pass = materialize(
        first_pass.agg(
            best_match.alias("best"), collect_set("other_size").alias("other_sizes")
        ),
        "first-tries",
    )
    is_matched = col("best.similarity") >= threshold

    unmatched = first_pass.filter(~is_matched)
    size_pairs = sorted(
        unmatched.select("size", explode("other_sizes")).distinct().collect()
    )
    ordered_sets = materialize(build_ordered_sets(sets, ranked_items), "ordered-sets")
    pairs = find_similar_pairs(
        ordered_sets.join(unmatched, "set_id", "left_semi"),
        ordered_sets,
        size_pairs,
        threshold,
        preceding="source",
    )
    fallback_matches = first_per_group(
        pairs, ["set_id"], [desc("similarity"), "other_id"]
    )
    return (
        first_pass.filter(is_matched)
        .select("set_id", "best.*")
        .unionByName(fallback_matches.withColumnRenamed("other_id", "match_row_id"))
    )
