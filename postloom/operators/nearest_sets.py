"""Exact top-k nearest neighbor search by Jaccard similarity, without an all-pairs comparison.

Rows with identical sets are first grouped into one *profile*, and each profile is indexed by all of its
subsets. For a given intersection, smaller sets have higher similarity, so the index only needs the few
smallest entries per subset. Looking up a profile's own subsets therefore finds all of its nearest
neighbors, at a total cost linear in the number of profiles.

Large sets have too many subsets to index. Pairs involving them are found by similarity joins with
decreasing thresholds, and a profile's search stops once it has enough matches that meet the threshold.
"""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
)

from postloom.functions.sets import subsets
from postloom.operators.distribution import salted_join, get_parallelism
from postloom.operators.overlap_join import build_ordered_sets, find_similar_pairs
from postloom.operators.ranking import top_n_per_group
from postloom.operators.rarity import hash_set_items, rank_items_by_rarity
from postloom.storage.scratch import materialize

MAX_INDEXED_ITEMS = 8
SIMILARITY_THRESHOLDS = (0.8, 0.6, 0.55, 0.5, 0.42, 0.3, 0.0)


def find_nearest_sets(
    df: DataFrame, limit: int, max_indexed_items: int = MAX_INDEXED_ITEMS
) -> DataFrame:
    """Find each row's best matches within its block, given ``row_id``, ``block`` and distinct ``items``.

    Returns ``row_id``, ``place``, ``similar_row_id`` and ``similarity``. Ties are broken by lowest id, and
    rows with no items in common never match.
    """
    # Keep one extra match to allow for the self-match, which is filtered out below.
    top_k = limit + 1
    df = hash_set_items(df)
    # Repartition regardless of input size, because each profile explodes into many subsets.
    profiles = materialize(
        _group_identical_sets(df, top_k).repartition(get_parallelism(df), "set_id"),
        "profiles",
    )
    nearest = _select_top_matches(
        _find_subset_matches(
            profiles.filter(F.size("items") <= max_indexed_items), top_k
        ),
        top_k,
    )
    if not profiles.filter(F.size("items") > max_indexed_items).isEmpty():
        nearest = _add_large_set_matches(nearest, profiles, top_k, max_indexed_items)

    sorted_matches = sort_array(
        collect_list(struct("place", "similar_row_id", "similarity"))
    )
    match_lists = (
        nearest.groupBy("set_id")
        .agg(sorted_matches.alias("matches"))
        .join(profiles, "set_id")
    )
    non_self_matches = F.filter(
        "matches", lambda match: match["similar_row_id"] != col("row_id")
    )
    return (
        salted_join(
            df, match_lists.select("items", "matches"), ["items"], spread_by="row_id"
        )
        .select(
            "row_id",
            posexplode(F.slice(non_self_matches, 1, limit)).alias("index", "match"),
        )
        .select(
            "row_id",
            (col("index") + 1).alias("place"),
            "match.similar_row_id",
            "match.similarity",
        )
    )


def _group_identical_sets(df: DataFrame, top_k: int) -> DataFrame:
    """Return each distinct set with its ``top_k`` lowest row ids; higher ids can never be a top match."""
    top_rows = top_n_per_group(df, ["items"], ["row_id"], top_k)
    return top_rows.groupBy("items").agg(
        F.min("row_id").alias("set_id"), collect_list("row_id").alias("row_ids")
    )


def _find_subset_matches(profiles: DataFrame, top_k: int) -> DataFrame:
    """Return candidates with a similarity lower bound per shared subset; it is exact for the largest one."""
    subset_index = profiles.select(
        explode(subsets(col("items"))).alias("subset"),
        "set_id",
        "row_ids",
        F.size("items").alias("size"),
    )
    entries = subset_index.select("subset", "size", explode("row_ids").alias("row_id"))
    smallest_per_subset = (
        top_n_per_group(entries, ["subset"], ["size", "row_id"], top_k)
        .groupBy("subset")
        .agg(collect_list(struct("row_id", "size")).alias("others"))
    )
    overlap = F.size("subset")
    return (
        salted_join(
            subset_index.drop("row_ids"),
            smallest_per_subset,
            ["subset"],
            spread_by="set_id",
        )
        .withColumn("other", explode("others"))
        .select(
            "set_id",
            col("other.row_id").alias("similar_row_id"),
            (overlap / (col("size") + col("other.size") - overlap)).alias("similarity"),
        )
    )


def _add_large_set_matches(
    nearest: DataFrame, profiles: DataFrame, top_k: int, max_indexed_items: int
) -> DataFrame:
    """Merge the matches among indexed profiles with those involving sets too large to index."""

    def collect_sizes(df: DataFrame) -> list[int]:
        return sorted(size for (size,) in df.select("size").distinct().collect())

    def explode_matches(pairs: DataFrame) -> DataFrame:
        return pairs.select(
            "set_id", explode("row_ids").alias("similar_row_id"), "similarity"
        )

    query_sets = sets = materialize(
        build_ordered_sets(profiles, rank_items_by_rarity(profiles)), "ordered-sets"
    )
    query_sizes = sizes = collect_sizes(sets)
    members = profiles.select(col("set_id").alias("other_id"), "row_ids")
    nearest = nearest.drop("place").unionByName(
        explode_matches(profiles.withColumn("similarity", lit(1.0)))
    )
    for threshold in SIMILARITY_THRESHOLDS:
        large_size_pairs = (
            pair
            for pair in product(query_sizes, sizes)
            if max(pair) > max_indexed_items
        )
        pairs = find_similar_pairs(query_sets, sets, large_size_pairs, threshold)
        best_pairs = top_n_per_group(
            pairs, ["set_id"], [desc("similarity"), "other_id"], top_k
        )
        new_matches = explode_matches(
            salted_join(
                materialize(best_pairs, "pairs"),
                members,
                ["other_id"],
                spread_by="set_id",
            )
        )
        nearest = materialize(
            _select_top_matches(nearest.drop("place").unionByName(new_matches), top_k),
            "nearest",
        )

        resolved = nearest.filter(
            (col("place") == top_k) & (col("similarity") >= threshold)
        )
        query_sets = sets.join(resolved, "set_id", "left_anti")
        if not (query_sizes := collect_sizes(query_sets)):
            break
    return nearest


def _select_top_matches(candidates: DataFrame, top_k: int) -> DataFrame:
    best_scores = candidates.groupBy("set_id", "similar_row_id").agg(
        F.max("similarity").alias("similarity")
    )
    return top_n_per_group(
        best_scores, ["set_id"], [desc("similarity"), "similar_row_id"], top_k
    )
