"""Exact set similarity join with a minimum Jaccard threshold.

The threshold and the sizes of two sets determine their minimum overlap. With items sorted rarest first,
the first few shared items must fall within a short prefix of both sets, so combinations of prefix items
serve as join keys (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012). Unlike single items,
combinations stay selective even when every item is common. A bitmap filter then bounds the overlap of
each candidate pair, and only the pairs that pass are compared item by item.
"""

import math
from collections.abc import Iterable
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from postloom.functions.sets import jaccard_similarity
from postloom.operators.distribution import LookupTable, salted_join, get_parallelism
from postloom.operators.frames import create_small_df

MAX_KEY_ITEMS = 5
MAX_KEYS_PER_SIZE = 64
BITMAP_WORDS = 4
TOLERANCE = 1e-9

_BITMAP = [f"bits_{word}" for word in range(BITMAP_WORDS)]

type SizePairs = Iterable[tuple[int, int]]


def build_ordered_sets(sets: DataFrame, ranked_items: DataFrame) -> DataFrame:
    """Add each set's ``size``, bitmap and ``shared`` items from ``rank_items_by_rarity``, sorted rarest first."""

    def build_bitmap_word(word: int) -> Column:
        bit = f"pmod(item, {64 * BITMAP_WORDS})"
        return expr(
            f"bit_or(if({bit} div 64 = {word}, shiftleft(1L, int({bit} % 64)), 0L))"
        ).alias(_BITMAP[word])

    shared_items = sort_array(collect_list(struct("room", "item")), asc=False)[
        "item"
    ].alias("shared")
    ordered_sets = ranked_items.groupBy("set_id").agg(
        shared_items, *map(build_bitmap_word, range(BITMAP_WORDS))
    )
    return sets.join(ordered_sets, "set_id").withColumn("size", size("items"))


def find_similar_pairs(
    query_sets: DataFrame,
    sets: DataFrame,
    size_pairs: SizePairs,
    threshold: float,
    preceding: str | None = None,
) -> DataFrame:
    """Return ``set_id``, ``other_id`` and ``similarity`` for pairs of the given sizes that meet ``threshold``.

    Both inputs must come from ``build_ordered_sets``. If ``preceding`` names a column, a query set only
    matches sets with a lower value in that column.
    """
    key_matches = generate_candidate_pairs(
        query_sets, sets, size_pairs, threshold, preceding
    )
    candidates = key_matches.filter("may_match").select("set_id", "other_id").distinct()
    other_sets = sets.select(
        col("set_id").alias("other_id"), col("items").alias("other_items")
    )
    pairs = salted_join(
        candidates.join(query_sets.select("set_id", "items"), "set_id"),
        other_sets,
        ["other_id"],
        "set_id",
    )
    scored = pairs.select(
        "set_id",
        "other_id",
        jaccard_similarity("items", "other_items").alias("similarity"),
    )
    return scored.filter(col("similarity") >= threshold)


def generate_candidate_pairs(
    query_sets: DataFrame,
    sets: DataFrame,
    size_pairs: SizePairs,
    threshold: float,
    preceding: str | None = None,
) -> DataFrame:
    """Return one row per join key shared by two sets, with the bitmap filter result in ``may_match``."""
    min_overlaps = [
        (*pair, max(math.ceil(sum(pair) * threshold / (1 + threshold) - TOLERANCE), 1))
        for pair in size_pairs
    ]
    min_overlaps = [
        (*pair, overlap) for *pair, overlap in min_overlaps if overlap <= min(pair)
    ]
    query_rank, other_rank = (col(preceding),) * 2 if preceding else (lit(1), lit(0))
    query_keys = _keys(query_sets.withColumn("rank", query_rank), min_overlaps, side=0)
    other_keys = _keys(sets.withColumn("rank", other_rank), min_overlaps, side=1).drop(
        "slack"
    )
    other_keys = other_keys.toDF(
        "key", "other_id", *(f"other_{name}" for name in ("rank", "unshared", *_BITMAP))
    )

    hamming_distances = (
        bit_count(col(name).bitwiseXOR(col(f"other_{name}"))) for name in _BITMAP
    )
    min_differences = reduce(
        add, hamming_distances, col("unshared") + col("other_unshared")
    )
    key_matches = query_keys.join(other_keys, "key").filter("other_rank < rank")
    return key_matches.select(
        "set_id", "other_id", (min_differences <= col("slack")).alias("may_match")
    )


def _keys(
    sets: DataFrame, min_overlaps: list[tuple[int, int, int]], side: int
) -> DataFrame:
    """Generate one side's join keys for each size pair; ``slack`` is the maximum number of differing items."""
    plans = []
    for plan_id, (*sizes, overlap) in enumerate(min_overlaps):
        key_lengths = range(2, min(overlap, MAX_KEY_ITEMS) + 1)
        key_length = max(
            (
                n
                for n in key_lengths
                if math.comb(max(sizes) - overlap + n, n) <= MAX_KEYS_PER_SIZE
            ),
            default=1,
        )
        key_positions = list(
            combinations(range(sizes[side] - overlap + key_length), key_length)
        )
        plans.append((sizes[side], plan_id, sum(sizes) - 2 * overlap, key_positions))
    plans_df = create_small_df(
        sets.sparkSession,
        plans,
        "size int, plan int, slack int, places array<array<int>>",
    )

    # Repartition regardless of input size, because each set explodes into many keys.
    repartitioned = sets.withColumn(
        "unshared", col("size") - size("shared")
    ).repartition(get_parallelism(sets), "set_id")
    exploded = (
        LookupTable(plans_df)
        .join(repartitioned, ["size"], spread_by="set_id")
        .withColumn("places", explode("places"))
    )
    # Items unique to one set sort first and can never match, so skip keys that contain them.
    key_items = (
        get("shared", get("places", index) - col("unshared"))
        for index in range(MAX_KEY_ITEMS)
    )
    keyed = exploded.filter(col("places")[0] >= col("unshared")).withColumn(
        "key", xxhash64("plan", *key_items)
    )
    return keyed.select("key", "set_id", "rank", "unshared", *_BITMAP, "slack")
