"""Prepare sets for similarity search by hashing their items and ranking them by frequency.

Two sets with enough overlap must share one of their rarest few items (Chaudhuri et al., "A Primitive
Operator for Similarity Joins in Data Cleaning", 2006), so prefix filtering can skip the common ones.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    pmod,
    row_number,
    size,
    sort_array,
    transform,
    xxhash64,
)

from postloom.operators.distribution import with_group_size
from postloom.operators.frames import with_materialized_column
from postloom.storage.scratch import materialize

SETS_PER_BUCKET = 256


def hash_set_items(df: DataFrame) -> DataFrame:
    """Replace each item with a 64-bit hash of the row's ``block`` and the item, dropping rows without ``items``.

    This keeps sets from different blocks disjoint, and lets later stages shuffle integers instead of strings.
    """
    item_hashes = sort_array(transform("items", lambda item: xxhash64("block", item)))
    hashed = with_materialized_column(df, "items", item_hashes).drop("block")
    return materialize(hashed.filter(size("items") > 0), "sets")


def rank_items_by_rarity(sets: DataFrame, min_holders: int = 1) -> DataFrame:
    """Explode ``items`` to one row per ``set_id`` and ``item``, keeping items in at least ``min_holders`` sets.

    ``room`` is the item's rank within its set, most frequent first. It is an upper bound on the overlap
    with any set that contains none of the rarer items. ``part`` is a salt for joins on ``item``; the
    number of salt buckets grows with frequency, so only common items incur the salting overhead.
    """
    items = sets.select("set_id", explode("items").alias("item"))
    items_with_counts = with_group_size(
        items, ["item"], "holders", spread_by="set_id"
    ).filter(col("holders") >= min_holders)
    frequency_window = Window.partitionBy("set_id").orderBy(desc("holders"), "item")
    return items_with_counts.select(
        "set_id",
        "item",
        row_number().over(frequency_window).alias("room"),
        pmod(xxhash64("set_id"), ceil(col("holders") / SETS_PER_BUCKET)).alias("part"),
    )
