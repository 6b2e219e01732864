"""Find spanning edges in large buckets of similar documents without materializing all pairs.

Each bucket is split into blocks of bounded size (the ``strip`` column), and a task processes one *tile*,
a pair of blocks. It counts signature collisions, immediately verifies candidates on their full shingle
sets, and skips nodes that are already connected. A tile therefore yields fewer edges than it has nodes.

Nodes already connected to the bucket's leader need not be compared with each other, so the cost is linear
in bucket size when only a few nodes are unconnected. Only nodes that are similar but below the threshold
must be compared with all the others.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from postloom.llm.kernels import minhash
from postloom.llm.kernels.arrays import enumerate_groups
from postloom.llm.tasks import text_slices
from postloom.storage.scratch import materialize

# Block size in shingles. Each member counts as its own shingles plus a fixed overhead.
STRIP_SHINGLES = 2_000_000
MEMBER_SHINGLES = 500
BITS_PER_SHINGLE = 6


def find_large_bucket_edges(
    members: DataFrame, contents: DataFrame, criterion: minhash.SimilarityCriterion
) -> DataFrame:
    """Return enough (``node``, ``other``) edges to connect all similar nodes, given the known components.

    ``members`` has ``leader``, ``node``, ``size`` and ``group``, the node's known connected component.
    ``contents`` has each node's ``long_keys`` and ``text``.
    """
    components = members.groupBy("leader", "group").agg(
        F.sum(col("size") + MEMBER_SHINGLES).alias("weight")
    )
    buckets = components.groupBy("leader").agg(
        max_by("group", "weight").alias("main_group"),
        F.max("weight").alias("inside"),
        (F.sum("weight") - F.max("weight")).alias("outside"),
    )
    tiled_members = _assign_tiles(
        members.join(
            materialize(buckets.filter("outside > 0"), "open-crowds"), "leader"
        )
    )
    tiles = (
        tiled_members.join(contents, "node")
        .repartition("leader", "tile")
        .groupBy("leader", "tile")
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        edges = np.array(list(_find_spanning_edges(tile, criterion)), np.int64).reshape(
            -1, 2
        )
        return pa.table(list(edges.T), ["node", "other"])

    return tiles.applyInArrow(find_tile_edges, "node bigint, other bigint")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition buckets into blocks, largest component last, and replicate each member to its block's tiles."""

    def hash_partition(num_blocks: Column) -> Column:
        return pmod(xxhash64("node"), num_blocks)

    fits_one_block = col("inside") + col("outside") <= STRIP_SHINGLES
    in_main_block = ~fits_one_block & (col("group") == col("main_group"))
    n_other_blocks = ceil(col("outside") / STRIP_SHINGLES)
    n_main_blocks = when(fits_one_block, 0).otherwise(
        ceil(col("inside") / STRIP_SHINGLES)
    )
    block = when(
        in_main_block, n_other_blocks + hash_partition(n_main_blocks)
    ).otherwise(hash_partition(n_other_blocks))
    partner_blocks = sequence(
        lit(0), n_other_blocks + when(in_main_block, 0).otherwise(n_main_blocks) - 1
    )
    replicated = members.withColumn("strip", block).withColumn(
        "partner", explode(partner_blocks)
    )
    tile = array(least("strip", "partner"), greatest("strip", "partner"))
    return replicated.select(
        "leader", tile.alias("tile"), "strip", "node", "group", "size"
    )


def _find_spanning_edges(
    tile: pa.Table, criterion: minhash.SimilarityCriterion
) -> Iterator[tuple[int, int]]:
    tile = (
        tile.sort_by([("strip", "ascending"), ("node", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    nodes, sizes, blocks = (tile[name].to_numpy() for name in ("node", "size", "strip"))
    components = tile["group"].to_numpy().copy()
    key_codes = _encode_coordinate_keys(tile["long_keys"])
    bitmaps = _build_parity_bitmaps(tile["text"], sizes, criterion)
    texts = tile["text"].cast(pa.large_binary())
    get_shingles = lru_cache(maxsize=16)(
        partial(minhash.shingle_set, shingle_words=criterion.shingle_words)
    )

    left_block, right_block = tile["tile"][0].as_py()
    right_start = np.searchsorted(blocks, right_block)
    for probe in np.flatnonzero(blocks == left_block):
        candidates = np.arange(max(probe + 1, right_start), len(nodes))
        candidates = candidates[components[candidates] != components[probe]]
        candidates = candidates[
            (key_codes[candidates] == key_codes[probe]).sum(axis=1)
            >= criterion.min_collisions
        ]
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        size_sums = sizes[candidates] + sizes[probe]
        candidates = candidates[
            criterion.is_met((size_sums - hamming_distances) // 2, size_sums)
        ]
        while len(candidates):
            if criterion.links(
                get_shingles(texts[probe].as_py()),
                get_shingles(texts[candidates[0]].as_py()),
            ):
                yield nodes[candidates[0]], nodes[probe]
                components[components == components[candidates[0]]] = components[probe]
            candidates = candidates[1:][components[candidates[1:]] != components[probe]]


def _encode_coordinate_keys(long_keys: pa.Array) -> np.ndarray:
    """Dictionary-encode each member's long keys by coordinate, filling gaps with a sentinel unique to the member."""
    keys = long_keys.flatten().to_numpy()
    member_idx, _ = enumerate_groups(long_keys.value_lengths().to_numpy())
    key_codes = np.repeat(
        -1 - np.arange(len(long_keys), dtype=np.int32)[:, None],
        minhash.NUM_PERMUTATIONS,
        axis=1,
    )
    key_codes[member_idx, keys % minhash.NUM_PERMUTATIONS] = np.unique(
        keys, return_inverse=True
    )[1]
    return key_codes


def _build_parity_bitmaps(
    texts: pa.Array, sizes: np.ndarray, criterion: minhash.SimilarityCriterion
) -> np.ndarray:
    """Flip one bit per shingle, so bitmap Hamming distance is a lower bound on the symmetric difference size."""
    width = int(sizes.mean() * BITS_PER_SHINGLE) // 64 + 1
    bitmaps = np.zeros((len(texts), width), np.uint64)
    for text_slice in text_slices(texts):
        shingles, offsets = minhash.hash_shingle_sets(
            texts[text_slice], criterion.shingle_words
        )
        word_idx, bit_idx = np.divmod(shingles % np.uint64(64 * width), np.uint64(64))
        flat_idx = enumerate_groups(np.diff(offsets))[0] * width + word_idx.astype(
            np.int64
        )
        np.bitwise_xor.at(
            bitmaps[text_slice].reshape(-1), flat_idx, np.uint64(1) << bit_idx
        )
    return bitmaps
