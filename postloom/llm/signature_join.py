"""An inverted-index join that finds sets whose MinHash signatures collide in enough coordinates.

Each set is indexed by its (coordinate, value) keys. Its short posting lists are merged, pruning candidates
that cannot reach the threshold even if they appear in all its long lists. Only the remaining candidates
are checked against the long lists.

Sets can also match through long lists alone, as in a large cluster of near-duplicates. Two such sets must
share one of their rarest long keys (prefix filtering). These lists are not expanded into pairs. Lists with
the same leader are merged into one *large bucket*, whose collisions are counted by ``crowds``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from postloom.llm.kernels.minhash import SimilarityCriterion, merge_skip
from postloom.llm.tasks import Columns, map_partitions
from postloom.storage.scratch import materialize

MAX_SHORT_LIST_SIZE = 16

_MERGE_ROWS = 1_000


class SignatureJoin(NamedTuple):
    """A signature index with one row in ``profiles`` for each set that shares enough keys with other sets.

    The columns are ``node``, ``size``, ``short_lists`` (the lower node ids in each of its short posting lists),
    ``long_keys`` (rarest first) and ``popularity`` (the total length of its posting lists).
    """

    profiles: DataFrame
    criterion: SimilarityCriterion

    @classmethod
    def of(
        cls, shingle_sets: DataFrame, criterion: SimilarityCriterion
    ) -> "SignatureJoin":
        """Build the index from a materialized table of ``node``, ``size`` and ``signature``."""
        postings = shingle_sets.select("node", explode("signature").alias("key"))
        list_lengths = (
            postings.groupBy("key").agg(count("*").alias("length")).filter("length > 1")
        )
        # Materialize both sides so that Spark can split skewed join partitions.
        shared_postings = postings.join(
            materialize(list_lengths, "list-lengths"), "key"
        )

        # Collect each short list into one group, but salt long lists by node to avoid skew.
        is_long = col("length") > MAX_SHORT_LIST_SIZE
        salted = shared_postings.withColumn(
            "lane", when(is_long, col("node"))
        ).repartition("key", "lane")
        posting_lists = salted.groupBy("key", "lane", "length").agg(
            sort_array(collect_list("node")).alias("members")
        )
        entries = posting_lists.select(
            "key", "length", "members", posexplode("members").alias("place", "node")
        ).select(
            "node",
            "length",
            when(col("place") > 0, F.slice("members", 1, col("place"))).alias(
                "smaller"
            ),
            when(is_long, struct("length", "key")).alias("long_key"),
        )
        profiles = (
            entries.repartition("node")
            .groupBy("node")
            .agg(
                collect_list("smaller").alias("short_lists"),
                sort_array(collect_list("long_key"))["key"].alias("long_keys"),
                F.sum("length").alias("popularity"),
                count("*").alias("shared"),
            )
        )
        profiles = profiles.filter(col("shared") >= criterion.min_collisions).drop(
            "shared"
        )
        return cls(
            materialize(
                profiles.join(shingle_sets.select("node", "size"), "node"), "profiles"
            ),
            criterion,
        )

    @property
    def threshold(self) -> int:
        """The minimum number of collisions required for a match."""
        return self.criterion.min_collisions

    def crowds(self) -> DataFrame:
        """Count the prefix posting ``lists`` per ``leader`` for each set that could match through long lists alone.

        A list's leader is the set with the highest ``popularity``, usually the original that the others copy.
        """
        prefix = F.slice("long_keys", 1, size("long_keys") - self.threshold + 1)
        eligible_profiles = self.profiles.filter(size("long_keys") >= self.threshold)
        postings = eligible_profiles.select(
            "node", "size", "popularity", explode(prefix).alias("key")
        )
        leaders = postings.groupBy("key").agg(
            F.max(struct("popularity", "node"))["node"].alias("leader")
        )
        postings_with_leader = postings.join(materialize(leaders, "leaders"), "key")
        return postings_with_leader.groupBy("node", "size", "leader").agg(
            count("*").alias("lists")
        )

    def matches(self, large_buckets: DataFrame) -> DataFrame:
        """Return matching ``(node, other)`` pairs that share a short list or where ``other`` is the node's leader.

        Leader pairs are flagged by ``is_leader`` and match each set with the leader of the most lists in its prefix.
        """
        short_lists = self.profiles.select(
            "node", "short_lists", (self.threshold - size("long_keys")).alias("needed")
        )
        schema = "node bigint, other bigint, collisions int"
        short_list_pairs = map_partitions(
            short_lists.filter(size("short_lists") >= col("needed")),
            _merge_short_lists,
            schema,
        )
        main_leader = F.max(struct("lists", "leader"))["leader"]
        leader_pairs = (
            large_buckets.filter("node != leader")
            .groupBy("node")
            .agg(main_leader, lit(0), lit(True))
        )
        pairs = short_list_pairs.withColumn("is_leader", lit(False)).union(leader_pairs)

        profiles = self.profiles.select("node", "size", "long_keys")
        candidates = pairs.join(profiles, "node").join(
            profiles.toDF("other", "other_size", "other_keys"), "other"
        )
        collisions = col("collisions") + size(
            array_intersect("long_keys", "other_keys")
        )
        passes_size_filter = self.criterion.is_met(
            least("size", "other_size"), col("size") + col("other_size")
        )
        return candidates.filter(
            passes_size_filter & (collisions >= self.threshold)
        ).select("node", "other", "is_leader")


def _merge_short_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for start in range(0, batch.num_rows, _MERGE_ROWS):
            candidates = [
                (row["node"], other, collisions)
                for row in batch.slice(start, _MERGE_ROWS).to_pylist()
                for other, collisions in merge_skip(
                    row["short_lists"], max(row["needed"], 1)
                )
            ]
            yield dict(
                zip(
                    ("node", "other", "collisions"),
                    np.array(candidates, np.int64).reshape(-1, 3).T,
                )
            )
