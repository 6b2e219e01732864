"""Near-duplicate detection with MinHash.

Documents with identical shingle sets are collapsed into one node. Node pairs whose signatures collide in enough
coordinates are verified against their full shingle sets, and the verified edges define the connected components.

A large cluster of near-duplicates costs about one comparison per member rather than one per pair. Members are
compared with their leader first, then only with candidates they are not yet connected to, preserving connectivity.
"""

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    first,
    monotonically_increasing_id,
    struct,
    unhex,
)

from postloom.llm.corpus import (
    broadcast_if_small,
    document_id,
    select_id_and_text,
    row_hash,
)
from postloom.llm.crowds import find_large_bucket_edges
from postloom.llm.kernels import minhash
from postloom.llm.kernels.arrays import list_array, counts_to_offsets
from postloom.llm.linking import find_connected_components
from postloom.llm.signature_join import SignatureJoin
from postloom.llm.tasks import Columns, map_slices
from postloom.operators.distribution import salted_join, with_group_min
from postloom.storage.scratch import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
MISS_RATE = 1e-6

_SKETCH_SCHEMA = "doc_id bigint, row_hash bigint, size bigint, digest binary, signature array<bigint>"


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, with ASCII letters
    lower-cased. A shorter document forms a single shingle. Two documents are connected if their Jaccard
    similarity is at least ``min_percent`` percent. There are no false positives. A pair exactly at the
    threshold is missed with probability at most ``miss_rate``, and more similar pairs far less often.

    Null texts and texts without words match nothing. Texts are never truncated. Each row is evaluated on
    its own text and is kept if its id equals its component id, so duplicate rows get the same result.
    A null id becomes the component id only if the component has no other id. Other columns are ignored,
    and empty input produces empty output.
    """
    return _assign_components(documents, shingle_words, min_percent, miss_rate).drop(
        "row_hash"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, preserving all columns."""
    duplicates = _assign_components(
        documents, shingle_words, min_percent, miss_rate
    ).filter("NOT kept")
    duplicates = materialize(
        duplicates.select(struct("doc_id", "row_hash").alias("key")).distinct(),
        "near-copies",
    )
    join_key = struct(document_id().alias("doc_id"), row_hash().alias("row_hash"))
    rows = documents.select(struct("*").alias("row"), join_key.alias("key"))
    return rows.join(broadcast_if_small(duplicates), "key", "left_anti").select("row.*")


def _assign_components(
    documents: DataFrame, shingle_words: int, min_percent: int, miss_rate: float
) -> DataFrame:
    threshold = (
        minhash.compute_match_threshold(min_percent / 100, miss_rate)
        if 0 < min_percent <= 100
        else 0
    )
    if shingle_words < 1 or threshold < 1:
        raise ValueError(
            "Shingles need a word, and the similarity must be high enough to be found at that miss rate."
        )
    texts = select_id_and_text(documents).withColumn("row_hash", row_hash())
    sketches = materialize(
        map_slices(texts, partial(_compute_sketches, shingle_words), _SKETCH_SCHEMA),
        "sketches",
    )

    first_values = (
        first(name).alias(name) for name in ("row_hash", "size", "signature")
    )
    shingle_sets = (
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("least_id"), *first_values)
    )
    shingle_sets = materialize(
        shingle_sets.withColumn("node", monotonically_increasing_id()), "shingle-sets"
    )

    edges = _find_similarity_edges(
        shingle_sets,
        texts,
        minhash.SimilarityCriterion(shingle_words, min_percent, threshold),
    )
    nodes = shingle_sets.select("node", "digest", "least_id").join(
        find_connected_components(edges), "node", "left"
    )
    nodes = nodes.withColumn("component", coalesce("component", "node"))
    labelled_nodes = with_group_min(
        nodes, ["component"], "least_id", "component_id", spread_by="node"
    )

    # Give each row without words its own non-matching join key to avoid skew on null keys.
    rows = sketches.withColumn("digest", coalesce("digest", unhex(F.hex("row_hash"))))
    component_id = coalesce("component_id", "doc_id")
    return rows.join(
        labelled_nodes.select("digest", "component_id"), "digest", "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
        "row_hash",
    )


def _find_similarity_edges(
    shingle_sets: DataFrame, texts: DataFrame, criterion: minhash.SimilarityCriterion
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connected components as the full similarity graph."""
    signature_join = SignatureJoin.of(shingle_sets, criterion)
    large_buckets = materialize(signature_join.crowds(), "crowds")
    candidates = materialize(signature_join.matches(large_buckets), "matches")
    candidate_nodes = candidates.select(explode(array("node", "other")).alias("node"))
    node_texts = _lookup_node_texts(
        candidate_nodes.union(large_buckets.select("node")), shingle_sets, texts
    )

    pairs = salted_join(
        candidates, node_texts.toDF("other", "other_text"), ["other"], spread_by="node"
    )
    edges = map_slices(
        pairs.join(node_texts, "node"),
        partial(_verify_candidate_pairs, criterion),
        candidates.schema.toDDL(),
    )
    edges = materialize(edges, "links")

    leader_edges = edges.filter("is_leader").select("node", col("other").alias("group"))
    members = large_buckets.join(leader_edges, "node", "left").withColumn(
        "group", coalesce("group", "node")
    )
    node_data = signature_join.profiles.select("node", "long_keys").join(
        node_texts, "node"
    )
    return edges.drop("is_leader").union(
        find_large_bucket_edges(members, node_data, criterion)
    )


def _lookup_node_texts(
    nodes: DataFrame, shingle_sets: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return a materialized table with one ``text`` per ``node``."""
    node_hashes = materialize(
        shingle_sets.select("node", "row_hash").join(nodes.distinct(), "node"),
        "matched-sets",
    )
    node_texts = texts.join(broadcast_if_small(node_hashes), "row_hash").select(
        "node", "text"
    )
    return materialize(node_texts.dropDuplicates(["node"]), "matched-texts")


def _compute_sketches(shingle_words: int, rows: pa.RecordBatch) -> Columns:
    shingles, offsets = minhash.hash_shingle_sets(rows["text"], shingle_words)
    sizes = np.diff(offsets)
    signature_keys = minhash.compute_signatures(shingles, offsets).ravel()
    return {
        "doc_id": rows["doc_id"],
        "row_hash": rows["row_hash"],
        "size": sizes,
        "digest": [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None
            for hashes in np.split(shingles, offsets[1:-1])
        ],
        "signature": list_array(
            signature_keys, counts_to_offsets((sizes > 0) * minhash.NUM_PERMUTATIONS)
        ),
    }


def _verify_candidate_pairs(
    criterion: minhash.SimilarityCriterion, pairs: pa.RecordBatch
) -> Columns:
    get_shingle_set = lru_cache(maxsize=16)(
        partial(minhash.shingle_set, shingle_words=criterion.shingle_words)
    )
    shingle_sets = (
        map(get_shingle_set, pairs[name].cast(pa.large_binary()).to_pylist())
        for name in ("text", "other_text")
    )
    is_similar = list(map(criterion.links, *shingle_sets))
    return {
        name: pairs[name].filter(is_similar) for name in ("node", "other", "is_leader")
    }
