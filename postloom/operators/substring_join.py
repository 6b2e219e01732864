"""Join texts to the dictionary keywords they contain, for dictionaries of any size.

An Aho-Corasick automaton finds all keywords in one pass over a text. A dictionary that fits in
memory is broadcast to avoid shuffling the texts. A larger one is split into shards that fit, and
each shard is cogrouped with every block of texts.
"""

import math
import string
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

# The automaton uses tens of bytes of memory per keyword character.
MAX_DICTIONARY_BYTES = 8 * 2**20
TEXT_BLOCK_BYTES = 64 * 2**20

TEXT = "_text"
NEEDLE = "_needle"
SHARD = "_shard"
BLOCK = "_block"
WORD_CHARACTERS = frozenset(string.ascii_letters + string.digits)


def substring_join(
    texts: DataFrame,
    dictionary: DataFrame,
    text: str,
    keyword: str,
    *,
    max_dictionary_bytes: int = MAX_DICTIONARY_BYTES,
    text_block_bytes: int = TEXT_BLOCK_BYTES,
) -> DataFrame:
    """Return one row per text and dictionary entry whose keyword occurs in that text, ignoring case.

    The result has the columns of ``texts`` except ``text``, the columns of ``dictionary``, and
    ``whole_word``, which is true if at least one occurrence has no adjacent ASCII letter or digit.
    """
    normalized_texts = texts.withColumn(TEXT, lower(coalesce(text, lit("")))).drop(text)
    patterns = dictionary.filter(col(keyword) != "").withColumn(NEEDLE, lower(keyword))
    schema = StructType([*normalized_texts.drop(TEXT).schema, *dictionary.schema]).add(
        "whole_word", "boolean"
    )

    num_shards = _estimate_num_partitions(
        patterns, to_json(struct("*")), max_dictionary_bytes
    )
    if num_shards == 1:
        broadcast_patterns = texts.sparkSession.sparkContext.broadcast(
            patterns.toArrow()
        )
        return normalized_texts.mapInArrow(
            lambda batches: _match_batches(batches, broadcast_patterns.value), schema
        )

    def match_block(block: pa.Table, shard: pa.Table) -> pa.Table:
        result_batches = list(_match_batches(block.to_batches(), shard))
        return pa.Table.from_batches(result_batches) if result_batches else pa.table({})

    num_blocks = _estimate_num_partitions(normalized_texts, col(TEXT), text_block_bytes)
    text_blocks = normalized_texts.select(
        "*",
        _hash_partition_id(normalized_texts, num_blocks).alias(BLOCK),
        _explode_partition_ids(num_shards).alias(SHARD),
    )
    replicated_shards = patterns.select(
        "*",
        _explode_partition_ids(num_blocks).alias(BLOCK),
        _hash_partition_id(patterns, num_shards).alias(SHARD),
    )
    cogrouped = text_blocks.groupBy(BLOCK, SHARD).cogroup(
        replicated_shards.groupBy(BLOCK, SHARD)
    )
    return cogrouped.applyInArrow(match_block, schema)


def _estimate_num_partitions(
    df: DataFrame, content: Column, partition_bytes: int
) -> int:
    total_bytes = df.agg(F.sum(octet_length(content))).first()[0] or 1
    return math.ceil(total_bytes / partition_bytes)


def _hash_partition_id(df: DataFrame, num_partitions: int) -> Column:
    return pmod(xxhash64(*df.columns), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _match_batches(
    batches: Iterable[pa.RecordBatch], dictionary: pa.Table
) -> Iterator[pa.RecordBatch]:
    entries_by_pattern = defaultdict(list)
    for entry_index, pattern in enumerate(dictionary[NEEDLE].to_pylist()):
        entries_by_pattern[pattern].append(entry_index)
    if not entries_by_pattern:
        return
    automaton = ahocorasick.Automaton()
    for pattern in entries_by_pattern:
        automaton.add_word(pattern, pattern)
    automaton.make_automaton()

    for batch in batches:
        matches = [
            (row_index, entry_index, is_whole_word)
            for row_index, text in enumerate(batch[TEXT].to_pylist())
            for pattern, is_whole_word in _find_keywords(text, automaton).items()
            for entry_index in entries_by_pattern[pattern]
        ]
        if matches:
            row_indices, entry_indices, whole_word_flags = map(pa.array, zip(*matches))
            columns = (
                _take_payload_columns(batch, row_indices)
                | _take_payload_columns(dictionary, entry_indices)
                | {"whole_word": whole_word_flags}
            )
            yield from pa.table(columns).to_batches()


def _find_keywords(text: str, automaton: ahocorasick.Automaton) -> dict[str, bool]:
    """Map each keyword found in ``text`` to whether it occurs at least once as a whole word."""
    matches: dict[str, bool] = {}
    padded = f" {text} "
    for end_index, pattern in automaton.iter(text):
        if not matches.get(pattern):
            matches[pattern] = WORD_CHARACTERS.isdisjoint(
                (padded[end_index + 1 - len(pattern)], padded[end_index + 2])
            )
    return matches


def _take_payload_columns(
    table: pa.RecordBatch | pa.Table, indices: pa.Array
) -> dict[str, pa.Array]:
    payload_cols = (
        name for name in table.schema.names if name not in (TEXT, NEEDLE, SHARD, BLOCK)
    )
    return {name: table[name].take(indices) for name in payload_cols}


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
