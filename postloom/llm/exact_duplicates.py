"""Sort-based exact deduplication.

The corpus is range-partitioned on boundaries sampled from the normalised bytes. Spark's external sort makes
equal texts adjacent within each partition, and every text is compared in full with the previous one.

The partition key consists of a text's prefix, a hash of the full text and the id. This keeps the sample small
regardless of text length, and avoids skew from common prefixes or large duplicate groups.
The few runs of equal texts that reach a partition boundary are merged afterwards, again by their full text.
"""

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    substring,
    to_json,
    trim,
    unhex,
    xxhash64,
)

from postloom.llm.corpus import broadcast_if_small, document_id, document_text
from postloom.llm.tasks import Columns, map_partitions
from postloom.storage.scratch import materialize

type Normaliser = Callable[[Column], Column]
type Keep = Literal["smallest", "largest"]

SPLITTER_BYTES = 24

_RUN_SCHEMA = (
    "doc_id bigint, text_sha256 string, place bigint, run bigint, edge_content binary"
)


def unchanged(text: Column) -> Column:
    """Return the text unchanged, so only identical texts match."""
    return text


def ignoring_case_and_spacing(text: Column) -> Column:
    """Collapse whitespace, trim and lowercase, so texts match regardless of case and spacing."""
    return lower(trim(regexp_replace(text, r"\p{IsWhite_Space}+", " ")))


def find_exact_duplicates(
    documents: DataFrame, normalise: Normaliser = unchanged, keep: Keep = "smallest"
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Exactly one row is kept per normalised text: the one with the smallest or largest id, depending on
    ``keep``. Null and empty texts are equal, and texts are compared in full regardless of length. Null ids
    sort last. Identical rows all count towards ``group_size``, but only one of them is kept. Other
    columns are ignored, and empty input produces empty output.
    """
    id_order = {"smallest": asc_nulls_last, "largest": desc_nulls_last}[keep]
    content = normalise(document_text()).cast("binary")
    keyed = documents.select(
        document_id().alias("doc_id"), content.alias("content")
    ).withColumns(
        {"head": substring("content", 1, SPLITTER_BYTES), "hash": xxhash64("content")}
    )
    sorted_rows = (
        keyed.repartitionByRange("head", "hash", id_order("doc_id"))
        .sortWithinPartitions("head", "hash", "content", id_order("doc_id"))
        .withColumns(
            {
                "text_sha256": sha2("content", 256),
                "place": monotonically_increasing_id(),
            }
        )
    )
    with_run_ids = materialize(
        map_partitions(sorted_rows, _assign_run_ids, _RUN_SCHEMA), "equal-runs"
    )

    doc_rows = with_run_ids.filter("edge_content IS NULL")
    first_run = F.min("run").over(Window.partitionBy("edge_content"))
    boundary_runs = with_run_ids.filter("edge_content IS NOT NULL").select(
        "run", first_run.alias("first_run")
    )
    first_id = min_by("doc_id", "place").alias("first_id")
    runs = (
        doc_rows.groupBy("run")
        .agg(count("*").alias("size"), first_id)
        .join(boundary_runs, "run", "left")
    )

    group_window = Window.partitionBy("first_run")
    groups = runs.withColumn("first_run", coalesce("first_run", "run")).withColumns(
        {
            "keep_id": min_by("first_id", "run").over(group_window),
            "group_size": F.sum("size").over(group_window),
        }
    )
    is_kept = col("place") == col("first_run")
    return doc_rows.join(groups, "run").select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame, normalise: Normaliser = unchanged, keep: Keep = "smallest"
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, preserving all columns.

    Ties on both id and text are broken by keeping the row whose JSON representation sorts first.
    """
    duplicates = find_exact_duplicates(documents, normalise, keep).filter("NOT kept")
    duplicates = duplicates.select(
        struct("doc_id", unhex("text_sha256").alias("digest")).alias("key"),
        col("doc_id").eqNullSafe(col("keep_id")).alias("is_tied"),
    )
    duplicates = broadcast_if_small(materialize(duplicates.distinct(), "exact-copies"))

    digest = unhex(sha2(normalise(document_text()), 256))
    join_key = struct(document_id().alias("doc_id"), digest.alias("digest"))
    keyed = documents.select(struct("*").alias("row"), join_key.alias("key"))
    tied_rows = keyed.join(duplicates.filter("is_tied"), "key", "left_semi")
    resolved_ties = tied_rows.groupBy("key").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return (
        keyed.join(duplicates, "key", "left_anti")
        .unionByName(resolved_ties)
        .select("row.*")
    )


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Assign each row a run id: the ``place`` of the first row in its run of equal texts.

    A run may continue in another partition if its hash is the first or last in this one. Each such
    boundary run is also emitted as an extra row that includes its text.
    """
    last_content, last_run_id = None, -1
    first_hash, boundary_runs = None, []
    for batch in batches:
        content = batch["content"]
        hashes = batch["hash"].to_numpy()
        positions = batch["place"].to_numpy()
        content_changed = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.concatenate(
            [[content[0].as_py() != last_content], content_changed]
        )
        run_ids = np.maximum.accumulate(np.where(is_run_start, positions, last_run_id))
        passthrough_cols = {
            name: batch[name] for name in ("doc_id", "text_sha256", "place")
        }
        yield passthrough_cols | {
            "run": run_ids,
            "edge_content": pa.nulls(len(run_ids)),
        }

        last_content = content[-1].as_py()
        last_run_id = run_ids[-1]
        first_hash = hashes[0] if first_hash is None else first_hash
        boundary_hashes = (first_hash, hashes[-1])
        boundary_runs = [run for run in boundary_runs if run[0] in boundary_hashes]
        for row_idx in np.flatnonzero(is_run_start & np.isin(hashes, boundary_hashes)):
            boundary_runs.append(
                (hashes[row_idx], run_ids[row_idx], content[row_idx].as_py())
            )
    for _, run_id, text in boundary_runs:
        yield {
            "doc_id": [None],
            "text_sha256": [None],
            "place": [None],
            "run": [run_id],
            "edge_content": [text],
        }
