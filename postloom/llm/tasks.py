"""Helpers for running vectorized functions in Spark tasks, slicing text to bound worker memory usage."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postloom.llm.kernels.arrays import run_starts
from postloom.storage import files
from postloom.storage.scratch import create_scratch_folder

SLICE_BYTES = 2**20
BATCH_BYTES = 8 * SLICE_BYTES

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = "postloom-tasks.zip"

type Columns = Mapping[str, np.ndarray | pa.Array | list]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting the name-to-column mappings it yields to ``schema``."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to contiguous row slices, each with about ``slice_bytes`` bytes in the ``text`` column."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], slice_bytes):
                yield func(batch[row_slice])

    return map_partitions(df, process_slices, schema)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], np.ndarray],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[str], Column]:
    """Create an Arrow UDF from ``func``, which takes a slice of texts and returns one number per text."""
    _configure_session(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    func(texts[row_slice])
                    for row_slice in text_slices(texts, slice_bytes)
                ]
            )
        )

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for every filter on its result.
    text_udf = arrow_udf(process_batch, return_type).asNondeterministic()
    return lambda text_col: text_udf(col(text_col).cast("string"))


def _configure_session(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless already configured, and distribute this package to executors once."""
    spark.conf.set(
        _BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, str(BATCH_BYTES))
    )
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(path.endswith(_ARCHIVE) for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    path = f"{create_scratch_folder(spark, 'code')}/{_ARCHIVE}"
    files.create_file(spark, path, buffer.getvalue())
    sc.addPyFile(files.qualified_uri(spark, path))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous slices of about ``slice_bytes`` bytes each, without splitting any text."""
    # Add a fixed per-row overhead, which also bounds the row count in a slice of very short texts.
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64) + 64
    starts = np.flatnonzero(run_starts(np.cumsum(sizes) // slice_bytes))
    return [slice(start, end) for start, end in pairwise([0, *starts[1:], len(texts)])]
