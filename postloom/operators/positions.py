"""Filter wide rows by their position in a Parquet file to avoid shuffling them.

Rows are selected using only their keys, and the selection is applied as a bitmap with one bit per row.
Joining on the keys instead would shuffle every description.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    col,
    conv,
    getbit,
    lit,
    shiftright,
    struct,
    substring,
)

from postloom.operators.distribution import MAX_BROADCAST_BYTES, broadcast_if_small

POSITION = "_position"

BITMAP_BYTES = 4096
MAX_BROADCAST_BITMAPS = MAX_BROADCAST_BYTES // BITMAP_BYTES


def with_row_positions(scan: DataFrame) -> DataFrame:
    """Add the file path and row index to a Parquet scan. Downstream steps must not duplicate rows."""
    return scan.withColumn(
        POSITION, struct("_metadata.file_path", "_metadata.row_index")
    )


def position_columns(rows: DataFrame) -> list[str]:
    """Return the columns a projection must keep to preserve row positions, or an empty list if there are none."""
    return [POSITION] if POSITION in rows.columns else []


def filter_by_positions(rows: DataFrame, selected: DataFrame) -> DataFrame:
    """Keep rows whose position is in ``selected``. Shuffles them only if there are too many bitmaps to broadcast."""
    file_path = col(POSITION)["file_path"]
    row_number = col(POSITION)["row_index"] + 1
    bucket = bitmap_bucket_number(row_number)
    bit = bitmap_bit_position(row_number).cast("int")
    buckets = selected.groupBy(file_path.alias("_file"), bucket.alias("_block"))
    bitmaps = broadcast_if_small(
        buckets.agg(bitmap_construct_agg(bit).alias("_bitmap")), MAX_BROADCAST_BITMAPS
    )

    byte = substring("_bitmap", shiftright(bit, 3) + 1, lit(1))
    is_selected = getbit(conv(F.hex(byte), 16, 10).cast("int"), bit % 8) == 1
    return rows.join(
        bitmaps,
        (file_path == col("_file")) & (bucket == col("_block")) & is_selected,
        "left_semi",
    )
