"""Input tables, stored as files or folders named ``<table>.parquet`` under one data folder.

Manually maintained lookup tables and spreadsheet exports may be provided as ``<table>.csv`` instead.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, row_number
from pyspark.sql.types import StructType

from postloom.model import POSTING_COLUMNS, SITES, count_fields_ddl, string_fields_ddl
from postloom.operators.conform import align_to_schema, clean_column_names
from postloom.operators.positions import with_row_positions
from postloom.storage import files

_DETAIL_FETCH_SCHEMA = "fetch_id bigint, run_date date, posting_ref string, fetched_at timestamp_ntz, http_status int"

HISTORY_COUNTS = (
    "total_jobs",
    "new_jobs",
    "closed_jobs",
    *(f"{site}_count" for site in SITES),
    "insurance_jobs",
)

SCHEMAS = {
    "list_pages": (
        "fetch_id bigint, run_date date, source string, keyword string, page_no int, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
    "site1_details": f"{_DETAIL_FETCH_SCHEMA}, body string",
    "site3_details": f"{_DETAIL_FETCH_SCHEMA}, spans array<string>, body_text string",
    "source_files": "file_id bigint, run_date date, source string, csv_text string",
    "source_postings": (
        "row_id bigint, run_date date, landed_at timestamp_ntz, keyword string, job_label string, "
        + string_fields_ddl(POSTING_COLUMNS)
    ),
    "posting_snapshots": f"snapshot_date date, {string_fields_ddl(POSTING_COLUMNS)}",
    "market_postings": f"row_id bigint, {string_fields_ddl(POSTING_COLUMNS)}",
    "keyword_rules": "rule_id bigint, rule_set string, label string, keyword string",
    "company_industries": "company string, industry string",
    "run_log": f"run_date date, run_time string, {count_fields_ddl(SITES)}, total bigint",
    "daily_history": (
        f"history_date date, {count_fields_ddl(HISTORY_COUNTS)}, top_skills string, it_jobs double, finance_jobs double"
    ),
}

# Spark cannot split a Parquet row group, so a table below this size is likely to be read by one task.
SMALL_TABLE_BYTES = 128 * 2**20


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    spread: bool = False,
    positions: bool = False,
) -> DataFrame:
    """Read an input table with its declared schema.

    ``spread`` repartitions a small table across all cores for expensive text processing. A large
    table already has enough splits and is not shuffled. ``positions`` adds each row's file position
    (Parquet only), which lets a later merge avoid shuffling the rows.
    """
    path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    if files.exists(spark, csv_path) and not files.exists(spark, path):
        path = csv_path
        df = _read_csv(spark, csv_path, SCHEMAS[name])
    else:
        parquet_df = spark.read.schema(SCHEMAS[name]).parquet(path)
        df = with_row_positions(parquet_df) if positions else parquet_df
    return repartition_if_small(df, path) if spread else df


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` across all cores if its files at ``path`` are too few and too small for full parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = files.list_file_sizes(df.sparkSession, path, parallelism)
    return (
        df.repartition(parallelism)
        if len(file_sizes) < parallelism and sum(file_sizes) < SMALL_TABLE_BYTES
        else df
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists in the data folder as Parquet or CSV."""
    return any(
        files.exists(spark, f"{data_dir}/{name}.{extension}")
        for extension in ("parquet", "csv")
    )


def _read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV table. Columns may be reordered or missing, but all files in a folder must have the same header.

    Exports and manually maintained lists often have no id column, in which case ids are generated in file order.
    """
    target_schema = StructType.fromDDL(schema)
    raw_df = spark.read.csv(
        path, header=True, multiLine=True, escape='"', enforceSchema=False
    )
    key_column = target_schema.names[0]
    if key_column.endswith("_id") and key_column not in clean_column_names(raw_df):
        raw_df = _add_row_ids(raw_df, key_column)
    return align_to_schema(raw_df, target_schema).fillna("")


def _add_row_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add sequential ids from 1, ordered by file path and row position so they are deterministic across clusters."""
    indexed_df = df.withColumns(
        {"_file": col("_metadata.file_path"), "_place": monotonically_increasing_id()}
    )
    counts_df = indexed_df.groupBy("_file").count()
    offsets_df = counts_df.select(
        "_file",
        (F.sum("count").over(Window.orderBy("_file")) - col("count")).alias("_start"),
    )
    file_row_number = row_number().over(Window.partitionBy("_file").orderBy("_place"))
    return indexed_df.join(offsets_df, "_file").withColumn(
        id_column, col("_start") + file_row_number
    )
