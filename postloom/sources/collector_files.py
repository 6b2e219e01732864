"""Read and write collector CSV files, stored as ``<inbox>/run_date=<day>/source=<site>/<file_id>.csv``.

Each file has its own header, and a truncated file must be rejected entirely. Spark's CSV reader maps
columns by position and validates records individually, so files are read line by line instead. Lines
within a quoted field are concatenated, and no column value holds more than one record of a file.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    contains,
    count,
    count_if,
    exists,
    first,
    get,
    lit,
    ltrim,
    monotonically_increasing_id,
    nullifzero,
    nvl2,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    url_decode,
    when,
)

from postloom.functions.expressions import (
    ColumnOrName,
    nested_literal,
    first_element,
    let,
)
from postloom.functions.text import BYTE_ORDER_MARK, or_empty, trimmed
from postloom.model import POSTING_COLUMNS, SITES, string_fields_ddl
from postloom.operators.conform import conform
from postloom.operators.frames import (
    create_empty_df,
    union_by_name,
    with_materialized_column,
)
from postloom.storage import files

# Captures run date, site and file ID. The last two may be empty if the file is misplaced or misnamed.
PATH_PATTERN = r"(?s).*/run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/(?:source=([^/]*)/(?:(-?[0-9]+)\.csv\z)?)?"

# A field is an optional quoted part followed by unquoted text; a lone carriage return is treated as data.
QUOTED_REGEX = '"(?:[^"]+|"")*+"'
FIELD_REGEX = rf"(?:{QUOTED_REGEX})?+(?:[^,\r\n]+|\r(?!\n))*+"
RECORD_PATTERN = rf"\G(?:\r?\n)*+(?!\z)({FIELD_REGEX}(?:,{FIELD_REGEX})*+)"
FIELD_PATTERN = f",({FIELD_REGEX})"

FILE_COLUMNS = ("file_id", "run_date", "source")
FILE_KEY = (*FILE_COLUMNS, "path")
LINE_SCHEMA = "file_id bigint, run_date date, source string, path string, split bigint, line_no bigint, line string"
RECORD_SCHEMA = f"file_id bigint, record_no bigint, run_date date, {string_fields_ddl(POSTING_COLUMNS)}"
QUARANTINE_SCHEMA = "run_date date, source string, file_id bigint, path string, record_no bigint, reason string, content string"


def write_inbox_files(csv_files: DataFrame, inbox: str) -> None:
    """Restore each ``csv_text`` in an archive table to its original file in the inbox.

    Tasks write the files directly because Spark's writers cannot control file names. Each file is written
    to a temporary path and renamed once complete, and task retries are idempotent.
    """
    spark = csv_files.sparkSession
    files.make_folder(spark, inbox)
    inbox_uri = re.sub("^s3a:", "s3:", files.qualified_uri(spark, inbox))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(inbox_uri)
        for batch in batches:
            for row in batch.to_pylist():
                folder = f"{root}/run_date={row['run_date']}/source={quote(row['source'], safe='')}"
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                file_system.create_dir(folder)
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write((row["csv_text"] or "").encode())
                file_system.move(temp_path, f"{folder}/{row['file_id']}.csv")
            yield batch.select(["file_id"])

    csv_files.mapInArrow(write_partition, "file_id bigint").count()


def read_inbox(spark: SparkSession, inbox: str, run_dates: Iterable[date]) -> DataFrame:
    """Read the lines of every file for ``run_dates`` without listing other date partitions.

    ``file_id`` is null for files that are not named ``<integer>.csv`` or are outside a source partition.
    """
    folders = [
        folder
        for day in run_dates
        if files.exists(spark, folder := f"{inbox}/run_date={day}")
    ]
    if not folders:
        return create_empty_df(spark, LINE_SCHEMA)
    run_date, source, file_id = (
        regexp_extract("_metadata.file_path", PATH_PATTERN, group)
        for group in (1, 2, 3)
    )
    # The source name is URL-encoded twice: in the folder name and again in the path that Spark reports.
    return _read_lines(
        spark,
        folders,
        file_id.try_cast("bigint"),
        run_date.cast("date"),
        url_decode(url_decode(source)),
    )


def read_files(
    spark: SparkSession, site_paths: Sequence[tuple[str, str]], run_date: date
) -> DataFrame:
    """Read the lines of one run date's ``(site, path)`` files outside an inbox, skipping missing files."""
    if unknown_sites := sorted({site for site, _ in site_paths} - set(SITES)):
        raise ValueError(
            f"Unknown site {', '.join(unknown_sites)}; the sites are {', '.join(SITES)}."
        )
    line_dfs = [
        _read_lines(spark, [path], lit(file_id), lit(run_date), lit(site))
        for file_id, (site, path) in enumerate(site_paths, 1)
        if files.is_file(spark, path)
    ]
    return union_by_name([create_empty_df(spark, LINE_SCHEMA), *line_dfs])


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse lines into one row per data record, with its ``record_no`` and its ``cells`` in posting column order.

    A record with extra fields gets a rejection ``reason`` and its raw ``content``. A truncated or misnamed
    file yields a single row with the reason. Each file's lines are sorted in one task, spilling to disk if
    needed; records are then rebalanced by size for the more expensive field parsing.
    """

    def build_header_layout(names: Column) -> Column:
        positions = transform(
            _posting_columns(), lambda name: array_position(names, name).cast("int") - 1
        )
        return struct(size(names).alias("width"), positions.alias("positions"))

    running_window = (
        Window.partitionBy(*FILE_KEY)
        .orderBy("group", "index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    header = when(
        col("record_no") == 0, let(_parse_header(col("record")), build_header_layout)
    )
    records = (
        _assemble_records(lines)
        .withColumn("record_no", count("*").over(running_window) - 1)
        .withColumn("header", first(header).over(running_window))
        .filter("reason IS NOT NULL OR record_no > 0")
        .hint("rebalance")
    )
    has_extra_fields = _has_extra_fields(col("fields"), col("header.width"))
    return with_materialized_column(records, "fields", _parse_fields("record")).select(
        *FILE_KEY,
        nullifzero("record_no").alias("record_no"),
        transform("header.positions", lambda position: get("fields", position)).alias(
            "cells"
        ),
        when(has_extra_fields, "overlong_record")
        .otherwise(col("reason"))
        .alias("reason"),
        when(has_extra_fields, col("record")).alias("content"),
    )


def postings(records: DataFrame) -> DataFrame:
    """Conform valid rows from ``parse_records`` to the posting schema; the file's source overrides the record's."""
    columns = {
        name: col("cells")[index]
        for index, name in enumerate(POSTING_COLUMNS)
        if name != "source"
    }
    return conform(
        records.filter("reason IS NULL").withColumns(columns),
        keep=("file_id", "record_no", "run_date"),
    )


def audit(csv_files: DataFrame) -> DataFrame:
    """Report each file's status and, for valid files, schema drift and malformed record counts."""
    header = col("header")
    expected_columns = _posting_columns()

    def format_names(names: Column) -> Column:
        return array_join(sort_array(array_distinct(names)), ",")

    def count_records(predicate: Callable[[Column], Column]) -> Column:
        return size(
            F.filter("body", lambda record: let(_parse_fields(record), predicate))
        ).cast("bigint")

    metrics = {
        "has_bom": col("csv_text").startswith(BYTE_ORDER_MARK),
        "missing_columns": format_names(array_except(expected_columns, header)),
        "extra_columns": format_names(array_except(header, expected_columns)),
        "repeated_columns": format_names(
            F.filter(header, lambda name, index: array_position(header, name) <= index)
        ),
        "records": size("body").cast("bigint"),
        "short_records": count_records(lambda fields: size(fields) < size(header)),
        "long_records": count_records(
            lambda fields: _has_extra_fields(fields, size(header))
        ),
    }
    metric_columns = (
        when(col("status") == "ok", metric).alias(name)
        for name, metric in metrics.items()
    )
    return _split_header_and_body(csv_files).select(
        *FILE_COLUMNS, "status", *metric_columns
    )


def _read_lines(
    spark: SparkSession,
    paths: list[str],
    file_id: Column,
    run_date: Column,
    source: Column,
) -> DataFrame:
    location = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    return lines.select(file_id, run_date, source, *location, "value").toDF(
        *FILE_KEY, "split", "line_no", "line"
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Combine lines into one row per ``record``, with ``group`` and ``index`` as sort keys.

    A rejected file yields a single empty record with a ``reason``.
    """
    file_window = Window.partitionBy(*FILE_KEY).orderBy("split", "line_no")
    running_window = file_window.rowsBetween(Window.unboundedPreceding, 0)
    is_truncated = (
        F.sum("quotes").over(
            file_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        % 2
        == 1
    )
    flagged_lines = lines.withColumn("quotes", _count_quotes(col("line"))).withColumns(
        {
            "reason": when(col("file_id").isNull(), "misnamed_file").when(
                is_truncated, "cut_file"
            ),
            "opens_record": (F.sum("quotes").over(running_window) - col("quotes")) % 2
            == 0,
            "place": count("*").over(running_window),
        }
    )
    text = concat_ws(
        "\n", sort_array(collect_list(struct("place", "line")))["line"], lit("")
    )
    records = regexp_extract_all(text, lit(RECORD_PATTERN), 1)
    return (
        flagged_lines.filter("reason IS NULL OR place = 1")
        .withColumn("group", count_if("opens_record").over(running_window))
        .groupBy(*FILE_KEY, "reason", "group")
        .agg(nvl2("reason", array(lit("")), records).alias("records"))
        .select(
            *FILE_KEY, "reason", "group", posexplode("records").alias("index", "record")
        )
    )


def _posting_columns() -> Column:
    return nested_literal(POSTING_COLUMNS, "array<string>")


def _file_status() -> Column:
    """Classify a file as ``cut`` (unterminated quoted field), ``empty`` (no header or data) or ``ok``."""
    text = or_empty("csv_text")
    is_empty = text.rlike(rf"\A[\r\n{BYTE_ORDER_MARK}]*+\z")
    return (
        when(_count_quotes(text) % 2 == 1, "cut")
        .when(is_empty, "empty")
        .otherwise("ok")
    )


def _split_header_and_body(csv_files: DataFrame) -> DataFrame:
    """Add each file's ``status`` and, for valid files, the parsed ``header`` and ``body`` records."""
    text_without_bom = ltrim("csv_text", lit(BYTE_ORDER_MARK))
    lines = when(
        col("status") == "ok",
        regexp_extract_all(text_without_bom, lit(RECORD_PATTERN), 1),
    )
    return with_materialized_column(
        csv_files.withColumn("status", _file_status()), "lines", lines
    ).withColumns(
        {
            "header": _parse_header(first_element("lines")),
            "body": F.slice("lines", 2, array_size("lines")),
        }
    )


def _count_quotes(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit('"')))


def _parse_header(header: Column) -> Column:
    return transform(
        _parse_fields(header), lambda name: trimmed(replace(name, lit(BYTE_ORDER_MARK)))
    )


def _parse_fields(record: ColumnOrName) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = regexp_replace(field, r'\A"((?:[^"]+|"")*+)"', "$1")
        return when(
            field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
        ).otherwise(field)

    fields = transform(
        regexp_extract_all(concat(lit(","), record), lit(FIELD_PATTERN), 1), unquote
    )
    return when(contains(record, lit('"')), fields).otherwise(split(record, ","))


def _has_extra_fields(fields: Column, header_width: Column) -> Column:
    extra_fields = F.slice(fields, header_width + 1, size(fields))
    return exists(extra_fields, lambda field: field != "")
