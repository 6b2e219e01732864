"""Helpers for building test data and comparing results."""

import math
from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postloom.queries.catalog import QUERIES, get_query_sql
from postloom.sources.rules import RuleBook
from postloom.sources.tables import SCHEMAS

DAY = date(2026, 6, 12)
TIMESTAMP = datetime(2026, 6, 12, 9, 30)

# Defaults for non-nullable columns; ID columns get sequential values instead.
DEFAULTS = {
    "run_date": DAY,
    "snapshot_date": DAY,
    "landed_at": TIMESTAMP,
    "fetched_at": TIMESTAMP,
    "source": "site1",
    "keyword": "analyst",
    "label": "",
    "page_no": 1,
    "http_status": 200,
}
ID_COLUMNS = ("row_id", "fetch_id", "file_id", "rule_id")


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema, filling omitted columns with defaults or nulls."""
    filled_rows = [
        DEFAULTS | dict.fromkeys(ID_COLUMNS, row_number) | dict(row)
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        filled_rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def make_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def make_rule_rows(**rule_sets: Iterable) -> list[dict]:
    """Build keyword rule rows from keywords or ``(keyword, label)`` pairs, preserving order."""
    return [
        {"rule_set": rule_set}
        | dict(zip(("keyword", "label"), (rule,) if isinstance(rule, str) else rule))
        for rule_set, rules in rule_sets.items()
        for rule in rules
    ]


def make_rule_book(
    spark: SparkSession,
    overrides: Mapping[str, str] | None = None,
    **rule_sets: Iterable,
) -> RuleBook:
    """Build a ``RuleBook`` from the given rule sets and company overrides."""
    override_rows = [
        {"company": company, "industry": industry}
        for company, industry in (overrides or {}).items()
    ]
    keyword_rules_df = make_df(spark, "keyword_rules", make_rule_rows(**rule_sets))
    return RuleBook(
        keyword_rules_df, make_df(spark, "company_industries", override_rows)
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, ())),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as dictionaries without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as plain dictionaries."""
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_row_sort_key)


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def assert_column_cases(
    spark: SparkSession,
    function: Callable[..., Column],
    cases: dict,
    schema: str = "text string",
) -> None:
    """Assert that ``function`` maps each key of ``cases`` (the input column values) to its expected value."""
    input_df = spark.createDataFrame(
        [key if isinstance(key, tuple) else (key,) for key in cases], schema
    )
    results = [
        value
        for (value,) in input_df.select(function(*map(col, input_df.columns))).collect()
    ]
    mismatches = {
        key: result
        for key, result in zip(cases, results, strict=True)
        if result != cases[key]
    }
    assert not mismatches, mismatches


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that the rows match in any order, including duplicate counts, column names and column order."""
    actual, expected = (
        sorted(rows, key=lambda row: _row_sort_key(row.values()))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            _same_value(actual_row[name], expected_row[name]) for name in expected_row
        ), f"\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def assert_result(result_df: DataFrame, expected: Iterable[Mapping]) -> None:
    """Assert that ``result_df`` has exactly the expected rows. ``expected`` must be non-empty and may have extra columns."""
    expected = [{name: row[name] for name in result_df.columns} for row in expected]
    assert expected
    assert_same_rows(collect_dicts(result_df), expected)


def sql_records(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query over the input tables in ``data_dir`` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(sql)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_matches_sql(spark: SparkSession, query_name: str, data_dir: str) -> None:
    """Assert that a named query returns the same rows as its reference SQL in DuckDB."""
    assert_same_rows(
        collect_dicts(QUERIES[query_name](spark, data_dir)),
        sql_records(get_query_sql(query_name), data_dir),
    )


def _row_sort_key(values: Iterable) -> list:
    def to_sortable(value):
        if isinstance(value, float):
            return round(value, 6)
        return repr(value) if isinstance(value, list | dict) else value

    return [(value is not None, to_sortable(value)) for value in values]


def _same_value(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
