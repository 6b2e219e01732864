"""Conform rows from any source to the posting schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from postloom.functions.text import BYTE_ORDER_MARK, WHITE_SPACE
from postloom.model import POSTING_COLUMNS, UNDISCLOSED, string_fields_ddl

# Spreadsheet tools drop columns that are mostly empty, so blanks in these are filled with a placeholder.
UNDISCLOSED_IF_BLANK = ("employment_type", "salary")


def conform(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, then the posting columns as non-null strings, treating missing ones as blank."""
    postings = align_to_schema(
        df, StructType.fromDDL(string_fields_ddl(POSTING_COLUMNS)), keep
    )
    return postings.fillna("", POSTING_COLUMNS).replace(
        "", UNDISCLOSED, UNDISCLOSED_IF_BLANK
    )


def align_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the ``schema`` columns cast to their types, filling missing ones with null.

    Name matching ignores byte-order marks and surrounding whitespace. For duplicate names, the first column is used.
    """
    names = clean_column_names(df)
    unique_names = [
        name if names.index(name) == index else f"_repeat_{index}"
        for index, name in enumerate(names)
    ]
    cast_exprs = (
        f"cast({field.name if field.name in names else 'null'} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return df.toDF(*unique_names).selectExpr(*keep, *cast_exprs)


def clean_column_names(df: DataFrame) -> list[str]:
    """Return the column names without byte-order marks or surrounding whitespace."""
    return [name.replace(BYTE_ORDER_MARK, "").strip(WHITE_SPACE) for name in df.columns]
