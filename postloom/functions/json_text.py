"""Strict parsing of landed JSON response bodies.

Spark's parser stops after the first value and ignores trailing content. Bodies are therefore wrapped
in an envelope, where trailing content becomes a syntax error or a second element.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_size, coalesce, concat, from_json, lit, when
from pyspark.sql.types import StructType

from postloom.functions.expressions import ColumnOrName, first_element, let

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def is_json_object(body: ColumnOrName) -> Column:
    """Check whether the body is exactly one complete JSON object."""
    return _parse_strict_object(body, "struct<>").isNotNull()


def decode_json(body: ColumnOrName, schema: str) -> Column:
    """Parse the body into a struct, returning null unless it is exactly one complete JSON object.

    Unknown fields are ignored, and missing or mistyped fields become null. A valid body is parsed once;
    only failed parses are rechecked to distinguish syntax errors from field type mismatches.
    """
    strict_result = _parse_strict_object(
        body, StructType.fromDDL(schema).simpleString()
    )
    return coalesce(
        strict_result,
        when(is_json_object(body), from_json(body, schema, STRICT_JSON_OPTIONS)),
    )


def _parse_strict_object(body: ColumnOrName, object_type: str) -> Column:
    def unwrap(envelope: Column) -> Column:
        values = first_element(envelope["body"])
        is_single_value = (array_size(envelope["body"]) == 1) & (
            array_size(values) == 1
        )
        return when(
            envelope["damaged"].isNull() & envelope["closed"] & is_single_value,
            first_element(values),
        )

    wrapped = concat(lit('{"body":[['), body, lit(']],"closed":true}'))
    envelope_schema = (
        f"body array<array<{object_type}>>, closed boolean, damaged string"
    )
    return let(
        from_json(
            wrapped,
            envelope_schema,
            STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "damaged"},
        ),
        unwrap,
    )
