"""General helpers for writing column expressions."""

import json
from collections.abc import Callable
from datetime import datetime
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    from_json,
    get,
    lit,
    transform,
    try_divide,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row however often it is referenced.

    Spark does not eliminate common subexpressions across array lambda calls or CASE branches.
    """
    return transform(array(value), func)[0]


def nested_literal(value: Any, data_type: str) -> Column:
    """Encode a nested Python value as a single literal rather than one expression per element."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal that is unaffected by the system or session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def first_element(values: ColumnOrName) -> Column:
    """Return the first element of an array, or null if there is none."""
    return get(values, 0)


def rounded_quotient(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Divide two counts with half-even rounding, returning null if the denominator is zero.

    Scaling before dividing makes ties exactly representable in floating point, so they round correctly.
    """
    scale = float(10**decimals)
    return bround(try_divide(column(numerator) * scale, denominator)) / scale


def percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole`` to one decimal place, or 0 if ``whole`` is zero or null."""
    return coalesce(rounded_quotient(column(part) * 100, whole, 1), lit(0.0))
