"""A calendar of the dates for which a table has data.

Data is not collected every day, so "previous day" means the previous date with data. The list of dates
grows with the time span rather than the data volume, so it is small enough to inline as a literal.
"""

from collections.abc import Iterable
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays, try_element_at

from postloom.functions.expressions import ColumnOrName, column, nested_literal


def collect_distinct_dates(
    df: DataFrame, date_column: str, start: date | None = None, end: date | None = None
) -> list[date]:
    """Collect a column's sorted distinct dates, optionally bounded by ``start`` and ``end`` (inclusive)."""
    if start:
        df = df.filter(col(date_column) >= start)
    if end:
        df = df.filter(col(date_column) <= end)
    return sorted(day for (day,) in df.select(date_column).distinct().collect())


class Calendar:
    """A sorted set of dates."""

    def __init__(self, days: Iterable[date]):
        self.days = sorted(set(days))

    @classmethod
    def of(cls, df: DataFrame, date_column: str) -> "Calendar":
        """Build a calendar from the distinct dates in a column."""
        return cls(collect_distinct_dates(df, date_column))

    def following(self, day: ColumnOrName) -> Column:
        """Map a date in the calendar to the next one, or to null if it is the last."""
        return _lookup_by_date(day, self.days[:-1], self.days[1:])

    def preceding(self, day: ColumnOrName) -> Column:
        """Map a date in the calendar to the previous one, or to null if it is the first."""
        return _lookup_by_date(day, self.days[1:], self.days[:-1])

    def first(self) -> Column:
        """Return the earliest date, or null if the calendar is empty."""
        return lit(min(self.days, default=None)).cast("date")

    def last(self) -> Column:
        """Return the latest date, or null if the calendar is empty."""
        return lit(max(self.days, default=None)).cast("date")

    def before_each(self, days: Iterable[date]) -> list[date]:
        """Return the dates in the calendar that directly precede one of ``days``."""
        target_days = set(days)
        return [
            earlier for earlier, later in pairwise(self.days) if later in target_days
        ]

    def after_each(self, days: Iterable[date]) -> list[date]:
        """Return the dates in the calendar that directly follow one of ``days``."""
        target_days = set(days)
        return [
            later for earlier, later in pairwise(self.days) if earlier in target_days
        ]


def _lookup_by_date(day: ColumnOrName, keys: list[date], values: list[date]) -> Column:
    date_map = map_from_arrays(
        nested_literal(keys, "array<date>"), nested_literal(values, "array<date>")
    )
    return try_element_at(date_map, column(day))
