"""Reporting periods: aggregate over a whole table or per run date.

An analysis written against ``Periods`` processes any number of dates in the same Spark jobs while
keeping each period's rows separate.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    map_from_entries,
    struct,
    try_element_at,
)

from postloom.functions.expressions import nested_literal
from postloom.operators.frames import create_single_column_df
from postloom.operators.ranking import most_frequent, most_frequent_per_group


class Periods:
    """A single period covering all rows. ``keys`` are the grouping columns that identify a period."""

    keys: tuple[str, ...] = ()

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate ``df`` for each period."""
        return df

    def summarise(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per period, including empty periods."""
        return df.agg(*aggregates)

    def value(self, df: DataFrame, aggregate: Column) -> Column:
        """Return a scalar subquery that evaluates to the aggregate of ``df`` for the current row's period."""
        return df.agg(aggregate).scalar()

    def most_frequent(
        self, df: DataFrame, item_col: str, count_col: str, limit: int
    ) -> DataFrame:
        """Return the most frequent values of ``item_col`` per period, with their rank (``place``) and count."""
        return most_frequent(df, item_col, count_col, limit)


class DailyPeriods(Periods):
    """One period per ``run_date`` in ``days``. Input rows must not contain any other dates."""

    keys = ("run_date",)

    def __init__(self, days: Sequence[date]):
        self.days = sorted(set(days))

    def repeat(self, df: DataFrame) -> DataFrame:
        return df.select(
            explode(nested_literal(self.days, "array<date>")).alias("run_date"), "*"
        )

    def summarise(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        date_spine = create_single_column_df(
            df.sparkSession, "run_date", self.days, "date"
        )
        return date_spine.join(
            df.groupBy("run_date").agg(*aggregates), "run_date", "left"
        )

    def value(self, df: DataFrame, aggregate: Column) -> Column:
        entries = collect_list(struct("run_date", "value"))
        values_by_date = (
            df.groupBy("run_date")
            .agg(aggregate.alias("value"))
            .agg(map_from_entries(entries))
        )
        return try_element_at(values_by_date.scalar(), col("run_date"))

    def most_frequent(
        self, df: DataFrame, item_col: str, count_col: str, limit: int
    ) -> DataFrame:
        return most_frequent_per_group(df, "run_date", item_col, count_col, limit)


WHOLE_TABLE = Periods()
