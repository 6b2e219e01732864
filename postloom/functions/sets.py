"""Set operations on arrays of distinct values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, getbit, lit, sequence, size, transform

from postloom.functions.expressions import ColumnOrName, let


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the intersection size divided by the union size of two non-empty sets."""
    left_only_count = size(array_except(left, right))
    return (size(left) - left_only_count) / (size(right) + left_only_count)


def subsets(items: Column) -> Column:
    """Return all non-empty subsets of a small, non-empty set, preserving item order."""

    def generate_subsets(values: Column) -> Column:
        masks = sequence(lit(1), F.pow(2, size(values)).cast("int") - 1)
        return transform(
            masks,
            lambda mask: F.filter(values, lambda _, index: getbit(mask, index) == 1),
        )

    return let(items, generate_subsets)
