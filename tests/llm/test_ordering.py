"""Test predecessor lookup when the sort order spans multiple partitions."""

from collections import Counter

from pyspark.sql.functions import col, when

from postloom.llm.ordering import with_earlier_row
from tests.support import collect_tuples


def test_hot_key_rows_after_the_first_reference_an_earlier_row_with_bounded_fan_in(
    spark,
):
    df = spark.range(3000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    linked_df = with_earlier_row(df, "key", ["id"], "earlier")
    earlier_ids = dict(
        collect_tuples(linked_df.filter("earlier IS NOT NULL"), "id", "earlier.id")
    )
    assert sorted(earlier_ids) == list(range(3, 3000, 3))
    assert all(
        earlier_id < row_id and earlier_id % 3 == 0
        for row_id, earlier_id in earlier_ids.items()
    )
    assert max(Counter(earlier_ids.values()).values()) <= 2
