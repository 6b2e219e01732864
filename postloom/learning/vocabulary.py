"""Term count vectors with bounded dimensionality, hashing rare terms instead of dropping them."""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    desc,
    explode,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from postloom.storage.scratch import materialize

OWN_DIMENSIONS = 4096
SHARED_DIMENSIONS = 4096


class Vocabulary:
    """Maps an array column's most frequent terms to dedicated dimensions and hashes the rest into shared buckets.

    For each dimension, ``names`` holds its most frequent term and ``holders`` its summed document frequency.
    """

    def __init__(self, rows: DataFrame, terms_col: str):
        self._terms = terms_col
        terms_df = rows.select(explode(array_distinct(terms_col)).alias("term"))
        doc_freqs = materialize(terms_df.groupBy("term").count(), "terms")
        self._own = [
            row.term
            for row in doc_freqs.orderBy(desc("count"), "term").take(OWN_DIMENSIONS)
        ]
        dimensions = sorted(
            doc_freqs.groupBy(self._dimension(col("term")).alias("key"))
            .agg(
                F.min(struct(-col("count"), "term"))["term"].alias("name"),
                F.sum("count").alias("holders"),
            )
            .collect()
        )
        self._keys, self.names, self.holders = (
            [row[index] for row in dimensions] for index in range(3)
        )

    def with_vectors(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's term count vector as column ``name``."""
        keyed_df = rows.withColumn(
            "dimensions", transform(self._terms, lambda term: self._dimension(term))
        )
        return (
            CountVectorizerModel.from_vocabulary(self._keys, "dimensions", name)
            .transform(keyed_df)
            .drop("dimensions")
        )

    def _dimension(self, term: Column) -> Column:
        if len(self._own) < OWN_DIMENSIONS:
            return term
        # No term starts with a space, so bucket keys cannot collide with terms.
        bucket_key = concat(lit(" "), pmod(xxhash64(term), lit(SHARED_DIMENSIONS)))
        return when(term.isin(self._own), term).otherwise(bucket_key)
