"""Topic modelling of posting descriptions, with topic distributions per industry."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    get,
    lower,
    posexplode_outer,
    size,
)

from postloom.functions.expressions import nested_literal
from postloom.functions.text import TERM_PATTERN, or_empty, words
from postloom.learning.vocabulary import Vocabulary
from postloom.operators.frames import create_empty_df, with_materialized_column
from postloom.storage.scratch import materialize

TERMS_PER_TOPIC = 8
SEED = 7

SCHEMA = "industry string, topic_no int, top_terms string, postings bigint, leading_postings bigint, share double"


def fit_industry_topics(
    postings: DataFrame, stopwords: Sequence[str], topics: int = 10, max_iter: int = 12
) -> DataFrame:
    """Fit latent Dirichlet allocation (LDA) on full descriptions and return one row per industry and topic.

    ``top_terms`` labels the topic. ``share`` is its mean weight over the industry's ``postings`` that have
    a description, and ``leading_postings`` counts those where it is the dominant topic. All terms except
    stopwords are used, with IDF weighting to keep boilerplate out of the topics.
    """
    terms = words(
        lower("description"), TERM_PATTERN, [word.lower() for word in stopwords]
    )
    terms_df = with_materialized_column(postings, "terms", terms).filter(
        size("terms") > 0
    )
    documents = materialize(
        terms_df.select(or_empty("industry").alias("industry"), "terms"), "documents"
    )
    vocabulary = Vocabulary(documents, "terms")
    if not vocabulary.names:
        return create_empty_df(postings.sparkSession, SCHEMA)

    idf = _compute_idf(np.array(vocabulary.holders), documents.count())
    idf_scaler = ElementwiseProduct(
        scalingVec=idf, inputCol="counts", outputCol="features"
    )
    tfidf_df = idf_scaler.transform(vocabulary.with_vectors(documents, "counts"))
    model = LDA(
        k=topics, maxIter=max_iter, subsamplingRate=1.0, learningOffset=1.0, seed=SEED
    ).fit(tfidf_df)
    topic_labels = [
        ", ".join(vocabulary.names[index] for index in topic.termIndices)
        for topic in sorted(model.describeTopics(TERMS_PER_TOPIC).take(topics))
    ]
    dominant_topic = array_position("weights", array_max("weights")) - 1
    return (
        model.transform(tfidf_df)
        .withColumn("weights", vector_to_array("topicDistribution"))
        .select("*", posexplode_outer("weights").alias("topic_no", "weight"))
        .groupBy("industry", "topic_no")
        .agg(
            get(nested_literal(topic_labels, "array<string>"), "topic_no").alias(
                "top_terms"
            ),
            count("*").alias("postings"),
            count_if(col("topic_no") == dominant_topic).alias("leading_postings"),
            avg("weight").alias("share"),
        )
    )


def _compute_idf(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
    """Compute strictly positive inverse document frequencies, scaled to a frequency-weighted mean of 1."""
    idf = np.log((num_docs + 1) / np.minimum(doc_freqs, num_docs))
    return idf / np.average(idf, weights=doc_freqs)
