"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from postloom.llm import (
    exact_duplicates,
    licenses,
    mixing,
    near_duplicates,
    packing,
    quality,
    substrings,
    token_counts,
    tokenizing,
    urls,
)
from postloom.llm.corpus import read_corpus_table
from postloom.llm.license_rules import BASE_RULES, RULES
from postloom.llm.url_labels import generate_seed_labels

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"

# Source weights at the start, middle and end of training. They average 5, 2 and 1: high-volume sources
# are downweighted over time as scarce sources are upweighted.
CURRICULUM = ((6.5, 5, 3.5), (2, 2, 2), (0.25, 0.75, 2.25))
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2

URL_RULES = {
    "org/": urls.ALLOW,
    "example.org/es/": urls.BLOCK,
    "example.org/en/1": urls.BLOCK,
    "com/fr/": urls.ALLOW,
    "com/de/": urls.BLOCK,
}

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the corpus and return each document's score and ``kept`` flag."""
    documents = read_corpus_table(spark, data_dir)
    scored = quality.with_quality_score(documents, quality.fit_quality_model(documents))
    return scored.select(
        "doc_id",
        "quality_score",
        (col("quality_score") >= quality.MIN_SCORE).alias("kept"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans removed for 50-word matches with earlier documents, and a digest of the remaining words."""
    deduplicated = substrings.remove_repeated_passages(
        read_corpus_table(spark, data_dir)
    )
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        "spans",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of documents whose word bigram sets have at least 80% Jaccard similarity."""
    return near_duplicates.find_near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=2
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's licenses and all mentions of the three base licenses, including suppressed ones."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    base_rule_ids = [RULES.index(rule) for rule in BASE_RULES]
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )
    return licenses.scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(concat(base_detections["label"], "licenses")).alias("labels"),
        col("license_score").alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the URL rules, falling back to a model trained on seed labels."""
    model = urls.fit_url_model(generate_seed_labels(spark))
    classified = urls.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), model, URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the newest document (largest id) with identical text."""
    return exact_duplicates.find_exact_duplicates(
        read_corpus_table(spark, data_dir), keep="largest"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return sequence_layout(read_corpus_table(spark, data_dir))


def sequence_layout(documents: DataFrame) -> DataFrame:
    """Pack documents, replacing each piece's token ids with a checksum to avoid shuffling tokens."""
    tokenizer_path = tokenizing.tokenizer_path(PACKING_TOKENIZER)
    pieces = tokenizing.tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples from each document, ordered by first use."""
    samples = mixing.explode_in_training_order(
        curriculum_positions(read_corpus_table(spark, data_dir)), keep_unused=True
    )
    sampled_words = (col("size") * size("positions")).alias("taken")
    first_samples = samples.filter("epoch = 0 OR epoch IS NULL").withColumnRenamed(
        "position", "first_position"
    )
    return first_samples.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "first_position",
    )


def curriculum_positions(documents: DataFrame) -> DataFrame:
    """Add each document's positions in the production curriculum."""
    return mixing.with_positions(
        documents, mixing.round_robin_schedules(CURRICULUM), BUDGET_RATIO, MAX_EPOCHS
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    model_file = tokenizing.read_vocabulary_file(
        spark, tokenizing.tokenizer_path(COUNTING_VOCABULARY)
    )
    vocabulary = token_counts.UnigramVocabulary.from_sentencepiece(model_file)
    counted = token_counts.with_token_counts(
        read_corpus_table(spark, data_dir), vocabulary
    )
    return counted.select("doc_id", "n_tokens")
