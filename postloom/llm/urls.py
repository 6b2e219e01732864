"""URL-based allow/block classification of pages, using only native Spark expressions.

Manually maintained rules take precedence. Unmatched URLs are scored by a logistic regression on the hashed
character n-grams of the host and path, which generalizes from a small labeled dataset to unlisted hosts.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_union,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    from_json,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from postloom.functions.expressions import (
    ColumnOrName,
    nested_literal,
    first_element,
    let,
)
from postloom.functions.text import character_ngrams, or_empty
from postloom.llm.corpus import ascii_lower, with_derived_columns
from postloom.llm.linear import LinearScorer
from postloom.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

NGRAM_LENGTHS = (3, 4, 5)
NUM_FEATURES = 2**15
REG_PARAM = 3e-4
MAX_ITERATIONS = 20
MAX_TRAINING_URLS = 100_000
BLOCK_THRESHOLD = 0.5

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(regexp_extract(or_empty(url), _HOST_AND_PATH, 1))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL has no host part."""
    return regexp_extract(or_empty(url), _HOST_AND_PATH, 2)


def fit_url_model(
    labeled_df: DataFrame, max_training_urls: int = MAX_TRAINING_URLS
) -> LinearScorer:
    """Train on at most ``max_training_urls`` rows of ``url`` and ``blocked``, sampled by URL hash.

    Rows with a null in either column are dropped, and duplicates carry more weight. Single-class input yields
    a model that always predicts that class, and empty input yields a model that blocks nothing.
    """
    sample_df = (
        labeled_df.select("url", "blocked")
        .dropna()
        .orderBy(xxhash64("url"))
        .limit(max_training_urls)
    )
    train_df = sample_df.select(
        _sparse_vector(
            sort_array(_hash_ngrams(extract_host("url"), extract_path("url")))
        ).alias("features"),
        col("blocked").cast("double").alias("label"),
    )
    train_df = materialize(train_df, "url-examples")
    n_blocked, n_allowed = train_df.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    if not n_blocked or not n_allowed:
        return LinearScorer(
            np.zeros(NUM_FEATURES), np.log((n_blocked + 0.5) / (n_allowed + 0.5))
        )
    model = LogisticRegression(
        regParam=REG_PARAM, standardization=False, maxIter=MAX_ITERATIONS
    ).fit(train_df)
    return LinearScorer(model.coefficients.toArray(), model.intercept)


def classify_urls(
    pages: DataFrame,
    model: LinearScorer,
    rules: Mapping[str, str] | None = None,
    threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` (or null), ``verdict`` and the model's ``block_probability``.

    ``rules`` maps patterns such as ``example.org/es/`` to ``allow`` or ``block``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest matching rule applies, with ties broken
    by the longer host. If no rule matches, the URL is blocked when its probability exceeds ``threshold``.

    A ``url`` that is null or lacks ``://`` has an empty host and path, and falls back to the model. URLs are
    never truncated. Rows are processed independently, so duplicate rows, nulls in other columns and empty
    input pass through. Existing columns with the same names as the output columns are overwritten.
    """
    host, path = col("host"), col("path")
    weights = nested_literal(model.weights.round(5).tolist(), "array<float>")
    log_odds = aggregate(
        _hash_ngrams(host, path),
        lit(float(model.bias)),
        lambda acc, index: acc + weights[index],
    )

    def matches_rule(rule: Column) -> Column:
        return concat(lit("."), host).endswith(rule["suffix"]) & path.startswith(
            rule["prefix"]
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        predicted = when(result["probability"] > threshold, BLOCK).otherwise(ALLOW)
        return {
            "rule": result["rule"]["text"],
            "verdict": coalesce(result["rule"]["verdict"], predicted),
            "block_probability": result["probability"],
        }

    rule = first_element(F.filter(_sort_rules_by_precedence(rules or {}), matches_rule))
    result = struct(rule.alias("rule"), (1 / (1 + exp(-log_odds))).alias("probability"))
    return with_derived_columns(
        pages.withColumns({"host": extract_host("url"), "path": extract_path("url")}),
        result,
        build_output_columns,
    )


def _hash_ngrams(host: Column, path: Column) -> Column:
    """Return the distinct hashed n-grams, normalizing separators so a word's position does not change its n-grams."""

    def hash_part(part: str, text: Column) -> Column:
        normalized = regexp_replace(
            concat(lit(" "), lower(text), lit(" ")), r"\P{L}+", " "
        )
        ngrams = concat(
            *(character_ngrams(normalized, length) for length in NGRAM_LENGTHS)
        )
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(part), ngram), lit(NUM_FEATURES))
        )

    return array_union(hash_part("host", host), hash_part("path", path))


def _sparse_vector(indices: Column) -> Column:
    """Build a binary sparse vector from ascending ``indices``. A JSON round trip is the only way to avoid a UDF."""

    def build_vector_struct(sorted_indices: Column) -> Column:
        ones = array_repeat(lit(1.0), size(sorted_indices))
        fields = {
            "type": lit(0),
            "size": lit(NUM_FEATURES),
            "indices": sorted_indices,
            "values": ones,
        }
        return struct(
            struct(*(value.alias(name) for name, value in fields.items())).alias(
                "vector"
            )
        )

    return from_json(
        to_json(let(indices, build_vector_struct)),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def _sort_rules_by_precedence(rules: Mapping[str, str]) -> Column:
    if invalid_verdicts := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule's verdict must be {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}."
        )
    parsed = []
    for pattern, verdict in rules.items():
        host, slash, path = pattern.partition("/")
        parsed.append(
            {
                "text": pattern,
                "suffix": f".{host.lower()}",
                "prefix": slash + path,
                "verdict": verdict,
            }
        )
    parsed.sort(key=lambda rule: (len(rule["text"]), len(rule["suffix"])), reverse=True)
    return nested_literal(
        parsed,
        "array<struct<text: string, suffix: string, prefix: string, verdict: string>>",
    )
