"""Licence detection with prioritised signature rules, using only native Spark expressions.

A single pass over each text finds the keywords it contains, and a rule's regex only runs if all of its
keywords are present. Overlapping detections are then resolved: a detection nested inside another is
suppressed, and for identical or partially overlapping spans the earlier rule takes priority.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    concat,
    exists,
    flatten,
    forall,
    greatest,
    least,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from postloom.functions.expressions import nested_literal, let
from postloom.llm.corpus import ascii_lower, document_text, with_derived_columns
from postloom.llm.license_rules import RULES
from postloom.llm.signature_rules import Rule

# After lowercasing, a word is a run of digits, ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULE_TYPE = "struct<rule: int, label: string, confidence: double, regex: string, keywords: array<array<string>>>"


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each full ``text`` and add ``n_words``, ``detections``, ``licenses`` and ``license_score``.

    Each detection holds zero-based ``first_word`` and ``last_word`` offsets, its ``rule`` index in ``rules``,
    that rule's ``label`` and ``confidence``, and whether it was ``suppressed`` by an overlapping detection.
    ``licenses`` holds the sorted distinct labels of unsuppressed detections, and the score is their maximum
    confidence. Matching ignores ASCII case, punctuation and line breaks.

    Null or empty text yields no words, no detections and a score of 0. Rows are scanned independently, so
    duplicate rows and nulls in other columns are preserved, and empty input yields empty output. Existing
    columns with the same names as the outputs are replaced.
    """
    text = document_text()
    compiled_rules = nested_literal(
        [_compile_rule(index, rule) for index, rule in enumerate(rules)],
        f"array<{_RULE_TYPE}>",
    )
    keyword_variants = sorted(
        {
            variant
            for rule in rules
            for keyword in rule.keywords()
            for variant in keyword
        }
    )

    def prefilter_rules(matched_keywords: Column) -> Column:
        def has_all_keywords(rule: Column) -> Column:
            return forall(
                rule["keywords"],
                lambda keyword: arrays_overlap(keyword, matched_keywords),
            )

        return F.filter(
            when(size(matched_keywords) > 0, compiled_rules).otherwise(array()),
            has_all_keywords,
        )

    def scan(words: Column) -> Column:
        candidate_rules = let(
            array_intersect(words, nested_literal(keyword_variants, "array<string>")),
            prefilter_rules,
        )
        detections = let(
            let(candidate_rules, lambda candidates: _find_matches(text, candidates)),
            _resolve_overlaps,
        )
        return struct(
            size(words).cast("long").alias("n_words"), detections.alias("detections")
        )

    def build_result_columns(scan_result: Column) -> dict[str, Column]:
        unsuppressed = F.filter(
            scan_result["detections"], lambda detection: ~detection["suppressed"]
        )
        return {
            "n_words": scan_result["n_words"],
            "detections": scan_result["detections"],
            "licenses": sort_array(array_distinct(unsuppressed["label"])),
            "license_score": coalesce(array_max(unsuppressed["confidence"]), lit(0.0)),
        }

    # Unicode lowercasing is faster than ASCII-only lowercasing, preserves word boundaries and misses no keywords.
    words = regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
    return with_derived_columns(documents, let(words, scan), build_result_columns)


def _compile_rule(index: int, rule: Rule) -> dict:
    """Compile a rule to match text in which each word is encoded as `` <index>:<word>``."""
    regex = rule.pattern.replace(" ", r"(?: \d+:)").replace("_", "[^ ]+")
    return rule._asdict() | {
        "rule": index,
        "regex": rf" \d+:(?:{regex})(?![^ ])",
        "keywords": rule.keywords(),
    }


def _find_matches(text: Column, rules: Column) -> Column:
    """Return all rule matches sorted by start offset. Words are prefixed with their index so matches carry offsets."""
    words = regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0)
    indexed_text = array_join(
        transform(words, lambda word, index: concat(lit(" "), index, lit(":"), word)),
        "",
    )

    def match_rule(rule: Column, search_text: Column) -> Column:
        def to_detection(match: Column) -> Column:
            return struct(
                substring_index(ltrim(match), ":", 1).cast("long").alias("first_word"),
                substring_index(substring_index(match, " ", -1), ":", 1)
                .cast("long")
                .alias("last_word"),
                *(
                    rule[field].alias(field)
                    for field in ("rule", "label", "confidence")
                ),
                lit(False).alias("suppressed"),
            )

        return transform(
            regexp_extract_all(search_text, rule["regex"], 0), to_detection
        )

    def match_all_rules(search_text: Column) -> Column:
        return sort_array(
            flatten(transform(rules, lambda rule: match_rule(rule, search_text)))
        )

    return let(when(size(rules) > 0, indexed_text), match_all_rules)


def _resolve_overlaps(detections: Column) -> Column:
    # Matches of the same rule never overlap, which bounds how far apart overlapping detections can be in the array.
    max_span = array_max(
        transform(
            detections, lambda found: found["last_word"] - found["first_word"] + 1
        )
    )
    search_radius = (max_span * size(array_distinct(detections["rule"]))).cast("int")

    def suppress(
        candidates: Column, takes_precedence: Callable[[Column, Column], Column]
    ) -> Column:
        def suppress_within_radius(radius: Column) -> Column:
            def mark_suppressed(found: Column, index: Column) -> Column:
                neighbors = F.slice(
                    candidates, greatest(index - radius, lit(0)) + 1, 2 * radius + 1
                )
                should_suppress = exists(
                    neighbors,
                    lambda rival: ~rival["suppressed"] & takes_precedence(rival, found),
                )
                return found.withField(
                    "suppressed", found["suppressed"] | should_suppress
                )

            return transform(candidates, mark_suppressed)

        return let(search_radius, suppress_within_radius)

    return let(
        suppress(detections, _encloses),
        lambda flagged: suppress(flagged, _overlaps_with_higher_priority),
    )


def _encloses(rival: Column, found: Column) -> Column:
    margins = (
        found["first_word"] - rival["first_word"],
        rival["last_word"] - found["last_word"],
    )
    return (least(*margins) >= 0) & (greatest(*margins) > 0)


def _overlaps_with_higher_priority(rival: Column, found: Column) -> Column:
    overlaps = (rival["first_word"] <= found["last_word"]) & (
        found["first_word"] <= rival["last_word"]
    )
    return overlaps & (rival["rule"] < found["rule"])
