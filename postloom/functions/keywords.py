"""Match short keyword lists against a text column inside the JVM.

Keywords match as literal substrings and are case-insensitive by default. An empty keyword matches
nothing. For dictionaries too large to embed in a query plan, see ``operators.substring_join``.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    contains,
    exists,
    lit,
    lower,
    octet_length,
    replace,
    struct,
    transform,
    when,
)

from postloom.functions.expressions import ColumnOrName, nested_literal, let
from postloom.functions.text import or_empty

Search = Callable[[Column, Callable[[Column], Column]], Column]


def contains_any(
    text: ColumnOrName, keywords: Iterable[str], *, ignore_case: bool = True
) -> Column:
    """Check whether the text contains at least one keyword."""
    return _search(text, ((keyword, "") for keyword in keywords), exists, ignore_case)


def first_matching_label(
    text: ColumnOrName, rules: Iterable[tuple[str, str]], *, ignore_case: bool = True
) -> Column:
    """Return the label of the first matching ``(keyword, label)`` rule, or null if none match."""

    def find_first_label(
        rule_array: Column, is_match: Callable[[Column], Column]
    ) -> Column:
        null_label = lit(None).cast("string")
        return aggregate(
            rule_array,
            null_label,
            lambda label, rule: coalesce(label, when(is_match(rule), rule["label"])),
        )

    return _search(text, rules, find_first_label, ignore_case)


def first_matching_keyword(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Return the first matching keyword in list order, or null if none match."""
    return first_matching_label(text, ((keyword, keyword) for keyword in keywords))


def extract_keywords(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Return the distinct matching keywords joined by ``', '``, preserving the list's order and spelling."""

    def join_matches(
        rule_array: Column, is_match: Callable[[Column], Column]
    ) -> Column:
        return array_join(F.filter(rule_array, is_match)["label"], ", ")

    return _search(
        text,
        ((keyword, keyword) for keyword in dict.fromkeys(keywords)),
        join_matches,
        True,
    )


def count_keyword_occurrences(
    text: ColumnOrName, rules: Iterable[tuple[str, str]]
) -> Column:
    """Return the ``label`` and count of non-overlapping ``occurrences`` for each matching ``(keyword, label)`` rule."""

    def count_matches(lower_text: Column) -> Column:
        def count_for_rule(rule: Column) -> Column:
            removed_bytes = octet_length(lower_text) - octet_length(
                replace(lower_text, rule["needle"].cast("string"))
            )
            occurrences = (removed_bytes / octet_length(rule["needle"])).cast("bigint")
            return struct(
                rule["label"].alias("label"), occurrences.alias("occurrences")
            )

        lower_rules = ((keyword.lower(), label) for keyword, label in rules)
        return transform(
            _search(lower_text, lower_rules, F.filter, ignore_case=False),
            count_for_rule,
        )

    return let(lower(text), count_matches)


def _search(
    text: ColumnOrName,
    rules: Iterable[tuple[str, str]],
    search_func: Search,
    ignore_case: bool,
) -> Column:
    """Call ``search_func`` with the rule array and a predicate that tests one rule against the text.

    The predicate compares UTF-8 bytes, which finds the same matches as string comparison and is faster.
    """
    rule_records = [
        {"needle": keyword.lower() if ignore_case else keyword, "label": label}
        for keyword, label in rules
        if keyword
    ]
    rule_array = nested_literal(
        rule_records, "array<struct<needle: string, label: string>>"
    )
    binary_rules = rule_array.cast("array<struct<needle: binary, label: string>>")
    return let(
        or_empty(lower(text) if ignore_case else text).cast("binary"),
        lambda text_bytes: search_func(
            binary_rules, lambda rule: contains(text_bytes, rule["needle"])
        ),
    )
