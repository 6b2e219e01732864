"""Test license scanning against a Python reference that runs every rule with no prefilter. Notices are synthetic."""

import re
from random import Random

import pytest
from hypothesis import HealthCheck, Phase, given, settings, strategies

from postloom.llm import queries
from postloom.llm.license_rules import RULES
from postloom.llm.licenses import WORD_PATTERN, scan_licenses
from postloom.llm.signature_rules import Rule
from tests.llm import brute_force
from tests.llm.support import write_documents, make_documents_df, with_clashing_columns
from tests.support import collect_dicts, collect_tuples

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache\nLicense, Version 2.0.": ["apache-2.0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "SPDX-License-Identifier: GPL-2.0-or-later OR BSD-3-Clause": [
        "bsd-3-clause",
        "gpl-2.0-or-later",
    ],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Licensed under CC BY-NC 4.0. All rights reserved.": [
        "all-rights-reserved",
        "cc-by-nc",
    ],
    "Er kam mit der Bahn. Please submit license plates, not mit licenses.": [],
    "MİT license, émit license": [],
}


def matching_phrases(rule):
    """Generate a few phrases that match the rule's pattern."""
    phrases = []

    @settings(
        max_examples=4,
        phases=[Phase.generate],
        derandomize=True,
        suppress_health_check=list(HealthCheck),
    )
    @given(strategies.from_regex(rule.pattern.replace("_", "word"), fullmatch=True))
    def collect_phrases(phrase):
        phrases.append(phrase)

    collect_phrases()
    return phrases


def brute_force_detections(text, patterns):
    normalized = " ".join(re.findall(WORD_PATTERN, brute_force.ascii_lower(text)))
    detections = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, pattern in enumerate(patterns)
        for match in pattern.finditer(normalized)
    )
    outermost = [
        a
        for a in detections
        if not any(b[0] <= a[0] and a[1] <= b[1] and a[:2] != b[:2] for b in detections)
    ]
    unsuppressed = [
        a
        for a in outermost
        if not any(b[0] <= a[1] and a[0] <= b[1] and b[2] < a[2] for b in outermost)
    ]
    return [(*detection, detection not in unsuppressed) for detection in detections]


def test_notices_get_their_most_specific_label(spark):
    assert (
        dict(
            collect_tuples(
                scan_licenses(make_documents_df(spark, enumerate(NOTICES))),
                "text",
                "licenses",
            )
        )
        == NOTICES
    )


def test_every_rule_matches_and_prefilter_has_no_false_negatives(spark):
    rng = Random(1)
    phrases = [phrase for rule in RULES for phrase in matching_phrases(rule)]
    texts = [f"{phrase}, {rng.choice(phrases).title()}" for phrase in phrases]
    texts = [text.replace(" ", rng.choice([" ", "-", "\n* "])) for text in texts]
    patterns = [
        re.compile(f"(?<![^ ])(?:{rule.pattern.replace('_', '[^ ]+')})(?![^ ])")
        for rule in RULES
    ]
    matched_rules = set()
    for row in collect_dicts(scan_licenses(make_documents_df(spark, enumerate(texts)))):
        actual = [
            (d["first_word"], d["last_word"], d["rule"], d["suppressed"])
            for d in row["detections"]
        ]
        assert actual == brute_force_detections(row["text"], patterns), row["text"]
        matched_rules |= {rule for _, _, rule, _ in actual}
    assert len(matched_rules) == len(RULES) >= 200


def test_containment_takes_precedence_over_rule_priority(spark):
    rules = [Rule("inner", 1.0, "b c"), Rule("first", 0.5, "a b c")]
    rules += [Rule("same", 0.9, "a _ c"), Rule("late", 0.7, "c d")]
    scanned_df = scan_licenses(
        make_documents_df(spark, [(1, "a b c d"), (2, "b c, c d")]), rules
    )
    assert collect_tuples(scanned_df, "doc_id", "licenses", "license_score") == [
        (1, ["first"], 0.5),
        (2, ["inner", "late"], 1.0),
    ]


def test_reports_all_base_mentions_for_edge_case_rows(spark, tmp_path):
    duplicate_row = (3, "x_y: Lesser General Public License; MIT-license")
    rows = [
        (1, None),
        (2, ""),
        duplicate_row,
        duplicate_row,
        (None, "mit license " * 20_000),
    ]
    assert collect_tuples(
        queries.license_findings(spark, write_documents(tmp_path, rows))
    ) == [
        (None, 40_000, 20_000, 0, 39_998, "mit", "mit", 0.6),
        (1, 0, 0, None, None, "", "", 0.0),
        (2, 0, 0, None, None, "", "", 0.0),
        *[(3, 8, 2, 3, 6, "gpl,mit", "gpl,lgpl,mit", 0.6)] * 2,
    ]


def test_handles_column_name_collisions_and_empty_input(spark):
    scanned_df = scan_licenses(
        with_clashing_columns(make_documents_df(spark, [(1, "GPLv3")]))
    )
    assert collect_tuples(scanned_df, "n_words", "licenses", "_value", "rule") == [
        (1, ["gpl-3.0"], "extra", "extra")
    ]
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_keywords_are_the_longest_required_words():
    rule = Rule("x", 1.0, "under( the)? non( )?free (mit|expat) licen[cs]es?")
    assert rule.keywords() == [
        ["licence", "licences", "license", "licenses"],
        ["under"],
        ["expat", "mit"],
    ]
    for pattern in ("(a b|c)", "a b|c d"):
        with pytest.raises(ValueError):
            Rule("x", 1.0, pattern).keywords()
