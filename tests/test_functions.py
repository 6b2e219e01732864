"""Test column expressions against hand-computed expected values."""

from pyspark.sql.functions import lit, split

from postloom.functions.deadlines import (
    parse_card_deadline,
    is_active,
    real_date,
    parse_summary_deadline,
)
from postloom.functions.employment import employment
from postloom.functions.experience import (
    experience_range,
    years_in_label,
    years_in_prose,
)
from postloom.functions.expressions import percentage
from postloom.functions.json_text import decode_json, is_json_object
from postloom.functions.keywords import (
    first_matching_label,
    extract_keywords,
    count_keyword_occurrences,
)
from postloom.functions.salary import salary_range, yearly_pay
from postloom.functions.sets import subsets
from postloom.functions.text import (
    character_ngrams,
    company_key,
    word_bigrams,
    trimmed,
    words,
)
from tests.awkward import NBSP, WIDE_SPACE
from tests.support import DAY, assert_column_cases


def test_parse_card_deadline(spark):
    cases = {
        None: "상시채용",
        "채용시": "상시채용",
        "오늘마감": "2026-06-12",
        "내일마감": "2026-06-13",
        "D-2": "2026-06-14",
        "~06.14(일)": "2026-06-14",
        "~05.01": "2027-05-01",
        "~6.1": "2026-06-01",
        "~ 07/03(금)": "2026-07-03",
        "~02.30": "2027-02-30",
        "D-day": "D-day",
        "~ 06.14": "~ 06.14",
        "D-9999999 ~06.14": "D-9999999 ~06.14",
    }
    assert_column_cases(
        spark, lambda label: parse_card_deadline(label, lit(DAY)), cases
    )


def test_summary_deadline_parses_only_dates_without_spaces(spark):
    cases = {
        "~06/14": "2026-06-14",
        "~ 06/14": "~ 06/14",
        "오늘마감": "오늘마감",
        "상시": "상시채용",
        "": "",
    }
    assert_column_cases(
        spark, lambda label: parse_summary_deadline(label, lit(DAY)), cases
    )


def test_parses_only_valid_iso_dates(spark):
    assert_column_cases(
        spark,
        real_date,
        {
            "2026-06-12": DAY,
            "2026-02-30": None,
            "2026-6-12": None,
            "2026-06-12\n": None,
        },
    )


def test_deadlines_are_compared_lexicographically(spark):
    active_cases = dict.fromkeys(
        [
            "2026-06-12",
            "2026.06.30T00:00",
            "상시채용",
            "",
            None,
            "nan",
            "D-day",
            "~06/14",
        ],
        True,
    )
    expired_cases = dict.fromkeys(["2026-06-11", "06/14", " "], False)
    assert_column_cases(
        spark,
        lambda deadline: is_active(deadline, lit(DAY)),
        active_cases | expired_cases,
    )


def test_years_in_label(spark):
    cases = {
        "신입 3년": "0",
        "신입·경력": "",
        "신입·경력 2년": "2",
        "경력 3~5년": "3",
        "경력무관": "0",
        "3.0": "3",
        "03": "3",
    }
    assert_column_cases(
        spark, years_in_label, cases | {"00": "0", "9" * 40: "9" * 40, None: ""}
    )


def test_years_in_prose_uses_pattern_priority_over_text_position(spark):
    cases = {
        "리더 경력 1년, 전체 경력 3년 이상": "3",
        f"경력{NBSP}3 ~ 5년": "3",
        "15년 이상 경력": "15",
        "신입 또는 경력 2년": "2",
        "신입/경력": "0",
        "부장급 또는 과장급": "5",
        "분석가": "",
    }
    assert_column_cases(spark, years_in_prose, cases)


def test_formats_ranges_as_labels(spark):
    schema = "least int, most int"
    assert_column_cases(
        spark,
        experience_range,
        {(0, 5): "신입", (3, 5): "3~5년", (3, None): "3년 이상", (None, 5): ""},
        schema,
    )
    assert_column_cases(
        spark,
        salary_range,
        {(30, 40): "30~40만원", (30, 0): "30만원 이상", (0, 40): "", (None, 40): ""},
        schema,
    )


def test_employment(spark):
    cases = {
        ("", "International Analyst", None): "인턴",
        ("미공개", "분석가", "인턴 우대 정규직"): "정규직",
        (None, "분석가", "가" * 197 + "계약직"): "계약직",
        ("nan", "분석가", "가" * 198 + "계약직"): "미공개",
        ("파견직", "인턴", ""): "파견직",
    }
    assert_column_cases(
        spark, employment, cases, "kind string, title string, description string"
    )


def test_yearly_pay(spark):
    cases = {
        "연봉 3,000~4,000만원": 3000,
        "월급 250만원": 3000,
        "0만원": None,
        "1234567890만원": None,
        None: None,
    }
    assert_column_cases(spark, yearly_pay, cases)


def test_percentage_rounds_half_to_even(spark):
    cases = {
        (1, 400): 0.2,
        (3, 2000): 0.2,
        (1249, 2000): 62.4,
        (7, 2000): 0.4,
        (218, 430): 50.7,
        (0, 0): 0.0,
    }
    assert_column_cases(spark, percentage, cases, "part bigint, whole bigint")


def test_keywords_match_literally_in_rule_order(spark):
    keywords = ["SQL", "MySQL", "", "a.c", "SQL"]
    assert_column_cases(
        spark,
        lambda text: extract_keywords(text, keywords),
        {"mysql": "SQL, MySQL", "abc": "", "A.C": "a.c", None: ""},
    )
    rules = [("NGS", "health"), ("ESS", "energy")]
    assert_column_cases(
        spark,
        lambda text: first_matching_label(text, rules),
        {"business settings": "health", "less": "energy", "x": None},
    )


def test_counts_non_overlapping_occurrences_per_keyword(spark):
    rules = [("Aa", "x"), ("전환", "y"), ("전환율", "y"), ("", "z")]
    cases = {"aaAaa": [("x", 2)], "전환율 전환": [("y", 2), ("y", 1)], "": [], None: []}
    assert_column_cases(
        spark, lambda text: count_keyword_occurrences(text, rules), cases
    )


def test_text_helpers(spark):
    assert_column_cases(
        spark, trimmed, {f"\t{NBSP}a b{WIDE_SPACE}\n": "a b", None: None}
    )
    assert_column_cases(
        spark,
        company_key,
        {"(주) 가나 Labs": "가나labs", "주식 회사": "주식회사", None: ""},
    )
    assert_column_cases(
        spark,
        lambda text: character_ngrams(text, 3),
        {"a🚀b🚀": ["a🚀b", "🚀b🚀"], "aaaa": ["aaa"], "🚀🚀": []},
    )


def test_bigrams_are_built_after_stopword_removal(spark):
    cases = {"the cat of\ndata. x set": ["cat data", "data set"], "cat": [], None: []}
    assert_column_cases(
        spark, lambda text: word_bigrams(words(text, stopwords=["the", "of"])), cases
    )


def test_subsets(spark):
    assert_column_cases(
        spark,
        lambda text: subsets(split(text, "")),
        {"a": [["a"]], "ab": [["a"], ["b"], ["a", "b"]]},
    )


def test_accepts_only_a_single_complete_json_object(spark):
    valid_cases = dict.fromkeys(
        ["{}", ' {"a": [1, {"b": null}], "a": 2}\n', '{"damaged": 1, "closed": false}'],
        True,
    )
    # Intentionally malformed or non-object JSON.
    invalid_inputs = [
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]]",
        "{'a': 1}",
        "[{}]",
        "null",
        "3",
        "",
        None,
    ]
    assert_column_cases(
        spark, is_json_object, valid_cases | dict.fromkeys(invalid_inputs, False)
    )
    assert_column_cases(
        spark,
        lambda body: decode_json(body, "a bigint").isNotNull(),
        valid_cases | dict.fromkeys(invalid_inputs, False),
    )


def test_json_type_mismatch_does_not_affect_other_fields(spark):
    assert_column_cases(
        spark,
        lambda body: decode_json(body, "id bigint, name string")["name"],
        {'{"id": [], "name": "a"}': "a"},
    )
