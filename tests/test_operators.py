"""Test operators against hand-written cases and brute-force results, using skewed keys throughout."""

from collections import Counter
from random import Random

import pytest

from postloom.analytics.vacancies import find_cross_site_matches
from postloom.model import POSTING_COLUMNS
from postloom.operators import distribution
from postloom.operators.components import connected_components
from postloom.operators.conform import conform
from postloom.operators.distribution import (
    broadcast_if_small,
    salted_join,
    with_group_min,
    with_group_size,
)
from postloom.operators.duplicates import drop_duplicates, explain_duplicates
from postloom.operators.enrichment import with_industry
from postloom.operators.nearest_sets import find_nearest_sets
from postloom.operators.similar_partner import find_similar_match
from postloom.operators.substring_join import substring_join
from postloom.sources import rules as rule_source
from postloom.sources.tables import read_table
from tests.support import make_df, make_rule_book, read_input_rows, collect_tuples

SETS_SCHEMA = "row_id bigint, source string, block string, items array<string>"


def jaccard(left, right):
    return len(set(left) & set(right)) / (len(set(left) | set(right)) or 1)


def random_sets(seed):
    """Generate rows of small and large sets, a third of which are identical."""
    rng = Random(seed)
    sets = [
        sorted(rng.sample("abcdefghijklmn", rng.choice([0, 1, 2, 3, 4, 7, 9, 10])))
        for _ in range(120)
    ]
    rows = [
        (rng.choice("123"), rng.choice("xxxy"), items)
        for items in sets + [list("abcd")] * 60
    ]
    return [(row_id, *row) for row_id, row in enumerate(rng.sample(rows, len(rows)))]


def assert_similarity_matches(result, rows, threshold):
    """Assert that the result contains exactly the rows that have a match, each paired with a valid one."""
    valid_matches = {
        (row_id, other_id, jaccard(items, other_items))
        for row_id, source, block, items in rows
        for other_id, other_source, other_block, other_items in rows
        if block
        and block == other_block
        and other_source < source
        and jaccard(items, other_items) >= threshold
    }
    actual = collect_tuples(result)
    assert actual and valid_matches.issuperset(actual)
    assert [pair[0] for pair in actual] == sorted({pair[0] for pair in valid_matches})


def test_conform_matches_columns_by_normalized_name(spark):
    raw_df = spark.createDataFrame(
        [("first", "second", 3.0, None)], "a string, b string, c double, d string"
    )
    (posting,) = conform(
        raw_df.toDF(
            "\N{ZERO WIDTH NO-BREAK SPACE}title", " title", "experience ", "salary"
        )
    ).collect()
    populated = {
        "title": "first",
        "experience": "3.0",
        "salary": "미공개",
        "employment_type": "미공개",
    }
    assert posting.asDict() == dict.fromkeys(POSTING_COLUMNS, "") | populated


def test_url_duplicates_are_excluded_from_company_title_deduplication(spark):
    keys = [("u1", "a"), ("u1", "b"), ("u2", "b"), ("u3", "a"), ("", "c"), (None, "d")]
    df = make_df(
        spark, "source_postings", [{"url": url, "title": title} for url, title in keys]
    )
    assert collect_tuples(
        explain_duplicates(df), "row_id", "verdict", "winner_row_id"
    ) == [
        (1, "kept", 1),
        (2, "same_url", 1),
        (3, "kept", 3),
        (4, "same_company_title", 1),
        (5, "kept", 5),
        (6, "same_url", 5),
    ]
    assert collect_tuples(drop_duplicates(drop_duplicates(df)), "row_id") == [
        (1,),
        (3,),
        (5,),
    ]


def test_industry_rules_apply_in_priority_order(spark):
    rules = make_rule_book(
        spark,
        {"가나서치": "kept"},
        headhunter=["서치"],
        source_industry=[("IT", "tech")],
        industry=[("ESS", "energy")],
    )
    postings = [
        {"company": "가나서치"},
        {"company": "다서치", "industry": "IT"},
        {"industry": "IT", "title": "ess"},
    ]
    postings += [{"industry": "it", "description": "Business"}, {}]
    classified = with_industry(make_df(spark, "source_postings", postings), rules)
    assert collect_tuples(classified, "row_id", "industry", "decided_by") == [
        (1, "kept", "company"),
        (2, "헤드헌팅", "headhunter"),
        (3, "tech", "source_industry"),
        (4, "energy", "keyword"),
        (5, "기타", "fallback"),
    ]


def test_oversized_rule_set_raises_only_when_accessed(spark, monkeypatch):
    monkeypatch.setattr(rule_source, "MAX_RULES", 2)
    rules = make_rule_book(spark, skill=["a", "b", "c"], stopword=["y", "x"])
    assert (rules.keywords("stopword"), rules.keywords("region")) == (["y", "x"], [])
    with pytest.raises(ValueError, match="at most 2"):
        rules.keywords("skill")


def test_overrides_above_broadcast_limit_use_salted_join(spark, monkeypatch):
    monkeypatch.setattr(distribution, "MAX_BROADCAST_ROWS", 1)
    postings = make_df(
        spark,
        "source_postings",
        [{"company": "a", "title": title} for title in "xy"] + [{}],
    )
    classified = with_industry(postings, make_rule_book(spark, {"a": "A", "b": "B"}))
    assert collect_tuples(classified, "industry") == [("A",), ("A",), ("기타",)]
    assert distribution.SALT in classified._jdf.queryExecution().analyzed().toString()


def test_only_small_tables_get_broadcast_hint(spark):
    def has_broadcast_hint(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(broadcast_if_small(spark.range(3), max_rows=3))
    assert not has_broadcast_hint(broadcast_if_small(spark.range(4), max_rows=3))
    assert broadcast_if_small(spark.range(9), max_rows=3).count() == 9


def test_salting_preserves_results(spark):
    rows = [
        (row_id, "hot" if row_id < 400 else str(row_id // 3)) for row_id in range(600)
    ]
    df = spark.createDataFrame(rows, "id int, key string")
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("150", 3), ("unused", 4)], "key string, value int"
    )
    assert collect_tuples(
        salted_join(df, lookup_df, ["key"], "id", "left")
    ) == collect_tuples(df.join(lookup_df, "key", "left"))

    sizes = Counter(key for _, key in rows)
    min_ids = {key: row_id for row_id, key in reversed(rows)}
    stats_df = with_group_size(
        with_group_min(df, ["key"], "id", "least", "id"), ["key"], "size", "id"
    )
    assert collect_tuples(stats_df, "id", "least", "size") == [
        (row_id, min_ids[key], sizes[key]) for row_id, key in rows
    ]


def test_connected_components_handles_shuffled_chain_star_and_self_loop(spark):
    chain = Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 500)),
        (700, 700),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert dict(collect_tuples(components)) == dict.fromkeys(
        range(1, 100), 0
    ) | dict.fromkeys([*range(201, 500), 999], 200)


@pytest.mark.parametrize("max_filed_items", [2, 10])
def test_find_nearest_sets_is_exact_for_each_search_strategy(spark, max_filed_items):
    rows = random_sets(seed=max_filed_items)
    expected = []
    for row_id, _, block, items in rows:
        ranked = sorted(
            (-jaccard(items, other[3]), other[0]) for other in rows if other[2] == block
        )
        top_matches = [
            (other_id, -score)
            for score, other_id in ranked
            if score and other_id != row_id
        ][:3]
        expected += [
            (row_id, rank, *match) for rank, match in enumerate(top_matches, 1)
        ]
    assert (
        collect_tuples(
            find_nearest_sets(
                spark.createDataFrame(rows, SETS_SCHEMA), 3, max_filed_items
            )
        )
        == expected
    )


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_find_similar_match_has_no_false_negatives(spark, threshold):
    rows = random_sets(seed=3)
    assert_similarity_matches(
        find_similar_match(spark.createDataFrame(rows, SETS_SCHEMA), threshold),
        rows,
        threshold,
    )


def test_cross_site_matches(spark, data_dir):
    def normalize(text, *substrings_to_remove):
        for substring in substrings_to_remove:
            text = text.replace(substring, "")
        return "".join(text.split()).lower()

    rows = [
        (
            row["row_id"],
            row["source"],
            company,
            {title[start : start + 3] for start in range(len(title) - 2)},
        )
        for row in read_input_rows(data_dir, "market_postings")
        for company, title in [
            (
                normalize(row["company"] or "", "(주)", "㈜", "주식회사"),
                normalize(row["title"] or ""),
            )
        ]
    ]
    assert_similarity_matches(
        find_cross_site_matches(read_table(spark, data_dir, "market_postings")),
        rows,
        0.7,
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"max_dictionary_bytes": 80, "text_block_bytes": 10}],
    ids=["whole", "sharded"],
)
def test_substring_join(spark, limits):
    texts = spark.createDataFrame(
        enumerate(["MySQL, sql", "mysql", "🚀C++을", None, "none"]),
        "id int, text string",
    )
    dictionary = spark.createDataFrame(
        enumerate(["SQL", "sql", "MySQL", "c++", "", None]), "entry int, word string"
    )
    assert collect_tuples(
        substring_join(texts, dictionary, "text", "word", **limits),
        "id",
        "entry",
        "whole_word",
    ) == [
        *[(0, 0, True), (0, 1, True), (0, 2, True)],
        *[(1, 0, False), (1, 1, False), (1, 2, True)],
        (2, 3, True),
    ]
