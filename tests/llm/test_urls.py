"""Test URL rules against hand-written cases and the model on held-out URLs. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, count, count_if

from postloom.llm import queries
from postloom.llm.url_labels import generate_seed_labels
from postloom.llm.urls import fit_url_model, classify_urls
from tests.llm.support import with_clashing_columns
from tests.support import read_input_rows, collect_tuples

CASES = {
    "https://Blog.EXAMPLE.org/es/7?x=/y#z": (
        "blog.example.org",
        "/es/7",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/123": (
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    "http://casino.example.org/en/2": ("casino.example.org", "/en/2", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://news.example.org?to=/es/": ("news.example.org", "", None, "allow"),
    "http://news.example.com/de/a://b.org/": (
        "news.example.com",
        "/de/a://b.org/",
        "com/de/",
        "block",
    ),
    "http://news.example.com:80/de/": ("news.example.com:80", "/de/", None, "allow"),
    "http://ÉCOLE.example#/de/": ("École.example", "", None, "allow"),
    "http://best-poker.example.net/": ("best-poker.example.net", "/", None, "block"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(generate_seed_labels(spark))


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    classified_df = classify_urls(
        with_clashing_columns(make_urls_df(spark, [*CASES] * 2)),
        model,
        queries.URL_RULES,
    )
    actual = collect_tuples(classified_df, "url", "host", "path", "rule", "verdict")
    assert (
        len(actual) == 2 * len(CASES)
        and {url: tuple(fields) for url, *fields in actual} == CASES
    )


def test_model_accuracy_on_held_out_urls(spark, model):
    held_out_df = generate_seed_labels(spark, 1000, seed=1).join(
        generate_seed_labels(spark), "url", "left_anti"
    )
    is_correct = (col("verdict") == "block") == col("blocked")
    n_correct, n_total = (
        classify_urls(held_out_df, model).agg(count_if(is_correct), count("*")).first()
    )
    assert n_total > 900 and n_correct / n_total > 0.97


def test_long_url_is_classified_without_truncation(spark, model):
    long_prefix = "http://news.example.net/" + "가나다/" * 50_000
    classified_df = classify_urls(
        make_urls_df(spark, [long_prefix, f"{long_prefix}casino-poker"]), model
    )
    assert [
        verdict for _, verdict in collect_tuples(classified_df, "url", "verdict")
    ] == ["allow", "block"]


def test_handles_empty_input_and_single_class_labels(spark, model):
    for labels, expected_verdict in (
        ([], "allow"),
        ([("http://a.test/", True), (None, False), ("x", None)], "block"),
    ):
        fitted_model = fit_url_model(
            spark.createDataFrame(labels, "url string, blocked boolean")
        )
        assert collect_tuples(
            classify_urls(make_urls_df(spark, ["http://b.test/"]), fitted_model),
            "verdict",
        ) == [(expected_verdict,)]
    assert classify_urls(make_urls_df(spark, []), model).isEmpty()


def test_classifies_all_sample_pages_without_python_udfs(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert collect_tuples(verdicts_df, "page_id") == sorted(
        (row["page_id"],) for row in read_input_rows(sample_dir, "pages")
    )
    assert set(collect_tuples(verdicts_df.filter("rule IS NULL"), "verdict")) == {
        ("allow",),
        ("block",),
    }
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
