"""Test replaying keyword rule changes against hand-computed results."""

import pytest

from postloom.cli import main
from postloom.plans.rule_replay import replay_rule_change
from postloom.sources.rules import Rule, RuleChange
from tests.support import make_rule_book, make_rule_rows, collect_tuples, write_tables

COLUMNS = ("url", "effect", "old_industry", "new_industry", "old_skills", "new_skills")


@pytest.fixture
def collected_dir(spark, tmp_path):
    rows = [
        {"url": "gains", "title": "Excel"},
        {"url": "loses", "title": "KPI"},
        {"url": "hidden by a duplicate", "title": "KPI", "description": "Excel"},
        {"url": "tagged", "title": "tagged", "skills": "KPI"},
        {"url": None, "title": "business", "skills": "SQL"},
        {"url": "title only", "title": "KPI lead", "source": "site2"},
    ]
    rules = make_rule_rows(skill=["KPI"], industry=[("ESS", "energy")])
    return write_tables(tmp_path / "in", source_postings=rows, keyword_rules=rules)


def test_rule_change_removes_exact_keywords_then_appends_missing_ones(spark):
    rules = make_rule_book(spark, skill=["SQL", "kpi", "KPI", "R"], region=["KPI"])
    added = [Rule("skill", keyword) for keyword in ("R", "Go", "SQL", "Go")]
    changed = rules.changed(
        RuleChange([Rule("skill", "KPI"), Rule("skill", "SQL")], added)
    )
    assert (changed.keywords("skill"), changed.keywords("region")) == (
        ["kpi", "R", "Go", "SQL"],
        ["KPI"],
    )
    assert rules.keywords("skill") == ["SQL", "kpi", "KPI", "R"]


def test_replay_reports_added_removed_and_relabelled_postings(
    spark, collected_dir, tmp_path
):
    change_args = "--remove skill KPI --add skill Excel --remove industry ESS --add-labelled industry ESS storage"
    assert (
        main(
            [
                "replay-rules",
                *change_args.split(),
                "--data",
                collected_dir,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out"), *COLUMNS) == [
        ("", "changed", "energy", "storage", "SQL", "SQL"),
        ("gains", "added", None, "기타", None, "Excel"),
        ("loses", "removed", "기타", None, "KPI", None),
        ("title only", "changed", "기타", "기타", "KPI", "미확인"),
    ]


def test_empty_rule_change_has_no_effect(spark, collected_dir, tmp_path):
    assert replay_rule_change(
        spark, collected_dir, f"{tmp_path}/out", RuleChange()
    ).isEmpty()
