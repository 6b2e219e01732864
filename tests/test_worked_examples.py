"""Test analytics queries on small synthetic datasets with hand-calculated expected results."""

import json
from datetime import timedelta
from math import log

import pytest

from postloom.queries.catalog import QUERIES
from tests.support import DAY, make_rule_rows, collect_tuples, write_tables


def day_at_offset(offset):
    return DAY + timedelta(days=offset)


def make_posting_rows(url, *days, **columns):
    """Build one row per day offset for a posting, usable as snapshot or source posting data."""
    return [
        {
            "url": url,
            "snapshot_date": day_at_offset(offset),
            "run_date": day_at_offset(offset),
        }
        | columns
        for offset in days
    ]


@pytest.fixture
def result(spark, tmp_path):
    return lambda query_name, *columns, **tables: collect_tuples(
        QUERIES[query_name](spark, write_tables(tmp_path, **tables)), *columns
    )


def test_skill_frequency_uses_all_postings_as_denominator(result):
    postings = [{"skills": "SQL"}] * 218 + [{"skills": "미확인"}] * 200 + [{}] * 12
    assert result("skill_frequency", market_postings=postings) == [
        (1, "SQL", 218, 50.7)
    ]


def test_search_yield_does_not_count_shared_postings_as_exclusive(result):
    def make_page(keyword, *posting_ids):
        return {
            "source": "site4",
            "keyword": keyword,
            "body": json.dumps(
                {"data": [{"id": posting_id} for posting_id in posting_ids]}
            ),
        }

    pages = [make_page("k1", 1, 2), make_page("k2", 1, 2, 3), make_page("k2", 3, None)]
    assert result("search_yield", list_pages=pages) == [
        ("site4", "k1", 2, 0, 0.0),
        ("site4", "k2", 3, 1, 1 / 3),
    ]


def test_exclusion_audit_flags_postings_matching_include_keyword_and_skill(result):
    rows = [
        {"title": "sales analyst", "description": "SQL"},
        {"title": "Sales analyst"},
        {"title": "analyst"},
    ]
    rows += [{"title": "sales cook", "skills": "sql"}, {"title": "sales"}]
    rules = make_rule_rows(
        title_exclude=["sales", "cook"], title_include=["analyst"], skill=["SQL"]
    )
    assert result(
        "title_exclusion_audit", source_postings=rows, keyword_rules=rules
    ) == [("sales", 4, 2, 2, 1, 0.25)]


def test_regional_demand_uses_first_region_in_location(result):
    location_industry_pairs = [
        ("서울 강남구", "bank"),
        ("서울, 부산", "shop"),
        ("부산", "shop"),
        ("remote", "shop"),
    ]
    postings = [
        {"location": location, "industry": industry}
        for location, industry in location_industry_pairs
    ]
    assert result(
        "regional_demand",
        market_postings=postings,
        keyword_rules=make_rule_rows(region=["부산", "서울"]),
    ) == [
        ("", "shop", 1, 1.0, 1 / 0.75),
        ("부산", "shop", 1, 1.0, 1 / 0.75),
        ("서울", "bank", 1, 0.5, 2.0),
        ("서울", "shop", 1, 0.5, 0.5 / 0.75),
    ]


def test_skill_pay_premiums_control_for_experience(result):
    offers = [
        ("1", 3000, "SQL"),
        ("1", 5000, "R"),
        ("9", 9000, "Spark"),
        ("9", 9000, ""),
    ]
    postings = [
        {"experience": years, "salary": f"{pay}만원", "skills": skills}
        for years, pay, skills in offers
    ]
    assert result(
        "skill_pay_premiums",
        market_postings=[*postings, {"experience": "1", "skills": "R"}],
    ) == [
        ("r", 1, 5000.0, 4000.0, 0.25),
        ("spark", 1, 9000.0, 9000.0, 0.0),
        ("sql", 1, 3000.0, 4000.0, -0.25),
    ]


def test_deadline_outcomes_count_early_closures_overruns_and_extensions(result):
    snapshots = make_posting_rows(
        "early", 0, deadline=str(day_at_offset(4))
    ) + make_posting_rows("late", 0, 1, 2, deadline=str(day_at_offset(1)))
    snapshots += make_posting_rows(
        "moved", 0, deadline=str(day_at_offset(0))
    ) + make_posting_rows("moved", 1, deadline=str(day_at_offset(1)))
    snapshots += make_posting_rows(
        "undated", 0, deadline="상시채용"
    ) + make_posting_rows("open", 3, deadline=str(day_at_offset(9)))
    assert result("deadline_outcomes", posting_snapshots=snapshots) == [
        ("site1", 3, 1, 4.0, 1, 1)
    ]


def test_lead_times_include_only_cross_posted_vacancies_with_known_start(result):
    observations = [
        ("old", "site1", 0),
        ("old", "site2", 5),
        ("a", "site1", 1),
        ("a", "site2", 4),
        ("a", "site2", 5),
    ]
    observations += [("b", "site1", 2), ("b", "site2", 2), ("alone", "site1", 3)]
    rows = [
        {
            "company": "c",
            "title": title,
            "source": site,
            "run_date": day_at_offset(offset),
        }
        for title, site, offset in observations
    ]
    assert result("site_lead_times", source_postings=rows) == [
        ("site1", 2, 2, 0.0, 0),
        ("site2", 2, 1, 1.5, 3),
    ]


def test_missing_field_is_recovered_from_first_duplicate_with_valid_value(result):
    duplicates = [
        ("site3", "3000만원", "text"),
        ("site1", "미공개", "own"),
        ("site2", "nan", ""),
        ("site4", "1만원", ""),
    ]
    rows = [
        {
            "company": "c",
            "title": "t",
            "url": site,
            "source": site,
            "salary": salary,
            "description": description,
        }
        for site, salary, description in duplicates
    ]
    assert result("recoverable_fields", source_postings=rows) == [
        (DAY, 2, "site1", "salary", "3000만원", "site3", 1)
    ]


def test_posting_survival_treats_open_postings_as_right_censored(result):
    snapshots = (
        make_posting_rows("old", 0)
        + make_posting_rows("a", 1)
        + make_posting_rows("b", 1, 2)
        + make_posting_rows("c", 2, 4)
        + make_posting_rows("d", 1, 4)
    )
    assert result("posting_survival", posting_snapshots=snapshots) == [
        ("", 1, 4, 1, 0, 0.75),
        ("", 2, 3, 0, 1, 0.75),
        ("", 3, 2, 1, 1, 0.375),
    ]


def test_posting_version_ends_on_change_or_removal_but_not_on_missing_snapshot(result):
    snapshots = (
        make_posting_rows("a", 0, 2, title="x")
        + make_posting_rows("a", 3, 5, title="y", salary="1")
        + make_posting_rows("b", 4)
    )
    assert result("posting_versions", posting_snapshots=snapshots) == [
        ("a", 1, day_at_offset(0), day_at_offset(3), "x", "", "", None),
        ("a", 2, day_at_offset(3), day_at_offset(4), "y", "1", "", "salary,title"),
        ("a", 3, day_at_offset(5), None, "y", "1", "", ""),
        ("b", 1, day_at_offset(4), day_at_offset(5), "", "", "", None),
    ]


def test_repost_links_to_most_recently_ended_prior_url(result):
    vacancy = {"company": "c", "title": "t"}
    rows = (
        make_posting_rows("b", 0, 1, **vacancy)
        + make_posting_rows("a", 1, **vacancy)
        + make_posting_rows("c", 4, **vacancy)
    )
    rows += make_posting_rows("elsewhere", 9, source="site2", **vacancy)
    assert result("reposted_postings", source_postings=rows) == [
        ("c", "site1", "c", "t", day_at_offset(4), "a", 3)
    ]


def test_skill_trend_rolling_window_spans_seven_calendar_days(result):
    snapshots = make_posting_rows("a", 0, 6, skills="SQL, SQL") + make_posting_rows(
        "b", 6, 7, skills="미확인"
    )
    assert result("skill_trend", posting_snapshots=snapshots) == [
        (day_at_offset(0), "SQL", 1, 1.0, None, 1.0),
        (day_at_offset(6), "SQL", 1, 0.5, -0.5, 2 / 3),
        (day_at_offset(7), "SQL", 0, 0.0, -0.5, 1 / 3),
    ]


def test_distinctive_terms_exclude_terms_common_to_all_postings(result):
    descriptions = [
        ("bank", "data loan loan"),
        ("bank", "data and"),
        ("shop", "data cart"),
        ("shop", "data cart"),
    ]
    postings = [
        {"industry": industry, "description": text}
        for industry, text in [*descriptions, ("shop", "and")]
    ]
    assert result(
        "distinctive_terms",
        market_postings=postings,
        keyword_rules=make_rule_rows(stopword=["and"]),
    ) == [
        ("bank", 1, "loan", 1, pytest.approx(log(2) / 2)),
        ("shop", 1, "cart", 2, pytest.approx(log(2))),
    ]


def test_experience_histogram_and_summary_ignore_non_numeric_values(result):
    postings = [
        {"experience": text} for text in ("0", "02", " 2.0 ", "20", "신입", None)
    ]
    bin_counts = {1: 1, 2: 2, 10: 1}
    expected = [
        (
            bin_number,
            2.0 * bin_number - 2,
            2.0 * bin_number,
            bin_counts.get(bin_number, 0),
        )
        for bin_number in range(1, 11)
    ]
    assert result("experience_histogram", market_postings=postings) == expected
    (summary,) = result("experience_summary", market_postings=postings)
    assert summary == pytest.approx((4, 6, 88**0.5, 0, 1.5, 2, 6.5, 20))


def test_salary_benchmarks_use_annualized_lower_bound(result):
    salaries = [
        "3,000~4,000만원",
        "월급 300만원",
        "4000만원 이상",
        "9400만원",
        "0만원",
        "협의",
    ]
    postings = [{"salary": salary, "experience": "3.0"} for salary in salaries] + [
        {"experience": "신입"}
    ]
    expected = [("", -1, 1, 0, None, None), ("", 3, 6, 4, 5000.0, 3800.0)]
    assert result("salary_benchmarks", market_postings=postings) == expected


def test_history_upsert_replaces_entire_row_and_parses_legacy_skill_strings(result):
    legacy_skill_strings = ["{'SQL': 12, 'KPI': 9}", "{'SQL': 1", "{}"]
    history = [
        {
            "history_date": day_at_offset(offset),
            "total_jobs": 7,
            "it_jobs": 2.0,
            "top_skills": top_skills,
        }
        for offset, top_skills in enumerate(legacy_skill_strings)
    ]
    tables = {
        "daily_history": history,
        "posting_snapshots": make_posting_rows("a", 2, skills="R"),
    }
    assert result(
        "history_upsert",
        "history_date",
        "total_jobs",
        "it_jobs",
        "top_skills",
        **tables,
    ) == [
        (day_at_offset(0), 7, 2.0, [("SQL", 12), ("KPI", 9)]),
        (day_at_offset(1), 7, 2.0, None),
        (day_at_offset(2), 1, None, [("R", 1)]),
    ]


def test_crawl_gaps_include_failed_and_unfetched_pages(result):
    # The last page's JSON body is intentionally truncated.
    fetches = [
        (1, 1, 500, "{}"),
        (2, 1, 200, "{}"),
        (3, 3, 200, "{}"),
        (3, 3, 200, "{}"),
        (4, 4, 200, "{"),
    ]
    pages = [
        dict(zip(("fetch_id", "page_no", "http_status", "body"), fetch))
        for fetch in fetches
    ]
    assert result("crawl_gaps", list_pages=pages) == [
        (DAY, "site1", "analyst", 4, 2, 1, "2,4")
    ]
