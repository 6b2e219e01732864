"""Queries for the market report and for each of its tables."""

from pyspark.sql import DataFrame, SparkSession

from postloom.analytics import capabilities, market, skills, wording
from postloom.operators.calendar import collect_distinct_dates
from postloom.plans.refresh import Refresh
from postloom.plans.report import MarketReport, refresh_and_report
from postloom.queries.sql_terms import (
    CONFORMED,
    NAMED_SKILLS,
    SKILL_SET,
    round_half_even,
    trim,
)
from postloom.sources.rules import RuleBook
from postloom.sources.tables import read_table
from postloom.storage.scratch import create_scratch_folder

_POSTINGS = f"(SELECT row_id, {CONFORMED} FROM market_postings)"
_MENTIONS = f"(SELECT industry, unnest({NAMED_SKILLS}) AS skill FROM {_POSTINGS})"
_YEARS = rf"""(
    SELECT stated::DOUBLE AS years FROM (SELECT {trim("experience")} AS stated FROM market_postings)
    WHERE regexp_full_match(stated, '[+-]?[0-9]+(\.[0-9]+)?'))"""


def _words_sql(extra_chars: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT row_id, industry, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS word_no
            FROM (SELECT *, regexp_extract_all(description, '[가-힣a-zA-Z{extra_chars}]{{2,}}') AS tokens
                  FROM {_POSTINGS}))
        WHERE token NOT IN (SELECT keyword FROM keyword_rules WHERE rule_set = 'stopword'))"""


def _top_per_industry_sql(
    rows: str, item_col: str, count_alias: str, limit: int
) -> str:
    return f"""
        SELECT industry, (row_number() OVER (PARTITION BY industry ORDER BY count(*) DESC, {item_col}))::INT AS place,
               {item_col}, count(*) AS {count_alias}
        FROM {rows} GROUP BY industry, {item_col} QUALIFY place <= {limit}"""


def _top_sql(rows: str, item_col: str, count_alias: str, limit: int) -> str:
    return f"""
        SELECT (row_number() OVER (ORDER BY count(*) DESC, {item_col}))::INT AS place, {item_col}, count(*) AS {count_alias}
        FROM {rows} GROUP BY {item_col} QUALIFY place <= {limit}"""


def _pivot_sql(
    source_sql: str, group_col: str, value_col: str, industries: dict[str, str]
) -> str:
    columns = ", ".join(
        f"max({value_col}) FILTER (industry = '{label}') AS {name}"
        for name, label in industries.items()
    )
    return f"SELECT {group_col}, {columns} FROM ({source_sql}) GROUP BY {group_col}"


def postings_by_source_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active postings overall, by source, by industry and by both."""
    return market.count_by_source_industry(_read_postings(spark, data_dir))


POSTINGS_BY_SOURCE_INDUSTRY_SQL = f"""
    SELECT ['both', 'source', 'industry', 'total'][grouping(p.source, p.industry) + 1] AS breakdown,
           coalesce(p.source, '') AS source, coalesce(p.industry, '') AS industry, count(*) AS postings,
           count(*) / (SELECT nullif(count(*), 0) FROM market_postings) AS share
    FROM {_POSTINGS} p GROUP BY CUBE (p.source, p.industry)
"""


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 locations with the most active postings."""
    return market.top_locations(_read_postings(spark, data_dir))


TOP_LOCATIONS_SQL = _top_sql(_POSTINGS, "location", "postings", 15)


def regional_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active postings by region and industry, with each industry's regional concentration."""
    return market.regional_demand(
        _read_postings(spark, data_dir),
        RuleBook.read(spark, data_dir).keywords("region"),
    )


REGIONAL_DEMAND_SQL = f"""
    WITH placed AS (
        SELECT industry, coalesce((
            SELECT k.keyword FROM keyword_rules k
            WHERE k.rule_set = 'region' AND k.keyword <> '' AND contains(location, k.keyword)
            ORDER BY strpos(location, k.keyword), length(k.keyword) DESC LIMIT 1), '') AS region
        FROM {_POSTINGS}
    )
    SELECT region, industry, count(*) AS postings, postings / sum(postings) OVER (PARTITION BY region) AS share,
           share * sum(postings) OVER () / sum(postings) OVER (PARTITION BY industry) AS concentration
    FROM placed GROUP BY region, industry
"""


def skill_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested skills and the percentage of active postings that mention each."""
    return skills.skill_frequency(_read_postings(spark, data_dir))


SKILL_FREQUENCY_SQL = f"""
    SELECT place, skill, mentions, {round_half_even("1000 * mentions", "total")} / 10 AS ratio
    FROM (SELECT *, (SELECT count(*) FROM market_postings) AS total
          FROM ({_top_sql(_MENTIONS, "skill", "mentions", 10)}))
"""


def top_skills_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested skills in each industry."""
    return skills.top_skills_by_industry(_read_postings(spark, data_dir))


TOP_SKILLS_BY_INDUSTRY_SQL = _top_per_industry_sql(_MENTIONS, "skill", "mentions", 5)


def skill_industry_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often postings in the four main industries request each of the ten key skills."""
    return skills.build_skill_matrix(_read_postings(spark, data_dir))


SKILL_INDUSTRY_MATRIX_SQL = f"""
    WITH cells AS (
        SELECT industry, unnest({list(skills.KEY_SKILLS)}) AS skill
        FROM (SELECT unnest({list(skills.MAIN_INDUSTRIES.values())}) AS industry)
    ), counts AS (
        SELECT industry, skill, count(*) FILTER (contains(lower(skills), lower(skill))) AS postings, count(*) AS total
        FROM cells LEFT JOIN market_postings USING (industry) GROUP BY ALL
    )
    SELECT industry, skill, postings, {round_half_even("1000 * postings", "total")} / 10 AS ratio FROM counts
"""


def skill_industry_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot demand for the ten key skills to one column per main industry."""
    return skills.skill_pivot(skill_industry_matrix(spark, data_dir))


SKILL_INDUSTRY_PIVOT_SQL = _pivot_sql(
    SKILL_INDUSTRY_MATRIX_SQL, "skill", "ratio", skills.MAIN_INDUSTRIES
)


def capability_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank capability groups by keyword occurrences per posting within each of six industries."""
    return capabilities.count_capabilities(
        _read_postings(spark, data_dir, spread=True), RuleBook.read(spark, data_dir)
    )


CAPABILITY_GROUP_COUNTS_SQL = f"""
    WITH rules AS (
        SELECT unnest({list(wording.INDUSTRIES)}) AS industry, label AS category, nullif(lower(keyword), '') AS needle
        FROM keyword_rules WHERE rule_set = 'capability'
    ), counts AS (
        SELECT industry, category, count(DISTINCT row_id) AS postings,
               coalesce(sum(len(string_split(prose, needle)) - 1), 0)::BIGINT AS occurrences
        FROM rules LEFT JOIN (
            SELECT row_id, industry, lower(title || ' ' || description || ' ' || skills) AS prose FROM {_POSTINGS}
        ) USING (industry)
        GROUP BY ALL
    )
    SELECT industry, category, occurrences, postings,
           {round_half_even("100 * occurrences", "nullif(postings, 0)")} / 100 AS per_posting,
           (row_number() OVER (PARTITION BY industry ORDER BY per_posting DESC, category))::INT AS place
    FROM counts
"""


def capability_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot capability keywords per posting to one row per group and one column per industry."""
    return capabilities.capability_pivot(capability_group_counts(spark, data_dir))


CAPABILITY_PIVOT_SQL = _pivot_sql(
    CAPABILITY_GROUP_COUNTS_SQL,
    "category",
    "per_posting",
    capabilities.STUDIED_INDUSTRIES,
)


def experience_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the years of experience that active postings require."""
    return market.experience_summary(_read_postings(spark, data_dir))


EXPERIENCE_SUMMARY_SQL = f"""
    SELECT count(*) AS postings, avg(years) AS mean_years, stddev_samp(years) AS std_years, min(years) AS min_years,
           quantile_cont(years, 0.25) AS p25, quantile_cont(years, 0.5) AS p50, quantile_cont(years, 0.75) AS p75,
           max(years) AS max_years
    FROM {_YEARS}
"""


def experience_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active postings in ten equal-width bins of required experience."""
    return market.experience_histogram(_read_postings(spark, data_dir))


EXPERIENCE_HISTOGRAM_SQL = f"""
    WITH span AS (
        SELECT if(min(years) = max(years), 0.5, 0) AS margin, min(years) - margin AS low, max(years) + margin AS high
        FROM {_YEARS} HAVING count(*) > 0
    ), bins AS (
        SELECT bin_no::INT AS bin_no, low + (high - low) * (bin_no - 1) / 10 AS bin_from,
               low + (high - low) * bin_no / 10 AS bin_to
        FROM (SELECT *, unnest(range(1, 11)) AS bin_no FROM span)
    )
    SELECT bin_no, bin_from, bin_to, count(years) AS postings
    FROM bins LEFT JOIN {_YEARS} ON years >= bin_from AND (years < bin_to OR bin_no = 10) GROUP BY ALL
"""


def salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate disclosed annual salaries by industry and required experience."""
    return market.salary_benchmarks(_read_postings(spark, data_dir))


_PAYS = rf"""(
    SELECT coalesce(industry, '') AS industry, skills, {trim("experience")} AS stated,
           CASE WHEN regexp_full_match(stated, '[0-9][0-9]?(\.0)?') THEN stated::DOUBLE::INT ELSE -1 END AS years,
           regexp_extract(replace(salary, ',', ''), '([0-9]+)(~[0-9]+)?만원', 1) AS digits,
           CASE WHEN length(digits) BETWEEN 1 AND 9
                THEN nullif(digits::BIGINT, 0) * if(contains(salary, '월급'), 12, 1) END AS pay
    FROM market_postings)"""

SALARY_BENCHMARKS_SQL = f"""
    SELECT industry, years, count(*) AS postings, count(pay) AS disclosed, avg(pay) AS mean_pay,
           median(pay::DOUBLE) AS median_pay
    FROM {_PAYS} GROUP BY ALL
"""


def skill_pay_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's pay premium over the average for the same industry and required experience."""
    return market.skill_pay_premiums(_read_postings(spark, data_dir))


SKILL_PAY_PREMIUMS_SQL = f"""
    WITH compared AS (SELECT *, avg(pay) OVER (PARTITION BY industry, years) AS usual FROM {_PAYS} WHERE pay > 0)
    SELECT skill, count(*) AS postings, avg(pay) AS mean_pay, avg(usual) AS peer_pay, mean_pay / peer_pay - 1 AS premium
    FROM (SELECT unnest({SKILL_SET}) AS skill, pay, usual FROM compared) GROUP BY skill
"""


def token_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent description tokens in each of six industries."""
    return wording.top_tokens(*_read_postings_and_stopwords(spark, data_dir))


TOKEN_FREQUENCY_SQL = _top_per_industry_sql(
    f"{_words_sql('0-9+#.')} WHERE industry IN {wording.INDUSTRIES}",
    "token",
    "occurrences",
    15,
)


def bigram_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent description bigrams in each of six industries."""
    return wording.top_phrases(*_read_postings_and_stopwords(spark, data_dir))


_PHRASES = f"""(
    SELECT industry, token || ' ' || lead(token) OVER (PARTITION BY row_id ORDER BY word_no) AS phrase
    FROM {_words_sql("0-9+#")} WHERE industry IN {wording.INDUSTRIES} QUALIFY phrase IS NOT NULL)"""

BIGRAM_FREQUENCY_SQL = _top_per_industry_sql(_PHRASES, "phrase", "occurrences", 15)


def corpus_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent terms across all descriptions, for use in a word cloud."""
    return wording.top_terms(*_read_postings_and_stopwords(spark, data_dir))


CORPUS_TOP_TERMS_SQL = _top_sql(_words_sql("+#"), "token", "occurrences", 100)


def distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most distinctive terms in each industry's descriptions."""
    return wording.distinctive_terms(*_read_postings_and_stopwords(spark, data_dir))


DISTINCTIVE_TERMS_SQL = f"""
    WITH held AS (SELECT DISTINCT row_id, industry, token FROM {_words_sql("0-9+#.")}), shares AS (
        SELECT industry, token, postings, postings / industry_size AS p,
               sum(postings) OVER (PARTITION BY token) / (SELECT count(DISTINCT row_id) FROM held) AS q
        FROM (SELECT industry, token, count(*) AS postings FROM held GROUP BY ALL)
        JOIN (SELECT industry, count(DISTINCT row_id) AS industry_size FROM held GROUP BY ALL) USING (industry)
    )
    SELECT industry, (row_number() OVER (PARTITION BY industry ORDER BY p * ln(p / q) DESC, token))::INT AS place,
           token, postings, p * ln(p / q) AS score
    FROM shares WHERE p > q QUALIFY place <= 15
"""


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the market report and read all metrics back from its tables."""
    report = MarketReport(spark, create_scratch_folder(spark, "report"))
    report.publish(_read_postings(spark, data_dir), RuleBook.read(spark, data_dir))
    return report.figures()


MARKET_REPORT_SQL = f"""
    SELECT breakdown AS section, '' AS scope, source || industry AS item, postings::DOUBLE AS figure
    FROM ({POSTINGS_BY_SOURCE_INDUSTRY_SQL}) WHERE breakdown <> 'both'
    UNION ALL SELECT 'location', '', location, postings FROM ({TOP_LOCATIONS_SQL})
    UNION ALL SELECT 'skill', '', skill, ratio FROM ({SKILL_FREQUENCY_SQL})
    UNION ALL SELECT 'industry_skill', industry, skill, mentions FROM ({TOP_SKILLS_BY_INDUSTRY_SQL})
    UNION ALL SELECT 'skill_matrix', industry, skill, ratio FROM ({SKILL_INDUSTRY_MATRIX_SQL})
    UNION ALL SELECT 'capability', industry, category, per_posting FROM ({CAPABILITY_GROUP_COUNTS_SQL})
    UNION ALL SELECT 'top_capability', industry, category, per_posting
              FROM ({CAPABILITY_GROUP_COUNTS_SQL}) WHERE place <= 3
    UNION ALL SELECT 'experience', '', statistic, figure
              FROM (SELECT COLUMNS(*)::DOUBLE FROM ({EXPERIENCE_SUMMARY_SQL}))
              UNPIVOT INCLUDE NULLS (figure FOR statistic IN (COLUMNS(*)))
    UNION ALL SELECT 'histogram', '', bin_no::TEXT, postings FROM ({EXPERIENCE_HISTOGRAM_SQL})
    UNION ALL SELECT 'token', industry, token, occurrences FROM ({TOKEN_FREQUENCY_SQL})
    UNION ALL SELECT 'phrase', industry, phrase, occurrences FROM ({BIGRAM_FREQUENCY_SQL})
    UNION ALL SELECT 'term', '', token, occurrences FROM ({CORPUS_TOP_TERMS_SQL})
"""


def refresh_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each run date and return the market report metrics computed from its stored active postings."""
    scratch_dir = create_scratch_folder(spark, "reports")
    run_dates = collect_distinct_dates(
        read_table(spark, data_dir, "source_postings"), "run_date"
    )
    refresh = Refresh.between(spark, data_dir, f"{scratch_dir}/warehouse")
    source_df = read_table(
        spark, data_dir, "source_postings", spread=True, positions=True
    )
    return refresh_and_report(
        refresh, source_df, run_dates, f"{scratch_dir}/reports"
    ).figures()


def _read_postings(
    spark: SparkSession, data_dir: str, *, spread: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "market_postings", spread=spread)


def _read_postings_and_stopwords(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    return _read_postings(spark, data_dir, spread=True), RuleBook.read(
        spark, data_dir
    ).keywords("stopword")
