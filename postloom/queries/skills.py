"""Queries on skill demand and the keyword dictionaries used to extract skills."""

from pyspark.sql import DataFrame, SparkSession

from postloom.analytics import dictionaries, skills, wording
from postloom.queries.sql_terms import NAMED_SKILLS, SKILL_SET
from postloom.sources.rules import RuleBook
from postloom.sources.tables import read_table

_TAGGING_RULES = (
    f"(SELECT * FROM keyword_rules WHERE rule_set IN {dictionaries.TAGGING_RULE_SETS})"
)
_HITS = f"""(
    SELECT * FROM (SELECT row_id, lower(concat(title, ' ', description)) AS prose FROM market_postings)
    JOIN {_TAGGING_RULES} ON keyword <> '' AND contains(prose, lower(keyword)))"""


def _has_word_sql(text: str, word: str) -> str:
    return f"regexp_matches({text}, '(^|[^a-z0-9])' || regexp_escape({word}) || '([^a-z0-9]|$)')"


def keyword_set_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each open posting's first match and all matches in the skill, industry and capability dictionaries."""
    return dictionaries.tag_postings_by_keyword(
        *_read_postings_and_rules(spark, data_dir)
    )


KEYWORD_SET_MATCH_SQL = f"""
    SELECT row_id, rule_set, count(*) AS hits, min(rule_id) AS first_rule_id, arg_min(label, rule_id) AS first_label,
           string_agg(keyword, ', ' ORDER BY rule_id) AS keywords
    FROM {_HITS} GROUP BY ALL
"""


def rule_hit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rules for keywords that never match, are shadowed by earlier rules, or mostly match inside other words."""
    return dictionaries.audit_rule_matches(*_read_postings_and_rules(spark, data_dir))


RULE_HIT_AUDIT_SQL = f"""
    WITH hits AS (
        SELECT rule_id, row_id, {_has_word_sql("prose", "lower(keyword)")} AS is_whole,
               rule_id = min(rule_id) OVER (PARTITION BY row_id, rule_set) AS is_first
        FROM {_HITS}
    )
    SELECT rule_id, rule_set, keyword, count(row_id) AS postings, count(*) FILTER (is_whole) AS whole_word_postings,
           count(*) FILTER (is_first) AS first_hits
    FROM {_TAGGING_RULES} LEFT JOIN hits USING (rule_id) GROUP BY ALL
"""


def unlisted_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employer-tagged skills missing from the dictionary and count how often extraction misses each."""
    return dictionaries.find_unlisted_skills(*_read_postings_and_rules(spark, data_dir))


UNLISTED_SKILLS_SQL = f"""
    WITH postings AS (SELECT company, lower(description) AS prose, {SKILL_SET} AS tags FROM market_postings),
    unlisted AS (
        SELECT skill, count(*) AS tagged_postings, count(DISTINCT nullif(company, '')) AS companies
        FROM (SELECT company, unnest(tags) AS skill FROM postings)
        WHERE skill NOT IN (SELECT lower(keyword) FROM keyword_rules WHERE rule_set = 'skill') GROUP BY skill
    )
    SELECT skill, tagged_postings, companies,
           count(*) FILTER (NOT list_contains(tags, skill) AND {_has_word_sql("prose", "skill")}) AS missed_postings
    FROM unlisted LEFT JOIN postings ON contains(prose, skill) GROUP BY ALL
"""


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for skill pairs."""
    return skills.compute_skill_cooccurrence(
        read_table(spark, data_dir, "market_postings")
    )


SKILL_PAIRS_SQL = f"""
    WITH held AS (
        SELECT *, count(*) OVER (PARTITION BY skill) AS holders
        FROM (SELECT row_id, unnest(list_distinct({NAMED_SKILLS})) AS skill FROM market_postings)
    )
    SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings,
           a.holders AS postings_a, b.holders AS postings_b,
           count(*) * (SELECT count(DISTINCT row_id) FROM held) / (a.holders * b.holders) AS lift
    FROM held a JOIN held b ON a.row_id = b.row_id AND a.skill < b.skill GROUP BY a.skill, b.skill, a.holders, b.holders
"""


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent skill itemsets of any size with at least 0.5% support among postings that list skills."""
    return skills.mine_frequent_skill_sets(
        read_table(spark, data_dir, "market_postings")
    )


FREQUENT_SKILL_SETS_SQL = f"""
    WITH RECURSIVE held AS (SELECT row_id, unnest({SKILL_SET}) AS skill FROM market_postings), bundles AS (
        SELECT row_id, skill AS skill_set, 1 AS set_size, skill AS last_skill FROM held
        UNION ALL
        SELECT row_id, skill_set || ', ' || skill, set_size + 1, skill
        FROM bundles JOIN held USING (row_id) WHERE skill > last_skill
    ), counts AS (
        SELECT skill_set, set_size, count(*) AS postings, (SELECT count(DISTINCT row_id) FROM held) AS used
        FROM bundles GROUP BY skill_set, set_size
    )
    SELECT skill_set, set_size, postings, postings / used AS support FROM counts
    WHERE postings >= 2 AND 200 * postings >= used
"""


def similar_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each open posting's top three matches in the same industry by Jaccard similarity of skills."""
    return skills.find_similar_postings(read_table(spark, data_dir, "market_postings"))


SIMILAR_POSTINGS_SQL = f"""
    WITH held AS (
        SELECT row_id, coalesce(industry, '') AS industry, len(tags) AS size, unnest(tags) AS skill
        FROM (SELECT *, {SKILL_SET} AS tags FROM market_postings)
    ), pairs AS (
        SELECT a.row_id, b.row_id AS similar_row_id, count(*) / (a.size + b.size - count(*)) AS similarity
        FROM held a JOIN held b USING (industry, skill) WHERE a.row_id <> b.row_id
        GROUP BY a.row_id, b.row_id, a.size, b.size
    )
    SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY similarity DESC, similar_row_id))::INT AS place,
           similar_row_id, similarity
    FROM pairs QUALIFY place <= 3
"""


def skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's share of postings per snapshot and over a trailing seven-day window."""
    return skills.skill_trend(read_table(spark, data_dir, "posting_snapshots"))


SKILL_TREND_SQL = f"""
    WITH held AS (SELECT snapshot_date, unnest(list_distinct({NAMED_SKILLS})) AS skill FROM posting_snapshots),
    cells AS (
        SELECT *, unnest((SELECT list(DISTINCT skill) FROM held)) AS skill
        FROM (SELECT snapshot_date, count(*) AS size FROM posting_snapshots GROUP BY ALL)
    ), counts AS (
        SELECT snapshot_date, skill, size, count(held.skill) AS postings
        FROM cells LEFT JOIN held USING (snapshot_date, skill) GROUP BY ALL
    )
    SELECT snapshot_date, skill, postings, postings / size AS share,
           share - lag(share) OVER (PARTITION BY skill ORDER BY snapshot_date) AS share_change,
           sum(postings) OVER last_week / sum(size) OVER last_week AS week_share
    FROM counts
    WINDOW last_week AS (PARTITION BY skill ORDER BY snapshot_date RANGE INTERVAL 6 DAYS PRECEDING)
"""


def approx_top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent bigrams across all collected descriptions as candidate dictionary keywords."""
    stopwords = RuleBook.read(spark, data_dir).keywords("stopword")
    return wording.find_frequent_phrases(
        read_table(spark, data_dir, "source_postings", spread=True), stopwords
    )


def _read_postings_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "market_postings", spread=True), read_table(
        spark, data_dir, "keyword_rules"
    )
