"""Queries for the individual stages of the daily merge and for end-to-end runs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from postloom.analytics import collection
from postloom.functions.employment import is_employment_type_missing
from postloom.functions.experience import is_experience_missing
from postloom.operators.calendar import collect_distinct_dates
from postloom.operators.duplicates import explain_duplicates
from postloom.operators.enrichment import (
    is_relevant,
    with_industry,
    with_skills,
    with_employment_terms,
)
from postloom.operators.screening import with_title_verdict
from postloom.plans.backfill import backfill, summarize_runs
from postloom.plans.daily_run import DailyRun
from postloom.plans.file_merge import merge_files
from postloom.plans.late_deliveries import merge_deliveries
from postloom.plans.lineage import Lineage
from postloom.plans.refresh import Refresh, combine_posting_sets
from postloom.plans.rule_replay import replay_rule_change
from postloom.queries.sql_terms import (
    CONFORMED,
    WHITESPACE_PATTERN,
    coalesce_to_empty,
    matched_keywords,
    is_active,
    matching_rules,
    trim,
)
from postloom.sources import collector_files
from postloom.sources.rules import Rule, RuleBook, RuleChange
from postloom.sources.tables import read_table
from postloom.storage.scratch import create_scratch_folder

_ROWS = f"(SELECT row_id, run_date, {CONFORMED} FROM source_postings)"

# Remove two vague skills and abbreviations that mostly match inside other words; add three missing tools.
PROPOSED_CHANGE = RuleChange(
    removed=[
        *(Rule("industry", keyword) for keyword in ("ESS", "NGS", "AI")),
        *(Rule("skill", keyword) for keyword in ("KPI", "통계")),
    ],
    added=[Rule("skill", keyword) for keyword in ("Excel", "Airflow", "파이썬")],
)


def title_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each source row as kept, excluded or off topic based on its title."""
    screened_df = with_title_verdict(
        read_table(spark, data_dir, "source_postings"), RuleBook.read(spark, data_dir)
    )
    return screened_df.select("row_id", "verdict", "excluded_by")


TITLE_SCREEN_SQL = f"""
    SELECT row_id,
           CASE WHEN excluded_by IS NOT NULL THEN 'excluded'
                WHEN source = 'site2' AND NOT EXISTS (SELECT 1 {matching_rules("title_include", "title")}) THEN 'off_topic'
                ELSE 'kept' END AS verdict,
           excluded_by
    FROM (SELECT *, (SELECT arg_min(k.keyword, k.rule_id) {matching_rules("title_exclude", "title")}) AS excluded_by
          FROM {_ROWS})
"""


def dedupe_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source row's deduplication result and, if dropped, the row it duplicates."""
    return explain_duplicates(read_table(spark, data_dir, "source_postings"))


DEDUPE_TWO_STAGE_SQL = f"""
    WITH by_url AS (
        SELECT *, first(row_id) OVER (PARTITION BY run_date, url ORDER BY source, row_id) AS url_winner FROM {_ROWS}
    ), by_title AS (
        SELECT *, first(row_id) OVER (PARTITION BY run_date, company, title, url_winner = row_id
                                      ORDER BY source, row_id) AS title_winner
        FROM by_url
    )
    SELECT row_id, run_date,
           CASE WHEN url_winner <> row_id THEN 'same_url' WHEN title_winner <> row_id THEN 'same_company_title'
                ELSE 'kept' END AS verdict,
           CASE WHEN url_winner <> row_id THEN url_winner ELSE title_winner END AS winner_row_id
    FROM by_title
"""


def classify_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source row's industry and the type of rule that assigned it."""
    classified_df = with_industry(
        _read_source_rows(spark, data_dir), RuleBook.read(spark, data_dir)
    )
    return classified_df.select("row_id", "industry", "decided_by")


CLASSIFY_INDUSTRY_SQL = f"""
    WITH evidence AS (
        SELECT row_id, (SELECT c.industry FROM company_industries c WHERE c.company = p.company) AS by_company,
               (SELECT min('헤드헌팅') {matching_rules("headhunter", "p.company")}) AS by_agency,
               (SELECT arg_min(k.label, k.rule_id) FROM keyword_rules k
                WHERE k.rule_set = 'source_industry' AND k.keyword <> ''
                  AND contains(p.industry, k.keyword)) AS by_site,
               (SELECT arg_min(k.label, k.rule_id)
                {matching_rules("industry", "p.description || ' ' || p.title || ' ' || p.company || ' '")}) AS by_keyword
        FROM {_ROWS} p
    )
    SELECT row_id, coalesce(by_company, by_agency, by_site, by_keyword, '기타') AS industry,
           CASE WHEN by_company IS NOT NULL THEN 'company' WHEN by_agency IS NOT NULL THEN 'headhunter'
                WHEN by_site IS NOT NULL THEN 'source_industry' WHEN by_keyword IS NOT NULL THEN 'keyword'
                ELSE 'fallback' END AS decided_by
    FROM evidence
"""


def extract_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source row's skills and whether it passes the merge's relevance filter."""
    tagged_df = with_skills(
        _read_source_rows(spark, data_dir), RuleBook.read(spark, data_dir)
    )
    return tagged_df.select("row_id", "skills", is_relevant().alias("kept"))


EXTRACT_SKILLS_SQL = f"""
    WITH tagged AS (
        SELECT row_id, source,
               CASE WHEN skills NOT IN ('', 'nan') THEN skills WHEN {trim("description || title")} = '' THEN ''
                    WHEN found = '' AND source = 'site2' THEN '미확인' ELSE found END AS skills
        FROM (SELECT *, {matched_keywords("skill", "description || ' ' || title")} AS found FROM {_ROWS})
    )
    SELECT row_id, skills, skills <> '' OR source = 'site2' AS kept FROM tagged
"""


def infer_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source row's minimum years of experience and whether a fallback text search was needed."""
    source_df = _read_source_rows(spark, data_dir).withColumn(
        "searched", is_experience_missing("experience")
    )
    return with_employment_terms(source_df).select("row_id", "experience", "searched")


INFER_EXPERIENCE_SQL = f"""
    WITH labels AS (
        SELECT row_id, experience IN ('', 'nan') AS searched, description || ' ' || title AS prose,
               CASE WHEN NOT searched THEN experience ELSE coalesce(
                   nullif(regexp_extract(prose, '경력{WHITESPACE_PATTERN}*([0-9]+)년{WHITESPACE_PATTERN}*이상', 1), ''),
                   nullif(regexp_extract(prose, '경력{WHITESPACE_PATTERN}*([0-9]+){WHITESPACE_PATTERN}*~{WHITESPACE_PATTERN}*[0-9]+년', 1), ''),
                   nullif(regexp_extract(prose, '([0-9]+)년{WHITESPACE_PATTERN}*이상{WHITESPACE_PATTERN}*경력', 1), ''),
                   nullif(regexp_extract(prose, '경력{WHITESPACE_PATTERN}*([0-9]+)년', 1), ''),
                   CASE WHEN regexp_matches(prose, '경력{WHITESPACE_PATTERN}*무관|신입') THEN '0'
                        WHEN contains(prose, '대리급') THEN '3' WHEN contains(prose, '과장급') THEN '5'
                        WHEN contains(prose, '차장급') THEN '7' WHEN contains(prose, '부장급') THEN '10' ELSE '' END
               ) END AS stated,
               regexp_extract(stated, '[0-9]+') AS digits
        FROM {_ROWS}
    )
    SELECT row_id,
           CASE WHEN contains(stated, '신입') AND NOT contains(stated, '경력') OR contains(stated, '무관') THEN '0'
                WHEN digits = '' THEN '' ELSE coalesce(nullif(ltrim(digits, '0'), ''), '0') END AS experience,
           searched
    FROM labels
"""


def infer_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source row's employment type and whether a fallback text search was needed."""
    source_df = _read_source_rows(spark, data_dir).withColumn(
        "searched", is_employment_type_missing("employment_type")
    )
    return with_employment_terms(source_df).select(
        "row_id", "employment_type", "searched"
    )


INFER_EMPLOYMENT_SQL = f"""
    SELECT row_id,
           CASE WHEN NOT searched THEN employment_type
                WHEN regexp_matches(lower(title), '인턴|intern') THEN '인턴'
                WHEN regexp_matches(opening, '계약 ?직|contract') THEN '계약직'
                WHEN regexp_matches(opening, '프리랜서|freelance') THEN '프리랜서'
                WHEN regexp_matches(opening, '정규 ?직') THEN '정규직' ELSE '미공개' END AS employment_type,
           searched
    FROM (SELECT *, employment_type IN ('nan', '미공개') AS searched,
                 lower(title || ' ' || left(description, 200)) AS opening
          FROM {_ROWS})
"""


def merge_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each merge stage, by run date and source."""
    return collection.compute_merge_funnel(
        _read_source_rows(spark, data_dir), RuleBook.read(spark, data_dir)
    )


MERGE_FUNNEL_SQL = f"""
    SELECT run_date, source, count(*) AS loaded, count(*) FILTER (verdict <> 'same_url') AS after_url,
           count(*) FILTER (verdict = 'kept') AS after_company_title,
           count(*) FILTER (verdict = 'kept' AND kept) AS after_skills,
           count(*) FILTER (verdict = 'kept' AND kept AND {is_active("run_date")}) AS still_active
    FROM source_postings JOIN ({DEDUPE_TWO_STAGE_SQL}) USING (row_id, run_date)
    JOIN ({EXTRACT_SKILLS_SQL}) USING (row_id)
    GROUP BY run_date, source
"""

MERGED_ROWS = f"""(
    SELECT p.* REPLACE (i.industry AS industry, s.skills AS skills, x.experience AS experience,
                        e.employment_type AS employment_type)
    FROM {_ROWS} p
    JOIN ({DEDUPE_TWO_STAGE_SQL}) d USING (row_id)
    JOIN ({CLASSIFY_INDUSTRY_SQL}) i USING (row_id)
    JOIN ({EXTRACT_SKILLS_SQL}) s USING (row_id)
    JOIN ({INFER_EXPERIENCE_SQL}) x USING (row_id)
    JOIN ({INFER_EMPLOYMENT_SQL}) e USING (row_id)
    WHERE d.verdict = 'kept' AND s.kept)"""

_MERGED_AND_FORMER = f"""
    merged AS MATERIALIZED {MERGED_ROWS},
    runs AS (
        SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS former_date, count(*) AS loaded
        FROM source_postings GROUP BY run_date
    ), former AS (
        SELECT runs.run_date, url FROM runs JOIN merged ON merged.run_date = former_date
        UNION ALL
        SELECT run_date, url FROM runs JOIN posting_snapshots ON former_date IS NULL AND snapshot_date < run_date
        QUALIFY snapshot_date = max(snapshot_date) OVER ()
    )
"""


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily merge for every run date and return the stored postings with new and active flags."""
    refresh = _create_temp_refresh(spark, data_dir)
    refresh.run(
        _read_source_rows_with_positions(spark, data_dir),
        collect_distinct_dates(
            read_table(spark, data_dir, "source_postings"), "run_date"
        ),
    )
    return combine_posting_sets(**refresh.warehouse.posting_sets())


DAILY_REFRESH_SQL = f"""
    WITH {_MERGED_AND_FORMER}
    SELECT merged.* EXCLUDE (row_id), former.url IS NULL AS is_new, {is_active("merged.run_date")} AS is_active
    FROM merged LEFT JOIN former ON former.run_date = merged.run_date AND former.url = merged.url
"""


def refresh_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted backfill, resume it and return the stored totals per run date.

    The first attempt stops after writing the middle date's snapshot but before writing its run records.
    """
    refresh = _create_temp_refresh(spark, data_dir)
    source_df = _read_source_rows_with_positions(spark, data_dir)
    if run_dates := collect_distinct_dates(
        read_table(spark, data_dir, "source_postings"), "run_date"
    ):
        failure_date = run_dates[len(run_dates) // 2]
        backfill(refresh, source_df, last_day=failure_date - timedelta(days=1))
        refresh.store_snapshots(source_df, [failure_date])
        backfill(refresh, source_df, run_dates[0], run_dates[-1])
    return summarize_runs(refresh.warehouse)


REFRESH_BACKFILL_RESUME_SQL = f"""
    WITH {_MERGED_AND_FORMER}, counts AS (
        SELECT run_date, count(row_id) AS total_jobs, count(row_id) FILTER ({is_active("run_date")}) AS active_jobs,
               count(*) FILTER (former.url IS NULL) AS new_jobs, count(*) FILTER (row_id IS NULL) AS closed_jobs
        FROM merged FULL JOIN former USING (run_date, url) GROUP BY run_date
    )
    SELECT run_date, loaded, coalesce(COLUMNS('_jobs$'), 0), 1::BIGINT AS log_rows, 1::BIGINT AS history_rows
    FROM runs LEFT JOIN counts USING (run_date)
"""


def late_delivery_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay deliveries in end-of-day batches, merging each run date that received rows, and return the run log."""
    refresh = _create_temp_refresh(spark, data_dir)
    merge_deliveries(
        refresh,
        read_table(spark, data_dir, "source_postings", positions=True),
        replay=True,
    )
    return refresh.warehouse.run_log.read()


LATE_DELIVERY_RERUNS_SQL = f"""
    WITH runs AS (
        SELECT DISTINCT max(landed_at) OVER (PARTITION BY landed_at::DATE) AS ran_at, run_date FROM source_postings
    ), used AS MATERIALIZED (
        SELECT ran_at, run_date, row_id, source, {coalesce_to_empty("url", "company", "title")}
        FROM runs JOIN source_postings USING (run_date) WHERE landed_at <= ran_at
    ), survivors AS (
        FROM (FROM used QUALIFY row_number() OVER (PARTITION BY ran_at, run_date, url ORDER BY source, row_id) = 1)
        QUALIFY row_number() OVER (PARTITION BY ran_at, run_date, company, title ORDER BY source, row_id) = 1
    ), merged AS MATERIALIZED (
        SELECT ran_at, run_date, url FROM survivors JOIN ({EXTRACT_SKILLS_SQL}) USING (row_id) WHERE kept
    ), compared AS (
        SELECT *, (SELECT max(struct_pack(day := o.run_date, ran := o.ran_at)) FROM runs o
                   WHERE o.run_date < runs.run_date AND o.ran_at <= runs.ran_at) AS former_run,
               (SELECT max(snapshot_date) FROM posting_snapshots WHERE snapshot_date < run_date) AS former_snapshot
        FROM runs
    ), former AS (
        SELECT c.ran_at, c.run_date, url
        FROM compared c JOIN merged m ON m.run_date = former_run.day AND m.ran_at = former_run.ran
        UNION ALL
        SELECT ran_at, run_date, url
        FROM compared JOIN posting_snapshots ON snapshot_date = former_snapshot WHERE former_run IS NULL
    ), results AS (
        SELECT ran_at, run_date, count(merged.url) AS total_jobs, count(*) FILTER (former.url IS NULL) AS new_jobs,
               count(*) FILTER (merged.url IS NULL) AS closed_jobs
        FROM merged FULL JOIN former USING (ran_at, run_date, url) GROUP BY ALL
    ), loaded AS (
        SELECT ran_at, run_date, strftime(ran_at, '%H:%M') AS run_time,
               count(*) FILTER (source = 'site1') AS site1, count(*) FILTER (source = 'site2') AS site2,
               count(*) FILTER (source = 'site3') AS site3, count(*) FILTER (source = 'site4') AS site4,
               site1 + site2 + site3 + site4 AS total
        FROM used GROUP BY ran_at, run_date
    )
    SELECT loaded.*, coalesce(COLUMNS('_jobs$'), 0) FROM loaded LEFT JOIN results USING (ran_at, run_date)
"""


def rule_change_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merged postings across all run dates that the proposed rule change would add, remove or relabel."""
    return replay_rule_change(
        spark, data_dir, create_scratch_folder(spark, "rule-replay"), PROPOSED_CHANGE
    )


RULE_CHANGE_REPLAY_SQL = f"""
    WITH remaining AS MATERIALIZED (
        SELECT rule_id, rule_set, label, keyword FROM keyword_rules
        WHERE NOT (rule_set = 'industry' AND keyword IN ('ESS', 'NGS', 'AI')
                   OR rule_set = 'skill' AND keyword IN ('KPI', '통계'))
    ), proposed AS MATERIALIZED (
        FROM remaining
        UNION ALL
        SELECT (SELECT coalesce(max(rule_id), 0) FROM remaining) + place, 'skill', '', skill
        FROM (VALUES (1, 'Excel'), (2, 'Airflow'), (3, '파이썬')) added(place, skill)
        WHERE skill NOT IN (SELECT keyword FROM remaining WHERE rule_set = 'skill')
    ), as_is AS MATERIALIZED {MERGED_ROWS},
    to_be AS MATERIALIZED {MERGED_ROWS.replace("keyword_rules", "proposed")}
    SELECT run_date, url, row_id, source,
           CASE WHEN as_is.url IS NULL THEN 'added' WHEN to_be.url IS NULL THEN 'removed' ELSE 'changed' END AS effect,
           as_is.industry AS old_industry, to_be.industry AS new_industry,
           as_is.skills AS old_skills, to_be.skills AS new_skills
    FROM as_is FULL JOIN to_be USING (run_date, url, row_id, source)
    WHERE old_industry IS DISTINCT FROM new_industry OR old_skills IS DISTINCT FROM new_skills
"""


def merge_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archived collector files and return the postings from the output CSV files."""
    scratch_dir = create_scratch_folder(spark, "file-merge")
    collector_files.write_inbox_files(
        read_table(spark, data_dir, "source_files", spread=True), f"{scratch_dir}/inbox"
    )
    run_dates = collect_distinct_dates(
        read_table(spark, data_dir, "source_files"), "run_date"
    )
    inbox_df = collector_files.read_inbox(spark, f"{scratch_dir}/inbox", run_dates)
    warehouse = merge_files(
        inbox_df, scratch_dir, run_dates, RuleBook.read(spark, data_dir)
    )
    return combine_posting_sets(**warehouse.posting_sets())


def scheduled_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled pipeline for every ingested run date and return the published postings."""
    daily_run = DailyRun(spark, data_dir, create_scratch_folder(spark, "daily-run"))
    daily_run.run(
        collect_distinct_dates(read_table(spark, data_dir, "list_pages"), "run_date")
    )
    return combine_posting_sets(**daily_run.handoff.read())


def posting_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each published posting to its source list page, detail response and dropped duplicates."""
    scratch_dir = create_scratch_folder(spark, "daily-run")
    run_dates = collect_distinct_dates(
        read_table(spark, data_dir, "list_pages"), "run_date"
    )
    daily_run = DailyRun(spark, data_dir, scratch_dir)
    lineage = Lineage(spark, f"{scratch_dir}/lineage")
    daily_run.run(run_dates)
    lineage.trace(daily_run, run_dates)
    return lineage.read()


def _read_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_postings", spread=True)


def _read_source_rows_with_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_postings", spread=True, positions=True)


def _create_temp_refresh(spark: SparkSession, data_dir: str) -> Refresh:
    return Refresh.between(spark, data_dir, create_scratch_folder(spark, "warehouse"))
