"""DuckDB SQL fragments shared across queries."""

from postloom.model import POSTING_COLUMNS

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def trim(text: str) -> str:
    """Build an expression that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def coalesce_to_empty(*columns: str) -> str:
    """Build a select list that replaces nulls in the given columns with empty strings."""
    return ", ".join(f"coalesce({name}, '') AS {name}" for name in columns)


def matching_rules(rule_set: str, text: str) -> str:
    """Build FROM and WHERE clauses for a set's rules (alias ``k``) whose keyword occurs in ``text``, ignoring case."""
    return (
        f"FROM keyword_rules k WHERE k.rule_set = '{rule_set}' AND k.keyword <> '' "
        f"AND contains(lower({text}), lower(k.keyword))"
    )


def matched_keywords(rule_set: str, text: str) -> str:
    """Build an expression listing a rule set's keywords found in ``text``, comma-separated in rule order."""
    return f"coalesce((SELECT string_agg(k.keyword, ', ' ORDER BY k.rule_id) {matching_rules(rule_set, text)}), '')"


def is_active(as_of_date: str) -> str:
    """Build a predicate for rows whose deadline has not passed on ``as_of_date``."""
    return (
        "(coalesce(deadline, '') IN ('', '상시채용', 'nan') "
        f"OR replace(left(deadline, 10), '-', '.') >= strftime({as_of_date}, '%Y.%m.%d'))"
    )


def round_half_even(numerator: str, denominator: str) -> str:
    """Build an expression that divides two counts and rounds half to even using integer arithmetic."""
    quotient = f"(({numerator}) // {denominator})"
    remainder = f"(({numerator}) % {denominator})"
    return f"({quotient} + (2 * {remainder} + {quotient} % 2 > {denominator})::INT)::DOUBLE"


CONFORMED = ", ".join(
    (
        f"coalesce(nullif({name}, ''), '미공개') AS {name}"
        if name in ("employment_type", "salary")
        else coalesce_to_empty(name)
    )
    for name in POSTING_COLUMNS
)

SKILL_ENTRIES = f"list_transform(string_split(coalesce(skills, ''), ','), lambda entry: {trim('entry')})"
NAMED_SKILLS = (
    f"list_filter({SKILL_ENTRIES}, lambda entry: entry NOT IN ('', '미확인'))"
)
SKILL_SET = f"list_distinct(list_transform({NAMED_SKILLS}, lambda entry: lower(entry)))"

COMPANY_KEY = rf"lower(regexp_replace(regexp_replace(company, '\(주\)|㈜|주식회사', '', 'g'), '{WHITESPACE_PATTERN}', '', 'g'))"

SNAPSHOT_DAYS = """(
    SELECT snapshot_date, row_number() OVER by_day AS day_no,
           lag(snapshot_date) OVER by_day AS previous_date, lead(snapshot_date) OVER by_day AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM posting_snapshots)
    WINDOW by_day AS (ORDER BY snapshot_date))"""
