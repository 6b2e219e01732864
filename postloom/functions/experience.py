"""Extract the minimum years of experience required by a posting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    regexp_extract,
    regexp_substr,
    when,
)

from postloom.functions.expressions import ColumnOrName, column, let
from postloom.functions.keywords import first_matching_label
from postloom.functions.text import (
    SPACE_PATTERN,
    default_if_blank,
    or_empty,
    join_with_spaces,
    trimmed,
    extract_first_number,
)
from postloom.model import NAN_TEXT

# Keywords for "entry level", "experienced" and "any level".
ENTRY_LEVEL = "신입"
EXPERIENCED = "경력"
ANY_LEVEL = "무관"

# Phrase templates for required years, most specific first. N matches a number and _ optional whitespace.
YEAR_PHRASES = ("경력_N년_이상", "경력_N_~_N년", "N년_이상_경력", "경력_N년")
ANY_LEVEL_PHRASE = "경력_무관"

# Seniority levels and the years of experience they imply.
YEARS_BY_SENIORITY = (
    (ENTRY_LEVEL, "0"),
    ("대리급", "3"),
    ("과장급", "5"),
    ("차장급", "7"),
    ("부장급", "10"),
)

UNKNOWN_YEARS = -1


def is_experience_missing(experience: ColumnOrName) -> Column:
    """Check whether the experience field is missing."""
    return or_empty(experience).isin("", NAN_TEXT)


def extract_min_years(
    experience: ColumnOrName, title: ColumnOrName, description: ColumnOrName
) -> Column:
    """Extract the minimum years as a digit string, or an empty string if unknown.

    Falls back to the description and title when the experience field is missing.
    """
    inferred_years = years_in_prose(join_with_spaces(description, title))
    return when(is_experience_missing(experience), inferred_years).otherwise(
        years_in_label(experience)
    )


def years_in_label(label: ColumnOrName) -> Column:
    """Extract the minimum years from a short label such as ``3.0``, ``신입`` or ``경력 3~5년``."""
    label = or_empty(label)
    no_experience_required = (
        label.contains(ENTRY_LEVEL) & ~label.contains(EXPERIENCED)
    ) | label.contains(ANY_LEVEL)
    return when(no_experience_required, "0").otherwise(extract_first_number(label))


def years_in_prose(prose: Column) -> Column:
    """Extract the required years from free text using the first matching phrase template or seniority level."""

    def extract_years(text: Column) -> Column:
        matched_phrase = coalesce(
            *(
                regexp_substr(text, lit(_phrase_to_regex(phrase)))
                for phrase in YEAR_PHRASES
            )
        )
        phrase_years = coalesce(
            extract_first_number(matched_phrase),
            when(text.rlike(_phrase_to_regex(ANY_LEVEL_PHRASE)), "0"),
        )
        seniority_years = first_matching_label(
            text, YEARS_BY_SENIORITY, ignore_case=False
        )
        return coalesce(
            when(text.contains(EXPERIENCED), phrase_years), seniority_years, lit("")
        )

    return let(prose, extract_years)


def experience_range(least: ColumnOrName, most: ColumnOrName) -> Column:
    """Format a range of years as a label, or return an empty string if the lower bound is null."""
    least, most = column(least), column(most)
    return (
        when(least.isNull(), "")
        .when(least == 0, ENTRY_LEVEL)
        .when(most.isNull(), format_string("%s년 이상", least))
        .otherwise(format_string("%s~%s년", least, most))
    )


def parse_numeric_years(experience: ColumnOrName) -> Column:
    """Parse stored experience as a double, returning null unless it is a plain decimal."""
    text = trimmed(experience)
    return when(text.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def parse_whole_years(experience: ColumnOrName) -> Column:
    """Parse stored experience as an integer from 0 to 99, defaulting to ``UNKNOWN_YEARS``."""
    digits = regexp_extract(trimmed(experience), r"\A([0-9]{1,2})(\.0)?\z", 1)
    return default_if_blank(digits, str(UNKNOWN_YEARS)).cast("int")


def _phrase_to_regex(phrase: str) -> str:
    return phrase.replace("N", "(?<![0-9])[0-9]++").replace("_", f"{SPACE_PATTERN}*+")
