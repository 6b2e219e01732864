"""Parse application deadline labels into dates and check whether they have passed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    datediff,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    when,
)

from postloom.functions.expressions import ColumnOrName, column
from postloom.functions.text import SPACE_PATTERN, or_empty, extract_first_number
from postloom.model import ALWAYS_OPEN, NAN_TEXT

# Labels for "open until filled", "today" and "tomorrow".
OPEN_LABELS = (ALWAYS_OPEN, "채용시", "상시")
TODAY = "오늘"
TOMORROW = "내일"

COUNTDOWN_PATTERN = "D-([0-9]+)"
DOT_DATE_PATTERN = r"~([0-9]+)\.([0-9]+)"
SLASH_DATE_PATTERN = "~([0-9]+)/([0-9]+)"
SPACED_SLASH_DATE_PATTERN = f"~{SPACE_PATTERN}*([0-9]+)/([0-9]+)"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MAX_DATE = "9999-12-31"


def parse_card_deadline(label: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Parse a search result's deadline label relative to ``as_of``, leaving unrecognised labels unchanged."""
    label, as_of = or_empty(label), column(as_of)
    return (
        when(label.isin("", *OPEN_LABELS), ALWAYS_OPEN)
        .when(label.contains(TODAY), as_of.cast("string"))
        .when(label.contains(TOMORROW), date_add(as_of, 1).cast("string"))
        .when(
            label.rlike(COUNTDOWN_PATTERN),
            coalesce(_parse_countdown(label, as_of), label),
        )
        .when(
            label.rlike(DOT_DATE_PATTERN),
            _parse_month_day(label, DOT_DATE_PATTERN, as_of),
        )
        .when(
            label.rlike(SPACED_SLASH_DATE_PATTERN),
            _parse_month_day(label, SPACED_SLASH_DATE_PATTERN, as_of),
        )
        .otherwise(label)
    )


def parse_summary_deadline(label: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Parse a detail page's summary deadline relative to ``as_of``, leaving unrecognised labels unchanged."""
    label = or_empty(label)
    return (
        when(label.isin(*OPEN_LABELS), ALWAYS_OPEN)
        .when(
            label.rlike(SLASH_DATE_PATTERN),
            _parse_month_day(label, SLASH_DATE_PATTERN, column(as_of)),
        )
        .otherwise(label)
    )


def real_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string, returning null if it is not a valid date."""
    return when(column(text).rlike(ISO_DATE_PATTERN), column(text).try_cast("date"))


def is_active(deadline: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Check whether a posting is still open to applicants on ``as_of``.

    Deadlines are compared as strings, so ``2026.06.12`` and ``2026-06-12T18:00`` both work and an
    unparsed label such as ``D-day`` keeps its posting open.
    """

    def to_dotted_date(date_str: Column) -> Column:
        return replace(substring(date_str, 1, 10), lit("-"), lit("."))

    deadline = or_empty(deadline)
    is_open_ended = deadline.isin("", ALWAYS_OPEN, NAN_TEXT)
    return is_open_ended | (
        to_dotted_date(deadline) >= to_dotted_date(column(as_of).cast("string"))
    )


def _parse_countdown(label: Column, as_of: Column) -> Column:
    days_left = regexp_extract(label, COUNTDOWN_PATTERN, 1).try_cast("int")
    days_to_max_date = datediff(lit(MAX_DATE).cast("date"), as_of)
    return when(
        days_left <= days_to_max_date, date_add(as_of, days_left).cast("string")
    )


def _parse_month_day(label: Column, pattern: str, as_of: Column) -> Column:
    """Build an unvalidated date string in the ``as_of`` year, or the next year if the label's month has passed."""
    month, day = (
        extract_first_number(regexp_extract(label, pattern, group)) for group in (1, 2)
    )
    year = F.year(as_of) + when(month.try_cast("int") < F.month(as_of), 1).otherwise(0)
    return regexp_replace(format_string("%04d-%2s-%2s", year, month, day), " ", "0")
