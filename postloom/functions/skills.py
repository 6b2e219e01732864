"""Functions for parsing and filling a posting's comma-separated ``skills`` column."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    lower,
    sort_array,
    split,
    transform,
    when,
)

from postloom.functions.expressions import ColumnOrName, column
from postloom.functions.keywords import extract_keywords
from postloom.functions.text import (
    default_if_blank,
    or_empty,
    join_with_spaces,
    trimmed,
)
from postloom.model import NAN_TEXT, SKILLS_UNKNOWN, TITLE_ONLY_SITE


def split_skills(skills: ColumnOrName) -> Column:
    """Split skills into trimmed entries, keeping empty entries and placeholders."""
    return transform(split(or_empty(skills), ","), lambda entry: trimmed(entry))


def parse_valid_skills(skills: ColumnOrName) -> Column:
    """Return the non-empty, non-placeholder skills, preserving duplicates and original spelling."""
    return F.filter(split_skills(skills), lambda entry: ~entry.isin("", SKILLS_UNKNOWN))


def normalize_skill_set(skills: ColumnOrName) -> Column:
    """Lowercase, deduplicate and sort the valid skills so that equal sets produce equal arrays."""
    return sort_array(array_distinct(parse_valid_skills(lower(skills))))


def fill_missing_skills(
    skills: ColumnOrName,
    title: ColumnOrName,
    description: ColumnOrName,
    source: ColumnOrName,
    dictionary: Sequence[str],
) -> Column:
    """Return the source's skills, falling back to dictionary matches in the title and description.

    A title alone cannot show that no skills are required, so title-only postings with no match are marked unknown.
    """
    text = join_with_spaces(description, title)
    is_title_only = (column(source) == TITLE_ONLY_SITE) & (trimmed(text) != "")
    extracted = default_if_blank(
        extract_keywords(text, dictionary),
        when(is_title_only, SKILLS_UNKNOWN).otherwise(""),
    )
    return when(or_empty(skills).isin("", NAN_TEXT), extracted).otherwise(
        column(skills)
    )
