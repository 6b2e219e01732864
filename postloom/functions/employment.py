"""Map and infer the employment type of a posting."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring, try_element_at, when

from postloom.functions.expressions import ColumnOrName, column, nested_literal
from postloom.functions.keywords import first_matching_label
from postloom.functions.text import or_empty, join_with_spaces
from postloom.model import FIXED_TERM, FREELANCE, INTERN, NAN_TEXT, REGULAR, UNDISCLOSED

# Employment type codes used by site1.
EMPLOYMENT_TYPE_BY_CODE = {
    "regular": REGULAR,
    "contract": FIXED_TERM,
    "intern": INTERN,
    "freelance": FREELANCE,
}

# Keywords for inferring the type, in order of precedence. Internship keywords match only the title
# because descriptions often list internship experience as a qualification.
TITLE_KEYWORD_RULES = (("인턴", INTERN), ("intern", INTERN))
DESCRIPTION_PREFIX_RULES = (
    ("계약직", FIXED_TERM),
    ("계약 직", FIXED_TERM),
    ("contract", FIXED_TERM),
    ("프리랜서", FREELANCE),
    ("freelance", FREELANCE),
    ("정규직", REGULAR),
    ("정규 직", REGULAR),
)

# Employment terms appear at the start of a description; later matches are false positives.
DESCRIPTION_PREFIX_CHARS = 200


def map_employment_code(code: ColumnOrName) -> Column:
    """Map a site's code to an employment type, defaulting to ``UNDISCLOSED``."""
    mapped_type = try_element_at(
        nested_literal(EMPLOYMENT_TYPE_BY_CODE, "map<string, string>"), column(code)
    )
    return coalesce(mapped_type, lit(UNDISCLOSED))


def is_employment_type_missing(employment_type: ColumnOrName) -> Column:
    """Check whether the employment type is missing or undisclosed."""
    return or_empty(employment_type).isin("", NAN_TEXT, UNDISCLOSED)


def employment(
    employment_type: ColumnOrName, title: ColumnOrName, description: ColumnOrName
) -> Column:
    """Return the employment type, inferring it from the title and description if missing."""
    search_text = join_with_spaces(
        title, substring(description, 1, DESCRIPTION_PREFIX_CHARS)
    )
    inferred_type = coalesce(
        first_matching_label(title, TITLE_KEYWORD_RULES),
        first_matching_label(search_text, DESCRIPTION_PREFIX_RULES),
        lit(UNDISCLOSED),
    )
    return when(is_employment_type_missing(employment_type), inferred_type).otherwise(
        column(employment_type)
    )
