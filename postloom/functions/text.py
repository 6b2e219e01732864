"""Text cleaning and tokenisation functions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    substring,
    transform,
)

from postloom.functions.expressions import ColumnOrName, column, let
from postloom.model import NAN_TEXT

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE_PATTERN = r"\p{IsWhite_Space}"
BYTE_ORDER_MARK = "\ufeff"

# Token patterns: with digits and dots (Node.js), with digits but no dots (GA4), or with neither (C++).
TOKEN_PATTERN = "[가-힣a-zA-Z0-9+#.]{2,}"
WORD_PATTERN = "[가-힣a-zA-Z0-9+#]{2,}"
TERM_PATTERN = "[가-힣a-zA-Z+#]{2,}"

# Variants of "incorporated" in Korean company names.
LEGAL_FORM_PATTERN = r"\(주\)|㈜|주식회사"


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null or empty. Whitespace-only text is not blank."""
    return or_empty(text) == ""


def default_if_blank(text: ColumnOrName, fallback: Column | str) -> Column:
    """Replace null or empty text with ``fallback``."""
    return coalesce(nullif(text, lit("")), lit(fallback))


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def has_content(text: ColumnOrName) -> Column:
    """Check that the trimmed text is not blank or ``nan``, which some exports use for empty cells."""
    return ~trimmed(or_empty(text)).isin("", NAN_TEXT)


def lower_without_whitespace(text: ColumnOrName) -> Column:
    """Lowercase the text and remove all whitespace."""
    return lower(regexp_replace(or_empty(text), SPACE_PATTERN, ""))


def join_with_spaces(*texts: ColumnOrName) -> Column:
    """Join strings with single spaces, treating nulls as empty strings."""
    return concat_ws(" ", *map(or_empty, texts))


def join_non_blank(*texts: ColumnOrName) -> Column:
    """Join the non-blank strings with single spaces."""
    return concat_ws(" ", *(nullif(text, lit("")) for text in texts))


def join_with_commas(texts: ColumnOrName) -> Column:
    """Join a string array with commas, treating a null array or element as an empty string."""
    return or_empty(array_join(texts, ", ", ""))


def extract_first_number(text: ColumnOrName) -> Column:
    """Extract the first digit sequence, of any length, as a string without leading zeros; empty if there is none."""
    return regexp_extract(text, "0*([0-9]+)", 1)


def format_to_minute(timestamp: ColumnOrName) -> Column:
    """Format a timezone-naive timestamp as ``yyyy-MM-dd HH:mm``, regardless of the session time zone."""
    return substring(column(timestamp).cast("string"), 1, 16)


def company_key(company: ColumnOrName) -> Column:
    """Normalise a company name into a key that ignores legal form, case and whitespace."""
    return lower_without_whitespace(regexp_replace(company, LEGAL_FORM_PATTERN, ""))


def words(
    text: ColumnOrName, pattern: str = WORD_PATTERN, stopwords: Sequence[str] = ()
) -> Column:
    """Return the tokens matching ``pattern`` in order, excluding exact stopword matches."""
    tokens = regexp_extract_all(or_empty(text), lit(pattern), 0)
    return (
        F.filter(tokens, lambda token: ~token.isin(*stopwords)) if stopwords else tokens
    )


def word_bigrams(word_list: Column) -> Column:
    """Return each pair of adjacent words, joined by a space."""

    def build_bigrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, size(tokens))
        return transform(
            next_tokens, lambda token, index: concat_ws(" ", tokens[index], token)
        )

    return let(word_list, build_bigrams)


def character_ngrams(text: ColumnOrName, length: int) -> Column:
    """Return the distinct character n-grams of the given length."""
    return array_distinct(
        regexp_extract_all(text, lit(rf"(?s)(?!\p{{Cs}})(?=(.{{{length}}}))"), 1)
    )


def add_prefix(prefix: str, texts: Column) -> Column:
    """Format each array element as ``prefix:text`` to avoid collisions with other kinds of values."""
    return transform(texts, lambda text: concat(lit(f"{prefix}:"), text))
