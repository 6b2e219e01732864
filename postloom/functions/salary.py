"""Parsing and formatting of salaries, which sites publish as free text in units of 만원 (10,000 won)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    length,
    lit,
    nullifzero,
    regexp_extract,
    replace,
    when,
)

from postloom.functions.expressions import ColumnOrName, column, let

AMOUNT_PATTERN = "(?<![0-9])([0-9]++)(?:~[0-9]++)?만원"
MAX_AMOUNT_DIGITS = 9
MONTHLY_PAY = "월급"


def salary_range(least: ColumnOrName, most: ColumnOrName) -> Column:
    """Format a salary range as a label. Zero is treated as null, and a null lower bound gives an empty string."""
    least = nullifzero(least)
    most = nullifzero(most)
    return (
        when(least.isNull(), "")
        .when(most.isNull(), format_string("%s만원 이상", least))
        .otherwise(format_string("%s~%s만원", least, most))
    )


def yearly_pay(salary: ColumnOrName) -> Column:
    """Parse the annualised lower bound from salary text, or return null if there is no plausible amount."""
    amount = let(
        regexp_extract(replace(salary, lit(",")), AMOUNT_PATTERN, 1),
        lambda digits: when(
            length(digits).between(1, MAX_AMOUNT_DIGITS),
            nullifzero(digits.cast("bigint")),
        ),
    )
    return amount * when(column(salary).contains(MONTHLY_PAY), 12).otherwise(1)
