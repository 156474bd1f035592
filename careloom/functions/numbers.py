"""Parsing of free-text numbers, and exact rounding of ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    try_divide,
    try_mod,
    when,
)

# Output data type for monetary totals.
MONEY_TOTAL_TYPE = "decimal(29,2)"

_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]{1,10}(?:\.[0-9]{0,10})?|\.[0-9]{1,10}) *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,10} *\z"


def parse_decimal(text: Column) -> Column:
    """Parse an optionally signed decimal with up to ten digits on each side of the point.

    Anything else returns null, including exponents, currency symbols and separators. A cast alone
    would accept ``1e2``.
    """
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("decimal(20,10)"))


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer of up to ten digits, returning null for anything else."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching a condition, returning 0 instead of null if none do."""
    return coalesce(F.sum(when(condition, col(column))), lit(0))


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide two decimals and round half away from zero to an integer; null if undefined.

    Spark rounds a decimal quotient to a fixed scale, so double rounding could round up a value
    just below a half. Subtracting the remainder first makes the division exact. Each operand may
    have up to 36 digits.
    """
    abs_divisor = F.abs(divisor)
    shifted = F.abs(dividend) + abs_divisor * expr("0.5BD")
    magnitude = try_divide(shifted - try_mod(shifted, abs_divisor), abs_divisor)
    sign = when((dividend < 0) == (divisor < 0), 1).otherwise(-1).cast("decimal(1,0)")
    return magnitude.cast("decimal(32,0)") * sign


def percent(numerator: Column, denominator: Column, digits: int = 26) -> Column:
    """Compute a percentage from two decimals, to two places; null unless ``denominator > 0``."""
    hundredths = rounded_quotient(numerator * 10000, denominator)
    return when(
        denominator > 0, (hundredths * expr("0.01BD")).try_cast(f"decimal({digits},2)")
    )


def percent_of_count(numerator_col: str, denominator_col: str) -> Column:
    """Compute a percentage from two counts, to two places; null if the denominator is 0."""
    return percent(
        col(numerator_col).cast("decimal(19,0)"),
        col(denominator_col).cast("decimal(19,0)"),
        digits=9,
    )


def percent_text(percent_col: str, symbol: bool = False) -> Column:
    """Format a percentage, keeping both decimal places, such as ``31.48`` or ``31.48%``."""
    text = col(percent_col).cast("string")
    return concat(text, lit("%")) if symbol else text
