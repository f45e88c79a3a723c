"""Parse monetary amounts and compute exact sums and ratios.

Strings are cast directly to decimal. Casting through double would parse ``12d`` as 12 and make sums
depend on how rows are partitioned.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.schemas import MONEY, TOTAL

# The cast validates number syntax, but would also accept control characters and non-ASCII digits.
# Java regexes match a class of individual characters faster than a class of ranges.
_PLAIN_NUMBER = r"^[0123456789.+\- \t\n\x0B\f\r]*\z"
_SCIENTIFIC_NUMBER = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)[eE]([+-]?+\d++)\s*+\z"


def to_decimal(text: Column) -> Column:
    """Parse a signed number with an optional exponent, rounding half away from zero to cents; null if invalid."""
    number = text.try_cast(MONEY)
    exponent = F.regexp_extract(text, _SCIENTIFIC_NUMBER, 1).try_cast("double")
    # The cast treats 0e99 as an overflow and would expand every zero of 1e-999999999.
    is_zero = ~text.rlike("^[^eE]*[1-9]") | (exponent < -F.length(text))
    return F.when(text.rlike(_PLAIN_NUMBER), number).when(
        text.rlike(_SCIENTIFIC_NUMBER), F.when(is_zero, 0).otherwise(number)
    )


def to_amount(text: Column, strip_chars: str = "$,") -> Column:
    """Parse an amount such as ``$1,234.56``, removing every occurrence of the characters in ``strip_chars``."""
    for char in strip_chars:
        text = F.replace(text, F.lit(char))
    return to_decimal(text)


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL)


def null_to_zero(amount: Column | str) -> Column:
    """Replace null with zero and cast to ``TOTAL``."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, returning zero if there are none."""
    return null_to_zero(F.sum(amount))


def sum_counts(count: Column | str) -> Column:
    """Sum the counts, returning zero for empty input as ``F.count`` does."""
    return F.coalesce(F.sum(count), F.lit(0))


def difference(left_col: str, right_col: str) -> Column:
    """Subtract ``right_col`` from ``left_col``, returning null if either is null."""
    return (F.col(left_col) - F.col(right_col)).cast(TOTAL)


def rounded_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build a SQL expression for a ratio rounded half away from zero; null if the denominator is zero.

    Decimal division rounds its last digit, so a quotient just below a midpoint can be rounded up
    twice. Multiplying back by the denominator is exact and detects this double-rounding error.
    """
    numerator_sql = f"CAST({numerator} AS DECIMAL(28, 2))"
    denominator_sql = f"nullif(CAST({denominator} AS DECIMAL(25, 2)), 0)"
    step = Decimal(1).scaleb(-scale)
    rounded = f"round({numerator_sql} / {denominator_sql}, {scale})"
    is_over_rounded = f"abs({rounded} * {denominator_sql}) - abs({numerator_sql}) > abs({denominator_sql}) * {step / 2}BD"
    return f"({rounded} - CASE WHEN {is_over_rounded} THEN if({rounded} < 0, -{step}BD, {step}BD) ELSE 0 END)"


def percent_of(numerator: str, denominator: str) -> Column:
    """Return the ratio of two counts as a percentage to one decimal place; null if ``denominator`` is zero."""
    return F.expr(rounded_ratio_sql(f"100 * {numerator}", denominator, 1)).cast(
        "decimal(4,1)"
    )


def mean_amount(amount_sum: str, amount_count: str) -> Column:
    """Compute the mean, rounded to cents, from SQL expressions for a sum and a count."""
    return F.expr(rounded_ratio_sql(amount_sum, amount_count, 2)).cast(MONEY)
