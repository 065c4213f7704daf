"""Column expressions for formatting and rounding monetary amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    format_number,
    greatest,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    rpad,
    substring_index,
    when,
)

MONEY_TYPE = "decimal(36,2)"


def dollars(amount: Column | str) -> Column:
    """Format an amount for display, e.g. '$7,350.00'. Returns null for null input."""
    return concat(lit("$"), format_number(amount, 2))


def round_to_cents(amount: str) -> Column:
    """Round an amount half up to cents as a decimal, so that sums and comparisons are exact.

    Values with more than 34 integer digits overflow to null, so a limit that large is never exceeded.
    """
    return col(amount).try_cast(MONEY_TYPE)


def plain_decimal(amount: Column) -> Column:
    """Format `amount` as the shortest round-trip string with a decimal place and no exponent.

    Spark uses scientific notation (e.g. '1.25E7') for very large and small doubles, so those are expanded.
    """
    text = amount.cast("string")
    exponent = substring_index(text, "E", -1).try_cast("int")
    digits = regexp_replace(text, r"^-|\.|0?E.*", "")
    sign = when(amount < 0, "-").otherwise("")
    padded = rpad(digits, greatest(length(digits), exponent + 2), "0")
    expanded_large = overlay(padded, lit("."), exponent + 2, 0)
    expanded_small = concat(lit("0."), repeat(lit("0"), -exponent - 1), digits)
    expanded = concat(
        sign, when(exponent > 0, expanded_large).otherwise(expanded_small)
    )
    return when(text.contains("E"), expanded).otherwise(text)
