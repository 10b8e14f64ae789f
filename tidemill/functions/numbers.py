"""Strict number parsing and exactly rounded ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.choices import first_match
from tidemill.functions.text import full_match

MONEY_TYPE = "decimal(18,2)"

INTEGER = r"[+-]?[0-9]++"
PLAIN_DECIMAL = rf"{INTEGER}(?:\.[0-9]++)?"
SCIENTIFIC = rf"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE]{INTEGER})?"


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign, returning null on other input or overflow."""
    return F.when(full_match(text, INTEGER), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: str = "double") -> Column:
    """Parse a plain decimal number, returning null if invalid.

    A cast alone would also accept ``NaN``, ``1d`` and surrounding whitespace.
    """
    return F.when(full_match(text, PLAIN_DECIMAL), text.try_cast(data_type))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integers or monetary amounts, rounding half away from zero.

    Division by zero returns null. Spark already rounds decimal quotients, and double rounding can
    be off by one in the last digit, so the quotient is first truncated exactly to ``scale + 1``
    decimal places.
    """
    factor = 10 ** (scale + 1)
    dividend = numerator.cast("decimal(28,2)") * factor
    divisor = denominator.cast("decimal(28,2)")
    truncated = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    return F.round(truncated / factor, scale)


def rounded_mean(value: Column | str, scale: int) -> Column:
    """Aggregate non-null values into their exact mean, rounded half away from zero."""
    return rounded_ratio(F.sum(value), F.count(value), scale)


def add_amounts(left: Column | str, right: Column | str) -> Column:
    """Add two monetary amounts, treating null as zero."""
    return (F.zeroifnull(left) + F.zeroifnull(right)).cast(MONEY_TYPE)


def shortest_text(number: Column) -> Column:
    """Format a double as Spark does, using the shortest representation that round-trips.

    Before Java 19, some very large and very small doubles are formatted with extra digits: 2e23
    becomes ``1.9999999999999998E23``.
    """
    formatted = number.cast("string")
    candidates = (
        F.format_string(f"%.{digits - 1}E", number) for digits in (15, 16, 17)
    )
    shortest = first_match((text.cast("double") == number, text) for text in candidates)
    normalized = F.regexp_replace(shortest, r"(?<=[0-9])0*E\+?(-?)0*", "E$1")
    return F.when(
        (F.length(formatted) > 16) & formatted.contains("E"), normalized
    ).otherwise(formatted)
