"""Floating-point predicates and exact decimal formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this magnitude the JVM prints a double with the fewest digits. At or above it, every double is an integer.
_LARGE_DOUBLE_THRESHOLD = 1e16
_DECIMAL_LIMIT = 1e38
# A number format with enough decimal places for the smallest double.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def is_finite(number: Column) -> Column:
    """Check that the number is neither NaN nor infinite."""
    return F.abs(number.cast("double")) < float("inf")


def is_plain_integer(number: Column) -> Column:
    """Check whether a double can be cast to a bigint with the same digits, which is far cheaper than formatting it."""
    return (number == F.rint(number)) & (F.abs(number) < _LARGE_DOUBLE_THRESHOLD)


def format_shortest_double(number: Column) -> Column:
    """Format a double as the shortest string that round-trips, possibly in scientific notation.

    Java 17 prints some large doubles with unnecessary digits, such as 2e23 as 1.9999999999999998E23.
    """
    formatted = F.when(
        number.isNull() | (F.abs(number) < _LARGE_DOUBLE_THRESHOLD),
        number.cast("string"),
    )
    for precision in (14, 15):
        candidate = F.format_string(f"%.{precision}e", number)
        formatted = formatted.when(candidate.cast("double") == number, candidate)
    return formatted.otherwise(number.cast("string"))


def format_double(number: Column) -> Column:
    """Format a double without an exponent, trailing zeros or a trailing decimal point.

    Uses the shortest representation throughout the range in which an integer or a decimal could equal the value.
    """
    is_large = (F.abs(number) >= _LARGE_DOUBLE_THRESHOLD) & (
        F.abs(number) < _DECIMAL_LIMIT
    )
    return (
        F.when(is_plain_integer(number), number.cast("bigint").cast("string"))
        .when(
            is_large,
            format_shortest_double(number).cast("decimal(38,0)").cast("string"),
        )
        .when(is_finite(number), _format_without_exponent(number))
        .otherwise(number.cast("string"))
    )


def format_decimal(number: Column) -> Column:
    """Format a decimal without an exponent, trailing zeros or a trailing decimal point."""
    text = number.cast("string")
    return (
        F.when(text.contains("E"), _format_without_exponent(number))
        .when(text.contains("."), F.rtrim(F.rtrim(text, F.lit("0")), F.lit(".")))
        .otherwise(text)
    )


def _format_without_exponent(number: Column) -> Column:
    return F.call_function("format_number", number, F.lit(_PLAIN_DECIMAL_FORMAT))
