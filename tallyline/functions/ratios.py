"""Ratios rounded to two decimals, half away from zero, without floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(total: Column, count: Column) -> Column:
    """Return ``total / count`` for two integers as a decimal with two places, or null if ``count`` is 0."""
    divisor = F.when(count > 0, count).cast("decimal(19,0)")
    scaled_numerator = F.abs(total.cast("decimal(32,0)")) * 200 + divisor
    hundredths = (scaled_numerator - scaled_numerator % (divisor * 2)) / (divisor * 2)
    magnitude = (hundredths / 100).cast("decimal(32,2)")
    return F.when(total < 0, -magnitude).otherwise(magnitude)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` with two decimal places, or null if ``total`` is 0."""
    return rounded_ratio(part * 100, total)


def format_ratio(ratio: Column) -> Column:
    """Format a rounded ratio, dropping the second decimal place if it is 0: ``80.0``, ``34.4``, ``33.33``."""
    return F.regexp_replace(ratio.cast("string"), "0$", "")
