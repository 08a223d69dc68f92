"""Conversions that normalize differently encoded columns to a common encoding.

They accept strings and any numeric type, and return null for values they cannot convert.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
)

from tallyline.functions.numbers import is_plain_integer, format_shortest_double

EXACT_DECIMAL_TYPE = "decimal(38,9)"
_INTEGER_LIMIT = 2.0**63
_CENT = Decimal("0.01")


def initial(label: Column) -> Column:
    """Return the first character of a label without trimming or changing case: ``Male`` becomes ``M``."""
    return F.substring(label, 1, 1)


def yes_no(code: Column) -> Column:
    """Map exactly ``Y`` to true, exactly ``N`` to false, and anything else to null."""
    return F.when(code.isin("Y", "N"), code == "Y")


def one_zero(number: Column) -> Column:
    """Map 1 to true, 0 to false, and anything else to null."""
    return F.when(number.isin(1, 0), number == 1)


def one_else_false(number: Column) -> Column:
    """Map 1 to true and anything else, including null, to false."""
    return number.eqNullSafe(1)


def to_double(value: Column, data_type: DataType) -> Column:
    """Cast the value to a double."""
    return value if isinstance(data_type, DoubleType) else value.try_cast("double")


def to_integer(value: Column, data_type: DataType) -> Column:
    """Cast the value to a bigint, rounding half away from zero: 2.5 and ``"2.5"`` become 3."""
    if isinstance(data_type, LongType):
        return value
    if isinstance(data_type, StringType):
        return value.try_cast("decimal(20,0)").try_cast("bigint")
    if isinstance(data_type, (DoubleType, FloatType)):
        rounded = F.when(is_plain_integer(value), value).when(
            value < _INTEGER_LIMIT, F.round(value)
        )
        return rounded.try_cast("bigint")
    if isinstance(data_type, DecimalType):
        return F.round(value).try_cast("bigint")
    return value.try_cast("bigint")


def to_exact(value: Column, data_type: DataType) -> Column:
    """Cast the value to a decimal with scale 9. Doubles are converted via their shortest decimal representation."""
    if not isinstance(data_type, DoubleType):
        return value.try_cast(EXACT_DECIMAL_TYPE)
    parsed_decimal = format_shortest_double(value).try_cast(EXACT_DECIMAL_TYPE)
    return F.when(
        is_plain_integer(value), value.cast("bigint").cast(EXACT_DECIMAL_TYPE)
    ).otherwise(parsed_decimal)


def from_cents(value: Column, data_type: DataType) -> Column:
    """Divide the :func:`to_exact` value by 100, rounding to nine decimal places."""
    divided = (to_exact(value, data_type) / 100).cast(EXACT_DECIMAL_TYPE)
    if not isinstance(data_type, DoubleType):
        return divided
    # Whole cents need no rounding, so skip the slow high-precision decimal division.
    return F.when(
        is_plain_integer(value), (value.cast("bigint") * _CENT).cast(EXACT_DECIMAL_TYPE)
    ).otherwise(divided)


def safe_negate(number: Column) -> Column:
    """Negate the number, returning null for the minimum bigint, which would overflow."""
    return F.try_multiply(number, F.lit(-1))
