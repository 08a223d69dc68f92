"""Normalize a table to a common encoding using one rule per column."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyline.errors import DataQualityError
from tallyline.functions import codes
from tallyline.functions.text import quoted
from tallyline.operators.frames import alias_columns


@dataclass(frozen=True)
class NormalizationRule:
    """Defines how one column is normalized. Both steps are optional.

    ``convert`` parses a number from the column's source type; invalid input is a conversion failure.
    ``decode`` then interprets the value as a code; an unknown code is not a failure.
    """

    convert: Callable[[Column, DataType], Column] | None = None
    decode: Callable[[Column], Column] | None = None


UNCHANGED = NormalizationRule()
INITIAL = NormalizationRule(decode=codes.initial)
YES_NO = NormalizationRule(decode=codes.yes_no)
FLAG = NormalizationRule(codes.to_double, codes.one_zero)
FLAG_ELSE_FALSE = NormalizationRule(codes.to_double, codes.one_else_false)
INTEGER = NormalizationRule(codes.to_integer)
NEGATED_INTEGER = NormalizationRule(
    lambda value, data_type: codes.safe_negate(codes.to_integer(value, data_type))
)
AMOUNT = NormalizationRule(codes.to_exact)
AMOUNT_IN_CENTS = NormalizationRule(codes.from_cents)


def normalize(
    rows: DataFrame,
    rules: Mapping[str, NormalizationRule],
    strict: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the normalized columns named in ``rules``, followed by the ``keep`` columns. No rows are dropped.

    Values that fail numeric conversion become null. With ``strict``, the table is eagerly scanned for such
    values, so that a :class:`DataQualityError` fails the job before it overwrites any output.
    """
    column_types = {field.name.lower(): field.dataType for field in rows.schema}
    if missing := [name for name in rules if name.lower() not in column_types]:
        raise ValueError(f"The table lacks the columns {', '.join(missing)}.")
    raw_cols = {name: F.expr(quoted(name)) for name in rules}
    converted_cols = {
        name: rule.convert(raw_cols[name], column_types[name.lower()])
        for name, rule in rules.items()
        if rule.convert
    }
    if strict and converted_cols:
        _validate_conversions(rows, raw_cols, converted_cols)
    value_cols = raw_cols | converted_cols
    decoded_cols = {
        name: rule.decode(value_cols[name])
        for name, rule in rules.items()
        if rule.decode
    }
    return rows.select(*alias_columns(value_cols | decoded_cols), *keep)


def _validate_conversions(
    rows: DataFrame,
    raw_cols: Mapping[str, Column],
    converted_cols: Mapping[str, Column],
) -> None:
    error_messages = [
        F.when(
            converted.isNull(),
            F.concat(F.lit(f"Cannot convert {name}: "), raw_cols[name].cast("string")),
        )
        for name, converted in converted_cols.items()
    ]
    if (
        failure := rows.select(F.coalesce(*error_messages).alias("message"))
        .dropna()
        .first()
    ):
        raise DataQualityError(failure.message)
