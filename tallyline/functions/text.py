"""Convert values to canonical strings, so that equal values match regardless of their data type."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    VariantType,
)

from tallyline.functions.numbers import format_decimal, format_double

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xE0, 0x180))
    if unicodedata.normalize("NFD", letter) != letter
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def quoted(name: str) -> str:
    """Quote a column name, so that dots, spaces and backticks in it are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def digits_only(text: Column) -> Column:
    """Keep only the ASCII digits of a phone or card number."""
    return F.regexp_replace(text, "[^0-9]+", "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def normalize_words(text: Column) -> Column:
    """Lowercase the text, strip Latin accents, collapse non-alphanumeric runs to single spaces, and trim."""
    unaccented = F.translate(
        F.regexp_replace(F.lower(text), r"\p{M}+", ""), _ACCENTED, _UNACCENTED
    )
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))


def canonical_text(value: Column, data_type: DataType) -> Column:
    """Convert values to strings that match exactly when the values are equal: 7, 7.0, 7.000 and '7' become ``7``.

    Numbers take their shortest plain decimal form, binary values are hexadecimal and nested values are
    JSON. Nulls are preserved.
    """
    if isinstance(data_type, DoubleType):
        return format_double(value)
    if isinstance(data_type, FloatType):
        return format_double(value.cast("string").cast("double"))
    if isinstance(data_type, DecimalType):
        return format_decimal(value)
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, (ArrayType, MapType, StructType, VariantType)):
        return F.to_json(comparable(value, data_type), _LOSSLESS_JSON_OPTIONS)
    return value.cast("string")


def canonicalize_column(df: DataFrame, column: str) -> Column:
    """Return the :func:`canonical_text` of a DataFrame column."""
    return canonical_text(F.expr(quoted(column)), df.schema[column].dataType)


def comparable(value: Column, data_type: DataType) -> Column:
    """Convert the value to a form that Spark can compare and group by: maps to sorted entries, variants to JSON."""
    if is_comparable(data_type):
        return value
    if isinstance(data_type, MapType):
        entries = F.transform_values(
            value, lambda _, item: comparable(item, data_type.valueType)
        )
        return F.array_sort(F.map_entries(entries))
    if isinstance(data_type, ArrayType):
        return F.transform(value, lambda item: comparable(item, data_type.elementType))
    if isinstance(data_type, StructType):
        fields = [
            comparable(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return F.to_json(value)


def is_collated(data_type: DataType) -> bool:
    """Return whether the type contains collated strings, which can compare equal but hash differently."""
    return " collate " in data_type.simpleString()


def is_comparable(data_type: DataType) -> bool:
    """Return whether Spark can test values of this type for equality."""
    if isinstance(data_type, ArrayType):
        return is_comparable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(is_comparable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))
