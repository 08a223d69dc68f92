"""Strict JSON parsing on top of Spark's variant type.

Unlike ``from_json``, a variant distinguishes a missing key from a JSON null, and the number 7 from the string "7".
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_VALUE_KEY = "the wrapped value"
_END_KEY = "end of the wrapped value"
_NUMBER_MARKER = f"number{uuid.uuid4().hex}"
# From the end of the last match: strings, integers and punctuation, and then a number with a fraction or an exponent.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE]))*+)(-?[0-9][0-9.eE+-]*+)'
)


def wrap_and_parse(
    spark: SparkSession, text: Column, schema: str = "variant"
) -> Column:
    """Parse ``text`` into a wrapper for :func:`unwrap`, casting the value to ``schema``.

    Spark's parser stops after the first JSON value and ignores trailing content. Wrapping the text in an
    object that ends with a sentinel key shows whether it was exactly one value.

    JSON allows duplicate keys, in which case the last value is used. Spark rejects them by default, so this
    enables ``spark.sql.variant.allowDuplicateKeys`` on the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.concat(
        F.lit(f'{{"{_VALUE_KEY}":['), text, F.lit(f'],"{_END_KEY}":[]}}')
    )
    return F.try_variant_get(
        F.try_parse_json(wrapped), "$", f"map<string,array<{schema}>>"
    )


def is_single_json_value(wrapper: Column) -> Column:
    """Check whether the text passed to :func:`wrap_and_parse` was one complete JSON value. Never returns null."""
    is_intact = (F.size(wrapper) == 2) & F.map_contains_key(wrapper, _END_KEY)
    return F.coalesce(
        is_intact & (F.array_size(wrapper[_VALUE_KEY]) == 1), F.lit(False)
    )


def unwrap(wrapper: Column) -> Column:
    """Return the parsed value, or null if the text was not one complete JSON value of the requested schema."""
    return F.when(is_single_json_value(wrapper), F.get(wrapper[_VALUE_KEY], 0))


def parse_json_as_strings(text: Column, schema: str) -> Column:
    """Parse valid JSON into a ``schema`` of strings, each of which must be passed to :func:`restore_number_literals`.

    ``from_json`` returns non-string values as JSON text, but round-trips fractional numbers through a double,
    which changes their digits. They are therefore quoted and prefixed with a marker before parsing.
    """
    return F.from_json(
        F.regexp_replace(text, _NEXT_FLOAT_PATTERN, f'$1"{_NUMBER_MARKER}$2"'), schema
    )


def restore_number_literals(text: Column) -> Column:
    """Restore the original number literals in a string returned by :func:`parse_json_as_strings`."""
    unmarked = F.regexp_replace(text, f'"?{_NUMBER_MARKER}([^"]*)"?', "$1")
    return F.when(text.contains(_NUMBER_MARKER), unmarked).otherwise(text)


def json_integer(value: Column) -> Column:
    """Return the variant as a bigint if it is a 64-bit JSON integer, otherwise null (e.g. ``"7"`` or ``7.0``)."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint")
    )


def json_members(value: Column) -> Column:
    """Return the keys and values of a variant as a map, or null if it is not an object."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant: object, array, string, boolean, null or number."""
    type_name = F.substring_index(F.schema_of_variant(value), "<", 1)
    return (
        F.when(
            type_name.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), F.lower(type_name)
        )
        .when(type_name == "VOID", "null")
        .when(type_name.isNotNull(), "number")
    )
