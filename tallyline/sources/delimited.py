"""Strict line-by-line CSV parsing that retains the raw text and rejection reason for each invalid line.

Spark's CSV reader is too permissive for this: it trims numbers, accepts ``NaN`` and ``+1``, and closes an
unterminated quote at the end of the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from tallyline.functions.numbers import is_finite
from tallyline.operators.frames import any_of, compute_once

# The ASCII record, unit and group separators, and a line feed.
_RECORD_DELIMITER = "\x1e\x1f\x1d\n"
_INTEGER_PATTERN = "-?[0-9]+"
_FLOAT_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read text files into ``line_id``, ``file_name`` and ``line_text`` columns.

    By default, LF, CR and CRLF all terminate a line. Line IDs are unique within a single read.
    """
    return spark.read.text(path, lineSep=line_end, recursiveFileLookup=True).select(
        F.monotonically_increasing_id().alias("line_id"),
        "_metadata.file_name",
        F.col("value").alias("line_text"),
    )


def write_numbered_records(records_df: DataFrame, path: str) -> None:
    """Write CSV records to text files, prefixing each with its ``line_id`` and source file name.

    Records end with a multi-character delimiter, so they may contain embedded line breaks.
    """
    prefixed_record = F.concat_ws(
        ":", "line_id", F.url_encode(F.coalesce("file_name", F.lit(""))), "line_text"
    )
    records_df.filter("line_text IS NOT NULL").select(prefixed_record).write.text(
        path, lineSep=_RECORD_DELIMITER
    )


def read_numbered_records(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id``, ``file_name`` and ``line_text`` from files written by :func:`write_numbered_records`."""
    parts = F.split("value", ":", 3)
    return spark.read.text(
        path, lineSep=_RECORD_DELIMITER, recursiveFileLookup=True
    ).select(
        parts[0].cast("bigint").alias("line_id"),
        F.url_decode(parts[1]).alias("file_name"),
        parts[2].alias("line_text"),
    )


def parse_lines(lines_df: DataFrame, schema: str, separator: str) -> DataFrame:
    """Parse ``line_text`` into the columns of ``schema`` and add a ``problem`` column.

    Empty lines and header rows (detected by their first field) are skipped at any position. Fields may be
    double-quoted, with inner quotes doubled, and an empty field is null. Nothing is trimmed. ``problem`` is
    ``field_count`` for a wrong number of fields or an unterminated quote, ``bad_number`` for a malformed or
    out-of-range number, or null for a valid line. All parsed columns are null for an invalid line.
    """
    if len(separator) != 1 or separator.isalnum() or separator == '"':
        raise ValueError(
            f"The separator must be one character other than a letter, digit or quote: {separator!r}."
        )
    fields = StructType.fromDDL(schema)
    split_df = lines_df.filter("line_text <> ''").withColumn(
        "_split", _split(F.col("line_text"), separator)
    )
    records_df = compute_once(split_df, "_texts", F.col("_split")).filter(
        ~F.get("_texts", 0).rlike(rf"(?i)\A\Q{fields[0].name}\E\z").eqNullSafe(True)
    )

    raw_values = [F.get("_texts", position) for position in range(len(fields))]
    numeric_fields = [
        (text, field)
        for text, field in zip(raw_values, fields)
        if not isinstance(field.dataType, StringType)
    ]
    numeric_pattern = " ".join(
        f"(?:{_get_numeric_pattern(field.dataType)})?" for _, field in numeric_fields
    )
    has_valid_format = F.concat_ws(" ", *[text for text, _ in numeric_fields]).rlike(
        rf"\A{numeric_pattern}\z"
    )
    out_of_range = [
        (text != "") & F.isnull(F.col("_values")[field.name])
        for text, field in numeric_fields
    ]
    has_unterminated_quote = F.isnull(F.try_element_at("_texts", F.lit(-1)))
    problem = F.when(
        (F.array_size("_texts") != len(fields)) | has_unterminated_quote, "field_count"
    ).when(~has_valid_format | any_of(out_of_range), "bad_number")

    typed_values = [
        _typed(text, field.dataType).alias(field.name)
        for text, field in zip(raw_values, fields)
    ]
    validated_df = compute_once(
        compute_once(records_df, "_values", F.struct(*typed_values)), "problem", problem
    )
    parsed_df = validated_df.withColumn(
        "_values", F.when(F.isnull("problem"), F.col("_values"))
    )
    return parsed_df.select(*lines_df.columns, "problem", "_values.*")


def _split(line: Column, separator: str) -> Column:
    """Split a line into unquoted fields. An unterminated quoted field consumes the rest of the line and is null."""
    escaped_sep = f"\\{separator}"
    quoted_pattern = r'"((?:[^"]++|"")*+)"'
    token_pattern = (
        rf'(?:{quoted_pattern}|(?!"))[^{escaped_sep}]*+{escaped_sep}|(?s:.+)'
    )
    tokens = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(token_pattern), 0
    )

    def unquote(token: Column) -> Column:
        text = F.left(token, F.length(token) - 1)
        closed_quote_pattern = rf"(?s)\A{quoted_pattern}(.*)"
        quoted_text, suffix = (
            F.regexp_extract(text, closed_quote_pattern, group) for group in (1, 2)
        )
        unescaped = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
        return F.when(~token.startswith('"'), text).when(
            text.rlike(closed_quote_pattern), unescaped
        )

    return F.when(line.contains('"'), F.transform(tokens, unquote)).otherwise(
        F.split(line, escaped_sep)
    )


def _get_numeric_pattern(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return _INTEGER_PATTERN
    if isinstance(data_type, FractionalType):
        return _FLOAT_PATTERN
    raise ValueError(
        f"Only text and number fields can be parsed, not {data_type.simpleString()}."
    )


def _typed(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is empty, unparseable or out of range."""
    # A failed cast throws internally, which is slow, so skip the cast for empty fields.
    value = F.when(text != "", text.try_cast(data_type))
    return (
        F.when(is_finite(value), value)
        if isinstance(data_type, FractionalType)
        else value
    )
