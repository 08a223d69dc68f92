"""Readers and writers for API responses landed as JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.calendar import as_utc

RESPONSE_SCHEMA = "response_id bigint, fetched_at timestamp_ntz, status_code int, response_body string"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files with one API response per line, keeping the body as a string.

    A malformed body is preserved as data, but a malformed line indicates a corrupt file and fails the read.
    """
    return (
        spark.read.schema(RESPONSE_SCHEMA)
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(path)
    )


def write_responses(responses_df: DataFrame, path: str) -> None:
    """Write API responses in the format expected by :func:`read_responses`, e.g. to replay an archive."""
    responses_df.write.options(**_JSON_OPTIONS).json(path)


def read_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each contain only the body of one successful response, such as ``users-17.json``.

    The last number in the file name becomes ``response_id``, which orders the responses. The file's
    modification time becomes ``fetched_at``.
    """
    file_name = F.col("_metadata.file_name")
    response_id = F.regexp_extract(file_name, r"([0-9]+)[^0-9]*\z", 1).try_cast(
        "bigint"
    )
    return spark.read.text(path, wholetext=True).select(
        F.coalesce(
            response_id,
            F.raise_error(F.concat(F.lit("No answer number in the name "), file_name)),
        ).alias("response_id"),
        as_utc(F.col("_metadata.file_modification_time")).alias("fetched_at"),
        F.lit(200).alias("status_code"),
        F.col("value").alias("response_body"),
    )
