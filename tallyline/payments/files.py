"""CSV I/O for payment files: read deliveries from an inbox and replay archived files into it.

There are no multiline records, so large files are splittable and can be read in parallel.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.feeds.inbox import Delivery, read_deliveries
from tallyline.operators.frames import alias_columns
from tallyline.operators.joins import lookup
from tallyline.sources.scratch import materialize
from tallyline.sources.tables import create_literal_df

FIELDS = {
    "line_id": "bigint",
    "payment_id": "bigint",
    "customer_id": "bigint",
    "amount": "string",
    "paid_at": "string",
}

_HEADER_PATTERN = rf"(?i)\A{','.join(FIELDS)}\z"
_PORTABLE_NAME_PATTERN = r"\A\p{Print}{0,64}\z"
_ESCAPE_SEQUENCES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}
_FILE_LISTING_SCHEMA = "_number bigint, file_id bigint, file_name string, arrived_at timestamp_ntz, is_unreadable boolean"


def read_files(
    spark: SparkSession, deliveries: Sequence[Delivery], file_name: str
) -> tuple[DataFrame, DataFrame]:
    """Return the file listing for a batch of deliveries and the lines of readable files named ``file_name``.

    ``file_id`` is the sender-provided ID if it is unique within the batch, otherwise the delivery number.
    Lines contain ``file_id``, the CSV fields and, for records that do not match the schema, ``unreadable_text``.
    They are materialized so the CSV is parsed once and in full, and column pruning cannot hide a malformed field.
    """
    columns = {**FIELDS, "unreadable_text": "string"}
    reader = spark.read.schema(", ".join(map(" ".join, columns.items()))).options(
        escape='"',
        # Use a null marker absent from the data, so only unquoted empty fields are null and "" is an empty string.
        nullValue="\0",
        columnNameOfCorruptRecord="unreadable_text",
    )
    matching_deliveries = [
        delivery for delivery in deliveries if delivery.file_name == file_name
    ]
    records, unreadable = read_deliveries(
        spark, reader, matching_deliveries, lambda df: materialize(df.drop("_place"))
    )

    id_counts = Counter(
        delivery.stated_id for delivery in deliveries if delivery.stated_id is not None
    )
    file_rows = []
    for delivery in deliveries:
        file_id = (
            delivery.stated_id
            if id_counts[delivery.stated_id] == 1
            else delivery.number
        )
        file_rows.append(
            (
                delivery.number,
                file_id,
                delivery.file_name,
                delivery.arrived_at,
                delivery in unreadable,
            )
        )
    files = create_literal_df(spark, file_rows, _FILE_LISTING_SCHEMA)
    is_header = (
        F.replace("unreadable_text", F.lit('"')).rlike(_HEADER_PATTERN).eqNullSafe(True)
    )
    lines = (
        records.filter(~is_header)
        .join(F.broadcast(files), "_number")
        .select("file_id", *columns)
    )
    return files.drop("_number"), lines


def replay_files(files: DataFrame, lines: DataFrame, inbox: str) -> None:
    """Replay archived files and their lines into an inbox, which must not be watched during the write.

    File names that are not portable across file systems are replaced by their hash.
    """
    arrived_at = F.translate(F.col("arrived_at").cast("string"), " -:", "T")
    timestamp = F.rpad(
        F.when(arrived_at.contains("."), arrived_at).otherwise(
            F.concat(arrived_at, F.lit("."))
        ),
        22,
        "0",
    )
    safe_name = F.when(
        F.col("file_name").rlike(_PORTABLE_NAME_PATTERN), F.col("file_name")
    ).otherwise(F.md5("file_name"))
    # Partition by week to keep the inbox's directory listings short.
    partition_columns = {
        "week": F.trunc(F.col("arrived_at").cast("date"), "week"),
        "delivery": F.concat_ws("_", timestamp, "file_id", safe_name),
    }
    file_partitions = files.select("file_id", *alias_columns(partition_columns))

    headers = file_partitions.select(
        *partition_columns, *[F.lit(name).alias(name) for name in FIELDS]
    )
    records = lookup(lines, file_partitions, ["file_id"]).select(
        *partition_columns, *map(_serialize_field, FIELDS)
    )
    # Rebalance so each small delivery is written as one part file and large ones are split into several.
    rebalanced = headers.unionByName(records).hint("rebalance", "delivery")
    rebalanced.sortWithinPartitions(
        *partition_columns, F.col("line_id") != "line_id"
    ).write.partitionBy(*partition_columns).csv(
        inbox,
        mode="append",
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _serialize_field(name: str) -> Column:
    """Serialize a field for CSV, escaping line breaks and NUL characters. Malformed values remain malformed."""
    text = F.col(name).cast("string")
    if FIELDS[name] == "string":
        for character, escape_sequence in _ESCAPE_SEQUENCES.items():
            text = F.replace(text, F.lit(character), F.lit(escape_sequence))
    return text.alias(name)
