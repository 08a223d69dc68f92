"""Locate differences between two copies of a table using checksums instead of a row-level join.

Each copy sums its value hashes per key range, in its own system if needed. Sums are independent of row order
and, unlike XOR, detect duplicate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import comparable, quoted


def range_checksums(
    df: DataFrame, key: str, columns: Sequence[str], width: int
) -> DataFrame:
    """Return ``range_no``, ``n_rows`` and per-column ``checksums`` for each range of ``width`` integer keys.

    Range 0 starts at key 0. Rows with a null key are grouped under a null ``range_no``.
    """
    range_no = F.expr(f"{quoted(key)} div {width} - int({quoted(key)} % {width} < 0)")
    checksums = []
    for column in columns:
        value = comparable(F.col(quoted(column)), df.schema[column].dataType)
        checksums.append(F.sum(F.xxhash64(quoted(key), value).cast("decimal(19,0)")))
    return df.groupBy(range_no.alias("range_no")).agg(
        F.count("*").alias("n_rows"), F.array(*checksums).alias("checksums")
    )


def find_mismatched_ranges(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare two :func:`range_checksums` results and return the mismatched ranges with their ``differing_columns``.

    A column differs unless both copies have the same key-value pairs with the same counts.
    """
    union_df = left.toDF("range_no", "n_left", "left").unionByName(
        right.toDF("range_no", "n_right", "right"), True
    )
    merged_df = union_df.groupBy("range_no").agg(
        *[F.max(column).alias(column) for column in union_df.columns[1:]]
    )
    differing_columns = [
        F.when(~F.equal_null(F.get("left", i), F.get("right", i)), name)
        for i, name in enumerate(columns)
    ]
    return merged_df.filter(~F.equal_null("left", "right")).select(
        "range_no",
        F.zeroifnull("n_left").alias("n_left"),
        F.zeroifnull("n_right").alias("n_right"),
        F.concat_ws(",", *differing_columns).alias("differing_columns"),
    )
