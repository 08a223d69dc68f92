"""Skew-aware and null-safe equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyline.functions.text import is_collated
from tallyline.operators.frames import sample_for_skew, total
from tallyline.operators.key_filter import KeyBloomFilter
from tallyline.sources import storage

# Maximum size of a broadcast table on disk, and in memory once decoded.
BROADCAST_BYTES = 16 * 1024 * 1024
BROADCAST_MEMORY = 96 * 1024 * 1024
_ROW_OVERHEAD = 48
# Distinct fixed-width rows compress poorly, so such tables skip the in-memory size check up to this size.
_UNMEASURED_BYTES = 1024 * 1024
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)
# A key that appears this many times in the skew sample has about half as many rows as an average task.
_HOT_FROM = 8


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    sample_from: DataFrame | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup table with one row per key (inner, left, semi or anti).

    ``table`` must be a stored table, optionally filtered or projected. It is broadcast if it passes
    :func:`fits_broadcast`. Otherwise only its rows for the hot keys in a sample of ``rows`` are broadcast, so the
    sample size bounds the broadcast. Rows with hot keys avoid the shuffle, and the rest use a shuffle join.
    If ``rows`` is expensive to compute, pass a cheaper DataFrame with similar keys as ``sample_from``.

    Set ``sparse`` when most rows have no match. Nearly all unmatched rows then avoid the shuffle too, provided
    that a :class:`KeyBloomFilter` of the table fits in ``BROADCAST_MEMORY``. The result is the same either way.
    """

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        joined = (
            null_safe_join(left, right, keys, how)
            if nulls_match
            else left.join(right, list(keys), how)
        )
        return joined.select(
            *rows.columns,
            *[column for column in joined.columns if column not in rows.columns],
        )

    if fits_broadcast(table):
        return join(rows, F.broadcast(table))

    # Rows are routed by hash. Equal numbers need a common type to hash equally; equal collated strings may not at all.
    key_schema = rows.select(*keys).union(table.select(*keys)).schema
    if is_collated(key_schema):
        return join(rows, table)
    key_hash = F.xxhash64(*[F.col(key.name).cast(key.dataType) for key in key_schema])
    hot_hashes = _find_hot_key_hashes(
        rows if sample_from is None else sample_from, key_hash
    )
    is_hot = key_hash.isin(hot_hashes)
    if sparse and (
        bloom_filter := KeyBloomFilter.of(table, key_hash, BROADCAST_MEMORY)
    ):
        shuffle_join_rows, broadcast_join_rows = bloom_filter.split(rows, among=~is_hot)
    elif hot_hashes:
        shuffle_join_rows = rows.filter(~is_hot)
        broadcast_join_rows = rows.filter(is_hot)
    else:
        return join(rows, table)
    return join(shuffle_join_rows, table).unionByName(
        join(broadcast_join_rows, F.broadcast(table.filter(is_hot)))
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check that a stored table is small both on disk and as JSON, since compression can hide its real size."""
    if not storage.is_within_file_limits(table, BROADCAST_BYTES):
        return False
    if _has_fixed_width(table.schema) and storage.is_within_file_limits(
        table, _UNMEASURED_BYTES
    ):
        return True
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD
    return table.select(total(row_bytes)).first()[0] <= BROADCAST_MEMORY


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` columns using null-safe equality (inner, left, semi or anti)."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.equal_null(key, alias) for key, alias in right_aliases.items()]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _find_hot_key_hashes(rows: DataFrame, key_hash: Column) -> list[int]:
    counts = (
        sample_for_skew(rows.select(key_hash.alias("key_hash")))
        .groupBy("key_hash")
        .count()
    )
    return [
        row.key_hash for row in counts.filter(F.col("count") >= _HOT_FROM).collect()
    ]


def _has_fixed_width(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_has_fixed_width(field.dataType) for field in data_type)
    return isinstance(data_type, _FIXED_WIDTH)
