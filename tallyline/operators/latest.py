"""Deduplicate to one row per key.

These operators use aggregations rather than windows: with partial aggregation, even a key that holds most
of the table shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Return each key's last row by ``order_cols`` (nulls first). ``count_col`` adds the key's row count."""
    return _select_row_per_key(F.max_by, df, keys, order_cols, count_col)


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Return each key's first row by ``order_cols`` (nulls first). ``count_col`` adds the key's row count."""
    return _select_row_per_key(F.min_by, df, keys, order_cols, count_col)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    count_col: str | None,
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_cols)).alias("_picked"),
        F.count("*").alias("_rows"),
    )
    extra_cols = [F.col("_rows").alias(count_col)] if count_col else []
    return deduplicated.select(*keys, "_picked.*", "_rows").select(
        *df.columns, *extra_cols
    )
