"""Compare two copies of a table using per-key counts, without joining their rows.

The two sides are unioned and aggregated. Partial aggregation keeps the cost linear in the row count, even for
hot keys and keys that are duplicated on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.frames import all_of, total
from tallyline.operators.ordered import collapse_runs
from tallyline.operators.reconcile import (
    CONSISTENT,
    INCONSISTENT,
    OK,
    OVERALL,
    VERDICT_OF,
    SideLabels,
)


def union_sides(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Union both sides, adding ``n_left`` and ``n_right`` indicators: 1 for the row's own side, otherwise 0."""
    return (
        left.select(*columns)
        .selectExpr("*", "1L AS n_left", "0L AS n_right")
        .unionByName(
            right.select(*columns).selectExpr("*", "0L AS n_left", "1L AS n_right")
        )
    )


def sum_side_counts(unioned: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Sum ``n_left`` and ``n_right`` per group."""
    return unioned.groupBy(*group_cols).agg(
        F.sum("n_left").alias("n_left"), F.sum("n_right").alias("n_right")
    )


def result_size(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return one row with a reconciliation's output row count (``n_rows``) and distinct non-null keys (``n_keys``)."""
    per_key = sum_side_counts(union_sides(left, right, [key]), key)
    return per_key.agg(
        total(_result_row_count(key)).alias("n_rows"), F.count(key).alias("n_keys")
    )


def duplicate_key_stats(
    left: DataFrame, right: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Count the input rows, distinct variants and result rows of each key that is duplicated on either side."""
    keyed_rows = union_sides(left, right, [key, *columns]).filter(F.isnotnull(key))
    return (
        sum_side_counts(keyed_rows, key, *columns)
        .groupBy(key)
        .agg(
            F.sum("n_left").alias("n_left"),
            F.sum("n_right").alias("n_right"),
            F.count_if(F.col("n_left") > 0).alias("variants_left"),
            F.count_if(F.col("n_right") > 0).alias("variants_right"),
        )
        .filter("n_left > 1 OR n_right > 1")
        .withColumn("n_result_rows", _result_row_count(key))
    )


def content_counts(unioned: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Count each side's rows per key and ``content``. Rows with any null never match, and get a null ``content``."""
    is_complete = all_of(map(F.isnotnull, columns))
    return sum_side_counts(
        unioned, key, F.when(is_complete, F.struct(*columns)).alias("content")
    )


def key_status(counts: DataFrame, key: str, sides: SideLabels) -> DataFrame:
    """Derive each key's verdict and its consistent and inconsistent result row counts from :func:`content_counts`."""
    n_matching = F.when(
        F.isnotnull(key) & F.isnotnull("content"), F.col("n_left") * F.col("n_right")
    )
    per_key = counts.groupBy(key).agg(
        F.sum("n_left").alias("n_left"),
        F.sum("n_right").alias("n_right"),
        total(n_matching).alias("n_consistent"),
    )
    return per_key.select(
        key,
        _presence_verdict(key, sides),
        "n_left",
        "n_right",
        "n_consistent",
        (_result_row_count(key) - F.col("n_consistent")).alias("n_inconsistent"),
    )


def verdict_totals(status: DataFrame) -> DataFrame:
    """Aggregate :func:`key_status` output into a result row count (``qtd``) per overall verdict, omitting zeros."""
    totals = status.agg(
        F.sum("n_consistent").alias(CONSISTENT),
        F.sum("n_inconsistent").alias(INCONSISTENT),
    )
    return (
        totals.unpivot([], [CONSISTENT, INCONSISTENT], OVERALL, "qtd")
        .filter("qtd > 0")
        .orderBy(OVERALL)
    )


def missing_key_ranges(
    left: DataFrame, right: DataFrame, key: str, sides: SideLabels
) -> DataFrame:
    """Group the keys missing from one side into ranges that are consecutive in the sorted keys of both sides.

    Returns ``first_key``, ``last_key``, the key's verdict and ``n_keys``.
    """
    verdict_col = VERDICT_OF.format(key)
    keys = union_sides(left, right, [key]).filter(F.isnotnull(key))
    key_verdicts = sum_side_counts(keys, key).select(key, _presence_verdict(key, sides))
    runs = collapse_runs(key_verdicts, [], key, [verdict_col], sample_from=keys).filter(
        F.col(verdict_col) != OK
    )
    return runs.select(key, "run_end", verdict_col, "run_length").toDF(
        "first_key", "last_key", verdict_col, "n_keys"
    )


def missing_keys_by_day(
    source: DataFrame,
    target: DataFrame,
    key: str,
    updated_at_col: str,
    loaded_at_col: str,
) -> DataFrame:
    """Count source keys missing from the target by last update date, and how many are newer than its last load."""
    source_keys = source.select(
        key, F.col(updated_at_col).alias("updated_at"), F.lit(False).alias("is_copy")
    )
    target_keys = target.select(key, F.lit(True).alias("is_copy"))
    per_key = (
        source_keys.unionByName(target_keys, allowMissingColumns=True)
        .filter(F.isnotnull(key))
        .groupBy(key)
        .agg(
            F.max("updated_at").alias("updated_at"),
            F.every("is_copy").alias("is_extra"),
            F.some("is_copy").alias("is_copied"),
        )
        .filter("NOT is_extra")
    )
    last_load = target.agg(F.max(loaded_at_col)).scalar()
    is_missing = ~F.col("is_copied")
    return (
        per_key.withColumn("is_newer", F.col("updated_at") > last_load)
        .groupBy(F.col("updated_at").cast("date").alias("updated_date"))
        .agg(
            F.count("*").alias("n_keys"),
            F.count_if(is_missing).alias("n_missing"),
            F.count_if(is_missing & F.col("is_newer")).alias("n_after_last_load"),
        )
        .withColumn("n_unexplained", F.col("n_missing") - F.col("n_after_last_load"))
    )


def _result_row_count(key: str) -> Column:
    is_matched = F.isnotnull(key) & F.expr("n_left > 0 AND n_right > 0")
    return F.when(is_matched, F.expr("n_left * n_right")).otherwise(
        F.expr("n_left + n_right")
    )


def _presence_verdict(key: str, sides: SideLabels) -> Column:
    only_right, only_left = (
        F.isnotnull(key) & (F.col(count_col) == 0)
        for count_col in ("n_left", "n_right")
    )
    return sides.presence(only_right, only_left).alias(VERDICT_OF.format(key))
