"""Building blocks for data quality checks on tables with primary and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.ratios import rounded_percent
from tallyline.operators.frames import total, union_all
from tallyline.operators.keys import sum_side_counts, union_sides


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count (``qtd``) for each ``table_name``."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("qtd"))
        for name, df in tables.items()
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur more than once, with their row counts (``qtd``)."""
    return df.groupBy(key).agg(F.count("*").alias("qtd")).filter("qtd > 1")


def missing_children(
    parent_df: DataFrame, key: str, child_df: DataFrame, foreign_key: str
) -> DataFrame:
    """Return the parent keys that no child row references, with their parent row counts (``qtd``)."""
    referenced_keys = child_df.select(F.col(foreign_key).alias(key)).dropna()
    key_counts = sum_side_counts(union_sides(parent_df, referenced_keys, [key]), key)
    return key_counts.filter("n_right = 0").select(key, F.col("n_left").alias("qtd"))


def distribution(df: DataFrame, column: str) -> DataFrame:
    """Return the row count (``qtd``) for each value of ``column``, including null, most frequent first."""
    return (
        df.groupBy(column).agg(F.count("*").alias("qtd")).orderBy(F.desc("qtd"), column)
    )


def rule_pass_rate(df: DataFrame, rule: Column, weight: Column) -> DataFrame:
    """Return the weighted row count (``qtd``) and percentage (``percentual``) by rule result (``atende``).

    A rule that evaluates to null counts as failed. A result with no rows is omitted.
    """
    totals = df.agg(
        total(F.when(rule, weight)).alias("meeting"), total(weight).alias("all_rows")
    )
    results = totals.selectExpr(
        "stack(2, true, meeting, false, all_rows - meeting) AS (atende, qtd)",
        "all_rows",
    )
    percent = rounded_percent(F.col("qtd"), F.col("all_rows")).cast("double")
    return results.filter("qtd > 0").select(
        "atende", "qtd", percent.alias("percentual")
    )


def key_violations(
    df: DataFrame, key: str, parent_keys: DataFrame | None = None
) -> DataFrame:
    """Return each key constraint ``violation``, with its ``key`` and row count (``n_rows``).

    A duplicate key is reported as ``repeated_row`` if its rows are identical, otherwise as ``conflicting_rows``.
    Null keys are reported as a single ``null_key``. If a single-column ``parent_keys`` DataFrame is given, a key
    missing from it is also reported as an ``orphan``.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("_rows"))
    keys = distinct_rows.select(
        F.col(key).alias("key"), "_rows", F.lit(parent_keys is None).alias("has_parent")
    )
    if parent_keys is not None:
        keys = keys.unionByName(
            parent_keys.toDF("key").withColumn("has_parent", F.lit(True)), True
        )
    key_stats = keys.groupBy("key").agg(
        F.sum("_rows").alias("n_rows"),
        F.count("_rows").alias("n_variants"),
        F.some("has_parent").alias("has_parent"),
    )
    primary_key_violation = (
        F.when(F.isnull("key"), "null_key")
        .when(F.col("n_variants") > 1, "conflicting_rows")
        .when(F.col("n_rows") > 1, "repeated_row")
    )
    foreign_key_violation = F.when(F.isnotnull("key") & ~F.col("has_parent"), "orphan")
    violations = F.explode(F.array(primary_key_violation, foreign_key_violation)).alias(
        "violation"
    )
    return (
        key_stats.filter("n_rows > 0")
        .select(violations, "key", "n_rows")
        .filter("violation IS NOT NULL")
    )
