"""Summaries of a reconciliation table.

Each function accepts either the full output table or a weighted one, where each row represents ``n_pairs`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.frames import total
from tallyline.operators.reconcile import (
    ERROR_LIST,
    INCONSISTENT,
    ITEMIZED,
    OVERALL,
    VERDICT_OF,
    SideLabels,
    error_message,
)


def inconsistent_rows(df: DataFrame) -> DataFrame:
    """Return the rows that have at least one error."""
    return df.filter(F.col(OVERALL) == INCONSISTENT)


def rows_with_error(df: DataFrame, column: str, verdict: str) -> DataFrame:
    """Return the rows whose error list contains ``verdict`` for ``column``. Unmatched keys have no column errors."""
    return df.filter(F.array_contains(ERROR_LIST, error_message(column, verdict)))


def rows_and_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the row count (``qtd_linhas``) and distinct key count in one row. Duplicate keys widen the difference."""
    return _count(df, key).agg(
        total("qtd").alias("qtd_linhas"), F.count(key).alias(f"qtd_{key}")
    )


def verdict_counts(df: DataFrame) -> DataFrame:
    """Count rows (``qtd``) per overall verdict, with the consistent verdict first."""
    return _count(df, OVERALL).orderBy(OVERALL)


def scenario_counts(df: DataFrame) -> DataFrame:
    """Count rows per combination of errors, ordered by overall verdict and then by descending count."""
    return _count(df, OVERALL, ITEMIZED).orderBy(OVERALL, F.desc("qtd"), ITEMIZED)


def error_value_counts(
    df: DataFrame, column: str, verdict: str, sides: SideLabels
) -> DataFrame:
    """Count rows per value pair for the given error, ordered by descending count."""
    value_columns = sides.value_columns(column)
    error_rows = rows_with_error(df, column, verdict)
    return _count(error_rows, VERDICT_OF.format(column), *value_columns).orderBy(
        F.desc("qtd"), *value_columns
    )


def _count(df: DataFrame, *group_columns: str) -> DataFrame:
    row_count = F.sum("n_pairs") if "n_pairs" in df.columns else F.count("*")
    return df.groupBy(*group_columns).agg(row_count.alias("qtd"))
