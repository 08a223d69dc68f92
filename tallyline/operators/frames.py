"""DataFrame and Column helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.session import get_parallelism

MAX_SAMPLE_ROWS = 100_000
_SAMPLE_ROWS_PER_TASK = 16
_COPIES_PER_TASK = 100_000


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its mapping key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, ignoring nulls. Evaluates to true if there are none."""
    return F.least(F.lit(True), F.lit(True), *conditions)


def any_of(conditions: Iterable[Column | str]) -> Column:
    """Combine conditions with OR, ignoring nulls. Evaluates to false if there are none."""
    return F.greatest(F.lit(False), F.lit(False), *conditions)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters read it instead of recomputing it.

    Catalyst's predicate pushdown moves a filter below a projection by inlining the projected expression at
    every reference. It does not push a filter below the generator that produces its input.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def unpivot_cells(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Mapping[str | int, Column],
    label: str = "column_name",
) -> DataFrame:
    """Unpivot to long format: the ``id_cols``, each ``value_cols`` key as ``label``, and its ``value``.

    All ``value_cols`` must have the same data type.
    """
    long_df = df.select(
        *id_cols,
        F.posexplode(F.array(*value_cols.values())).alias("_position", "value"),
    )
    return long_df.select(
        *id_cols, F.get(F.lit(list(value_cols)), "_position").alias(label), "value"
    )


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Take a uniform sample for skew detection: a few rows per task, capped at ``MAX_SAMPLE_ROWS``."""
    sample_size = min(
        _SAMPLE_ROWS_PER_TASK * get_parallelism(df.sparkSession), MAX_SAMPLE_ROWS // 2
    )
    return df.sample(sample_size / max(df.count(), sample_size), seed=0).limit(
        MAX_SAMPLE_ROWS
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, splitting large counts across tasks. Counts must be positive."""
    count = F.col(count_col)
    chunk_starts = F.sequence(F.lit(0), count - 1, F.lit(_COPIES_PER_TASK))
    chunks = df.select("*", F.explode(chunk_starts).alias("_start"))
    repartitioned = chunks.repartition(
        get_parallelism(df.sparkSession), *chunks.columns
    )
    chunk_size = F.least(count - F.col("_start"), F.lit(_COPIES_PER_TASK))
    return repartitioned.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), chunk_size))
    ).drop(count_col, "_start", "_copy")
