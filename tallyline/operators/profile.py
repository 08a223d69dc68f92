"""Exact per-column statistics.

Tables are unpivoted to one row per cell and counted by column and value. Partial aggregation combines equal
values before the shuffle, and a single shuffle covers any number of columns and tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyline.functions.text import canonicalize_column, comparable, quoted
from tallyline.operators.frames import any_of, alias_columns, total, union_all

_VALUE_PREFIX = "value_"


def unpivot_typed_cells(
    df: DataFrame, columns: Mapping[int, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the numbered ``columns`` to ``keep``, ``column_no`` and one value column per data type.

    Each row uses only one value column. This is much cheaper to group than column names and string values.
    The table is scanned once, regardless of the number of types.
    """
    types = {column: df.schema[column].dataType for column in columns.values()}
    null_defaults = {
        _value_column(data_type): F.lit(None) for data_type in types.values()
    }

    def build_cell(column_no: int, column: str) -> Column:
        typed_value = {
            _value_column(types[column]): comparable(
                F.expr(quoted(column)), types[column]
            )
        }
        return F.struct(
            F.lit(column_no).alias("column_no"),
            *alias_columns(null_defaults | typed_value),
        )

    return df.select(*keep, F.inline(F.array(*starmap(build_cell, columns.items()))))


def value_columns(cells: DataFrame) -> list[str]:
    """Return the names of the value columns produced by :func:`unpivot_typed_cells`."""
    return [column for column in cells.columns if column.startswith(_VALUE_PREFIX)]


def has_value(cells: DataFrame) -> Column:
    """Check whether a cell from :func:`unpivot_typed_cells` is non-null."""
    return any_of(map(F.isnotnull, value_columns(cells)))


def value_text(cells: DataFrame) -> Column:
    """Return the canonical text of a cell from :func:`unpivot_typed_cells`."""
    return F.coalesce(
        *[canonicalize_column(cells, column) for column in value_columns(cells)]
    )


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows (``n``) by ``table_name``, ``column_name`` and the value columns of :func:`unpivot_typed_cells`.

    Every column also gets a placeholder row with ``n = 0``, so it appears even if its table is empty.
    """
    table_columns: list[tuple[str, str]] = []
    unpivoted_dfs = []
    for name, df in tables.items():
        unpivoted_dfs.append(
            unpivot_typed_cells(
                df, dict(enumerate(df.columns, start=len(table_columns)))
            )
        )
        table_columns += [(name, column) for column in df.columns]
    cells = union_all(unpivoted_dfs, fill_missing=True)

    counts = cells.groupBy(*cells.columns).agg(F.count("*").alias("n"))
    placeholders = cells.sparkSession.range(0, len(table_columns), 1, 1).selectExpr(
        "int(id) AS column_no", "0L AS n"
    )
    table_names, column_names = (
        F.get(F.lit(list(names)), "column_no") for names in zip(*table_columns)
    )
    return counts.unionByName(placeholders, allowMissingColumns=True).select(
        table_names.alias("table_name"),
        column_names.alias("column_name"),
        *value_columns(cells),
        "n",
    )


def text_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table's columns as text: null and blank counts, cardinality, maximum length and top value.

    A blank value is empty or contains only spaces. Ties for the most frequent value go to the one that sorts first.
    """
    counts = value_counts(tables)
    text, n = F.col("text"), F.col("n")
    return (
        counts.withColumn("text", value_text(counts))
        .groupBy("table_name", "column_name")
        .agg(
            total(n).alias("n_rows"),
            total(F.when(text.isNull(), n)).alias("n_nulls"),
            total(F.when(F.trim(text) == "", n)).alias("n_blank"),
            F.count(text).alias("n_distinct"),
            F.max(F.length(text)).alias("max_length"),
            F.min_by(text, F.when(text.isNotNull(), F.struct(-n, text))).alias(
                "top_value"
            ),
            F.zeroifnull(F.max(F.when(text.isNotNull(), n))).alias("top_count"),
        )
    )


def _value_column(data_type: DataType) -> str:
    return (
        _VALUE_PREFIX
        + hashlib.sha256(data_type.simpleString().encode()).hexdigest()[:12]
    )
