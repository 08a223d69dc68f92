"""Report, column by column, whether any two tables contain the same data.

Columns are matched by name, case-insensitively. Unlike in a reconciliation, equality is null-safe. Values of
different types are compared as canonical text, so a type change alone is not a value mismatch.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from tallyline.functions.calendar import utc_instant
from tallyline.functions.text import canonical_text, comparable, quoted
from tallyline.operators.frames import alias_columns
from tallyline.operators.pairing import TILE_ROWS, Outcome, Pairing, is_one_of
from tallyline.operators.profile import has_value, value_counts
from tallyline.sources.tables import create_literal_df, read_table

# Report headings, in Portuguese, for mismatches in type, null count, distinct count, non-null count and values.
HEADINGS = {
    "type": "Tipo de dado",
    "nulls": "Valores nulos",
    "distinct": "Distintos",
    "count": "Contagem total",
}
DIVERGENCE_HEADING = "Divergências por PK"


@dataclass(frozen=True)
class KeyedTable:
    """One side of a comparison: its display name, DataFrame and key column."""

    name: str
    rows: DataFrame
    key: str

    @classmethod
    def open(cls, spark: SparkSession, location: str, key: str) -> KeyedTable:
        """Load the catalog table or Parquet path at ``location``."""
        return cls(location, read_table(spark, location), key)


def compare(
    source: KeyedTable, target: KeyedTable, as_of: datetime | None = None
) -> DataFrame:
    """Return a comparison report with one row per column of either table, passing columns first.

    It shows both types, null counts, distinct counts and non-null counts, the number of mismatched rows
    by key, a message listing the differences, and a final status. ``as_of`` defaults to the current time.
    """
    # Safe to broadcast: each of the three DataFrames has one row per column.
    metrics = (
        schema_drift(source.rows, target.rows)
        .join(
            F.broadcast(column_parity(source.rows, target.rows)), "column_name", "left"
        )
        .join(F.broadcast(key_divergence(source, target)), "column_name", "left")
        .fillna(0, "divergent")
    )
    messages = [
        _mismatch_message(heading, f"src_{metric}", f"tgt_{metric}")
        for metric, heading in HEADINGS.items()
    ]
    messages.append(
        F.when(
            F.col("divergent") > 0,
            F.concat(F.lit(f"{DIVERGENCE_HEADING}: "), "divergent"),
        )
    )
    report = metrics.select(
        utc_instant(as_of).alias("execution_time"),
        F.lit(source.name).alias("source_table"),
        F.lit(target.name).alias("target_table"),
        "*",
        F.concat_ws("; ", *messages).alias("validation_errors_list"),
    )
    status = F.expr(
        "if(type_status = 'OK' AND validation_errors_list = '', 'OK', 'ERROR')"
    )
    return report.withColumn("final_status", status).orderBy(
        F.desc("final_status"), "column_name"
    )


def schema_drift(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return both data types and a ``type_status`` for each column of either table. No rows are read."""
    source_types, target_types = (
        {name: field.dataType.simpleString() for name, field in _fields(df).items()}
        for df in (source, target)
    )
    columns = [
        (name, source_types.get(name), target_types.get(name))
        for name in source_types | target_types
    ]
    status = (
        F.when(F.isnull("src_type"), "MISSING_IN_SRC")
        .when(F.isnull("tgt_type"), "MISSING_IN_TGT")
        .when(F.col("src_type") != F.col("tgt_type"), "TYPE_MISMATCH")
        .otherwise("OK")
    )
    types_df = create_literal_df(
        source.sparkSession,
        columns,
        "column_name string, src_type string, tgt_type string",
    )
    return types_df.withColumn("type_status", status)


def column_parity(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return each table's null, distinct and non-null counts per column, or nulls where it lacks the column."""
    tables = {"src": source, "tgt": target}
    counts = value_counts({side: df.toDF(*_fields(df)) for side, df in tables.items()})
    is_non_null = has_value(counts).cast("bigint")
    n = F.col("n")
    metrics = {
        "nulls": (1 - is_non_null) * n,
        "distinct": is_non_null,
        "count": is_non_null * n,
    }
    aggregations = {
        f"{side}_{metric}": F.sum(F.when(F.col("table_name") == side, expr))
        for metric, expr in metrics.items()
        for side in ("src", "tgt")
    }
    return counts.groupBy("column_name").agg(*alias_columns(aggregations))


def key_divergence(
    source: KeyedTable, target: KeyedTable, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Count the ``divergent`` rows for each shared column, using a single join for all columns.

    Duplicate keys fan out in the join, and unmatched rows are compared against nulls.
    """
    source_fields = _fields(source.rows)
    target_fields = _fields(target.rows)
    shared_columns = [name for name in source_fields if name in target_fields]
    keys = (_key_field(source), _key_field(target))
    zero_counts = [(name, 0) for name in shared_columns]
    zero_counts_df = create_literal_df(
        source.rows.sparkSession, zero_counts, "column_name string, divergent bigint"
    )
    if not shared_columns:
        return zero_counts_df

    column_pairs = [
        _to_comparable_columns(*keys),
        *(
            _to_comparable_columns(source_fields[name], target_fields[name])
            for name in shared_columns
        ),
    ]
    positions = [str(position) for position in range(len(shared_columns))]
    left, right = (
        table.rows.select(*exprs).toDF("key", *positions)
        for table, exprs in zip((source, target), zip(*column_pairs))
    )
    counts = Pairing(left, right, "key", positions, tile_rows=tile_rows).outcome_counts(
        unmatched=True
    )
    is_mismatch = ~is_one_of(F.col("outcome"), [Outcome.EQUAL, Outcome.BOTH_NULL])
    name = F.get(F.lit(shared_columns), F.col("column_name").cast("int"))
    mismatch_counts = zero_counts_df.union(
        counts.filter(is_mismatch).select(name, "n_pairs")
    )
    return mismatch_counts.groupBy("column_name").agg(
        F.sum("divergent").alias("divergent")
    )


def _fields(df: DataFrame) -> dict[str, StructField]:
    fields = {field.name.lower(): field for field in df.schema}
    if len(fields) < len(df.schema):
        raise ValueError(
            f"Column names must differ by more than case: {', '.join(df.columns)}."
        )
    return fields


def _key_field(table: KeyedTable) -> StructField:
    field = _fields(table.rows).get(table.key.lower())
    if field is None:
        raise ValueError(f"{table.name} has no key column {table.key}.")
    return field


def _to_comparable_columns(source: StructField, target: StructField) -> list[Column]:
    """Return comparable expressions for both columns: native types where possible, otherwise canonical text."""
    fields = (source, target)
    same_type = source.dataType.simpleString() == target.dataType.simpleString()
    both_integers = all(isinstance(field.dataType, IntegralType) for field in fields)
    normalize = comparable if same_type or both_integers else canonical_text
    return [normalize(F.expr(quoted(field.name)), field.dataType) for field in fields]


def _mismatch_message(heading: str, source: str, target: str) -> Column:
    return F.when(
        F.col(source) != F.col(target),
        F.concat(F.lit(f"{heading}: "), source, F.lit(" vs "), target),
    )
