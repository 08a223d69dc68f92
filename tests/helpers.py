"""Test assertions and data builders."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows],
        to_arrow_schema(fields),
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows and their duplicate counts match, ignoring order. Doubles are compared with a tolerance."""
    left, right = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(left, right)
        if len(a) != len(b) or not all(map(_values_equal, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(left)} rows against {len(right)}; first mismatch: {mismatches[0]}"
    assert len(left) == len(
        right
    ), f"extra rows: {left[len(right) :][:3]}, missing rows: {right[len(left) :][:3]}"


def run_sql(data_dir: Path, sql: str) -> list[tuple]:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return connection.sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: Path, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    sql_schema = run_sql(data_dir, f"DESCRIBE {sql}")
    assert result_df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in sql_schema
    ]
    assert_rows_equal(result_df, run_sql(data_dir, sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, including subqueries."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values and restore them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row: tuple) -> str:
    return repr(
        [
            float(f"{value:.9g}") + 0.0 if isinstance(value, float) else value
            for value in row
        ]
    )


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-13) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
