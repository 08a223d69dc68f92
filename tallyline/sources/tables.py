"""Read and write Parquet and catalog tables."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyline.session import run_concurrently
from tallyline.sources import storage

_BYTES_PER_SCAN_TASK = 8 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return storage.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet path or, if ``location`` has no slash, a table such as ``catalog.database.name``."""
    return spark.read.parquet(location) if "/" in location else spark.table(location)


def replace_table(df: DataFrame, location: str) -> DataFrame:
    """Create or overwrite a Parquet path or catalog table, and return the written data."""
    if "/" not in location:
        _save_as_table(df, location)
        return df.sparkSession.table(location)
    df.write.mode("overwrite").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def _save_as_table(df: DataFrame, name: str) -> None:
    """Overwrite a catalog table, using a sibling path if a failed write left orphaned files at its location."""
    try:
        df.write.mode("overwrite").saveAsTable(name)
    except SparkRuntimeException as error:
        if error.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        existing_location = error.getMessageParameters()["location"].strip("'")
        df.write.saveAsTable(name, path=f"{existing_location}-{uuid.uuid4().hex}")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan as a literal, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    payload = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        default=datetime.isoformat,
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(payload), ArrayType(struct_type)))
    )


def repartition_if_small(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Repartition ``df`` to the default parallelism if its input is too small for the scan to use every core.

    Useful before expensive per-row work such as JSON parsing. Large inputs are not shuffled. For a stream,
    pass the table that it reads as ``source``.
    """
    source = df if source is None else source
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = storage.is_within_file_limits(
        source, max_bytes=cores * _BYTES_PER_SCAN_TASK, max_files=cores - 1
    )
    return df.repartition(cores) if is_small else df


@dataclass(frozen=True)
class Layer:
    """A directory of Parquet tables accessed by name, such as the trusted layer."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return storage.join(self.folder, name)

    def names(self) -> list[str]:
        """Return the sorted names of the successfully written tables."""
        return sorted(
            storage.Files(self.spark, self.folder).finished_subfolders(self.folder)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.parquet(self.path(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a table, and return the written data."""
        return replace_table(df, self.path(name))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Create or overwrite independent tables concurrently, and return the written data by table name."""
        writes = {name: partial(self.replace, name, df) for name, df in tables.items()}
        return run_concurrently(self.spark, writes)
