"""Crash-safe tables that are written one batch at a time.

Plain Parquet has no transactions, so each batch is written to its own numbered directory and is
committed only once Spark writes the ``_SUCCESS`` marker. Reusing a batch ID overwrites that batch,
which makes retries idempotent. Each table expects one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyline.functions.text import quoted
from tallyline.sources import storage

_PREFIX = "batch="


def to_struct_type(schema: str | StructType) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


@dataclass(frozen=True)
class BatchTable:
    """An append-only table of numbered batches."""

    spark: SparkSession
    folder: str
    schema: str | StructType

    def batches(self, before: int | None = None) -> list[int]:
        """List committed batch IDs in ascending order, optionally only those below ``before``."""
        dir_names = storage.Files(self.spark, self.folder).finished_subfolders(
            self.folder
        )
        batch_ids = (
            int(name.removeprefix(_PREFIX))
            for name in dir_names
            if name.startswith(_PREFIX)
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def has(self, batch_id: int) -> bool:
        """Check whether a batch is committed. Unlike a directory listing, this takes constant time."""
        return storage.Files(self.spark, self.folder).exists(
            storage.join(self._path(batch_id), "_SUCCESS")
        )

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write or overwrite one batch using the table's columns from ``df``, and return the written rows."""
        df.select(*map(quoted, to_struct_type(self.schema).names)).write.mode(
            "overwrite"
        ).parquet(self._path(batch_id))
        return self.read([batch_id])

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = [
            self._path(batch_id)
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df if paths else df.limit(0)

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the last committed batch, for tables in which each batch is a full snapshot."""
        return self.read(
            [before - 1]
            if before and self.has(before - 1)
            else self.batches(before)[-1:]
        )

    def _path(self, batch_id: int) -> str:
        return storage.join(self.folder, f"{_PREFIX}{batch_id}")
