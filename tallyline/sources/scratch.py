"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources import storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory configured by ``spark.checkpoint.dir``.

    If no checkpoint directory is set, a local session falls back to a temporary directory. On a cluster this
    raises instead, because a local temporary directory is not shared between executors.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a shared directory that lasts until the active :func:`scratch_scope`, or else the application, ends."""
    if scope_dir := _scope.get():
        return storage.join(scope_dir, f"{label}-{uuid.uuid4().hex}")
    return storage.TempDirectory(spark, get_shared_dir(spark), label).path


def create_scratch_database(spark: SparkSession, label: str) -> str:
    """Create a database in the session catalog, backed by :func:`create_scratch_dir`, and return its name."""
    name = f"{label}_{uuid.uuid4().hex}"
    location = (
        create_scratch_dir(spark, label).replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scratch directories on exit, so that they do not accumulate in a long-running job."""
    scope_dir = storage.TempDirectory(spark, get_shared_dir(spark), "scope")
    token = _scope.set(scope_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to a scratch table with the given Parquet ``options`` and read it back.

    Downstream reads benefit from column pruning, and broadcast join decisions use the table's actual size.
    """
    path = storage.join(create_scratch_dir(rows.sparkSession, "rows"), "table")
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint. Cheaper than a scratch table when the result is read in full."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()
