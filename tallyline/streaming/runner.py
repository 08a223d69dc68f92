"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tallyline.sources import storage
from tallyline.sources.scratch import scratch_scope

POLL_INTERVAL = "5 minutes"
_FILES_PER_BATCH = "10000"


def stream_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read a Parquet file, or a directory that receives new files, as a stream.

    If ``schema`` is omitted, it is inferred from the existing files. ``options`` are passed to Spark's file source.
    """
    parent_dir, separator, name = path.rstrip("/").rpartition("/")
    # The file stream source requires a directory unless the path is a glob pattern.
    pattern = (
        f"{storage.escape_glob(parent_dir)}{separator}{{{storage.escape_glob(name)}}}"
    )
    reader = spark.readStream.schema(
        schema or spark.read.parquet(path, recursiveFileLookup=True).schema
    )
    defaults = {"maxFilesPerTrigger": _FILES_PER_BATCH, **storage.FILE_STREAM_OPTIONS}
    return reader.options(**(defaults | options)).parquet(pattern)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    base_dir: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its ID, checkpointing under ``base_dir``.

    The query triggers every ``interval``. Without an interval, it processes the available input and stops.
    After a failure, Spark replays the last batch with the same ID, so ``process_batch`` must be idempotent.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_with_cleanup
    )
    writer = writer.option("checkpointLocation", storage.join(base_dir, "checkpoint"))
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
