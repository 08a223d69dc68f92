"""Run Arrow functions on size-bounded batches in Spark's Python workers."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

import tallyline
from tallyline.llm.support.ragged import run_offsets, slice_by_weight
from tallyline.session import get_parallelism
from tallyline.sources import storage
from tallyline.sources.scratch import get_shared_dir

# Bytes of text a worker processes at once, small enough for its arrays to stay in the CPU cache.
MAX_BATCH_BYTES = 1 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches, then project and cast the resulting tables to ``schema``."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in func(batches):
            yield from table.select(arrow_schema.names).cast(arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.Table],
    schema: str,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch produced by :func:`split_batches`. ``df`` must have a ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, split_batches(batches, max_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.Table],
    schema: str,
    batch_rows: int,
) -> DataFrame:
    """Apply ``func`` to rows grouped by an integer ``key``. The caller must bound the group size.

    Small groups are batched together, ordered by key, up to ``batch_rows`` rows in total, so that millions of
    groups need only a few calls.
    """
    sorted_df = df.repartition(
        get_parallelism(df.sparkSession), key
    ).sortWithinPartitions(key)
    return map_partitions(
        sorted_df,
        lambda batches: map(func, _rebatch_by_group(batches, key, batch_rows)),
        schema,
    )


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to a text column and any further columns in size-bounded batches."""
    ship_library(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def run(*columns: pa.Array) -> pa.Array:
        chunks = [
            func(*(column[span] for column in columns))
            for span in _slice_by_bytes(columns[0], MAX_BATCH_BYTES)
        ]
        return pa.chunked_array(
            [chunk.cast(arrow_type) for chunk in chunks], arrow_type
        ).combine_chunks()

    # Mark the UDF nondeterministic so Catalyst does not evaluate it again for a filter on its result.
    return F.arrow_udf(run, spark_type).asNondeterministic()


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``max_bytes`` of ``text``. A longer text gets its own batch."""
    for batch in batches:
        yield from (batch[span] for span in _slice_by_bytes(batch["text"], max_bytes))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like :func:`split_batches`, but also merge consecutive small batches, such as those of short texts."""
    buffer: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for batch in batches:
        if buffer and buffered_bytes + batch.nbytes > max_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        if batch.nbytes > max_bytes:
            yield from split_batches([batch], max_bytes)
        elif len(batch):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def tune_allocator() -> None:
    """Let a worker retain up to 60 MB of freed memory, so the OS does not have to zero new pages on every call.

    glibc malloc retains twice the size of the largest freed allocation, counting allocations up to 32 MB. This
    array is never written to, so it uses no physical memory itself.
    """
    np.empty(30 << 20, np.uint8)


def ship_library(spark: SparkSession) -> None:
    """Send this library to the Python workers, once per application, so that it need not be installed there."""
    context = spark.sparkContext
    if context in _shipped_contexts:
        return
    package_dir = Path(tallyline.__file__).parent
    # If the library was imported from an archive, it was submitted with the job and is already on the workers.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        temp_dir = storage.TempDirectory(spark, get_shared_dir(spark), "code")
        path = storage.join(temp_dir.path, "tallyline-code.zip")
        temp_dir.write(path, buffer.getvalue())
        context.addPyFile(path)
    _shipped_contexts.add(context)


def _slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, batch_rows: int
) -> Iterator[pa.RecordBatch]:
    def split_at_groups(
        rows: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        return (
            rows[bounds[span.start] : bounds[span.stop]]
            for span in slice_by_weight(np.diff(bounds), batch_rows)
        )

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(map(len, buffer)) >= batch_rows:
            rows = pa.concat_batches(buffer)
            group_starts = run_offsets(rows[key].to_numpy())[:-1]
            yield from split_at_groups(rows, group_starts)
            buffer = [rows[group_starts[-1] :]]
        buffer.append(batch)
    if buffer:
        rows = pa.concat_batches(buffer)
        yield from split_at_groups(rows, run_offsets(rows[key].to_numpy()))
