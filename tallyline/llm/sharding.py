"""Seeded global shuffle of records into evenly sized shards.

This is a two-pass external shuffle. Records are partitioned by a seeded hash into buckets that fit in memory, then
each bucket is shuffled with Fisher-Yates and written. Concatenating the buckets gives a uniform permutation.
Each task handles a contiguous range of buckets, so bucket size determines neither the task count nor the file
count. All logic uses native Spark expressions, and each record is sent over the network once.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.support.tables import (
    index_range,
    let,
    exclusive_prefix_sum,
    store,
    unwrap,
    text_or_empty,
    nest_doc_columns,
)
from tallyline.operators.frames import total
from tallyline.operators.joins import lookup
from tallyline.session import get_parallelism

BUCKET_BYTES = 8 << 20
# Estimated memory overhead per record, excluding its text.
_RECORD_BYTES = 256
# Buckets share a task once there are more than a few per shuffle partition, up to _TASK_BYTES per task.
_TASKS_PER_PARTITION = 4
_TASK_BYTES = 512 << 20


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard row counts differ by at most one. The order depends on the rows, the seed and ``bucket_bytes``, but not on
    the cluster or input partitioning. Ids and texts may be null. Duplicate texts are distributed like any other rows.
    Rows with the same id and text are all retained; they share a bucket unless they would overflow it, in which case
    they are salted by their input position. A text larger than ``bucket_bytes`` just produces an oversized bucket.
    Output columns overwrite input columns of the same name, and empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    size = F.octet_length(text_or_empty()) + _RECORD_BYTES
    records, keys = _salt_skewed_keys(
        nest_doc_columns(docs, key=key, size=size), bucket_bytes
    )
    n_rows, n_bytes = keys.agg(F.count("*"), total("size")).first()
    n_buckets = max(math.ceil(n_bytes / bucket_bytes), 1)
    bucket = F.pmod("key", F.lit(n_buckets)).cast("int").alias("bucket")
    counts = keys.groupBy(bucket).count()
    buckets = store(
        exclusive_prefix_sum(counts, "bucket", "count").join(counts, "bucket")
    )

    max_tasks = max(
        _TASKS_PER_PARTITION * get_parallelism(docs.sparkSession),
        math.ceil(n_bytes / _TASK_BYTES),
    )
    repartition = partial(
        _repartition_by_bucket, n_buckets=n_buckets, most_tasks=max_tasks
    )
    # Rank each bucket by key before permuting it, so the result does not depend on the order records arrive in.
    rank = F.row_number().over(Window.partitionBy("task", "bucket").orderBy("key")) - 1
    ranked = repartition(records.select(bucket, "key", "doc")).withColumn("rank", rank)
    positions = _shuffle_positions(repartition(buckets), seed)
    positioned = ranked.join(positions.hint("shuffle_hash"), ["task", "bucket", "rank"])

    sharded = positioned.withColumn(
        "shard", F.expr(f"position * {n_shards} div {max(n_rows, 1)}")
    )
    slot = F.expr(f"position - (shard * {n_rows} + {n_shards - 1}) div {n_shards}")
    return unwrap(sharded, shard=F.col("shard").cast("int"), slot=slot)


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to a new directory and read it back.

    Each shard is a ``shard=N`` partition of Parquet files. Reading them in file name order yields rows in slot order.
    """
    sharded = shuffle_into_shards(docs, n_shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(swap_indices: Column) -> Column:
    """Return the permutation of 0 to n - 1 given by swapping positions ``i`` and ``swap_indices[i] <= i`` in turn.

    Spark arrays are immutable, and copying one per swap would take quadratic time, so each swap is modeled as two
    moves. In step ``i``, move ``2i + 1`` puts element ``i`` at position ``swap_indices[i]``, and move ``2i`` puts
    the displaced element at position ``i``. An element stays until the next move into its position, then follows
    that step's even move. Pointer jumping (repeated squaring) resolves all of these chains at once.
    """

    def apply_swaps(swaps: Column) -> Column:
        def get_target(move: Column) -> Column:
            step = F.shiftright(move, 1)
            return F.when(move % 2 == 1, swaps[step]).otherwise(step)

        def link_moves(moves_by_target: Column) -> Column:
            def get_successor(move: Column, index: Column) -> Column:
                next_move = F.get(moves_by_target, index + 1)
                return F.when(
                    get_target(next_move) == get_target(move), next_move - 1
                ).otherwise(move)

            return _sort_by_keys(
                moves_by_target, F.transform(moves_by_target, get_successor)
            )

        moves = index_range(2 * F.size(swaps))
        elements = index_range(F.size(swaps))
        successors = let(
            _sort_by_keys(F.transform(moves, get_target), moves), link_moves
        )
        rounds = index_range(F.ceil(F.log2(F.size(swaps) + 1)).cast("int"))
        final_moves = F.aggregate(
            rounds, successors, lambda acc, _: F.transform(acc, lambda move: acc[move])
        )
        final_positions = let(
            final_moves,
            lambda ends: F.transform(elements, lambda i: get_target(ends[2 * i + 1])),
        )
        return _sort_by_keys(final_positions, elements)

    return let(swap_indices, apply_swaps)


def _salt_skewed_keys(
    records: DataFrame, bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Salt duplicate keys that would overflow a bucket. Return the records and their materialized keys and sizes."""
    keys = store(records.select("key", "size"))
    per_key = keys.groupBy("key").agg(
        ((F.count("*") > 1) & (F.sum("size") > bucket_bytes)).alias("is_heavy")
    )
    skewed_keys = store(per_key.filter("is_heavy").select("key"))
    if skewed_keys.isEmpty():
        return records, keys
    # Materialize the salted keys before using them, so a recomputed task cannot change them.
    skewed_records = lookup(records, skewed_keys, ["key"], "left_semi")
    salted = store(
        skewed_records.withColumn(
            "key", F.xxhash64("key", F.monotonically_increasing_id())
        )
    )
    records = lookup(records, skewed_keys, ["key"], "left_anti").unionByName(salted)
    return records, store(records.select("key", "size"))


def _repartition_by_bucket(
    rows: DataFrame, n_buckets: int, most_tasks: int
) -> DataFrame:
    """Repartition rows by the ``task`` of their ``bucket``. Co-partitioned tables join without another shuffle."""
    # Use at least two partitions, because Spark may reshuffle a join of single-partition inputs.
    n_tasks = max(min(n_buckets, most_tasks), 2)
    task = F.expr(f"int(bigint(bucket) * {n_tasks} div {n_buckets})")
    return rows.withColumn("task", task).repartitionById(n_tasks, "task")


def _shuffle_positions(buckets: DataFrame, seed: int) -> DataFrame:
    """Map each ``rank`` in a bucket of ``count`` records to its shuffled ``position``, offset by ``start``."""
    indices = index_range(F.col("count").cast("int"))
    swap_indices = F.transform(
        indices,
        lambda i: F.pmod(F.xxhash64(F.lit(seed), "bucket", i), i + 1).cast("int"),
    )
    shuffled = buckets.select(
        "*", F.posexplode(fisher_yates(swap_indices)).alias("index", "rank")
    )
    return shuffled.selectExpr("task", "bucket", "rank", "start + index AS position")


def _sort_by_keys(keys: Column, values: Column) -> Column:
    pairs = F.zip_with(
        keys,
        values,
        lambda key, value: F.struct(key.alias("key"), value.alias("value")),
    )
    return F.sort_array(pairs)["value"]
