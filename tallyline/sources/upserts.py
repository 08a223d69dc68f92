"""A Parquet table that supports upserts by key, at a cost that scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tallyline.operators import joins
from tallyline.operators.latest import latest_per_key
from tallyline.sources import storage
from tallyline.sources.batches import to_struct_type
from tallyline.sources.scratch import materialize

_BUCKET = "_bucket"
_N_BUCKETS = 1 << 16
_RANGES_PER_SCAN = 512
# Compact a part with all newer parts once their total size reaches this multiple of its own.
_COMPACTION_SIZE_RATIO = 3

# (directory name, size in bytes)
_Part = tuple[str, int]


class UpsertTable:
    """A merge-on-read table whose current row for each key is the upserted row with the highest ``order``.

    Each merge appends its rows as a new part, so updates may arrive out of order. Parts are sorted by a hash bucket
    of the first key column, so a lookup reads only the Parquet pages for its buckets. Size-tiered compaction
    rewrites a part only when newer parts are larger in total, which keeps the part count low and prevents small
    batches from triggering a large rewrite.

    Parts written by this run are deleted some time after they are superseded. Those from earlier runs are listed by
    :meth:`superseded`, for cleanup by the storage retention policy. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        order: Sequence[str],
    ) -> None:
        self._spark = spark
        self._folder = path
        self._schema = to_struct_type(schema)
        self._keys, self._order = list(keys), list(order)
        self._progress = storage.ProgressCheckpoint(
            spark, path, batch=-1, earlier=[], latest=[]
        )
        self._written: dict[str, storage.ManagedDirectory] = {}

    def merge(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Upsert rows with unique keys and return them. Batch IDs must increase, but the last may be retried."""
        previous_parts = self._parts(before=batch_id)
        new_part = self._write(df)
        self._progress.update(
            batch=batch_id,
            earlier=self._compacted(previous_parts, new_part),
            latest=[new_part],
        )
        return self._scan([new_part]).drop(_BUCKET)

    def effect_of(self, batch_id: int) -> DataFrame:
        """Return the pre-images (``sign`` -1) and post-images (``sign`` +1) for the keys in the last merge.

        Summing these rows, weighted by sign, updates an aggregate incrementally without a full table scan.
        """
        merged_df = self._scan(self._progress.read()["latest"]).drop(_BUCKET)
        if self.is_new(before=batch_id):
            return merged_df.withColumn("sign", F.lit(1))
        previous_df = materialize(
            self.lookup(merged_df.select(*self._keys), before=batch_id)
        )
        current_df = latest_per_key(
            previous_df.unionByName(merged_df), self._keys, self._order
        )
        return current_df.withColumn("sign", F.lit(1)).unionByName(
            previous_df.withColumn("sign", F.lit(-1))
        )

    def is_new(self, before: int | None = None) -> bool:
        """Return whether no batch has been merged yet or, if ``before`` is given, none before that batch."""
        return not self._parts(before)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._combine(self._parts())

    def lookup(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the rows matching ``keys_df`` as they were prior to batch ``before``.

        ``keys_df`` must contain at least the first key column. A retried batch sees the same rows as its first attempt.
        """
        parts = self._parts(before)
        return self._combine(parts, materialize(keys_df.distinct()) if parts else None)

    def superseded(self) -> list[str]:
        """Return the paths of the parts that the table no longer references."""
        fs = storage.Files(self._spark, self._folder)
        active = dict(self._parts())
        entries = fs.entries(self._folder) if fs.exists(self._folder) else []
        return [
            storage.join(self._folder, name)
            for name, is_dir in entries
            if is_dir and name not in active
        ]

    def _parts(self, before: int | None = None) -> list[_Part]:
        state = self._progress.read()
        if before is not None and before < state["batch"]:
            raise ValueError(
                f"Batch {before} comes too late for {self._folder}, which has batch {state['batch']}."
            )
        return (
            state["earlier"]
            if before == state["batch"]
            else state["earlier"] + state["latest"]
        )

    def _compacted(self, parts: list[_Part], new_part: _Part) -> list[_Part]:
        sizes = [size for _, size in parts]
        for start in range(len(parts) - 1):
            if _COMPACTION_SIZE_RATIO * sizes[start] <= sum(sizes[start + 1 :]):
                # Delete the parts superseded by the previous compaction, now that readers have had time to finish.
                for name in (
                    self._written.keys() - dict([*self._parts(), new_part]).keys()
                ):
                    self._written.pop(name).remove()
                return [*parts[:start], self._write(self._combine(parts[start:]))]
        return parts

    def _write(self, df: DataFrame) -> _Part:
        part_dir = storage.ManagedDirectory(self._spark, self._folder, "part")
        self._written[part_dir.name] = part_dir
        bucketed = df.select(*self._schema.names, self._bucket().alias(_BUCKET))
        bucketed.repartitionByRange(_BUCKET).sortWithinPartitions(_BUCKET).write.mode(
            "append"
        ).parquet(part_dir.path)
        return part_dir.name, part_dir.size(part_dir.path)

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        schema = StructType([*self._schema, StructField(_BUCKET, IntegerType())])
        df = self._spark.read.schema(schema).parquet(
            *[storage.join(self._folder, name) for name, _ in parts]
        )
        return df if parts else df.limit(0)

    def _combine(
        self, parts: Sequence[_Part], keys_df: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(parts)
        if keys_df is not None:
            buckets = keys_df.agg(F.sort_array(F.collect_set(self._bucket()))).first()[
                0
            ]
            df = joins.lookup(
                df.filter(_build_bucket_predicate(buckets)),
                keys_df,
                keys_df.columns,
                "left_semi",
                nulls_match=True,
            )
        df = df.drop(_BUCKET)
        return latest_per_key(df, self._keys, self._order) if len(parts) > 1 else df

    def _bucket(self) -> Column:
        key_field = self._schema[self._keys[0]]
        return F.pmod(
            F.hash(F.col(key_field.name).cast(key_field.dataType)), F.lit(_N_BUCKETS)
        )


def _build_bucket_predicate(buckets: Sequence[int]) -> str:
    """Build a range predicate for Parquet pushdown that covers the sorted ``buckets`` and excludes the widest gaps."""

    def build_or_tree(terms: Sequence[str]) -> str:
        mid = len(terms) // 2
        return (
            f"({build_or_tree(terms[:mid])} OR {build_or_tree(terms[mid:])})"
            if mid
            else terms[0]
        )

    if not buckets:
        return "false"
    widest_gaps = sorted(pairwise(buckets), key=lambda gap: gap[0] - gap[1])[
        : _RANGES_PER_SCAN - 1
    ]
    bounds = [
        buckets[0],
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        buckets[-1],
    ]
    return build_or_tree(
        [
            f"{_BUCKET} >= {lo} AND {_BUCKET} <= {hi}"
            for lo, hi in zip(bounds[::2], bounds[1::2])
        ]
    )
