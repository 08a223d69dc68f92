"""Reconcile two copies of a table while both are still being loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators import keys
from tallyline.operators.reconcile import SideLabels
from tallyline.sources import storage
from tallyline.sources.upserts import UpsertTable
from tallyline.streaming.runner import POLL_INTERVAL, start_foreach_batch


class StreamingReconciliation:
    """Reconcile two identically encoded streams by key, allowing matching rows to arrive arbitrarily late.

    A stream-stream join would keep every row in state forever and emit every pair. This stores only each side's
    row count per key and content. Each micro-batch updates those counts, then the status of the affected keys.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        key: str,
        columns: Sequence[str],
        sides: SideLabels,
        base_dir: str,
    ) -> None:
        self._key = key
        self._columns = list(columns)
        self._sides = sides
        self._folder = base_dir
        self._stream = keys.union_sides(left, right, [key, *columns]).filter(
            F.isnotnull(key)
        )

        def create_table(
            name: str, template_df: DataFrame, key_cols: list[str]
        ) -> UpsertTable:
            schema = _with_batch_number(template_df, 0).schema
            return UpsertTable(
                left.sparkSession,
                storage.join(base_dir, name),
                schema,
                key_cols,
                ["batch_no"],
            )

        counts_df = keys.content_counts(self._stream, key, columns)
        self._contents = create_table("contents", counts_df, [key, "content"])
        self._status = create_table(
            "status", keys.key_status(counts_df, key, sides), [key]
        )

    def start(self, interval: str | None = POLL_INTERVAL) -> StreamingQuery:
        """Start the query on the union of both streams."""
        return start_foreach_batch(self._stream, self.apply, self._folder, interval)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the counts and key statuses with one micro-batch of rows from either side."""
        counts_df = keys.content_counts(batch_df, self._key, self._columns)
        if not self._contents.is_new(before=batch_id):
            previous_df = self._contents.lookup(
                batch_df.select(self._key), before=batch_id
            )
            counts_df = keys.sum_side_counts(
                counts_df.unionByName(previous_df.drop("batch_no")),
                self._key,
                "content",
            )
        merged_df = self._contents.merge(
            batch_id, _with_batch_number(counts_df, batch_id)
        )
        self._status.merge(
            batch_id,
            _with_batch_number(
                keys.key_status(merged_df, self._key, self._sides), batch_id
            ),
        )

    def read(self) -> DataFrame:
        """Return each key's status, row count on each side, and number of inconsistent result rows."""
        return self._sides.label(self._status.read().drop("n_consistent", "batch_no"))


def _with_batch_number(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_no", F.lit(batch_id).cast("bigint"))
