"""Streaming jobs that stage payments from the inbox into the backlog, and jobs that consume that backlog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.feeds.inbox import Delivery, Inbox
from tallyline.operators.frames import total, union_all
from tallyline.operators.latest import latest_per_key
from tallyline.payments.feed import (
    LINE_ORDER,
    PAYMENT_FIELDS,
    PAYMENT_SCHEMA,
    sum_amounts,
)
from tallyline.payments.files import read_files
from tallyline.payments.store import VERSION_SCHEMA, PaymentsTable, PaymentStore
from tallyline.sources import storage
from tallyline.sources.batches import BatchTable
from tallyline.sources.upserts import UpsertTable
from tallyline.streaming.runner import POLL_INTERVAL, start_foreach_batch, stream_table


def start_staging(
    inbox_dir: str, store: PaymentStore, interval: str | None = POLL_INTERVAL
) -> StreamingQuery:
    """Start a query that stages every new delivery into the store, regardless of the day."""

    def stage(deliveries: Sequence[Delivery], batch_id: int) -> None:
        store.stage(batch_id, *read_files(store.spark, deliveries, store.file_name))

    return Inbox(store.spark, inbox_dir, store.folder, store.file_name).watch(
        stage, interval
    )


def start_gated_load(
    inbox_dir: str,
    store: PaymentStore,
    payments: PaymentsTable,
    interval: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Start a query that stages new deliveries and loads the backlog when an accepted one arrives on a load day."""

    def stage_and_load(deliveries: Sequence[Delivery], batch_id: int) -> None:
        store.stage(batch_id, *read_files(store.spark, deliveries, store.file_name))
        store.load_on_arrival(payments)

    return Inbox(store.spark, inbox_dir, store.folder, store.file_name).watch(
        stage_and_load, interval
    )


def stream_backlog(store: PaymentStore) -> DataFrame:
    """Return a stream of the accepted payment lines as they are staged.

    The stream is at-least-once: a retried staging batch overwrites its files, so a line may be duplicated.
    """
    storage.Files(store.spark, store.folder).make_folder(store.backlog.folder)
    return stream_table(
        store.spark,
        store.backlog.folder,
        store.backlog.schema,
        ignoreMissingFiles="true",
    )


class DistinctPayments:
    """Deduplicate a stream of payment lines, writing each distinct record once.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state holds every record seen. At
    scale this requires the RocksDB state store, which the recommended session settings enable.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._folder = base_dir
        self._records = BatchTable(
            spark, storage.join(base_dir, "records"), PAYMENT_SCHEMA
        )

    def start(
        self, lines_df: DataFrame, interval: str | None = POLL_INTERVAL
    ) -> StreamingQuery:
        """Start the query on a stream of accepted payment lines."""
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. current_timestamp() is fixed
        # per micro-batch and stable across retries, so a record is new while its min and max seen_at are equal.
        new_records_df = (
            lines_df.filter("payment_id IS NOT NULL")
            .withColumn("seen_at", F.current_timestamp())
            .groupBy(*PAYMENT_FIELDS)
            .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
            .filter("is_new")
        )
        return start_foreach_batch(
            new_records_df,
            lambda df, batch_id: self._records.write(batch_id, df),
            self._folder,
            interval,
            "update",
        )

    def read(self) -> DataFrame:
        """Return the distinct records written so far."""
        return self._records.read()


class DailyPaymentTotals:
    """Maintain payment count, customer count and total amount per payment date, using each payment's latest version.

    Updates are incremental: a correction retracts the previous version, even if it has a different date. Payment
    counts per date and customer keep the distinct customer count up to date.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._folder = base_dir
        self._payments = UpsertTable(
            spark,
            storage.join(base_dir, "payments"),
            VERSION_SCHEMA,
            ["payment_id"],
            LINE_ORDER,
        )
        self._customers = UpsertTable(
            spark,
            storage.join(base_dir, "customers"),
            "paid_date date, customer_id bigint, n_before bigint, n_now bigint, batch_no bigint",
            ["paid_date", "customer_id"],
            ["batch_no"],
        )
        self._days = BatchTable(
            spark,
            storage.join(base_dir, "days"),
            "paid_date date, n_payments bigint, n_customers bigint, total_amount decimal(38,2)",
        )

    def start(
        self, lines_df: DataFrame, interval: str | None = POLL_INTERVAL
    ) -> StreamingQuery:
        """Start the query on a stream of accepted payment lines."""
        return start_foreach_batch(
            lines_df.filter("payment_id IS NOT NULL"),
            self.apply,
            self._folder,
            interval,
        )

    def apply(self, lines_df: DataFrame, batch_id: int) -> None:
        """Update the daily totals with one micro-batch of payment lines."""
        self._payments.merge(
            batch_id, latest_per_key(lines_df, ["payment_id"], LINE_ORDER)
        )
        changes_df = self._payments.effect_of(batch_id).selectExpr(
            "date(paid_at) AS paid_date",
            "customer_id",
            "sign AS n_payments",
            "sign * amount AS total_amount",
        )
        dfs = [
            self._days.read_last(before=batch_id),
            changes_df,
            self._customer_changes(changes_df, batch_id),
        ]
        daily_totals_df = (
            union_all(dfs, fill_missing=True)
            .groupBy("paid_date")
            .agg(
                total("n_payments").alias("n_payments"),
                total("n_customers").alias("n_customers"),
                sum_amounts("total_amount").alias("total_amount"),
            )
        )
        self._days.write(batch_id, daily_totals_df.filter("n_payments > 0"))

    def read(self) -> DataFrame:
        """Return the daily totals as of the last batch."""
        return self._days.read_last()

    def _customer_changes(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert payment counts per date and customer, and return ``n_customers`` deltas (1 added, -1 removed)."""
        key_cols = ["paid_date", "customer_id"]
        deltas_df = changes_df.filter("customer_id IS NOT NULL").select(
            *key_cols, "n_payments"
        )
        previous_df = self._customers.lookup(
            deltas_df.select(*key_cols), before=batch_id
        )
        counts_df = (
            deltas_df.unionByName(
                previous_df.select(*key_cols, "n_now"), allowMissingColumns=True
            )
            .groupBy(*key_cols)
            .agg(
                total("n_now").alias("n_before"),
                (total("n_now") + total("n_payments")).alias("n_now"),
            )
            .withColumn("batch_no", F.lit(batch_id).cast("bigint"))
        )
        merged_df = self._customers.merge(batch_id, counts_df)
        return merged_df.selectExpr(
            "paid_date", "int(n_now > 0) - int(n_before > 0) AS n_customers"
        )
