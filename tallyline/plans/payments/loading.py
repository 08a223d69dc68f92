"""Queries that run the payment ingestion jobs over all feed files and return their output."""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame, SparkSession

from tallyline.feeds.gate import ReleaseSchedule
from tallyline.payments.deliveries import flush_totals
from tallyline.payments.files import replay_files
from tallyline.payments.store import (
    AppendPaymentsTable,
    UpsertPaymentsTable,
    PaymentStore,
)
from tallyline.plans.inputs import load_feed
from tallyline.sources.scratch import create_scratch_dir
from tallyline.sources.tables import load_table
from tallyline.streaming import payments as streams

FLUSH_WEEKDAYS = (1, 3, 5)
FLUSH_TIME = time(18)


def payments_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the streamed files to a payments table on the business-day release schedule, and return the table."""
    store = _create_store(spark)
    payments_table = AppendPaymentsTable(spark, store.folder)
    streams.start_gated_load(
        _prepare_inbox(spark, data_dir), store, payments_table, interval=None
    ).awaitTermination()
    return payments_table.read()


def payments_gated_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed files into a copy of the booked payments on the release schedule, and return the result."""
    store = _create_store(spark)
    payments_table = UpsertPaymentsTable(spark, store.folder)
    payments_table.start_from(load_table(spark, data_dir, "booked_payments"))
    streams.start_gated_load(
        _prepare_inbox(spark, data_dir), store, payments_table, interval=None
    ).awaitTermination()
    return payments_table.read()


def payments_scheduled_flush(
    spark: SparkSession,
    data_dir: str,
    weekdays: tuple[int, ...] = FLUSH_WEEKDAYS,
    at: time = FLUSH_TIME,
) -> DataFrame:
    """Flush the backlog on a weekly schedule instead of on file arrival, and return the totals per flush."""
    store = _create_staged_store(spark, data_dir, ReleaseSchedule(weekdays))
    store.catch_up(AppendPaymentsTable(spark, store.folder), at)
    return flush_totals(store.archive.read())


def payment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every file with a malformed line, and return those files' lines with their validation errors."""
    feed = load_feed(spark, data_dir)
    store = _create_store(spark)
    return store.set_aside(
        0, store.receive(0, feed.files, feed.lines), feed.lines
    ).drop("unreadable_text")


def stream_pending_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the streamed files without loading any, and return the backlog."""
    store = _create_store(spark)
    streams.start_staging(
        _prepare_inbox(spark, data_dir), store, interval=None
    ).awaitTermination()
    return store.backlog.read().drop("staged_in")


def stream_payment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lines of the accepted files and return the deduplicated payment records."""
    deduplicator = streams.DistinctPayments(
        spark, create_scratch_dir(spark, "distinct-payments")
    )
    deduplicator.start(
        streams.stream_backlog(_create_staged_store(spark, data_dir)), interval=None
    ).awaitTermination()
    return deduplicator.read()


def stream_daily_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lines of the accepted files and incrementally aggregate totals by payment date."""
    totals = streams.DailyPaymentTotals(
        spark, create_scratch_dir(spark, "daily-totals")
    )
    totals.start(
        streams.stream_backlog(_create_staged_store(spark, data_dir)), interval=None
    ).awaitTermination()
    return totals.read()


def _create_store(
    spark: SparkSession, gate: ReleaseSchedule = ReleaseSchedule()
) -> PaymentStore:
    return PaymentStore(spark, create_scratch_dir(spark, "payments"), gate)


def _create_staged_store(
    spark: SparkSession, data_dir: str, gate: ReleaseSchedule = ReleaseSchedule()
) -> PaymentStore:
    feed = load_feed(spark, data_dir)
    store = _create_store(spark, gate)
    store.stage(0, feed.files, feed.lines)
    return store


def _prepare_inbox(spark: SparkSession, data_dir: str) -> str:
    feed = load_feed(spark, data_dir)
    inbox_dir = create_scratch_dir(spark, "inbox")
    replay_files(feed.files, feed.lines, inbox_dir)
    return inbox_dir
