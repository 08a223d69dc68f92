"""Subcommands for the payments feed and for daily feeds with a custom schema."""

from __future__ import annotations

from argparse import Namespace
from datetime import datetime, time, timezone

from pyspark.sql import SparkSession

from tallyline.cli import common
from tallyline.cli.common import (
    OUTPUT_OPTION,
    RESULT_OPTION,
    STREAM_OPTIONS,
    CommandRegistry,
    optional,
    required,
    boolean_flag,
)
from tallyline.feeds.gate import ReleaseSchedule
from tallyline.feeds.keyed_feed import FeedLayout, KeyedFeed
from tallyline.payments.feed import FILE_NAME
from tallyline.payments.store import (
    AppendPaymentsTable,
    UpsertPaymentsTable,
    PaymentsTable,
    PaymentStore,
)
from tallyline.sources.tables import read_table
from tallyline.streaming import payments as streams

commands = CommandRegistry()

_INBOX = required("--inbox", "folder in which deliveries arrive")
_STORE = required(
    "--store", "folder of the feed's backlog, quarantine, archive and payments"
)
_GATE = (
    optional(
        "--weekdays",
        "ISO weekdays on which to load",
        type=int,
        nargs="+",
        default=ReleaseSchedule().weekdays,
    ),
    optional(
        "--zone", "time zone of the business days", default=ReleaseSchedule().zone
    ),
)
_RULES = (
    *_GATE,
    optional("--file-name", "the name that a delivery must have", default=FILE_NAME),
)
_LAYOUT = (
    required("--file-name", "the name that a delivery must have"),
    required("--columns", "its columns in order, such as 'contract bigint, due date'"),
    required("--keys", "the columns that identify a row", nargs="+"),
    optional("--separator", "its field separator", default=","),
    boolean_flag(
        "--single-line", "no value holds a line break, so many tasks can read one file"
    ),
)
_TARGET = (
    boolean_flag("--upsert", "merge by payment id instead of inserting every line"),
    optional(
        "--booked",
        "Parquet path or catalog table of the payments that an upsert starts from",
    ),
)
_LIVE_TABLES = {
    "distinct": streams.DistinctPayments,
    "daily-totals": streams.DailyPaymentTotals,
}


@commands.add(_INBOX, _STORE, *_RULES, *_TARGET, *STREAM_OPTIONS)
def payments_load(spark: SparkSession, args: Namespace) -> None:
    """Watch the inbox and load the backlog whenever a valid file arrives on a load day."""
    streams.start_gated_load(
        args.inbox, _build_store(spark, args), _payments(spark, args), args.interval
    ).awaitTermination()


@commands.add(_INBOX, _STORE, *_RULES, *STREAM_OPTIONS)
def payments_stage(spark: SparkSession, args: Namespace) -> None:
    """Watch the inbox and stage files in the backlog without loading them."""
    streams.start_staging(
        args.inbox, _build_store(spark, args), args.interval
    ).awaitTermination()


@commands.add(
    _STORE,
    *_RULES,
    *_TARGET,
    optional(
        "--clock",
        "ISO time to act as of, UTC unless it has an offset",
        type=datetime.fromisoformat,
    ),
    optional(
        "--scheduled-at",
        "catch up on the flushes due at this local time of day",
        type=time.fromisoformat,
    ),
)
def payments_flush(spark: SparkSession, args: Namespace) -> None:
    """On a load day, load the backlog without waiting for a new file."""
    store = _build_store(spark, args)
    payments = _payments(spark, args)
    as_of = args.clock or datetime.now(timezone.utc)
    if args.scheduled_at is None:
        n_files = store.flush(payments, as_of)
    else:
        n_files = store.catch_up(payments, args.scheduled_at, until=as_of)
    print(f"Files loaded: {n_files}")


@commands.add(_STORE, *_RULES, RESULT_OPTION)
def payments_ledger(spark: SparkSession, args: Namespace) -> None:
    """Report the status of each received file: ignored, quarantined, pending or archived."""
    common.write_or_show(
        _build_store(spark, args)
        .ledger()
        .orderBy("arrived_at", "file_id", ascending=False),
        args.output,
    )


@commands.add(
    _STORE,
    boolean_flag("--upsert", "the loads were merged by payment id"),
    RESULT_OPTION,
)
def payments_export(spark: SparkSession, args: Namespace) -> None:
    """Export a snapshot of the loaded payments to a single table."""
    payments = (UpsertPaymentsTable if args.upsert else AppendPaymentsTable)(
        spark, args.store
    )
    common.write_or_show(payments.read(), args.output)


@commands.add(
    required("--table", "what to keep current", choices=_LIVE_TABLES),
    _STORE,
    OUTPUT_OPTION,
    *STREAM_OPTIONS,
)
def payments_follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the distinct payment records or the totals per payment date as files are staged."""
    streaming_table = _LIVE_TABLES[args.table](spark, args.output)
    streaming_table.start(
        streams.stream_backlog(PaymentStore(spark, args.store)), args.interval
    ).awaitTermination()


@commands.add(_INBOX, _STORE, *_LAYOUT, *_GATE, *STREAM_OPTIONS)
def feed_load(spark: SparkSession, args: Namespace) -> None:
    """Watch an inbox path for CSV files with a custom schema and upsert them by key on load days."""
    _build_feed(spark, args).start(args.interval).awaitTermination()


@commands.add(_INBOX, _STORE, *_LAYOUT, *_GATE, RESULT_OPTION)
def feed_export(spark: SparkSession, args: Namespace) -> None:
    """Export a snapshot of a custom feed's merged rows to a single table."""
    common.write_or_show(_build_feed(spark, args).read(), args.output)


def _build_feed(spark: SparkSession, args: Namespace) -> KeyedFeed:
    layout = FeedLayout(
        args.file_name,
        args.columns,
        args.keys,
        args.separator,
        multiline=not args.single_line,
    )
    return KeyedFeed(
        spark,
        args.inbox,
        args.store,
        layout,
        ReleaseSchedule(tuple(args.weekdays), args.zone),
    )


def _build_store(spark: SparkSession, args: Namespace) -> PaymentStore:
    return PaymentStore(
        spark,
        args.store,
        ReleaseSchedule(tuple(args.weekdays), args.zone),
        args.file_name,
    )


def _payments(spark: SparkSession, args: Namespace) -> PaymentsTable:
    if not args.upsert:
        return AppendPaymentsTable(spark, args.store)
    payments = UpsertPaymentsTable(spark, args.store)
    if args.booked:
        payments.start_from(read_table(spark, args.booked))
    return payments
