"""Queries that report on the payments feed without ingesting it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.feeds.gate import ReleaseSchedule
from tallyline.payments import deliveries, reports
from tallyline.plans.inputs import load_feed
from tallyline.sources.scratch import create_scratch_dir
from tallyline.sources.tables import Layer, load_table


def payment_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a ledger of each file's status: ignored, quarantined, pending or archived."""
    ledger_df = ReleaseSchedule().ledger(load_feed(spark, data_dir).judged_files)
    entries_df = ledger_df.select(
        "file_id", "iso_weekday", "file_status", "loaded_at", "n_lines", "total_amount"
    )
    return Layer(spark, create_scratch_dir(spark, "ledger")).replace(
        "file_ledger", entries_df
    )


def payments_daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's arrivals, loads and backlog pending release."""
    return deliveries.daily_backlog(
        ReleaseSchedule().ledger(load_feed(spark, data_dir).judged_files)
    )


def delivery_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with no delivery, or with volume well below normal for that weekday."""
    return deliveries.volume_alerts(load_feed(spark, data_dir).judged_files)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose entire content duplicates an earlier delivery, which an append-only load would book twice."""
    feed = load_feed(spark, data_dir)
    return deliveries.find_redelivered_files(feed.files, feed.lines)


def reconcile_resent_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each resent payment with its booked version before an upsert overwrites it."""
    lines_df, booked_df = (
        load_table(spark, data_dir, name)
        for name in ("payment_lines", "booked_payments")
    )
    return reports.check_resent_payments(lines_df, booked_df)


def unrecovered_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments present only in quarantined files, to be re-requested before sending the customer a reminder."""
    return reports.find_unrecovered_payments(
        load_feed(spark, data_dir), load_table(spark, data_dir, "booked_payments")
    )


def payment_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment lateness against the feed's next-day delivery SLA."""
    return reports.summarize_lateness(load_feed(spark, data_dir))


def customer_payment_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's payment position after merging all released files into the booked payments."""
    payments_df = reports.payments_after_loads(
        load_feed(spark, data_dir), load_table(spark, data_dir, "booked_payments")
    )
    return reports.customer_positions(
        payments_df, load_table(spark, data_dir, "trusted_users")
    )


def payment_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of loaded lines that duplicate or correct an existing payment, with their changes."""
    return reports.track_revisions(
        load_feed(spark, data_dir), load_table(spark, data_dir, "booked_payments")
    )
