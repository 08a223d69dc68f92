"""Payment-level reports for the collections team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.feeds.gate import TIME_ZONE, ReleaseSchedule
from tallyline.functions.calendar import local_date
from tallyline.operators.joins import lookup
from tallyline.operators.latest import earliest_per_key, latest_per_key
from tallyline.operators.ordered import with_window_columns
from tallyline.operators.reconcile import (
    ITEMIZED,
    VERDICT_OF,
    Reconciliation,
    SideLabels,
)
from tallyline.payments.feed import (
    LINE_ORDER,
    PAYMENT_FIELDS,
    PaymentFeed,
    filter_lines_by_intake,
    sum_amounts,
    cast_payment_fields,
    validate_lines,
)
from tallyline.sources.scratch import materialize

RESEND_SIDES = SideLabels("FEED", "DB")


def check_resent_payments(lines: DataFrame, booked: DataFrame) -> DataFrame:
    """Reconcile valid lines for already booked payments, with a verdict for each field an upsert would overwrite."""
    key, *fields = PAYMENT_FIELDS
    # Filter out malformed lines last, so hot key detection does not have to parse any lines.
    validated = cast_payment_fields(validate_lines(lines))
    passthrough_columns = ["line_id", "problem"]
    reconciliation = Reconciliation(
        validated,
        booked,
        key,
        fields,
        RESEND_SIDES,
        nulls_equal=True,
        carry=passthrough_columns,
    )
    verdict_columns = [VERDICT_OF.format(field) for field in fields]
    return (
        reconciliation.table(unmatched=False)
        .filter("problem IS NULL")
        .select("line_id", key, *verdict_columns, ITEMIZED)
    )


def find_unrecovered_payments(feed: PaymentFeed, booked: DataFrame) -> DataFrame:
    """Return the latest line for each payment that appears only in quarantined files."""
    lines = feed.lines.filter("payment_id IS NOT NULL")
    quarantined = validate_lines(
        filter_lines_by_intake(feed.judged_files, lines, "quarantined")
    )
    versions = quarantined.select(
        "payment_id",
        "customer_id",
        F.isnull("problem").alias("line_is_sound"),
        *LINE_ORDER,
    )
    known_ids = (
        filter_lines_by_intake(feed.judged_files, lines, "accepted")
        .select("payment_id")
        .union(booked.select("payment_id"))
    )
    return (
        latest_per_key(versions, ["payment_id"], LINE_ORDER)
        .join(known_ids.distinct(), "payment_id", "left_anti")
        .select("payment_id", "file_id", "line_id", "customer_id", "line_is_sound")
    )


def summarize_lateness(feed: PaymentFeed, time_zone: str = TIME_ZONE) -> DataFrame:
    """Count and sum payments by ``days_late``, which is 0 for a first delivery on the day after payment."""
    days_late = (
        F.datediff(
            local_date(F.col("arrived_at"), time_zone), F.col("paid_at").cast("date")
        )
        - 1
    )
    lines = feed.accepted_lines().filter("payment_id IS NOT NULL").drop("customer_id")
    return (
        earliest_per_key(lines, ["payment_id"], LINE_ORDER)
        .groupBy(days_late.alias("days_late"))
        .agg(
            F.count("*").alias("n_payments"),
            sum_amounts("amount").alias("total_amount"),
        )
    )


def payments_after_loads(
    feed: PaymentFeed, booked: DataFrame, schedule: ReleaseSchedule = ReleaseSchedule()
) -> DataFrame:
    """Compute the result of upserting every released file into ``booked``, without running the loads."""
    return latest_per_key(
        _payment_versions(feed, booked, schedule), ["payment_id"], LINE_ORDER
    ).select(*PAYMENT_FIELDS, "file_id")


def track_revisions(
    feed: PaymentFeed, booked: DataFrame, schedule: ReleaseSchedule = ReleaseSchedule()
) -> DataFrame:
    """Compare each loaded line for an already booked or loaded payment with that payment's previous version.

    These lines create duplicates in an append load and overwrite existing rows in an upsert. ``changed_fields``
    is empty for an exact duplicate, and ``amount_change`` treats a null amount as 0.
    """
    key, *fields = PAYMENT_FIELDS
    versions = _payment_versions(feed, booked, schedule)
    duplicate_keys = materialize(
        versions.groupBy(key).count().filter("count > 1").select(key)
    )
    history = lookup(
        versions, duplicate_keys, [key], "left_semi", sparse=True
    ).withColumn("place", F.struct(*LINE_ORDER))
    with_previous = with_window_columns(
        materialize(history),
        [key],
        "place",
        previous={"before": F.struct("file_id", *fields)},
    )
    changed_fields = [
        F.when(~F.equal_null(field, f"before.{field}"), field) for field in fields
    ]
    return with_previous.filter("before IS NOT NULL").select(
        "line_id",
        "file_id",
        key,
        F.col("before.file_id").alias("previous_file_id"),
        F.concat_ws(",", *changed_fields).alias("changed_fields"),
        (F.zeroifnull("amount") - F.zeroifnull("before.amount"))
        .cast("decimal(19,2)")
        .alias("amount_change"),
    )


def customer_positions(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Return each customer's payment and reversal counts, net amount, latest positive payment and known-user flag."""
    is_receipt = (F.col("amount") > 0) & F.isnotnull("paid_at")
    positions = payments.groupBy("customer_id").agg(
        F.count("*").alias("n_payments"),
        F.count_if(F.col("amount") < 0).alias("n_reversals"),
        sum_amounts("amount").alias("net_amount"),
        F.max(F.when(is_receipt, F.struct("paid_at", "payment_id", "amount"))).alias(
            "last"
        ),
    )
    known_users = users.selectExpr("id AS customer_id", "true AS is_known").distinct()
    return positions.join(known_users, "customer_id", "left").selectExpr(
        "customer_id",
        "n_payments",
        "n_reversals",
        "net_amount",
        "last.paid_at AS last_paid_at",
        "last.amount AS last_amount",
        "is_known IS NOT NULL AS is_known_user",
    )


def _payment_versions(
    feed: PaymentFeed, booked: DataFrame, schedule: ReleaseSchedule
) -> DataFrame:
    """Union released lines that have a payment ID with booked payments, whose null file columns sort first."""
    released = materialize(
        schedule.release_on_arrival(feed.judged_files.filter("intake = 'accepted'"))
    )
    lines = cast_payment_fields(
        filter_lines_by_intake(released, feed.lines, "accepted")
    ).filter("payment_id IS NOT NULL")
    return lines.unionByName(booked, allowMissingColumns=True)
