"""File-level reports for the payments feed. Window functions here run over one row per calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.feeds.gate import TIME_ZONE
from tallyline.functions.calendar import local_date
from tallyline.operators.contents import content_hash
from tallyline.operators.frames import alias_columns, total, union_all
from tallyline.operators.joins import lookup
from tallyline.payments.feed import PAYMENT_FIELDS, sum_amounts
from tallyline.sources.scratch import materialize


def daily_backlog(ledger: DataFrame, time_zone: str = TIME_ZONE) -> DataFrame:
    """Count accepted, quarantined and loaded files per local date, along with the end-of-day backlog."""
    arrivals = ledger.withColumn(
        "local_date", local_date(F.col("arrived_at"), time_zone)
    ).selectExpr(
        "local_date",
        "int(intake = 'accepted') AS files_accepted",
        "int(intake = 'quarantined') AS files_quarantined",
        "if(intake = 'accepted', n_lines, 0) AS lines_accepted",
    )
    loads = ledger.filter("loaded_at IS NOT NULL").select(
        local_date(F.col("loaded_at"), time_zone).alias("local_date"),
        F.lit(1).alias("files_loaded"),
        F.col("n_lines").alias("lines_loaded"),
    )
    cumulative_window = Window.orderBy("local_date")
    pending = {
        f"{unit}_pending": F.sum(
            F.col(f"{unit}_accepted") - F.col(f"{unit}_loaded")
        ).over(cumulative_window)
        for unit in ("files", "lines")
    }
    return (
        _aggregate_by_day(ledger, time_zone, arrivals, loads)
        .withColumns(pending)
        .drop("lines_accepted")
    )


def volume_alerts(
    classified_files: DataFrame,
    time_zone: str = TIME_ZONE,
    lookback_weeks: int = 4,
    min_volume_ratio: float = 0.5,
) -> DataFrame:
    """Return each local date's accepted line count, the same-weekday median over prior weeks, and an ``alert``."""
    accepted = classified_files.filter("intake = 'accepted'").select(
        local_date(F.col("arrived_at"), time_zone).alias("local_date"),
        F.lit(1).alias("n_files"),
        "n_lines",
    )
    lookback_window = (
        Window.partitionBy(F.weekday("local_date"))
        .orderBy("local_date")
        .rowsBetween(-lookback_weeks, -1)
    )
    daily_volumes = _aggregate_by_day(classified_files, time_zone, accepted).withColumn(
        "expected_lines", F.percentile("n_lines", 0.5).over(lookback_window)
    )
    alert = (
        F.when(F.col("n_files") == 0, "missing")
        .when(F.col("n_lines") < min_volume_ratio * F.col("expected_lines"), "short")
        .otherwise("none")
    )
    return daily_volumes.select(
        "local_date", "n_lines", "expected_lines", alert.alias("alert")
    )


def flush_totals(archive: DataFrame, time_zone: str = TIME_ZONE) -> DataFrame:
    """Return the file count, line count, total amount and oldest arrival for each local load date."""
    return archive.groupBy(
        local_date(F.col("loaded_at"), time_zone).alias("flush_date")
    ).agg(
        F.count("*").alias("n_files"),
        F.sum("n_lines").alias("n_lines"),
        sum_amounts("total_amount").alias("total_amount"),
        F.min("arrived_at").alias("oldest_arrival"),
    )


def find_redelivered_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file's lines in any order, with its ID as ``original_file_id``.

    Summing line hashes fingerprints each file without collecting its lines. A hash collision would cause
    real payments to be discarded, so candidates are then verified with an exact comparison of their lines.
    """
    hash_sums = {
        f"sum_{seed}": F.sum(content_hash(PAYMENT_FIELDS, seed).cast("decimal(20,0)"))
        for seed in (1, 2)
    }
    fingerprint_columns = ["n_lines", *hash_sums]
    per_file = lines.groupBy("file_id").agg(
        F.count("*").alias("n_lines"), *alias_columns(hash_sums)
    )
    fingerprints = materialize(per_file.join(files, "file_id"))
    originals = fingerprints.groupBy(*fingerprint_columns).agg(
        F.min_by("file_id", F.struct("arrived_at", "file_id")).alias(
            "original_file_id"
        ),
        F.count("*").alias("n_files"),
    )
    candidates = materialize(
        lookup(
            fingerprints,
            materialize(originals.filter("n_files > 1")),
            fingerprint_columns,
        )
    )

    line_counts = materialize(
        lookup(lines, candidates, ["file_id"])
        .groupBy(
            "file_id",
            "original_file_id",
            "n_lines",
            F.struct(*PAYMENT_FIELDS).alias("content"),
        )
        .agg(F.count("*").alias("n_copies"))
    )
    original_counts = line_counts.filter("file_id = original_file_id").select(
        "original_file_id", "content", "n_copies"
    )
    return (
        line_counts.filter("file_id <> original_file_id")
        .join(original_counts, original_counts.columns, "left_semi")
        .groupBy("file_id", "original_file_id", "n_lines")
        .agg(F.sum("n_copies").alias("n_confirmed"))
        .filter("n_confirmed = n_lines")
        .drop("n_confirmed")
    )


def _aggregate_by_day(
    files: DataFrame, time_zone: str, *events: DataFrame
) -> DataFrame:
    """Sum the event metrics for every ``local_date`` from the first arrival to the last."""
    arrival_date = local_date(F.col("arrived_at"), time_zone)
    date_spine = files.select(
        F.explode(F.sequence(F.min(arrival_date), F.max(arrival_date))).alias(
            "local_date"
        )
    )
    unioned = union_all([date_spine, *events], fill_missing=True)
    return unioned.groupBy("local_date").agg(
        *[total(metric).alias(metric) for metric in unioned.columns[1:]]
    )
