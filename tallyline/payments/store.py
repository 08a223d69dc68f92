"""Persistent state for the payments feed and the production tables it is loaded into."""

from __future__ import annotations

import logging
from datetime import datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.feeds.gate import ReleaseSchedule
from tallyline.feeds.ledger import FILE_KEY, FileLedger, Load
from tallyline.functions.calendar import local_date
from tallyline.operators.joins import lookup
from tallyline.operators.latest import latest_per_key
from tallyline.payments import feed
from tallyline.payments.feed import (
    FILE_NAME,
    LINE_ORDER,
    PAYMENT_FIELDS,
    PAYMENT_SCHEMA,
)
from tallyline.session import run_concurrently
from tallyline.sources import storage
from tallyline.sources.batches import BatchTable
from tallyline.sources.scratch import materialize
from tallyline.sources.upserts import UpsertTable

logger = logging.getLogger(__name__)

_LINE_SCHEMA = f"line_id bigint, file_id bigint, {PAYMENT_SCHEMA}"
# A line with all the ordering columns that determine whether it supersedes another.
VERSION_SCHEMA = f"{_LINE_SCHEMA}, arrived_at timestamp_ntz"
_QUARANTINE_SCHEMA = (
    "line_id bigint, file_id bigint, payment_id bigint, customer_id bigint, amount string, paid_at string, "
    "problem string, unreadable_text string"
)


class AppendPaymentsTable:
    """An append-only payments table that keeps every loaded line, including duplicate payments."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        metadata_schema = "staged_in bigint, loaded_at timestamp_ntz"
        self._table = BatchTable(
            spark,
            storage.join(base_dir, "payments"),
            f"{_LINE_SCHEMA}, {metadata_schema}",
        )
        self._redated = BatchTable(
            spark,
            storage.join(base_dir, "redated_files"),
            f"file_id bigint, {metadata_schema}",
        )

    def load(self, load_number: int, lines: DataFrame) -> None:
        """Insert the lines of one load. Rerunning a load overwrites its previous output."""
        self._table.write(load_number, lines)

    def redate(self, load_number: int, files: DataFrame) -> None:
        """Backdate ``loaded_at`` for loaded files that a late-discovered file would have released earlier."""
        self._redated.write(load_number, files)

    def read(self) -> DataFrame:
        """Return all loaded lines."""
        lines = self._table.read()
        if self._redated.batches():
            backdated = materialize(
                self._redated.read()
                .groupBy(*FILE_KEY)
                .agg(F.min("loaded_at").alias("sooner"))
            )
            lines = lookup(lines, backdated, FILE_KEY, "left").withColumn(
                "loaded_at", F.least("loaded_at", "sooner")
            )
        return lines.drop("staged_in", "sooner")


class UpsertPaymentsTable:
    """A payments table with one row per payment, where later lines supersede earlier ones.

    Lines without a payment ID are written to ``keyless_lines``.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        path = storage.join(base_dir, "merged_payments")
        self._table = UpsertTable(
            spark, path, VERSION_SCHEMA, ["payment_id"], LINE_ORDER
        )
        self.keyless_lines = BatchTable(
            spark, storage.join(base_dir, "keyless_lines"), VERSION_SCHEMA
        )

    def start_from(self, booked: DataFrame) -> None:
        """Seed the table with payments booked before the feed began. No-op if the table already exists."""
        if self._table.is_new():
            self._table.merge(
                0, self._table.read().unionByName(booked, allowMissingColumns=True)
            )

    def load(self, load_number: int, lines: DataFrame) -> None:
        """Upsert the lines of one load. Rerunning a load overwrites its previous output."""
        latest_lines = latest_per_key(
            lines.filter("payment_id IS NOT NULL"), ["payment_id"], LINE_ORDER
        )
        writes = {
            "merge": partial(self._table.merge, load_number + 1, latest_lines),
            "set aside": partial(
                self.keyless_lines.write,
                load_number,
                lines.filter("payment_id IS NULL"),
            ),
        }
        run_concurrently(lines.sparkSession, writes)

    def redate(self, load_number: int, files: DataFrame) -> None:
        """Do nothing, since this table does not track load times."""

    def read(self) -> DataFrame:
        """Return each payment's current version and source ``file_id``, which is null for seeded rows."""
        return self._table.read().select(*PAYMENT_FIELDS, "file_id")


PaymentsTable = AppendPaymentsTable | UpsertPaymentsTable


class PaymentStore:
    """Manages the ``received``, ``quarantine``, ``backlog`` and ``archive`` tables under one directory."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        schedule: ReleaseSchedule = ReleaseSchedule(),
        file_name: str = FILE_NAME,
    ) -> None:
        self.spark = spark
        self.folder = base_dir
        self.gate = schedule
        self.file_name = file_name
        self._ledger = FileLedger(
            spark, base_dir, schedule, figures="total_amount decimal(38,2)"
        )
        self.received, self.archive = self._ledger.received, self._ledger.archive
        self.quarantine = self._table("quarantine", _QUARANTINE_SCHEMA)
        self.backlog = self._table(
            "backlog", f"{VERSION_SCHEMA}, arrival_date date, staged_in bigint"
        )

    def stage(self, batch_id: int, files: DataFrame, lines: DataFrame) -> None:
        """Stage whole files: add accepted ones to the backlog, and quarantine and log malformed ones.

        Batches that are already staged are skipped.
        """
        if self._ledger.is_staged(batch_id):
            return
        classified_files = self.receive(batch_id, files, lines)
        dated_files = classified_files.withColumn(
            "arrival_date", local_date(F.col("arrived_at"), self.gate.zone)
        )
        accepted = feed.filter_lines_by_intake(
            dated_files, lines, "accepted", keep=["arrival_date", "staged_in"]
        )
        writes = {
            "backlog": partial(
                self.backlog.write, batch_id, feed.cast_payment_fields(accepted)
            ),
            "quarantine": partial(self.set_aside, batch_id, classified_files, lines),
        }
        run_concurrently(self.spark, writes)
        self._ledger.finish_staging(batch_id)

    def receive(self, batch_id: int, files: DataFrame, lines: DataFrame) -> DataFrame:
        """Classify each file, then record and return its intake status and its total and malformed line counts."""
        return self._ledger.receive(
            batch_id, feed.classify_files(files, lines, self.file_name)
        )

    def set_aside(
        self, batch_id: int, received: DataFrame, lines: DataFrame
    ) -> DataFrame:
        """Log an error for each quarantined file in ``received``, then write and return all lines of those files."""
        quarantined = received.filter("intake = 'quarantined'").select(
            "file_id", "arrived_at", "n_malformed", "n_lines"
        )
        for file_id, arrived_at, n_malformed, n_lines in quarantined.collect():
            reason = (
                f"{n_malformed} of {n_lines} lines are malformed"
                if n_malformed
                else "it cannot be read"
            )
            logger.error("Quarantined file %s of %s: %s.", file_id, arrived_at, reason)
        return self.quarantine.write(
            batch_id,
            feed.validate_lines(
                feed.filter_lines_by_intake(received, lines, "quarantined")
            ),
        )

    def pending_files(self) -> DataFrame:
        """Return the accepted files in the backlog that have not been loaded yet."""
        return self._ledger.pending_files()

    def ledger(self) -> DataFrame:
        """Return every received file with its current status."""
        return self._ledger.statuses()

    def load_on_arrival(self, payments: PaymentsTable) -> int:
        """Load the files released by arrivals on load days, and return the file count."""
        return self._ledger.load_on_arrival(partial(self._write, payments))

    def flush(self, payments: PaymentsTable, clock: datetime | None = None) -> int:
        """Load the backlog without waiting for an arrival if ``clock`` is on a load day, and return the file count."""
        return self._ledger.load(
            partial(self.gate.release_at, clock=clock), partial(self._write, payments)
        )

    def catch_up(
        self, payments: PaymentsTable, at: time, until: datetime | None = None
    ) -> int:
        """Backfill all flushes scheduled at local time ``at``, up to ``until`` or until the backlog is empty."""
        release = partial(self.gate.release_on_schedule, at=at, until=until)
        return self._ledger.load(release, partial(self._write, payments))

    def _write(self, payments: PaymentsTable, load: Load) -> None:
        files = load.files.select(*FILE_KEY, "loaded_at")
        payments.load(
            load.number, lookup(self.backlog.read(load.batches), files, FILE_KEY)
        )
        if load.redated is not None:
            payments.redate(load.number, load.redated)

    def _table(self, name: str, schema: str) -> BatchTable:
        return BatchTable(self.spark, storage.join(self.folder, name), schema)
