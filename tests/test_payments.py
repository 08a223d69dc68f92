"""End-to-end tests for the gated load, from inbox CSV files to the production table. All payments are synthetic."""

from __future__ import annotations

import gzip
import os
from datetime import datetime, time, timezone
from decimal import Decimal
from pathlib import Path
from time import monotonic

import pytest
from pyspark.errors import StreamingQueryException

from tallyline.feeds import inbox
from tallyline.feeds.gate import ReleaseSchedule
from tallyline.payments.feed import FILE_NAME, PAYMENT_SCHEMA
from tallyline.payments.files import FIELDS
from tallyline.payments.store import (
    AppendPaymentsTable,
    UpsertPaymentsTable,
    PaymentsTable,
    PaymentStore,
)
from tallyline.sources import storage
from tallyline.sources.batches import BatchTable
from tallyline.sources.upserts import UpsertTable
from tallyline.streaming.payments import start_gated_load
from tests.awkward_tables import at
from tests.helpers import assert_rows_equal, create_df, collect_tuples

SATURDAY, SUNDAY, MONDAY, TUESDAY = (at(f"01-{day} 12:00") for day in (11, 12, 13, 14))


class PaymentEnvironment:
    """Test environment with an inbox and a payment store under one directory."""

    def __init__(self, spark, base_dir: Path) -> None:
        self.inbox = base_dir / "inbox"
        self.store = PaymentStore(spark, str(base_dir / "store"))

    def drop(
        self,
        file_id: int,
        arrived_at: datetime,
        *payments: tuple[object, str],
        name: str = FILE_NAME,
    ) -> Path:
        file_path = (
            self.inbox / f"delivery={arrived_at:%Y%m%dT%H%M%S.%f}_{file_id}" / name
        )
        file_path.parent.mkdir(parents=True)
        lines = [
            f"{file_id * 100 + i},{payment_id},1,{amount},2025-01-10 09:00:00"
            for i, (payment_id, amount) in enumerate(payments)
        ]
        temp_file = file_path.with_name(".draft")
        temp_file.write_text("\n".join([",".join(FIELDS), *lines]))
        return temp_file.rename(file_path)

    def drop_at_fixed_path(self, arrived_at: datetime, content: str) -> None:
        self.inbox.mkdir(exist_ok=True)
        (self.inbox / FILE_NAME).write_text(content)
        os.utime(
            self.inbox / FILE_NAME,
            (0, arrived_at.replace(tzinfo=timezone.utc).timestamp()),
        )

    def run(self, payments_table: PaymentsTable) -> None:
        start_gated_load(
            str(self.inbox), self.store, payments_table, interval=None
        ).awaitTermination()

    def statuses(self) -> list[tuple]:
        return collect_tuples(
            self.store.ledger().orderBy("file_id").select("file_id", "file_status")
        )


@pytest.fixture
def site(spark, tmp_path) -> PaymentEnvironment:
    return PaymentEnvironment(spark, tmp_path)


@pytest.fixture
def inserted(spark, site) -> AppendPaymentsTable:
    return AppendPaymentsTable(spark, site.store.folder)


def run_interrupted_load(
    site: PaymentEnvironment,
    payments_table: PaymentsTable,
    monkeypatch,
    failing_table: str,
) -> None:
    """Run the load and simulate a partial write to `failing_table`, leaving its rows without a _SUCCESS marker."""
    original_write = BatchTable.write

    def write_with_failure(self, batch_id, df):
        result = original_write(self, batch_id, df)
        if self.folder.endswith(failing_table):
            Path(self.folder, f"batch={batch_id}", "_SUCCESS").unlink()
            raise OSError("stopped on purpose")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(BatchTable, "write", write_with_failure)
        site.run(payments_table)


def test_empty_inbox_is_a_noop(site, inserted):
    site.run(inserted)
    assert site.statuses() == [] and inserted.read().isEmpty()


def test_weekend_files_stay_pending_until_valid_weekday_delivery(
    site, inserted, caplog
):
    site.drop(1, SATURDAY, (1, "1.00"))
    site.drop(2, SUNDAY, (1, "1.00"))
    site.drop(3, MONDAY, (2, "2.00"), (3, "R$ 3"))
    site.drop(4, MONDAY, (4, "4.00"), name=f"{FILE_NAME}.tmp")
    site.run(inserted)
    assert site.statuses() == [
        (1, "pending"),
        (2, "pending"),
        (3, "quarantined"),
        (4, "ignored"),
    ]
    assert inserted.read().isEmpty()
    assert_rows_equal(
        site.store.quarantine.read().select("amount", "problem"),
        [("2.00", None), ("R$ 3", "amount")],
    )
    assert "Quarantined file 3" in caplog.text

    site.drop(5, TUESDAY)
    site.run(inserted)
    assert_rows_equal(
        inserted.read().select("line_id", "loaded_at"), [(100, TUESDAY), (200, TUESDAY)]
    )
    assert [file_id for file_id, status in site.statuses() if status == "archived"] == [
        1,
        2,
        5,
    ]


def test_delivery_with_old_modification_time_is_not_skipped(site, inserted):
    site.drop(1, MONDAY, (1, "1.00"))
    site.run(inserted)
    os.utime(site.drop(2, TUESDAY, (2, "2.00")), (0, 86_400))
    site.run(inserted)
    assert site.statuses() == [(1, "archived"), (2, "archived")]


def test_fixed_path_deliveries_load_exactly_once_without_scanning_history(
    site, inserted, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.delattr(storage.Files, "finished_subfolders")
        for arrived_at, content in {
            SATURDAY: "1,1,1,,",
            SUNDAY: "2,1,1,,",
            MONDAY: "",
            TUESDAY: "3,1,1,,",
        }.items():
            site.drop_at_fixed_path(arrived_at, content)
            site.run(inserted)
        assert site.store.pending_files().inputFiles() == []
    assert_rows_equal(
        inserted.read().select("line_id", "loaded_at"),
        [(1, MONDAY), (2, MONDAY), (3, TUESDAY)],
    )
    assert [status for _, status in site.statuses()] == ["archived"] * 4


def test_unreadable_files_do_not_fail_the_load(site, inserted, caplog):
    site.drop(1, MONDAY, (1, "1.00"))
    multipart_dir = site.inbox / f"delivery=20250113T120000.000000_2_{FILE_NAME}"
    multipart_dir.mkdir()
    (multipart_dir / "part-0").write_text("9,9,9,,")
    for corrupt_file in (site.inbox / "old.csv.gz", multipart_dir / "part-1.gz"):
        corrupt_file.write_bytes(gzip.compress(b"9,9,9,,\n" * 999)[:30])
    site.run(inserted)
    assert (
        site.statuses() == [(1, "archived"), (2, "quarantined")]
        and "cannot be read" in caplog.text
    )
    assert collect_tuples(inserted.read().select("line_id")) == [(100,)]


def test_alert_is_logged_for_every_quarantined_file(site, inserted, caplog):
    for file_id in range(120):
        site.drop(file_id, MONDAY, (1, "one"))
    site.run(inserted)
    assert caplog.text.count("Quarantined file") == 120


def test_unexpected_file_in_delivery_directory_is_ignored(site, inserted):
    file_path = site.drop(1, MONDAY, (1, "1.00"))
    file_path.with_suffix(".tmp").write_text(
        file_path.read_text().replace("1.00", "9.00")
    )
    site.run(inserted)
    assert collect_tuples(inserted.read().select("amount")) == [(1,)]
    assert sorted(status for _, status in site.statuses()) == ["archived", "ignored"]


def test_deliveries_with_same_file_id_each_load_exactly_once(site, inserted):
    for payment_id, arrived_at in enumerate([SUNDAY, MONDAY, TUESDAY]):
        site.drop(1, arrived_at, (payment_id, "1.00"))
        site.run(inserted)
    assert_rows_equal(
        inserted.read().select("payment_id", "loaded_at"),
        [(0, MONDAY), (1, MONDAY), (2, TUESDAY)],
    )
    assert site.statuses() == [(1, "archived")] * 3


@pytest.mark.parametrize("table", ["received", "backlog", "payments", "archive"])
def test_restart_after_failure_loads_rows_exactly_once(
    site, inserted, monkeypatch, table
):
    site.drop(1, SUNDAY, (1, "1.00"))
    site.drop(2, MONDAY, (2, "2.00"))
    run_interrupted_load(site, inserted, monkeypatch, table)
    assert site.store.archive.read().isEmpty()

    site.drop(3, TUESDAY, (3, "3.00"))
    site.run(inserted)
    assert_rows_equal(
        inserted.read().select("line_id", "loaded_at"),
        [(100, MONDAY), (200, MONDAY), (300, TUESDAY)],
    )
    assert site.statuses() == [(1, "archived"), (2, "archived"), (3, "archived")]


def test_failed_upsert_leaves_table_readable(spark, site, monkeypatch):
    initial_df = create_df(
        spark, PAYMENT_SCHEMA, [(1, 1, Decimal(9), None), (2, 1, Decimal(9), None)]
    )
    upsert_table = UpsertPaymentsTable(spark, site.store.folder)
    upsert_table.start_from(initial_df)
    site.drop(1, MONDAY, (1, "1.00"), (1, ""), ("", "5.00"), (3, "3.00"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(UpsertTable, "_compacted", lambda *_: 1 / 0)
        site.run(upsert_table)
    assert_rows_equal(upsert_table.read().drop("file_id"), initial_df)

    upsert_table.start_from(initial_df)
    site.run(upsert_table)
    assert_rows_equal(
        upsert_table.read().select("payment_id", "amount", "file_id"),
        [(1, None, 1), (2, 9, None), (3, 3, 1)],
    )
    assert collect_tuples(upsert_table.keyless_lines.read().select("line_id")) == [
        (102,)
    ]


def test_flush_requires_local_load_day_but_no_new_delivery(site, inserted):
    site.drop(1, SATURDAY, (1, "1.00"))
    site.drop(2, SUNDAY, (2, "2.00"))
    site.drop(3, at("01-18 12:00"), (3, "3.00"))
    site.run(inserted)
    sunday_in_sao_paulo = at("01-13 02:00")
    assert [
        site.store.flush(inserted, flush_time)
        for flush_time in (sunday_in_sao_paulo, MONDAY, MONDAY)
    ] == [0, 2, 0]
    assert site.store.catch_up(inserted, time(6), until=at("01-20 08:59")) == 0
    assert site.store.catch_up(inserted, time(6), until=at("01-25 00:00")) == 1
    assert_rows_equal(
        inserted.read().select("file_id", "loaded_at"),
        [(1, MONDAY), (2, MONDAY), (3, at("01-20 09:00"))],
    )


def test_running_stream_picks_up_new_files(site, inserted, monkeypatch):
    monkeypatch.setattr(inbox, "CLAIM_SECONDS", 0.1)
    site.drop(1, MONDAY, (1, "1.00"))
    stream = start_gated_load(
        str(site.inbox), site.store, inserted, interval="100 milliseconds"
    )
    try:
        stream.processAllAvailable()
        site.drop(2, TUESDAY, (2, "2.00"))
        deadline = monotonic() + 120
        while not site.store.archive.has(1) and monotonic() < deadline:
            stream.processAllAvailable()
    finally:
        stream.stop()
    assert_rows_equal(inserted.read().select("line_id"), [(100,), (200,)])


@pytest.mark.parametrize("weekdays", [(), (0,), (1, 8)])
def test_load_weekdays_must_be_iso_weekdays(weekdays):
    with pytest.raises(ValueError, match="1 to 7"):
        ReleaseSchedule(weekdays)
