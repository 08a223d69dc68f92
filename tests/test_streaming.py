"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, row order and restarts."""

from __future__ import annotations

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from tallyline.applications.copies import ATTRIBUTES, JOIN_KEY, SIDES, ReplicaPair
from tallyline.payments.files import replay_files
from tallyline.payments.store import (
    AppendPaymentsTable,
    UpsertPaymentsTable,
    PaymentStore,
)
from tallyline.plans.applications import sql as applications_sql
from tallyline.plans.inputs import GCP_TABLE, LOCAL_TABLE, load_feed
from tallyline.plans.payments import sql as payments_sql
from tallyline.plans.users import sql as users_sql
from tallyline.sources.tables import load_table
from tallyline.streaming import payments as streams
from tallyline.streaming.reconciliation import StreamingReconciliation
from tallyline.streaming.runner import stream_table
from tallyline.streaming.users import (
    FeedQualityMonitor,
    StreamingKpis,
    StreamingTrustedLayer,
)
from tests.awkward_tables import SCHEMAS
from tests.helpers import assert_matches_sql

N_INCREMENTS = 3


@pytest.fixture(params=["sample", "awkward"])
def tables(request, data_root, awkward_dir) -> Path:
    return data_root / "sf0.001" if request.param == "sample" else awkward_dir


def run_with_restarts(
    work_dir: Path,
    produce: Callable[[int], None],
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Produce input in increments, restarting the job for each as if it had crashed just before its last commit."""
    for increment in range(N_INCREMENTS):
        for commits_dir in work_dir.glob("**/checkpoint/commits"):
            last_batch_id = max(
                int(commit.name) for commit in commits_dir.glob("[0-9]*")
            )
            for file in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                file.unlink(missing_ok=True)
        produce(increment)
        start_query().awaitTermination()


def make_row_producer(
    source_dir: Path, target_dir: Path, *table_names: str
) -> Callable[[int], None]:
    """Return a producer that appends a random third of each table's rows to a directory named after the table."""

    def produce(increment: int) -> None:
        for name in table_names:
            table = pq.read_table(source_dir / f"{name}.parquet")
            shuffled_indices = random.Random(name).sample(
                range(table.num_rows), table.num_rows
            )
            (target_dir / name).mkdir(exist_ok=True)
            pq.write_table(
                table.take(shuffled_indices[increment::N_INCREMENTS]),
                target_dir / name / f"wave-{increment}.parquet",
            )

    return produce


def make_file_producer(
    spark, source_dir: Path, inbox: str, in_order: bool
) -> Callable[[int], None]:
    """Return a producer that delivers a third of the payment files per call, in arrival or random order."""
    feed = load_feed(spark, str(source_dir))
    file_ids = [file.file_id for file in feed.files.orderBy("arrived_at").collect()]
    if not in_order:
        random.Random(1).shuffle(file_ids)

    def produce(increment: int) -> None:
        selected_ids = file_ids[
            increment
            * len(file_ids)
            // N_INCREMENTS : (increment + 1)
            * len(file_ids)
            // N_INCREMENTS
        ]
        replay_files(
            feed.files.filter(feed.files["file_id"].isin(selected_ids)),
            feed.lines,
            inbox,
        )

    return produce


def run_log_stream(spark, source_dir: Path, work_dir: Path, job_type: type):
    job = job_type(spark, str(work_dir / "job"))
    log_path = str(work_dir / "raw_users")
    run_with_restarts(
        work_dir,
        make_row_producer(source_dir, work_dir, "raw_users"),
        lambda: job.start(stream_table(spark, log_path), None),
    )
    return job


def test_trusted_layer(spark, tables, tmp_path):
    layer = run_log_stream(spark, tables, tmp_path, StreamingTrustedLayer)
    assert_matches_sql(layer.read_joined(), tables, users_sql.STREAM_TRUSTED_USERS)
    assert_matches_sql(layer.violations.read(), tables, users_sql.PAYLOAD_VIOLATIONS)


def test_kpis(spark, tables, tmp_path):
    assert_matches_sql(
        run_log_stream(spark, tables, tmp_path, StreamingKpis).read(),
        tables,
        users_sql.STREAM_KPIS,
    )


def test_feed_quality(spark, tables, tmp_path):
    monitor = run_log_stream(spark, tables, tmp_path, FeedQualityMonitor)
    assert_matches_sql(monitor.read(), tables, users_sql.STREAM_FEED_QUALITY)


def test_reconciliation(spark, tables, tmp_path):
    def create_job() -> StreamingReconciliation:
        gcp_df, local_df = (
            stream_table(spark, str(tmp_path / name), SCHEMAS[name])
            for name in (GCP_TABLE, LOCAL_TABLE)
        )
        return StreamingReconciliation(
            *ReplicaPair(gcp_df, local_df).normalized(),
            JOIN_KEY,
            ATTRIBUTES,
            SIDES,
            str(tmp_path / "job"),
        )

    run_with_restarts(
        tmp_path,
        make_row_producer(tables, tmp_path, GCP_TABLE, LOCAL_TABLE),
        lambda: create_job().start(None),
    )
    assert_matches_sql(create_job().read(), tables, applications_sql.STREAM_RECONCILE)


@pytest.mark.parametrize("in_order", [True, False])
@pytest.mark.parametrize("upsert", [False, True])
def test_gated_load(spark, tables, tmp_path, upsert, in_order):
    inbox = str(tmp_path / "inbox")
    store = PaymentStore(spark, str(tmp_path / "store"))
    payments_table = (UpsertPaymentsTable if upsert else AppendPaymentsTable)(
        spark, store.folder
    )
    if upsert:
        payments_table.start_from(load_table(spark, str(tables), "booked_payments"))
    produce = make_file_producer(spark, tables, inbox, in_order)
    run_with_restarts(
        tmp_path,
        produce,
        lambda: streams.start_gated_load(inbox, store, payments_table, None),
    )
    sql = (
        payments_sql.PAYMENTS_GATED_UPSERT
        if upsert
        else payments_sql.PAYMENTS_GATED_LOAD
    )
    assert_matches_sql(payments_table.read(), tables, sql)
    ledger_df = store.ledger().select(
        "file_id", "iso_weekday", "file_status", "loaded_at", "n_lines", "total_amount"
    )
    # The inbox never reads files with an unexpected name, so their line count is 0.
    n_lines_expr = "if(file_status = 'ignored', 0, n_lines) AS n_lines"
    assert_matches_sql(
        ledger_df,
        tables,
        f"SELECT * REPLACE ({n_lines_expr}) FROM ({payments_sql.PAYMENT_FILE_LEDGER})",
    )


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        pytest.param(
            streams.DistinctPayments, payments_sql.STREAM_PAYMENT_DEDUP, id="distinct"
        ),
        pytest.param(
            streams.DailyPaymentTotals,
            payments_sql.STREAM_DAILY_PAYMENT_TOTALS,
            id="daily totals",
        ),
    ],
)
def test_backlog_consumers(spark, tables, tmp_path, job_type, sql):
    inbox = str(tmp_path / "inbox")
    store = PaymentStore(spark, str(tmp_path / "store"))
    job = job_type(spark, str(tmp_path / "job"))

    def start_query() -> StreamingQuery:
        streams.start_staging(inbox, store, None).awaitTermination()
        return job.start(streams.stream_backlog(store), None)

    run_with_restarts(
        tmp_path, make_file_producer(spark, tables, inbox, in_order=False), start_query
    )
    assert_matches_sql(
        store.backlog.read().drop("staged_in"),
        tables,
        payments_sql.STREAM_PENDING_PAYMENTS,
    )
    assert_matches_sql(job.read(), tables, sql)
