"""Tests that compare reports on small synthetic inputs with hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tallyline.payments.feed import FILE_NAME
from tallyline.plans.catalog import QUERIES
from tests.awkward_tables import at, gcp_row, local_row, payload, write_tables
from tests.helpers import assert_rows_equal, collect_tuples


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, *args, **tables: QUERIES[name](
        spark, str(write_tables(tmp_path, tables)), *args
    )


# Three consecutive Mondays; the second file arrives when it is already Tuesday in UTC.
FILES = [
    (1, FILE_NAME, at("01-06 12:00")),
    (2, FILE_NAME, at("01-14 02:00")),
    (3, FILE_NAME, at("01-20 12:00")),
]
LINES = [
    (10, 1, 1, 7, "1.00", "2025-01-05 09:00:00"),
    (11, 1, 2, 7, "2.00", "2025-01-03 09:00:00"),
    (12, 1, 3, 7, "4.00", None),
    (20, 2, 1, 8, "1.50", "2025-01-05 09:00:00"),
    (21, 2, 4, 7, "8.00", "2025-01-12 23:59:59"),
    (30, 3, 4, 7, "8", "2025-01-12 23:59:59"),
]
FEED = {"payment_files": FILES, "payment_lines": LINES}


def test_lateness_counts_each_payment_at_its_first_delivery(report):
    assert_rows_equal(
        report("payment_lateness", **FEED), [(0, 2, 9), (2, 1, 2), (None, 1, 4)]
    )


def test_volume_alerts_use_same_weekday_baseline(report):
    alerts_df = report("delivery_volume_alerts", **FEED)
    mondays = [(6, 3, None, "none"), (13, 2, 3.0, "none"), (20, 1, 2.5, "short")]
    assert_rows_equal(
        alerts_df.filter("n_lines > 0"),
        [(date(2025, 1, day), *metrics) for day, *metrics in mondays],
    )
    assert (
        collect_tuples(alerts_df.filter("n_lines = 0").select("alert"))
        == [("missing",)] * 12
    )


def test_revisions_list_changed_columns_for_redelivered_payments(report):
    revisions_df = report(
        "payment_revisions",
        **FEED,
        booked_payments=[(3, 7, Decimal(5), at("01-01 00:00"))],
    )
    expected = [
        (12, 1, 3, None, "amount,paid_at", -1),
        (20, 2, 1, 1, "customer_id,amount", 0.5),
        (30, 3, 4, 2, "", 0),
    ]
    assert_rows_equal(revisions_df, expected)


def test_kpi_history_retracts_superseded_versions(report):
    sales_company = {"name": "Acme", "department": "Sales", "title": None}
    log_rows = [
        (1, 1, payload(1, age=20), at("01-06 10:00")),
        (2, 2, payload(2, age=41, company=sales_company), at("01-06 11:00")),
        (3, 1, payload(1, age=30), at("01-07 10:00")),
        (4, 2, "{", at("01-09 10:00")),
    ]
    history_df = report("kpi_history", raw_users=log_rows).selectExpr(
        "day(as_of_date)",
        "total_usuarios",
        "idade_media",
        "pct_menos_30",
        "pct_usuarios_ti",
    )
    assert_rows_equal(
        history_df, [(6, 2, 30.5, 50, 50), (7, 2, 35.5, 0, 50), (9, 1, 30, 0, 100)]
    )


def test_checksums_identify_mismatched_ranges_and_columns(report):
    gcp_rows = [
        gcp_row(1),
        gcp_row(10, cnt_children=2),
        gcp_row(11, cnt_children=3),
        gcp_row(-1, flag_email=1),
    ]
    local_rows = [
        local_row(1),
        local_row(10, cnt_children=3),
        local_row(11, cnt_children=2),
        local_row(-1),
    ]
    ranges_df = report(
        "id_range_checksums",
        10,
        application_record_gcp=gcp_rows,
        application_record_local=local_rows,
    )
    assert_rows_equal(ranges_df, [(1, 2, 2, "cnt_children"), (-1, 1, 1, "flag_email")])


def test_discrepancy_lifecycle_tracks_status_transitions(report):
    t1, t2, t3, t4, end_time = (at(f"03-09 0{hour}:30") for hour in range(1, 6))
    gcp_rows = [
        gcp_row(1, time=t2, cnt_children=5),
        gcp_row(1, time=t3, cnt_children=6),
        gcp_row(1, time=t4),
        gcp_row(2, time=None),
        gcp_row(2, time=at("03-09 05:29:58.5")),
        gcp_row(2, time=at("03-09 05:29:58.5"), flag_email=None),
        gcp_row(None, time=end_time),
    ]
    local_rows = [local_row(1, time=t1), local_row(2, time=t1), local_row(2, time=t1)]
    assert_rows_equal(
        report(
            "discrepancy_lifecycle",
            application_record_gcp=gcp_rows,
            application_record_local=local_rows,
        ),
        [
            (1, t1, "Ausente no GCP", t2, "N-Ok", 3600),
            (1, t2, "N-Ok", t4, "Ok", 7200),
            (2, at("03-09 05:29:58.5"), "N-Ok", None, None, 1),
        ],
    )


def test_csv_load_and_scenarios_preserve_quoted_newlines(report):
    def to_csv_line(row: tuple, separator: str) -> str:
        return separator.join(map(str, row[:-1])).replace(
            "Teacher", '"Night:\r\nschool"'
        )

    lines = [
        (5, "gcp", "a: b.csv", to_csv_line(gcp_row(1), ",")),
        (-6, "lcl", "é.csv", to_csv_line(local_row(1), ";")),
    ]
    loaded_df = report("application_csv_load", application_csv_lines=lines)
    assert_rows_equal(
        loaded_df.select("line_id", "occupation_type"),
        [(5, "Night:\r\nschool"), (-6, "Night:\r\nschool")],
    )
    scenarios_df = report("application_csv_to_scenarios", application_csv_lines=lines)
    assert collect_tuples(scenarios_df.drop("validacao_geral")) == [("Ok", 1)]
