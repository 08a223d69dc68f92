"""Tests that estimates stay within their error bounds, including on tables that exceed the sketch size."""

from __future__ import annotations

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyline.applications.copies import ATTRIBUTES, CONTINUOUS_COLUMNS
from tallyline.operators import sketches
from tallyline.plans.applications import parity, sql
from tallyline.plans.keys.discovery import approx_hot_keys
from tallyline.plans.keys.sql import EXACT_KEY_COUNTS
from tests.helpers import run_sql, collect_tuples


def assert_overlap(estimates: tuple[int, ...], exact: tuple[int, ...]) -> None:
    union_size = sum(exact[2:])
    for estimate, expected in zip(estimates, exact, strict=True):
        assert abs(estimate - expected) <= max(0.03 * expected, 0.003 * union_size, 2)


def test_column_cardinality(spark, data_dir: Path):
    exact = {
        name: metrics[2:]
        for name, *metrics in run_sql(data_dir, sql.COLUMN_PARITY)
        if None not in metrics
    }
    estimated = {
        name: metrics
        for name, *metrics in parity.approx_column_cardinality(
            spark, str(data_dir)
        ).collect()
    }
    assert estimated.keys() == exact.keys()
    for name, metrics in estimated.items():
        assert metrics[:2] == exact[name][2:]
        assert metrics[2:] == pytest.approx(exact[name][:2], rel=0.05, abs=2)


def test_percentiles(spark, data_dir: Path):
    report = (
        parity.approx_quantile_parity(spark, str(data_dir)).orderBy("pct").collect()
    )
    assert len(report) == len(CONTINUOUS_COLUMNS) * len(parity.PERCENTS)
    for side, replica_sql in (
        ("gcp", sql.NORMALIZE_SCALED_SOURCE),
        ("lcl", sql.NORMALIZE_LOCAL_SOURCE),
    ):
        for column in CONTINUOUS_COLUMNS:
            values = [
                value
                for (value,) in run_sql(
                    data_dir, f"SELECT {column} FROM ({replica_sql})"
                )
                if value is not None
            ]
            rows, n_values = [row for row in report if row.column_name == column], len(
                values
            )
            estimates = [row[f"{side}_value"] for row in rows]
            assert [row[f"n_{side}"] for row in rows] == [n_values] * len(rows)
            if not values:
                assert estimates == [None] * len(rows)
                continue
            assert estimates == sorted(estimates) and set(estimates) <= set(values)
            for row, estimate in zip(rows, estimates):
                assert (
                    sum(value < estimate for value in values)
                    <= (row.pct / 100 + 0.002) * n_values + 1
                )
                assert (
                    sum(value <= estimate for value in values)
                    >= (row.pct / 100 - 0.002) * n_values - 1
                )


def test_key_overlap(spark, data_dir: Path):
    (estimates,) = collect_tuples(parity.approx_key_overlap(spark, str(data_dir)))
    assert_overlap(estimates, run_sql(data_dir, sql.EXACT_KEY_OVERLAP)[0])


def test_hot_keys(spark, data_dir: Path):
    exact = {
        (table, key): (count, total)
        for table, key, count, total in run_sql(data_dir, EXACT_KEY_COUNTS)
    }
    estimated = {
        (table, key): (count, total)
        for table, key, count, total in approx_hot_keys(spark, str(data_dir)).collect()
    }
    assert {
        key for key, (count, total) in exact.items() if count >= 0.002 * total
    } <= estimated.keys()
    for key, (estimate, reported_total) in estimated.items():
        count, total = exact[key]
        assert (
            reported_total == total
            and count >= 0.001 * total
            and abs(estimate - count) <= 0.001 * total
        )


def test_sampled_reconciliation(spark, data_dir: Path):
    exact = {
        name: (n_ids, exact_rate)
        for name, n_ids, exact_rate in run_sql(data_dir, sql.FAILING_ID_SHARES)
    }
    report = parity.sampled_reconciliation(spark, str(data_dir)).collect()
    assert [row.column_name for row in report] == list(ATTRIBUTES)
    for name, n_sampled, n_failing, estimated_rate in report:
        n_ids, exact_rate = exact[name]
        assert abs(n_sampled - n_ids / 10) <= 2 * math.sqrt(n_ids) + 1
        assert estimated_rate == (n_failing / n_sampled if n_sampled else None)
        assert (
            not n_sampled
            or abs(estimated_rate - exact_rate)
            <= 5 * math.sqrt(exact_rate * (1 - exact_rate) / n_sampled) + 5 / n_sampled
        )


def test_full_sample_matches_exact_result(spark, awkward_dir: Path, monkeypatch):
    monkeypatch.setattr(parity, "SAMPLED_SHARE", 1.0)
    report_df = parity.sampled_reconciliation(spark, str(awkward_dir)).drop("n_failing")
    assert sorted(collect_tuples(report_df)) == sorted(
        run_sql(awkward_dir, sql.FAILING_ID_SHARES)
    )


def test_estimates_stay_within_error_bounds_for_millions_of_keys(spark):
    n = 3_000_000
    left_df = spark.range(0, n, 1, 6)
    right_df = spark.range(300_000, n + 20_000, 1, 3)

    (overlap,) = collect_tuples(
        sketches.key_overlap(
            sketches.key_sketch(left_df, "id"), sketches.key_sketch(right_df, "id")
        )
    )
    assert_overlap(overlap, (n, n - 280_000, n - 300_000, 300_000, 20_000))

    counts = sketches.estimated_column_counts(left_df, right_df).first()
    assert (counts.src_distinct, counts.tgt_distinct) == pytest.approx(
        (n, n - 280_000), rel=0.05
    )

    for row in sketches.estimated_percentiles(
        left_df, ["id"], parity.PERCENTS, "bigint"
    ).collect():
        assert abs(row.value / n - row.pct / 100) <= 0.002

    skewed_df = left_df.select(
        F.when(F.col("id") % 500 == 0, -1)
        .when(F.col("id") % 1001 == 1, -2)
        .otherwise(F.col("id"))
    )
    (hot_key,) = sketches.hot_keys({"table": skewed_df}, 0.002).collect()
    assert (
        hot_key.key_value == -1 and abs(hot_key.estimated_rows - n / 500) <= 0.001 * n
    )
