"""End-to-end tests of the written and printed output of each CLI subcommand. All records are synthetic."""

from __future__ import annotations

import pytest

from tallyline.cli import main
from tallyline.payments.feed import FILE_NAME
from tallyline.payments.files import FIELDS
from tests.awkward_tables import ABSENT, EDGE_CASE_TABLES, make_response_body, user


@pytest.fixture
def run(spark, capsys):
    def run_command(
        command: str, *flags: str, status: int = 0, **options: object
    ) -> str:
        option_args = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert main([command, *flags, *option_args]) == status
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def count(spark):
    return lambda path: spark.read.parquet(str(path), recursiveFileLookup=True).count()


def test_users_commands(run, count, tmp_path):
    response_file = tmp_path / "users-1.json"
    warehouse = tmp_path / "warehouse"
    log = warehouse / "raw" / "users"
    response_file.write_text(make_response_body(user(1), user(1), user(2, age=40)))
    assert "34.5" in run(
        "users-run", "--bare-bodies", responses=response_file, warehouse=warehouse
    )

    response_file.write_text(make_response_body(user(2, bank=ABSENT)))
    run("users-ingest", "--bare-bodies", responses=response_file, warehouse=warehouse)
    run("users-rebuild", "--strict", warehouse=warehouse, status=1)
    assert "kept" in run(
        "users-merge",
        log=log,
        trusted=warehouse / "trusted",
        output=tmp_path / "merged",
    )
    run("users-rebuild", warehouse=warehouse)
    assert "Engineering" in run("users-check", warehouse=warehouse)
    assert "29.0" in run("users-indicators", warehouse=warehouse)
    assert "Velmur" in run(
        "users-sql",
        "SELECT city FROM users JOIN address ON id = user_id",
        warehouse=warehouse,
    )
    assert "4 rows" in run(
        "users-sql",
        "SELECT count(*) || ' rows' FROM users",
        layer="raw",
        warehouse=warehouse,
    )

    run("users-compact", log=log, output=tmp_path / "compact")
    run("users-follow", "--once", table="indicators", log=log, output=tmp_path / "live")
    assert (
        count(log),
        count(tmp_path / "compact"),
        count(tmp_path / "live" / "indicadores"),
    ) == (4, 3, 4)


def test_application_commands(run, count, awkward_dir, tmp_path):
    exports = {"gcp": tmp_path / "gcp.csv", "local": tmp_path / "lcl.csv"}
    for file in exports.values():
        lines = [
            text or ""
            for _, _, name, text in EDGE_CASE_TABLES["application_csv_lines"]
            if name == file.name
        ]
        file.write_text("\n".join(lines), encoding="utf-8")
    assert "Ausente no GCP" in run(
        "applications-load", "--reconcile", **exports, output=tmp_path / "csv"
    )
    assert count(tmp_path / "csv" / "rejected_lines") > 0

    inputs = {
        side: awkward_dir / f"application_record_{side}.parquet"
        for side in ("gcp", "local")
    }
    assert "2 - Contém" in run(
        "applications-reconcile", **inputs, output=tmp_path / "reconciled"
    )
    run(
        "applications-reconcile",
        "--strict",
        **inputs,
        output=tmp_path / "reconciled",
        status=1,
    )
    assert "Without Occupation" in run(
        "applications-summarize", reconciled=tmp_path / "reconciled"
    )
    assert "filled" in run(
        "applications-repair", **inputs, output=tmp_path / "repaired"
    )
    run("applications-follow", "--once", **inputs, output=tmp_path / "live")
    repaired_path = tmp_path / "repaired" / "application_record_repaired"
    assert count(tmp_path / "live" / "status") == count(repaired_path)


def test_compare_tables_accepts_qualified_names(spark, run):
    spark.range(3).write.saveAsTable("default.before", mode="overwrite")
    spark.range(4).write.saveAsTable("default.after", mode="overwrite")
    stdout = run(
        "compare-tables",
        source="spark_catalog.default.before",
        source_key="id",
        target="after",
        target_key="ID",
    )
    assert "Contagem total: 3 vs 4" in stdout


def test_publish_and_verify_accept_qualified_names(spark, run, awkward_dir):
    spark.sql("CREATE DATABASE published")
    inputs = {side: f"published.{side}" for side in ("gcp", "local")}
    for side, name in inputs.items():
        spark.catalog.createTable(
            name, str(awkward_dir / f"application_record_{side}.parquet")
        )
    outputs = {
        "validation": "spark_catalog.published.rows",
        "errors": "published.errors",
    }
    spark.range(3).write.saveAsTable(outputs["errors"])
    stdout = run("applications-publish", **inputs, **outputs)
    assert (
        "Without Occupation" in stdout
        and run("applications-verify", **outputs) == stdout
    )
    assert [len(spark.table(name).columns) for name in outputs.values()] == [56, 56]


def test_feed_commands(run, tmp_path):
    feed = {
        "inbox": tmp_path / "in",
        "store": tmp_path / "store",
        "file_name": "a.csv",
        "columns": "k int, v string",
    }
    feed["inbox"].mkdir()
    (feed["inbox"] / "a.csv").write_text("k,v\n1,earlier\n1,later\n")
    run("feed-load", "--once", "--weekdays", *"1234567", keys="k", **feed)
    stdout = run("feed-export", keys="k", **feed)
    assert "later" in stdout and "earlier" not in stdout


def test_payment_commands(run, count, awkward_dir, tmp_path):
    inbox = tmp_path / "inbox"
    store = tmp_path / "store"
    saturday_file = inbox / "delivery=20250111T120000.000000_1" / FILE_NAME
    saturday_file.parent.mkdir(parents=True)
    content = ",".join(FIELDS) + "\n1,7,1,2.5,\n2,7,1,2.50,\n"
    saturday_file.write_text(content)

    run("payments-stage", "--once", inbox=inbox, store=store)
    assert "pending" in run("payments-ledger", store=store)
    assert "loaded: 0" in run(
        "payments-flush", store=store, clock="2025-01-13T12:00", scheduled_at="18:00"
    )
    assert "loaded: 1" in run(
        "payments-flush", store=store, clock="2025-01-13T09:00-03:00"
    )
    assert count(store / "payments") == 2

    booked_path = awkward_dir / "booked_payments.parquet"
    saturday_file.parent.mkdir()
    saturday_file.write_text(content)
    run(
        "payments-load",
        "--once",
        "--upsert",
        inbox=inbox,
        store=tmp_path / "a",
        booked=booked_path,
        weekdays=6,
    )
    assert count(tmp_path / "a" / "merged_payments") == count(booked_path) + 1
    run(
        "payments-export",
        "--upsert",
        store=tmp_path / "a",
        output=tmp_path / "exported",
    )
    assert count(tmp_path / "exported") == count(booked_path) + 1
    run(
        "payments-follow",
        "--once",
        table="distinct",
        store=store,
        output=tmp_path / "b",
    )
    assert count(tmp_path / "b" / "records") == 1
    run(
        "payments-follow",
        "--once",
        table="daily-totals",
        store=store,
        output=tmp_path / "c",
    )
    assert count(tmp_path / "c" / "days") == 1


def test_query_command_prints_or_writes_result(run, count, awkward_dir, tmp_path):
    assert "qtd_linhas" in run("query", "rows_vs_distinct_keys", data=awkward_dir)
    run("query", "rows_vs_distinct_keys", data=awkward_dir, output=tmp_path / "result")
    assert count(tmp_path / "result") == 1
