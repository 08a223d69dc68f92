"""Tests for readers, writers and table recovery after interrupted writes."""

from __future__ import annotations

import csv
import io
import os
import random
from datetime import datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError

from tallyline.feeds.inbox import Inbox
from tallyline.payments.files import FIELDS, read_files
from tallyline.session import run_concurrently
from tallyline.sources import scratch
from tallyline.sources.batches import BatchTable
from tallyline.sources.delimited import parse_lines, read_lines
from tallyline.sources.responses import (
    RESPONSE_SCHEMA,
    read_bodies,
    read_responses,
    write_responses,
)
from tallyline.sources.tables import read_table, replace_table
from tests.awkward_tables import EDGE_CASE_TABLES, make_response_body, user
from tests.helpers import assert_rows_equal, create_df, settings, collect_tuples


@pytest.mark.parametrize("separator", [",", ";", "\t", "|"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_round_trip(spark, tmp_path, separator, quoting):
    rng = random.Random(3)

    def generate_text() -> str | None:
        return "".join(rng.choices('a ,;|\t"\\é😀', k=rng.randrange(6))) or None

    rows = [
        (row_id, generate_text(), rng.choice([None, -1.5, 1e22]), generate_text())
        for row_id in range(300)
    ]
    rows.append((300, '"' * 50_000 + "x" * 50_000, None, None))
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, quoting=quoting).writerows(
        [("ID", "a", "x", "b"), *rows]
    )
    (tmp_path / "export.csv").write_text(
        buffer.getvalue(), encoding="utf-8-sig", newline=""
    )

    parsed_df = parse_lines(
        read_lines(spark, str(tmp_path)),
        "id bigint, a string, x double, b string",
        separator,
    )
    expected = [("export.csv", None, *row) for row in rows]
    assert_rows_equal(
        parsed_df.select("file_name", "problem", "id", "a", "x", "b"), expected
    )


def test_rejects_quote_as_separator(spark):
    with pytest.raises(ValueError, match="separator"):
        parse_lines(create_df(spark, "line_text string", []), "id bigint", '"')


def test_landed_responses_round_trip(spark, tmp_path):
    write_responses(
        create_df(spark, RESPONSE_SCHEMA, EDGE_CASE_TABLES["user_responses"]),
        str(tmp_path / "landed"),
    )
    assert_rows_equal(
        read_responses(spark, str(tmp_path / "landed")),
        EDGE_CASE_TABLES["user_responses"],
    )


def test_read_fails_on_malformed_landing_file(spark, tmp_path):
    # Simulate a truncated file.
    (tmp_path / "answers.json").write_text('{"response_id": 1, "status_co')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_responses(spark, str(tmp_path)).collect()


def test_read_bodies_derives_id_from_file_name_and_timestamp_from_mtime(
    spark, tmp_path
):
    (tmp_path / "v2-users-17.json").write_text(make_response_body(user(1)) + "\n\n")
    os.utime(tmp_path / "v2-users-17.json", (0, 86_400))
    assert collect_tuples(read_bodies(spark, str(tmp_path))) == [
        (17, datetime(1970, 1, 2), 200, make_response_body(user(1)) + "\n\n")
    ]


def test_catalog_tables_are_replaced_and_read_by_qualified_name(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS zone")
    replace_table(spark.range(5), "zone.numbers")
    replace_table(spark.range(2), "zone.numbers")
    assert_rows_equal(read_table(spark, "spark_catalog.zone.numbers"), [(0,), (1,)])


def test_catalog_table_write_tolerates_orphan_files(spark):
    orphan_file = Path(
        urlparse(spark.conf.get("spark.sql.warehouse.dir")).path, "broke_off", "part-0"
    )
    orphan_file.parent.mkdir()
    orphan_file.touch()
    assert (
        collect_tuples(replace_table(spark.range(1), "default.broke_off")) == [(0,)]
        and orphan_file.exists()
    )


def test_uncommitted_batch_is_ignored_and_can_be_overwritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert table.read().collect() == [] and table.next_batch() == 0
    table.write(0, spark.range(1))
    table.write(1, spark.range(10, 15))
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert collect_tuples(table.read()) == [(0,)] and table.next_batch() == 1
    table.write(1, spark.range(20, 21))
    assert_rows_equal(table.read(), [(0,), (20,)])
    assert collect_tuples(table.read_last()) == [(20,)] and collect_tuples(
        table.read_last(before=1)
    ) == [(0,)]


def test_inbox_distinguishes_deliveries_and_preserves_malformed_lines(spark, tmp_path):
    header = ",".join(FIELDS)
    # Synthetic deliveries; the last has a non-numeric ID and a line with too few fields.
    contents = {
        "delivery=20250106T114322.000005_7/a b.csv": f"{header.upper()}\n",
        "delivery=20250107T000000.000000_8_a b.csv/part-0": f'{header}\n1,2,3,"",\n',
        "delivery=20250107T000000.000000_8_a b.csv/part-1": "2,,, 5,x\n",
        "monday/a b.csv": f"{header}\n3,two,3,4,5\n4,2\n",
    }
    for name, content in contents.items():
        file = tmp_path / "inbox" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(content)
        os.utime(file, (0, 86_400))

    collected = []

    def collect_batch(deliveries, _):
        collected.extend(
            df.collect() for df in read_files(spark, deliveries, "a b.csv")
        )

    Inbox(spark, str(tmp_path / "inbox"), str(tmp_path / "work"), "a b.csv").watch(
        collect_batch, None
    ).awaitTermination()
    files, lines = collected
    (hashed_id,) = {file.file_id for file in files} - {7, 8}
    assert_rows_equal(
        [file[:3] for file in files if not file.is_unreadable],
        [
            (7, "a b.csv", datetime(2025, 1, 6, 11, 43, 22, 5)),
            (8, "a b.csv", datetime(2025, 1, 7)),
            (hashed_id, "a b.csv", datetime(1970, 1, 2)),
        ],
    )
    assert_rows_equal(
        [
            (line.file_id, line.line_id, line.amount, line.unreadable_text)
            for line in lines
        ],
        [
            (8, 1, "", None),
            (8, 2, " 5", None),
            (hashed_id, 3, "4", "3,two,3,4,5"),
            (hashed_id, 4, None, "4,2"),
        ],
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}):
            materialized_df = scratch.materialize(spark.range(3))
    assert materialized_df.count() == 3 and all(
        str(tmp_path) in file for file in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def materialize_to_files(df):
        return [
            Path(urlparse(file).path) for file in scratch.materialize(df).inputFiles()
        ]

    unscoped_files = materialize_to_files(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_files = (
            materialize_to_files(spark.range(3))
            + run_concurrently(
                spark, {"job": partial(materialize_to_files, spark.range(3))}
            )["job"]
        )
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files) and all(
        file.exists() for file in unscoped_files
    )


def test_rejects_cluster_without_shared_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_shared_dir(cluster_session)
