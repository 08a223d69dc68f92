"""Tests that upserts are idempotent under retries and that their cost scales with batch size."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tallyline.sources import storage
from tallyline.sources.upserts import UpsertTable
from tests.helpers import assert_rows_equal, create_df, settings, collect_tuples

VERSION_SCHEMA = "key string, version int"


def list_parts(table_dir: Path) -> set[str]:
    return {str(part) for part in table_dir.glob("part-*")}


def count_scanned_rows(df: DataFrame) -> int:
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def test_upserts_and_deltas_stay_correct_across_retries_and_compactions(
    spark, tmp_path
):
    rng = random.Random(5)
    table = UpsertTable(spark, str(tmp_path), VERSION_SCHEMA, ["key"], ["version"])
    latest_versions, running_total = {}, 0
    for batch_id in range(8):
        updates = {
            key: rng.randrange(100) for key in rng.sample([None, "a", "b", "c", "d"], 3)
        }
        for _ in range(rng.choice([1, 2])):
            table.merge(batch_id, create_df(spark, VERSION_SCHEMA, updates.items()))
        latest_versions |= {
            key: max(version, latest_versions.get(key, 0))
            for key, version in updates.items()
        }
        running_total += sum(
            row.sign * row.version for row in table.effect_of(batch_id).collect()
        )
        assert_rows_equal(table.read(), latest_versions.items())
        assert running_total == sum(latest_versions.values())
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 5
    with pytest.raises(ValueError, match="too late"):
        table.merge(6, create_df(spark, VERSION_SCHEMA, []))


def test_small_batch_avoids_full_table_scan_and_rewrite(spark, tmp_path, monkeypatch):
    def open_table() -> UpsertTable:
        return UpsertTable(spark, str(tmp_path), VERSION_SCHEMA, ["key"], ["version"])

    open_table().merge(
        0, spark.range(1_000_000).selectExpr("string(id) AS key", "0 AS version")
    )
    base_parts = list_parts(tmp_path)
    open_table().merge(1, create_df(spark, VERSION_SCHEMA, [("1", 1)]))
    previous_run_parts = list_parts(tmp_path) - base_parts

    table = open_table()
    with monkeypatch.context() as patch, settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        for listing_method in ("entries", "finished_subfolders"):
            patch.delattr(storage.Files, listing_method)
        matched_df = table.lookup(
            create_df(spark, "key string", [("1",), ("765432",)]), before=2
        )
        assert count_scanned_rows(matched_df) < 100_000
        assert_rows_equal(matched_df, [("1", 1), ("765432", 0)])
        for batch_id in range(2, 20):
            table.merge(batch_id, create_df(spark, VERSION_SCHEMA, [("1", batch_id)]))

    assert collect_tuples(
        table.lookup(create_df(spark, "key string", [("1",)]), before=20)
    ) == [("1", 19)]
    assert (
        base_parts <= list_parts(tmp_path) - set(table.superseded())
        and len(list_parts(tmp_path)) <= 13
    )
    assert previous_run_parts <= set(table.superseded())


def test_truncated_checkpoint_falls_back_to_previous_version(spark, tmp_path):
    checkpoint = storage.ProgressCheckpoint(spark, str(tmp_path), step=0, name="a")
    for step in (1, 2, 3):
        checkpoint.update(step=step)
    (tmp_path / "_progress-1.json").write_text('{"version": 3, "fie')
    assert checkpoint.read() == {"step": 2, "name": "a"}
    checkpoint.update(name="b")
    assert checkpoint.read() == {"step": 2, "name": "b"}
