"""Tests that the external shuffle preserves all rows, is uniform, and is deterministic for a given input and seed."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyline.llm import queries, sharding
from tallyline.operators import joins
from tests.helpers import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    settings,
    collect_tuples,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, assign_doc_ids, read_documents


def reference_shuffle(draws: list[int]) -> list[int]:
    permutation = list(range(len(draws)))
    for i, j in enumerate(draws):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def assert_balanced_and_contiguous(assignments: list[tuple], n_shards: int) -> None:
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    ]
    assert max(counts.values()) - min(counts[shard] for shard in range(n_shards)) <= 1


def get_shuffled_columns(df) -> list[set[str]]:
    """Return the input columns of each Exchange in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", inputs))
        for inputs in re.findall(r"Exchange\nInput (.*)", plan)
    ]


def test_fisher_yates_matches_in_place_shuffle(spark):
    rng = random.Random(1)
    draws = [
        list(seq)
        for size in range(6)
        for seq in product(*(range(i + 1) for i in range(size)))
    ]
    draws += [[rng.randint(0, i) for i in range(3000)], [0] * 300]
    draws += [[0, *range(size)] for size in (127, 128, 129, 1000)]
    actual_df = create_df(spark, "draws array<int>", zip(draws)).select(
        "draws", sharding.fisher_yates(F.col("draws"))
    )
    assert_rows_equal(actual_df, [(seq, reference_shuffle(seq)) for seq in draws])


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_shard_files_contain_all_rows_in_slot_order(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    docs = [
        *assign_doc_ids([*EDGE_CASE_TEXTS, *["a copy"] * 200]),
        (None, None),
        (None, None),
        (5, "twice"),
        (5, "twice"),
    ]
    docs_df = documents(spark, docs).withColumn(
        "tags", F.create_map(F.lit("a"), F.lit(1))
    )
    with settings(spark, spark_conf):
        written_df = sharding.write_shards(
            docs_df, str(tmp_path / "shards"), 7, bucket_bytes=8000
        )
    assert_rows_equal(written_df.drop("shard", "slot"), docs_df.drop("shard"))
    assert_balanced_and_contiguous(
        collect_tuples(written_df.select("shard", "slot")), 7
    )
    for folder in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(folder.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_shuffle_order_depends_only_on_seed_and_is_uncorrelated(spark):
    def get_shuffled_ids(n_partitions: int, seed: int) -> list[int]:
        docs_df = spark.range(0, 4000, 1, n_partitions).selectExpr(
            "id AS doc_id", "'a copy' AS text"
        )
        shuffled_df = sharding.shuffle_into_shards(
            docs_df, 5, seed, bucket_bytes=200_000
        )
        assert not re.search("Python|Arrow|Pandas", get_physical_plan(shuffled_df))
        assert get_shuffled_columns(shuffled_df) == [
            {"task", "bucket", "key", "doc"},
            {"task", "bucket", "start", "count"},
        ]
        return [
            row[-1]
            for row in sorted(
                collect_tuples(shuffled_df.select("shard", "slot", "doc_id"))
            )
        ]

    seed1_ids = get_shuffled_ids(1, seed=1)
    seed2_ids = get_shuffled_ids(1, seed=2)
    assert seed1_ids == get_shuffled_ids(9, seed=1)
    correlations = np.corrcoef(
        [range(4000), seed1_ids, seed2_ids, np.roll(seed1_ids, 1)]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.06


def test_grouping_buckets_into_partitions_preserves_order(spark):
    def collect_assignments(n_partitions: int) -> list[tuple]:
        docs_df = spark.range(2000).selectExpr("id AS doc_id", "'a copy' AS text")
        with settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
            shuffled_df = sharding.shuffle_into_shards(docs_df, 3, bucket_bytes=1000)
            return sorted(
                collect_tuples(
                    shuffled_df.select(
                        "shard", "slot", "doc_id", F.spark_partition_id()
                    )
                )
            )

    baseline = collect_assignments(4)
    with_more_partitions = collect_assignments(7)
    partition_ids = [row[-1] for row in baseline]
    assert partition_ids == sorted(partition_ids) and len(set(partition_ids)) == 16
    assert [row[:3] for row in baseline] == [row[:3] for row in with_more_partitions]
    assert sorted(row[2] for row in baseline) == list(range(2000))


def test_duplicate_rows_do_not_skew_buckets(spark):
    docs_df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, id, NULL) AS doc_id", "'a copy' AS text"
    )
    shuffled_df = sharding.shuffle_into_shards(
        docs_df, 4, bucket_bytes=80_000
    ).withColumn("task", F.spark_partition_id())
    rows = shuffled_df.collect()
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in rows], 4)
    assert len(rows) == 3000 and max(Counter(row.task for row in rows).values()) < 400


def test_write_shards_handles_empty_input(spark, tmp_path):
    assert (
        sharding.write_shards(
            documents(spark, []), str(tmp_path / "shards"), 3
        ).collect()
        == []
    )


def test_shuffled_shards_query(spark, small_dir):
    shuffled_df = queries.shuffled_shards(spark, str(small_dir))
    texts = [(doc_id, text.encode()) for doc_id, text in read_documents(small_dir)]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_rows_equal(shuffled_df.drop("shard", "slot"), expected)
    assert_balanced_and_contiguous(
        collect_tuples(shuffled_df.select("shard", "slot")), queries.N_SHARDS
    )
