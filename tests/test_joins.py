"""Tests for joins and connected components on skewed data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyline.operators import components, joins
from tallyline.sources import storage
from tallyline.sources.scratch import materialize
from tests.helpers import assert_rows_equal, get_final_plan, create_df, settings

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        yield


@pytest.mark.parametrize("sparse", [False, True])
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_table_lookup_matches_regular_join(
    spark, nothing_is_small, how, nulls_match, sparse
):
    rng = random.Random(2)
    rows = [
        (i, rng.choice(["hot", "hot but absent", None, f"cold {i % 50}"]))
        for i in range(600)
    ]
    labels = {"hot": "x", None: "y", "cold 1": "z", "unused": "w"}
    lookup_df = materialize(
        create_df(spark, "key string, label string", labels.items())
    )

    labelled = [
        (i, key, labels.get(key) if nulls_match or key else None) for i, key in rows
    ]
    expected = {
        "left": labelled,
        "inner": [row for row in labelled if row[2]],
        "left_semi": [row[:2] for row in labelled if row[2]],
        "left_anti": [row[:2] for row in labelled if not row[2]],
    }
    actual_df = joins.lookup(
        create_df(spark, "no int, key string", rows),
        lookup_df,
        ["key"],
        how,
        nulls_match,
        sparse=sparse,
    )
    assert_rows_equal(actual_df, expected[how])


@pytest.mark.parametrize("options", [{}, {"sparse": True}], ids=["dense", "sparse"])
@pytest.mark.parametrize(
    ("row_key", "table_key"),
    [
        ("int(id % 2)", "id"),
        ("double(id % 2) * -1", "double(-id)"),
        (
            "concat('a', id % 2) COLLATE UTF8_LCASE",
            "concat('A', id) COLLATE UTF8_LCASE",
        ),
    ],
)
def test_equal_keys_with_different_representations_match(
    spark, nothing_is_small, row_key, table_key, options
):
    lookup_df = materialize(spark.range(5).selectExpr(f"{table_key} AS key"))
    assert (
        joins.lookup(
            spark.range(200).selectExpr(f"{row_key} AS key"),
            lookup_df,
            ["key"],
            **options,
        ).count()
        == 200
    )


def test_sparse_lookup_avoids_shuffling_most_unmatched_rows(spark, nothing_is_small):
    df = spark.range(0, 100_000, 1, 1)
    lookup_df = materialize(df.filter("id % 10 = 0").selectExpr("id", "1 AS n"))
    by_partition = joins.lookup(df, lookup_df, ["id"], "left", sparse=True).groupBy(
        F.spark_partition_id()
    )
    stats = by_partition.agg(
        F.count("*").alias("rows"), F.count("n").alias("matches")
    ).collect()
    assert (
        sum(partition.rows for partition in stats) == 100_000
        and sum(partition.matches for partition in stats) == 10_000
    )
    assert (
        sum(partition.rows for partition in stats if partition.matches == 0)
        > 0.95 * 90_000
    )


def test_sparse_lookup_handles_empty_table_and_oversized_filter(
    spark, nothing_is_small, monkeypatch
):
    df = spark.range(1000)
    assert (
        joins.lookup(
            df, materialize(spark.range(0)), ["id"], "left_anti", sparse=True
        ).count()
        == 1000
    )
    monkeypatch.setattr(joins, "BROADCAST_MEMORY", 200)
    joined_df = joins.lookup(
        df, materialize(spark.range(300)), ["id"], "left_anti", sparse=True
    )
    assert joined_df.count() == 700 and "Broadcast" not in get_final_plan(joined_df)


def test_hot_key_does_not_skew_partitions(spark, nothing_is_small):
    df = spark.range(0, 100_000, 1, 4).selectExpr("if(id % 10 > 0, 0, id) AS key")
    joined_df = joins.lookup(df, materialize(spark.range(100_000).toDF("key")), ["key"])
    max_rows, total_rows = (
        joined_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    assert total_rows == 100_000 and max_rows < 30_000


def test_small_table_is_broadcast_without_shuffle(spark):
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = get_final_plan(
            joins.lookup(spark.range(100), materialize(spark.range(10)), ["id"])
        )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_table_with_large_uncompressed_size_is_not_broadcast(spark):
    df = materialize(
        spark.range(0, 1100, 1, 4).selectExpr("id", "repeat('x', 100000) AS note")
    )
    assert storage.is_within_file_limits(df, 1 << 20) and not joins.fits_broadcast(df)


def test_connected_components_on_chain_star_and_random_graphs(spark, monkeypatch):
    rng = random.Random(4)
    chain = rng.sample(range(1000), 1000)
    edges = [*zip(chain, chain[1:]), *((1500, leaf) for leaf in range(1000, 4000))]
    edges += [
        (rng.randrange(4000, 5000), rng.randrange(4000, 5000)) for _ in range(600)
    ]

    component_by_node = {node: {node} for node in range(5000)}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        larger |= smaller
        component_by_node |= dict.fromkeys(smaller, larger)

    seeds, original_moves = [], components._moves
    monkeypatch.setattr(
        components,
        "_moves",
        lambda edges, seed: seeds.append(seed) or original_moves(edges, seed),
    )
    actual_df = components.connected_components(
        spark.range(5000), create_df(spark, "a bigint, b bigint", edges)
    )
    assert_rows_equal(
        actual_df,
        [
            (node, min(members), len(members))
            for node, members in component_by_node.items()
        ],
    )
    assert len(seeds) <= 10
