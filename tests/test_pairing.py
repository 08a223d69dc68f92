"""Test key-based pairing against a nested-loop join, with none, some or all duplicate keys split across tiles."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyline.operators.pairing import TILE_ROWS, Outcome, Pairing
from tests.helpers import (
    assert_rows_equal,
    get_final_plan,
    create_df,
    get_physical_plan,
)

SCHEMA = "id bigint, number bigint, label string"
COLUMNS = ["number", "label"]
NULL_ROW = (None, None, None)


def generate_rows(seed: int, rows_per_key: dict[int | None, int]) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (key, rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "A", ""]))
        for key, n_rows in rows_per_key.items()
        for _ in range(n_rows)
    ]


LEFT = generate_rows(1, {1: 40, 2: 50, 3: 1, 4: 45, 6: 2, 7: 1, None: 35})
RIGHT = generate_rows(2, {1: 30, 2: 1, 3: 50, 5: 45, 6: 3, 8: 1, None: 20})
MATCHED = [
    (left, right)
    for left in LEFT
    for right in RIGHT
    if left[0] is not None and left[0] == right[0]
]
SHARED_KEYS = {left[0] for left, _ in MATCHED}
UNMATCHED = [(row, NULL_ROW) for row in LEFT if row[0] not in SHARED_KEYS]
UNMATCHED += [(NULL_ROW, row) for row in RIGHT if row[0] not in SHARED_KEYS]


def outcome(left: object, right: object) -> Outcome:
    if left is None:
        return Outcome.BOTH_NULL if right is None else Outcome.LEFT_NULL
    if right is None:
        return Outcome.RIGHT_NULL
    return Outcome.EQUAL if left == right else Outcome.DIFFERENT


@pytest.fixture(scope="module", params=[TILE_ROWS, 30, 1])
def pairing(spark, request) -> Pairing:
    return Pairing(
        create_df(spark, SCHEMA, LEFT),
        create_df(spark, SCHEMA, RIGHT),
        "id",
        COLUMNS,
        tile_rows=request.param,
    )


def get_pair_columns(pairing: Pairing) -> list:
    return [
        "left_key",
        *map(pairing.left, COLUMNS),
        "right_key",
        *map(pairing.right, COLUMNS),
    ]


@pytest.mark.parametrize("unmatched", [False, True])
def test_pairs(pairing, unmatched):
    expected = [
        left + right for left, right in MATCHED + (UNMATCHED if unmatched else [])
    ]
    assert_rows_equal(
        pairing.pairs(unmatched).select(*get_pair_columns(pairing)), expected
    )
    weighted_df = (
        pairing.weighted_pairs(unmatched)
        .groupBy(*get_pair_columns(pairing))
        .sum("n_pairs")
    )
    assert_rows_equal(
        weighted_df, [(*pair, n) for pair, n in Counter(expected).items()]
    )


def test_value_pairs(pairing):
    expected = Counter(
        (left[0], column, *(None if value is None else str(value) for value in values))
        for left, right in MATCHED
        for column, *values in zip(COLUMNS, left[1:], right[1:])
        if outcome(*values) != Outcome.EQUAL
    )
    grouped_pairs = pairing.value_pairs(skip=[Outcome.EQUAL]).groupBy(
        "key", "column_name", "left_value", "right_value"
    )
    assert_rows_equal(
        grouped_pairs.sum("n_pairs"),
        [(*value_pair, n) for value_pair, n in expected.items()],
    )


def test_outcome_counts(pairing):
    expected = Counter(
        (right[2], column, outcome(*values).value)
        for left, right in MATCHED + UNMATCHED
        for column, *values in zip(COLUMNS, left[1:], right[1:])
    )
    counts_df = pairing.outcome_counts(unmatched=True, by=["label"])
    assert_rows_equal(
        counts_df.select("by.label", "column_name", "outcome", "n_pairs"),
        [(*k, n) for k, n in expected.items()],
    )


def test_pattern_counts(pairing):
    expected = Counter(
        tuple(outcome(*values).value for values in zip(*pair))
        for pair in MATCHED + UNMATCHED
    )
    counts_df = (
        pairing.pattern_counts(unmatched=True)
        .groupBy("key_outcome", "pattern")
        .sum("n_pairs")
    )
    assert_rows_equal(
        counts_df,
        [(key_outcome, pattern, n) for (key_outcome, *pattern), n in expected.items()],
    )


def test_pattern_counts_use_inclusion_exclusion_for_high_cardinality_columns(spark):
    rng = random.Random(4)

    def generate_side_rows() -> list[tuple]:
        values = [*[None, 1, 2] * 20, *range(80)]
        return [
            (rng.choice([1, 1, 2]), *rng.choices(values, k=3), rng.choice("ab"))
            for _ in range(600)
        ]

    left_rows = generate_side_rows()
    right_rows = generate_side_rows()
    schema = "id bigint, x bigint, y int, z bigint, label string"
    pairs = [zip(a, b) for a in left_rows for b in right_rows if a[0] == b[0]]
    expected = Counter(
        tuple(outcome(*values).value for values in pair) for pair in pairs
    )
    dfs = create_df(spark, schema, left_rows), create_df(
        spark, schema.replace("bigint", "int"), right_rows
    )
    pairing = Pairing(*dfs, "id", ["x", "y", "z", "label"], tile_rows=50)
    assert len(pairing.crowds._varied_positions()) >= 2
    assert_rows_equal(
        pairing.pattern_counts(),
        [(key_outcome, pattern, n) for (key_outcome, *pattern), n in expected.items()],
    )


def test_hot_keys_are_detected_by_share_of_workload(spark):
    left_df = spark.range(400_000).selectExpr(
        "if(id < 120000, id % 3, 3 + id % 1000) AS id", "id AS number"
    )
    pairing = Pairing(
        left_df,
        spark.range(1000).selectExpr("id", "id AS number"),
        "id",
        ["number"],
        tile_rows=100,
    )
    assert_rows_equal(pairing._tiling.hot_keys.select("hot_key"), [(0,), (1,), (2,)])


def test_pattern_filter_is_not_pushed_below_aggregation(pairing):
    plan = get_physical_plan(
        pairing.pattern_counts().filter("array_contains(pattern, 1)")
    )
    assert plan.index("array_contains") < plan.index("HashAggregate")


def test_outcome_counts_handle_ten_billion_pairs_without_materializing_them(spark):
    n = 100_000
    df = spark.range(n).selectExpr("1L AS id", "id AS number")
    counts_df = Pairing(df, df, "id", ["number"]).outcome_counts()
    assert_rows_equal(
        counts_df,
        [
            ("number", Outcome.EQUAL.value, n),
            ("number", Outcome.DIFFERENT.value, n * n - n),
        ],
    )


@pytest.mark.parametrize("hot_key", ["0", "-1", "NULL"])
def test_hot_key_is_distributed_across_partitions(spark, hot_key):
    left_df = spark.range(0, 200_000, 1, 4).selectExpr(
        f"if(id % 10 > 0, {hot_key}, id) AS id", "id AS number"
    )
    right_df = spark.range(1000).selectExpr("id", "id AS number")
    pairs_df = Pairing(
        left_df, right_df, "id", ["number"], tile_rows=10_000
    ).weighted_pairs(unmatched=True)
    partition_counts_df = pairs_df.groupBy(F.spark_partition_id()).agg(
        F.sum("n_pairs").alias("n")
    )
    max_count, total_count = partition_counts_df.agg(F.max("n"), F.sum("n")).first()
    assert total_count == 200_900
    assert max_count < total_count / 2


def test_identical_rows_of_hot_key_are_distributed_across_partitions(spark):
    left_df = spark.range(0, 200_000, 1, 40).selectExpr(
        "least(id, 0) AS id", "1L AS number"
    )
    pairs_df = Pairing(
        left_df, spark.range(3).selectExpr("id", "id AS number"), "id", ["number"]
    ).pairs(unmatched=True)
    max_count, total_count = (
        pairs_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    assert total_count == 200_002 and max_count < total_count / 2


def test_rows_replicated_to_empty_tiles_are_not_reported_as_unmatched(spark):
    left_df = spark.range(0, 50, 1, 1).selectExpr("0L AS id", "1L AS number")
    right_df = create_df(spark, "id bigint, number bigint", [(0, 2)])
    pairs_df = Pairing(left_df, right_df, "id", ["number"], tile_rows=1).pairs(
        unmatched=True
    )
    assert_rows_equal(pairs_df, [(0, 1, 0, 2)] * 50)


@pytest.mark.parametrize(
    ("left_key", "right_key"),
    [
        ("int(id % 20)", "id"),
        ("double(id % 20) * -1", "double(-id)"),
        (
            "concat('a', id % 20) COLLATE UTF8_LCASE",
            "concat('A', id) COLLATE UTF8_LCASE",
        ),
    ],
)
def test_equal_join_keys_with_different_representations_map_to_same_tile(
    spark, left_key, right_key
):
    left_df = spark.range(100).selectExpr(f"{left_key} AS id", "id AS number")
    right_df = spark.range(20).selectExpr(f"{right_key} AS id", "id AS number")
    assert (
        Pairing(left_df, right_df, "id", ["number"], tile_rows=2).pairs().count() == 100
    )


def test_hot_key_adds_no_extra_shuffle(spark):
    left_df = spark.range(100_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "id AS number"
    )
    pairs_df = Pairing(left_df, left_df.filter("id = number"), "id", ["number"]).pairs(
        unmatched=True
    )
    plan = get_final_plan(pairs_df.filter("left_0 IS NULL"))
    assert "left_tile" in plan and plan.count("ShuffleQueryStage") == 2
