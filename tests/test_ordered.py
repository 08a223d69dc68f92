"""Test order-dependent operators against plain Python, using groups large enough to span many range buckets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tallyline.operators import ordered
from tallyline.operators.frames import repeat_rows
from tallyline.operators.latest import earliest_per_key, latest_per_key
from tests.helpers import assert_rows_equal, create_df, settings

SCHEMA = "key string, position bigint, value bigint"


def generate_skewed_rows(change_rate: float) -> list[tuple]:
    """Generate rows at widely spaced positions, with two hot keys (one of them null) and many small groups."""
    rng = random.Random(7)
    rows, value = [], None
    for position in sorted(rng.sample(range(-(2**61), 2**61), 2000)):
        value = rng.choice([None, 1, 2]) if rng.random() < change_rate else value
        rows.append(
            (rng.choice(["hot", None, f"cold {rng.randrange(200)}"]), position, value)
        )
    return rows


def group_rows(rows: list[tuple], keys: list[str]) -> list[list[tuple]]:
    return (
        [[row for row in rows if row[0] == key] for key in {row[0] for row in rows}]
        if keys
        else [rows]
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("change_rate", [0.0, 0.01, 0.5])
def test_collapse_runs(spark, keys, change_rate):
    rows = generate_skewed_rows(change_rate)
    runs = [
        list(run)
        for group in group_rows(rows, keys)
        for _, run in groupby(group, lambda row: row[2])
    ]
    collapsed_df = ordered.collapse_runs(
        create_df(spark, SCHEMA, rows[::-1]), keys, "position", ["value"]
    )
    assert_rows_equal(collapsed_df, [(*run[0], len(run), run[-1][1]) for run in runs])


@pytest.mark.parametrize("keys", [["key"], []])
def test_with_window_columns(spark, keys):
    rows = generate_skewed_rows(0.5)
    expected = []
    for group in group_rows(rows, keys):
        values = [row[2] for row in group]
        running_sums = accumulate(value or 0 for value in values)
        expected += [
            (*row, *window_values)
            for row, *window_values in zip(
                group, running_sums, [None, *values], [*values[1:], None]
            )
        ]
    value = F.col("value")
    result_df = ordered.with_window_columns(
        create_df(spark, SCHEMA, rows[::-1]),
        keys,
        "position",
        {"sum": value},
        {"before": value},
        {"after": value},
    )
    assert_rows_equal(result_df, expected)


def test_latest_value_is_forward_filled_across_all_null_buckets(spark):
    rows = [
        (key, position, position if position % 199 == 0 else None)
        for key, position, _ in generate_skewed_rows(0)
    ]
    expected = []
    for group in group_rows(rows, ["key"]):
        filled_values = accumulate(
            (row[2] for row in group),
            lambda acc, value: acc if value is None else value,
        )
        expected += [(*row, value) for row, value in zip(group, filled_values)]
    result_df = ordered.with_window_columns(
        create_df(spark, SCHEMA, rows),
        ["key"],
        "position",
        latest={"last": F.col("value")},
    )
    assert_rows_equal(result_df, expected)


def test_bucket_size_is_bounded_for_hot_key(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id * id AS position"
    )
    bucketed_df = ordered.with_range_buckets(df, ["key"], "position")
    assert (
        bucketed_df.groupBy("key", "_piece").count().agg(F.max("count")).first()[0]
        < 90_000 / 8
    )


def test_buckets_preserve_order_with_thousands_of_shuffle_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        bucketed_df = ordered.with_range_buckets(spark.range(500_000), [], "id")
    bucket_ids = bucketed_df.select("_piece").toArrow()["_piece"].to_pylist()
    assert (
        bucket_ids == sorted(bucket_ids)
        and max(Counter(bucket_ids).values()) < 2 * 500_000 / 4000
    )


def test_latest_and_earliest_per_key_treat_null_as_smallest(spark):
    df = create_df(
        spark, SCHEMA, [("a", None, 1), ("a", 2, None), ("a", 1, 3), (None, 5, 5)]
    )
    assert_rows_equal(
        latest_per_key(df, ["key"], ["position"], "n"),
        [("a", 2, None, 3), (None, 5, 5, 1)],
    )
    assert_rows_equal(
        earliest_per_key(df, ["key"], ["position"]), [("a", None, 1), (None, 5, 5)]
    )


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    counts = [("a", 1), ("b", 100_000), ("c", 2_000_001)]
    repeated_df = repeat_rows(create_df(spark, "name string, n bigint", counts), "n")
    assert_rows_equal(repeated_df.groupBy("name").count(), counts)
    assert (
        repeated_df.filter("name = 'c'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 2
    )
