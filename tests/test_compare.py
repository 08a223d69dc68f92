"""Tests for the parity report between two arbitrary tables."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tallyline.operators.compare import (
    KeyedTable,
    column_parity,
    compare,
    key_divergence,
)
from tallyline.operators.distributions import totals_and_ranges
from tallyline.sources.scratch import materialize
from tests.awkward_tables import NAN
from tests.helpers import get_final_plan, create_df, collect_tuples


def collect_key_divergence(
    source_df, target_df, source_key="id", target_key="id", **options
) -> dict[str, int]:
    tables = KeyedTable("source", source_df, source_key), KeyedTable(
        "target", target_df, target_key
    )
    return dict(key_divergence(*tables, **options).collect())


def test_report_lists_matching_columns_first_and_describes_mismatches(spark):
    source_rows = [(1, 1, "a", 0), (2, 10**7, "a", 0), (3, 5, None, 0)]
    target_rows = [(1, 1.0, "a", 0), (2, 1e7, "b", 0), (3, 5.0, "c", 0)]
    source_df = create_df(spark, "ID int, n bigint, label string, old int", source_rows)
    target_df = create_df(spark, "id int, N double, label string, new int", target_rows)
    as_of = datetime(2025, 1, 6, 12)
    report_df = compare(
        KeyedTable("a", source_df, "id"), KeyedTable("b", target_df, "ID"), as_of
    )
    label_errors = "Valores nulos: 1 vs 0; Distintos: 1 vs 3; Contagem total: 2 vs 3; Divergências por PK: 2"
    assert {row[:3] for row in collect_tuples(report_df)} == {(as_of, "a", "b")}
    assert [row[3:] for row in collect_tuples(report_df)] == [
        ("id", "int", "int", "OK", 0, 0, 3, 3, 3, 3, 0, "", "OK"),
        ("label", "string", "string", "OK", 1, 0, 1, 3, 2, 3, 2, label_errors, "ERROR"),
        (
            "n",
            "bigint",
            "double",
            "TYPE_MISMATCH",
            0,
            0,
            3,
            3,
            3,
            3,
            0,
            "Tipo de dado: bigint vs double",
            "ERROR",
        ),
        (
            "new",
            None,
            "int",
            "MISSING_IN_SRC",
            None,
            0,
            None,
            1,
            None,
            3,
            0,
            "",
            "ERROR",
        ),
        (
            "old",
            "int",
            None,
            "MISSING_IN_TGT",
            0,
            None,
            1,
            None,
            3,
            None,
            0,
            "",
            "ERROR",
        ),
    ]


def test_compare_supports_arbitrary_schemas(spark):
    def build_df(entries: str, number: int):
        return spark.range(3).selectExpr(
            "id AS `the.key`",
            f"map({entries}) AS `a map`",
            f"array(named_struct('inner', map({entries}))) AS `back``tick`",
            "parse_json('{\"a\": [1]}') AS column_name",
            f"named_struct('n', {number}) AS value",
            "X'FF00' AS key",
            "NULL AS `0`",
            "DATE '2025-01-06' AS table_name",
        )

    source_df = build_df("'a', 1, 'b', 2", 1)
    target_df = build_df("'b', 2, 'a', 1", 2)
    report_df = compare(
        KeyedTable("a", source_df, "the.key"), KeyedTable("b", target_df, "the.key")
    )
    statuses = {
        row.column_name: (row.divergent, row.final_status)
        for row in report_df.collect()
    }
    assert statuses == dict.fromkeys(source_df.columns, (0, "OK")) | {
        "value": (3, "ERROR")
    }


@pytest.mark.parametrize("tile_rows", [1, 1000])
def test_comparison_is_null_and_nan_safe_and_duplicate_keys_fan_out(spark, tile_rows):
    source_rows = [(1, NAN), (1, 0.0), (1, None), (2, None), (3, 1.0), (None, 1.0)]
    target_rows = [(1, NAN), (1, -0.0), (1, None), (None, 1.0)]
    dfs = [
        create_df(spark, "id int, x double", rows)
        for rows in (source_rows, target_rows)
    ]
    assert collect_key_divergence(*dfs, tile_rows=tile_rows) == {"id": 2, "x": 6 + 3}


def test_join_keys_with_different_names_and_types_match_as_strings(spark):
    source_df = create_df(
        spark, "id decimal(5,1), x int", [(Decimal("7.0"), 1), (Decimal("8.0"), 1)]
    )
    target_df = create_df(spark, "code string, x bigint", [("7", 1), ("eight", 1)])
    assert collect_key_divergence(source_df, target_df, target_key="code") == {"x": 2}


def test_compare_handles_tables_without_common_columns(spark):
    report_df = compare(
        KeyedTable("a", spark.range(2), "id"),
        KeyedTable("b", spark.range(2).toDF("no"), "no"),
    )
    assert collect_tuples(report_df.select("type_status", "divergent")) == [
        ("MISSING_IN_TGT", 0),
        ("MISSING_IN_SRC", 0),
    ]


def test_missing_key_column_raises(spark):
    with pytest.raises(ValueError, match="target has no key column code"):
        collect_key_divergence(spark.range(1), spark.range(1), target_key="code")


def test_key_divergence_uses_single_join_for_wide_tables(spark):
    wide_df = spark.range(10).selectExpr(
        "id", *[f"id + {i} AS c{i}" for i in range(150)]
    )
    plan = get_final_plan(
        key_divergence(
            KeyedTable("a", wide_df, "id"),
            KeyedTable("b", wide_df.filter("id > 0"), "id"),
        )
    )
    assert plan.count("Join ") == 1


def test_totals_preserve_decimal_scale_without_intermediate_overflow(spark):
    huge, tiny = Decimal("9e28"), Decimal("1e-9")
    schema = "cancels decimal(38,9), overflows decimal(38,9)"
    left_df = create_df(
        spark,
        schema,
        [(huge, huge), (huge, huge), (-huge, None), (-huge, None), (tiny, None)],
    )
    right_df = create_df(spark, schema, [(-2 * tiny, None)])
    totals_df = totals_and_ranges(left_df, right_df, ["cancels", "overflows"])
    assert sorted(collect_tuples(totals_df)) == [
        ("cancels", tiny, -2 * tiny, 3 * tiny, -huge, -2 * tiny, huge, -2 * tiny),
        ("overflows", None, 0, None, huge, None, huge, None),
    ]


def test_column_parity_scans_each_table_once_with_mixed_types(spark):
    columns = [
        "id",
        "string(id % 2) AS label",
        "double(nullif(id, 0)) AS amount",
        "map(1, id % 3) AS entries",
    ]
    source_df, target_df = (
        materialize(spark.range(size).selectExpr(*columns)) for size in (4, 5)
    )
    parity_df = column_parity(source_df, target_df)
    assert get_final_plan(parity_df).count("FileScan") == 2
    counts = {
        row.column_name: (row.src_nulls, row.src_distinct, row.tgt_distinct)
        for row in parity_df.collect()
    }
    assert counts == {
        "id": (0, 4, 5),
        "label": (0, 2, 2),
        "amount": (1, 3, 4),
        "entries": (0, 3, 3),
    }
