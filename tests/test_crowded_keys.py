"""Tests that reports stay exact, and scale linearly where possible, when the join key is skewed on both sides."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from tallyline.applications.copies import JOIN_KEY
from tallyline.operators import contents, encodings, mismatches, root_causes, summaries
from tallyline.operators.pairing import Pairing
from tallyline.operators.reconcile import Reconciliation, SideLabels
from tallyline.plans.catalog import QUERIES
from tallyline.plans.inputs import GCP_TABLE, LOCAL_TABLE, load_copies
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    collect_tuples,
)
from tests.test_queries import get_reference_sql

SIDES = SideLabels("A", "B")
PAIRING_QUERIES = (
    "reconcile_applications",
    "error_scenarios",
    "drilldown_work_phone",
    "verdict_matrix",
    "top_mismatch_pairs",
    "divergent_cells",
    "reconcile_residual_errors",
    "error_rate_by_segment",
    "error_cooccurrence",
    "scale_factor_discovery",
    "value_mapping_discovery",
    "key_divergence",
)


@pytest.fixture(scope="module")
def crowded_dir(spark, sample_dir, awkward_dir, tmp_path_factory) -> Path:
    """Write both sample tables with the edge-case rows appended and two hot keys in common."""
    data_dir = tmp_path_factory.mktemp("crowded")
    for table, n_key1, n_key2 in ((GCP_TABLE, 1900, 10), (LOCAL_TABLE, 0, 1900)):
        duckdb.execute(f"""COPY (
                SELECT * REPLACE (1::BIGINT AS id) FROM '{awkward_dir}/{table}.parquet'
                UNION ALL
                SELECT * EXCLUDE (n) REPLACE (if(n <= {n_key1}, 1, if(n <= {n_key1 + n_key2}, 2, id)) AS id)
                FROM (SELECT *, row_number() OVER () AS n FROM '{sample_dir}/{table}.parquet')
            ) TO '{data_dir}/{table}.parquet'""")
    hot_keys = load_copies(spark, str(data_dir)).reconcile().pairing.crowds
    assert_rows_equal(hot_keys.rows["left"].select("left_key").distinct(), [(1,), (2,)])
    return data_dir


@pytest.mark.parametrize("name", PAIRING_QUERIES)
def test_query_matches_reference_sql(spark, crowded_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, str(crowded_dir)), crowded_dir, get_reference_sql(name)[0]
    )


@pytest.mark.parametrize("nulls_equal", [False, True])
def test_skew_optimizations_match_brute_force(spark, nulls_equal):
    rng = random.Random(3)

    def generate_rows(sizes: dict[int, int]) -> list[tuple]:
        rows = []
        for key, size in sizes.items():
            labels = rng.choice([["a"], ["a", None], [None], ["a", "b"]])
            notes = rng.choice([["x"], ["x", None], ["x", "y", None]])
            codes = [str(code) for code in range(25 if key < 3 else 1)]
            rows += [
                (key, *map(rng.choice, (codes, labels, notes))) for _ in range(size)
            ]
        return rows

    sizes = {
        1: 60,
        2: 20,
        **dict.fromkeys(range(3, 30), 10),
        **dict.fromkeys(range(30, 40), 2),
    }
    left = generate_rows(sizes)
    right = generate_rows(sizes)
    columns = ["code", "label", "note"]
    dfs = [
        create_df(spark, "id int, code string, label string, note string", rows)
        for rows in (left, right)
    ]
    reconciliation = Reconciliation(
        *dfs, JOIN_KEY, columns, SIDES, nulls_equal, tile_rows=50
    )

    def find_mismatches(a: tuple, b: tuple) -> list[tuple]:
        cells = zip(columns, a[1:], b[1:])
        return [
            (column, x, y)
            for column, x, y in cells
            if x != y or (x is None and not nulls_equal)
        ]

    diffs_by_key = {
        key: [find_mismatches(a, b) for a in left for b in right if a[0] == b[0] == key]
        for key in sizes
    }
    counts = Counter(
        cell for diffs in diffs_by_key.values() for diff in diffs for cell in diff
    )
    ranking = sorted(
        counts, key=lambda cell: (-counts[cell], cell[1] or "", cell[2] or "")
    )
    expected = [
        (*cell, counts[cell])
        for column in columns
        for cell in [c for c in ranking if c[0] == column][:4]
    ]
    assert_rows_equal(
        mismatches.top_value_pairs(reconciliation, 4).drop("place", "verdict"), expected
    )

    expected = []
    for key, diffs in diffs_by_key.items():
        unexplained = [
            {column for column, x, _ in diff if (column, x) != ("note", None)}
            for diff in diffs
        ]
        if names := [
            column for column in columns if column in set().union(*unexplained)
        ]:
            expected.append(
                (key, len(diffs), sum(map(bool, unexplained)), ",".join(names))
            )
    assert_rows_equal(
        mismatches.unexplained_keys(reconciliation, {"note": lambda a, _: a.isNull()}),
        expected,
    )


def test_reports_cover_ten_billion_pairs_without_materializing_them(spark):
    n = 100_000
    left_df = spark.range(n).selectExpr(
        "least(id, 0) AS id", f"{2 * n} + id AS number", "id % 2 AS note"
    )
    right_df = spark.range(n).selectExpr(
        "least(id, 0) AS id", f"{2 * n} + greatest(id, 2) AS number", "0L AS note"
    )
    reconciliation = Reconciliation(
        left_df, right_df, JOIN_KEY, ["number", "note"], SIDES
    )

    top_pairs_df = mismatches.top_value_pairs(reconciliation, 1).drop(
        "place", "verdict"
    )
    assert_rows_equal(
        top_pairs_df,
        [("number", str(2 * n), str(2 * n + 2), 3), ("note", "1", "0", n * n // 2)],
    )

    unexplained_df = mismatches.unexplained_keys(
        reconciliation, {"note": lambda a, b: a > b}
    )
    assert collect_tuples(unexplained_df) == [(0, n * n, n * n - n, "number")]

    factors_df = encodings.infer_scale_factors(
        Pairing(left_df, right_df, JOIN_KEY, ["number"])
    ).drop("pair_share")
    assert_rows_equal(
        factors_df, [("number", 1, 0, n), ("number", None, None, n * n - n)]
    )


def test_counts_error_combinations_for_hot_keys_without_materializing_pairs(spark):
    n = 100_000
    left_df = spark.range(2 * n).selectExpr(
        "id % 2 AS id", "id div 2 AS number", "id div 4 AS half", "id % 2 AS note"
    )
    reconciliation = Reconciliation(
        left_df,
        left_df.replace(1, 0, "note"),
        JOIN_KEY,
        ["number", "half", "note"],
        SIDES,
    )

    number, half, note = (
        f"verifica_{column}: N-Ok" for column in reconciliation.columns
    )
    counts = {(): n, (number,): n, (number, half): n * n - 2 * n}
    expected = [
        (", ".join(errors + extra) or "Ok", count)
        for errors, count in counts.items()
        for extra in ((), (note,))
    ]
    assert_rows_equal(
        summaries.scenario_counts(reconciliation.error_lists()).drop("validacao_geral"),
        expected,
    )
    assert [
        step.error_message
        for step in root_causes.prioritize_fixes(reconciliation).collect()
    ] == [number, half, note]

    top_pairs_df = mismatches.top_value_pairs(reconciliation, 1).drop(
        "place", "verdict"
    )
    assert_rows_equal(
        top_pairs_df,
        [("number", "0", "1", 2), ("half", "0", "1", 8), ("note", "1", "0", n * n)],
    )


def test_rekeyed_rows_are_matched_for_every_duplicate_record(spark):
    n = 30_000
    left_df = spark.range(n).selectExpr("id", "1L AS born", "'a' AS x", "'b' AS y")
    right_rows = [
        (-1, 1, "a", "b"),
        (-2, 1, None, "b"),
        (-3, 1, "c", "c"),
        (-4, 2, "a", "b"),
        (0, 1, "a", "b"),
    ]
    right_df = create_df(
        spark, "id bigint, born bigint, x string, y string", right_rows
    )
    matches_df = contents.match_rekeyed_rows(
        left_df, right_df, JOIN_KEY, "born", ["x", "y"]
    )
    assert_rows_equal(
        matches_df.groupBy("right_key", "n_differences").count(),
        [(-1, 0, n - 1), (-2, 1, n - 1)],
    )
