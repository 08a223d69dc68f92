"""Tests for reconciliation, its summary reports and the jobs that write its output."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyline.applications import jobs
from tallyline.applications.copies import (
    ATTRIBUTES,
    JOIN_KEY,
    NO_OCCUPATION,
    ReplicaPair,
)
from tallyline.errors import DataQualityError
from tallyline.operators import keys, root_causes
from tallyline.operators.compare import KeyedTable, key_divergence
from tallyline.operators.frames import union_all
from tallyline.operators.reconcile import (
    CONSISTENT,
    INCONSISTENT,
    Reconciliation,
    SideLabels,
)
from tallyline.plans.applications.sql import RECONCILE_APPLICATIONS
from tallyline.plans.inputs import load_copies
from tallyline.sources.tables import Layer
from tests.awkward_tables import EDGE_CASE_TABLES, NAN, SCHEMAS, gcp_row, local_row
from tests.helpers import assert_rows_equal, create_df, run_sql, collect_tuples


def make_copies(spark, gcp_rows: list[tuple], local_rows: list[tuple]) -> ReplicaPair:
    return ReplicaPair(
        create_df(spark, SCHEMAS["application_record_gcp"], gcp_rows),
        create_df(spark, SCHEMAS["application_record_local"], local_rows),
    )


def test_reconciliation_classifies_matches_mismatches_nulls_and_missing_keys(spark):
    left_df = create_df(
        spark,
        "id int, x string",
        [(1, "a"), (2, "a"), (3, None), (4, "a"), (5, None), (6, "a"), (None, "a")],
    )
    right_df = create_df(
        spark,
        "id int, x string",
        [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, None), (7, "a")],
    )
    result_df = Reconciliation(
        left_df, right_df, "id", ["x"], SideLabels("OLD", "NEW")
    ).table()
    assert result_df.columns[:5] == [
        "id",
        "verifica_id",
        "x_old",
        "x_new",
        "verifica_x",
    ]
    assert_rows_equal(
        result_df.select(
            "id", "verifica_id", "verifica_x", "validacao_geral", "validacao_faseada"
        ),
        [
            (1, "Ok", "Ok", CONSISTENT, "Ok"),
            (2, "Ok", "N-Ok", INCONSISTENT, "verifica_x: N-Ok"),
            (3, "Ok", "Null no OLD", INCONSISTENT, "verifica_x: Null no OLD"),
            (4, "Ok", "Null no NEW", INCONSISTENT, "verifica_x: Null no NEW"),
            (5, "Ok", "N-Ok", INCONSISTENT, "verifica_x: N-Ok"),
            (
                6,
                "Ausente no NEW",
                "Null no NEW",
                INCONSISTENT,
                "verifica_id: Ausente no NEW",
            ),
            (
                7,
                "Ausente no OLD",
                "Null no OLD",
                INCONSISTENT,
                "verifica_id: Ausente no OLD",
            ),
            (None, "Ok", "Null no NEW", INCONSISTENT, "verifica_x: Null no NEW"),
        ],
    )


@pytest.fixture(scope="module")
def full_size_copies(spark, tmp_path_factory) -> ReplicaPair:
    """Build synthetic replicas of about 440,000 rows with the defect types and counts of a real faulty load."""
    # (ID count, GCP rows per ID, local work phone flag, GCP work phone flag, local occupation)
    groups = [
        (82_852, 1, 1, 1.0, "Teacher"),
        (2_063, 2, 1, 1.0, "Teacher"),
        (37_169, 1, 0, 0.0, None),
        (937, 2, 0, 0.0, None),
        (94_075, 1, 0, None, None),
        (176_438, 1, 0, None, "Teacher"),
        (40_925, 1, 1, None, "Teacher"),
        (2_039, 0, 0, None, "Teacher"),
        (2_012, 0, 0, None, None),
    ]
    gcp_dfs, local_dfs = [], []
    for index, (
        n_ids,
        gcp_rows_per_id,
        local_phone,
        gcp_phone,
        occupation,
    ) in enumerate(groups):
        template = make_copies(
            spark,
            [
                gcp_row(
                    0,
                    flag_work_phone=gcp_phone,
                    occupation_type=occupation or NO_OCCUPATION,
                )
            ]
            * gcp_rows_per_id,
            [local_row(0, flag_work_phone=local_phone, occupation_type=occupation)],
        )
        ids = F.explode(
            F.sequence(
                F.col(JOIN_KEY) + index * 10**6, F.lit(index * 10**6 + n_ids - 1)
            )
        )
        gcp_dfs.append(template.gcp.withColumn(JOIN_KEY, ids))
        local_dfs.append(template.local.withColumn(JOIN_KEY, ids))
    layer = Layer(spark, str(tmp_path_factory.mktemp("copies")))
    return ReplicaPair(
        layer.replace("gcp", union_all(gcp_dfs)),
        layer.replace("local", union_all(local_dfs)),
    )


def test_full_size_reconciliation(spark, full_size_copies, tmp_path):
    output = Layer(spark, str(tmp_path))
    validation_df = jobs.write_reconciliation(full_size_copies, output)
    errors_df = output.read(jobs.VALIDATION_ERRORS)
    summary = jobs.ValidationTables.in_layer(output).reports()
    phone_error = "verifica_flag_work_phone: Null no GCP"
    occupation_error = "verifica_occupation_type: Null no LCL"

    assert (
        len(validation_df.columns) == 56 and errors_df.columns == validation_df.columns
    )
    assert (
        collect_tuples(keys.result_size(*full_size_copies, JOIN_KEY))
        == collect_tuples(summary["totals"])
        == [(441_510, 438_510)]
    )
    assert collect_tuples(summary["verdicts"]) == [
        (CONSISTENT, 86_978),
        (INCONSISTENT, 354_532),
    ]
    assert [row[1:] for row in collect_tuples(summary["scenarios"])] == [
        (phone_error, 217_363),
        (f"{phone_error}, {occupation_error}", 94_075),
        (occupation_error, 39_043),
        ("verifica_id: Ausente no GCP", 4_051),
    ]
    assert collect_tuples(summary["work_phone"]) == [
        ("Null no GCP", None, False, 270_513),
        ("Null no GCP", None, True, 40_925),
    ]
    assert collect_tuples(summary["occupation"]) == [
        ("Null no LCL", NO_OCCUPATION, None, 133_118)
    ]


def test_full_size_divergence(full_size_copies):
    gcp_df, local_df = full_size_copies
    divergence_counts = dict(
        key_divergence(
            KeyedTable("local", local_df, JOIN_KEY), KeyedTable("gcp", gcp_df, JOIN_KEY)
        ).collect()
    )
    expected = dict.fromkeys([JOIN_KEY, *ATTRIBUTES], 4_051) | {
        "flag_work_phone": 315_489,
        "occupation_type": 135_157,
    }
    assert divergence_counts == expected | dict.fromkeys(
        ["code_gender", "amt_income_total", "days_birth"], 441_510
    )


def test_rerun_after_failure_between_writes_leaves_tables_consistent(
    spark, tmp_path, monkeypatch
):
    output = Layer(spark, str(tmp_path))
    jobs.write_reconciliation(make_copies(spark, [gcp_row(1)], []), output)
    replicas = make_copies(spark, [gcp_row(1), gcp_row(2)], [local_row(1)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(jobs, "inconsistent_rows", lambda _: 1 / 0)
        jobs.write_reconciliation(replicas, output)
    jobs.write_reconciliation(replicas, output)
    assert_rows_equal(output.read(jobs.VALIDATION).select(JOIN_KEY), [(1,), (2,)])
    assert_rows_equal(output.read(jobs.VALIDATION_ERRORS).select(JOIN_KEY), [(2,)])


def test_strict_reconciliation_fails_before_overwriting_output(spark, tmp_path):
    output = Layer(spark, str(tmp_path))
    jobs.write_reconciliation(make_copies(spark, [gcp_row(1)], []), output, strict=True)
    with pytest.raises(DataQualityError, match="amt_income_total"):
        jobs.write_reconciliation(
            make_copies(spark, [gcp_row(2, amt_income_total=NAN)], []),
            output,
            strict=True,
        )
    assert_rows_equal(output.read(jobs.VALIDATION).select(JOIN_KEY), [(1,)])


def reference_greedy_fixes(error_sets: list[set[str]]) -> list[tuple]:
    steps = []
    while error_sets := [messages for messages in error_sets if messages]:
        affected = Counter(message for messages in error_sets for message in messages)
        resolved = Counter(
            min(messages) for messages in error_sets if len(messages) == 1
        )
        best_fix = min(
            affected,
            key=lambda message: (-resolved[message], -affected[message], message),
        )
        steps.append(
            (
                len(steps) + 1,
                best_fix,
                affected[best_fix],
                resolved[best_fix],
                len(error_sets) - resolved[best_fix],
            )
        )
        error_sets = [messages - {best_fix} for messages in error_sets]
    return steps


def test_fix_priority_matches_greedy_reference(spark, data_dir):
    error_sets = [
        set(messages)
        for (messages,) in run_sql(
            data_dir, f"SELECT lista_erros FROM ({RECONCILE_APPLICATIONS})"
        )
    ]
    assert collect_tuples(
        root_causes.prioritize_fixes(load_copies(spark, str(data_dir)).reconcile())
    ) == reference_greedy_fixes(error_sets)


def test_repair_records_every_dropped_row(spark, awkward_dir, tmp_path):
    output = Layer(spark, str(tmp_path))
    jobs.write_repaired_replica(load_copies(spark, str(awkward_dir)), output)
    expected = []
    for side, table in (
        ("gcp", "application_record_gcp"),
        ("lcl", "application_record_local"),
    ):
        for key, n_rows in Counter(row[0] for row in EDGE_CASE_TABLES[table]).items():
            reason, n_dropped = (
                ("null_id", n_rows) if key is None else ("superseded", n_rows - 1)
            )
            expected += [(side, key, reason)] * n_dropped
    assert_rows_equal(
        output.read(jobs.DROPPED).select("side", JOIN_KEY, "reason"), expected
    )
