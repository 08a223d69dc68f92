"""Tests for the jobs that write the user warehouse layers. All records are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from tallyline.errors import DataQualityError
from tallyline.plans.users.raw_log import raw_append
from tallyline.sources.responses import RESPONSE_SCHEMA
from tallyline.sources.tables import Layer
from tallyline.users import checks, indicators
from tallyline.users.ingestion import LOG_SCHEMA
from tallyline.users.records import TRUSTED_TABLES, join_tables
from tallyline.users.warehouse import MergedTrustedLayer, UserWarehouse
from tests.awkward_tables import (
    ABSENT,
    MAX_LONG,
    MIN_LONG,
    at,
    make_response_body,
    payload,
    user,
)
from tests.helpers import (
    assert_rows_equal,
    create_df,
    run_sql,
    settings,
    collect_tuples,
)

NOON = at("01-06 12:00")


def responses(spark, bodies: dict[int, str]):
    return create_df(
        spark,
        RESPONSE_SCHEMA,
        [(response_id, NOON, 200, body) for response_id, body in bodies.items()],
    )


def test_raw_append_preserves_record_content_and_order(spark, data_dir):
    appended_rows = (
        raw_append(spark, str(data_dir)).orderBy("response_id", "element_no").collect()
    )
    bodies = dict(
        run_sql(data_dir, "SELECT response_id, response_body FROM user_responses")
    )
    ((max_raw_id,),) = run_sql(
        data_dir, "SELECT coalesce(max(raw_id), 0) FROM raw_users"
    )
    raw_ids = [max_raw_id, *(row.raw_id for row in appended_rows)]
    assert raw_ids == sorted(set(raw_ids))
    for row in appended_rows:
        assert (
            json.loads(row.json_data)
            == json.loads(bodies[row.response_id])["users"][row.element_no]
        )


def test_extreme_response_ids_do_not_exhaust_raw_ids(spark, tmp_path):
    bodies = {
        MAX_LONG: make_response_body(user(4)),
        MIN_LONG: make_response_body(user(1), user(2)),
        0: make_response_body(None, user(3)),
    }
    appended_df = UserWarehouse(spark, str(tmp_path)).raw.append(
        responses(spark, bodies)
    )
    assert collect_tuples(
        appended_df.orderBy("raw_id").select("raw_id", "user_id")
    ) == [(1, 1), (2, 2), (4, 3), (5, 4)]


def test_reingestion_changes_only_raw_log(spark, tmp_path):
    warehouse = UserWarehouse(spark, str(tmp_path))
    responses_df = responses(
        spark,
        {
            1: make_response_body(user(1), user(2)),
            2: make_response_body(
                user(1, age=30), user(3), user(3, age=50), user(None)
            ),
            3: "<html>",
        },
    )
    first_run_rows = collect_tuples(warehouse.run(responses_df))
    log_rows = collect_tuples(warehouse.read("raw", "users"))
    assert_rows_equal(
        warehouse.read("trusted", "users").select("id", "age"),
        [(1, 30), (2, 29), (3, 50)],
    )
    assert_rows_equal(
        warehouse.read("raw", "unusable_responses").select("response_id", "outcome"),
        [(3, "bad_json")],
    )

    assert_rows_equal(warehouse.run(responses_df), first_run_rows)
    assert len(log_rows) == 6 and set(log_rows) < set(
        collect_tuples(warehouse.read("raw", "users"))
    )
    row_counts = dict(warehouse.read("quality", "row_count").collect())
    assert row_counts == dict.fromkeys(TRUSTED_TABLES, 3) | {"raw_users": 12}


def test_strict_rebuild_reports_violations_and_preserves_existing_tables(
    spark, tmp_path
):
    warehouse = UserWarehouse(spark, str(tmp_path))
    warehouse.raw.append(
        responses(spark, {1: make_response_body(user(1, phone=None), user(2))})
    )
    initial_rows = collect_tuples(join_tables(warehouse.rebuild_trusted(strict=True)))
    warehouse.raw.append(
        responses(spark, {1: make_response_body(user(2, bank=ABSENT))})
    )

    with pytest.raises(DataQualityError):
        warehouse.rebuild_trusted(strict=True)
    assert_rows_equal(
        join_tables({name: warehouse.read("trusted", name) for name in TRUSTED_TABLES}),
        initial_rows,
    )
    assert_rows_equal(
        warehouse.read("quality", "violations"),
        [(3, "missing:bank.cardType", 2), (3, "missing:bank.cardNumber", 2)],
    )
    assert collect_tuples(warehouse.rebuild_trusted()["bank"].select("user_id")) == [
        (1,)
    ]


def test_numeric_precision_is_preserved_in_raw_log_and_trusted_tables(spark, tmp_path):
    record = payload(
        1, phone="PHONE", email=["LIST"], balance="LONG", lastName='1.50 \\" 2e3'
    )
    for placeholder, number in {
        "PHONE": "12345678.50",
        "LIST": "1e999",
        "LONG": "-12345678901234567.89",
    }.items():
        record = record.replace(f'"{placeholder}"', number)
    warehouse = UserWarehouse(spark, str(tmp_path))
    log_row = warehouse.raw.append(
        responses(spark, {1: f'{{"took": 0.10, "users": [2.5, {record}]}}'})
    ).first()
    assert json.loads(log_row.json_data, parse_float=Decimal) == json.loads(
        record, parse_float=Decimal
    )
    trusted_df = warehouse.rebuild_trusted()["users"].select(
        "phone", "email", "last_name"
    )
    assert collect_tuples(trusted_df) == [("12345678.50", "[1e999]", '1.50 \\" 2e3')]


def test_duplicate_json_keys_are_accepted_with_default_spark_config(spark, tmp_path):
    record = payload(1).replace(
        '"phone"', '"x": 1, "x": 2, "age": 50, "phone": "first", "phone"'
    )
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        warehouse = UserWarehouse(spark, str(tmp_path))
        warehouse.raw.append(responses(spark, {1: f'{{"users": [{record}]}}'}))
        assert collect_tuples(
            warehouse.rebuild_trusted(strict=True)["users"].select("age", "phone")
        ) == [(50, "+999 1")]


def test_rebuild_and_merge_report_missing_id_as_violation(spark, tmp_path):
    warehouse = UserWarehouse(spark, str(tmp_path))
    expected = [(3, "null_key", None), (3, "missing:id", None)]
    warehouse.raw.append(responses(spark, {1: make_response_body(user(1))}))
    initial_tables = warehouse.rebuild_trusted(strict=True)
    warehouse.raw.append(
        responses(spark, {1: make_response_body(user(2), user(ABSENT))})
    )
    with pytest.raises(DataQualityError):
        warehouse.rebuild_trusted(strict=True)
    assert_rows_equal(warehouse.read("quality", "violations"), expected)
    assert warehouse.read("trusted", "users").count() == 1

    merged_layer = MergedTrustedLayer(spark, str(tmp_path / "merged"))
    merged_layer.merge(warehouse.raw.read(), initial_tables)
    assert_rows_equal(merged_layer.violations.read(), expected)
    assert (
        warehouse.rebuild_trusted(strict=True, reviewed_up_to=3)["users"].count() == 2
    )


def test_rebuild_repairs_partially_written_layer(spark, tmp_path):
    warehouse = UserWarehouse(spark, str(tmp_path))
    warehouse.raw.append(responses(spark, {1: make_response_body(user(1), user(2))}))
    warehouse.trusted.replace(
        "bank", create_df(spark, TRUSTED_TABLES["bank"].schema, [(9, None, None)])
    )
    assert_rows_equal(
        join_tables(warehouse.rebuild_trusted()).select("id"), [(1,), (2,)]
    )


def test_each_kpi_uses_its_own_denominator(spark):
    people = [
        (29, "Engineering"),
        (30, "Support"),
        (40, "Engineering"),
        (None, "Support"),
        (22, "Sales"),
    ]
    users_df = create_df(
        spark,
        "id int, age int",
        [*((user_id, age) for user_id, (age, _) in enumerate(people)), (9, 51)],
    )
    departments_df = create_df(
        spark,
        "user_id int, department string",
        [(user_id, department) for user_id, (_, department) in enumerate(people)],
    )
    assert dict(indicators.compute_kpis(users_df, departments_df).collect()) == {
        "pct_usuarios_ti": "80.0",
        "idade_media": "34.4",
        "total_usuarios": "6",
        "pct_menos_30": "33.33",
    }
    assert_rows_equal(
        checks.compute_it_share(users_df, departments_df),
        [(True, 2, 40.0), (False, 3, 60.0)],
    )


def test_null_kpi_is_reported_as_violation_and_not_published(spark, tmp_path, caplog):
    mart = Layer(spark, str(tmp_path))
    users_df = create_df(spark, "id int, age int", [(1, None)])
    departments_df = create_df(spark, "user_id int, department string", [])
    for _ in range(2):
        indicators.publish_kpis(indicators.compute_kpis(users_df, departments_df), mart)
    assert_rows_equal(
        mart.read(indicators.KPI_TABLE),
        [("total_usuarios", "1"), ("pct_menos_30", "0.0")],
    )
    assert_rows_equal(
        mart.read(indicators.VIOLATION_TABLE),
        [("idade_media", None), ("pct_usuarios_ti", None)],
    )
    assert "idade_media" in caplog.text


def test_merge_is_incremental_and_recovers_from_interrupted_commit(spark, tmp_path):
    initial_tables = {
        name: create_df(spark, table.schema, [])
        for name, table in TRUSTED_TABLES.items()
    }
    initial_tables["bank"] = create_df(
        spark,
        TRUSTED_TABLES["bank"].schema,
        [(1, "a", "1"), (1, "b", "2"), (None, "c", "3")],
    )
    log_rows = [(1, 1, payload(1), NOON), (2, 2, payload(2), NOON), (3, 3, "{", NOON)]
    layer = MergedTrustedLayer(spark, str(tmp_path))
    first_merge_rows = collect_tuples(
        layer.merge(create_df(spark, LOG_SCHEMA, log_rows), initial_tables)["users"]
    )

    log_df = create_df(
        spark,
        LOG_SCHEMA,
        [*log_rows, (4, 2, payload(2, age=30), NOON), (5, 4, payload(4), NOON)],
    )
    layer.merge(log_df, initial_tables)
    (tmp_path / "progress" / "batch=1" / "_SUCCESS").unlink()
    assert_rows_equal(layer.read()["users"], first_merge_rows)

    for _ in range(2):
        merged_tables = layer.merge(log_df, initial_tables)
        changes_df = merged_tables["users"].select("id", "age", "change_type")
        assert_rows_equal(
            changes_df, [(1, 29, "kept"), (2, 30, "updated"), (4, 29, "inserted")]
        )
    assert_rows_equal(
        merged_tables["bank"].select("user_id", "card_number"),
        [(1, "0001"), (2, "0001"), (4, "0001"), (None, "3")],
    )
    assert collect_tuples(layer.violations.read()) == [(3, "not_an_object", 3)]
