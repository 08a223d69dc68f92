"""Tests for the trained models, evaluated on held-out data."""

from __future__ import annotations

import random
import string
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyline.applications import estimates
from tallyline.models import learners
from tallyline.models.blocking import (
    block_pairs,
    candidate_links,
    exact_blocking_keys,
    expand_id_pairs,
    nearly_spelled,
)
from tallyline.models.rule_mining import learn_rules
from tallyline.models.rules import Rule, check_rules
from tallyline.plans.applications import diagnosis
from tallyline.plans.inputs import GCP_TABLE, LOCAL_TABLE
from tallyline.plans.users.trusted import fuzzy_user_matches
from tallyline.sources.scratch import materialize
from tallyline.sources.tables import load_table
from tallyline.users.identity import score_account_pairs
from tallyline.users.records import TRUSTED_TABLES
from tests.awkward_tables import NAN, SCHEMAS, gcp_row, local_row
from tests.helpers import assert_rows_equal, create_df, run_sql, collect_tuples


def load_unique_id_rows(data_dir: Path, table: str) -> pd.DataFrame:
    """Load the rows whose id is non-null and unique, indexed by id."""
    pdf = pd.read_parquet(data_dir / f"{table}.parquet")
    return pdf.dropna(subset="id").drop_duplicates("id", keep=False).set_index("id")


def test_work_phone_imputation(spark, data_dir, sample_dir):
    result_pdf = diagnosis.impute_work_phone(spark, str(data_dir)).toPandas()
    missing_flag_sql = f"""SELECT id FROM {GCP_TABLE} WHERE id IS NOT NULL
               EXCEPT SELECT id FROM {GCP_TABLE} WHERE flag_work_phone IN (0, 1)"""
    assert_rows_equal(zip(result_pdf.id.tolist()), run_sql(data_dir, missing_flag_sql))
    assert (
        result_pdf.probability.between(0, 1).all()
        and (result_pdf.predicted_flag == (result_pdf.probability >= 0.5)).all()
    )

    if data_dir == sample_dir:
        gcp_pdf = load_unique_id_rows(data_dir, GCP_TABLE)
        base_rates = (
            gcp_pdf[gcp_pdf.flag_work_phone.isin([0, 1])]
            .groupby("flag_phone")
            .flag_work_phone.mean()
        )
        result_pdf["simple"] = result_pdf.id.map(gcp_pdf.flag_phone).map(base_rates)
        result_pdf["truth"] = result_pdf.id.map(
            load_unique_id_rows(data_dir, LOCAL_TABLE).flag_work_phone
        )
        eval_pdf = result_pdf[result_pdf.truth.isin([0, 1])].dropna()
        assert ((eval_pdf.probability - eval_pdf.truth) ** 2).mean() < 0.95 * (
            (eval_pdf.simple - eval_pdf.truth) ** 2
        ).mean()


def test_work_phone_probability_defaults_to_half_without_training_rows(spark):
    gcp_df = create_df(
        spark, SCHEMAS[GCP_TABLE], [gcp_row(1, flag_work_phone=None), (2, *[None] * 18)]
    )
    assert_rows_equal(
        estimates.predict_work_phone(gcp_df), [(1, 0.5, True), (2, 0.5, True)]
    )


def test_occupation_imputation(spark, data_dir, sample_dir):
    result_df = diagnosis.impute_occupation(spark, str(data_dir))
    known_occupations_sql = f"""SELECT id, min(occupation_type) FILTER (trim(occupation_type, ' ') <> '')
                FROM {LOCAL_TABLE} WHERE id IS NOT NULL GROUP BY id"""
    assert_rows_equal(
        result_df.select("id", "known_occupation"),
        run_sql(data_dir, known_occupations_sql),
    )
    result_pdf = result_df.toPandas()
    assert result_pdf.predicted_occupation.isin(
        result_pdf.known_occupation.dropna()
    ).all()
    assert result_pdf.confidence.between(0, 1).all()

    if data_dir == sample_dir:
        eval_pdf = result_pdf.assign(
            education=result_pdf.id.map(
                load_unique_id_rows(data_dir, LOCAL_TABLE).name_education_type
            )
        ).dropna()
        baseline_accuracy = pd.crosstab(
            eval_pdf.education, eval_pdf.known_occupation
        ).max(axis=1).sum() / len(eval_pdf)
        accuracy = (eval_pdf.predicted_occupation == eval_pdf.known_occupation).mean()
        assert accuracy > baseline_accuracy + 0.05
        assert eval_pdf.confidence.mean() == pytest.approx(accuracy, abs=0.08)


def test_occupation_prediction_has_no_target_leakage(spark):
    rows = [
        local_row(i, occupation_type=f"job {i}", name_housing_type=f"home {i}")
        for i in range(20)
    ]
    result_df = estimates.predict_occupation(
        create_df(spark, SCHEMAS[LOCAL_TABLE], rows)
    )
    assert result_df.where("predicted_occupation <> known_occupation").count() == 20
    single_row_df = estimates.predict_occupation(
        create_df(spark, SCHEMAS[LOCAL_TABLE], rows[:1])
    )
    assert collect_tuples(single_row_df) == [(0, "job 0", None, None)]


def test_classifier_predicts_rare_labels_at_high_cardinality(spark):
    train_rows = [("common", -1)] * 600 + [
        (f"label {i}", i) for i in range(300) for _ in range(5)
    ]
    train_df = learners.with_features(
        create_df(spark, "label string, x int", train_rows), ["x"], []
    )
    predictions_df = learners.learn_class(train_df)(train_df)
    assert predictions_df.where(
        "predicted = label AND confidence BETWEEN 0.5 AND 1"
    ).count() == len(train_rows)


def test_classifier_works_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    train_df = learners.with_features(
        create_df(spark, "label string, x int", [("a", 0), ("b", 1)] * 50), ["x"], []
    )
    assert (
        learners.learn_class(train_df)(train_df).where("predicted = label").count()
        == 100
    )


def test_rare_categories_affect_predictions_at_high_cardinality(spark):
    train_rows = [
        (float(i % 2), i) for i in range(1100) for _ in range(2 if i < 1000 else 1)
    ] + [(0.0, -1)] * 3000
    train_df = learners.with_features(
        create_df(spark, "label double, x int", train_rows).withColumn(
            "no", F.col("x")
        ),
        ["x"],
        [],
    )
    rare_df = (
        learners.fit_logistic_regression(train_df)(train_df)
        .where("no >= 1000")
        .groupBy("label")
        .avg("probability")
    )
    mean_probabilities = dict(rare_df.collect())
    assert mean_probabilities[1] > mean_probabilities[0] + 0.1


def test_income_outliers(spark, data_dir, sample_dir):
    result_df = diagnosis.implausible_incomes(spark, str(data_dir))
    incomes_sql = f"""SELECT DISTINCT id, amt_income_total FROM {GCP_TABLE}
                  WHERE id IS NOT NULL AND isfinite(amt_income_total) AND amt_income_total > 0"""
    assert_rows_equal(
        result_df.select("id", "amt_income_total"), run_sql(data_dir, incomes_sql)
    )
    result_pdf = result_df.toPandas()
    ratio_to_expected = result_pdf.amt_income_total / result_pdf.expected_income
    assert (
        np.isfinite(result_pdf.expected_income).all()
        and (result_pdf.expected_income > 0).all()
    )
    assert (result_pdf.is_suspect == ~ratio_to_expected.between(0.1, 10)).all()

    if data_dir == sample_dir:
        ratio_to_median = (
            result_pdf.amt_income_total / result_pdf.amt_income_total.median()
        )
        assert (
            np.log(ratio_to_expected).abs().median()
            < 0.8 * np.log(ratio_to_median).abs().median()
        )
        assert (
            result_pdf.is_suspect[ratio_to_median < 1 / 50].mean() > 0.95
            and result_pdf.is_suspect.mean() < 0.01
        )


def test_expected_income_has_no_target_leakage(spark, data_root):
    gcp_df = load_table(spark, str(data_root / "sf0.001"), GCP_TABLE)
    is_selected = (
        F.col("id") == gcp_df.where("amt_income_total > 0").agg(F.max("id")).first()[0]
    )
    modified_df = gcp_df.withColumn(
        "amt_income_total",
        F.when(is_selected, 1.0).otherwise(F.col("amt_income_total")),
    )
    before, after = (
        estimates.detect_income_outliers(df).where(is_selected).first()
        for df in (gcp_df, modified_df)
    )
    assert after.is_suspect and after.expected_income == pytest.approx(
        before.expected_income
    )


def test_expected_income_comes_from_other_applicants_with_same_features(spark):
    rows = [gcp_row(1, amt_income_total=100.0), gcp_row(2, amt_income_total=1e6)]
    result_df = estimates.detect_income_outliers(
        create_df(spark, SCHEMAS[GCP_TABLE], rows)
    )
    assert_rows_equal(result_df, [(1, 100.0, 1e6, True), (2, 1e6, 100.0, True)])


def generate_person(rng: random.Random) -> dict:
    def random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    return {
        "first_name": rng.choice(["João", "Márcia", "Ana", "Pedro", "Beatriz", "Caio"]),
        "last_name": (
            random_string(string.ascii_lowercase, 7) if rng.random() < 0.9 else "silva"
        ),
        "age": rng.randrange(18, 80),
        "gender": rng.choice(["female", "male", None]),
        "email": f"{random_string(string.ascii_lowercase, 9)}@mail.example",
        "phone": random_string(string.digits, 10) if rng.random() < 0.67 else "000",
        "city": f"city {rng.randrange(40)}",
        "state": None,
        "postal_code": random_string(string.digits, 5),
        "address": f"{random_string(string.ascii_lowercase, 8)} Way",
        "card_type": None,
        "card_number": random_string(string.digits, 12),
    }


def collect_scored_pairs(spark, people: list[dict]) -> list:
    dfs = [
        create_df(
            spark,
            table.schema,
            [(i, *map(person.get, table.fields)) for i, person in enumerate(people)],
        )
        for table in map(TRUSTED_TABLES.get, ("users", "address", "bank"))
    ]
    return score_account_pairs(*dfs).collect()


def test_injected_duplicates_are_distinguished_from_shared_names_and_placeholder_phones(
    spark,
):
    rng = random.Random(9)
    people = [generate_person(rng) for _ in range(1500)]
    expected_matches = set()
    for original_id in range(150):
        new_person, name = generate_person(rng), people[original_id]["last_name"]
        overrides = {
            field: new_person[field]
            for field in rng.sample(["email", "phone", "address", "card_number"], 3)
        }
        overrides["last_name"] = rng.choice(
            [name.upper(), name[1:], f"{name[:2]}x{name[3:]}"]
        )
        expected_matches.add((original_id, len(people)))
        people.append(people[original_id] | overrides)

    scored_pairs = collect_scored_pairs(spark, people)
    matches = {(pair.id_a, pair.id_b) for pair in scored_pairs if pair.is_match}
    assert len(matches & expected_matches) >= 0.97 * max(
        len(expected_matches), len(matches)
    )
    assert len(scored_pairs) < len(people)


def test_fuzzy_match_is_found_despite_same_name_accounts_with_lower_ids(spark):
    rng = random.Random(10)
    shared_name = {"first_name": "Ana", "last_name": "Lima"}
    people = [
        generate_person(rng) | (shared_name if i < 60 else {}) for i in range(600)
    ]
    people[50] |= {"phone": "5551234567", "address": "Orchard Way"}
    overrides = {
        "age": people[50]["age"] + 1,
        "phone": "5551284567",
        "address": "Orcherd Way",
    }
    people.append(people[50] | overrides | {"email": None, "card_number": None})
    assert (50, 600) in {
        (pair.id_a, pair.id_b)
        for pair in collect_scored_pairs(spark, people)
        if pair.is_match
    }


@pytest.mark.parametrize(
    "cities", [range(11), [0, 1] * 6], ids=["eleven cities", "two cities"]
)
def test_all_accounts_of_one_person_match_across_cities(spark, cities):
    # All people, card numbers and contact details are synthetic test data.
    rng = random.Random(11)
    person = generate_person(rng)
    accounts = [person | {"city": f"city {i}", "address": None} for i in cities]
    unrelated_accounts = [
        generate_person(rng) | {"city": f"city {i}"} for i in range(11)
    ]
    matches = [
        (pair.id_a, pair.id_b)
        for pair in collect_scored_pairs(spark, accounts + unrelated_accounts)
        if pair.is_match
    ]
    assert sorted(matches) == list(combinations(range(len(accounts)), 2))


def test_large_duplicate_cluster_does_not_mask_other_duplicates(spark):
    # All people, card numbers and contact details are synthetic test data.
    rng = random.Random(12)
    person = generate_person(rng)
    people = [person | {"city": f"city {i % 40}"} for i in range(150)]
    people += [generate_person(rng) for _ in range(1500)]
    expected_matches = set(combinations(range(150), 2))
    for original_id in range(150, 250):
        new_person = generate_person(rng)
        expected_matches.add((original_id, len(people)))
        people.append(
            people[original_id]
            | {
                key: new_person[key]
                for key in ("email", "phone", "address", "card_number")
            }
        )
    # Unrelated people who happen to share a name, city and age are as similar as the injected duplicates.
    for (id_a, person_a), (id_b, person_b) in combinations(enumerate(people), 2):
        if all(
            person_a[key] == person_b[key]
            for key in ("last_name", "first_name", "city", "age")
        ):
            expected_matches.add((id_a, id_b))
    assert {
        (pair.id_a, pair.id_b)
        for pair in collect_scored_pairs(spark, people)
        if pair.is_match
    } == expected_matches


@pytest.mark.parametrize("tile_size", [4, 512])
def test_records_sharing_a_blocking_key_are_paired_exactly_once(spark, tile_size):
    rng = random.Random(13)
    rows = [
        (i, int(30 ** rng.random()), rng.choice([None, 0, 0, i]), rng.randrange(2))
        for i in range(200)
    ]
    records_df = materialize(
        create_df(spark, "id bigint, name int, phone int, city int", rows)
    )
    pairs_df = block_pairs(
        records_df,
        [exact_blocking_keys(F.col("name")), exact_blocking_keys(F.col("phone"))],
        tile_size,
    )

    expected = []
    for a, b in combinations(rows, 2):
        if shared_fields := [
            field for field in (1, 2) if a[field] is not None and a[field] == b[field]
        ]:
            expected.append(
                (
                    a[0],
                    b[0],
                    min(
                        sum(row[field] == a[field] for row in rows)
                        for field in shared_fields
                    ),
                )
            )
    assert_rows_equal(expand_id_pairs(pairs_df, "block_size"), expected)
    n_rows, n_pairs = pairs_df.agg(F.count("*"), F.sum("n_pairs")).first()
    assert n_rows < n_pairs == len(expected)


def test_records_are_linked_unless_their_smallest_shared_block_is_oversized(spark):
    rng = random.Random(8)
    phones = [None, 0, 0, 0, *range(40)]
    rows = [
        (i, int(60 ** rng.random()), rng.choice(phones), rng.choice([None, 1, 2]))
        for i in range(200)
    ]
    records_df = materialize(
        create_df(spark, "id bigint, name int, phone int, city int", rows)
    )
    links_df = candidate_links(
        records_df,
        [exact_blocking_keys(F.col("name")), exact_blocking_keys(F.col("phone"))],
        [exact_blocking_keys(F.col("city"))],
        6,
    )

    allowed_links, required_links = set(), set()
    for a, b in combinations(rows, 2):
        shared_fields = [
            field
            for field in (1, 2, 3)
            if a[field] is not None and a[field] == b[field]
        ]
        if shared_fields not in ([], [3]):
            allowed_links.add((a[0], b[0]))
            if (
                sum(
                    all(row[field] == a[field] for field in shared_fields)
                    for row in rows
                )
                <= 6
            ):
                required_links.add((a[0], b[0]))
    assert (
        required_links <= set(collect_tuples(links_df)) <= allowed_links
        and links_df.count() < len(allowed_links) / 2
    )


def test_pair_is_found_among_thousands_of_records_with_same_name_and_phone(spark):
    n = 30_000
    records_df = materialize(
        spark.range(n).selectExpr("id", "if(id = 20000, 10000, id) AS city")
    )
    links_df = candidate_links(
        records_df,
        [nearly_spelled(F.lit("ana lima")), exact_blocking_keys(F.lit("000"))],
        [exact_blocking_keys(F.col("city"))],
    )
    assert n - 2 <= links_df.count() <= n and collect_tuples(
        links_df.where("a > 0")
    ) == [(10_000, 20_000)]


def test_account_matches_are_distinct_pairs_of_known_accounts(spark, data_dir):
    scored_pairs = fuzzy_user_matches(spark, str(data_dir)).collect()
    account_ids = {
        account_id
        for (account_id,) in run_sql(data_dir, "SELECT id FROM trusted_users")
    }
    assert len({(pair.id_a, pair.id_b) for pair in scored_pairs}) == len(scored_pairs)
    for pair in scored_pairs:
        assert (
            pair.id_a < pair.id_b
            and {pair.id_a, pair.id_b} <= account_ids
            and 0 <= pair.match_probability <= 1
        )


ORDER_SCHEMA = "id bigint, plan string, code string, days bigint, paid double, due double, note string"


def test_rules_are_learned_despite_outlier_rows(spark):
    rng = random.Random(6)
    rows = []
    for i in range(2000):
        plan = rng.choice(["basic", "plus", "closed"])
        due = rng.uniform(10, 100)
        days = 99999 if plan == "closed" else rng.randrange(1, 400)
        rows.append(
            (
                i,
                plan,
                f"AB-{rng.randrange(500)}",
                days,
                due * rng.uniform(0.8, 1),
                due,
                None,
            )
        )
    rows += [(7, "BASIC", "?", -5, 1e9, 1.0, "stray"), (None,) * 7]
    df = create_df(spark, ORDER_SCHEMA, rows)

    rule_set = learn_rules(df, df.columns)
    rules = {(rule.kind, rule.column): rule for rule in rule_set.rules}
    assert (
        ("unique", "id") in rules
        and ("required", "plan") in rules
        and ("required", "note") not in rules
    )
    assert_rows_equal(
        rule_set.codes, [("plan", "basic"), ("plan", "plus"), ("plan", "closed")]
    )
    assert (
        rules["format", "code"].allowed == ("A-9",)
        and ("code_list", "code") not in rules
    )
    days = rules["range", "days"]
    assert 0 < days.low <= 1 and 399 <= days.high < 600 and days.allowed == ("99999",)
    assert (
        str(rules["order", "paid"]) == "paid is at most due"
        and ("order", "due") not in rules
    )
    assert str(rules["dependency", "days"]) == "where plan is 'closed', days is '99999'"


def test_code_lists_are_not_truncated_and_count_columns_get_range_rules(spark):
    children_expr = "if(id < 3, 9, id % 4) AS children"
    df = spark.range(30_000).selectExpr(
        "id", "'S' || id % 50 AS state", "'B' || id % 1500 AS branch", children_expr
    )
    rule_set = learn_rules(df, df.columns)
    assert_rows_equal(
        rule_set.codes.groupBy("column_name").count(), [("state", 50), ("branch", 1500)]
    )
    assert (
        rule_set.check(df, "id")
        .where("n_violations > 0 AND rule_type <> 'dependency'")
        .isEmpty()
    )


def test_violations_are_counted_for_each_rule_type(spark):
    rows = [
        (1, "closed", "AB-1", 99999, 1.0, 2.0, None),
        (2, "closed", "ab-1", 7, 3.0, 2.0, None),
        (2, "Basic", "AB1", -1, NAN, None, None),
        (4, "Basic", None, None, None, 2.0, "seen"),
    ]
    expected = {
        Rule("required", "note"): (4, 3, None, 1),
        Rule("unique", "id"): (4, 1, "2", 2),
        Rule("code_list", "plan"): (4, 2, "Basic", 2),
        Rule("format", "code", ("A-9",)): (3, 2, "AB1", 2),
        Rule("range", "days", ("99999",), 0.0, 400.0): (3, 1, "-1", 2),
        Rule("range", "paid", (), 0.0, 5.0): (3, 1, "NaN", 2),
        Rule("order", "paid", other="due"): (2, 1, "3", 2),
        Rule("dependency", "days", ("99999",), other="plan", other_value="closed"): (
            2,
            1,
            "7",
            2,
        ),
        Rule("dependency", "days", ("1",), other="plan", other_value="plus"): (
            0,
            0,
            None,
            None,
        ),
    }
    codes_df = materialize(
        create_df(
            spark,
            "column_name string, text string",
            [("plan", "basic"), ("plan", "closed")],
        )
    )
    report_df = check_rules(
        create_df(spark, ORDER_SCHEMA, rows), list(expected), "id", codes_df
    ).orderBy("rule_no")
    assert collect_tuples(
        report_df.select("n_checked", "n_violations", "top_offender", "example_key")
    ) == list(expected.values())


def test_suggested_rules_detect_encoding_differences_in_gcp_table(
    spark, data_dir, sample_dir
):
    report = diagnosis.suggest_quality_rules(spark, str(data_dir)).collect()
    flagged_columns = {
        row.column_name
        for row in report
        if row.violation_rate and row.violation_rate > 0.2
    }
    expected_columns = {
        "code_gender",
        "amt_income_total",
        "days_birth",
        "flag_work_phone",
        "occupation_type",
    }
    assert flagged_columns == (expected_columns if data_dir == sample_dir else set())
