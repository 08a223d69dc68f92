"""Tests for column expressions against Python's decimal, datetime and json modules."""

from __future__ import annotations

import json
import random
from datetime import datetime, time, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tallyline.errors import DataQualityError
from tallyline.functions import calendar, json_values
from tallyline.functions.ratios import format_ratio, rounded_ratio
from tallyline.functions.text import canonicalize_column, normalize_words
from tallyline.operators import normalize as rules
from tallyline.operators.normalize import normalize
from tests.awkward_tables import INFINITY, MAX_LONG, MIN_LONG, NAN
from tests.helpers import assert_rows_equal, create_df, settings, collect_tuples


def collect_first_column(df):
    return [row[0] for row in df.collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_canonicalize_to_shortest_plain_decimal(spark, ansi):
    rng = random.Random(1)
    doubles = [
        1.0,
        -12.5,
        1e7,
        1.25e7,
        12345678.9,
        1e-4,
        -2.5e-9,
        2e23,
        2.82879384806159e17,
        1e300,
        100.0,
    ]
    doubles += [
        float(f"{rng.randint(-99999, 99999)}e{rng.randint(-25, 25)}")
        for _ in range(300)
    ]
    decimals = ["0", "100", "12.5", "-0.000000001", "0.00000012"]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = create_df(spark, "x double", zip([*doubles, -0.0, NAN, -INFINITY, None]))
        expected = [
            format(Decimal(repr(number)).normalize(), "f") for number in doubles
        ]
        assert collect_first_column(df.select(canonicalize_column(df, "x"))) == [
            *expected,
            "0",
            "NaN",
            "-Infinity",
            None,
        ]
        df = create_df(spark, "x decimal(38,9)", zip(map(Decimal, decimals)))
        assert collect_first_column(df.select(canonicalize_column(df, "x"))) == decimals


def test_normalize_words_ignores_case_accents_and_punctuation(spark):
    df = create_df(
        spark, "x string", zip(["  JOÃO d'Ávila ", "João  D-avila", "李 7", "?", None])
    )
    assert collect_first_column(df.select(normalize_words(F.col("x")))) == [
        "joao d avila",
        "joao d avila",
        "李 7",
        "",
        None,
    ]


def test_ratios_are_rounded_exactly(spark):
    cases = [
        (201, 200),
        (-201, 200),
        (1, 3),
        (2, 3),
        (-1, 1000),
        (4_999_999_999, 10**12),
        (MAX_LONG, 7),
        (0, 5),
    ]
    with localcontext(prec=60):
        expected = [
            (Decimal(total) / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for total, count in cases
        ]
    df = create_df(spark, "total bigint, count bigint", [*cases, (1, 0), (None, 1)])
    assert collect_first_column(
        df.select(rounded_ratio(F.col("total"), F.col("count")))
    ) == [*expected, None, None]


def test_format_ratio_drops_at_most_one_trailing_zero(spark):
    df = create_df(
        spark,
        "x decimal(32,2)",
        zip(map(Decimal, ["80", "34.4", "33.33", "0", "-0.05"])),
    )
    assert collect_first_column(df.select(format_ratio(F.col("x")))) == [
        "80.0",
        "34.4",
        "33.33",
        "0.0",
        "-0.05",
    ]


@pytest.mark.parametrize("zone", ["America/Sao_Paulo", "Asia/Kolkata"])
def test_weekdays_and_schedules_use_local_time_across_dst_transition(spark, zone):
    timestamps = [
        datetime(2018, 2, 14, tzinfo=timezone.utc) + timedelta(minutes=30 * step)
        for step in range(400)
    ]

    def get_next_run(ts):
        while (local := ts.astimezone(ZoneInfo(zone))).isoweekday() not in (
            1,
            5,
        ) or local.time() != time(18):
            ts += timedelta(minutes=30)
        return ts.replace(tzinfo=None)

    df = create_df(
        spark, "at timestamp_ntz", [(ts.replace(tzinfo=None),) for ts in timestamps]
    ).select(
        calendar.local_iso_weekday(F.col("at"), zone),
        calendar.next_scheduled_run(F.col("at"), (1, 5), time(18), zone),
    )
    assert collect_tuples(df) == [
        (ts.astimezone(ZoneInfo(zone)).isoweekday(), get_next_run(ts))
        for ts in timestamps
    ]


def test_timestamps_are_utc_regardless_of_session_time_zone(spark):
    aware_ts = datetime(2025, 1, 6, 9, 0, 0, 123456, ZoneInfo("America/Sao_Paulo"))
    row = (
        spark.range(1)
        .select(calendar.utc_instant(aware_ts), calendar.as_utc(F.lit(aware_ts)))
        .first()
    )
    assert list(row) == [datetime(2025, 1, 6, 12, 0, 0, 123456)] * 2


def test_exactly_one_json_value_is_accepted(spark):
    # Synthetic inputs, most of them intentionally malformed.
    texts = [
        "{}",
        " [1] ",
        "null",
        '"x"',
        '{"a":1,"a":2}',
        "",
        " ",
        "1 2",
        "1,2",
        "{}]",
        "{}]}",
        '{}],"a":[1',
        "{",
    ]
    texts += ["{'a':1}", '{"a":01}', '{"a":1,}', "[1]//", '"\t"']
    valid = '{"a":{"b":"x"},"c":[1.5,"y",{"z":null}]}'
    texts += {
        valid[:i] + char + valid[i + 1 :]
        for i in range(len(valid) + 1)
        for char in ["", *"]}[{,0'\"\\\t"]
    }

    def is_valid(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    df = create_df(spark, "text string", zip([*texts, None]))
    actual_df = df.select(
        "text",
        json_values.is_single_json_value(
            json_values.wrap_and_parse(spark, F.col("text"))
        ),
    )
    assert_rows_equal(
        actual_df, [*((text, is_valid(text)) for text in texts), (None, False)]
    )


@pytest.mark.parametrize(
    ("rule", "kind", "stored", "expected"),
    [
        (
            rules.INITIAL,
            "string",
            ["Male", " F", "", "😀x", None],
            ["M", " ", "", "😀", None],
        ),
        (
            rules.YES_NO,
            "string",
            ["Y", "N", "y", "Yes", None],
            [True, False, None, None, None],
        ),
        (
            rules.FLAG,
            "string",
            ["1", "0.0", "2", "x", None],
            [True, False, None, None, None],
        ),
        (
            rules.FLAG_ELSE_FALSE,
            "double",
            [1.0, 0.0, 2.0, NAN, None],
            [True, False, False, False, False],
        ),
        (
            rules.INTEGER,
            "string",
            ["2.0", "2.5", "-2.5", "x", str(MAX_LONG)],
            [2, 3, -3, None, MAX_LONG],
        ),
        (
            rules.INTEGER,
            "double",
            [2.5, -2.5, 2.0**63, -1e19, NAN],
            [3, -3, None, None, None],
        ),
        (rules.INTEGER, "decimal(5,1)", [Decimal("2.5")], [3]),
        (rules.NEGATED_INTEGER, "bigint", [12000, -5, MIN_LONG], [-12000, 5, None]),
        (
            rules.AMOUNT,
            "double",
            [0.1, 1.0000000005, 1e29],
            [Decimal("0.1"), Decimal("1.000000001"), None],
        ),
        (rules.AMOUNT_IN_CENTS, "bigint", [12345678], [Decimal("123456.78")]),
        (
            rules.AMOUNT_IN_CENTS,
            "double",
            [4.95e-8, -5e-8],
            [Decimal("1e-9"), Decimal("-1e-9")],
        ),
    ],
)
def test_normalization_rules(spark, rule, kind, stored, expected):
    assert (
        collect_first_column(
            normalize(create_df(spark, f"X {kind}", zip(stored)), {"x": rule})
        )
        == expected
    )


def test_strict_normalization_raises_only_on_invalid_numbers(spark):
    valid_df = create_df(spark, "n string, flag double", [("2.0", 7.0), (None, None)])
    column_rules = {"n": rules.INTEGER, "flag": rules.FLAG}
    assert collect_tuples(normalize(valid_df, column_rules, strict=True)) == [
        (2, None),
        (None, None),
    ]
    with pytest.raises(DataQualityError, match="Cannot convert n: two"):
        normalize(
            create_df(spark, "n string, flag double", [("two", 1.0)]),
            column_rules,
            strict=True,
        )


def test_normalization_reports_missing_columns(spark):
    with pytest.raises(ValueError, match="lacks the columns age"):
        normalize(spark.range(1), {"id": rules.INTEGER, "age": rules.INTEGER})
