"""Small test tables covering edge cases. All names, card numbers and malformed strings are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tallyline.applications.copies import EXPORT_SCHEMA
from tallyline.payments.feed import FILE_NAME, PAYMENT_SCHEMA
from tallyline.sources.responses import RESPONSE_SCHEMA
from tallyline.users.records import TRUSTED_TABLES
from tests.helpers import create_arrow_table

NAN, INFINITY = float("nan"), float("inf")
MAX_LONG, MIN_LONG = 2**63 - 1, -(2**63)
ABSENT = object()

SCHEMAS = {
    "user_responses": RESPONSE_SCHEMA,
    "raw_users": "raw_id bigint, user_id bigint, json_data string, ingestion_timestamp timestamp_ntz",
    **{f"trusted_{name}": table.schema for name, table in TRUSTED_TABLES.items()},
    "application_record_gcp": f"{EXPORT_SCHEMA}, loaded_at timestamp_ntz",
    "application_record_local": EXPORT_SCHEMA.replace(
        "flag_work_phone double", "flag_work_phone bigint"
    )
    + ", updated_at timestamp_ntz",
    "application_csv_lines": "line_id bigint, side string, file_name string, line_text string",
    "payment_files": "file_id bigint, file_name string, arrived_at timestamp_ntz",
    "payment_lines": (
        "line_id bigint, file_id bigint, payment_id bigint, customer_id bigint, amount string, paid_at string"
    ),
    "booked_payments": PAYMENT_SCHEMA,
}


def at(text: str) -> datetime:
    """Parse a string such as ``01-06 12:00`` as a datetime in 2025. January 6 is a Monday."""
    return datetime.fromisoformat(f"2025-{text}")


def user(user_id: object, **changes: object) -> dict:
    """Build a complete user record with ``changes`` applied, omitting keys set to ``ABSENT``."""
    record = {
        "id": user_id,
        "firstName": "Ana",
        "lastName": "Lima",
        "age": 29,
        "gender": "female",
        "email": "ana@mail.example",
        "phone": "+999 1",
        "company": {"name": "Acme", "department": "Engineering", "title": "Analyst"},
        "address": {
            "city": "Velmur",
            "state": "North",
            "postalCode": "00123",
            "address": "1 Long Way",
        },
        "bank": {"cardType": "Testcard", "cardNumber": "0001"},
    }
    return {
        key: value for key, value in (record | changes).items() if value is not ABSENT
    }


def payload(user_id: object, **changes: object) -> str:
    return json.dumps(user(user_id, **changes))


def make_response_body(*elements: object) -> str:
    return json.dumps({"total": len(elements), "users": elements})


def local_row(application_id: int | None, **changes: object) -> tuple:
    row = {
        "id": application_id,
        "code_gender": "F",
        "flag_own_car": "Y",
        "flag_own_realty": "N",
        "cnt_children": 1,
        "amt_income_total": 1234.5,
        "name_income_type": "Salaried",
        "name_education_type": "University",
        "name_family_status": "Lives alone",
        "name_housing_type": "Own home",
        "days_birth": -12000,
        "days_employed": -300,
        "flag_mobil": 1,
        "flag_work_phone": 0,
        "flag_phone": 1,
        "flag_email": 0,
        "occupation_type": "Teacher",
        "cnt_fam_members": 2.0,
        "time": at("01-06 10:00"),
    }
    return tuple((row | changes).values())


def gcp_row(application_id: int | None, **changes: object) -> tuple:
    """Build a GCP row that matches :func:`local_row` once both are normalized."""
    gcp_defaults = {
        "code_gender": "Female",
        "amt_income_total": 123450.0,
        "days_birth": 12000,
        "flag_work_phone": 0.0,
    }
    return local_row(application_id, **(gcp_defaults | changes))


def _make_csv_line(separator: str, application_id: object, **changes: object) -> str:
    row = (gcp_row if separator == "," else local_row)(application_id, **changes)
    return separator.join(str(value) for value in row[:-1])


def _add_row_ids(rows: Iterable[tuple], step: int = 3) -> list[tuple]:
    return [(step * row_number, *row) for row_number, row in enumerate(rows, start=1)]


_SALES = {"name": "Acme", "department": "Sales", "title": None}

_RAW_USERS = [
    (1, payload(1), at("01-06 10:00")),
    (1, payload(1), at("01-07 10:00")),
    (1, json.dumps(user(1), indent=1, sort_keys=True), at("01-07 11:00")),
    (1, payload(1, age=30, phone=None), at("03-09 02:30")),
    (1, payload(1)[:40], at("02-17 00:00")),
    (1, payload(1), at("01-08 10:00")),
    (2, payload(2, company=_SALES, age="41"), at("02-17 00:00:00.000001")),
    (2, payload(2, company=None), at("02-18 00:00")),
    (
        3,
        payload(99, age=30.0, phone=1.0, email=True, gender=12, lastName=["a", 1]),
        at("01-06 23:59:59"),
    ),
    (
        4,
        payload(4, age=MAX_LONG + 1, firstName="Zoë 😀\n", lastName=" padded "),
        at("01-06 10:00"),
    ),
    (
        5,
        payload(
            5, age=-3, extra={"a.b": 1, "a": {"b": 2.5, "c": {"d": {}}}, "": [{"x": 1}]}
        ),
        at("01-09 10:00"),
    ),
    (6, payload(ABSENT, ID=6, bank=[1], address="Velmur"), at("01-06 10:00")),
    (7, None, at("01-06 10:00")),
    (7, None, at("01-07 10:00")),
    (8, payload(8) + " x", at("01-06 10:00")),
    (8, payload(8) + payload(8), at("01-06 10:00")),
    (8, payload(8) + "]", at("01-06 10:00")),
    (8, f"{payload(8)},{payload(8)}", at("01-06 10:00")),
    (9, f"[{payload(9)}]", at("01-06 10:00")),
    (9, "null", at("01-06 10:00")),
    (9, "", at("01-06 10:00")),
    (9, json.dumps(payload(9)), at("01-06 10:00")),
    (9, payload(9).replace('"', "'"), at("01-06 10:00")),
    (10, "{}", at("01-06 10:00")),
    (10, f"\n {payload(None, age=None)}\t", at("01-10 10:00")),
    (None, payload(None), at("01-02 10:00")),
    (None, payload(None), at("01-02 10:00")),
    (None, "{", at("04-01 10:00")),
]

_RESPONSES = [
    (
        at("04-02 10:00:00.123456"),
        200,
        make_response_body(
            user(1, age=31),
            None,
            7,
            payload(11),
            user(11),
            user(11, age=50),
            [user(12)],
        ),
    ),
    (
        at("03-09 02:30"),
        200,
        make_response_body(
            *map(user, ["13", 13.0, None, ABSENT, MAX_LONG + 1, MIN_LONG]), {}
        ),
    ),
    (
        at("04-01 10:00"),
        200,
        make_response_body(
            user(4, bank=ABSENT), user(7, age=33.0, phone=2.0, note={"deep": [None]})
        ),
    ),
    (at("04-03 10:00"), 503, make_response_body(user(14))),
    (at("04-03 10:00"), None, None),
    (at("04-03 10:00"), 200, None),
    (at("04-03 10:00"), 200, ""),
    (at("04-03 10:00"), 200, make_response_body()),
    (at("04-03 10:00"), 200, make_response_body(user(15))[:-1]),
    (at("04-03 10:00"), 200, make_response_body(user(15)) + "}"),
    (at("04-03 10:00"), 200, f"[{make_response_body(user(15))}]"),
    (at("04-03 10:00"), 200, json.dumps({"Users": [user(15)]})),
    (at("04-03 10:00"), 200, json.dumps({"users": user(15)})),
    (at("04-03 10:00"), 200, json.dumps({"users": "[]"})),
    (at("04-03 10:00"), 200, "null"),
]

_GCP = [
    gcp_row(1),
    gcp_row(2, flag_work_phone=None, occupation_type="Without Occupation"),
    gcp_row(
        3,
        flag_work_phone=0.5,
        occupation_type=None,
        code_gender="",
        cnt_fam_members=2.5,
    ),
    gcp_row(
        4,
        code_gender="😀x",
        flag_own_car="y",
        flag_mobil=2,
        days_birth=-12000,
        cnt_fam_members=-2.5,
    ),
    gcp_row(
        5,
        amt_income_total=NAN,
        cnt_fam_members=NAN,
        flag_work_phone=NAN,
        days_birth=MIN_LONG,
    ),
    gcp_row(6, amt_income_total=INFINITY, cnt_fam_members=1e19, days_employed=MAX_LONG),
    gcp_row(
        7,
        amt_income_total=5e-8,
        cnt_fam_members=0.49999999999999994,
        days_employed=MAX_LONG,
    ),
    gcp_row(8, amt_income_total=2e23, occupation_type="", cnt_children=0),
    gcp_row(9, amt_income_total=1e30, occupation_type="Without Occupation"),
    gcp_row(10),
    gcp_row(10),
    gcp_row(10, cnt_children=None, time=at("03-09 02:45")),
    gcp_row(10, cnt_children=2, time=at("03-09 03:15")),
    gcp_row(11, time=None),
    gcp_row(11, time=None, flag_phone=None, amt_income_total=0.0),
    gcp_row(20, days_birth=15000),
    gcp_row(20, days_birth=15000, cnt_children=5),
    gcp_row(22, days_birth=15000, flag_own_car=None, occupation_type="Courier"),
    gcp_row(25, days_birth=None),
    gcp_row(MAX_LONG, days_birth=15000, cnt_children=5, flag_email=1),
    gcp_row(None),
    gcp_row(None),
    (None,) * 19,
]

_LOCAL = [
    local_row(1),
    local_row(2, flag_work_phone=1, occupation_type=None),
    local_row(
        3,
        flag_work_phone=None,
        occupation_type=None,
        code_gender=None,
        cnt_fam_members=3.0,
    ),
    local_row(4, flag_work_phone=2, name_housing_type="own home "),
    local_row(5, amt_income_total=NAN, cnt_fam_members=NAN),
    local_row(6, amt_income_total=-0.1234567895),
    local_row(7, amt_income_total=1e-9),
    local_row(8, amt_income_total=2e21, occupation_type=None),
    local_row(9, occupation_type="Without Occupation"),
    local_row(10),
    local_row(10, cnt_children=2),
    local_row(11, time=None),
    local_row(23, days_birth=-15000, time=at("04-01 00:00")),
    local_row(24, days_birth=-15000, time=at("03-09 03:15")),
    local_row(24, days_birth=-15000, time=None),
    local_row(26, days_birth=None, time=None),
    local_row(27, days_birth=-15000, flag_own_car="N", flag_own_realty=None),
    local_row(MIN_LONG, cnt_children=2),
    local_row(None),
]

_CSV_LINES = [
    ("gcp", "id,code_gender"),
    ("gcp", '"ID",' + _make_csv_line(",", 1)),
    ("lcl", "Id"),
    ("lcl", "id,code_gender"),
    ("gcp", None),
    ("gcp", ""),
    ("gcp", " "),
    ("other", _make_csv_line(",", 1)),
    ("gcp", _make_csv_line(",", 1)),
    ("gcp", _make_csv_line(",", 1)),
    ("lcl", _make_csv_line(";", 1)),
    ("gcp", _make_csv_line(";", 2)),
    (
        "lcl",
        _make_csv_line(
            ";", 2, name_housing_type='"Shared; ""co"""', occupation_type='""'
        ),
    ),
    (
        "gcp",
        _make_csv_line(
            ",",
            '"3"',
            name_housing_type='5" disk',
            occupation_type='a""b',
            code_gender=' "F"',
        ),
    ),
    (
        "lcl",
        _make_csv_line(
            ";",
            "003",
            amt_income_total="-1.5E+3",
            cnt_children="-0",
            name_income_type='"ab"cd',
        ),
    ),
    ("gcp", _make_csv_line(",", 4, occupation_type='"open')),
    ("gcp", _make_csv_line(",", 4, cnt_fam_members='"2.0')),
    ("gcp", _make_csv_line(",", 4, cnt_fam_members='"2.0""')),
    ("gcp", _make_csv_line(",", 4) + ',"'),
    ("gcp", _make_csv_line(",", 4) + ","),
    ("gcp", "," * 17),
    ("gcp", "," * 16),
    *[
        ("lcl", _make_csv_line(";", text))
        for text in (
            "1.0",
            "+1",
            " 1",
            "1 ",
            "١",
            "-",
            MAX_LONG,
            MAX_LONG + 1,
            MIN_LONG,
        )
    ],
    *[
        ("lcl", _make_csv_line(";", 5, amt_income_total=text))
        for text in (
            "1,5",
            "1.",
            ".5",
            "NaN",
            "Infinity",
            "1d",
            "0x1p3",
            "1e",
            "1e5",
            "1e999",
        )
    ],
]

_PAYMENT_FILES = [
    (1, FILE_NAME, at("01-06 12:00")),
    (2, FILE_NAME, at("01-08 21:00")),
    (3, FILE_NAME, at("01-08 21:00:00.000001")),
    (5, FILE_NAME, at("01-11 02:59:59")),
    (4, FILE_NAME, at("01-11 03:00")),
    (6, FILE_NAME, at("01-11 03:00")),
    (7, FILE_NAME, at("01-13 03:00")),
    (8, FILE_NAME.upper(), at("01-13 04:00")),
    (9, FILE_NAME, at("01-14 12:00")),
    (10, FILE_NAME, at("01-20 12:00")),
    (11, "pagamentos d+1 (50%).csv", at("01-04 12:00")),
    (12, FILE_NAME, at("01-21 12:00")),
    (-13, FILE_NAME, at("01-22 12:00:00.5")),
    (14, FILE_NAME, at("03-09 02:30")),
    (15, "cópia/😀" * 50, at("01-07 12:00")),
    (16, "", at("01-07 12:00")),
]

_NOON = "2025-01-05 12:00:00"
_PAYMENT_LINES = [
    (1, 1, 1, "12.5", _NOON),
    (1, 1, 1, "12.50", _NOON),
    (1, 2, None, None, None),
    (1, None, 1, "-0", "2024-02-29 23:59:59"),
    (1, 100, 2, "9999999999999999.99", "2025-03-09 02:30:00"),
    (2, 3, 1, "5", _NOON),
    (2, 4, 1, "007.1", _NOON),
    (3, 4, 1, "007.1", _NOON),
    (3, 3, 1, "5", _NOON),
    (5, 3, 1, "5", _NOON),
    (5, 3, 1, "5", _NOON),
    (5, 4, 1, "007.1", _NOON),
    (6, 5, None, "1.00", _NOON),
    (4, 5, 77, "-2.00", "2025-01-20 00:00:00"),
    (4, 101, 2, None, _NOON),
    (7, 6, 1, "1.00", _NOON),
    (7, 1, 1, "1.00", _NOON),
    (7, 102, 1, "1.00", _NOON),
    *[
        (7, 7, 1, text, _NOON)
        for text in ("1.234", "1.", ".5", "+1", " 1", "1,5", '1"', "1e3", "١", "1" * 17)
    ],
    *[
        (7, 8, 1, "1", text)
        for text in (
            "2025-02-29 00:00:00",
            "2025-01-05 24:00:00",
            "2025-01-05 23:59:60",
        )
    ],
    *[(7, 8, 1, "1", text) for text in ("2025-1-5 12:00:00", "2025-01-05")],
    (7, 9, None, "x", "2025-01-05T12:00:00"),
    (8, 6, 1, "bad", _NOON),
    (10, 1, 2, "13.00", "2025-01-06 12:00:00"),
    (11, None, 5, "1.00", _NOON),
    (12, 10, 1, "", _NOON),
    (-13, 11, 1, "1\n", _NOON),
    (14, 9, 1, "4.00", _NOON),
    (14, None, None, None, None),
    (99, 100, 3, "1.00", _NOON),
]

EDGE_CASE_TABLES = {
    "user_responses": _add_row_ids(_RESPONSES),
    "raw_users": _add_row_ids(_RAW_USERS),
    "trusted_users": [
        (1, "Ana", "Lima", 29, "female", "ana@mail.example", "+999 1"),
        (2, "Bia", "", 30, "FEMALE", " ANA@MAIL.EXAMPLE ", None),
        (2, "Bia", "", 30, "FEMALE", " ANA@MAIL.EXAMPLE ", None),
        (3, "Caio", "  ", 39, None, "É@mail.example", "(2)"),
        (3, "Caio", None, 40, None, "", "n/a"),
        (4, "😀😀😀😀😀", "\t", None, "male", "é@mail.example", "n/a"),
        (20, None, None, 8, "male", "\tana@mail.example", "0007"),
        (21, None, None, 51, "male", " ", "2"),
        (22, None, None, 51, "male", None, None),
    ],
    "trusted_professional_info": [
        (1, "Acme", "Engineering", None),
        (2, "Acme", "engineering", None),
        (3, "Acme", "Support", None),
        (3, "Acme", None, None),
        (4, "Acme", "Support", None),
        (90, "Acme", "Research and Development", None),
        (90, "Acme", "Research and Development", None),
        (None, "Acme", "Support ", None),
    ],
    "trusted_address": [
        (1, "Velmur", "North", "001", "1 Long Way"),
        (3, "Velmur", "north", "001", None),
        (3, "Velmur", "South", "001", None),
        (4, "Velmur", None, None, None),
        (90, None, "East", None, None),
        (91, None, "West", None, None),
        (None, None, "West", None, None),
        (None, None, None, None, None),
    ],
    "trusted_bank": [
        (21, "Testcard", "00-07"),
        (22, None, "0007"),
        (90, None, "0007"),
        (90, None, "5"),
        (1, None, "5"),
    ],
    "application_record_gcp": _GCP,
    "application_record_local": _LOCAL,
    "application_csv_lines": _add_row_ids(
        (side, f"{side}.csv", text) for side, text in _CSV_LINES
    ),
    "payment_files": _PAYMENT_FILES,
    "payment_lines": _add_row_ids(_PAYMENT_LINES),
    "booked_payments": [
        (100, 2, Decimal("12.50"), at("03-09 02:30")),
        (101, None, Decimal("-3.00"), at("01-05 12:00")),
        (102, 1, Decimal("1.00"), at("01-05 12:00")),
        (2, None, None, None),
        (103, 1, Decimal("100000000.00"), None),
    ],
}


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> Path:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return data_dir
