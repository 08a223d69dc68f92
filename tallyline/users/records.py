"""Parse and validate JSON user records, and flatten them into the four trusted tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.json_values import (
    restore_number_literals,
    json_integer,
    parse_json_as_strings,
    unwrap,
    wrap_and_parse,
)
from tallyline.operators.frames import compute_once
from tallyline.operators.latest import latest_per_key

# Maps each trusted column to its source JSON path.
FIELD_PATHS = {
    "first_name": "firstName",
    "last_name": "lastName",
    "age": "age",
    "gender": "gender",
    "email": "email",
    "phone": "phone",
    "company": "company.name",
    "department": "company.department",
    "title": "company.title",
    "city": "address.city",
    "state": "address.state",
    "postal_code": "address.postalCode",
    "address": "address.address",
    "card_type": "bank.cardType",
    "card_number": "bank.cardNumber",
}
REQUIRED_PATHS = ("id", *FIELD_PATHS.values())
VIOLATION_SCHEMA = "raw_id bigint, violation string, user_id bigint"


class TrustedTable(NamedTuple):
    """The key and non-key columns of a trusted table."""

    key: str
    fields: tuple[str, ...]

    @property
    def schema(self) -> str:
        """The table's schema as a DDL string."""
        bigint_columns = (self.key, "age")
        return ", ".join(
            f"{name} {'bigint' if name in bigint_columns else 'string'}"
            for name in (self.key, *self.fields)
        )


TRUSTED_TABLES = {
    "users": TrustedTable(
        "id", ("first_name", "last_name", "age", "gender", "email", "phone")
    ),
    "professional_info": TrustedTable("user_id", ("company", "department", "title")),
    "address": TrustedTable("user_id", ("city", "state", "postal_code", "address")),
    "bank": TrustedTable("user_id", ("card_type", "card_number")),
}


def get_latest_records(log: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return each user's log row with the highest ``raw_id``. Timestamps are ignored because of clock skew."""
    return latest_per_key(
        log.filter("user_id IS NOT NULL"), ["user_id"], ["raw_id"], count_as
    )


def parse_records(log: DataFrame) -> DataFrame:
    """Parse each log row's ``json_data`` once and add the validation columns.

    ``payload`` holds the required values as variants, and is null unless the text is a JSON object.
    ``is_complete`` means every required key is present, even if null. ``is_sound`` also requires a user id.
    """
    wrapper = wrap_and_parse(
        log.sparkSession,
        F.col("json_data"),
        _build_struct_ddl(REQUIRED_PATHS, "variant"),
    )
    wrapped = compute_once(log, "_wrapper", wrapper)
    parsed = compute_once(wrapped, "payload", unwrap(F.col("_wrapper"))).drop(
        "_wrapper"
    )
    missing_fields_sql = ", ".join(
        f"if(payload.{path} IS NULL, 'missing:{path}', NULL)" for path in REQUIRED_PATHS
    )
    return parsed.selectExpr(
        "*", f"concat_ws(',', {missing_fields_sql}) AS missing"
    ).selectExpr(
        "*",
        "missing = '' AS is_complete",
        "missing = '' AND user_id IS NOT NULL AS is_sound",
    )


def with_trusted_columns(parsed: DataFrame) -> DataFrame:
    """Add the trusted columns to parsed rows.

    The age is null unless it is a JSON integer. Other non-string values keep their JSON text,
    which is read from the original JSON because a variant would render 1.0 as 1.
    """
    with_strings = parsed.withColumn(
        "_texts",
        parse_json_as_strings(
            F.col("json_data"), _build_struct_ddl(FIELD_PATHS.values(), "string")
        ),
    )
    fields = {
        name: restore_number_literals(F.expr(f"_texts.{path}"))
        for name, path in FIELD_PATHS.items()
    }
    return with_strings.withColumns({**fields, "age": extract_age()}).drop("_texts")


def extract_age() -> Column:
    """Extract the age from a parsed row."""
    return json_integer(F.col("payload.age"))


def extract_department() -> Column:
    """Extract the department from a parsed row."""
    return F.try_variant_get("payload.company.department", "$", "string")


def build_violations_column() -> Column:
    """Build the array of violations that exclude a parsed row from the trusted layer; null for a valid row."""
    payload_violations = F.when(F.isnull("payload"), "not_an_object").when(
        ~F.col("is_complete"), F.col("missing")
    )
    reasons = F.concat_ws(
        ",", F.when(F.isnull("user_id"), "null_key"), payload_violations
    )
    return F.when(~F.col("is_sound"), F.split(reasons, ",")).alias("violations")


def explode_violations(df: DataFrame) -> DataFrame:
    """Explode the :func:`build_violations_column` array into one row per ``raw_id`` and violation."""
    return df.select(
        "raw_id", F.explode_outer("violations").alias("violation"), "user_id"
    ).dropna(subset="violation")


def violations(log: DataFrame) -> DataFrame:
    """Return one row per log row and violation that excludes it from the trusted layer."""
    return explode_violations(
        parse_records(log).select("raw_id", "user_id", build_violations_column())
    )


def get_valid_records(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the valid log rows with ``user_id``, ``raw_id``, the ``keep`` columns and the trusted columns."""
    return with_trusted_columns(parse_records(log).filter("is_sound")).select(
        "user_id", "raw_id", *keep, *FIELD_PATHS
    )


def validate_records(log: DataFrame) -> DataFrame:
    """Return all log rows with ``user_id``, ``raw_id``, ``is_sound``, ``violations`` and the trusted columns."""
    return with_trusted_columns(parse_records(log)).select(
        "user_id", "raw_id", "is_sound", build_violations_column(), *FIELD_PATHS
    )


def validate_latest_records(log: DataFrame) -> DataFrame:
    """Run :func:`validate_records` on each user's latest record and on all records with a null user id."""
    return validate_records(
        get_latest_records(log).unionByName(log.filter("user_id IS NULL"))
    )


def current_users(log: DataFrame) -> DataFrame:
    """Return each user's latest record. If it is invalid, omit the user rather than fall back to an older one."""
    return get_valid_records(get_latest_records(log))


def split_into_tables(
    records: DataFrame, keep: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Split a DataFrame with one row per user into the four trusted tables, keyed by name."""
    return {
        name: records.select(F.col("user_id").alias(table.key), *table.fields, *keep)
        for name, table in TRUSTED_TABLES.items()
    }


def join_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the four trusted tables on user id. Each table must have one row per user."""
    keyed_tables = [
        tables[name].withColumnRenamed(table.key, "id")
        for name, table in TRUSTED_TABLES.items()
    ]
    return reduce(lambda left, right: left.join(right, "id"), keyed_tables)


def _build_struct_ddl(paths: Sequence[str], leaf_type: str) -> str:
    """Build the DDL for a struct with a ``leaf_type`` field at each dotted path."""
    children: dict[str, list[str]] = {}
    for path in paths:
        head, _, rest = path.partition(".")
        children.setdefault(head, []).extend([rest] if rest else [])
    fields = (
        f"{name}:{_build_struct_ddl(subpaths, leaf_type) if subpaths else leaf_type}"
        for name, subpaths in children.items()
    )
    return f"struct<{','.join(fields)}>"
