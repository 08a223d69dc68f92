"""Define declarative validation rules and check tables against them.

Values are compared as canonical text. The table is first aggregated to the distinct values, or pairs of values,
that the rules reference, so each rule is evaluated once per distinct value instead of once per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import canonicalize_column
from tallyline.operators.frames import compute_once
from tallyline.operators.joins import lookup
from tallyline.sources.tables import create_literal_df

_DESCRIPTIONS = {
    "required": "{column} is not null",
    "unique": "{column} does not repeat",
    "code_list": "{column} is in its code list",
    "format": "the format of {column} is one of {allowed}",
    "range": "{column} is between {low:.15g} and {high:.15g}{or_allowed}",
    "order": "{column} is at most {other}",
    "dependency": "where {other} is {other_value!r}, {column} is {allowed}",
}


class Rule(NamedTuple):
    """A constraint on a ``column``; ``str(rule)`` describes it. Only ``required`` rules apply to nulls."""

    kind: str
    column: str
    allowed: tuple[str, ...] = ()
    low: float | None = None
    high: float | None = None
    other: str | None = None
    other_value: str | None = None

    def __str__(self) -> str:
        allowed = ", ".join(map(repr, self.allowed))
        format_args = self._asdict() | {
            "allowed": allowed,
            "or_allowed": f", or {allowed}" if allowed else "",
        }
        return _DESCRIPTIONS[self.kind].format_map(format_args)


_RULE_SCHEMA = (
    "rule_type string, column_name string, allowed array<string>, low double, high double, other string, "
    "other_value string"
)


def to_format_pattern(text: Column) -> Column:
    """Replace each run of uppercase letters with ``A``, of other letters with ``a`` and of digits with ``9``."""
    for pattern, replacement in (
        (r"[\p{L}&&\P{Lu}]+", "a"),
        (r"\p{Lu}+", "A"),
        ("[0-9]+", "9"),
    ):
        text = F.regexp_replace(text, pattern, replacement)
    return text


def check_rules(
    df: DataFrame, rules: Sequence[Rule], key: str, codes: DataFrame
) -> DataFrame:
    """Return one row per rule, numbered from 1, with counts of checked rows and violations.

    ``codes`` is a materialized table of code lists of any length, as distinct rows of ``column_name`` and ``text``.
    ``top_offender`` is the most frequent violating value, and ``example_key`` is the minimum ``key`` with that value.
    """
    column_pairs = list(dict.fromkeys((rule.column, rule.other) for rule in rules))
    rules_df = create_literal_df(
        df.sparkSession,
        [
            (i, column_pairs.index((rule.column, rule.other)), str(rule), *rule)
            for i, rule in enumerate(rules, start=1)
        ],
        f"rule_no int, subject int, rule string, {_RULE_SCHEMA}",
    )
    values_df = _count_by_value(df, column_pairs or [(key, None)], key).join(
        F.broadcast(rules_df), "subject"
    )
    is_violated = F.col("n_violations") > 0
    # Aggregate each rule's valid values into one row, leaving few rows to search for the top violation.
    violation_counts = (
        lookup(
            values_df,
            codes.withColumn("is_code", F.lit(True)),
            ["column_name", "text"],
            "left",
        )
        .withColumn("n_violations", _count_violations())
        .groupBy("rule_no", F.when(is_violated, F.col("text")).alias("text"))
        .agg(
            F.sum(F.when(F.isnotnull("n_violations"), F.col("n"))).alias("n"),
            F.sum("n_violations").alias("n_violations"),
            F.min(F.when(is_violated, F.col("key"))).alias("key"),
        )
    )
    top_violation = F.min(
        F.when(is_violated, F.struct(-F.col("n_violations"), "text", "key"))
    )
    rule_metrics = violation_counts.groupBy("rule_no").agg(
        F.sum("n").alias("n_checked"),
        F.sum("n_violations").alias("n_violations"),
        F.try_divide(F.sum("n_violations"), F.sum("n")).alias("violation_rate"),
        top_violation["text"].alias("top_offender"),
        top_violation["key"].alias("example_key"),
    )
    rule_metadata = rules_df.select("rule_no", "rule_type", "column_name", "rule")
    return rule_metadata.join(F.broadcast(rule_metrics), "rule_no", "left").fillna(
        0, ["n_checked", "n_violations"]
    )


def _count_by_value(
    df: DataFrame, column_pairs: Sequence[tuple[str, str | None]], key: str
) -> DataFrame:
    """Return the row count ``n`` and minimum ``key`` per ``subject``, ``text`` and ``other_text``.

    ``subject`` is an index into ``column_pairs``.
    """
    columns = list(
        dict.fromkeys(column for pair in column_pairs for column in pair if column)
    )
    canonical_df = compute_once(
        df, "_texts", F.array(*[canonicalize_column(df, column) for column in columns])
    )

    def get_text(index: int) -> Column:
        positions = [
            columns.index(pair[index]) if pair[index] else -1 for pair in column_pairs
        ]
        return F.get("_texts", F.get(F.lit(positions), "subject"))

    return (
        canonical_df.select(
            F.col(key).alias("key"),
            "_texts",
            F.explode(F.lit([*range(len(column_pairs))])).alias("subject"),
        )
        .groupBy("subject", get_text(0).alias("text"), get_text(1).alias("other_text"))
        .agg(F.count("*").alias("n"), F.min("key").alias("key"))
    )


def _count_violations() -> Column:
    """Count the violations among the ``n`` rows that share a value; null where the rule does not apply."""
    rule_type = F.col("rule_type")
    text = F.col("text")
    n = F.col("n")
    number = text.try_cast("double")
    is_allowed = F.array_contains("allowed", text)
    is_valid = (
        F.when(rule_type == "required", text.isNotNull())
        .when((rule_type == "code_list") & text.isNotNull(), F.isnotnull("is_code"))
        .when(
            rule_type == "format", F.array_contains("allowed", to_format_pattern(text))
        )
        .when(
            rule_type == "range",
            is_allowed | number.between(F.col("low"), F.col("high")).eqNullSafe(True),
        )
        .when(rule_type == "order", number <= F.col("other_text").try_cast("double"))
        .when(
            (rule_type == "dependency") & (F.col("other_text") == F.col("other_value")),
            is_allowed,
        )
    )
    return F.when((rule_type == "unique") & text.isNotNull(), n - 1).otherwise(
        n * (~is_valid).cast("int")
    )
