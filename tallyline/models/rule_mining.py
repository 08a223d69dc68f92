"""Learn validation rules from a trusted table.

Candidate rules are inferred from bounded-size column profiles. Each is then validated against the full table and
kept only if nearly all rows satisfy it, so the table's own outliers do not become part of a rule.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, NumericType, StructField

from tallyline.functions.numbers import is_finite
from tallyline.functions.text import canonicalize_column, quoted
from tallyline.models.rules import Rule, check_rules, to_format_pattern
from tallyline.operators.frames import compute_once, alias_columns
from tallyline.operators.profile import has_value, value_counts, value_text
from tallyline.sources.scratch import materialize
from tallyline.sources.tables import create_literal_df

MIN_SUPPORT = 0.002

# Minimum relative frequency for a value to count as common in its column.
_COMMON_MIN_SHARE = 0.02
# In a numeric column with few common values, a value at least this frequent is treated as a placeholder.
_PLACEHOLDER_MIN_SHARE = 0.05
# Minimum average occurrences per code for a column to be treated as categorical.
_MIN_REPEATS = 10
# A dependency is a candidate only if its probability of holding by chance is below this threshold.
_CHANCE_THRESHOLD = 1e-4
_RANK_ERROR = 0.0005
# A rule must apply to at least this many rows.
_MIN_EVIDENCE = 30


@dataclass
class _ColumnProfile:
    """Summary statistics for a column's non-null values.

    ``values`` and ``formats`` map frequent values and formats to their relative frequencies, in descending order.
    """

    name: str
    data_type: DataType
    n_values: int
    n_distinct: int
    n_codes: int = 0
    values: dict[str, float] = field(default_factory=dict)
    formats: dict[str, float] = field(default_factory=dict)

    def values_from(self, min_share: float) -> tuple[str, ...]:
        return tuple(text for text, share in self.values.items() if share >= min_share)


class RuleSet(NamedTuple):
    """Validation rules and a materialized table of their code lists, with ``column_name`` and ``text`` per code."""

    rules: list[Rule]
    codes: DataFrame

    def check(self, df: DataFrame, key: str) -> DataFrame:
        """Validate ``df`` and return the :func:`check_rules` report."""
        return check_rules(df, self.rules, key, self.codes)


def learn_rules(
    df: DataFrame,
    columns: Sequence[str],
    tolerance: float = 0.02,
    min_support: float = MIN_SUPPORT,
) -> RuleSet:
    """Learn rules on ``columns`` whose violation rate among applicable rows is at most ``tolerance``.

    ``min_support`` filters out rare values. A format, or the condition of a dependency, must cover that fraction of
    a column's values. For a code, the threshold is relative to the count of the column's typical value, so a code
    list may be of any length. Numeric columns other than flags get a range rule and no code list.
    """
    typed_counts = value_counts({"rows": df.select(*map(quoted, columns))})
    counts = materialize(
        typed_counts.filter(has_value(typed_counts)).select(
            "column_name", value_text(typed_counts).alias("text"), "n"
        )
    )
    profiles, codes = _profile_columns(
        counts, [df.schema[column] for column in columns], min_support
    )
    candidates = [
        rule for profile in profiles for rule in _infer_column_rules(profile, tolerance)
    ]
    id_columns = {rule.column for rule in candidates if rule.kind == "unique"}
    measures = [
        profile
        for profile in profiles
        if _is_number(profile) and profile.name not in id_columns
    ]
    candidates += [
        *_infer_numeric_rules(df, measures, tolerance),
        *_infer_dependency_rules(df, profiles, tolerance),
    ]
    validated_df = check_rules(df, candidates, columns[0], codes).filter(
        (F.col("n_checked") >= _MIN_EVIDENCE) & (F.col("violation_rate") <= tolerance)
    )
    rules = [
        candidates[rule_no - 1]
        for (rule_no,) in sorted(validated_df.select("rule_no").collect())
    ]
    code_list_columns = [rule.column for rule in rules if rule.kind == "code_list"]
    return RuleSet(rules, codes.filter(F.col("column_name").isin(code_list_columns)))


def _profile_columns(
    counts: DataFrame, fields: Sequence[StructField], min_support: float
) -> tuple[list[_ColumnProfile], DataFrame]:
    """Build column profiles and candidate codes from value ``counts``, skipping columns with no non-null values."""
    typical_count = F.sum(F.pow("n", 2)) / F.sum("n")
    stats = (
        counts.groupBy("column_name")
        .agg(F.sum("n"), F.count("*"), typical_count)
        .collect()
    )
    types = {field.name: field.dataType for field in fields}
    profiles = {
        name: _ColumnProfile(name, types[name], n_values, n_distinct)
        for name, n_values, n_distinct, _ in stats
    }
    stats_schema = (
        "column_name string, n_values bigint, n_distinct bigint, typical double"
    )
    stats_df = F.broadcast(create_literal_df(counts.sparkSession, stats, stats_schema))

    is_code = F.col("n") >= F.greatest(min_support * F.col("typical"), F.lit(2))
    codes = materialize(
        counts.join(stats_df, "column_name")
        .filter(is_code)
        .select("column_name", "text")
    )
    for column, n_codes in codes.groupBy("column_name").count().collect():
        profiles[column].n_codes = n_codes

    format_counts = counts.groupBy(
        "column_name", to_format_pattern(F.col("text")).alias("text")
    ).agg(F.sum("n").alias("n"))
    frequent_df = (
        counts.withColumn("is_format", F.lit(False))
        .union(format_counts.withColumn("is_format", F.lit(True)))
        .join(stats_df, "column_name")
        .selectExpr("column_name", "is_format", "text", "n / n_values AS share")
        .filter(F.col("share") >= min_support)
    )
    for column, is_format, text, share in sorted(
        frequent_df.collect(), key=lambda row: (-row.share, row.text)
    ):
        shares = profiles[column].formats if is_format else profiles[column].values
        shares[text] = share
    return [profiles[name] for name in types if name in profiles], codes


def _is_number(profile: _ColumnProfile) -> bool:
    return isinstance(profile.data_type, NumericType) and not _is_flag(profile)


def _is_flag(profile: _ColumnProfile) -> bool:
    return (
        profile.values.get("0", 0) + profile.values.get("1", 0) >= 1 - _COMMON_MIN_SHARE
    )


def _infer_column_rules(profile: _ColumnProfile, tolerance: float) -> Iterator[Rule]:
    yield Rule("required", profile.name)
    yield Rule("format", profile.name, tuple(profile.formats))
    if (
        not _is_number(profile)
        and 0 < _MIN_REPEATS * profile.n_codes <= profile.n_values
    ):
        yield Rule("code_list", profile.name, tuple(profile.values))
    if profile.n_distinct >= (1 - tolerance) * profile.n_values:
        if not isinstance(profile.data_type, FractionalType):
            yield Rule("unique", profile.name)


def _infer_numeric_rules(
    df: DataFrame, measures: Sequence[_ColumnProfile], tolerance: float
) -> Iterator[Rule]:
    """Yield a range rule per measure, ignoring placeholders, and order rules where ranges mostly overlap."""
    if not measures:
        return
    placeholders = {
        measure.name: (
            measure.values_from(_PLACEHOLDER_MIN_SHARE)
            if len(measure.values_from(_COMMON_MIN_SHARE)) <= 2
            else ()
        )
        for measure in measures
    }
    clean_values = {}
    for column, texts in placeholders.items():
        number = F.col(column).cast("double")
        clean_values[column] = F.when(
            is_finite(number) & ~number.isin([float(text) for text in texts]), number
        )
    tail = tolerance / 10
    quantiles = df.select(*alias_columns(clean_values)).approxQuantile(
        list(clean_values), [tail, 1 - tail], _RANK_ERROR
    )
    intervals = {
        column: interval
        for column, interval in zip(clean_values, quantiles)
        if interval
    }

    # Extend each range to the observed min and max, ignoring outliers several interval widths away.
    inliers = [
        F.when(
            clean_values[name].between(*_widen_range(*interval, 3)), clean_values[name]
        )
        for name, interval in intervals.items()
    ]
    observed_ranges = df.select(
        F.array(*[F.array(F.min(value), F.max(value)) for value in inliers])
    ).first()[0]
    for (column, interval), observed_range in zip(
        intervals.items(), observed_ranges, strict=True
    ):
        bounds = [
            *_widen_range(*interval, 0.25),
            *(bound for bound in observed_range if bound is not None),
        ]
        yield Rule("range", column, placeholders[column], min(bounds), max(bounds))
    for lower_column, upper_column in permutations(intervals, 2):
        lows, highs = zip(intervals[lower_column], intervals[upper_column])
        if min(highs) - max(lows) > (max(highs) - min(lows)) / 2:
            yield Rule("order", lower_column, other=upper_column)


def _widen_range(low: float, high: float, margin_factor: float) -> tuple[float, float]:
    """Pad a range by ``margin_factor`` times its width to allow for unseen values, never extending it across zero."""
    margin = margin_factor * high - margin_factor * low
    low = max(low - margin, low / 2) if low >= 0 else low - margin
    high = min(high + margin, high / 2) if high <= 0 else high + margin
    return float(f"{low:.6g}"), float(f"{high:.6g}")


def _infer_dependency_rules(
    df: DataFrame, profiles: Sequence[_ColumnProfile], tolerance: float
) -> Iterator[Rule]:
    """Yield rules of the form "where a is x, b is y", unless b is nearly always y regardless of a."""
    categoricals = [
        (profile, categories)
        for profile in profiles
        if (categories := tuple(profile.values))
    ]
    if len(categoricals) < 2:
        return
    # Encode frequent values by their 1-based index and all others as 0 to bound the cardinality of the groups below.
    canonical_df = compute_once(
        df,
        "_texts",
        F.array(
            *[canonicalize_column(df, profile.name) for profile, _ in categoricals]
        ),
    )
    codes = [
        F.array_position(F.lit(list(categories)), F.get("_texts", i))
        for i, (_, categories) in enumerate(categoricals)
    ]
    cooccurrences = (
        compute_once(canonical_df, "codes", F.array(*codes))
        .groupBy("codes")
        .count()
        .select("*", F.posexplode_outer("codes").alias("a", "x"))
        .filter("x > 0")
        .select("a", "x", F.posexplode_outer("codes").alias("b", "y"), "count")
        .filter("a <> b AND y IS NOT NULL")
        .groupBy("a", "x", "b", "y")
        .agg(F.sum("count").alias("n"))
    )
    is_implied = F.max("n") >= (1 - tolerance) * F.sum("n")
    dominant_values = cooccurrences.groupBy("a", "x", "b").agg(
        F.when(is_implied, F.max_by("y", "n")).alias("y"), F.max("n")
    )
    for a, x, b, y, n_rows in sorted(dominant_values.filter("y > 0").collect()):
        (determinant, antecedents), (dependent, consequents) = (
            categoricals[a],
            categoricals[b],
        )
        antecedent = antecedents[x - 1]
        consequent = consequents[y - 1]
        if dependent.values[consequent] <= min(
            1 - 5 * tolerance, _CHANCE_THRESHOLD ** (1 / n_rows)
        ):
            yield Rule(
                "dependency",
                dependent.name,
                (consequent,),
                other=determinant.name,
                other_value=antecedent,
            )
