"""Discover how two copies of a table encode the same values, to derive normalization rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.codes import to_double
from tallyline.functions.numbers import is_finite
from tallyline.operators.frames import union_all
from tallyline.operators.pairing import Crowds, Pairing

# Maximum relative error for a pair to match a scale factor.
TOLERANCE = 1e-9
# Number of log-scale buckets per power of ten. Each bucket is much wider than the tolerance.
_STEPS_PER_DECADE = 10**8


def infer_scale_factors(pairing: Pairing, max_power: int = 6) -> DataFrame:
    """Count the pairs in each numeric column where left = ``factor_sign`` * 10 ^ ``factor_power`` * right.

    Pairs with a null, zero or non-finite value carry no scale information and are excluded. Pairs that match
    no factor are counted under a null sign and power.
    """
    left = F.col("left_value")
    right = F.col("right_value")
    value_pairs = pairing.uncrowded_value_pairs(render=to_double).filter(
        _is_finite_nonzero(left) & _is_finite_nonzero(right)
    )
    if pairing.crowds:
        value_pairs = value_pairs.unionByName(
            _skewed_numeric_pairs(pairing.crowds), allowMissingColumns=True
        )
    nearest_factors = value_pairs.withColumns(
        {
            "sign": F.signum(left) * F.signum(right),
            "power": F.rint(F.log10(F.abs(left)) - F.log10(F.abs(right))),
        }
    )
    error = F.abs(left - F.col("sign") * F.pow(10.0, "power") * right)
    matches_factor = (F.abs("power") <= max_power) & (error <= TOLERANCE * F.abs(left))
    factor_cols = [
        F.when(matches_factor, F.col(part).cast("int")).alias(f"factor_{part}")
        for part in ("sign", "power")
    ]
    counts = (
        nearest_factors.groupBy("column_name", *factor_cols)
        .agg(F.sum("n_pairs").alias("n_pairs"))
        .filter("n_pairs > 0")
    )
    return counts.withColumn(
        "pair_share",
        F.col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy("column_name")),
    )


def infer_value_mappings(pairing: Pairing) -> DataFrame:
    """Return the most frequent right value for each column and left value, with agreement counts.

    Null is treated as a value on both sides. Ties are broken by ascending string order, nulls first.
    """
    counts = (
        pairing.value_pairs()
        .groupBy("column_name", "left_value", "right_value")
        .agg(F.sum("n_pairs").alias("n"))
    )
    return counts.groupBy("column_name", "left_value").agg(
        F.min_by("right_value", F.struct(-F.col("n"), "right_value")).alias(
            "right_value"
        ),
        F.sum("n").alias("n_pairs"),
        F.max("n").alias("n_agreeing"),
        F.count("*").alias("n_right_values"),
    )


def _is_finite_nonzero(number: Column) -> Column:
    return is_finite(number) & (number != 0)


def _skewed_numeric_pairs(skewed_keys: Crowds) -> DataFrame:
    """Return the numeric pairs of many-to-many hot keys that may match a factor, plus count-only rows for the rest.

    Numbers that differ by a power of ten have the same leading digits, so only those are joined.
    """

    def get_numeric_values(side: str) -> DataFrame:
        return skewed_keys.cells(side, to_double).filter(
            _is_finite_nonzero(F.col(f"{side}_value"))
        )

    def bucket_by_leading_digits(side: str, offsets: list[int]) -> DataFrame:
        bucket = F.floor(F.log10(F.abs(f"{side}_value")) * _STEPS_PER_DECADE)
        buckets = F.array(
            *[F.pmod(bucket + offset, _STEPS_PER_DECADE) for offset in offsets]
        )
        return get_numeric_values(side).withColumn(f"{side}_step", F.explode(buckets))

    def sum_counts(side: str) -> DataFrame:
        return (
            get_numeric_values(side)
            .groupBy(f"{side}_key", f"{side}_column")
            .agg(F.sum(f"{side}_count").alias(f"{side}_count"))
        )

    candidates = skewed_keys.join_cells(
        bucket_by_leading_digits("left", [-1, 0, 1]),
        bucket_by_leading_digits("right", [0]),
        "step",
    )
    pair_totals = skewed_keys.join_cells(sum_counts("left"), sum_counts("right"))
    return union_all(
        [
            candidates,
            pair_totals,
            candidates.selectExpr("column_name", "-n_pairs AS n_pairs"),
        ],
        fill_missing=True,
    )
