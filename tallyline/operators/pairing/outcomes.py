"""Compare the left and right values of joined rows and count pairs by outcome."""

from __future__ import annotations

from collections.abc import Sequence
from enum import IntEnum
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.frames import compute_once

# An outcome takes three bits, so this many fit in a bigint.
_OUTCOMES_PER_WORD = 21


class Outcome(IntEnum):
    """The result of comparing a column's left and right values."""

    EQUAL = 0
    DIFFERENT = 1
    LEFT_NULL = 2
    RIGHT_NULL = 3
    BOTH_NULL = 4


def outcome_of(field: str | int) -> Column:
    """Return the :class:`Outcome` of comparing ``left_<field>`` with ``right_<field>``."""
    return F.expr(_outcome_sql(field))


def is_one_of(outcome: Column, outcomes: Sequence[Outcome]) -> Column:
    """Check whether ``outcome`` is in ``outcomes``."""
    return outcome.isin([member.value for member in outcomes])


def count_patterns(
    pairs: DataFrame, n_columns: int, by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``n_pairs`` per ``by``, ``key_outcome`` and ``pattern`` (the array of per-column outcomes).

    Outcomes are bit-packed into integers for grouping, which is several times faster than grouping by an array.
    """
    packed, unpacked = [], []
    for word_index, fields in enumerate(
        batched(["key", *range(n_columns)], _OUTCOMES_PER_WORD)
    ):
        bits = [
            f"shiftleft(bigint({_outcome_sql(field)}), {3 * position})"
            for position, field in enumerate(fields)
        ]
        packed.append(F.expr(" | ".join(bits)).alias(f"word_{word_index}"))
        unpacked += [
            f"int(shiftright(word_{word_index}, {3 * position}) & 7)"
            for position in range(len(fields))
        ]
    key_outcome, *column_outcomes = unpacked
    counts = pairs.groupBy(*by, *packed).agg(F.sum("n_pairs").alias("n_pairs"))
    # Prevent filters on the pattern from being pushed below the aggregation and evaluated for every pair.
    patterns = compute_once(
        counts, "pattern", F.expr(f"array({', '.join(column_outcomes)})")
    )
    return patterns.selectExpr(
        *by, f"{key_outcome} AS key_outcome", "pattern", "n_pairs"
    )


def _outcome_sql(field: str | int) -> str:
    left, right = f"left_{field}", f"right_{field}"
    return f"""CASE WHEN {left} IS NULL THEN if({right} IS NULL, {Outcome.BOTH_NULL:d}, {Outcome.LEFT_NULL:d})
                    WHEN {right} IS NULL THEN {Outcome.RIGHT_NULL:d}
                    ELSE if({left} = {right}, {Outcome.EQUAL:d}, {Outcome.DIFFERENT:d}) END"""
