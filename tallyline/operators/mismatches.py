"""Report the keys and values that cause mismatches in a reconciliation's joined row pairs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.frames import any_of, alias_columns, total, union_all
from tallyline.operators.joins import lookup
from tallyline.operators.pairing import Crowds, is_one_of, outcome_of
from tallyline.operators.reconcile import Reconciliation
from tallyline.sources.scratch import materialize

# Takes a column's left and right values and returns whether a known cause explains their difference.
ToleranceRule = Callable[[Column, Column], Column]

_VALUE_PAIR = ("column_name", "left_value", "right_value")


def mismatched_cells(reconciliation: Reconciliation) -> DataFrame:
    """Count mismatches by key, column and value pair, with values rendered as strings."""
    value_pairs = reconciliation.pairing.value_pairs(skip=reconciliation.passing)
    counts = value_pairs.groupBy("key", *_VALUE_PAIR).agg(
        F.sum("n_pairs").alias("n_pairs")
    )
    return reconciliation.sides.label(counts).withColumnRenamed(
        "key", reconciliation.key
    )


def top_value_pairs(reconciliation: Reconciliation, places: int) -> DataFrame:
    """Return each column's most frequent mismatched value pairs as strings, breaking ties by ascending value."""
    pairing = reconciliation.pairing
    value_pairs = pairing.uncrowded_value_pairs(skip=reconciliation.passing)
    counts = (
        _top_pair_candidates(value_pairs, pairing.crowds, places)
        if pairing.crowds
        else _count_value_pairs(value_pairs)
    )
    mismatches = counts.filter(~is_one_of(outcome_of("value"), reconciliation.passing))
    ranked = _top_n_per_group(
        mismatches, ["column_name"], places, F.desc("qtd"), "left_value", "right_value"
    )
    verdict = reconciliation.verdict(outcome_of("value")).alias("verdict")
    report = ranked.select(
        "column_name", "place", verdict, "left_value", "right_value", "qtd"
    )
    return reconciliation.sides.label(report)


def unexplained_keys(
    reconciliation: Reconciliation, tolerance_rules: Mapping[str, ToleranceRule]
) -> DataFrame:
    """Return the keys that still have mismatches after applying the per-column ``tolerance_rules``.

    The result has the key, ``n_pairs``, ``n_differing`` and the ``differing_columns`` across all of its pairs.
    """
    pairing = reconciliation.pairing
    columns = reconciliation.columns
    failure_flags = {}
    for index, column in enumerate(columns):
        passes = is_one_of(pairing.outcome(column), reconciliation.passing)
        if column in tolerance_rules:
            passes |= tolerance_rules[column](
                pairing.left(column), pairing.right(column)
            )
        failure_flags[f"fails_{index}"] = ~passes.eqNullSafe(True)

    def flag_failures(pairs: DataFrame, *count_cols: str) -> DataFrame:
        return pairs.select(
            "left_key",
            *alias_columns(failure_flags),
            *[F.col("n_pairs").alias(name) for name in count_cols],
        )

    flagged_dfs = [flag_failures(pairing.uncrowded_pairs(), "n_pairs", "n_checked")]
    if skewed_keys := pairing.crowds:
        # A few representative pairs show which columns fail. A pair can pass only if all columns without a rule match.
        strict_cols = [column for column in columns if column not in tolerance_rules]
        flagged_dfs.append(
            flag_failures(skewed_keys.witness_pairs(exact=tolerance_rules), "n_pairs")
        )
        flagged_dfs.append(
            flag_failures(skewed_keys.pairs_equal_in(strict_cols), "n_checked")
        )

    n_passing = total(F.when(~any_of(failure_flags), F.col("n_checked")))
    differing_cols = [
        F.when(F.bool_or(flag), column) for flag, column in zip(failure_flags, columns)
    ]
    return (
        union_all(flagged_dfs, fill_missing=True)
        .groupBy(F.col("left_key").alias(reconciliation.key))
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            (F.sum("n_pairs") - n_passing).alias("n_differing"),
            F.concat_ws(",", *differing_cols).alias("differing_columns"),
        )
        .filter("n_differing > 0")
    )


def _count_value_pairs(value_pairs: DataFrame) -> DataFrame:
    return value_pairs.groupBy(*_VALUE_PAIR).agg(total("n_pairs").alias("qtd"))


def _top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], places: int, *order_cols: Column | str
) -> DataFrame:
    # Spark applies the row_number limit in each task before the shuffle, so no task receives an entire group.
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= places
    )


def _top_pair_candidates(
    regular_pairs: DataFrame, skewed_keys: Crowds, places: int
) -> DataFrame:
    """Compute the exact ``qtd`` of each top-N candidate value pair, without fully joining many-to-many hot keys.

    A value's frequency vector (its ``spread`` column) holds its count for each such key. Consider a pair that occurs
    only under these keys. If ``places`` + 1 values with the same vector sort before one of its values, they produce at
    least ``places`` higher-ranked mismatches. It is therefore enough to join the first values of each vector, then take
    the dot product of the vectors for those pairs and for the pairs from other keys.
    """
    frequency_vectors, top_values_by_side = {}, []
    for side in ("left", "right"):
        key, column, value, vector = (
            f"{side}_{name}" for name in ("key", "column", "value", "spread")
        )
        key_counts = F.sort_array(F.collect_list(F.struct(key, f"{side}_count"))).alias(
            vector
        )
        frequency_vectors[side] = materialize(
            skewed_keys.cells(side).groupBy(column, value).agg(key_counts)
        )
        top_values = _top_n_per_group(
            frequency_vectors[side], [column, vector], places + 1, value
        )
        top_values_by_side.append(
            top_values.select(column, value, F.explode(F.col(vector)[key]).alias(key))
        )
    skewed_pairs = skewed_keys.tiling.join(
        *top_values_by_side, also_on=["column"]
    ).withColumnRenamed("left_column", "column_name")

    counts = candidates = materialize(
        _count_value_pairs(
            regular_pairs.unionByName(skewed_pairs, allowMissingColumns=True)
        )
    )
    for side, vectors in frequency_vectors.items():
        per_value = vectors.withColumnRenamed(f"{side}_column", "column_name")
        join_keys = ["column_name", f"{side}_value"]
        counts = lookup(
            counts,
            per_value,
            join_keys,
            "left",
            nulls_match=True,
            sample_from=candidates,
        )
    products = F.map_zip_with(
        F.map_from_entries("left_spread"),
        F.map_from_entries("right_spread"),
        lambda _, a, b: F.zeroifnull(a * b),
    )
    n_skewed_pairs = F.aggregate(
        F.map_values(products), F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return counts.select(
        *_VALUE_PAIR, (F.col("qtd") + F.zeroifnull(n_skewed_pairs)).alias("qtd")
    )
