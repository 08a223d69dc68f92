"""Low-cost preliminary checks for very large tables, based on bounded-size sketches or key sampling."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import comparable, quoted
from tallyline.operators.frames import alias_columns, union_all
from tallyline.operators.keys import union_sides
from tallyline.session import run_concurrently

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
_HLL_BITS = 14
# 2^19 hashes (4 MB) estimate set operations on two key sets with a standard error below 0.14% of their union.
_THETA_BITS = 19
# A KLL sketch of this size has a rank error of about 0.04%.
_KLL_SIZE = 8192
_MERGE_GROUPS = 256
_SAMPLE_RESOLUTION = 2**32


def estimated_column_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return exact non-null and approximate distinct counts for each shared column, scanning each table once."""
    shared_columns = {name.lower() for name in source.columns} & {
        name.lower() for name in target.columns
    }

    def sketch_columns(df: DataFrame, side: str) -> DataFrame:
        sketches = {}
        for field in (
            field for field in df.schema if field.name.lower() in shared_columns
        ):
            value = comparable(F.expr(quoted(field.name)), field.dataType)
            hashed = F.when(F.isnotnull(value), F.xxhash64(value))
            sketches[field.name.lower()] = (value, F.hll_sketch_agg(hashed, _HLL_BITS))
        return _aggregate_sketches(df, sketches, F.hll_union_agg).select(
            "column_name",
            F.col("n").alias(f"{side}_count"),
            F.least(F.hll_sketch_estimate("sketch"), "n").alias(f"{side}_distinct"),
        )

    joined = sketch_columns(source, "src").join(
        sketch_columns(target, "tgt"), "column_name"
    )
    return joined.select(
        "column_name", "src_count", "tgt_count", "src_distinct", "tgt_distinct"
    )


def estimated_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int], value_type: str
) -> DataFrame:
    """Return the exact non-null count ``n`` and approximate percentile ``value`` per ``column_name`` and ``pct``.

    The sketch uses doubles, which cannot represent every decimal or bigint exactly. A second, shuffle-free
    scan therefore looks up the original value for each estimate.
    """
    doubles = {column: F.col(column).cast("double") for column in columns}
    sketches = {
        column: (double, F.kll_sketch_agg_double(double, _KLL_SIZE))
        for column, double in doubles.items()
    }
    fractions = F.lit([percentile / 100 for percentile in percentiles])
    merged = _aggregate_sketches(
        df, sketches, partial(F.kll_merge_agg_double, k=_KLL_SIZE)
    ).filter("n > 0")
    estimates = dict(
        merged.select(
            "column_name", F.kll_sketch_get_quantile_double("sketch", fractions)
        ).collect()
    )

    lookups = []
    for column, double in doubles.items():
        for percentile, estimate in zip_longest(percentiles, estimates.get(column, [])):
            original_value = F.min(
                F.when(F.equal_null(double, F.lit(estimate)), F.col(column))
            ).cast(value_type)
            lookups.append(
                F.struct(
                    F.lit(column), F.lit(percentile), F.count(column), original_value
                )
            )
    result = df.agg(F.array(*lookups).alias("all")).select(F.inline("all"))
    return result.toDF("column_name", "pct", "n", "value")


def percentile_parity(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    value_type: str,
) -> DataFrame:
    """Return :func:`estimated_percentiles` for two copies of a table, side by side."""

    def estimate_side(df: DataFrame, side: str) -> DataFrame:
        estimates = estimated_percentiles(df, columns, percentiles, value_type)
        return estimates.withColumnsRenamed(
            {"n": f"n_{side}", "value": f"{side}_value"}
        )

    jobs = {
        "left": partial(estimate_side, left, "left"),
        "right": partial(estimate_side, right, "right"),
    }
    results = run_concurrently(left.sparkSession, jobs)
    joined = results["left"].join(results["right"], ["column_name", "pct"])
    return joined.select(
        "column_name", "pct", "n_left", "n_right", "left_value", "right_value"
    )


def key_sketch(df: DataFrame, key: str) -> DataFrame:
    """Return one row with a Theta ``sketch`` of the non-null keys, which can be saved and compared elsewhere."""
    sketches = {key: (F.col(key), F.theta_sketch_agg(key, _THETA_BITS))}
    return _aggregate_sketches(
        df, sketches, lambda sketch: F.theta_union_agg(sketch, _THETA_BITS)
    ).select("sketch")


def key_overlap(left_sketch: DataFrame, right_sketch: DataFrame) -> DataFrame:
    """Estimate the cardinality of two :func:`key_sketch` results, their intersection and their differences."""
    unioned = union_sides(left_sketch, right_sketch, ["sketch"])
    sketch_pair = unioned.agg(
        *[F.max_by("sketch", f"n_{side}").alias(side) for side in ("left", "right")]
    )
    sketches = {
        "n_left": F.col("left"),
        "n_right": F.col("right"),
        "n_both": F.theta_intersection("left", "right"),
        "n_only_left": F.theta_difference("left", "right"),
        "n_only_right": F.theta_difference("right", "left"),
    }
    return sketch_pair.select(
        *[
            F.theta_sketch_estimate(sketch).alias(name)
            for name, sketch in sketches.items()
        ]
    )


def hot_keys(keys_by_table: Mapping[str, DataFrame], min_share: float) -> DataFrame:
    """Find the non-null values that make up roughly ``min_share`` or more of each named single-column table.

    The frequent-items sketch has an error below ``min_share / 8`` regardless of row order, so the result
    includes every value that reaches the threshold and none below half of it.
    """
    top_k = F.lit(math.ceil(2 / min_share))
    max_items_tracked = F.lit(math.ceil(32 / min_share))
    key = F.col("key")

    def merge_sketches(sketch: Column) -> Column:
        return F.call_function("approx_top_k_combine", sketch, max_items_tracked)

    def estimate_top_keys(name: str, df: DataFrame) -> DataFrame:
        sketches = {
            name: (
                key,
                F.call_function("approx_top_k_accumulate", key, max_items_tracked),
            )
        }
        top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
        estimates = _aggregate_sketches(
            df.toDF("key").dropna(), sketches, merge_sketches
        ).select("column_name", F.inline(top_items), "n")
        return estimates.toDF("table_name", "key_value", "estimated_rows", "table_rows")

    candidates = union_all(
        estimate_top_keys(name, df) for name, df in keys_by_table.items()
    )
    return candidates.filter(
        F.col("estimated_rows") >= 0.75 * min_share * F.col("table_rows")
    )


def sample_keys(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Return the rows for a fraction of the non-null keys, sampled by hash so every table keeps the same keys."""
    hash_bucket = F.shiftrightunsigned(F.xxhash64(key), 32)
    return df.filter(
        F.isnotnull(key) & (hash_bucket < round(fraction * _SAMPLE_RESOLUTION))
    )


def sampled_error_rates(
    left: DataFrame, right: DataFrame, key: str, columns: Sequence[str], fraction: float
) -> DataFrame:
    """Compute each column's reconciliation error rate over the sampled keys present in both tables.

    All row pairs for a key match if and only if its rows all have the same non-null value, so no join is needed.
    """
    sampled = union_sides(
        *(sample_keys(df, key, fraction) for df in (left, right)), [key, *columns]
    )
    error_flags = {
        column: (F.count(column) < F.count("*"))
        | ~F.equal_null(F.min(column), F.max(column))
        for column in columns
    }
    is_shared = (F.max("n_left") + F.max("n_right") == 2).alias("_is_shared")
    per_key = (
        sampled.groupBy(key)
        .agg(is_shared, *alias_columns(error_flags))
        .filter("_is_shared")
    )
    counts = per_key.agg(
        F.count("*").alias("n_sampled"),
        *[F.count_if(column).alias(column) for column in columns],
    )
    return counts.unpivot(
        "n_sampled", list(columns), "column_name", "n_failing"
    ).select(
        "column_name",
        "n_sampled",
        "n_failing",
        F.try_divide("n_failing", "n_sampled").alias("error_rate"),
    )


def _aggregate_sketches(
    df: DataFrame,
    sketches: Mapping[str, tuple[Column, Column]],
    merge_sketches: Callable[[Column], Column],
) -> DataFrame:
    """Return the non-null count ``n`` and merged ``sketch`` for each ``column_name``.

    ``sketches`` maps each name to its value expression and sketch aggregate. Per-partition sketches are
    merged in groups first, so no single task has to read them all.
    """
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n"),
            sketch.alias("sketch"),
        )
        for name, (value, sketch) in sketches.items()
    ]
    summary = F.array(*entries).alias("summary")
    grouped = df.withColumn(
        "_merge_group", F.spark_partition_id() % _MERGE_GROUPS
    ).groupBy("_merge_group")
    # Union in empty sketches so every column is listed even when the table is empty.
    partials = (
        grouped.agg(summary)
        .select("summary")
        .union(df.limit(0).agg(summary))
        .select(F.inline("summary"))
    )
    return partials.groupBy("column_name").agg(
        F.sum("n").alias("n"), merge_sketches(F.col("sketch")).alias("sketch")
    )
