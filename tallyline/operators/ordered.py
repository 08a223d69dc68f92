"""Skew-aware window operations over groups of any size.

A window sends an entire group to one task. These operators first take a bounded sample, and split each group
that appears in it more than once into range buckets at the sampled positions. Windows run within each bucket,
and a second step merges the results for a split group using the few rows at its bucket boundaries. The sample
affects only the partitioning, never the result.

``order_col`` must be unique within a group. If ``keys`` is empty, the whole table is one group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyline.operators.frames import all_of, alias_columns, sample_for_skew
from tallyline.operators.joins import null_safe_join


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Collapse each run of consecutive rows with equal ``value_cols`` within a group into its first row.

    Adds ``run_length`` and ``run_end``, the ``order_col`` value of the run's last row. If ``df`` is expensive to
    compute, pass a cheaper DataFrame with similar keys and order values as ``sample_from`` to choose the buckets.
    """
    bucketed = with_range_buckets(df, keys, order_col, sample_from)
    single_row_runs = bucketed.withColumns(
        {"run_length": F.lit(1).cast("bigint"), "run_end": F.col(order_col)}
    )
    unsplit_runs = _merge_adjacent_runs(
        single_row_runs.filter("NOT _is_cut"), keys, order_col, value_cols
    )

    bucket_runs = _merge_adjacent_runs(
        single_row_runs.filter("_is_cut"), keys, order_col, value_cols
    )
    # Only a bucket's first and last runs can cross a boundary, so only those move to a shared window partition.
    regrouped = bucket_runs.withColumn(
        "_piece", F.when(~F.col("_at_edge"), F.col("_piece"))
    )
    merged_runs = _merge_adjacent_runs(
        regrouped, keys, order_col, value_cols, only_if=[F.col("_opens_piece")]
    )
    return unsplit_runs.unionByName(merged_runs).select(
        *df.columns, "run_length", "run_end"
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    running: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and lag (``previous``), lead (``following``) and forward-filled (``latest``) values per group.

    Sums treat null as 0. ``df`` is read three times, so it should be materialized or cheap to compute.
    """
    running = {name: F.zeroifnull(amount) for name, amount in (running or {}).items()}
    previous, following, latest = previous or {}, following or {}, latest or {}
    bucketed = with_range_buckets(df, keys, order_col)

    def last_non_null(value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), F.col(order_col)))

    group_window = Window.partitionBy(*keys).orderBy("_piece")
    preceding_buckets = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = {
        **{
            name: F.sum(F.sum(amount)).over(preceding_buckets)
            for name, amount in running.items()
        },
        **{
            name: F.lag(F.max_by(value, order_col)).over(group_window)
            for name, value in previous.items()
        },
        **{
            name: F.lead(F.min_by(value, order_col)).over(group_window)
            for name, value in following.items()
        },
        **{
            name: F.last(last_non_null(value), ignorenulls=True).over(preceding_buckets)
            for name, value in latest.items()
        },
    }
    # Safe to broadcast: one row per bucket of a split group, so fewer rows than twice the sample size.
    carry_df = (
        bucketed.filter("_is_cut")
        .groupBy(*keys, "_piece")
        .agg(F.struct(*alias_columns(carry_cols)).alias("_carry"))
    )
    with_carry = null_safe_join(
        bucketed, F.broadcast(carry_df), [*keys, "_piece"], "left"
    )

    bucket_window = Window.partitionBy(*keys, "_piece").orderBy(order_col)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carry = F.col("_carry")

    def lag_across_buckets(name: str, value: Column, offset: int) -> Column:
        is_at_boundary = F.lag(F.lit(False), offset, True).over(bucket_window)
        return F.when(is_at_boundary, carry[name]).otherwise(
            F.lag(value, offset).over(bucket_window)
        )

    window_cols = {
        **{
            name: F.sum(amount).over(running_window) + F.zeroifnull(carry[name])
            for name, amount in running.items()
        },
        **{
            name: lag_across_buckets(name, value, 1) for name, value in previous.items()
        },
        **{
            name: lag_across_buckets(name, value, -1)
            for name, value in following.items()
        },
        **{
            name: F.nvl(
                F.last(value, ignorenulls=True).over(running_window), carry[name]
            )
            for name, value in latest.items()
        },
    }
    return with_carry.select(*df.columns, *alias_columns(window_cols))


def with_range_buckets(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``_is_cut`` (whether the row's group is split) and ``_piece`` (a bucket index, non-decreasing per group)."""
    group_hash = F.xxhash64(F.lit(0), *keys)
    position = F.struct(
        group_hash.alias("group"), F.col(order_col).alias("order")
    ).alias("position")
    positions = (df if sample_from is None else sample_from).select(position)
    sorted_positions = F.transform(
        F.array_sort(F.collect_list("position")),
        lambda pos: F.struct(pos["group"], F.to_json(pos)),
    )
    sampled = sample_for_skew(positions).agg(sorted_positions).first()[0]

    split_groups = {
        hash_value
        for hash_value, n in Counter(hash_value for hash_value, _ in sampled).items()
        if n > 1
    }
    boundaries = [
        position_json
        for hash_value, position_json in sampled
        if hash_value in split_groups
    ]
    is_split = group_hash.isin(sorted(split_groups))
    bucketed = df.withColumns(
        {
            "_is_cut": is_split,
            "_position": F.when(is_split, position),
            "_piece": F.lit(0),
        }
    )

    # Binary search for the number of boundaries before the row. Each step determines one bit of that number, and
    # needs only the boundaries that can be its pivot.
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots = ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        pivot = F.get(
            F.from_json(F.lit(f"[{pivots}]"), ArrayType(positions.schema[0].dataType)),
            "_piece",
        )
        bucketed = bucketed.withColumn(
            "_piece",
            2 * F.col("_piece") + F.when(pivot < F.col("_position"), 1).otherwise(0),
        )
    return bucketed.drop("_position")


def _merge_adjacent_runs(
    runs: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    only_if: Sequence[Column] = (),
) -> DataFrame:
    """Merge adjacent runs with equal ``value_cols`` within each bucket of a group."""
    bucket_window = Window.partitionBy(*keys, "_piece").orderBy(order_col)
    preceding_rows = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    entire_bucket = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    annotated = runs.withColumns(
        {
            "_is_alike": all_of(
                [
                    *only_if,
                    *(
                        F.equal_null(column, F.lag(column).over(bucket_window))
                        for column in value_cols
                    ),
                ]
            ),
            "_rows_before": F.zeroifnull(F.sum("run_length").over(preceding_rows)),
            "_end_before": F.lag("run_end").over(bucket_window),
            "_piece_rows": F.sum("run_length").over(entire_bucket),
            "_piece_end": F.last("run_end").over(entire_bucket),
        }
    )
    next_start = F.lead("_rows_before").over(bucket_window)
    is_first_in_bucket = F.col("_rows_before") == 0
    return annotated.filter(is_first_in_bucket | ~F.col("_is_alike")).withColumns(
        {
            "run_length": F.coalesce(next_start, "_piece_rows") - F.col("_rows_before"),
            "run_end": F.coalesce(
                F.lead("_end_before").over(bucket_window), "_piece_end"
            ),
            "_opens_piece": is_first_in_bucket,
            "_at_edge": is_first_in_bucket | next_start.isNull(),
        }
    )
