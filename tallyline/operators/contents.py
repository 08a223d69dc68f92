"""Match rows by content when keys are unreliable. All content comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.frames import compute_once
from tallyline.operators.joins import lookup
from tallyline.operators.keys import sum_side_counts, union_sides
from tallyline.operators.pairing import Pairing
from tallyline.sources.scratch import materialize


def content_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns that, unlike plain ``xxhash64``, is sensitive to null positions."""
    return F.xxhash64(F.lit(seed), *columns, *[F.isnull(column) for column in columns])


def content_differences(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the value combinations of ``columns`` whose row counts, ``n_left`` and ``n_right``, differ."""
    return sum_side_counts(union_sides(left, right, columns), *columns).filter(
        "n_left <> n_right"
    )


def keys_with_duplicate_content(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Find keys whose ``columns`` duplicate those of another key, with one row per key and duplicate group.

    Returns the key, its group's minimum key as ``first_key``, and the group's key count as ``n_keys``.
    """
    records = df.filter(F.isnotnull(key)).select(
        key, F.struct(*columns).alias("content")
    )
    # Materialize the nondeterministic group IDs before use so that a recomputed task cannot change them.
    groups = materialize(
        records.groupBy("content")
        .agg(F.min(key).alias("first_key"), F.max(key).alias("last_key"))
        .filter("first_key < last_key")
        .withColumn("group_no", F.monotonically_increasing_id())
    )
    members = materialize(
        lookup(records, groups, ["content"])
        .select("group_no", key, "first_key")
        .distinct()
    )
    group_sizes = materialize(
        members.groupBy("group_no").agg(F.count("*").alias("n_keys"))
    )
    return lookup(members, group_sizes, ["group_no"]).drop("group_no")


def match_rekeyed_rows(
    left: DataFrame,
    right: DataFrame,
    key: str,
    blocking_key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Match rows whose key exists on only one side: equal non-null ``blocking_key``, at most one other difference.

    Returns ``left_key``, ``right_key`` and the minimum ``n_differences`` among their rows. Every row gets one
    leave-one-out signature per column. Rows share a signature only if they match, so the join cost scales
    with the output size, regardless of how many rows share a blocking key.
    """
    keyed_df = union_sides(left, right, [key, blocking_key, *columns]).filter(
        F.isnotnull(key)
    )
    unmatched_keys = materialize(
        sum_side_counts(keyed_df, key).filter("n_left = 0 OR n_right = 0").select(key)
    )
    unmatched_df = materialize(
        lookup(
            keyed_df.filter(F.isnotnull(blocking_key)),
            unmatched_keys,
            [key],
            "left_semi",
        ).distinct()
    )

    hashed_df = compute_once(
        unmatched_df, "hashes", F.array(*[content_hash([column]) for column in columns])
    )
    signatures = [
        F.xxhash64(F.lit(i), blocking_key, _remove_at("hashes", i))
        for i in range(len(columns))
    ]
    signatures_df = hashed_df.withColumn(
        "signature", F.explode(F.array(*signatures))
    ).withColumn("content", F.struct(*columns))
    shared_signatures = materialize(
        sum_side_counts(signatures_df, "signature")
        .filter("n_left > 0 AND n_right > 0")
        .select("signature")
    )
    candidates = lookup(signatures_df, shared_signatures, ["signature"], "left_semi")

    sides = (candidates.filter(f"n_{side} > 0") for side in ("left", "right"))
    pairing = Pairing(*sides, "signature", [key, blocking_key, "content"])
    mismatch_flags = [
        ~F.equal_null(pairing.left("content")[column], pairing.right("content")[column])
        for column in columns
    ]
    return (
        pairing.weighted_pairs()
        .filter(pairing.left(blocking_key) == pairing.right(blocking_key))
        .groupBy(pairing.left(key), pairing.right(key))
        .agg(F.min(F.array_size(F.array_remove(F.array(*mismatch_flags), False))))
        .toDF("left_key", "right_key", "n_differences")
        .filter("n_differences <= 1")
    )


def _remove_at(array: str, position: int) -> Column:
    return F.concat(
        F.slice(array, 1, position), F.slice(array, position + 2, F.array_size(array))
    )
