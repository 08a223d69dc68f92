"""A salted inner or full outer equi-join that handles key skew on either side.

Adaptive query execution does not split a skewed full outer join, and cannot detect fan-out from a small input.
Instead, hot keys are detected up front and each is spread across salt buckets (*tiles*): rows on its larger side
are distributed among the buckets, and rows on its smaller side are replicated to all of them. Other keys use a
single bucket in the same join. Hot key detection only affects performance, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import is_collated
from tallyline.session import get_parallelism
from tallyline.sources.scratch import checkpoint

SIDES = ("left", "right")

# Target number of output rows per salt bucket. A key must produce more than this to be hot.
TILE_ROWS = 10_000
# A hot key must account for at least 1/_TASK_FRACTION of a task's workload, which limits the hot keys per task.
_TASK_FRACTION = 16
# A hot key is skewed on both sides (is_crowded) if its smaller side has more rows than this.
SKEW_THRESHOLD = 8

# Exact counts are computed only for keys that appear at least _HOT_KEY_MIN_SAMPLES times in a sample of
# _SAMPLED_PER_TILE rows per salt bucket.
_HOT_KEY_MIN_SAMPLES = 10
_SAMPLED_PER_TILE = 100


@dataclass(frozen=True)
class Tiling:
    """The salting plan for a join. ``hot_keys`` and ``crowded_keys`` are None rather than empty."""

    hot_keys: DataFrame | None = None
    crowded_keys: DataFrame | None = None
    n_tasks: int = 1

    @classmethod
    def of(
        cls, left: DataFrame, right: DataFrame, rows_per_bucket: int = TILE_ROWS
    ) -> Tiling:
        """Detect hot keys. Scans only the key columns: once if there are no candidates, otherwise three times."""
        keys = left.selectExpr("left_key AS key", "true AS is_left").union(
            right.selectExpr("right_key", "false")
        )
        n_tasks = get_parallelism(left.sparkSession)
        if (
            is_collated(keys.schema["key"].dataType)
            or (candidates := _find_hot_key_candidates(keys, rows_per_bucket, n_tasks))
            is None
        ):
            return cls()

        n_output_rows = F.expr(
            "if(is_matched, double(n_left) * n_right, n_left + n_right)"
        )
        hot_keys = checkpoint(
            keys.join(
                F.broadcast(candidates),
                F.xxhash64("key") == F.col("key_hash"),
                "left_semi",
            )
            .groupBy("key")
            .agg(
                F.count_if("is_left").alias("n_left"),
                F.count_if(~F.col("is_left")).alias("n_right"),
            )
            .withColumn(
                "is_matched", F.expr("key IS NOT NULL AND n_left > 0 AND n_right > 0")
            )
            .filter(n_output_rows > rows_per_bucket)
            .select(
                F.col("key").alias("hot_key"),
                n_output_rows.alias("n_results"),
                F.least(F.ceil(n_output_rows / rows_per_bucket), F.lit(n_tasks)).alias(
                    "n_tiles"
                ),
                F.when(
                    F.col("is_matched"), F.expr("if(n_left < n_right, 'left', 'right')")
                ).alias("copied_side"),
                (
                    F.col("is_matched")
                    & (F.least("n_left", "n_right") > SKEW_THRESHOLD)
                ).alias("is_crowded"),
            )
        )
        skew_flags = [
            row.is_crowded for row in hot_keys.select("is_crowded").distinct().collect()
        ]
        skewed_keys = hot_keys.filter("is_crowded") if any(skew_flags) else None
        return cls(hot_keys, skewed_keys, n_tasks) if skew_flags else cls()

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join on the key and on ``<side>_<name>`` for each name in ``also_on``.

        The inputs may be the original DataFrames or others with a subset of their keys.
        """
        if self.hot_keys is None:
            return left.join(right, equi_join_conditions("key", *also_on), how)
        joined = self._tiled(left, "left").join(
            self._tiled(right, "right"),
            equi_join_conditions("key", *also_on, "tile"),
            how,
        )
        # A replicated row with no match in its bucket has matches in other buckets, so it is not an unmatched row.
        is_unmatched_replica = F.expr(
            "(left_is_copy AND right_tile IS NULL) OR (right_is_copy AND left_tile IS NULL)"
        )
        return joined.filter(~is_unmatched_replica.eqNullSafe(True)).drop(
            "left_tile", "right_tile", "left_is_copy", "right_is_copy"
        )

    def _tiled(self, df: DataFrame, side: str) -> DataFrame:
        """Salt one side: add ``<side>_tile`` and ``<side>_is_copy``, and repartition by bucket ID.

        A key's buckets are consecutive, starting from its hash. The salt depends on a row's content and input
        partition, not on row order or randomness, so a retried task assigns the row to the same bucket.
        """
        # Cast to a common key type, because equal numbers of different types hash differently.
        key = F.col(f"{side}_key").cast(self.hot_keys.schema["hot_key"].dataType)
        replica_salts = F.when(
            F.col("copied_side") == side, F.sequence(F.lit(0), F.col("n_tiles") - 1)
        )
        row_salt = F.pmod(
            F.hash(df["*"]).cast("bigint") + F.spark_partition_id(), "n_tiles"
        )
        salt = F.when(F.isnull("n_tiles"), 0).otherwise(F.coalesce("copy_no", row_salt))
        bucket_id = (
            F.pmod(F.hash(key) + salt, F.lit(self.n_tasks))
            .cast("int")
            .alias(f"{side}_tile")
        )
        return (
            df.join(F.broadcast(self.hot_keys), F.equal_null(key, "hot_key"), "left")
            .withColumn("copy_no", F.explode_outer(replica_salts))
            .select(df["*"], bucket_id, F.isnotnull("copy_no").alias(f"{side}_is_copy"))
            .repartitionById(self.n_tasks, F.col(f"{side}_tile"))
            .hint("merge")
        )


def equi_join_conditions(*names: str) -> list[Column]:
    """Build a ``left_<name> = right_<name>`` join condition for each of the ``names``."""
    return [F.expr(f"left_{name} = right_{name}") for name in names]


def filter_by_hot_keys(
    df: DataFrame, side: str, hot_keys: DataFrame, how: str
) -> DataFrame:
    """Filter one side with a broadcast semi or anti join against a subset of the non-null hot keys."""
    return df.join(F.broadcast(hot_keys), F.expr(f"{side}_key = hot_key"), how)


def _find_hot_key_candidates(
    keys: DataFrame, rows_per_bucket: int, n_tasks: int
) -> DataFrame | None:
    """Sample the keys and return the ``key_hash`` of those that meet the workload threshold.

    Returns None if no key is frequent. A key's workload is its estimated output row count, capped at the total
    input row count so that one extremely skewed key does not mask the others.
    """
    sample_fraction = min(1.0, _SAMPLED_PER_TILE / rows_per_bucket)
    grouped_sample = keys.sample(sample_fraction, seed=0).groupBy(
        F.xxhash64("key").alias("key_hash")
    )
    counts = grouped_sample.agg(
        F.count("*").alias("n"), F.count_if("is_left").alias("n_left")
    )
    is_frequent = F.col("n") >= min(_HOT_KEY_MIN_SAMPLES, rows_per_bucket)
    n_sampled, n_frequent = counts.agg(F.sum("n"), F.count_if(is_frequent)).first()
    if not n_frequent:
        return None
    workload = F.least(
        F.greatest(F.expr("double(n_left) * (n - n_left)") / sample_fraction, "n"),
        F.lit(n_sampled),
    )
    min_workload = counts.agg(F.sum(workload) / (_TASK_FRACTION * n_tasks)).scalar()
    return counts.filter(is_frequent & (workload >= min_workload)).select("key_hash")
