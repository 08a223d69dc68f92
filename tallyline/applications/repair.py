"""Repair the cloud replica by deduplicating it and backfilling from the local replica."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.applications.copies import (
    ATTRIBUTES,
    GCP_RULES,
    JOIN_KEY,
    LOCAL_RULES,
    SIDES,
    ReplicaPair,
)
from tallyline.operators.frames import repeat_rows
from tallyline.operators.joins import lookup
from tallyline.operators.keys import sum_side_counts, union_sides
from tallyline.operators.normalize import normalize
from tallyline.operators.reconcile import Reconciliation
from tallyline.operators.root_causes import error_changes
from tallyline.sources.scratch import materialize


def repair_replica(replicas: ReplicaPair) -> DataFrame:
    """Return one normalized row per id in either replica, with the action taken in the ``repair`` column.

    Each replica is deduplicated to its latest row per id. Ids missing from the cloud replica are ``inserted`` from
    the local one, null work-phone flags are ``filled`` from it, and all other rows are ``kept`` unchanged.
    """
    latest_exprs = [
        F.min(F.when(F.col("side") == side, _dedup_sort_key()))["attributes"].alias(
            side
        )
        for side in ("gcp", "lcl")
    ]
    latest_df = (
        _union_replicas(replicas)
        .filter(F.isnotnull(JOIN_KEY))
        .groupBy(JOIN_KEY)
        .agg(*latest_exprs)
    )
    repair_action = (
        F.when(F.isnull("gcp"), "inserted")
        .when(F.isnull("gcp.flag_work_phone") & F.isnotnull("lcl"), "filled")
        .otherwise("kept")
    )
    flag = F.coalesce("gcp.flag_work_phone", "lcl.flag_work_phone")
    row = F.coalesce("gcp", "lcl").withField("flag_work_phone", flag)
    return latest_df.select(
        JOIN_KEY, row.alias("row"), repair_action.alias("repair")
    ).select(JOIN_KEY, "row.*", "repair")


def dropped_rows(replicas: ReplicaPair) -> DataFrame:
    """Return the normalized rows dropped by the repair, with their ``side``, ``written_at`` and ``reason``."""
    combined_df = _union_replicas(replicas)
    keyed_df = combined_df.filter(F.isnotnull(JOIN_KEY))
    key_counts_df = sum_side_counts(
        union_sides(*replicas.normalized(), [JOIN_KEY]), JOIN_KEY
    )
    duplicate_keys_df = materialize(
        key_counts_df.filter("n_left > 1 OR n_right > 1").select(JOIN_KEY)
    )
    row_counts_df = materialize(
        lookup(keyed_df, duplicate_keys_df, [JOIN_KEY], "left_semi", sparse=True)
        .groupBy(*combined_df.columns)
        .count()
    )
    latest_df = row_counts_df.groupBy("side", JOIN_KEY).agg(
        F.min_by(F.struct(*combined_df.columns), _dedup_sort_key()).alias("row")
    )
    dropped_counts_df = (
        row_counts_df.unionByName(latest_df.selectExpr("row.*", "-1L AS count"))
        .groupBy(*combined_df.columns)
        .agg(F.sum("count").alias("count"))
        .filter("count > 0")
    )
    superseded_df = repeat_rows(dropped_counts_df, "count").withColumn(
        "reason", F.lit("superseded")
    )
    return superseded_df.unionByName(
        combined_df.filter(F.isnull(JOIN_KEY)).withColumn("reason", F.lit("null_id"))
    )


def compare_error_counts(replicas: ReplicaPair, repaired_df: DataFrame) -> DataFrame:
    """Compare row counts per reconciliation error between the original cloud replica and the stored ``repaired_df``."""
    after_repair = Reconciliation(
        repaired_df, replicas.normalized().local, JOIN_KEY, ATTRIBUTES, SIDES
    )
    return error_changes(replicas.reconcile(), after_repair).orderBy(
        F.expr("rows_after - rows_before"), "error_message"
    )


def _union_replicas(replicas: ReplicaPair) -> DataFrame:
    gcp_df = normalize(replicas.gcp, GCP_RULES, keep=["loaded_at"]).withColumnRenamed(
        "loaded_at", "written_at"
    )
    local_df = normalize(
        replicas.local, LOCAL_RULES, keep=["updated_at"]
    ).withColumnRenamed("updated_at", "written_at")
    return gcp_df.withColumn("side", F.lit("gcp")).unionByName(
        local_df.withColumn("side", F.lit("lcl"))
    )


def _dedup_sort_key() -> Column:
    """Return a sort key that orders rows latest first, with null timestamps last and ties by ascending attributes."""
    age = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("written_at")
    return F.struct(
        F.isnull("written_at"), age, F.struct(*ATTRIBUTES).alias("attributes")
    )
