"""Historical views of the raw log. The log can be heavily skewed by user, so per-user windows are avoided."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.calendar import utc_instant
from tallyline.operators.ordered import collapse_runs, with_window_columns
from tallyline.sources.scratch import materialize
from tallyline.sources.tables import repartition_if_small
from tallyline.users.records import FIELD_PATHS, current_users, get_valid_records


def get_users_as_of(log_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the users, built from the rows ingested at or before ``as_of``."""
    ingested_df = log_df.filter(F.col("ingestion_timestamp") <= utc_instant(as_of))
    return current_users(ingested_df).withColumnRenamed("user_id", "id")


def build_change_history(log_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's trusted columns, listing the fields changed in each version.

    Invalid records are skipped. Reverting to earlier values creates a new version.
    """
    keyed_df = log_df.filter("user_id IS NOT NULL")
    valid_df = get_valid_records(
        repartition_if_small(keyed_df), keep=["ingestion_timestamp"]
    )
    changes_df = materialize(
        collapse_runs(
            valid_df, ["user_id"], "raw_id", list(FIELD_PATHS), sample_from=keyed_df
        )
    )
    versions_df = with_window_columns(
        changes_df,
        ["user_id"],
        "raw_id",
        running={"version_no": F.lit(1)},
        previous={"before": F.struct(*FIELD_PATHS)},
        following={"valid_to": F.col("ingestion_timestamp")},
    )
    changed_cols = [
        F.expr(f"if(version_no = 1 OR {name} <=> before.{name}, NULL, '{name}')")
        for name in FIELD_PATHS
    ]
    return versions_df.select(
        "user_id",
        "version_no",
        "raw_id",
        F.col("ingestion_timestamp").alias("valid_from"),
        "valid_to",
        F.concat_ws(",", *changed_cols).alias("changed_fields"),
        *FIELD_PATHS,
    )


def compact_log(log_df: DataFrame) -> DataFrame:
    """Deduplicate each user's consecutive rows with identical ``json_data``, adding ``n_copies`` and ``last_raw_id``.

    Each user's latest payload is unchanged. All rows with a null ``user_id`` are kept.
    """
    runs_df = collapse_runs(
        log_df.filter("user_id IS NOT NULL"), ["user_id"], "raw_id", ["json_data"]
    )
    null_key_df = log_df.filter("user_id IS NULL").selectExpr(
        "*", "1L AS n_copies", "raw_id AS last_raw_id"
    )
    return runs_df.withColumnsRenamed(
        {"run_length": "n_copies", "run_end": "last_raw_id"}
    ).unionByName(null_key_df)
