"""Queries that write to or read from the raw log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.json_paths import path_inventory
from tallyline.sources import storage
from tallyline.sources.responses import read_responses, write_responses
from tallyline.sources.scratch import create_scratch_dir
from tallyline.sources.tables import Layer, load_table, repartition_if_small, table_path
from tallyline.users import history, records
from tallyline.users.indicators import compute_kpi_history
from tallyline.users.ingestion import audit_responses
from tallyline.users.warehouse import UserWarehouse

AS_OF = datetime(2025, 2, 17)


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed API response can be ingested, along with its record and user counts."""
    return audit_responses(
        repartition_if_small(load_table(spark, data_dir, "user_responses"))
    )


def raw_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all records from valid API responses to the raw log and return the new rows."""
    return _create_warehouse(spark, data_dir).raw.append(
        repartition_if_small(load_table(spark, data_dir, "user_responses"))
    )


def users_raw_to_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest API responses from JSON files, rebuild the four trusted tables, and return them joined."""
    warehouse = _create_warehouse(spark, data_dir)
    warehouse.raw.append(_landed_responses(spark, data_dir))
    return records.join_tables(warehouse.rebuild_trusted())


def users_feed_to_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from JSON files, including quality checks, and return the KPIs."""
    return _create_warehouse(spark, data_dir).run(_landed_responses(spark, data_dir))


def latest_user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw log row and the version count for each user."""
    latest_df = records.get_latest_records(
        load_table(spark, data_dir, "raw_users"), count_as="n_versions"
    )
    return latest_df.select(
        "user_id", "raw_id", "json_data", "ingestion_timestamp", "n_versions"
    )


def payload_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trusted-layer validation failures in the raw log, including those in superseded rows."""
    return records.violations(
        repartition_if_small(load_table(spark, data_dir, "raw_users"))
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every JSON path and type in the feed, with first-seen and last-seen timestamps."""
    return path_inventory(
        repartition_if_small(load_table(spark, data_dir, "raw_users")),
        "json_data",
        "ingestion_timestamp",
    )


def trusted_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = AS_OF
) -> DataFrame:
    """Return a point-in-time snapshot of the trusted users as of ``instant`` (UTC)."""
    return history.get_users_as_of(load_table(spark, data_dir, "raw_users"), instant)


def user_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distinct versions with validity periods and changed fields (SCD Type 2)."""
    return history.build_change_history(load_table(spark, data_dir, "raw_users"))


def raw_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a new raw log without the consecutive duplicates left by repeated ingestion."""
    compacted_df = history.compact_log(load_table(spark, data_dir, "raw_users"))
    return Layer(spark, create_scratch_dir(spark, "compaction")).replace(
        "raw_users", compacted_df
    )


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPIs as of the end of each ingestion date."""
    return compute_kpi_history(load_table(spark, data_dir, "raw_users"))


def _create_warehouse(spark: SparkSession, data_dir: str) -> UserWarehouse:
    return UserWarehouse(
        spark,
        create_scratch_dir(spark, "users"),
        earlier_log=table_path(data_dir, "raw_users"),
    )


def _landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    landing_dir = storage.join(create_scratch_dir(spark, "landing"), "responses")
    write_responses(
        repartition_if_small(load_table(spark, data_dir, "user_responses")), landing_dir
    )
    return read_responses(spark, landing_dir)
