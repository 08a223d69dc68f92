"""Queries for choosing a join key and detecting key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.near_keys import find_candidate_keys
from tallyline.operators.sketches import hot_keys
from tallyline.plans.inputs import GCP_TABLE, LOCAL_TABLE
from tallyline.sources.tables import load_table
from tallyline.users.records import TRUSTED_TABLES

WATCHED_KEYS = {
    "raw_users": "user_id",
    GCP_TABLE: "id",
    LOCAL_TABLE: "id",
    "payment_lines": "customer_id",
}
HOT_SHARE = 0.002
SEARCHED_TABLES = (*(f"trusted_{name}" for name in TRUSTED_TABLES), "booked_payments")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys with a disproportionate share of their table's rows, such as a repeatedly ingested record."""
    key_dfs = {
        name: load_table(spark, data_dir, name).select(key)
        for name, key in WATCHED_KEYS.items()
    }
    return hot_keys(key_dfs, HOT_SHARE)


def candidate_key_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal column sets that are at least 99% unique in the trusted tables and the booked payments."""
    return find_candidate_keys(
        {name: load_table(spark, data_dir, name) for name in SEARCHED_TABLES}
    )
