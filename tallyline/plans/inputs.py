"""Loaders for the queries' input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.applications.copies import ReplicaPair
from tallyline.payments.feed import PaymentFeed
from tallyline.sources.tables import load_table
from tallyline.users.records import TRUSTED_TABLES

GCP_TABLE = "application_record_gcp"
LOCAL_TABLE = "application_record_local"


def load_trusted(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the four existing trusted-layer tables, keyed by name without the ``trusted_`` prefix."""
    return {
        name: load_table(spark, data_dir, f"trusted_{name}") for name in TRUSTED_TABLES
    }


def load_copies(spark: SparkSession, data_dir: str) -> ReplicaPair:
    """Load both replicas of the application table without normalizing them."""
    return ReplicaPair(
        load_table(spark, data_dir, GCP_TABLE), load_table(spark, data_dir, LOCAL_TABLE)
    )


def load_feed(spark: SparkSession, data_dir: str) -> PaymentFeed:
    """Load the payment files and their lines."""
    return PaymentFeed(
        load_table(spark, data_dir, "payment_files"),
        load_table(spark, data_dir, "payment_lines"),
    )
