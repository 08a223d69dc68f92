"""Queries for exact and approximate column-level parity checks between the replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.applications.copies import (
    ATTRIBUTES,
    CONTINUOUS_COLUMNS,
    JOIN_KEY,
    NUMERIC_COLUMNS,
    RELIABLE_ATTRIBUTES,
    SIDES,
)
from tallyline.functions.codes import EXACT_DECIMAL_TYPE
from tallyline.operators import checksums, compare, distributions, sketches
from tallyline.operators.compare import KeyedTable
from tallyline.plans.inputs import GCP_TABLE, LOCAL_TABLE, load_copies

PERCENTS = (1, 5, 25, 50, 75, 95, 99)
SAMPLED_SHARE = 0.1
RANGE_WIDTH = 100


def compare_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parity report for the raw local (source) and GCP (target) replicas."""
    return compare.compare(*_source_and_target(spark, data_dir))


def column_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parity metrics that need no join key: null, distinct and non-null counts."""
    gcp_df, local_df = load_copies(spark, data_dir)
    return compare.column_parity(local_df, gcp_df)


def key_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key-based parity metric: the number of rows whose raw values differ, per column."""
    return compare.key_divergence(*_source_and_target(spark, data_dir))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact sum, min and max of each normalized numeric column in both replicas."""
    return SIDES.label(
        distributions.totals_and_ranges(
            *load_copies(spark, data_dir).normalized(), NUMERIC_COLUMNS
        )
    )


def id_range_checksums(
    spark: SparkSession, data_dir: str, width: int = RANGE_WIDTH
) -> DataFrame:
    """Find the id ranges and attributes whose per-replica checksums differ, excluding attributes with known issues."""
    replicas = load_copies(spark, data_dir).normalized()
    checksum_dfs = (
        checksums.range_checksums(df, JOIN_KEY, RELIABLE_ATTRIBUTES, width)
        for df in replicas
    )
    return SIDES.label(
        checksums.find_mismatched_ranges(*checksum_dfs, RELIABLE_ATTRIBUTES)
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift between the replicas for each normalized attribute."""
    categorical_columns = [
        attribute for attribute in ATTRIBUTES if attribute not in CONTINUOUS_COLUMNS
    ]
    return distributions.distribution_distances(
        *load_copies(spark, data_dir).normalized(),
        CONTINUOUS_COLUMNS,
        categorical_columns,
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute non-null and approximate distinct counts for both replicas in one scan, without a data shuffle."""
    gcp_df, local_df = load_copies(spark, data_dir)
    return sketches.estimated_column_counts(local_df, gcp_df)


def approx_quantile_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of income, age and employment in both replicas."""
    replicas = load_copies(spark, data_dir).normalized()
    return SIDES.label(
        sketches.percentile_parity(
            *replicas, CONTINUOUS_COLUMNS, PERCENTS, EXACT_DECIMAL_TYPE
        )
    )


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many ids are missing from each replica, using a small sketch built independently for each."""
    return SIDES.label(
        sketches.key_overlap(
            *(sketches.key_sketch(df, JOIN_KEY) for df in load_copies(spark, data_dir))
        )
    )


def sampled_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each attribute's error rate from the same 10% sample of ids in both replicas."""
    return sketches.sampled_error_rates(
        *load_copies(spark, data_dir).normalized(), JOIN_KEY, ATTRIBUTES, SAMPLED_SHARE
    )


def _source_and_target(
    spark: SparkSession, data_dir: str
) -> tuple[KeyedTable, KeyedTable]:
    gcp_df, local_df = load_copies(spark, data_dir)
    return KeyedTable(LOCAL_TABLE, local_df, JOIN_KEY), KeyedTable(
        GCP_TABLE, gcp_df, JOIN_KEY
    )
