"""Queries on the existing trusted layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import quality
from tallyline.operators.compare import KeyedTable, compare
from tallyline.operators.profile import text_profile
from tallyline.plans.inputs import load_trusted
from tallyline.sources.scratch import materialize, create_scratch_dir
from tallyline.sources.tables import Layer, load_table
from tallyline.users import checks, identity, indicators
from tallyline.users.records import TRUSTED_TABLES, current_users
from tallyline.users.warehouse import MergedTrustedLayer


def trusted_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the results of all seven data quality checks into one report."""
    results = checks.build_quality_checks(
        load_trusted(spark, data_dir), load_table(spark, data_dir, "raw_users")
    )
    return checks.union_check_results(results)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each trusted table and in the raw log."""
    return quality.row_counts(
        {
            **load_trusted(spark, data_dir),
            "raw_users": load_table(spark, data_dir, "raw_users"),
        }
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in the users table."""
    return quality.duplicate_keys(load_table(spark, data_dir, "trusted_users"), "id")


def missing_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users without an address."""
    users_df, address_df = _tables(spark, data_dir, "users", "address")
    return quality.missing_children(users_df, "id", address_df, "user_id")


def missing_professional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users without professional information."""
    users_df, professional_df = _tables(spark, data_dir, "users", "professional_info")
    return quality.missing_children(users_df, "id", professional_df, "user_id")


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per gender, sorted by descending count."""
    return quality.distribution(load_table(spark, data_dir, "trusted_users"), "gender")


def department_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count professional info rows per department, sorted by descending count."""
    return quality.distribution(
        load_table(spark, data_dir, "trusted_professional_info"), "department"
    )


def it_under_40_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of employed users who work in IT and are under 40, versus all others."""
    return checks.compute_it_share(
        *_tables(spark, data_dir, "users", "professional_info")
    )


def trusted_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, null keys and orphan rows in the four trusted tables."""
    return checks.find_constraint_violations(load_trusted(spark, data_dir))


def trusted_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every trusted table column: nulls, blanks, cardinality, maximum length and most frequent value."""
    return text_profile(
        {f"trusted_{name}": df for name, df in load_trusted(spark, data_dir).items()}
    )


def kpi_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the KPI table and return its four rows."""
    kpis_df = indicators.compute_kpis(
        *_tables(spark, data_dir, "users", "professional_info")
    )
    return indicators.publish_kpis(
        kpis_df, Layer(spark, create_scratch_dir(spark, "mart"))
    )


def kpis_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPIs per state of residence."""
    return indicators.compute_kpis_by_state(
        *_tables(spark, data_dir, "users", "professional_info", "address")
    )


def trusted_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest raw records into the four trusted tables and return the users with their change type."""
    layer = MergedTrustedLayer(spark, create_scratch_dir(spark, "merge"))
    return layer.merge(
        load_table(spark, data_dir, "raw_users"), load_trusted(spark, data_dir)
    )["users"]


def compare_raw_with_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-column drift between the trusted users table and the latest raw records."""
    latest_df = current_users(load_table(spark, data_dir, "raw_users")).select(
        "user_id", *TRUSTED_TABLES["users"].fields
    )
    return compare(
        KeyedTable("trusted_users", load_table(spark, data_dir, "trusted_users"), "id"),
        KeyedTable("raw_users_latest", materialize(latest_df), "user_id"),
    )


def duplicate_user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into connected components linked by shared emails, phone numbers or card numbers."""
    return identity.cluster_accounts(*_tables(spark, data_dir, "users", "bank"))


def fuzzy_user_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pairs of similar accounts by how likely they are to belong to the same person."""
    return identity.score_account_pairs(
        *_tables(spark, data_dir, "users", "address", "bank")
    )


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, f"trusted_{name}") for name in names]
