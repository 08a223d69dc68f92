"""Root cause analysis queries for differences between the cloud and local copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.applications import estimates
from tallyline.applications.copies import (
    ATTRIBUTES,
    GCP_RULES,
    JOIN_KEY,
    KNOWN_ISSUES,
    LOCAL_RULES,
    NUMERIC_COLUMNS,
    RELIABLE_ATTRIBUTES,
    SEGMENT_COLUMNS,
    SIDES,
    TEXT_ATTRIBUTES,
)
from tallyline.models.rule_mining import learn_rules
from tallyline.operators import (
    contents,
    encodings,
    keys,
    lifecycle,
    mismatches,
    root_causes,
)
from tallyline.operators.normalize import UNCHANGED, normalize
from tallyline.operators.pairing import Pairing
from tallyline.plans.inputs import GCP_TABLE, LOCAL_TABLE, load_copies
from tallyline.sources.tables import load_table


def verdict_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each attribute is equal, null or different across matched row pairs."""
    return root_causes.outcome_matrix(load_copies(spark, data_dir).reconcile())


def top_mismatch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent mismatched value pairs for each attribute."""
    return mismatches.top_value_pairs(
        load_copies(spark, data_dir).reconcile(), places=5
    )


def divergent_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every mismatch with its ID, attribute and value pair."""
    return mismatches.mismatched_cells(
        load_copies(spark, data_dir).reconcile(nulls_equal=True)
    )


def reconcile_residual_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs whose mismatches are not explained by known issues in the cloud load."""
    return mismatches.unexplained_keys(
        load_copies(spark, data_dir).reconcile(nulls_equal=True), KNOWN_ISSUES
    )


def error_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each attribute's error rate in each applicant segment over its overall rate."""
    return root_causes.failure_lift_by_segment(
        load_copies(spark, data_dir).reconcile(), SEGMENT_COLUMNS
    )


def error_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift for pairs of errors that occur in the same row. High lift suggests a shared cause."""
    return root_causes.cooccurring_errors(load_copies(spark, data_dir).reconcile())


def error_fix_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the errors so that each successive fix makes the most rows consistent."""
    return root_causes.prioritize_fixes(load_copies(spark, data_dir).reconcile())


def scale_factor_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the signs and power-of-ten scale factors between raw numeric values in the cloud and local copies."""
    return encodings.infer_scale_factors(
        Pairing(*load_copies(spark, data_dir), JOIN_KEY, NUMERIC_COLUMNS)
    )


def value_mapping_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the mapping from raw labels in the cloud copy to local labels."""
    return SIDES.label(
        encodings.infer_value_mappings(
            Pairing(*load_copies(spark, data_dir), JOIN_KEY, TEXT_ATTRIBUTES)
        )
    )


def duplicate_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs, whether their rows conflict, and their join fan-out in the reconciliation."""
    return SIDES.label(
        keys.duplicate_key_stats(*load_copies(spark, data_dir), JOIN_KEY, ATTRIBUTES)
    )


def missing_ids_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count IDs missing from the cloud copy by last update date, and flag whether its last load ran too early."""
    gcp, local = load_copies(spark, data_dir)
    return keys.missing_keys_by_day(
        local, gcp, JOIN_KEY, "updated_at", "loaded_at"
    ).withColumnRenamed("n_keys", "n_ids")


def missing_id_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IDs missing from either copy into ranges, to identify lost batches for reloading."""
    ranges = keys.missing_key_ranges(*load_copies(spark, data_dir), JOIN_KEY, SIDES)
    return ranges.toDF("first_id", "last_id", "verifica_id", "n_ids")


def discrepancy_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each ID's discrepancy began, whether a later load resolved it, and how long it lasted."""
    gcp, local = load_copies(spark, data_dir)
    timestamped_copies = (
        normalize(
            gcp.withColumnRenamed("loaded_at", "time"), GCP_RULES | {"time": UNCHANGED}
        ),
        normalize(
            local.withColumnRenamed("updated_at", "time"),
            LOCAL_RULES | {"time": UNCHANGED},
        ),
    )
    return lifecycle.discrepancy_periods(
        *timestamped_copies, JOIN_KEY, ATTRIBUTES, "time", SIDES
    )


def keyless_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose occurrence counts differ between the copies, comparing by content only."""
    return SIDES.label(
        contents.content_differences(
            *load_copies(spark, data_dir).normalized(), RELIABLE_ATTRIBUTES
        )
    )


def repeated_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find local applications that duplicate an applicant's entire record under multiple IDs."""
    with_birth_date = load_table(spark, data_dir, LOCAL_TABLE).filter(
        "days_birth IS NOT NULL"
    )
    return contents.keys_with_duplicate_content(
        with_birth_date, JOIN_KEY, ATTRIBUTES
    ).toDF("id", "first_id", "n_ids")


def rekeyed_record_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match applications that appear to be missing from both copies because each uses a different ID."""
    comparison_columns = [
        attribute for attribute in RELIABLE_ATTRIBUTES if attribute != "days_birth"
    ]
    matches = contents.match_rekeyed_rows(
        *load_copies(spark, data_dir).normalized(),
        JOIN_KEY,
        "days_birth",
        comparison_columns,
    )
    return matches.toDF("gcp_id", "lcl_id", "n_differences")


def impute_work_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the cloud copy's missing work-phone flags using only that copy."""
    return estimates.predict_work_phone(load_table(spark, data_dir, GCP_TABLE))


def impute_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each local application's occupation with its own label held out."""
    return estimates.predict_occupation(load_table(spark, data_dir, LOCAL_TABLE))


def implausible_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag income outliers in the cloud copy that differ enough from similar applicants to indicate a unit error."""
    return estimates.detect_income_outliers(load_table(spark, data_dir, GCP_TABLE))


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn validation rules from the local copy and report each rule's violations in the raw cloud copy."""
    gcp, local = load_copies(spark, data_dir)
    return (
        learn_rules(local, [JOIN_KEY, *ATTRIBUTES])
        .check(gcp, JOIN_KEY)
        .orderBy("rule_no")
    )
