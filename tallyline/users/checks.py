"""Data quality checks on the trusted layer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators import quality
from tallyline.operators.frames import alias_columns, union_all
from tallyline.users.indicators import is_it
from tallyline.users.records import TRUSTED_TABLES

IT_AGE_THRESHOLD = 40


def build_quality_checks(
    trusted_tables: Mapping[str, DataFrame], log_df: DataFrame
) -> dict[str, DataFrame]:
    """Build the seven checks, keyed by name. Each result starts with a subject column, followed by a count, ``qtd``."""
    users = trusted_tables["users"]
    jobs = trusted_tables["professional_info"]
    return {
        "row_count": quality.row_counts({**trusted_tables, "raw_users": log_df}),
        "duplicate_id": quality.duplicate_keys(users, "id"),
        "missing_address": quality.missing_children(
            users, "id", trusted_tables["address"], "user_id"
        ),
        "missing_professional": quality.missing_children(users, "id", jobs, "user_id"),
        "gender": quality.distribution(users, "gender"),
        "department": quality.distribution(jobs, "department"),
        "it_under_40": compute_it_share(users, jobs),
    }


def union_check_results(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Union check results into ``check_name``, ``subject``, ``qtd`` and, where present, ``percentual``."""
    dfs = []
    for name, result_df in checks.items():
        subject_col, *metric_cols = result_df.columns
        labels = {
            "check_name": F.lit(name),
            "subject": F.col(subject_col).cast("string"),
        }
        dfs.append(result_df.select(*alias_columns(labels), *metric_cols))
    return union_all(dfs, fill_missing=True)


def compute_it_share(
    users: DataFrame, professional_info: DataFrame, age_limit: int = IT_AGE_THRESHOLD
) -> DataFrame:
    """Compute the share of user-job pairs where the job is in IT and the user is younger than ``age_limit``.

    Both sides are pre-aggregated, so each side of the join has at most two rows per user.
    """
    by_age = users.groupBy(
        F.col("id").alias("user_id"),
        (F.col("age") < age_limit).eqNullSafe(True).alias("is_young"),
    )
    by_dept = professional_info.groupBy(
        "user_id", is_it(F.col("department")).eqNullSafe(True).alias("is_it")
    )
    joined_df = by_age.agg(F.count("*").alias("n_people")).join(
        by_dept.agg(F.count("*").alias("n_jobs")), "user_id"
    )
    return quality.rule_pass_rate(
        joined_df, F.expr("is_young AND is_it"), weight=F.expr("n_people * n_jobs")
    )


def find_constraint_violations(trusted_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate keys, null keys and orphaned rows, since Parquet does not enforce key constraints."""
    user_ids = trusted_tables["users"].select("id")
    return union_all(
        quality.key_violations(
            trusted_tables[name], table.key, None if name == "users" else user_ids
        ).select(
            F.lit(f"trusted_{name}").alias("table_name"),
            "violation",
            F.col("key").alias("user_id"),
            "n_rows",
        )
        for name, table in TRUSTED_TABLES.items()
    )
