"""Compute and publish the four user KPIs.

Each KPI is derived from additive measures. Measures can be added and retracted, so the same definitions serve the
KPI table, its breakdown by state, its history and the streaming job.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.ratios import format_ratio, rounded_percent, rounded_ratio
from tallyline.operators.frames import alias_columns, total, union_all
from tallyline.operators.latest import latest_per_key
from tallyline.sources.tables import Layer, create_literal_df
from tallyline.users.records import parse_records, extract_age, extract_department

logger = logging.getLogger(__name__)

# The departments that count as IT.
IT_DEPARTMENTS = ("Engineering", "Support", "Research and Development")
YOUNG_AGE_THRESHOLD = 30

KPI_TABLE = "indicadores"
VIOLATION_TABLE = "indicator_violations"
MEASURE_TYPES = {
    "n_users": "bigint",
    "n_ages": "bigint",
    "age_sum": "decimal(38,0)",
    "n_young": "bigint",
    "n_jobs": "bigint",
    "n_it": "bigint",
}


def is_it(department: Column) -> Column:
    """Check whether a department exactly matches one of the IT departments."""
    return department.isin(*IT_DEPARTMENTS)


def compute_kpis(users: DataFrame, professional_info: DataFrame) -> DataFrame:
    """Compute the four KPIs from the trusted layer, as ``nm_indicador`` and the string ``vlr_indicador``."""
    return unpivot_kpis(
        _build_trusted_measures(users, professional_info).agg(*sum_measures())
    )


def compute_kpis_by_state(
    users: DataFrame, professional_info: DataFrame, address: DataFrame
) -> DataFrame:
    """Compute the KPIs per state. A user with several addresses counts once, under the state that sorts first."""
    states = address.filter("user_id IS NOT NULL").select("user_id", "state")
    per_user = (
        _build_trusted_measures(users, professional_info)
        .unionByName(states, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(F.min("state").alias("state"), *sum_measures())
    )
    per_state = (
        per_user.groupBy("state").agg(*sum_measures()).filter("n_users + n_jobs > 0")
    )
    return per_state.select("state", *_build_numeric_kpi_columns())


def compute_kpi_history(log: DataFrame) -> DataFrame:
    """Compute the KPIs that a full rebuild would have produced at the end of each UTC ingestion day.

    Each version that becomes a user's latest contributes its delta from the previous version to that day,
    which avoids replaying the log per day. Every window partition has at most one row per calendar day.
    """
    dated_log = log.withColumn("as_of_date", F.col("ingestion_timestamp").cast("date"))
    daily_latest = latest_per_key(
        dated_log.filter("user_id IS NOT NULL"), ["user_id", "as_of_date"], ["raw_id"]
    )
    user_window = Window.partitionBy("user_id").orderBy("as_of_date")
    measures = with_record_measures(daily_latest).withColumn(
        "newest_id", F.max("raw_id").over(user_window)
    )
    deltas = measures.filter("raw_id = newest_id").select(
        "as_of_date",
        *[
            (F.col(name) - F.lag(name, 1, 0).over(user_window)).alias(name)
            for name in MEASURE_TYPES
        ],
    )
    daily_deltas = (
        deltas.unionByName(dated_log.select("as_of_date"), allowMissingColumns=True)
        .groupBy("as_of_date")
        .agg(*sum_measures())
    )
    running_totals = daily_deltas.withColumns(
        {name: F.sum(name).over(Window.orderBy("as_of_date")) for name in MEASURE_TYPES}
    )
    return running_totals.select("as_of_date", *_build_numeric_kpi_columns())


def with_record_measures(log: DataFrame) -> DataFrame:
    """Add the measure columns to each log row, using 0 for invalid rows."""
    measures = {
        **_build_user_measures(F.col("_age")),
        **_build_job_measures(extract_department()),
    }
    valid_measures = {
        name: F.when(F.col("is_sound"), measure).otherwise(0)
        for name, measure in measures.items()
    }
    return (
        parse_records(log)
        .withColumn("_age", extract_age())
        .select(*log.columns, *alias_columns(valid_measures))
    )


def sum_measures(value_fn: Callable[[str], Column] = F.col) -> list[Column]:
    """Build a sum expression for each measure. ``value_fn`` maps a measure name to the column to sum."""
    return [total(value_fn(name)).alias(name) for name in MEASURE_TYPES]


def unpivot_kpis(measures: DataFrame) -> DataFrame:
    """Convert one row of measures into the four rows of the KPI table."""
    kpi_columns = {"total_usuarios": F.col("n_users").cast("string")}
    kpi_columns |= {
        name: format_ratio(ratio) for name, ratio in _build_ratio_columns().items()
    }
    return measures.select(*alias_columns(kpi_columns)).unpivot(
        [], list(kpi_columns), "nm_indicador", "vlr_indicador"
    )


def publish_kpis(kpis: DataFrame, mart: Layer) -> DataFrame:
    """Create or replace the KPI table, and return all four rows.

    KPIs with a null value are written to a violations table instead of being published.
    """
    values = dict(kpis.collect())
    for name in (name for name, value in values.items() if value is None):
        logger.warning(
            "The indicator %s has nothing to divide by and is not published.", name
        )
    kpi_df = create_literal_df(
        mart.spark, values.items(), "nm_indicador string, vlr_indicador string"
    )
    written = mart.replace_all(
        {
            KPI_TABLE: kpi_df.dropna(),
            VIOLATION_TABLE: kpi_df.filter("vlr_indicador IS NULL"),
        }
    )
    return union_all(written.values())


def read_published_kpis(mart: Layer) -> DataFrame:
    """Read the four rows last written by :func:`publish_kpis`, with null values for unpublished KPIs."""
    return mart.read(KPI_TABLE).unionByName(mart.read(VIOLATION_TABLE))


def _to_int_flag(condition: Column) -> Column:
    return condition.eqNullSafe(True).cast("bigint")


def _build_user_measures(age: Column) -> dict[str, Column]:
    return {
        "n_users": F.lit(1).cast("bigint"),
        "n_ages": _to_int_flag(age.isNotNull()),
        "age_sum": F.zeroifnull(age).cast(MEASURE_TYPES["age_sum"]),
        "n_young": _to_int_flag(age < YOUNG_AGE_THRESHOLD),
    }


def _build_job_measures(department: Column) -> dict[str, Column]:
    return {"n_jobs": F.lit(1).cast("bigint"), "n_it": _to_int_flag(is_it(department))}


def _build_trusted_measures(
    users: DataFrame, professional_info: DataFrame
) -> DataFrame:
    user_measures = users.select(
        F.col("id").alias("user_id"), *alias_columns(_build_user_measures(F.col("age")))
    )
    job_measures = professional_info.select(
        "user_id", *alias_columns(_build_job_measures(F.col("department")))
    )
    return user_measures.unionByName(job_measures, allowMissingColumns=True)


def _build_ratio_columns() -> dict[str, Column]:
    """Build the ratio KPIs: mean age over non-null ages, young share over all users, and IT share over job rows."""
    return {
        "idade_media": rounded_ratio(F.col("age_sum"), F.col("n_ages")),
        "pct_menos_30": rounded_percent(F.col("n_young"), F.col("n_users")),
        "pct_usuarios_ti": rounded_percent(F.col("n_it"), F.col("n_jobs")),
    }


def _build_numeric_kpi_columns() -> list[Column]:
    ratios = {
        name: ratio.cast("double") for name, ratio in _build_ratio_columns().items()
    }
    return alias_columns({"total_usuarios": F.col("n_users"), **ratios})
