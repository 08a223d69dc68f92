"""Estimate an application's missing or suspect values from its other attributes, using a single replica."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.applications.copies import ATTRIBUTES, CONTINUOUS_COLUMNS, JOIN_KEY
from tallyline.functions.numbers import is_finite
from tallyline.models import learners
from tallyline.operators.contents import content_hash

# These columns predict occupation better as a feature cross than individually.
_CAREER_COLUMNS = ("code_gender", "name_income_type", "name_education_type")
# Input range in which exp() returns a positive, finite double.
_LOG_RANGE = (-744.0, 709.0)


def predict_work_phone(df: DataFrame) -> DataFrame:
    """For each id with no valid (0 or 1) work-phone flag, return the ``probability`` of 1 and a ``predicted_flag``."""
    feature_cols = _get_feature_columns("flag_work_phone")
    flag = F.col("flag_work_phone")
    labelled_df = df.select(
        JOIN_KEY,
        *feature_cols,
        F.when(flag.isin(0, 1), flag.cast("double")).alias("label"),
    )
    features_df = learners.with_features(labelled_df, feature_cols, CONTINUOUS_COLUMNS)
    predict = learners.fit_logistic_regression(features_df.filter("label IS NOT NULL"))
    return (
        predict(features_df.filter(F.isnotnull(JOIN_KEY)))
        .groupBy(JOIN_KEY)
        .agg(
            F.avg("probability").alias("probability"), F.count("label").alias("n_known")
        )
        .filter("n_known = 0")
        .select(
            JOIN_KEY,
            "probability",
            (F.col("probability") >= 0.5).alias("predicted_flag"),
        )
    )


def predict_occupation(df: DataFrame) -> DataFrame:
    """Return each id's ``known_occupation``, if any, and a ``predicted_occupation`` with its ``confidence``.

    Predictions are out-of-fold to prevent label leakage, so accuracy on known occupations indicates how reliable
    the remaining predictions are.
    """
    label = F.min(
        F.when(F.trim("occupation_type") != "", F.col("occupation_type"))
    ).alias("label")
    per_id_df = (
        df.filter(F.isnotnull(JOIN_KEY))
        .groupBy(JOIN_KEY)
        .agg(label, _pick_representative_row(_get_feature_columns("occupation_type")))
    )
    applicants_df = per_id_df.select(JOIN_KEY, "label", "row.*").withColumn(
        "career", F.concat_ws("|", *_CAREER_COLUMNS)
    )
    features_df = learners.with_features(
        applicants_df,
        [*_get_feature_columns("occupation_type"), "career"],
        CONTINUOUS_COLUMNS,
    )
    return learners.predict_out_of_fold(
        features_df, learners.learn_class, fold_by=JOIN_KEY
    ).selectExpr(
        JOIN_KEY,
        "label AS known_occupation",
        "predicted AS predicted_occupation",
        "confidence",
    )


def detect_income_outliers(df: DataFrame, factor: float = 10.0) -> DataFrame:
    """For each id and positive income, return the ``expected_income`` of similar applicants and an ``is_suspect`` flag.

    An income is suspect if it is more than ``factor`` times higher or lower than expected. Folds are assigned by a
    hash of the other attributes, so neither a row's id nor its own income affects its prediction.
    """
    feature_cols = _get_feature_columns("amt_income_total")
    income = F.col("amt_income_total")
    incomes_df = (
        df.filter(F.isnotnull(JOIN_KEY) & is_finite(income) & (income > 0))
        .groupBy(JOIN_KEY, income)
        .agg(_pick_representative_row(feature_cols))
        .select(JOIN_KEY, income, "row.*", F.log(income).alias("label"))
        .withColumn("profile", content_hash(feature_cols))
    )
    features_df = learners.with_features(incomes_df, feature_cols, CONTINUOUS_COLUMNS)
    fit = partial(learners.learn_typical_value, outlier_distance=math.log(factor))
    # There is no training fold only when all applicants have identical features. In that case, fall back to the
    # leave-one-out mean of the log incomes, or to an expected income of 1 if there is only one row.
    label_stats = features_df.agg(
        F.struct(F.sum("label").alias("total"), F.count("*").alias("n"))
    ).scalar()
    log_estimate = F.coalesce(
        "typical",
        F.try_divide(label_stats["total"] - F.col("label"), label_stats["n"] - 1),
        F.lit(0.0),
    )
    expected = F.exp(
        F.greatest(F.lit(_LOG_RANGE[0]), F.least(F.lit(_LOG_RANGE[1]), log_estimate))
    )
    is_suspect = (income < F.col("expected_income") / factor) | (
        income > F.col("expected_income") * factor
    )
    return (
        learners.predict_out_of_fold(features_df, fit, fold_by="profile")
        .select(JOIN_KEY, income, expected.alias("expected_income"))
        .withColumn("is_suspect", is_suspect)
    )


def _get_feature_columns(target: str) -> list[str]:
    return [attribute for attribute in ATTRIBUTES if attribute != target]


def _pick_representative_row(columns: list[str]) -> Column:
    """Pick one row per group deterministically. Nulls sort first, so more complete rows are preferred."""
    return F.max(F.struct(*columns)).alias("row")
