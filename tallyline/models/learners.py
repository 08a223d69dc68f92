"""Small MLlib models trained on a table's own columns, with out-of-fold prediction.

A *learner* takes a training DataFrame with ``features`` and ``label``, and returns a function that adds its
prediction columns to any DataFrame with ``features``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.frames import compute_once, union_all
from tallyline.session import run_concurrently
from tallyline.sources import storage
from tallyline.sources.scratch import checkpoint, materialize, create_scratch_dir
from tallyline.sources.tables import repartition_if_small

Predictor = Callable[[DataFrame], DataFrame]
Learner = Callable[[DataFrame], Predictor]

# A category or label that accounts for at least 1 in N values gets its own feature or class. Rarer ones are pooled,
# which bounds the model size without dropping any value.
_MIN_FEATURE_FREQUENCY = 2_000
_MIN_CLASS_FREQUENCY = 200
_NUM_HASHED_FEATURES = 1_024
_BINS_PER_COLUMN = 8


def with_features(
    df: DataFrame, columns: Sequence[str], continuous_cols: Sequence[str]
) -> DataFrame:
    """Replace ``columns`` with a sparse binary vector, ``features``, and the active feature names, ``tokens``.

    Categorical columns are one-hot encoded, with null as a category and feature hashing for rare categories.
    Each of ``continuous_cols`` sets one feature per quantile it exceeds, which captures nonlinear relationships
    and is robust to sentinel values such as 999999. The result is checkpointed.
    """
    df = materialize(df)
    numeric_cols = [column for column in columns if column in continuous_cols]
    probs = [i / _BINS_PER_COLUMN for i in range(1, _BINS_PER_COLUMN)]
    conditions = {column: F.isnull(column) for column in numeric_cols}
    for column, quantiles in zip(
        numeric_cols,
        df.approxQuantile(numeric_cols, probs, 0.001) if numeric_cols else [],
    ):
        conditions |= {
            f"{column}>{quantile}": F.col(column) > quantile for quantile in quantiles
        }

    categories = [
        F.concat_ws("=", F.lit(column), column)
        for column in columns
        if column not in numeric_cols
    ]
    counts = (
        df.select(F.explode(F.array(*categories)).alias("token"))
        .groupBy("token")
        .count()
    )
    is_frequent = F.col("count") * _MIN_FEATURE_FREQUENCY >= df.count() * len(
        categories
    )
    names = counts.select(
        is_frequent,
        F.when(is_frequent, F.col("token")).otherwise(_hash_feature(F.col("token"))),
    )
    features = sorted(names.distinct().collect())
    frequent_categories = [name for is_unhashed, name in features if is_unhashed]
    vocabulary = [*conditions, *(name for _, name in features)]

    def encode_category(category: Column) -> Column:
        return F.when(category.isin(frequent_categories), category).otherwise(
            _hash_feature(category)
        )

    numeric_tokens = F.array(
        *[
            F.when(condition, token).otherwise("")
            for token, condition in conditions.items()
        ]
    )
    tokens = F.concat(
        F.transform(F.array(*categories), encode_category), numeric_tokens
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary or [""], "tokens", "features", binary=True
    )
    return checkpoint(
        vectorizer.transform(
            compute_once(repartition_if_small(df), "tokens", tokens).drop(*columns)
        )
    )


def predict_out_of_fold(
    df: DataFrame, learner: Learner, fold_by: str, n_folds: int = 3
) -> DataFrame:
    """Hash ``fold_by`` into folds and score each fold with a model trained on the other folds' labelled rows."""
    fold = F.pmod(F.xxhash64(fold_by), F.lit(n_folds))
    fit_tasks = {
        i: partial(learner, df.filter((fold != i) & F.isnotnull("label")))
        for i in range(n_folds)
    }
    predictors = run_concurrently(df.sparkSession, fit_tasks)
    return union_all(predict(df.filter(fold == i)) for i, predict in predictors.items())


def fit_logistic_regression(training: DataFrame, prior_rows: float = 8.0) -> Predictor:
    """Fit a logistic regression on a 0/1 label. The predictor adds ``probability``, which is 0.5 without training data.

    The L2 penalty has the weight of ``prior_rows`` rows, so its effect shrinks as the training set grows.
    """
    n_rows, positive_rate = training.agg(F.count("*"), F.avg("label")).first()
    if positive_rate in (None, 0.0, 1.0):
        smoothed_rate = ((positive_rate or 0.0) * n_rows + 1) / (n_rows + 2)
        return lambda df: df.withColumn("probability", F.lit(smoothed_rate))
    regression = GeneralizedLinearRegression(
        family="binomial",
        regParam=prior_rows / n_rows,
        maxIter=10,
        tol=1e-2,
        predictionCol="probability",
    )
    return regression.fit(training).transform


def learn_class(training: DataFrame, prior_rows: float = 50.0) -> Predictor:
    """Fit a multinomial logistic regression on a string label.

    The predictor adds ``predicted`` and its probability, ``confidence``. Both are null without training data.
    Rare labels are pooled into one class, whose probability goes to the rare label most strongly associated with
    the row's features, so any label can be predicted.
    """
    n_rows = training.count()
    label_if_frequent = F.when(
        F.col("count") * _MIN_CLASS_FREQUENCY >= n_rows, F.col("label")
    ).alias("label")
    classes = [
        label
        for (label,) in training.groupBy("label")
        .count()
        .select(label_if_frequent)
        .distinct()
        .collect()
    ]
    frequent_labels = sorted(label for label in classes if label is not None)
    label_array = F.lit(frequent_labels).cast("array<string>")
    class_index = F.pmod(
        F.array_position(label_array, F.col("label")) - 1,
        F.lit(len(frequent_labels) + 1),
    )
    indexed = training.withColumn("class_no", class_index)
    top_rare = (
        _most_likely_label(indexed.filter(F.col("class_no") == len(frequent_labels)))
        if None in classes
        else None
    )

    regression = LogisticRegression(
        labelCol="class_no", family="multinomial", maxIter=10
    )
    model = (
        _fit_without_summary(regression.setRegParam(prior_rows / n_rows), indexed)
        if len(classes) > 1
        else None
    )
    class_probs = (
        vector_to_array(F.col("probability"))
        if model
        else F.array(F.lit((n_rows + 1) / (n_rows + 2)))
    )

    def predict(df: DataFrame) -> DataFrame:
        labels = label_array
        probs = F.slice("chances", 1, len(frequent_labels))
        if top_rare is not None:
            labels = F.array_append(labels, top_rare["label"])
            probs = F.array_append(
                probs, F.element_at("chances", -1) * top_rare["share"]
            )
        predicted = F.get(
            labels, F.array_position(probs, F.array_max(probs)).cast("int") - 1
        )
        scored = (model.transform(df) if model else df).withColumn(
            "chances", class_probs
        )
        return scored.select(
            *df.columns,
            predicted.alias("predicted"),
            F.array_max(probs).alias("confidence"),
        )

    return predict


def learn_typical_value(training: DataFrame, outlier_distance: float) -> Predictor:
    """Fit a linear regression. The predictor adds ``typical``, which is null without training data.

    The model is refitted without the rows whose absolute residual exceeds ``outlier_distance``, so that the
    outliers it is meant to detect do not bias the fit.
    """
    initial_fit = _fit_least_squares(training)
    inliers = (
        initial_fit(training)
        .filter(F.abs(F.col("label") - F.col("typical")) <= outlier_distance)
        .drop("typical")
    )
    return initial_fit if inliers.isEmpty() else _fit_least_squares(inliers)


def _fit_without_summary(
    regression: LogisticRegression, training: DataFrame
) -> LogisticRegressionModel:
    """Fit the model, then save and reload it to drop the training summary.

    The summary references the session, which cannot be serialized for tasks once it has observed any metrics.
    """
    spark = training.sparkSession
    path = storage.join(create_scratch_dir(spark, "model"), "classes")
    regression.fit(training).write().session(spark).save(path)
    return LogisticRegressionModel.read().session(spark).load(path)


def _hash_feature(category: Column) -> Column:
    return F.concat(
        F.lit("#"), F.pmod(F.xxhash64(category), F.lit(_NUM_HASHED_FEATURES))
    )


def _most_likely_label(training: DataFrame) -> Column:
    """Return the ``label`` with the highest smoothed frequency, ``share``, given any one of a row's ``tokens``.

    All labels are counted in Spark, and only one row per feature is collected to the driver.
    """
    tokens = F.array_union("tokens", F.array(F.lit("")))
    counts = (
        training.select(F.explode(tokens).alias("token"), "label")
        .groupBy("token", "label")
        .count()
    )
    top = F.max(F.struct("count", "label"))
    per_token = (
        counts.groupBy("token")
        .agg(top["count"] / (F.sum("count") + 1), top["label"])
        .collect()
    )
    lookup_json = json.dumps(
        {token: {"share": share, "label": label} for token, share, label in per_token}
    )
    label_by_token = F.from_json(
        F.lit(lookup_json), "map<string, struct<share: double, label: string>>"
    )
    return F.array_max(F.transform(tokens, lambda token: label_by_token[token]))


def _fit_least_squares(training: DataFrame, prior_rows: float = 20.0) -> Predictor:
    n_rows, min_label, max_label = training.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return lambda df: df.withColumn("typical", F.lit(min_label).cast("double"))
    # A column's one-hot features sum to a constant, so some regularization is needed for a unique solution.
    regression = GeneralizedLinearRegression(
        regParam=max(prior_rows / n_rows, 1e-6), predictionCol="typical"
    )
    return regression.fit(training).transform
