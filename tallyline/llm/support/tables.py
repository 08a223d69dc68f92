"""DataFrame helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.frames import alias_columns
from tallyline.session import configured
from tallyline.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_KEYS_PER_RANGE = 4096


def store(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize ``rows`` to a shared scratch table and clean up the shuffle files that are no longer needed."""
    with configured(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, **options)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def nest_doc_columns(docs: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``doc`` struct to avoid name collisions with the added ``temp_columns``."""
    return docs.select(F.struct("*").alias("doc"), *alias_columns(temp_columns))


def unwrap(rows: DataFrame, *keep_columns: str, **result_columns: Column) -> DataFrame:
    """Flatten ``doc`` and append ``keep_columns`` and ``result_columns``, overwriting columns of the same name."""
    added = {name: F.col(name) for name in keep_columns} | result_columns
    columns = [
        (
            added.pop(name.lower()).alias(name.lower())
            if name.lower() in added
            else F.col("doc")[name].alias(name)
        )
        for name in rows.schema["doc"].dataType.names
    ]
    return rows.select(*columns, *alias_columns(added))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array of integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def exclusive_prefix_sum(rows: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """For each distinct non-negative key in ``key_col``, sum ``value_col`` over all smaller keys as ``start``.

    Values are pre-aggregated by key range, so the single-partition window only processes one row per 4,096 keys.
    """

    def sum_preceding(window: Window) -> Column:
        return F.sum(value_col).over(window) - F.col(value_col)

    ranged = rows.withColumn("range", F.floor(F.col(key_col) / _KEYS_PER_RANGE))
    totals = ranged.groupBy("range").agg(F.sum(value_col).alias(value_col))
    range_starts = totals.select(
        "range", sum_preceding(Window.orderBy("range")).alias("range_start")
    )
    local_sums = ranged.withColumn(
        "within", sum_preceding(Window.partitionBy("range").orderBy(key_col))
    )
    return local_sums.join(range_starts, "range").select(
        key_col, (F.col("range_start") + F.col("within")).alias("start")
    )
