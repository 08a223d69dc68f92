"""Compare two copies of a table by totals and distributions, without a row-level join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyline.functions.codes import EXACT_DECIMAL_TYPE, to_exact
from tallyline.operators.frames import alias_columns, total, union_all
from tallyline.operators.keys import sum_side_counts, union_sides
from tallyline.operators.ordered import with_window_columns
from tallyline.operators.profile import has_value, unpivot_typed_cells, value_columns
from tallyline.sources.scratch import materialize
from tallyline.sources.tables import create_literal_df

_SIDES = ("left", "right")
_BILLION = 10**9


def totals_and_ranges(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each side's exact sum, min and max per numeric column, plus the difference between the sums.

    A sum that overflows a decimal with scale 9 is null.
    """
    side_stats = union_all(
        _totals(df, columns, side) for df, side in zip((left, right), _SIDES)
    )
    pivoted_df = side_stats.groupBy("column_name").agg(
        *[
            F.max(F.when(F.col("side") == side, F.col(metric))).alias(
                f"{side}_{metric}"
            )
            for metric in ("billionths", "min", "max")
            for side in _SIDES
        ]
    )
    sums = {
        "left_sum": F.col("left_billionths"),
        "right_sum": F.col("right_billionths"),
        "sum_difference": F.try_subtract("left_billionths", "right_billionths"),
    }
    decimal_sums = {
        name: F.concat(amount, F.lit("E-9")).try_cast(EXACT_DECIMAL_TYPE)
        for name, amount in sums.items()
    }
    return pivoted_df.select(
        "column_name",
        *alias_columns(decimal_sums),
        "left_min",
        "right_min",
        "left_max",
        "right_max",
    )


def distribution_distances(
    left: DataFrame,
    right: DataFrame,
    continuous: Sequence[str],
    categorical: Sequence[str],
) -> DataFrame:
    """Return the ``distance`` (0 to 1) between the two distributions of each column, and the ``metric`` used.

    Continuous columns use the exact Kolmogorov-Smirnov statistic of their non-null values. Categorical columns
    use the total variation distance, with null as a category. The distance is null if a side has no values to count.
    """
    columns = [*continuous, *categorical]
    cells = unpivot_typed_cells(
        union_sides(left, right, columns),
        dict(enumerate(columns)),
        keep=["n_left", "n_right"],
    )
    values = value_columns(cells)
    is_continuous = F.col("column_name").isin(list(continuous))
    counts = materialize(
        sum_side_counts(cells, "column_no", *values)
        .withColumn("column_name", F.get(F.lit(columns), "column_no"))
        .filter(has_value(cells) | ~is_continuous)
        .select("column_name", F.struct(*values).alias("value"), "n_left", "n_right")
    )

    weight_exprs = {f"{side}_weight": F.col(f"n_{side}") for side in _SIDES}
    weights = with_window_columns(
        counts.filter(is_continuous), ["column_name"], "value", running=weight_exprs
    ).unionByName(counts.filter(~is_continuous).withColumns(weight_exprs))
    column_totals = sum_side_counts(counts, "column_name").toDF(
        "column_name", "left_total", "right_total"
    )
    abs_diff = F.abs(
        F.try_divide("left_weight", "left_total")
        - F.try_divide("right_weight", "right_total")
    )
    distances = (
        weights.join(F.broadcast(column_totals), "column_name")
        .groupBy("column_name")
        .agg(
            F.when(is_continuous, F.max(abs_diff))
            .otherwise(F.sum(abs_diff) / 2)
            .alias("distance")
        )
        .withColumn(
            "distance", F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance"))
        )
    )
    metrics = [
        (column, "ks" if column in continuous else "total_variation")
        for column in columns
    ]
    metrics_df = create_literal_df(
        left.sparkSession, metrics, "column_name string, metric string"
    )
    return metrics_df.join(F.broadcast(distances), "column_name", "left")


def _totals(df: DataFrame, columns: Sequence[str], side: str) -> DataFrame:
    stat_structs = []
    for column in columns:
        data_type = df.schema[column].dataType
        is_integer = isinstance(data_type, IntegralType)
        value = F.col(column) if is_integer else to_exact(F.col(column), data_type)
        stats = {
            "column_name": F.lit(column),
            "billionths": _sum_in_billionths(value, is_integer),
            "min": F.min(value).cast(EXACT_DECIMAL_TYPE),
            "max": F.max(value).cast(EXACT_DECIMAL_TYPE),
        }
        stat_structs.append(F.struct(*alias_columns(stats)))
    return df.agg(F.array(*stat_structs).alias("figures")).select(
        F.lit(side).alias("side"), F.inline("figures")
    )


def _sum_in_billionths(value: Column, is_integer: bool) -> Column:
    """Return the sum as an integer scaled by 10^9.

    Spark drops the ninth decimal place when adding two decimal(38,9) values, and a running sum could overflow
    depending on row order. Integers lose no precision, and summing the integer and fractional parts separately
    leaves nine digits of headroom.
    """
    integer_sum = F.try_sum(F.coalesce(F.floor(value), F.lit(0)).cast("decimal(30,0)"))
    scaled_integer_sum = F.try_multiply(
        F.when(F.count("*") == 0, 0).otherwise(integer_sum), F.lit(_BILLION)
    )
    if is_integer:
        return scaled_integer_sum
    fractional_sum = total(F.pmod(value, F.lit(1)).cast("decimal(25,9)"))
    return F.try_add(
        scaled_integer_sum, (fractional_sum * _BILLION).cast("decimal(38,0)")
    )
