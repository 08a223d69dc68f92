"""Track when discrepancies between two copies of a table opened, and when and how they closed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.calendar import utc_instant
from tallyline.operators.frames import all_of
from tallyline.operators.keys import union_sides
from tallyline.operators.ordered import collapse_runs, with_window_columns
from tallyline.operators.reconcile import NOT_OK, OK, SideLabels
from tallyline.sources.scratch import materialize


def discrepancy_periods(
    left: DataFrame,
    right: DataFrame,
    key: str,
    columns: Sequence[str],
    timestamp_col: str,
    sides: SideLabels,
) -> DataFrame:
    """Return one row per key and maximal period in which it was missing from one side or its current rows differed.

    A key's current rows on a side are those with its latest ``timestamp_col`` so far. A null timestamp is treated as
    the earliest across both sides. The result has the key, ``opened_at``, ``state``, ``closed_at``, ``next_state`` and
    ``open_seconds``. Periods that are still open are measured up to the latest timestamp across both sides.

    The sides are not joined. Rows with the same key, side and timestamp are aggregated into one version, whose content
    is null unless they are all equal and have no nulls. Two versions match only if their non-null contents are equal.
    """
    unioned = union_sides(left, right, [key, timestamp_col, *columns])
    min_ts, max_ts = map(
        utc_instant, unioned.agg(F.min(timestamp_col), F.max(timestamp_col)).first()
    )

    def aggregate_version(side: str) -> Column:
        n_rows = F.sum(f"n_{side}")
        content = F.when(
            (F.col(f"n_{side}") > 0) & all_of(map(F.isnotnull, columns)),
            F.struct(*columns),
        )
        is_uniform = (F.count(content) == n_rows) & (F.min(content) == F.max(content))
        return F.when(
            n_rows > 0, F.struct(F.when(is_uniform, F.min(content)).alias("content"))
        ).alias(f"new_{side}")

    by_key_and_time = unioned.filter(F.isnotnull(key)).groupBy(
        key, F.coalesce(timestamp_col, min_ts).alias("opened_at")
    )
    changes = materialize(
        by_key_and_time.agg(aggregate_version("left"), aggregate_version("right"))
    )
    current = with_window_columns(
        changes,
        [key],
        "opened_at",
        latest={"left": F.col("new_left"), "right": F.col("new_right")},
    )
    presence = sides.presence(only_right=F.isnull("left"), only_left=F.isnull("right"))
    state = (
        F.when(presence != OK, presence)
        .when(F.expr("left.content = right.content"), OK)
        .otherwise(NOT_OK)
    )
    states = materialize(current.select(key, "opened_at", state.alias("state")))

    periods = materialize(
        collapse_runs(states, [key], "opened_at", ["state"]).select(*states.columns)
    )
    lead_cols = {"closed_at": F.col("opened_at"), "next_state": F.col("state")}
    discrepancies = with_window_columns(
        periods, [key], "opened_at", following=lead_cols
    ).filter(F.col("state") != OK)
    return discrepancies.withColumn(
        "open_seconds",
        (F.coalesce("closed_at", max_ts) - F.col("opened_at")).cast("bigint"),
    )
