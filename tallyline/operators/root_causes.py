"""Root cause analysis reports for reconciliation errors."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.text import canonical_text
from tallyline.operators.frames import alias_columns, total, unpivot_cells
from tallyline.operators.pairing import Outcome
from tallyline.operators.reconcile import ERROR_LIST, OK, Reconciliation
from tallyline.sources.scratch import checkpoint
from tallyline.sources.tables import create_literal_df


def outcome_matrix(reconciliation: Reconciliation) -> DataFrame:
    """Return one row per column, with the number of matched pairs for each outcome."""
    counts = reconciliation.pairing.outcome_counts()
    columns_df = create_literal_df(
        counts.sparkSession, zip(reconciliation.columns), "column_name string"
    )
    outcome_columns = {
        "n_ok": Outcome.EQUAL,
        "n_null_left": Outcome.LEFT_NULL,
        "n_null_right": Outcome.RIGHT_NULL,
        "n_both_null": Outcome.BOTH_NULL,
        "n_different": Outcome.DIFFERENT,
    }
    sums = {
        name: total(F.when(F.col("outcome") == outcome.value, F.col("n_pairs")))
        for name, outcome in outcome_columns.items()
    }
    matrix = (
        counts.unionByName(columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*alias_columns(sums))
    )
    return reconciliation.sides.label(matrix)


def failure_lift_by_segment(
    reconciliation: Reconciliation, segment_columns: Sequence[str]
) -> DataFrame:
    """Compute each column's failure rate per segment relative to its overall rate, for matched pairs.

    A segment is a single value of one of the ``segment_columns`` in the right table.
    """
    counts = reconciliation.pairing.outcome_counts(by=segment_columns)
    fields = counts.schema["by"].dataType
    values = {
        field.name: canonical_text(F.col("by")[field.name], field.dataType)
        for field in fields
    }
    cells = unpivot_cells(
        counts.withColumnRenamed("column_name", "failing_column"),
        ["failing_column", "outcome", "n_pairs"],
        values,
    )
    n_failed = F.when(reconciliation.verdict(F.col("outcome")) != OK, F.col("n_pairs"))
    segment_counts = checkpoint(
        cells.groupBy(
            F.col("column_name").alias("segment_column"),
            F.col("value").alias("segment_value"),
            "failing_column",
        ).agg(F.sum("n_pairs").alias("n_pairs"), total(n_failed).alias("n_failed"))
    )
    # Every segment column covers the same pairs, so summing across them does not change the overall rate.
    overall_rates = segment_counts.groupBy("failing_column").agg(
        (F.sum("n_failed") / F.sum("n_pairs")).alias("rate")
    )
    return (
        segment_counts.filter("n_failed > 0")
        .join(F.broadcast(overall_rates), "failing_column")
        .select(*segment_counts.columns, F.expr("n_failed / n_pairs / rate AS lift"))
    )


def cooccurring_errors(reconciliation: Reconciliation) -> DataFrame:
    """Return counts and lift over independence for any two error messages that co-occur in a matched pair."""
    # An empty sentinel message is added to every list, so its count is the total number of pairs. A list has at
    # most one message per column, so the column count bounds both its combinations and the aggregated table's size.
    messages = F.array_sort(F.array_prepend(ERROR_LIST, ""))
    error_lists = reconciliation.error_lists(unmatched=False).select(
        messages.alias("messages"), "n_pairs"
    )
    exploded = error_lists.select(
        "*", F.posexplode_outer("messages").alias("position", "message_a")
    )
    remaining_messages = F.slice(
        "messages", F.col("position") + 1, F.array_size("messages")
    )
    cooccurrences = (
        exploded.select(
            "message_a", F.explode(remaining_messages).alias("message_b"), "n_pairs"
        )
        .groupBy("message_a", "message_b")
        .agg(F.sum("n_pairs").alias("n_both"))
    )
    marginal_count = F.max(
        F.when(F.col("message_a") == F.col("message_b"), F.col("n_both"))
    )
    window_a = Window.partitionBy("message_a")
    window_b = Window.partitionBy("message_b")
    with_marginals = cooccurrences.withColumn(
        "n_a", marginal_count.over(window_a)
    ).withColumns(
        {"n_b": marginal_count.over(window_b), "n_all": F.max("n_a").over(window_b)}
    )
    return with_marginals.filter("message_a NOT IN ('', message_b)").selectExpr(
        "message_a",
        "message_b",
        "n_a",
        "n_b",
        "n_both",
        "double(n_both) * n_all / (double(n_a) * n_b) AS lift",
    )


def error_changes(before: Reconciliation, after: Reconciliation) -> DataFrame:
    """Count the affected rows (``rows_before``, ``rows_after``) for each ``error_message`` in either reconciliation."""
    errors_before = before.error_lists().withColumnRenamed("n_pairs", "rows_before")
    errors_after = after.error_lists().withColumnRenamed("n_pairs", "rows_after")
    return (
        errors_before.unionByName(errors_after, allowMissingColumns=True)
        .withColumn("error_message", F.explode(ERROR_LIST))
        .groupBy("error_message")
        .agg(
            total("rows_before").alias("rows_before"),
            total("rows_after").alias("rows_after"),
        )
    )


def prioritize_fixes(reconciliation: Reconciliation) -> DataFrame:
    """Rank errors greedily, at each step choosing the one whose fix makes the most rows consistent.

    Ties are broken by most affected rows, then by message sort order. Rows are pre-aggregated by error list,
    so each step is a single aggregation over the distinct lists that returns one row per message.
    """
    failed_rows = reconciliation.error_lists().filter(F.array_size(ERROR_LIST) > 0)
    error_lists = checkpoint(
        failed_rows.groupBy(ERROR_LIST).agg(F.sum("n_pairs").alias("n_pairs"))
    )
    affected_counts = dict(
        error_lists.select(F.explode(ERROR_LIST).alias("message"), "n_pairs")
        .groupBy("message")
        .sum()
        .collect()
    )
    fixes: list[_FixCandidate] = []
    while affected_counts:
        cleared_counts = _count_exclusive_rows(error_lists, list(affected_counts))
        candidates = (
            _FixCandidate(message, n_rows, cleared_counts.get(message, 0))
            for message, n_rows in affected_counts.items()
        )
        fixes.append(min(candidates, key=_FixCandidate.rank))
        del affected_counts[fixes[-1].message]

    steps = []
    remaining_rows = sum(fix.cleared for fix in fixes)
    for step_no, fix in enumerate(fixes, start=1):
        remaining_rows -= fix.cleared
        steps.append((step_no, *fix, remaining_rows))
    schema = "step_no int, error_message string, rows_affected bigint, rows_cleared bigint, rows_left bigint"
    return create_literal_df(error_lists.sparkSession, steps, schema)


class _FixCandidate(NamedTuple):
    message: str
    affected: int
    cleared: int

    def rank(self) -> tuple[int, int, str]:
        return -self.cleared, -self.affected, self.message


def _count_exclusive_rows(
    error_lists: DataFrame, messages: Sequence[str]
) -> dict[str, int]:
    """For each of the ``messages``, count the rows that contain it and none of the others."""
    remaining_errors = F.array_intersect(
        ERROR_LIST, F.from_json(F.lit(json.dumps(messages)), "array<string>")
    )
    return dict(
        error_lists.filter(F.array_size(remaining_errors) == 1)
        .groupBy(remaining_errors[0])
        .sum("n_pairs")
        .collect()
    )
