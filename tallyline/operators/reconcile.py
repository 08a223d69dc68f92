"""Reconcile two copies of a table row by row."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.pairing import TILE_ROWS, Outcome, Pairing, outcome_of

# Reconciliation statuses and output column names, in Portuguese to match downstream reports.
OK = "Ok"
NOT_OK = "N-Ok"
NULL_IN = "Null no {}"
ABSENT_FROM = "Ausente no {}"
CONSISTENT = "1 - Não contém inconsistências"
INCONSISTENT = "2 - Contém inconsistências"
VERDICT_OF = "verifica_{}"
ERROR_LIST = "lista_erros"
OVERALL = "validacao_geral"
ITEMIZED = "validacao_faseada"


@dataclass(frozen=True)
class SideLabels:
    """Labels for the left and right tables, used in statuses and, lowercased, in column names."""

    left: str
    right: str

    def presence(self, only_right: Column, only_left: Column) -> Column:
        """Return a key's status: missing from the left table, missing from the right table, or OK."""
        return (
            F.when(only_right, ABSENT_FROM.format(self.left))
            .when(only_left, ABSENT_FROM.format(self.right))
            .otherwise(OK)
        )

    def value_columns(self, column: str) -> tuple[str, str]:
        """Return the output column names for the left and right values of ``column``."""
        return f"{column}_{self.left.lower()}", f"{column}_{self.right.lower()}"

    def label(self, report: DataFrame) -> DataFrame:
        """Replace the words ``left`` and ``right`` in a report's column names with the labels."""
        replacements = {"left": self.left.lower(), "right": self.right.lower()}
        renamed = [
            "_".join(replacements.get(word, word) for word in name.split("_"))
            for name in report.columns
        ]
        return report.toDF(*renamed)


def error_message(column: str, status: str) -> str:
    """Format a column's status as an error list entry."""
    return f"{VERDICT_OF.format(column)}: {status}"


class Reconciliation:
    """Join two identically encoded copies of a table on ``key`` and compare their ``columns``.

    Keys are never deduplicated: duplicate keys fan out, and null keys never match.
    A null on both sides counts as an error, since neither table has the value, unless ``nulls_equal`` is set.
    The left table's ``carry`` columns, such as a line number, are passed through without being compared.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        key: str,
        columns: Sequence[str],
        sides: SideLabels,
        nulls_equal: bool = False,
        carry: Sequence[str] = (),
        tile_rows: int = TILE_ROWS,
    ) -> None:
        self.pairing = Pairing(left, right, key, columns, carry, tile_rows)
        self.key = key
        self.columns = list(columns)
        self.sides = sides
        self._carry = list(carry)
        self.passing = (
            [Outcome.EQUAL, Outcome.BOTH_NULL] if nulls_equal else [Outcome.EQUAL]
        )
        null_statuses = {
            Outcome.LEFT_NULL: NULL_IN.format(sides.left),
            Outcome.RIGHT_NULL: NULL_IN.format(sides.right),
        }
        self._failures = F.lit(
            [
                None if outcome in self.passing else null_statuses.get(outcome, NOT_OK)
                for outcome in Outcome
            ]
        )

    def verdict(self, outcome: Column) -> Column:
        """Map a cell's :class:`Outcome` to its status."""
        return F.coalesce(F.get(self._failures, outcome), F.lit(OK))

    def table(self, unmatched: bool = True) -> DataFrame:
        """Return one row per matched pair and, if ``unmatched`` is set, per unmatched row.

        Each row has the key and its status; both values and a status for each column; and the row's error
        list, overall status and itemized status. If the key is missing from one side, only that error is listed.
        """
        return self._judge(self.pairing.pairs(unmatched), keep=self._carry)

    def weighted_table(self, unmatched: bool = True) -> DataFrame:
        """Like :meth:`table`, but each row represents ``n_pairs`` identical rows."""
        return self._judge(
            self.pairing.weighted_pairs(unmatched), keep=[*self._carry, "n_pairs"]
        )

    def error_lists(self, unmatched: bool = True) -> DataFrame:
        """Return the last three columns of :meth:`table`, aggregated so that each row represents ``n_pairs`` rows.

        Pairs are counted by outcome pattern first, so messages are built per pattern rather than per pair.
        """
        prefixes = F.lit([error_message(column, "") for column in self.columns])
        messages = F.zip_with(prefixes, "pattern", self._message)
        status_columns = self._row_verdicts(
            self._key_verdict(F.col("key_outcome")), messages
        )
        return self.pairing.pattern_counts(unmatched).select(*status_columns, "n_pairs")

    def _key_verdict(self, outcome: Column) -> Column:
        return self.sides.presence(
            outcome == Outcome.LEFT_NULL.value, outcome == Outcome.RIGHT_NULL.value
        )

    def _message(self, prefix: Column, outcome: Column) -> Column:
        """Return a cell's error message, or null if the comparison passes."""
        return F.concat(prefix, F.get(self._failures, outcome))

    def _judge(self, pairs: DataFrame, keep: Sequence[str]) -> DataFrame:
        key_status = self._key_verdict(outcome_of("key"))
        output_columns = [
            F.coalesce("left_key", "right_key").alias(self.key),
            key_status.alias(VERDICT_OF.format(self.key)),
        ]
        messages = []
        for column in self.columns:
            left_name, right_name = self.sides.value_columns(column)
            outcome = self.pairing.outcome(column)
            output_columns += [
                self.pairing.left(column).alias(left_name),
                self.pairing.right(column).alias(right_name),
                self.verdict(outcome).alias(VERDICT_OF.format(column)),
            ]
            messages.append(self._message(F.lit(error_message(column, "")), outcome))
        return pairs.select(
            *output_columns, *keep, *self._row_verdicts(key_status, F.array(*messages))
        )

    def _row_verdicts(self, key_status: Column, messages: Column) -> list[Column]:
        """Build the error list, overall status and itemized status from an array of per-column messages."""
        key_error = F.array(F.concat(F.lit(error_message(self.key, "")), key_status))
        errors = F.when(key_status != OK, key_error).otherwise(
            F.array_compact(messages)
        )
        has_errors = F.array_size(errors) > 0
        return [
            errors.alias(ERROR_LIST),
            F.when(has_errors, INCONSISTENT).otherwise(CONSISTENT).alias(OVERALL),
            F.when(has_errors, F.array_join(errors, ", "))
            .otherwise(OK)
            .alias(ITEMIZED),
        ]
