"""Join two tables and expose the result as row pairs, value pairs or counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import canonical_text, quoted
from tallyline.operators.frames import repeat_rows
from tallyline.operators.pairing.crowds import Crowds, ValueFormatter
from tallyline.operators.pairing.outcomes import (
    Outcome,
    count_patterns,
    is_one_of,
    outcome_of,
)
from tallyline.operators.pairing.tiling import (
    SIDES,
    TILE_ROWS,
    Tiling,
    filter_by_hot_keys,
)


class Pairing:
    """A skew-aware equi-join of two tables that share the given ``columns``. Each joined row is a pair.

    Use :meth:`left` and :meth:`right` to reference values in the joined DataFrame. The left table's ``carry``
    columns are passed through under their original names. With ``unmatched``, the join is a full outer join, and
    an unmatched row counts as a pair whose other side is null.

    The ``uncrowded`` methods exclude the skewed keys in :attr:`crowds`, for reports that can handle those more cheaply.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        key: str,
        columns: Sequence[str],
        carry: Sequence[str] = (),
        tile_rows: int = TILE_ROWS,
    ) -> None:
        self.columns = list(columns)
        self._tile_rows = tile_rows
        self._rows = {
            "left": _select_side_columns(left, "left", key, columns, carry),
            "right": _select_side_columns(right, "right", key, columns),
        }

    def left(self, column: str) -> Column:
        """Return the left value of ``column`` in the joined DataFrame."""
        return F.col(f"left_{self.columns.index(column)}")

    def right(self, column: str) -> Column:
        """Return the right value of ``column`` in the joined DataFrame."""
        return F.col(f"right_{self.columns.index(column)}")

    def outcome(self, column: str) -> Column:
        """Return the :class:`Outcome` of ``column`` in the joined DataFrame."""
        return outcome_of(self.columns.index(column))

    @cached_property
    def crowds(self) -> Crowds | None:
        """The rows for keys that are skewed on both sides, or None if there are none."""
        if self._tiling.crowded_keys is None:
            return None
        return Crowds(self._split_by_crowding("left_semi"), self.columns, self._tiling)

    def pairs(self, unmatched: bool = False) -> DataFrame:
        """Return one row per pair."""
        pairs = self.uncrowded_pairs(unmatched).drop("n_pairs")
        return (
            pairs.unionByName(repeat_rows(self.crowds.pairs(), "n_pairs"))
            if self.crowds
            else pairs
        )

    def weighted_pairs(self, unmatched: bool = False) -> DataFrame:
        """Like :meth:`pairs`, but each row represents ``n_pairs`` identical pairs."""
        pairs = self.uncrowded_pairs(unmatched)
        return pairs.unionByName(self.crowds.pairs()) if self.crowds else pairs

    def uncrowded_pairs(self, unmatched: bool = False) -> DataFrame:
        """Return :meth:`weighted_pairs`, excluding keys that are skewed on both sides."""
        sides = self._split_by_crowding("left_anti") if self.crowds else self._rows
        joined = self._tiling.join(
            sides["left"], sides["right"], "full" if unmatched else "inner"
        )
        return joined.selectExpr("*", "1L AS n_pairs")

    def value_pairs(
        self, render: ValueFormatter = canonical_text, skip: Sequence[Outcome] = ()
    ) -> DataFrame:
        """Unpivot matched pairs to ``key``, ``column_name``, ``left_value``, ``right_value`` and ``n_pairs``.

        Cells with an outcome in ``skip`` are excluded, and duplicate rows are not aggregated. For keys skewed on
        both sides, the cost scales with the pairs of distinct values per column rather than with row pairs.
        """
        cells = self.uncrowded_value_pairs(render, skip)
        if self.crowds:
            cells = cells.unionByName(
                self.crowds.value_pairs(render).filter(
                    ~is_one_of(outcome_of("value"), skip)
                )
            )
        return cells

    def uncrowded_value_pairs(
        self, render: ValueFormatter = canonical_text, skip: Sequence[Outcome] = ()
    ) -> DataFrame:
        """Return :meth:`value_pairs`, excluding keys that are skewed on both sides. Skipped cells are not formatted."""
        pairs = self.uncrowded_pairs()
        cells = []
        for position, column in enumerate(self.columns):
            fields = {
                f"{side}_value": pairs.schema[f"{side}_{position}"] for side in SIDES
            }
            values = [
                render(F.col(field.name), field.dataType).alias(name)
                for name, field in fields.items()
            ]
            cell = F.struct(F.lit(column).alias("column_name"), *values)
            cells.append(F.when(~is_one_of(outcome_of(position), skip), cell))
        pairs_with_cells = pairs.withColumn("cells", F.array_compact(F.array(*cells)))
        return pairs_with_cells.selectExpr(
            "left_key AS key", "inline_outer(cells)", "n_pairs"
        ).dropna(subset="column_name")

    def pattern_counts(self, unmatched: bool = False) -> DataFrame:
        """Count pairs (``n_pairs``) by ``key_outcome`` and ``pattern`` (the array of per-column outcomes).

        A pattern may appear in two rows, because keys skewed on both sides are counted separately.
        """
        counts = count_patterns(self.uncrowded_pairs(unmatched), len(self.columns))
        return counts.union(self.crowds.pattern_counts()) if self.crowds else counts

    def outcome_counts(
        self, unmatched: bool = False, by: Sequence[str] = ()
    ) -> DataFrame:
        """Count pairs (``n_pairs``) by ``column_name`` and ``outcome``, omitting zero counts.

        Counts are also grouped by the right-side values of the ``by`` columns, which are returned in the struct
        ``by``. The cost is linear in the row count for keys skewed on both sides.
        """
        group_columns = [f"right_{self.columns.index(column)}" for column in by]
        patterns = count_patterns(
            self.uncrowded_pairs(unmatched), len(self.columns), group_columns
        )
        column_outcomes = F.explode(
            F.map_from_arrays(F.lit(self.columns), "pattern")
        ).alias("column_name", "outcome")
        counts = patterns.select(*group_columns, column_outcomes, "n_pairs")
        if self.crowds:
            counts = counts.unionByName(self.crowds.outcome_counts(group_columns))
        group_exprs = (
            [F.struct(*[self.right(column).alias(column) for column in by]).alias("by")]
            if by
            else []
        )
        totals = counts.groupBy(*group_exprs, "column_name", "outcome").agg(
            F.sum("n_pairs").alias("n_pairs")
        )
        return totals.filter("n_pairs > 0")

    @cached_property
    def _tiling(self) -> Tiling:
        return Tiling.of(self._rows["left"], self._rows["right"], self._tile_rows)

    def _split_by_crowding(self, how: str) -> dict[str, DataFrame]:
        return {
            side: filter_by_hot_keys(df, side, self._tiling.crowded_keys, how)
            for side, df in self._rows.items()
        }


def _select_side_columns(
    df: DataFrame,
    side: str,
    key: str,
    columns: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    renamed = [
        f"{quoted(column)} AS {side}_{position}"
        for position, column in enumerate(columns)
    ]
    return df.selectExpr(f"{quoted(key)} AS {side}_key", *renamed, *map(quoted, carry))
