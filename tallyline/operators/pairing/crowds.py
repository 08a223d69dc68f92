"""Aggregations over keys that are skewed on both sides, avoiding the full per-key cross product.

All results are weighted: an input row represents ``<side>_count`` rows, and a joined row ``n_pairs`` pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyline.functions.text import canonical_text, quoted
from tallyline.operators.frames import all_of, alias_columns, union_all, unpivot_cells
from tallyline.operators.pairing.outcomes import Outcome, count_patterns, outcome_of
from tallyline.operators.pairing.tiling import SIDES, Tiling, equi_join_conditions
from tallyline.sources.scratch import materialize

# Converts columns of any data type to a common type.
ValueFormatter = Callable[[Column, DataType], Column]

# Aggregating and joining one row costs about as much as comparing this many pairs.
_PAIRS_PER_ROW = 4


@dataclass(frozen=True)
class Crowds:
    """The left and right ``rows`` for keys that are skewed on both sides."""

    rows: Mapping[str, DataFrame]
    columns: Sequence[str]
    tiling: Tiling

    def pairs(self) -> DataFrame:
        """Return all pairs of distinct rows. This is quadratic in the rows per key, so prefer the other methods."""
        return _with_pair_count(
            self.tiling.join(
                *(_count_identical_rows(df, side) for side, df in self.rows.items())
            )
        )

    def pairs_equal_in(self, columns: Collection[str]) -> DataFrame:
        """Return the pairs of distinct rows that match on all ``columns``, using null-safe equality."""

        def with_content(side: str) -> DataFrame:
            content = F.struct(
                *[
                    F.col(field).alias(name)
                    for name, field in self._fields(side, columns).items()
                ]
            )
            return _count_identical_rows(self.rows[side], side).withColumn(
                f"{side}_content", content
            )

        return _join_on_content(with_content("left"), with_content("right"))

    def witness_pairs(self, exact: Collection[str]) -> DataFrame:
        """Build a few synthetic pairs per key with the same set of outcomes per column as the real pairs.

        Columns in ``exact`` retain every real value pair. Other columns are reduced to each side's minimum and
        maximum, plus a null if present. The weights sum to the key's total pair count.
        """
        reduced_columns = [column for column in self.columns if column not in exact]

        def build_representative_rows(side: str) -> DataFrame:
            def build_row(agg_func: Callable[[str], Column], weight: Column) -> Column:
                values = {
                    field: agg_func(field)
                    for field in self._fields(side, reduced_columns).values()
                }
                return F.struct(
                    *alias_columns(values), weight.cast("bigint").alias(f"{side}_count")
                )

            rows = F.array(
                build_row(F.min, F.count("*")),
                build_row(F.max, F.lit(0)),
                build_row(_min_unless_any_null, F.lit(0)),
            )
            group_columns = [f"{side}_key", *self._fields(side, exact).values()]
            return (
                self.rows[side]
                .groupBy(*group_columns)
                .agg(rows.alias("rows"))
                .select(*group_columns, F.inline("rows"))
            )

        return _with_pair_count(
            self.tiling.join(
                build_representative_rows("left"), build_representative_rows("right")
            )
        )

    def cells(
        self,
        side: str,
        formatter: ValueFormatter = canonical_text,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Unpivot one side and count rows by ``<side>_key``, ``keep``, ``<side>_column`` and ``<side>_value``."""
        df = self.rows[side]
        fields = self._fields(side, self.columns)
        values = {
            name: formatter(F.col(field), df.schema[field].dataType)
            for name, field in fields.items()
        }
        unpivoted = unpivot_cells(
            df, [f"{side}_key", *keep], values, label=f"{side}_column"
        )
        return _count_identical_rows(
            unpivoted.withColumnRenamed("value", f"{side}_value"), side
        )

    def value_pairs(self, formatter: ValueFormatter = canonical_text) -> DataFrame:
        """Return all pairs of distinct values per key and column, with the schema of :meth:`join_cells`."""
        return _as_value_pairs(
            self.tiling.join(
                *(self.cells(side, formatter) for side in SIDES), also_on=["column"]
            )
        )

    @staticmethod
    def join_cells(left: DataFrame, right: DataFrame, *also_on: str) -> DataFrame:
        """Join :meth:`cells` on key, column and ``<side>_<name>`` for each name in ``also_on``.

        The join is not salted, so each cell should have few matches. The result has ``key``, ``column_name``,
        ``left_value``, ``right_value`` and ``n_pairs``.
        """
        return _as_value_pairs(
            left.join(right, equi_join_conditions("key", "column", *also_on))
        )

    def outcome_counts(self, by: Sequence[str] = ()) -> DataFrame:
        """Return signed ``n_pairs`` that sum to the count per ``column_name``, ``outcome`` and right fields ``by``.

        Baseline outcomes come from null counts alone, assuming that all non-null values differ. The product of
        each value's left and right counts is then reclassified from ``DIFFERENT`` to ``EQUAL``.
        """
        left = self.cells("left")
        right = self.cells("right", keep=by)

        def count_by_null_status(
            cells: DataFrame, side: str, keep: Sequence[str]
        ) -> DataFrame:
            placeholder = F.when(F.isnotnull(f"{side}_value"), side).alias(
                f"{side}_value"
            )
            grouped = cells.groupBy(f"{side}_key", f"{side}_column", *keep, placeholder)
            return grouped.agg(F.sum(f"{side}_count").alias(f"{side}_count"))

        baseline = self.join_cells(
            count_by_null_status(left, "left", []),
            count_by_null_status(right, "right", by),
        )
        adjustments_sql = f"stack(2, {Outcome.DIFFERENT:d}, -n_pairs, {Outcome.EQUAL:d}, n_pairs) AS (outcome, n_pairs)"
        return union_all(
            [
                baseline.select(
                    *by, "column_name", outcome_of("value").alias("outcome"), "n_pairs"
                ),
                self.join_cells(left, right, "value").selectExpr(
                    *by, "column_name", adjustments_sql
                ),
            ]
        )

    def pattern_counts(self) -> DataFrame:
        """Compute :func:`count_patterns` for all pairs by joining far fewer, pre-aggregated rows.

        High-cardinality columns, such as amounts, make pre-aggregation ineffective. For each subset of them, an
        equi-join counts the pairs that match on that subset, with the other high-cardinality columns reduced to
        null indicators. Inclusion-exclusion then gives the pairs that match on exactly that subset.
        """
        high_cardinality_positions = self._varied_positions()

        def pre_aggregate(side: str) -> DataFrame:
            df = self.rows[side].withColumn(
                "subset",
                F.explode(
                    F.sequence(
                        F.lit(0), F.lit(2 ** len(high_cardinality_positions) - 1)
                    )
                ),
            )
            subset_flags = {
                f"{side}_{position}": F.getbit("subset", F.lit(bit)) == 1
                for bit, position in enumerate(high_cardinality_positions)
            }
            join_values = [
                F.when(in_subset, F.col(field))
                for field, in_subset in subset_flags.items()
            ]
            placeholders = {
                field: F.when(F.isnotnull(field), in_subset | F.lit(side == "left"))
                for field, in_subset in subset_flags.items()
            }
            joinable = df.filter(
                all_of(
                    ~in_subset | F.isnotnull(field)
                    for field, in_subset in subset_flags.items()
                )
            )
            reduced = joinable.withColumns(
                {f"{side}_content": F.struct("subset", *join_values), **placeholders}
            )
            compared_fields = self._fields(side, self.columns).values()
            return _count_identical_rows(
                reduced.select(f"{side}_key", f"{side}_content", *compared_fields), side
            )

        counts = count_patterns(
            _join_on_content(pre_aggregate("left"), pre_aggregate("right")),
            len(self.columns),
        )
        for position in high_cardinality_positions:
            # Subtract the equal pairs from all non-null pairs to get the pairs that differ in this column.
            mismatch_pattern_sql = f"transform(pattern, (outcome, at) -> if(at = {position}, {Outcome.DIFFERENT:d}, outcome))"
            adjustment_sql = f"if(pattern[{position}] = {Outcome.EQUAL:d}, -n_pairs, 0)"
            stack_sql = f"stack(2, pattern, n_pairs, {mismatch_pattern_sql}, {adjustment_sql}) AS (pattern, n_pairs)"
            counts = counts.selectExpr("key_outcome", stack_sql).filter("n_pairs <> 0")
        totals = counts.groupBy("key_outcome", "pattern").agg(
            F.sum("n_pairs").alias("n_pairs")
        )
        return totals.filter("n_pairs > 0")

    def _varied_positions(self) -> list[int]:
        """Return the positions of the highest-cardinality columns.

        Each one doubles the rows to join, so columns are added only while the estimated saving exceeds the cost.
        """
        positions = range(len(self.columns))
        _, *cardinalities = self._estimates([[position] for position in positions])
        by_cardinality = sorted(
            positions, key=lambda position: -max(cardinalities[position])
        )
        n_rows, *n_combinations = self._estimates(
            [
                ["key", *by_cardinality[n_selected:]]
                for n_selected in range(len(positions) + 1)
            ]
        )
        n_keys = max(n_combinations[-1])
        for n_selected, (n_left, n_right) in enumerate(n_combinations):
            if n_left * n_right / n_keys <= _PAIRS_PER_ROW * sum(n_rows) * 2 ** (
                n_selected + 1
            ):
                break
        return by_cardinality[:n_selected]

    def _estimates(
        self, field_sets: Sequence[Sequence[int | str]]
    ) -> list[tuple[int, int]]:
        """Return the (left, right) row counts, followed by approximate distinct counts for each field set."""

        def estimate_counts(side: str) -> Row:
            hashes = (
                F.xxhash64(*[f"{side}_{field}" for field in fields])
                for fields in field_sets
            )
            return (
                self.rows[side]
                .agg(
                    F.count("*"),
                    *[F.approx_count_distinct(hash_col, 0.2) for hash_col in hashes],
                )
                .first()
            )

        return list(zip(*map(estimate_counts, SIDES)))

    def _fields(self, side: str, columns: Collection[str]) -> dict[str, str]:
        return {
            column: f"{side}_{position}"
            for position, column in enumerate(self.columns)
            if column in columns
        }


def _join_on_content(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on key and ``<side>_content`` and return weighted pairs. Hot composite keys are salted as well."""

    def with_composite_key(df: DataFrame, side: str) -> DataFrame:
        composite_key = F.struct(
            F.col(f"{side}_key").alias("key"), F.col(f"{side}_content").alias("content")
        )
        return materialize(
            df.withColumn(f"{side}_key", composite_key).drop(f"{side}_content")
        )

    sides = with_composite_key(left, "left"), with_composite_key(right, "right")
    joined = Tiling.of(*sides).join(*sides)
    return _with_pair_count(
        joined.withColumns({f"{side}_key": F.col(f"{side}_key.key") for side in SIDES})
    )


def _min_unless_any_null(field: str) -> Column:
    return F.when(F.count(field) == F.count("*"), F.min(field))


def _count_identical_rows(df: DataFrame, side: str) -> DataFrame:
    return df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias(f"{side}_count"))


def _with_pair_count(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("n_pairs", F.expr("left_count * right_count")).drop(
        "left_count", "right_count"
    )


def _as_value_pairs(cells: DataFrame) -> DataFrame:
    renamed = cells.withColumnsRenamed(
        {"left_key": "key", "left_column": "column_name"}
    )
    return _with_pair_count(renamed).drop("right_key", "right_column")
