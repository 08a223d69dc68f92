"""Find approximate candidate keys: minimal column sets that are nearly unique in a table."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import batched, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import comparable, quoted
from tallyline.session import run_concurrently
from tallyline.sources.tables import create_literal_df

# Maximum number of column sets counted in one aggregation, which caps how many times each row is replicated.
_SETS_PER_PASS = 32

ColumnSet = tuple[int, ...]


def find_candidate_keys(
    tables: Mapping[str, DataFrame], min_percent: int = 99
) -> DataFrame:
    """Find every minimal column set whose distinct count is at least ``min_percent`` of its table's distinct rows.

    Returns ``table_name``, ``key_columns``, the set's exact ``n_distinct`` and the table's distinct
    ``n_rows``. Null is treated as a regular value.
    """
    spark = next(iter(tables.values())).sparkSession
    keys_by_table = run_concurrently(
        spark,
        {
            name: partial(_search_minimal_keys, df, min_percent)
            for name, df in tables.items()
        },
    )
    records = [(name, *key) for name, keys in keys_by_table.items() for key in keys]
    return create_literal_df(
        spark,
        records,
        "table_name string, key_columns string, n_distinct bigint, n_rows bigint",
    )


def _search_minimal_keys(
    rows: DataFrame, min_percent: int
) -> list[tuple[str, int, int]]:
    """Search column sets level by level, pruning those that cannot be minimal approximate keys."""
    all_columns = tuple(range(len(rows.columns)))
    candidates = [(column,) for column in all_columns]
    # Holds exact distinct counts, or upper bounds for the sets already pruned by their bound.
    counts = _distinct_counts(rows, list({*candidates, all_columns}))
    n_rows = counts[all_columns]
    if n_rows == 0:
        return []

    def meets_threshold(count: int) -> bool:
        return 100 * count >= min_percent * n_rows

    keys: list[ColumnSet] = []
    while candidates:
        keys += [columns for columns in candidates if meets_threshold(counts[columns])]
        candidates = _generate_candidates(
            [columns for columns in candidates if not meets_threshold(counts[columns])]
        )
        bounds = {
            columns: _upper_bound(columns, counts)
            for columns in candidates
            if columns not in counts
        }
        sets_to_count = {
            columns for columns, bound in bounds.items() if meets_threshold(bound)
        }
        remaining_columns = tuple(
            sorted({column for columns in candidates for column in columns})
        )
        if sets_to_count and remaining_columns not in counts:
            sets_to_count.add(remaining_columns)
        counts |= bounds | _distinct_counts(rows, sorted(sets_to_count))
        if not meets_threshold(counts.get(remaining_columns, n_rows)):
            break
    return [
        (",".join(rows.columns[column] for column in key), counts[key], n_rows)
        for key in keys
    ]


def _generate_candidates(non_keys: Sequence[ColumnSet]) -> list[ColumnSet]:
    """Generate Apriori candidates: the sets of size k + 1 whose subsets of size k are all in ``non_keys``."""
    non_key_set = set(non_keys)
    columns = sorted({column for subset in non_keys for column in subset})
    supersets = (
        (*subset, column)
        for subset in non_keys
        for column in columns
        if column > subset[-1]
    )
    return [
        candidate
        for candidate in supersets
        if non_key_set.issuperset(combinations(candidate, len(candidate) - 1))
    ]


def _upper_bound(columns: ColumnSet, counts: Mapping[ColumnSet, int]) -> int:
    """Bound a set's distinct count by the smallest product of one column's count and that of the remaining set."""
    splits = (
        ((column,), tuple(other for other in columns if other != column))
        for column in columns
    )
    return min(math.prod(counts[part] for part in split) for split in splits)


def _distinct_counts(
    rows: DataFrame, column_sets: Sequence[ColumnSet]
) -> dict[ColumnSet, int]:
    counts = dict.fromkeys(column_sets, 0)
    for batch in batched(column_sets, _SETS_PER_PASS):
        batch_counts = (
            _expand_grouping_sets(rows, batch)
            .distinct()
            .groupBy("_set_no")
            .count()
            .collect()
        )
        counts |= {batch[set_index]: count for set_index, count in batch_counts}
    return counts


def _expand_grouping_sets(
    rows: DataFrame, column_sets: Sequence[ColumnSet]
) -> DataFrame:
    """Replicate each row once per column set, tagging it with the set index and nulling columns outside the set."""
    masked_cols = []
    for column, field in enumerate(rows.schema):
        if set_indices := [
            set_index
            for set_index, columns in enumerate(column_sets)
            if column in columns
        ]:
            value = comparable(F.expr(quoted(field.name)), field.dataType)
            masked_cols.append(
                F.when(F.col("_set_no").isin(set_indices), value).alias(
                    f"column_{column}"
                )
            )
    return rows.withColumn(
        "_set_no", F.explode(F.lit([*range(len(column_sets))]))
    ).select("_set_no", *masked_cols)
