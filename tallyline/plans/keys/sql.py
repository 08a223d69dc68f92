"""Reference implementations of the key profiling queries in DuckDB SQL, kept as simple as possible."""

from __future__ import annotations

from tallyline.payments.feed import PAYMENT_FIELDS
from tallyline.plans.keys.discovery import WATCHED_KEYS
from tallyline.users.records import TRUSTED_TABLES

_COLUMNS = {
    f"trusted_{name}": [table.key, *table.fields]
    for name, table in TRUSTED_TABLES.items()
}
_COLUMNS["booked_payments"] = list(PAYMENT_FIELDS)


def _column_set_counts_sql(table: str, columns: list[str]) -> str:
    column_name_exprs = ", ".join(
        f"if(grouping({column}) = 0, '{column}', NULL)" for column in columns
    )
    return f"""
    SELECT '{table}' AS table_name, key_columns, count(*) AS n_distinct,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_rows
    FROM (SELECT concat_ws(',', {column_name_exprs}) AS key_columns FROM {table} GROUP BY CUBE ({", ".join(columns)}))
    WHERE key_columns <> '' GROUP BY key_columns"""


CANDIDATE_KEY_SEARCH = f"""
WITH near AS (
    FROM ({" UNION ALL ".join(_column_set_counts_sql(*table) for table in _COLUMNS.items())})
    WHERE 100 * n_distinct >= 99 * n_rows
)
FROM near ANTI JOIN near smaller ON smaller.table_name = near.table_name AND smaller.key_columns <> near.key_columns
     AND list_has_all(string_split(near.key_columns, ','), string_split(smaller.key_columns, ','))
"""

# Exact baseline for the approximate hot key counts.
EXACT_KEY_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS n_rows, sum(count(*)) OVER () AS table_rows
        FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}"""
    for table, key in WATCHED_KEYS.items()
)
