"""DuckDB SQL for the parity report of two tables, shared by the queries that compare different pairs."""

from __future__ import annotations


def parity_report_sql(
    source: str, source_key: str, target: str, target_key: str, inputs: str = ""
) -> str:
    """Build the parity report SQL, omitting the execution time. ``inputs`` may define either table as a CTE."""

    def build_profile_ctes(side: str, table: str, key: str) -> str:
        return rf"""
{side}_types AS (
    SELECT lower(column_name) AS column_name,
           CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(type) END AS type
    FROM (SELECT typeof(any_value(COLUMNS(*))) FROM {table}) UNPIVOT (type FOR column_name IN (COLUMNS(*)))
),
{side}_cells AS (
    SELECT row_key, t.column_name,
           CASE WHEN t.type = 'double' OR t.type LIKE 'decimal%'
                THEN regexp_replace(regexp_replace(value, '(\.[0-9]*?)0+$', '\1'), '\.$', '') ELSE value END AS value
    FROM (SELECT {key} AS row_key, COLUMNS(*)::VARCHAR FROM {table})
         UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_key)))) c
    JOIN {side}_types t ON t.column_name = lower(c.name)
),
{side} AS (
    SELECT t.column_name, t.type AS {side}_type, count(c.column_name) - count(value) AS {side}_nulls,
           count(DISTINCT value) AS {side}_distinct, count(value) AS {side}_count
    FROM {side}_types t LEFT JOIN {side}_cells c ON c.column_name = t.column_name GROUP BY ALL
)"""

    return f"""
WITH {inputs + "," if inputs else ""} {build_profile_ctes("src", source, source_key)}, {build_profile_ctes("tgt", target, target_key)},
divergence AS (
    SELECT coalesce(s.column_name, t.column_name) AS column_name, count(*) AS n
    FROM src_cells s FULL JOIN tgt_cells t ON s.row_key = t.row_key AND s.column_name = t.column_name
    WHERE s.value IS DISTINCT FROM t.value GROUP BY ALL
),
metrics AS (
    SELECT '{source}' AS source_table, '{target}' AS target_table, column_name, src_type, tgt_type,
           CASE WHEN src_type IS NULL THEN 'MISSING_IN_SRC' WHEN tgt_type IS NULL THEN 'MISSING_IN_TGT'
                WHEN src_type <> tgt_type THEN 'TYPE_MISMATCH' ELSE 'OK' END AS type_status,
           src_nulls, tgt_nulls, src_distinct, tgt_distinct, src_count, tgt_count,
           CASE WHEN src_type IS NULL OR tgt_type IS NULL THEN 0 ELSE coalesce(n, 0) END AS divergent
    FROM src FULL JOIN tgt USING (column_name) LEFT JOIN divergence USING (column_name)
)
SELECT *,
       concat_ws('; ',
           CASE WHEN src_type <> tgt_type THEN 'Tipo de dado: ' || src_type || ' vs ' || tgt_type END,
           CASE WHEN src_nulls <> tgt_nulls THEN 'Valores nulos: ' || src_nulls || ' vs ' || tgt_nulls END,
           CASE WHEN src_distinct <> tgt_distinct THEN 'Distintos: ' || src_distinct || ' vs ' || tgt_distinct END,
           CASE WHEN src_count <> tgt_count THEN 'Contagem total: ' || src_count || ' vs ' || tgt_count END,
           CASE WHEN divergent > 0 THEN 'Divergências por PK: ' || divergent END) AS validation_errors_list,
       CASE WHEN type_status = 'OK' AND validation_errors_list = '' THEN 'OK' ELSE 'ERROR' END AS final_status
FROM metrics
"""
