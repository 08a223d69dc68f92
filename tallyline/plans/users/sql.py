"""DuckDB reference SQL that defines the expected results of the user queries."""

from __future__ import annotations

from tallyline.plans.parity_sql import parity_report_sql
from tallyline.users.records import FIELD_PATHS, REQUIRED_PATHS, TRUSTED_TABLES

_FIELDS = ", ".join(FIELD_PATHS)
_USER_FIELDS = ", ".join(TRUSTED_TABLES["users"].fields)
_IS_IT = "department IN ('Engineering', 'Support', 'Research and Development')"


def _json_integer_sql(document: str, path: str) -> str:
    is_integer = f"json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(json_extract_string({document}, '$.{path}') AS BIGINT) END"


def _parsed_log_sql(raw_log: str) -> str:
    """Build a subquery that adds ``doc`` (null unless the payload is a JSON object) and ``missing`` required paths."""
    missing_checks = ", ".join(
        f"CASE WHEN NOT json_exists(doc, '$.{path}') THEN 'missing:{path}' END"
        for path in REQUIRED_PATHS
    )
    return f"""(
    SELECT *, list_filter([{missing_checks}], lambda path: path IS NOT NULL) AS missing
    FROM (SELECT *, CASE WHEN json_type(TRY_CAST(json_data AS JSON)) = 'OBJECT' THEN json_data END AS doc FROM {raw_log})
)"""


def _valid_rows_sql(raw_log: str) -> str:
    field_exprs = {
        name: f"json_extract_string(doc, '$.{path}')"
        for name, path in FIELD_PATHS.items()
    }
    fields = ", ".join(
        f"{expr} AS {name}"
        for name, expr in (
            field_exprs | {"age": _json_integer_sql("doc", "age")}
        ).items()
    )
    return f"(SELECT *, {fields} FROM {_parsed_log_sql(raw_log)} WHERE user_id IS NOT NULL AND doc IS NOT NULL AND missing = [])"


def _newest(raw_log: str, per: str = "user_id") -> str:
    return f"(SELECT * FROM {raw_log} WHERE user_id IS NOT NULL QUALIFY raw_id = max(raw_id) OVER (PARTITION BY {per}))"


def _rounded_ratio_sql(total: str, count: str) -> str:
    return f"(sign({total}) * ((200 * abs({total})::HUGEINT + {count}) // nullif(2 * {count}, 0)))::DOUBLE / 100"


_MEAN_AGE = _rounded_ratio_sql("sum(age)", "count(age)")
_PCT_YOUNG = _rounded_ratio_sql("100 * count(*) FILTER (age < 30)", "count(*)")
_PCT_IT = _rounded_ratio_sql(f"100 * count(*) FILTER ({_IS_IT})", "count(*)")


def _kpis_sql(users_table: str, professional_table: str) -> str:
    return f"""
SELECT 'total_usuarios' AS nm_indicador, count(*)::VARCHAR AS vlr_indicador FROM {users_table}
UNION ALL SELECT 'idade_media', ({_MEAN_AGE})::VARCHAR FROM {users_table}
UNION ALL SELECT 'pct_menos_30', ({_PCT_YOUNG})::VARCHAR FROM {users_table}
UNION ALL SELECT 'pct_usuarios_ti', ({_PCT_IT})::VARCHAR FROM {professional_table}
"""


_RESPONSE_CTES = f"""
responses AS (
    SELECT *, TRY_CAST(response_body AS JSON) AS body,
           CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_error' WHEN body IS NULL THEN 'bad_json'
                WHEN json_type(body, '$.users') = 'ARRAY' THEN 'ok' ELSE 'no_users' END AS outcome
    FROM user_responses
),
elements AS (
    SELECT response_id, fetched_at, unnest(list) AS element, generate_subscripts(list, 1) - 1 AS element_no
    FROM (SELECT response_id, fetched_at, json_extract(body, '$.users[*]') AS list FROM responses WHERE outcome = 'ok')
),
records AS (SELECT *, {_json_integer_sql("element", "id")} AS user_id FROM elements WHERE json_type(element) = 'OBJECT')"""

_INGESTION_CTES = f"""{_RESPONSE_CTES},
whole_log AS (
    SELECT row_number() OVER (ORDER BY is_new, position, element_no) AS raw_id, user_id, json_data
    FROM (SELECT false AS is_new, raw_id AS position, 0 AS element_no, user_id, json_data FROM raw_users
          UNION ALL SELECT true, response_id, element_no, user_id, element::VARCHAR FROM records)
),
rebuilt AS {_valid_rows_sql(_newest("whole_log"))}"""

_CURRENT_USERS_CTE = f"current_users AS {_valid_rows_sql(_newest('raw_users'))}"

RESPONSE_AUDIT = f"""
WITH {_RESPONSE_CTES}
SELECT response_id, outcome, count(element) AS n_records, count(DISTINCT user_id) AS n_users,
       count(element) - count(user_id) AS n_without_id
FROM responses LEFT JOIN records USING (response_id) GROUP BY ALL
"""

# Omits raw_id and json_data: any IDs that preserve the order and any equivalent JSON serialization are valid.
APPENDED_RECORDS = f"""
WITH {_RESPONSE_CTES}
SELECT response_id, element_no::INT AS element_no, user_id, fetched_at AS ingestion_timestamp FROM records
"""

USERS_RAW_TO_TRUSTED = (
    f"WITH {_INGESTION_CTES} SELECT user_id AS id, {_FIELDS} FROM rebuilt"
)

USERS_FEED_TO_KPIS = f"WITH {_INGESTION_CTES} {_kpis_sql('rebuilt', 'rebuilt')}"

LATEST_USER_VERSIONS = f"""
SELECT user_id, raw_id, json_data, ingestion_timestamp, n_versions
FROM {_newest("(SELECT *, count(*) OVER (PARTITION BY user_id) AS n_versions FROM raw_users)")}
"""

PAYLOAD_VIOLATIONS = f"""
WITH inspected AS {_parsed_log_sql("raw_users")}
SELECT raw_id, 'null_key' AS violation, user_id FROM inspected WHERE user_id IS NULL
UNION ALL SELECT raw_id, 'not_an_object', user_id FROM inspected WHERE doc IS NULL
UNION ALL SELECT raw_id, unnest(missing), user_id FROM inspected
"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH RECURSIVE members AS (
    SELECT raw_id, ingestion_timestamp, NULL::VARCHAR AS json_path, doc::JSON AS value
    FROM {_parsed_log_sql("raw_users")} WHERE doc IS NOT NULL
    UNION ALL
    SELECT raw_id, ingestion_timestamp, concat_ws('.', json_path, name), member
    FROM (SELECT *, unnest(json_keys(value)) AS name, unnest(json_extract(value, '$.*')) AS member
          FROM members WHERE json_type(value) = 'OBJECT')
)
SELECT json_path,
       CASE WHEN json_type(value) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(value))
            WHEN json_type(value) = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
       count(DISTINCT raw_id) AS n_rows, min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen
FROM members WHERE json_path IS NOT NULL GROUP BY ALL
"""

TRUSTED_AS_OF = f"""
WITH known AS (SELECT * FROM raw_users WHERE ingestion_timestamp <= TIMESTAMP '2025-02-17 00:00:00')
SELECT user_id AS id, raw_id, {_FIELDS} FROM {_valid_rows_sql(_newest("known"))}
"""

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER history THEN '{name}' END"
    for name in FIELD_PATHS
)

USER_CHANGE_HISTORY = f"""
WITH compared AS (
    SELECT *, row_number() OVER history = 1 AS is_first, concat_ws(',', {_CHANGED_FIELDS}) AS changed
    FROM {_valid_rows_sql("raw_users")} WINDOW history AS (PARTITION BY user_id ORDER BY raw_id)
)
SELECT user_id, row_number() OVER history AS version_no, raw_id, ingestion_timestamp AS valid_from,
       lead(ingestion_timestamp) OVER history AS valid_to, if(is_first, '', changed) AS changed_fields, {_FIELDS}
FROM compared WHERE is_first OR changed <> '' WINDOW history AS (PARTITION BY user_id ORDER BY raw_id)
"""

RAW_LOG_COMPACTION = """
WITH marked AS (
    SELECT *, user_id IS NULL OR row_number() OVER history = 1
              OR json_data IS DISTINCT FROM lag(json_data) OVER history AS starts
    FROM raw_users WINDOW history AS (PARTITION BY user_id ORDER BY raw_id)
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY raw_id) AS streak FROM marked)
SELECT min(raw_id) AS raw_id, user_id, json_data, arg_min(ingestion_timestamp, raw_id) AS ingestion_timestamp,
       count(*) AS n_copies, max(raw_id) AS last_raw_id
FROM numbered GROUP BY user_id, streak, json_data
"""

KPI_HISTORY = f"""
WITH days AS (SELECT DISTINCT ingestion_timestamp::DATE AS as_of_date FROM raw_users),
known AS (SELECT as_of_date, user_id, raw_id FROM days JOIN raw_users ON ingestion_timestamp::DATE <= as_of_date),
figures AS (
    SELECT as_of_date, count(*) AS n, {_MEAN_AGE} AS idade_media, {_PCT_YOUNG} AS pct_menos_30,
           {_PCT_IT} AS pct_usuarios_ti
    FROM {_newest("known", per="as_of_date, user_id")} JOIN {_valid_rows_sql("raw_users")} USING (raw_id) GROUP BY as_of_date
)
SELECT as_of_date, coalesce(n, 0) AS total_usuarios, idade_media, pct_menos_30, pct_usuarios_ti
FROM days LEFT JOIN figures USING (as_of_date)
"""

_COUNTED_TABLES = {name: f"trusted_{name}" for name in TRUSTED_TABLES} | {
    "raw_users": "raw_users"
}

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS qtd FROM {table}"
    for name, table in _COUNTED_TABLES.items()
)

DUPLICATE_KEYS = (
    "SELECT id, count(*) AS qtd FROM trusted_users GROUP BY ALL HAVING qtd > 1"
)

MISSING_ADDRESS = "SELECT id, count(*) AS qtd FROM trusted_users ANTI JOIN trusted_address ON id = user_id GROUP BY id"

MISSING_PROFESSIONAL = """
SELECT id, count(*) AS qtd FROM trusted_users ANTI JOIN trusted_professional_info ON id = user_id GROUP BY id
"""

GENDER_DISTRIBUTION = "SELECT gender, count(*) AS qtd FROM trusted_users GROUP BY ALL"

DEPARTMENT_DISTRIBUTION = (
    "SELECT department, count(*) AS qtd FROM trusted_professional_info GROUP BY ALL"
)

IT_UNDER_40_SHARE = f"""
SELECT *, {_rounded_ratio_sql("100 * qtd", "sum(qtd) OVER ()")} AS percentual
FROM (SELECT coalesce({_IS_IT} AND age < 40, false) AS atende, count(*) AS qtd
      FROM trusted_users JOIN trusted_professional_info ON id = user_id GROUP BY ALL)
"""

TRUSTED_QUALITY_SUITE = f"""
SELECT 'it_under_40' AS check_name, atende::VARCHAR AS subject, qtd, percentual FROM ({IT_UNDER_40_SHARE})
UNION ALL SELECT 'row_count', table_name, qtd, NULL FROM ({TABLE_ROW_COUNTS})
UNION ALL SELECT 'duplicate_id', id::VARCHAR, qtd, NULL FROM ({DUPLICATE_KEYS})
UNION ALL SELECT 'missing_address', id::VARCHAR, qtd, NULL FROM ({MISSING_ADDRESS})
UNION ALL SELECT 'missing_professional', id::VARCHAR, qtd, NULL FROM ({MISSING_PROFESSIONAL})
UNION ALL SELECT 'gender', gender, qtd, NULL FROM ({GENDER_DISTRIBUTION})
UNION ALL SELECT 'department', department, qtd, NULL FROM ({DEPARTMENT_DISTRIBUTION})
"""

_KEYED_ROWS = " UNION ALL ".join(
    f"""SELECT 'trusted_{name}' AS table_name, {table.key} AS user_id, to_json(t)::VARCHAR AS content
        FROM trusted_{name} t"""
    for name, table in TRUSTED_TABLES.items()
)

TRUSTED_CONSTRAINT_CHECK = f"""
WITH keys AS (
    SELECT table_name, user_id, count(*) AS n_rows, count(DISTINCT content) AS n_variants
    FROM ({_KEYED_ROWS}) GROUP BY ALL
)
SELECT table_name, 'null_key' AS violation, user_id, n_rows FROM keys WHERE user_id IS NULL
UNION ALL SELECT table_name, if(n_variants = 1, 'repeated_row', 'conflicting_rows'), user_id, n_rows
          FROM keys WHERE user_id IS NOT NULL AND n_rows > 1
UNION ALL SELECT table_name, 'orphan', user_id, n_rows
          FROM keys ANTI JOIN trusted_users ON id = user_id WHERE user_id IS NOT NULL
"""

_CELLS = " UNION ALL ".join(
    f"SELECT 'trusted_{name}' AS table_name, '{column}' AS column_name, * FROM "
    f"(SELECT {column}::VARCHAR AS value, count(*) AS n FROM trusted_{name} GROUP BY ALL UNION ALL SELECT NULL, 0)"
    for name, table in TRUSTED_TABLES.items()
    for column in (table.key, *table.fields)
)

TRUSTED_COLUMN_PROFILE = f"""
SELECT table_name, column_name, sum(n)::BIGINT AS n_rows, (sum(n) FILTER (value IS NULL))::BIGINT AS n_nulls,
       sum(if(replace(value, ' ', '') = '', n, 0))::BIGINT AS n_blank, count(value) AS n_distinct,
       max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(if(value IS NULL, 0, n)) AS top_count
FROM ({_CELLS}) GROUP BY ALL
"""

KPI_MART_REFRESH = _kpis_sql("trusted_users", "trusted_professional_info")

KPIS_BY_STATE = f"""
WITH states AS (SELECT user_id, min(state) AS state FROM trusted_address GROUP BY user_id),
people AS (
    SELECT state, count(*) AS n, {_MEAN_AGE} AS idade_media, {_PCT_YOUNG} AS pct_menos_30
    FROM trusted_users LEFT JOIN states ON id = user_id GROUP BY state
),
jobs AS (
    SELECT state, {_PCT_IT} AS pct_usuarios_ti
    FROM trusted_professional_info LEFT JOIN states USING (user_id) GROUP BY state
)
SELECT coalesce(p.state, j.state) AS state, coalesce(n, 0) AS total_usuarios, idade_media, pct_menos_30, pct_usuarios_ti
FROM people p FULL JOIN jobs j ON p.state IS NOT DISTINCT FROM j.state
"""

TRUSTED_INCREMENTAL_MERGE = f"""
WITH {_CURRENT_USERS_CTE},
incoming AS (SELECT user_id AS id, {_USER_FIELDS} FROM current_users),
standing AS (SELECT id, list(to_json(t)::VARCHAR) AS contents FROM trusted_users t GROUP BY id)
SELECT i.*, CASE WHEN contents IS NULL THEN 'inserted' WHEN contents = [to_json(i)::VARCHAR] THEN 'unchanged'
                 ELSE 'updated' END AS change_type
FROM incoming i LEFT JOIN standing s ON s.id = i.id
UNION ALL SELECT *, 'kept' FROM trusted_users ANTI JOIN incoming USING (id)
"""

RAW_WITH_TRUSTED_PARITY = parity_report_sql(
    "trusted_users",
    "id",
    "raw_users_latest",
    "user_id",
    inputs=f"{_CURRENT_USERS_CTE}, raw_users_latest AS (SELECT user_id, {_USER_FIELDS} FROM current_users)",
)

DUPLICATE_USER_CLUSTERS = """
WITH RECURSIVE contacts AS (
    SELECT id, 'email' AS kind,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS value
    FROM trusted_users
    UNION SELECT id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM trusted_users
    UNION SELECT id, 'card', regexp_replace(card_number, '[^0-9]', '', 'g')
          FROM trusted_users JOIN trusted_bank ON id = user_id
),
spokes AS (SELECT id, min(id) OVER (PARTITION BY kind, value) AS hub FROM contacts WHERE value <> ''),
links AS (SELECT id AS a, hub AS b FROM spokes UNION SELECT hub, id FROM spokes),
reached AS (
    SELECT id AS origin, id FROM trusted_users
    UNION SELECT origin, b FROM reached JOIN links ON a = id WHERE b > origin
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id)
"""

STREAM_TRUSTED_USERS = f"WITH {_CURRENT_USERS_CTE} SELECT user_id AS id, raw_id, {_FIELDS} FROM current_users"

STREAM_KPIS = f"WITH {_CURRENT_USERS_CTE} {_kpis_sql('current_users', 'current_users')}"

STREAM_FEED_QUALITY = f"""
SELECT ingestion_timestamp::DATE AS ingestion_date, count(*) AS n_rows, count(*) FILTER (user_id IS NULL) AS n_null_key,
       count(*) FILTER (doc IS NULL) AS n_not_object, count(*) FILTER (missing <> []) AS n_incomplete,
       count(*) FILTER (user_id IS NOT NULL AND doc IS NOT NULL AND missing = []) AS n_sound
FROM {_parsed_log_sql("raw_users")} GROUP BY ALL
"""
