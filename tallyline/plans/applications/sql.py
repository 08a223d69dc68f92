"""Reference implementations of the application queries in DuckDB SQL, kept as simple as possible."""

from __future__ import annotations

from collections.abc import Sequence

from tallyline.applications.copies import (
    ATTRIBUTES,
    CONTINUOUS_COLUMNS,
    EXPORT_SCHEMA,
    NUMERIC_COLUMNS,
    RELIABLE_ATTRIBUTES,
    SEGMENT_COLUMNS,
    TEXT_ATTRIBUTES,
)
from tallyline.plans.parity_sql import parity_report_sql

_ATTRIBUTES = ", ".join(ATTRIBUTES)
_INCONSISTENT = "'2 - Contém inconsistências'"


def _render_per_column(
    template: str, columns: Sequence[str] = ATTRIBUTES, between: str = ", "
) -> str:
    """Render the template for each column, replacing ``@`` with the column name, and join with ``between``."""
    return between.join(template.replace("@", column) for column in columns)


def _union_per_column(template: str, columns: Sequence[str] = ATTRIBUTES) -> str:
    return f"({_render_per_column(template, columns, ' UNION ALL ')})"


def _normalized_ctes(
    gcp_table: str = "application_record_gcp",
    local_table: str = "application_record_local",
) -> str:
    """Build the ``gcp`` and ``lcl`` CTEs, which normalize the replicas to the canonical encoding."""
    income_expr = "TRY_CAST(amt_income_total::VARCHAR AS DECIMAL(38, 9))"
    shared_exprs = f"""code_gender[1:1] AS code_gender, TRY_CAST(round(cnt_fam_members) AS BIGINT) AS cnt_fam_members,
        {_render_per_column("if(@ IN ('Y', 'N'), @ = 'Y', NULL) AS @", ["flag_own_car", "flag_own_realty"])},
        {_render_per_column("if(@ IN (0, 1), @ = 1, NULL) AS @", ["flag_mobil", "flag_phone", "flag_email"])}"""
    return f"""
gcp AS (
    SELECT * REPLACE ({shared_exprs}, TRY(-days_birth) AS days_birth,
        ({income_expr}::VARCHAR || 'e-2')::DECIMAL(38, 9) AS amt_income_total,
        if(flag_work_phone IN (0, 1), flag_work_phone = 1, NULL) AS flag_work_phone)
    FROM {gcp_table}
),
lcl AS (
    SELECT * REPLACE ({shared_exprs}, {income_expr} AS amt_income_total, flag_work_phone IS NOT DISTINCT FROM 1 AS flag_work_phone)
    FROM {local_table}
)"""


def _verdict_sql(gcp_expr: str, local_expr: str) -> str:
    return f"""if({gcp_expr} = {local_expr}, 'Ok',
        if(({gcp_expr} IS NULL) = ({local_expr} IS NULL), 'N-Ok', if({gcp_expr} IS NULL, 'Null no GCP', 'Null no LCL')))"""


def _to_text_sql(expr: str) -> str:
    return f"if(typeof({expr}) LIKE 'DECIMAL%', rtrim(rtrim({expr}::VARCHAR, '0'), '.'), {expr}::VARCHAR)"


_VALIDATION_CTES = f"""
judged AS (
    SELECT coalesce(g.id, l.id) AS id,
           if((g.id IS NULL) = (l.id IS NULL), 'Ok',
              if(g.id IS NULL, 'Ausente no GCP', 'Ausente no LCL')) AS verifica_id,
           {_render_per_column(f"g.@ AS @_gcp, l.@ AS @_lcl, {_verdict_sql('g.@', 'l.@')} AS verifica_@")}
    FROM gcp g FULL JOIN lcl l ON g.id = l.id
),
validation AS (
    SELECT *,
           list_filter(if(verifica_id = 'Ok', [{_render_per_column("'verifica_@: ' || verifica_@")}],
                          ['verifica_id: ' || verifica_id]),
                       lambda message: message NOT LIKE '%: Ok') AS lista_erros,
           if(lista_erros = [], '1 - Não contém inconsistências', {_INCONSISTENT}) AS validacao_geral,
           if(lista_erros = [], 'Ok', array_to_string(lista_erros, ', ')) AS validacao_faseada
    FROM judged
),
matched AS (SELECT * FROM validation WHERE id IS NOT NULL AND verifica_id = 'Ok')"""

_RECONCILIATION_CTES = f"{_normalized_ctes()}, {_VALIDATION_CTES}"

_MATCHED_CELLS = _union_per_column(
    f"""SELECT id, '@' AS column_name, verifica_@ AS verdict, {_to_text_sql("@_gcp")} AS gcp_value,
        {_to_text_sql("@_lcl")} AS lcl_value, {_render_per_column("@_lcl AS @", SEGMENT_COLUMNS)} FROM matched"""
)

_STORED_PAIRS = "application_record_gcp g JOIN application_record_local l USING (id)"

_STORED_ROWS = f"""(
    SELECT true AS is_gcp, id, {_ATTRIBUTES} FROM application_record_gcp
    UNION ALL SELECT false, id, {_ATTRIBUTES} FROM application_record_local
)"""


def _parsed_lines_ctes() -> str:
    number_patterns = {
        "bigint": "-?[0-9]+",
        "double": r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    }
    fields = [
        (f"texts[{index}]", *field.split())
        for index, field in enumerate(EXPORT_SCHEMA.split(", "), start=1)
    ]
    has_invalid_number = " OR ".join(
        f"({expr} IS NOT NULL AND NOT (regexp_full_match({expr}, '{number_patterns[dtype]}') "
        f"AND coalesce(isfinite(TRY_CAST({expr} AS {dtype})), false)))"
        for expr, _, dtype in fields
        if dtype in number_patterns
    )
    cast_exprs = ", ".join(
        f"if(problem IS NULL, TRY_CAST({expr} AS {dtype}), NULL) AS {name}"
        for expr, name, dtype in fields
    )
    return rf"""
tokenized AS (
    SELECT *, if(side = 'gcp', ',', ';') AS mark,
           replace('("(?:[^"]|"")*"(?:[^"#][^#]*)?|[^"#][^#]*|)#', '#', mark) AS field,
           regexp_full_match(line_text || mark, '(?:' || field || ')*') AS is_closed,
           list_transform(regexp_extract_all(line_text || mark, field, 1), lambda token: nullif(
               if(token LIKE '"%', replace(regexp_replace(token, '^"((?:[^"]|"")*)"', '\1'), '""', '"'),
                  token), '')) AS texts
    FROM application_csv_lines WHERE side IN ('gcp', 'lcl') AND line_text <> ''
),
parsed AS (
    SELECT line_id, side,
           CASE WHEN len(texts) <> 18 OR NOT is_closed THEN 'field_count'
                WHEN {has_invalid_number} THEN 'bad_number' END AS problem,
           {cast_exprs}
    FROM tokenized WHERE NOT regexp_matches(line_text || mark, '(?i)^(id|"id")' || mark)
)"""


APPLICATION_CSV_LOAD = f"WITH {_parsed_lines_ctes()} SELECT * FROM parsed"

APPLICATION_CSV_TO_SCENARIOS = f"""
WITH {_parsed_lines_ctes()},
{_normalized_ctes(*(f"(FROM parsed WHERE side = '{side}' AND problem IS NULL)" for side in ("gcp", "lcl")))}, {_VALIDATION_CTES}
SELECT validacao_geral, validacao_faseada, count(*) AS qtd FROM validation GROUP BY 1, 2
"""

NORMALIZE_SCALED_SOURCE = f"WITH {_normalized_ctes()} SELECT id, {_ATTRIBUTES} FROM gcp"

NORMALIZE_LOCAL_SOURCE = f"WITH {_normalized_ctes()} SELECT id, {_ATTRIBUTES} FROM lcl"

RECONCILE_APPLICATIONS = f"WITH {_RECONCILIATION_CTES} FROM validation"

INCONSISTENT_APPLICATIONS = (
    f"WITH {_RECONCILIATION_CTES} FROM validation WHERE lista_erros <> []"
)

ROWS_VS_DISTINCT_KEYS = f"""
WITH {_RECONCILIATION_CTES} SELECT count(*) AS qtd_linhas, count(DISTINCT id) AS qtd_id FROM validation
"""

VERDICT_SUMMARY = f"WITH {_RECONCILIATION_CTES} SELECT validacao_geral, count(*) AS qtd FROM validation GROUP BY 1"

ERROR_SCENARIOS = f"""
WITH {_RECONCILIATION_CTES}
SELECT validacao_geral, validacao_faseada, count(*) AS qtd FROM validation WHERE lista_erros <> [] GROUP BY 1, 2
"""


def _drilldown_sql(column: str, verdict: str) -> str:
    return f"""
WITH {_RECONCILIATION_CTES}
SELECT verifica_{column}, {column}_gcp, {column}_lcl, count(*) AS qtd
FROM validation WHERE list_contains(lista_erros, 'verifica_{column}: {verdict}') GROUP BY 1, 2, 3
"""


DRILLDOWN_WORK_PHONE = _drilldown_sql("flag_work_phone", "Null no GCP")

DRILLDOWN_OCCUPATION = _drilldown_sql("occupation_type", "Null no LCL")

PUBLISH_VALIDATION_SUITE = f"""
WITH {_RECONCILIATION_CTES}
SELECT 'totals' AS report, 'qtd_linhas' AS subject, count(*) AS qtd FROM validation
UNION ALL SELECT 'totals', 'qtd_id', count(DISTINCT id) FROM validation
UNION ALL SELECT 'verdicts', validacao_geral, count(*) FROM validation GROUP BY 2
UNION ALL SELECT 'scenarios', validacao_faseada, count(*) FROM validation WHERE lista_erros <> [] GROUP BY 2
UNION ALL SELECT 'work_phone', flag_work_phone_lcl::VARCHAR, qtd FROM ({DRILLDOWN_WORK_PHONE})
UNION ALL SELECT 'occupation', occupation_type_gcp, qtd FROM ({DRILLDOWN_OCCUPATION})
"""

DISCREPANCY_LIFECYCLE = f"""
WITH {_normalized_ctes()},
times AS (SELECT loaded_at AS moment FROM gcp UNION ALL SELECT updated_at FROM lcl),
g AS (SELECT *, coalesce(loaded_at, (SELECT min(moment) FROM times)) AS moment FROM gcp),
l AS (SELECT *, coalesce(updated_at, (SELECT min(moment) FROM times)) AS moment FROM lcl),
moments AS (
    SELECT *, (SELECT max(moment) FROM g WHERE g.id = m.id AND g.moment <= m.moment) AS gcp_moment,
              (SELECT max(moment) FROM l WHERE l.id = m.id AND l.moment <= m.moment) AS lcl_moment
    FROM (SELECT id, moment FROM g UNION SELECT id, moment FROM l) m WHERE id IS NOT NULL AND moment IS NOT NULL
),
states AS (
    SELECT m.id, m.moment AS opened_at,
           CASE WHEN count(g.id) = 0 THEN 'Ausente no GCP' WHEN count(l.id) = 0 THEN 'Ausente no LCL'
                WHEN bool_and(coalesce({_render_per_column("g.@ = l.@", between=" AND ")}, false)) THEN 'Ok' ELSE 'N-Ok' END AS state
    FROM moments m LEFT JOIN g ON g.id = m.id AND g.moment = gcp_moment
                   LEFT JOIN l ON l.id = m.id AND l.moment = lcl_moment
    GROUP BY 1, 2
),
periods AS (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY opened_at))
SELECT *, lead(opened_at) OVER of_id AS closed_at, lead(state) OVER of_id AS next_state,
       (epoch_us(coalesce(closed_at, (SELECT max(moment) FROM times))) - epoch_us(opened_at)) // 1000000 AS open_seconds
FROM periods WINDOW of_id AS (PARTITION BY id ORDER BY opened_at) QUALIFY state <> 'Ok'
"""

REPAIR_GCP_COPY = f"""
WITH {_normalized_ctes()},
g AS (FROM gcp WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC NULLS LAST, {_render_per_column("@ NULLS FIRST")}) = 1),
l AS (FROM lcl WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, {_render_per_column("@ NULLS FIRST")}) = 1)
SELECT g.* EXCLUDE (loaded_at) REPLACE (coalesce(g.flag_work_phone, l.flag_work_phone) AS flag_work_phone),
       if(g.flag_work_phone IS NULL AND l.id IS NOT NULL, 'filled', 'kept') AS repair
FROM g LEFT JOIN l ON g.id = l.id
UNION ALL SELECT * EXCLUDE (updated_at), 'inserted' FROM l ANTI JOIN g USING (id)
"""

_ROWS_PER_MESSAGE = """
SELECT error_message, count(*) AS n FROM (SELECT unnest(lista_erros) AS error_message FROM validation) GROUP BY 1
"""

REPAIR_EFFECT = f"""
WITH before AS (WITH {_RECONCILIATION_CTES} {_ROWS_PER_MESSAGE}),
after AS (WITH gcp AS ({REPAIR_GCP_COPY}), lcl AS ({NORMALIZE_LOCAL_SOURCE}), {_VALIDATION_CTES} {_ROWS_PER_MESSAGE})
SELECT error_message, coalesce(before.n, 0) AS rows_before, coalesce(after.n, 0) AS rows_after
FROM before FULL JOIN after USING (error_message)
"""

STREAM_RECONCILE = f"""
WITH {_RECONCILIATION_CTES},
counts AS (
    SELECT id, count(*) FILTER (is_gcp) AS n_gcp, count(*) FILTER (NOT is_gcp) AS n_lcl FROM {_STORED_ROWS} GROUP BY id
)
SELECT id, verifica_id, n_gcp, n_lcl, count(*) FILTER (lista_erros <> []) AS n_inconsistent
FROM validation JOIN counts USING (id) GROUP BY ALL
"""

VERDICT_MATRIX = f"WITH {_RECONCILIATION_CTES} FROM " + _union_per_column(
    """SELECT '@' AS column_name, count(*) FILTER (verifica_@ = 'Ok') AS n_ok,
       count(*) FILTER (verifica_@ = 'Null no GCP') AS n_null_gcp,
       count(*) FILTER (verifica_@ = 'Null no LCL') AS n_null_lcl,
       count(*) FILTER (@_gcp IS NULL AND @_lcl IS NULL) AS n_both_null, count(*) FILTER (@_gcp <> @_lcl) AS n_different
       FROM matched"""
)

TOP_MISMATCH_PAIRS = f"""
WITH {_RECONCILIATION_CTES}
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name
                           ORDER BY qtd DESC, gcp_value NULLS FIRST, lcl_value NULLS FIRST))::INT
           AS place,
       verdict, gcp_value, lcl_value, qtd
FROM (SELECT column_name, verdict, gcp_value, lcl_value, count(*) AS qtd FROM {_MATCHED_CELLS} GROUP BY ALL)
WHERE verdict <> 'Ok' QUALIFY place <= 5
"""

DIVERGENT_CELLS = f"""
WITH {_RECONCILIATION_CTES}
SELECT id, column_name, gcp_value, lcl_value, count(*) AS n_pairs
FROM {_MATCHED_CELLS} WHERE gcp_value IS DISTINCT FROM lcl_value GROUP BY ALL
"""

RECONCILE_RESIDUAL_ERRORS = f"""
WITH {_RECONCILIATION_CTES},
excused AS (
    SELECT * REPLACE (
        coalesce(flag_work_phone_gcp, flag_work_phone_lcl) AS flag_work_phone_gcp,
        if(occupation_type_lcl IS NULL, nullif(occupation_type_gcp, 'Without Occupation'), occupation_type_gcp)
            AS occupation_type_gcp)
    FROM matched
),
differences AS (SELECT id, {_render_per_column("@_gcp IS DISTINCT FROM @_lcl AS @")} FROM excused)
SELECT id, count(*) AS n_pairs, count(*) FILTER ({_render_per_column("@", between=" OR ")}) AS n_differing,
       concat_ws(',', {_render_per_column("if(bool_or(@), '@', NULL)")}) AS differing_columns
FROM differences GROUP BY id HAVING n_differing > 0
"""

ERROR_RATE_BY_SEGMENT = f"""
WITH {_RECONCILIATION_CTES}, cells AS {_MATCHED_CELLS},
overall AS (SELECT column_name, avg((verdict <> 'Ok')::INT) AS rate FROM cells GROUP BY ALL),
segments AS {_union_per_column("SELECT '@' AS segment_column, @ AS segment_value, column_name, verdict FROM cells", SEGMENT_COLUMNS)}
SELECT segment_column, segment_value, column_name AS failing_column, count(*) AS n_pairs,
       count(*) FILTER (verdict <> 'Ok') AS n_failed, n_failed / n_pairs / any_value(rate) AS lift
FROM segments JOIN overall USING (column_name) GROUP BY 1, 2, 3 HAVING n_failed > 0
"""

ERROR_COOCCURRENCE = f"""
WITH {_RECONCILIATION_CTES},
errors AS MATERIALIZED (
    SELECT pair_no, unnest(lista_erros) AS message
    FROM (SELECT row_number() OVER () AS pair_no, lista_erros FROM matched)
),
counted AS (SELECT *, count(*) OVER (PARTITION BY message) AS n FROM errors)
SELECT a.message AS message_a, b.message AS message_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
       n_both::DOUBLE * (SELECT count(*) FROM matched) / n_a / n_b AS lift
FROM counted a JOIN counted b ON a.pair_no = b.pair_no AND a.message < b.message GROUP BY 1, 2, 3, 4
"""

_NUMERIC_PAIRS = _union_per_column(
    f"SELECT '@' AS column_name, g.@::DOUBLE AS g, l.@::DOUBLE AS l FROM {_STORED_PAIRS}",
    NUMERIC_COLUMNS,
)

SCALE_FACTOR_DISCOVERY = f"""
WITH numbers AS {_NUMERIC_PAIRS},
factors AS (SELECT unnest([1, -1]) AS factor_sign, power::INT AS factor_power FROM range(-6, 7) powers(power))
SELECT column_name, factor_sign, factor_power, count(*) AS n_pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS pair_share
FROM numbers LEFT JOIN factors ON abs(g - factor_sign * pow(10, factor_power) * l) <= 1e-9 * abs(g)
WHERE isfinite(g) AND isfinite(l) AND g <> 0 AND l <> 0 GROUP BY 1, 2, 3
"""

_LABEL_COUNTS = _union_per_column(
    f"SELECT '@' AS column_name, g.@ AS gcp_value, l.@ AS value, count(*) AS n FROM {_STORED_PAIRS} GROUP BY ALL",
    TEXT_ATTRIBUTES,
)

VALUE_MAPPING_DISCOVERY = f"""
WITH counts AS {_LABEL_COUNTS}
SELECT column_name, gcp_value, first(value ORDER BY n DESC, value NULLS FIRST) AS lcl_value,
       sum(n)::BIGINT AS n_pairs, max(n) AS n_agreeing, count(*) AS n_lcl_values
FROM counts GROUP BY ALL
"""

DUPLICATE_KEY_FANOUT = f"""
SELECT id, count(*) FILTER (is_gcp) AS n_gcp, count(*) FILTER (NOT is_gcp) AS n_lcl,
       count(DISTINCT t) FILTER (is_gcp) AS variants_gcp, count(DISTINCT t) FILTER (NOT is_gcp) AS variants_lcl,
       greatest(n_gcp, 1) * greatest(n_lcl, 1) AS n_result_rows
FROM {_STORED_ROWS} t WHERE id IS NOT NULL GROUP BY id HAVING n_result_rows > 1
"""

MISSING_IDS_BY_DAY = """
WITH ids AS (
    SELECT max(updated_at) AS updated_at, NOT EXISTS (FROM application_record_gcp g WHERE g.id = l.id) AS is_missing
    FROM application_record_local l WHERE id IS NOT NULL GROUP BY id
)
SELECT updated_at::DATE AS updated_date, count(*) AS n_ids, count(*) FILTER (is_missing) AS n_missing,
       count(*) FILTER (is_missing AND updated_at > last_load) AS n_after_last_load,
       n_missing - n_after_last_load AS n_unexplained
FROM (SELECT *, (SELECT max(loaded_at) FROM application_record_gcp) AS last_load FROM ids) GROUP BY 1
"""

MISSING_ID_RUNS = f"""
WITH ids AS (
    SELECT id, CASE WHEN bool_and(is_gcp) THEN 'Ausente no LCL'
                    WHEN NOT bool_or(is_gcp) THEN 'Ausente no GCP' END AS label
    FROM {_STORED_ROWS} WHERE id IS NOT NULL GROUP BY id
),
runs AS (SELECT *, row_number() OVER (ORDER BY id) - row_number() OVER (PARTITION BY label ORDER BY id) AS run FROM ids)
SELECT min(id) AS first_id, max(id) AS last_id, label AS verifica_id, count(*) AS n_ids
FROM runs WHERE label IS NOT NULL GROUP BY label, run
"""

KEYLESS_ROW_DIFF = f"""
WITH {_normalized_ctes()}
SELECT {_render_per_column("@", RELIABLE_ATTRIBUTES)}, count(*) FILTER (is_gcp) AS n_gcp, count(*) FILTER (NOT is_gcp) AS n_lcl
FROM (SELECT true AS is_gcp, * FROM gcp UNION ALL SELECT false, * FROM lcl) GROUP BY ALL HAVING n_gcp <> n_lcl
"""

REPEATED_APPLICANTS = f"""
SELECT id, min(id) OVER alike AS first_id, count(*) OVER alike AS n_ids
FROM (SELECT DISTINCT id, {_ATTRIBUTES} FROM application_record_local WHERE id IS NOT NULL AND days_birth IS NOT NULL)
WINDOW alike AS (PARTITION BY {_ATTRIBUTES}) QUALIFY n_ids > 1
"""

REKEYED_RECORD_MATCHES = f"""
WITH {_normalized_ctes()}, g AS (FROM gcp ANTI JOIN lcl USING (id)), l AS (FROM lcl ANTI JOIN gcp USING (id))
SELECT g.id AS gcp_id, l.id AS lcl_id,
       min({_render_per_column("(g.@ IS DISTINCT FROM l.@)::INT", RELIABLE_ATTRIBUTES, " + ")}) AS n_differences
FROM g JOIN l ON g.days_birth = l.days_birth WHERE g.id IS NOT NULL AND l.id IS NOT NULL
GROUP BY 1, 2 HAVING n_differences <= 1
"""

COPIES_PARITY = parity_report_sql(
    "application_record_local", "id", "application_record_gcp", "id"
)

COLUMN_PARITY = f"""
SELECT column_name, src_nulls, tgt_nulls, src_distinct, tgt_distinct, src_count, tgt_count FROM ({COPIES_PARITY})
"""

KEY_DIVERGENCE = f"SELECT column_name, divergent FROM ({COPIES_PARITY}) WHERE type_status NOT LIKE 'MISSING%'"

CONTROL_TOTALS = f"WITH {_normalized_ctes()} FROM " + _union_per_column(
    """SELECT '@' AS column_name,
       coalesce(sum(g), 0) AS gcp_sum, coalesce(sum(l), 0) AS lcl_sum, gcp_sum - lcl_sum AS sum_difference,
       min(g) AS gcp_min, min(l) AS lcl_min, max(g) AS gcp_max, max(l) AS lcl_max
       FROM (SELECT @::DECIMAL(38, 9) AS g FROM gcp UNION ALL BY NAME SELECT @::DECIMAL(38, 9) AS l FROM lcl)""",
    NUMERIC_COLUMNS,
)

_RANGE_CELLS = _union_per_column(
    """SELECT range_no, '@' AS column_name FROM ranged
       GROUP BY range_no, id, @ HAVING count(*) FILTER (is_gcp) <> count(*) FILTER (NOT is_gcp)""",
    RELIABLE_ATTRIBUTES,
)

ID_RANGE_CHECKSUMS = f"""
WITH {_normalized_ctes()},
ranged AS (
    SELECT *, ((id::HUGEINT - (id % 100 + 100) % 100) // 100)::BIGINT AS range_no
    FROM (SELECT true AS is_gcp, * FROM gcp UNION ALL SELECT false, * FROM lcl)
),
differences AS (
    SELECT range_no, concat_ws(',', {_render_per_column("max(if(column_name = '@', '@', NULL))", RELIABLE_ATTRIBUTES)}) AS names
    FROM {_RANGE_CELLS} GROUP BY range_no
)
SELECT r.range_no, count(*) FILTER (is_gcp) AS n_gcp, count(*) FILTER (NOT is_gcp) AS n_lcl, names AS differing_columns
FROM ranged r JOIN differences d ON r.range_no IS NOT DISTINCT FROM d.range_no GROUP BY r.range_no, names
"""

_VALUE_COUNTS = """(SELECT value, count(*) FILTER (is_gcp) AS g, count(*) FILTER (NOT is_gcp) AS l
    FROM (SELECT true AS is_gcp, @ AS value FROM gcp UNION ALL SELECT false, @ FROM lcl) GROUP BY value)"""

_KS = f"""SELECT '@' AS column_name, 'ks' AS metric, max(abs(gap)) AS distance FROM (
    SELECT sum(g) OVER up / nullif(sum(g) OVER (), 0) - sum(l) OVER up / nullif(sum(l) OVER (), 0) AS gap
    FROM {_VALUE_COUNTS} WHERE value IS NOT NULL WINDOW up AS (ORDER BY value))"""

_TOTAL_VARIATION = f"""SELECT '@', 'total_variation', sum(abs(gap)) / 2 FROM (
    SELECT g / nullif(sum(g) OVER (), 0) - l / nullif(sum(l) OVER (), 0) AS gap FROM {_VALUE_COUNTS})"""

DISTRIBUTION_DRIFT = f"""
WITH {_normalized_ctes()} FROM {_union_per_column(_KS, CONTINUOUS_COLUMNS)}
UNION ALL FROM {_union_per_column(_TOTAL_VARIATION, [column for column in ATTRIBUTES if column not in CONTINUOUS_COLUMNS])}
"""

# Exact baselines for the estimates from the sampled reconciliation and the key sketches.
FAILING_ID_SHARES = f"WITH {_RECONCILIATION_CTES} FROM " + _union_per_column(
    """SELECT '@' AS column_name, count(DISTINCT id) AS n_ids,
       count(DISTINCT id) FILTER (verifica_@ <> 'Ok') / nullif(n_ids, 0) AS share FROM matched"""
)

EXACT_KEY_OVERLAP = f"""
SELECT count(*) FILTER (g) AS n_gcp, count(*) FILTER (l) AS n_lcl, count(*) FILTER (g AND l) AS n_both,
       count(*) FILTER (NOT l) AS n_only_gcp, count(*) FILTER (NOT g) AS n_only_lcl
FROM (SELECT bool_or(is_gcp) AS g, bool_or(NOT is_gcp) AS l FROM {_STORED_ROWS} WHERE id IS NOT NULL GROUP BY id)
"""
