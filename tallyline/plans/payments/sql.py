"""DuckDB reference SQL that defines the expected results of the payment queries."""

from __future__ import annotations


def _local_time_sql(utc_timestamp: str) -> str:
    return f"timezone('America/Sao_Paulo', timezone('UTC', {utc_timestamp}))"


def _sum_amounts_sql(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(38, 2)"


_IS_LATEST_LINE = "row_number() OVER (PARTITION BY payment_id ORDER BY arrived_at DESC, file_id DESC, line_id DESC) = 1"

_FEED_CTES = rf"""
checked AS (
    SELECT *, coalesce(NOT regexp_full_match(amount, '-?[0-9]{{1,16}}(\.[0-9]{{1,2}})?'), false) AS bad_amount,
           paid_at IS DISTINCT FROM strftime(try_strptime(paid_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
               AS bad_time,
           CASE WHEN bad_amount AND bad_time THEN 'both' WHEN bad_amount THEN 'amount' WHEN bad_time THEN 'paid_at' END
               AS problem
    FROM payment_lines
),
sound AS (
    SELECT line_id, file_id, payment_id, customer_id, TRY_CAST(amount AS DECIMAL(18, 2)) AS amount,
           TRY_CAST(paid_at AS TIMESTAMP) AS paid_at
    FROM checked WHERE problem IS NULL
),
judged AS (
    SELECT *, {_local_time_sql("arrived_at")}::DATE AS arrival_date,
           CASE WHEN file_name <> 'pagamentos_d-1.csv' THEN 'ignored'
                WHEN file_id IN (SELECT file_id FROM checked WHERE problem IS NOT NULL) THEN 'quarantined'
                ELSE 'accepted' END AS intake,
           (SELECT count(*) FROM checked c WHERE c.file_id = f.file_id) AS n_lines,
           (SELECT {_sum_amounts_sql("amount")} FROM sound s WHERE s.file_id = f.file_id) AS file_amount
    FROM payment_files f
),
files AS (
    SELECT *, (SELECT min(later.arrived_at) FROM judged later
               WHERE f.intake = 'accepted' AND later.intake = 'accepted' AND later.arrived_at >= f.arrived_at
                     AND isodow(later.arrival_date) <= 5) AS loaded_at
    FROM judged f
),
accepted AS (
    SELECT sound.*, arrived_at, arrival_date, loaded_at FROM sound JOIN files USING (file_id) WHERE intake = 'accepted'
),
quarantined AS (SELECT checked.*, arrived_at FROM checked JOIN files USING (file_id) WHERE intake = 'quarantined'),
days AS (
    SELECT unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY))::DATE AS local_date FROM files
),
corrections AS (
    SELECT payment_id, customer_id, amount, paid_at, file_id
    FROM accepted WHERE loaded_at IS NOT NULL AND payment_id IS NOT NULL QUALIFY {_IS_LATEST_LINE}
),
merged AS (FROM corrections UNION ALL SELECT *, NULL FROM booked_payments ANTI JOIN corrections USING (payment_id))"""

PAYMENTS_GATED_LOAD = f"""
WITH {_FEED_CTES} SELECT * EXCLUDE (arrived_at, arrival_date) FROM accepted WHERE loaded_at IS NOT NULL
"""

PAYMENTS_GATED_UPSERT = f"WITH {_FEED_CTES} FROM merged"

PAYMENTS_SCHEDULED_FLUSH = f"""
WITH {_FEED_CTES},
coming_days AS (SELECT *, arrival_date + unnest(range(9))::INT AS day FROM files WHERE intake = 'accepted'),
flushed AS (
    SELECT file_id, arrived_at, n_lines, file_amount, min(day) AS flush_date FROM coming_days
    WHERE isodow(day) IN (1, 3, 5) AND day + TIME '18:00:00' >= {_local_time_sql("arrived_at")} GROUP BY ALL
)
SELECT flush_date, count(*) AS n_files, sum(n_lines)::BIGINT AS n_lines, {_sum_amounts_sql("file_amount")} AS total_amount,
       min(arrived_at) AS oldest_arrival
FROM flushed GROUP BY flush_date
"""

PAYMENT_QUARANTINE = f"""
WITH {_FEED_CTES} SELECT line_id, file_id, payment_id, customer_id, amount, paid_at, problem FROM quarantined
"""

STREAM_PENDING_PAYMENTS = (
    f"WITH {_FEED_CTES} SELECT * EXCLUDE (loaded_at) FROM accepted"
)

STREAM_PAYMENT_DEDUP = f"""
WITH {_FEED_CTES} SELECT DISTINCT payment_id, customer_id, amount, paid_at FROM accepted WHERE payment_id IS NOT NULL
"""

STREAM_DAILY_PAYMENT_TOTALS = f"""
WITH {_FEED_CTES}
SELECT paid_at::DATE AS paid_date, count(*) AS n_payments, count(DISTINCT customer_id) AS n_customers,
       {_sum_amounts_sql("amount")} AS total_amount
FROM (FROM accepted WHERE payment_id IS NOT NULL QUALIFY {_IS_LATEST_LINE}) GROUP BY 1
"""

PAYMENT_FILE_LEDGER = f"""
WITH {_FEED_CTES}
SELECT file_id, isodow(arrival_date)::INT AS iso_weekday,
       if(intake = 'accepted', if(loaded_at IS NULL, 'pending', 'archived'), intake) AS file_status,
       loaded_at, n_lines, if(intake = 'accepted', file_amount, NULL) AS total_amount
FROM files
"""

PAYMENTS_DAILY_BACKLOG = f"""
WITH {_FEED_CTES},
seen AS (
    SELECT local_date, intake, n_lines, arrival_date = local_date AS is_new, {_local_time_sql("loaded_at")}::DATE AS load_date,
           intake = 'accepted' AND coalesce(load_date > local_date, true) AS is_waiting
    FROM days JOIN files ON arrival_date <= local_date
)
SELECT local_date, count(*) FILTER (is_new AND intake = 'accepted') AS files_accepted,
       count(*) FILTER (is_new AND intake = 'quarantined') AS files_quarantined,
       count(*) FILTER (load_date = local_date) AS files_loaded,
       sum(if(load_date = local_date, n_lines, 0))::BIGINT AS lines_loaded,
       count(*) FILTER (is_waiting) AS files_pending, sum(if(is_waiting, n_lines, 0))::BIGINT AS lines_pending
FROM seen GROUP BY local_date
"""

DELIVERY_VOLUME_ALERTS = f"""
WITH {_FEED_CTES},
volumes AS (
    SELECT local_date, count(file_id) AS n_files, coalesce(sum(n_lines), 0)::BIGINT AS n_lines
    FROM days LEFT JOIN files ON arrival_date = local_date AND intake = 'accepted' GROUP BY local_date
)
SELECT today.local_date, today.n_lines, median(earlier.n_lines::DOUBLE) AS expected_lines,
       CASE WHEN today.n_files = 0 THEN 'missing' WHEN today.n_lines < expected_lines / 2 THEN 'short' ELSE 'none' END
           AS alert
FROM volumes today LEFT JOIN volumes earlier ON today.local_date - earlier.local_date IN (7, 14, 21, 28)
GROUP BY today.local_date, today.n_lines, today.n_files
"""

REDELIVERED_FILES = """
WITH contents AS (
    SELECT file_id, count(*) AS n_lines,
           list_sort(list(json_array(payment_id, customer_id, amount, paid_at)::VARCHAR)) AS content
    FROM payment_lines GROUP BY file_id
)
SELECT file_id, first_value(file_id) OVER (PARTITION BY content ORDER BY arrived_at, file_id) AS original_file_id,
       n_lines
FROM contents JOIN payment_files USING (file_id) QUALIFY original_file_id <> file_id
"""

_RESENT_FIELDS = ("customer_id", "amount", "paid_at")
_RESENT_VERDICTS = ", ".join(
    f"""CASE WHEN s.{field} IS NOT DISTINCT FROM b.{field} THEN 'Ok' WHEN s.{field} IS NULL THEN 'Null no FEED'
             WHEN b.{field} IS NULL THEN 'Null no DB' ELSE 'N-Ok' END AS verifica_{field}"""
    for field in _RESENT_FIELDS
)
_RESENT_MESSAGES = ", ".join(
    f"'verifica_{field}: ' || nullif(verifica_{field}, 'Ok')"
    for field in _RESENT_FIELDS
)

RECONCILE_RESENT_PAYMENTS = f"""
WITH {_FEED_CTES}
SELECT line_id, payment_id, {_RESENT_VERDICTS},
       coalesce(nullif(concat_ws(', ', {_RESENT_MESSAGES}), ''), 'Ok') AS validacao_faseada
FROM sound s JOIN booked_payments b USING (payment_id)
"""

UNRECOVERED_PAYMENTS = f"""
WITH {_FEED_CTES}
SELECT payment_id, file_id, line_id, customer_id, problem IS NULL AS line_is_sound
FROM quarantined ANTI JOIN accepted USING (payment_id) ANTI JOIN booked_payments USING (payment_id)
WHERE payment_id IS NOT NULL QUALIFY {_IS_LATEST_LINE}
"""

PAYMENT_LATENESS = f"""
WITH {_FEED_CTES}
SELECT (arrival_date - paid_at::DATE - 1)::INT AS days_late, count(*) AS n_payments, {_sum_amounts_sql("amount")} AS total_amount
FROM (FROM accepted WHERE payment_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY arrived_at, file_id, line_id) = 1)
GROUP BY 1
"""

CUSTOMER_PAYMENT_POSITION = f"""
WITH {_FEED_CTES}
SELECT customer_id, count(*) AS n_payments, count(*) FILTER (amount < 0) AS n_reversals,
       {_sum_amounts_sql("amount")} AS net_amount,
       max(paid_at) FILTER (amount > 0) AS last_paid_at,
       first(amount ORDER BY paid_at DESC, payment_id DESC) FILTER (amount > 0 AND paid_at IS NOT NULL) AS last_amount,
       EXISTS (FROM trusted_users WHERE id = customer_id) AS is_known_user
FROM merged GROUP BY customer_id
"""

_CHANGED_FIELDS = ", ".join(
    f"if({field} IS DISTINCT FROM lag({field}) OVER history, '{field}', NULL)"
    for field in _RESENT_FIELDS
)

PAYMENT_REVISIONS = f"""
WITH {_FEED_CTES},
versions AS (FROM accepted WHERE loaded_at IS NOT NULL UNION ALL BY NAME FROM booked_payments)
SELECT line_id, file_id, payment_id, lag(file_id) OVER history AS previous_file_id,
       concat_ws(',', {_CHANGED_FIELDS}) AS changed_fields,
       (coalesce(amount, 0)::DECIMAL(19, 2) - coalesce(lag(amount) OVER history, 0))::DECIMAL(19, 2) AS amount_change
FROM versions WHERE payment_id IS NOT NULL
WINDOW history AS (PARTITION BY payment_id ORDER BY arrived_at NULLS FIRST, file_id, line_id)
QUALIFY row_number() OVER history > 1
"""
