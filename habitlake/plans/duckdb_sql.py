"""DuckDB SQL that states what several queries return, used to test the Spark queries.

Each constant is a complete statement over the stored tables, registered as
views under their table names, with the queries' default parameters. Scores
are rounded on integer hundredths, as the Spark side does.
"""

# Interpretation of RAW payloads into message fields, habit, value and reject reason.
INTERPRETED_CTE = r"""
r AS (
  SELECT raw_event_id, received_at, run_id, message_id, user_id, payload, json_valid(payload) AS ok
  FROM raw_events
),
f AS (
  SELECT *,
    CASE WHEN ok AND json_type(payload, '$.message') = 'OBJECT' AND json_type(payload, '$.message.text') = 'VARCHAR'
         THEN json_extract_string(payload, '$.message.text') END AS text,
    CASE WHEN ok AND json_type(payload, '$.update_id') IN ('UBIGINT', 'BIGINT')
         THEN try_cast(json_extract_string(payload, '$.update_id') AS BIGINT) END AS p_update_id,
    CASE WHEN ok AND json_type(payload, '$.message.date') IN ('UBIGINT', 'BIGINT')
         THEN try_cast(json_extract_string(payload, '$.message.date') AS BIGINT)
         WHEN ok AND json_type(payload, '$.message.date') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(payload, '$.message.date'), '[0-9]+')
         THEN try_cast(json_extract_string(payload, '$.message.date') AS BIGINT) END AS epoch
  FROM r
),
t AS (
  SELECT *,
    CASE WHEN epoch BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(epoch) END AS sent_at,
    CASE WHEN contains(text, 'gym') THEN 'gym' WHEN contains(text, 'leer') THEN 'leer'
         WHEN contains(text, 'ingles') THEN 'ingles' WHEN contains(text, 'dormir') THEN 'dormir' END AS habit
  FROM f
),
d AS (
  SELECT name, min(habit_id) AS habit_id FROM habits WHERE name IS NOT NULL GROUP BY name
),
v AS (
  SELECT t.*, d.habit_id,
    CAST((sent_at AT TIME ZONE 'America/Argentina/Buenos_Aires') AS DATE) AS local_date,
    CASE WHEN habit IN ('gym', 'leer', 'ingles') THEN CASE WHEN contains(text, '✅') THEN 1 ELSE 0 END END AS mark_value,
    CASE WHEN habit = 'dormir' AND contains(text, ' ') THEN split_part(text, ' ', 2) END AS token
  FROM t LEFT JOIN d ON d.name = t.habit
),
o AS (
  SELECT *,
    CASE WHEN habit <> 'dormir' THEN NULL
         WHEN regexp_full_match(coalesce(token, ''), '(?i)[\t\n\x0B\f\r ]*[+-]?(nan|inf|infinity)[\t\n\x0B\f\r ]*') THEN 'reject'
         WHEN regexp_full_match(coalesce(token, ''), '[\t\n\x0B\f\r ]*[+-]?(([0-9](_?[0-9])*)?\.[0-9](_?[0-9])*|[0-9](_?[0-9])*\.?)([eE][+-]?[0-9](_?[0-9])*)?[\t\n\x0B\f\r ]*') THEN 'number'
         ELSE 'zero' END AS outcome
  FROM v
),
n AS (
  SELECT *,
    CASE WHEN outcome = 'number' THEN try_cast(trim(replace(token, '_', ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS DOUBLE)
         WHEN outcome = 'zero' THEN 0.0 END AS number
  FROM o
),
w AS (
  SELECT *,
    CASE WHEN habit IN ('gym', 'leer', 'ingles') THEN CAST(mark_value AS BIGINT)
         WHEN habit = 'dormir' AND isfinite(number) THEN try_cast(trunc(number) AS BIGINT) END AS whole
  FROM n
),
i AS (
  SELECT *,
    CASE WHEN abs(whole) <= 999 THEN CAST(whole AS DECIMAL(5,2)) END AS value,
    CASE WHEN text IS NULL THEN NULL
         WHEN p_update_id IS NULL THEN 'bad_update_id'
         WHEN sent_at IS NULL THEN 'bad_date'
         WHEN habit IS NULL THEN NULL
         WHEN habit_id IS NULL THEN 'unknown_habit'
         WHEN outcome = 'reject' THEN 'not_a_number'
         WHEN whole IS NULL THEN 'not_finite'
         WHEN abs(whole) > 999 THEN 'out_of_range' END AS reason
  FROM w
),
s AS (
  SELECT *,
    CASE WHEN text IS NULL THEN 'no_text' WHEN reason IS NOT NULL THEN 'rejected'
         WHEN habit IS NULL THEN 'no_match' ELSE 'candidate' END AS status
  FROM i
),
cand AS (
  SELECT raw_event_id, run_id, received_at, user_id, p_update_id AS update_id, local_date AS date, habit_id, value
  FROM s WHERE status = 'candidate'
),
daily AS (
  SELECT date, value, habit_id, user_id, update_id FROM cand
  QUALIFY row_number() OVER (PARTITION BY user_id, date, habit_id ORDER BY update_id DESC, value DESC) = 1
)
"""

# Stored facts, one row per key: greatest update_id (NULL lowest), then greatest value.
CURRENT_FACTS_CTE = r"""
cf AS (
  SELECT date, value, habit_id, user_id, update_id FROM habits_logs
  QUALIFY row_number() OVER (PARTITION BY user_id, date, habit_id
                             ORDER BY update_id DESC NULLS LAST, value DESC) = 1
)
"""

# Month groups of the stored facts joined to the dimension, scored exactly on hundredths.
SCORES_CTE = CURRENT_FACTS_CTE + r""",
g AS (
  SELECT cf.user_id, strftime(cf.date, '%Y%m') AS month_date, cf.habit_id, h.name, h.monthly_target,
         sum(cf.value) AS s, count(*) AS n
  FROM cf JOIN habits h ON h.habit_id = cf.habit_id
  GROUP BY ALL
),
gc AS (
  SELECT *, CAST(round(s * 100) AS BIGINT) AS s_cents,
         CASE WHEN name = 'dormir' THEN n ELSE 1 END AS divisor
  FROM g
),
sc AS (
  SELECT *,
    sign(s_cents) * ((abs(s_cents) * 2 + n) // (2 * n)) AS mean_cents,
    CASE WHEN monthly_target IS NOT NULL AND monthly_target <> 0 THEN
      sign(s_cents) * sign(monthly_target) * ((abs(s_cents) * 200 + abs(divisor * monthly_target))
                                              // (2 * abs(divisor * monthly_target))) END AS ratio_cents
  FROM gc
),
scored AS (
  SELECT user_id, month_date, habit_id, name, n,
    CAST(CASE WHEN name = 'dormir' THEN CAST(mean_cents AS DECIMAL(38,0)) / 100 ELSE s END AS DECIMAL(18,2)) AS final_value,
    CAST(monthly_target AS DECIMAL(18,2)) AS target_value,
    CASE WHEN monthly_target = 0 THEN 'zero_target'
         WHEN abs(ratio_cents) >= 100000 THEN 'ratio_out_of_range' END AS reason,
    CAST(CAST(ratio_cents AS DECIMAL(38,0)) / 100 AS DECIMAL(5,2)) AS ratio
  FROM sc
)
"""

MESSAGE_FIELDS_SQL = "WITH " + INTERPRETED_CTE + r"""
SELECT raw_event_id, user_id, message_id, p_update_id AS update_id, sent_at, text FROM s WHERE text IS NOT NULL
"""

CLASSIFY_MESSAGES_SQL = "WITH " + INTERPRETED_CTE + r"""
SELECT raw_event_id, habit FROM s WHERE text IS NOT NULL
"""

SLEEP_VALUES_SQL = "WITH " + INTERPRETED_CTE + r"""
SELECT raw_event_id, token, outcome, number FROM s WHERE habit = 'dormir'
"""

INTERPRETED_FACTS_SQL = "WITH " + INTERPRETED_CTE + r"""
SELECT raw_event_id, user_id, update_id, date, habit_id, value FROM cand
"""

DAILY_FACTS_SQL = "WITH " + INTERPRETED_CTE + r"""
SELECT date, value, habit_id, user_id, update_id FROM daily
"""

REJECTED_ROWS_SQL = "WITH " + INTERPRETED_CTE + r"""
SELECT raw_event_id, user_id, p_update_id AS update_id, reason FROM s WHERE status = 'rejected'
"""

UPDATE_OUTCOMES_SQL = "WITH " + INTERPRETED_CTE + r"""
SELECT c.raw_event_id, CASE WHEN c.update_id = d.update_id THEN 'fact' ELSE 'superseded' END AS outcome,
       CAST(NULL AS VARCHAR) AS reason
FROM cand c JOIN daily d ON d.user_id = c.user_id AND d.date = c.date AND d.habit_id = c.habit_id
UNION ALL
SELECT raw_event_id, CASE WHEN status = 'rejected' THEN 'rejected' ELSE 'filtered' END,
       CASE WHEN status = 'rejected' THEN reason ELSE status END
FROM s WHERE status <> 'candidate'
"""

UNMATCHED_TEXTS_SQL = "WITH " + INTERPRETED_CTE + r"""
SELECT text, count(*) AS messages, count(DISTINCT user_id) AS users FROM s WHERE status = 'no_match' GROUP BY text
"""

LATE_ARRIVALS_SQL = "WITH " + INTERPRETED_CTE + r"""
SELECT local_date, count(*) AS messages,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(sent_at)) / 3600000000.0 > 24) AS late_messages,
       max((epoch_us(received_at) - epoch_us(sent_at)) / 3600000000.0) AS max_delay_hours
FROM s WHERE text IS NOT NULL AND sent_at IS NOT NULL GROUP BY local_date
"""

CURRENT_FACTS_SQL = "WITH " + CURRENT_FACTS_CTE + r"""
SELECT date, value, habit_id, user_id, update_id FROM cf
"""

MONTH_TO_DATE_SQL = "WITH " + CURRENT_FACTS_CTE + r"""
SELECT '202602' AS month_date, habit_id, CAST(sum(value) AS DECIMAL(18,2)) AS mtd_value, user_id
FROM cf WHERE strftime(date, '%Y%m') = '202602' GROUP BY user_id, habit_id
"""

MONTHLY_FINAL_VALUES_SQL = "WITH " + SCORES_CTE + r"""
SELECT user_id, month_date, habit_id, final_value, n AS logged_days FROM scored WHERE month_date = '202602'
"""

MONTHLY_COMPLIANCE_SQL = "WITH " + SCORES_CTE + r"""
SELECT user_id, month_date, habit_id, final_value, target_value, ratio AS compliance_ratio
FROM scored WHERE month_date = '202602' AND reason IS NULL
"""

COMPLIANCE_REJECTS_SQL = "WITH " + SCORES_CTE + r"""
SELECT user_id, month_date, habit_id, reason FROM scored WHERE month_date = '202602' AND reason IS NOT NULL
"""

# Year to date for 202602: exact mean of stored ratios, and the month's ratio (else 0).
YEAR_TO_DATE_CTE = r"""
y AS (
  SELECT mr.user_id, h.name, mr.month_date, mr.compliance_ratio
  FROM monthly_report mr JOIN habits h ON h.habit_id = mr.habit_id
  WHERE mr.month_date BETWEEN '202601' AND '202602'
),
ya AS (
  SELECT user_id, name,
         sum(CAST(round(compliance_ratio * 100) AS BIGINT)) AS c, count(compliance_ratio) AS k,
         max(CASE WHEN month_date = '202602' THEN compliance_ratio ELSE 0 END) AS current_ratio
  FROM y GROUP BY user_id, name
),
ytd AS (
  SELECT user_id, name,
    CASE WHEN k > 0 THEN CAST(CAST(sign(c) * ((abs(c) * 2 + k) // (2 * k)) AS DECIMAL(38,0)) / 100 AS DECIMAL(5,2))
         END AS ytd_ratio,
    CAST(current_ratio AS DECIMAL(5,2)) AS current_ratio
  FROM ya
)
"""

YEAR_TO_DATE_SQL = "WITH " + YEAR_TO_DATE_CTE + r"""
SELECT user_id, name, ytd_ratio, current_ratio FROM ytd
"""

CHART_METRICS_SQL = "WITH " + YEAR_TO_DATE_CTE + r"""
SELECT user_id, name,
  replace(replace(replace(replace(replace(upper(left(name, 1)) || lower(substr(name, 2)),
    '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') AS display_name,
  regexp_replace(CAST(coalesce(ytd_ratio, 0) AS VARCHAR), '0$', '') || '%' AS year_label,
  regexp_replace(CAST(coalesce(current_ratio, 0) AS VARCHAR), '0$', '') || '%' AS month_label,
  CAST(greatest(trunc(coalesce(CAST(ytd_ratio AS DOUBLE), 0.0) / 100.0 * 100.0), 1) AS INTEGER) AS year_height,
  CAST(greatest(trunc(coalesce(CAST(current_ratio AS DOUBLE), 0.0) / 100.0 * 100.0), 1) AS INTEGER) AS month_height
FROM ytd
"""

DAILY_ACTIVITY_SQL = "WITH " + CURRENT_FACTS_CTE + r"""
SELECT date, habit_id, count(DISTINCT user_id) AS active_users, count(*) AS logged,
       count(*) FILTER (WHERE value > 0) AS done, CAST(sum(value) AS DECIMAL(18,2)) AS total_value
FROM cf GROUP BY date, habit_id
"""

PROGRESS_DRIFT_SQL = "WITH " + CURRENT_FACTS_CTE + r""",
st AS (SELECT user_id, month_date, habit_id, max(mtd_value) AS stored FROM monthly_progress GROUP BY ALL),
rc AS (SELECT user_id, strftime(date, '%Y%m') AS month_date, habit_id, sum(value) AS recomputed FROM cf GROUP BY ALL),
j AS (
  SELECT coalesce(st.user_id, rc.user_id) AS user_id, coalesce(st.month_date, rc.month_date) AS month_date,
         coalesce(st.habit_id, rc.habit_id) AS habit_id, st.stored, rc.recomputed
  FROM st FULL OUTER JOIN rc ON st.user_id = rc.user_id AND st.month_date = rc.month_date AND st.habit_id = rc.habit_id
)
SELECT user_id, month_date, habit_id, CAST(stored AS DECIMAL(18,2)) AS stored,
       CAST(recomputed AS DECIMAL(18,2)) AS recomputed,
       CASE WHEN stored IS NULL THEN 'missing' WHEN recomputed IS NULL THEN 'stale' ELSE 'different' END AS status
FROM j WHERE stored IS NULL OR recomputed IS NULL OR stored <> recomputed
"""

ORPHAN_ROWS_SQL = r"""
SELECT 'habits_logs' AS table_name, habit_id, count(*) AS rows FROM habits_logs
WHERE habit_id IS NULL OR habit_id NOT IN (SELECT habit_id FROM habits WHERE habit_id IS NOT NULL) GROUP BY habit_id
UNION ALL
SELECT 'monthly_progress', habit_id, count(*) FROM monthly_progress
WHERE habit_id IS NULL OR habit_id NOT IN (SELECT habit_id FROM habits WHERE habit_id IS NOT NULL) GROUP BY habit_id
UNION ALL
SELECT 'monthly_report', habit_id, count(*) FROM monthly_report
WHERE habit_id IS NULL OR habit_id NOT IN (SELECT habit_id FROM habits WHERE habit_id IS NOT NULL) GROUP BY habit_id
"""

RECIPIENT_ADDRESSES_SQL = r"""
WITH a AS (SELECT user_id, regexp_replace(email, '^\s+|\s+$', '', 'g') AS address FROM recipients)
SELECT user_id, address,
       coalesce(regexp_full_match(address, '[^@\s]+@[^@\s]+\.[^@\s]+'), false) AS valid
FROM a
"""

MONTHLY_RATIO_PIVOT_SQL = r"""
WITH c AS (
  SELECT mr.user_id, h.name, mr.month_date, max(mr.compliance_ratio) AS ratio
  FROM monthly_report mr JOIN habits h ON h.habit_id = mr.habit_id
  WHERE starts_with(mr.month_date, '2025') GROUP BY ALL
)
SELECT user_id, name,
  max(ratio) FILTER (WHERE substr(month_date, 5, 2) = '01') AS m01,
  max(ratio) FILTER (WHERE substr(month_date, 5, 2) = '02') AS m02,
  max(ratio) FILTER (WHERE substr(month_date, 5, 2) = '03') AS m03,
  max(ratio) FILTER (WHERE substr(month_date, 5, 2) = '04') AS m04,
  max(ratio) FILTER (WHERE substr(month_date, 5, 2) = '05') AS m05,
  max(ratio) FILTER (WHERE substr(month_date, 5, 2) = '06') AS m06,
  max(ratio) FILTER (WHERE substr(month_date, 5, 2) = '07') AS m07,
  max(ratio) FILTER (WHERE substr(month_date, 5, 2) = '08') AS m08,
  max(ratio) FILTER (WHERE substr(month_date, 5, 2) = '09') AS m09,
  max(ratio) FILTER (WHERE substr(month_date, 5, 2) = '10') AS m10,
  max(ratio) FILTER (WHERE substr(month_date, 5, 2) = '11') AS m11,
  max(ratio) FILTER (WHERE substr(month_date, 5, 2) = '12') AS m12,
  count(*) AS months
FROM c GROUP BY user_id, name
"""

TARGET_MONTHS_SQL = r"""
SELECT DISTINCT polled_at AS as_of,
  strftime((polled_at AT TIME ZONE 'America/Argentina/Buenos_Aires') - INTERVAL 6 HOUR, '%Y%m') AS progress_month,
  strftime((polled_at AT TIME ZONE 'UTC') - INTERVAL 5 DAY, '%Y%m') AS close_month
FROM feed_pages
"""

# Feed pages: state per distinct page, and every delivered update.
PAGES_CTE = r"""
p AS (
  SELECT page_id, polled_at, status, body, json_valid(body) AS valid
  FROM (SELECT *, row_number() OVER (PARTITION BY page_id) AS k FROM feed_pages) WHERE k = 1
),
ps AS (
  SELECT *,
    CASE WHEN NOT valid THEN 'not_json'
         WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.ok') <> 'BOOLEAN', true)
              OR NOT CAST(json_extract(body, '$.ok') AS BOOLEAN) THEN 'not_ok'
         WHEN coalesce(json_type(body, '$.result') <> 'ARRAY', true) THEN 'no_result'
         ELSE 'ok' END AS state
  FROM p
),
el AS (
  SELECT page_id, polled_at, unnest(CAST(json_extract(body, '$.result') AS JSON[])) AS u
  FROM ps WHERE state = 'ok'
),
upd AS (
  SELECT page_id, polled_at, u, try_cast(json_extract_string(u, '$.update_id') AS BIGINT) AS update_id,
    CASE WHEN json_type(u, '$.message') = 'OBJECT' THEN 'message'
         WHEN json_extract(u, '$.edited_message') IS NOT NULL THEN 'edited_message' ELSE 'other' END AS kind
  FROM el WHERE json_type(u) = 'OBJECT' AND json_type(u, '$.update_id') IN ('UBIGINT', 'BIGINT')
),
un AS (
  SELECT update_id, kind, page_id, u FROM upd
  QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY polled_at DESC, page_id DESC) = 1
)
"""

RESPONSE_REJECTS_SQL = "WITH " + PAGES_CTE + r"""
SELECT page_id, polled_at, status, state AS reason,
  CASE WHEN valid AND json_type(body, '$.error_code') IN ('UBIGINT', 'BIGINT')
       THEN try_cast(json_extract_string(body, '$.error_code') AS INTEGER) END AS error_code
FROM ps WHERE state <> 'ok'
"""

NEXT_CURSOR_SQL = "WITH " + PAGES_CTE + r"""
SELECT max(update_id) + 1 AS next_cursor, count(*) AS updates FROM un
"""

NON_MESSAGE_UPDATES_SQL = "WITH " + PAGES_CTE + r"""
SELECT update_id, kind, 'no_message' AS reason FROM un
WHERE NOT (kind = 'message' AND json_type(u, '$.message.message_id') IN ('UBIGINT', 'BIGINT', 'VARCHAR'))
"""

FIRST_PER_MESSAGE_CTE = PAGES_CTE + r""",
keyed AS (
  SELECT update_id, coalesce(try_cast(json_extract_string(u, '$.message.chat.id') AS BIGINT), 0) AS user_id,
         json_extract_string(u, '$.message.message_id') AS message_id
  FROM un WHERE kind = 'message' AND json_type(u, '$.message.message_id') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
),
firsts AS (
  SELECT user_id, message_id, min(update_id) AS update_id, count(*) AS copies FROM keyed GROUP BY user_id, message_id
)
"""

FIRST_PER_MESSAGE_SQL = "WITH " + FIRST_PER_MESSAGE_CTE + r"""
SELECT user_id, message_id, update_id, copies FROM firsts
"""

NEW_MESSAGES_SQL = "WITH " + FIRST_PER_MESSAGE_CTE + r"""
SELECT f.user_id, f.message_id, f.update_id FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM raw_events r WHERE r.user_id = f.user_id AND r.message_id = f.message_id)
"""

FEED_HEALTH_SQL = "WITH " + PAGES_CTE + r""",
pd AS (
  SELECT CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS pages,
         count(*) FILTER (WHERE state <> 'ok') AS failed,
         count(*) FILTER (WHERE state = 'ok' AND json_array_length(body, '$.result') = 0) AS empty
  FROM ps GROUP BY ALL
),
ud AS (
  SELECT CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS updates,
         count(DISTINCT update_id) AS distinct_updates
  FROM upd GROUP BY ALL
)
SELECT pd.day, pages, failed, empty, coalesce(updates, 0) AS updates,
       coalesce(distinct_updates, 0) AS distinct_updates,
       coalesce(updates, 0) - coalesce(distinct_updates, 0) AS redelivered
FROM pd LEFT JOIN ud ON ud.day = pd.day
"""

DRAIN_FEED_SQL = "WITH " + PAGES_CTE + r""",
ranked AS (SELECT update_id, row_number() OVER (ORDER BY update_id) AS rk FROM un)
SELECT (rk - 1) // 100 + 1 AS poll, min(update_id) AS first_update_id, max(update_id) AS last_update_id,
       count(*) AS updates, max(update_id) + 1 AS next_cursor
FROM ranked GROUP BY ALL
"""


REJECT_SUMMARY_SQL = "WITH " + INTERPRETED_CTE + r""",
outcomes AS (
  SELECT c.run_id, CASE WHEN c.update_id = d.update_id THEN 'fact' ELSE 'superseded' END AS outcome,
         CAST(NULL AS VARCHAR) AS reason
  FROM cand c JOIN daily d ON d.user_id = c.user_id AND d.date = c.date AND d.habit_id = c.habit_id
  UNION ALL
  SELECT run_id, CASE WHEN status = 'rejected' THEN 'rejected' ELSE 'filtered' END,
         CASE WHEN status = 'rejected' THEN reason ELSE status END
  FROM s WHERE status <> 'candidate'
)
SELECT run_id, outcome, reason, count(*) AS rows FROM outcomes GROUP BY ALL
"""

STALE_MONTHS_SQL = "WITH " + INTERPRETED_CTE + r""",
closed AS (SELECT user_id, month_date, min(created_at) AS closed_at FROM monthly_report GROUP BY ALL)
SELECT c.user_id, cl.month_date, count(*) AS late_facts, max(c.received_at) AS last_received_at,
       max(cl.closed_at) AS closed_at
FROM cand c JOIN closed cl ON cl.user_id = c.user_id AND cl.month_date = strftime(c.date, '%Y%m')
WHERE c.received_at > cl.closed_at
GROUP BY c.user_id, cl.month_date
"""

REPORT_DRIFT_SQL = "WITH " + SCORES_CTE + r""",
rc AS (
  SELECT user_id, month_date, habit_id, final_value, target_value, ratio AS compliance_ratio FROM scored
  WHERE reason IS NULL AND month_date IN (SELECT DISTINCT month_date FROM monthly_report)
),
st AS (
  SELECT DISTINCT user_id, month_date, habit_id, final_value, target_value, compliance_ratio FROM monthly_report
),
j AS (
  SELECT coalesce(st.user_id, rc.user_id) AS user_id, coalesce(st.month_date, rc.month_date) AS month_date,
         coalesce(st.habit_id, rc.habit_id) AS habit_id, st.compliance_ratio AS stored_ratio,
         rc.compliance_ratio AS recomputed_ratio,
         CASE WHEN st.user_id IS NULL THEN 'missing' WHEN rc.user_id IS NULL THEN 'stale'
              WHEN st.final_value IS DISTINCT FROM rc.final_value OR st.target_value IS DISTINCT FROM rc.target_value
                   OR st.compliance_ratio IS DISTINCT FROM rc.compliance_ratio THEN 'different' END AS status
  FROM st FULL OUTER JOIN rc
    ON st.user_id = rc.user_id AND st.month_date = rc.month_date AND st.habit_id = rc.habit_id
)
SELECT user_id, month_date, habit_id, stored_ratio, recomputed_ratio, status FROM j WHERE status IS NOT NULL
"""

DUPLICATE_KEYS_SQL = r"""
WITH k AS (
  SELECT 'raw_events' AS table_name, 'raw_event_id' AS key_name, raw_event_id AS key_value,
         md5(CAST(raw_events AS VARCHAR)) AS whole FROM raw_events WHERE raw_event_id IS NOT NULL
  UNION ALL
  SELECT 'raw_events', 'user_id|message_id', CAST(user_id AS VARCHAR) || '|' || message_id,
         md5(CAST(raw_events AS VARCHAR)) FROM raw_events WHERE user_id IS NOT NULL AND message_id IS NOT NULL
  UNION ALL
  SELECT 'habits', 'habit_id', CAST(habit_id AS VARCHAR), md5(CAST(habits AS VARCHAR)) FROM habits
  WHERE habit_id IS NOT NULL
  UNION ALL
  SELECT 'habits', 'name', name, md5(CAST(habits AS VARCHAR)) FROM habits WHERE name IS NOT NULL
  UNION ALL
  SELECT 'habits_logs', 'user_id|date|habit_id',
         CAST(user_id AS VARCHAR) || '|' || strftime(date, '%Y-%m-%d') || '|' || CAST(habit_id AS VARCHAR),
         md5(CAST(habits_logs AS VARCHAR)) FROM habits_logs
  WHERE user_id IS NOT NULL AND date IS NOT NULL AND habit_id IS NOT NULL
  UNION ALL
  SELECT 'monthly_progress', 'user_id|month_date|habit_id',
         CAST(user_id AS VARCHAR) || '|' || month_date || '|' || CAST(habit_id AS VARCHAR),
         md5(CAST(monthly_progress AS VARCHAR)) FROM monthly_progress
  WHERE user_id IS NOT NULL AND month_date IS NOT NULL AND habit_id IS NOT NULL
  UNION ALL
  SELECT 'monthly_report', 'user_id|month_date|habit_id',
         CAST(user_id AS VARCHAR) || '|' || month_date || '|' || CAST(habit_id AS VARCHAR),
         md5(CAST(monthly_report AS VARCHAR)) FROM monthly_report
  WHERE user_id IS NOT NULL AND month_date IS NOT NULL AND habit_id IS NOT NULL
)
SELECT table_name, key_name, key_value, count(*) AS rows, count(DISTINCT whole) AS distinct_rows
FROM k GROUP BY ALL HAVING count(*) > 1
"""

DOMAIN_VIOLATIONS_SQL = r"""
WITH v AS (
  SELECT 'raw_events' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE raw_event_id IS NULL) AS violations
  FROM raw_events
  UNION ALL SELECT 'raw_events', 'long_data_source', count(*) FILTER (WHERE length(data_source) > 50) FROM raw_events
  UNION ALL SELECT 'raw_events', 'long_message_id', count(*) FILTER (WHERE length(message_id) > 100) FROM raw_events
  UNION ALL SELECT 'raw_events', 'long_run_id', count(*) FILTER (WHERE length(run_id) > 255) FROM raw_events
  UNION ALL SELECT 'habits', 'null_key', count(*) FILTER (WHERE habit_id IS NULL) FROM habits
  UNION ALL SELECT 'habits', 'long_name', count(*) FILTER (WHERE length(name) > 50) FROM habits
  UNION ALL SELECT 'habits', 'long_unit', count(*) FILTER (WHERE length(unit) > 50) FROM habits
  UNION ALL SELECT 'habits_logs', 'null_key',
    count(*) FILTER (WHERE user_id IS NULL OR date IS NULL OR habit_id IS NULL) FROM habits_logs
  UNION ALL SELECT 'habits_logs', 'value_range', count(*) FILTER (WHERE abs(value) > 999.99) FROM habits_logs
  UNION ALL SELECT 'monthly_progress', 'null_key',
    count(*) FILTER (WHERE user_id IS NULL OR month_date IS NULL OR habit_id IS NULL) FROM monthly_progress
  UNION ALL SELECT 'monthly_progress', 'bad_month',
    count(*) FILTER (WHERE month_date IS NULL OR NOT regexp_full_match(month_date, '[0-9]{4}(0[1-9]|1[0-2])'))
    FROM monthly_progress
  UNION ALL SELECT 'monthly_report', 'null_key',
    count(*) FILTER (WHERE user_id IS NULL OR month_date IS NULL OR habit_id IS NULL) FROM monthly_report
  UNION ALL SELECT 'monthly_report', 'ratio_range', count(*) FILTER (WHERE abs(compliance_ratio) > 999.99)
    FROM monthly_report
  UNION ALL SELECT 'monthly_report', 'bad_month',
    count(*) FILTER (WHERE month_date IS NULL OR NOT regexp_full_match(month_date, '[0-9]{4}(0[1-9]|1[0-2])'))
    FROM monthly_report
)
SELECT table_name, rule, violations FROM v WHERE violations > 0
"""


HABIT_STREAKS_SQL = "WITH " + CURRENT_FACTS_CTE + r""",
d AS (
  SELECT user_id, habit_id, date,
         date - CAST(row_number() OVER (PARTITION BY user_id, habit_id ORDER BY date) AS INTEGER) AS island
  FROM cf WHERE value > 0
),
r AS (SELECT user_id, habit_id, island, max(date) AS last, count(*) AS days FROM d GROUP BY ALL)
SELECT user_id, habit_id, max(days) AS longest_streak, CAST(arg_max(days, last) AS BIGINT) AS current_streak,
       max(last) AS last_done, count(*) AS streaks
FROM r GROUP BY user_id, habit_id
"""


WEEKDAY_PROFILE_SQL = "WITH " + CURRENT_FACTS_CTE + r""",
w AS (
  SELECT user_id, habit_id, CAST(isodow(date) AS INTEGER) AS weekday, count(*) AS logged,
         count(*) FILTER (WHERE value > 0) AS done
  FROM cf WHERE date >= DATE '2025-01-01' AND date < DATE '2026-01-01' GROUP BY ALL
)
SELECT user_id, habit_id, weekday, logged, done,
       CAST(CAST((done * 10000 * 2 + logged) // (2 * logged) AS DECIMAL(38,0)) / 100 AS DECIMAL(5,2)) AS done_share
FROM w
"""


def _reading(text: str, prefix: str) -> str:
    """Habit and truncated value read from one text column, as classify/checkmark/sleep rules do."""
    token = f"CASE WHEN contains({text}, ' ') THEN split_part({text}, ' ', 2) END"
    number = (
        f"CASE WHEN regexp_full_match(coalesce({token}, ''), '(?i)[\\t\\n\\x0B\\f\\r ]*[+-]?(nan|inf|infinity)[\\t\\n\\x0B\\f\\r ]*') THEN NULL "
        f"WHEN regexp_full_match(coalesce({token}, ''), '[\\t\\n\\x0B\\f\\r ]*[+-]?(([0-9](_?[0-9])*)?\\.[0-9](_?[0-9])*|[0-9](_?[0-9])*\\.?)([eE][+-]?[0-9](_?[0-9])*)?[\\t\\n\\x0B\\f\\r ]*') "
        f"THEN try_cast(trim(replace({token}, '_', ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS DOUBLE) "
        f"ELSE 0.0 END"
    )
    habit = (f"CASE WHEN contains({text}, 'gym') THEN 'gym' WHEN contains({text}, 'leer') THEN 'leer' "
             f"WHEN contains({text}, 'ingles') THEN 'ingles' WHEN contains({text}, 'dormir') THEN 'dormir' END")
    value = (f"CASE WHEN {habit} IN ('gym', 'leer', 'ingles') THEN CASE WHEN contains({text}, '✅') THEN 1 ELSE 0 END "
             f"WHEN {habit} = 'dormir' AND isfinite({number}) THEN try_cast(trunc({number}) AS BIGINT) END")
    return f"{habit} AS {prefix}habit, CAST({value} AS BIGINT) AS {prefix}value"


IGNORED_EDITS_SQL = "WITH " + INTERPRETED_CTE + ", " + PAGES_CTE + r""",
ed AS (
  SELECT update_id,
         coalesce(try_cast(json_extract_string(u, '$.edited_message.chat.id') AS BIGINT), 0) AS user_id,
         CASE WHEN json_type(u, '$.edited_message.message_id') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
              THEN json_extract_string(u, '$.edited_message.message_id') END AS message_id,
         CASE WHEN json_type(u, '$.edited_message.text') = 'VARCHAR'
              THEN json_extract_string(u, '$.edited_message.text') END AS new_text
  FROM un WHERE kind = 'edited_message'
),
orig AS (
  SELECT user_id, message_id, text AS old_text FROM s WHERE text IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, message_id ORDER BY p_update_id ASC NULLS LAST) = 1
),
rd AS (
  SELECT e.update_id, e.user_id, e.message_id, """ + _reading("o.old_text", "old_") + ", " + _reading("e.new_text", "new_") + r"""
  FROM ed e JOIN orig o ON o.user_id = e.user_id AND o.message_id = e.message_id
  WHERE e.message_id IS NOT NULL AND e.new_text IS NOT NULL
)
SELECT update_id, user_id, message_id, old_habit, old_value, new_habit, new_value FROM rd
WHERE old_habit IS DISTINCT FROM new_habit OR old_value IS DISTINCT FROM new_value
"""
