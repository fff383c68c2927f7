"""Reference SQL (DuckDB) for the value lookups, load counts and month settling."""

from chatlens.operators.reports_sql import TYPED_CHATS_CTE

_TS = r"""CASE WHEN regexp_full_match(raw, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
     AND TRY_CAST(substr(raw, 18, 2) AS INTEGER) < 60 THEN try_strptime(raw, '%d-%m-%Y %H:%M:%S') END"""

_DUR = r"""CASE WHEN len(string_split(raw, ':')) >= 3
      AND regexp_full_match(split_part(string_split(raw, ':')[1], '.', 1), '-?\d+')
      AND regexp_full_match(split_part(string_split(raw, ':')[2], '.', 1), '-?\d+')
      AND regexp_full_match(split_part(string_split(raw, ':')[3], '.', 1), '-?\d+')
 THEN TRY_CAST(split_part(string_split(raw, ':')[1], '.', 1) AS BIGINT) * 3600
    + TRY_CAST(split_part(string_split(raw, ':')[2], '.', 1) AS BIGINT) * 60
    + TRY_CAST(split_part(string_split(raw, ':')[3], '.', 1) AS BIGINT) END"""

PARSE_TIMESTAMP_SQL = f"""
SELECT raw, {_TS} AS parsed FROM (
  SELECT chat_end_time AS raw FROM chat_exports UNION
  SELECT csat_triggered_at FROM chat_exports UNION
  SELECT csat_submitted_at FROM chat_exports) WHERE raw IS NOT NULL
"""

DURATION_SECONDS_SQL = f"""
SELECT raw, {_DUR} AS seconds FROM (
  SELECT first_agent_first_response_time AS raw FROM chat_exports UNION
  SELECT total_agent_response_time FROM chat_exports UNION
  SELECT average_agent_response_time FROM chat_exports) WHERE raw IS NOT NULL
"""

DEVICE_FAMILY_SQL = """
SELECT DISTINCT user_os,
  CASE WHEN starts_with(user_os, 'Androi') THEN 'Android' WHEN starts_with(user_os, 'iO') THEN 'iOS'
       WHEN starts_with(user_os, 'macO') THEN 'macOS' WHEN starts_with(user_os, 'Window') THEN 'Windows'
       ELSE 'other' END AS device_family
FROM chat_exports WHERE user_os IS NOT NULL
"""

CHANNEL_CLASS_SQL = """
SELECT DISTINCT chat_channel,
  CASE WHEN chat_channel = 'LIVECHAT' THEN 'livechat' WHEN chat_channel = 'WHATSAPP' THEN 'whatsapp'
       ELSE 'other' END AS channel_class
FROM chat_exports WHERE chat_channel IS NOT NULL
"""

FLOW_LAST_STEP_SQL = """
SELECT DISTINCT recipe_flow, string_split(recipe_flow, '->')[-1] AS last_step,
       CAST(len(string_split(recipe_flow, '->')) AS INTEGER) AS step_count
FROM chat_exports WHERE recipe_flow IS NOT NULL
"""

DEFAULT_REPORT_MONTH_SQL = """
SELECT request_id, report_month, report_month BETWEEN 1 AND 12 AS valid FROM (
  SELECT request_id,
         CAST(coalesce(last_month, month(date_trunc('month', requested_at) - INTERVAL 1 MONTH)) AS INTEGER)
           AS report_month
  FROM report_requests)
"""

LOADED_ROW_COUNT_SQL = """
SELECT client_id, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(count(DISTINCT file_name) AS BIGINT) AS files_loaded
FROM chat_exports GROUP BY client_id
"""

SCHEDULED_REPORT_RUNS_SQL = """
WITH req AS (
  SELECT r.*, CAST(coalesce(last_month, month(date_trunc('month', requested_at) - INTERVAL 1 MONTH)) AS INTEGER) AS m,
         a.client_id AS known
  FROM report_requests r LEFT JOIN (SELECT DISTINCT client_id FROM accounts) a ON r.client_id = a.client_id
), checked AS (
  SELECT *, CASE WHEN client_id IS NULL OR client_id = '' THEN 'empty client'
                 WHEN contains(client_id, '..') THEN 'bad client path'
                 WHEN known IS NULL THEN 'unknown client'
                 WHEN m NOT BETWEEN 1 AND 12 THEN 'bad month' END AS reason
  FROM req
)
SELECT request_id, c.client_id, m AS report_month, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN CAST(coalesce(l.n, 0) AS BIGINT) END AS rows_loaded
FROM checked c LEFT JOIN (SELECT client_id, count(*) AS n FROM chat_exports GROUP BY client_id) l
  ON c.client_id = l.client_id
"""

ALL_MONTHS_HOURLY_VOLUME_SQL = TYPED_CHATS_CTE + """
SELECT client_id, CAST(month(ended_at) AS INTEGER) AS report_month, CAST(hour(ended_at) AS INTEGER) AS hour,
       CAST(count(room_code) AS BIGINT) AS total_chats
FROM typed WHERE status = 'RESOLVED' AND ended_at IS NOT NULL
GROUP BY ALL
"""

PEAK_HOUR_SQL = "WITH h AS (" + ALL_MONTHS_HOURLY_VOLUME_SQL + """)
SELECT client_id, report_month, peak_hour, peak_chats, month_chats, peak_chats / month_chats AS peak_share FROM (
  SELECT client_id, report_month,
         CAST(arg_max(hour, total_chats * 100 - hour) AS INTEGER) AS peak_hour,
         CAST(max(total_chats) AS BIGINT) AS peak_chats,
         CAST(sum(total_chats) AS BIGINT) AS month_chats
  FROM h GROUP BY client_id, report_month) WHERE month_chats > 0
"""

REPORT_PREVIEW_SQL = TYPED_CHATS_CTE + """
SELECT client_id, hour, total_chats FROM (
  SELECT client_id, CAST(hour(ended_at) AS INTEGER) AS hour, CAST(count(room_code) AS BIGINT) AS total_chats,
         row_number() OVER (PARTITION BY client_id ORDER BY hour(ended_at)) AS rn
  FROM typed WHERE status = 'RESOLVED' AND month(ended_at) = 3
  GROUP BY client_id, hour(ended_at)) WHERE rn <= 10
"""
