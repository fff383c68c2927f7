"""Reference SQL for the ten reports, written independently of the DataFrame code.

Each constant is one DuckDB query over a view named ``chat_exports`` with the raw
export layout. The queries keep the original two-aggregates-and-a-join shape for
the recurring-user counts, so they check the join-free DataFrame plans from a
different angle. They are test material: the library never runs them.
"""

# Typed view of the raw export: strict dd-MM-yyyy HH:mm:ss times, plain decimal
# scores and H:M:S durations, with NULL for anything unreadable.
TYPED_CHATS_CTE = r"""
WITH typed AS (
  SELECT
    client_id,
    file_name,
    exported_at,
    chat_end_time AS raw_end,
    room_code,
    room_status AS status,
    CASE WHEN regexp_full_match(chat_end_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
              AND TRY_CAST(substr(chat_end_time, 18, 2) AS INTEGER) < 60
         THEN try_strptime(chat_end_time, '%d-%m-%Y %H:%M:%S') END AS ended_at,
    user_id,
    closed_by,
    user_os,
    chat_channel AS channel,
    CASE WHEN regexp_full_match(csat_triggered_at, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
              AND TRY_CAST(substr(csat_triggered_at, 18, 2) AS INTEGER) < 60
         THEN try_strptime(csat_triggered_at, '%d-%m-%Y %H:%M:%S') END AS csat_triggered_at,
    CASE WHEN regexp_full_match(csat_submitted_at, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
              AND TRY_CAST(substr(csat_submitted_at, 18, 2) AS INTEGER) < 60
         THEN try_strptime(csat_submitted_at, '%d-%m-%Y %H:%M:%S') END AS csat_submitted_at,
    CASE WHEN regexp_full_match(csat_score, '[+-]?(\d+\.?\d*|\.\d+)')
         THEN TRY_CAST(csat_score AS DOUBLE) END AS csat_score,
    main_menu,
    recipe_flow AS flow,
    CASE WHEN len(string_split(first_agent_first_response_time, ':')) >= 3
              AND regexp_full_match(split_part(string_split(first_agent_first_response_time, ':')[1], '.', 1), '-?\d+')
              AND regexp_full_match(split_part(string_split(first_agent_first_response_time, ':')[2], '.', 1), '-?\d+')
              AND regexp_full_match(split_part(string_split(first_agent_first_response_time, ':')[3], '.', 1), '-?\d+')
         THEN TRY_CAST(split_part(string_split(first_agent_first_response_time, ':')[1], '.', 1) AS BIGINT) * 3600
            + TRY_CAST(split_part(string_split(first_agent_first_response_time, ':')[2], '.', 1) AS BIGINT) * 60
            + TRY_CAST(split_part(string_split(first_agent_first_response_time, ':')[3], '.', 1) AS BIGINT)
    END AS first_response_sec,
    CASE WHEN len(string_split(total_agent_response_time, ':')) >= 3
              AND regexp_full_match(split_part(string_split(total_agent_response_time, ':')[1], '.', 1), '-?\d+')
              AND regexp_full_match(split_part(string_split(total_agent_response_time, ':')[2], '.', 1), '-?\d+')
              AND regexp_full_match(split_part(string_split(total_agent_response_time, ':')[3], '.', 1), '-?\d+')
         THEN TRY_CAST(split_part(string_split(total_agent_response_time, ':')[1], '.', 1) AS BIGINT) * 3600
            + TRY_CAST(split_part(string_split(total_agent_response_time, ':')[2], '.', 1) AS BIGINT) * 60
            + TRY_CAST(split_part(string_split(total_agent_response_time, ':')[3], '.', 1) AS BIGINT)
    END AS total_response_sec,
    CASE WHEN len(string_split(average_agent_response_time, ':')) >= 3
              AND regexp_full_match(split_part(string_split(average_agent_response_time, ':')[1], '.', 1), '-?\d+')
              AND regexp_full_match(split_part(string_split(average_agent_response_time, ':')[2], '.', 1), '-?\d+')
              AND regexp_full_match(split_part(string_split(average_agent_response_time, ':')[3], '.', 1), '-?\d+')
         THEN TRY_CAST(split_part(string_split(average_agent_response_time, ':')[1], '.', 1) AS BIGINT) * 3600
            + TRY_CAST(split_part(string_split(average_agent_response_time, ':')[2], '.', 1) AS BIGINT) * 60
            + TRY_CAST(split_part(string_split(average_agent_response_time, ':')[3], '.', 1) AS BIGINT)
    END AS mean_response_sec,
    recipe_id,
    recipe_name,
    closing_comment
  FROM chat_exports
)
"""

MONTHLY_CHAT_SUMMARY_SQL = TYPED_CHATS_CTE + r"""
, base AS (
  SELECT client_id, CAST(month(ended_at) AS INTEGER) AS month, user_id, room_code, closed_by
  FROM typed WHERE status = 'RESOLVED'
), totals AS (
  SELECT client_id, month,
         count(room_code) AS incoming_chats,
         count(DISTINCT user_id) AS unique_users,
         count(room_code) FILTER (WHERE closed_by = 'System') AS closed_by_bot,
         count(room_code) FILTER (WHERE closed_by <> 'System') AS closed_by_agent
  FROM base GROUP BY client_id, month
), repeats AS (
  SELECT client_id, month, count(user_id) AS recurring_users
  FROM (SELECT client_id, month, user_id, count(room_code) AS n FROM base
        GROUP BY client_id, month, user_id) WHERE n > 1
  GROUP BY client_id, month
)
SELECT t.client_id, t.month,
       CAST(t.incoming_chats AS BIGINT) AS incoming_chats,
       CAST(t.unique_users AS BIGINT) AS unique_users,
       CAST(r.recurring_users AS BIGINT) AS recurring_users,
       CAST(t.closed_by_bot AS BIGINT) AS closed_by_bot,
       CAST(t.closed_by_agent AS BIGINT) AS closed_by_agent
FROM totals t LEFT JOIN repeats r ON t.client_id = r.client_id AND t.month = r.month
"""

REPEAT_USERS_SQL = TYPED_CHATS_CTE + r"""
SELECT client_id, month, CAST(count(user_id) AS BIGINT) AS recurring_users
FROM (SELECT client_id, CAST(month(ended_at) AS INTEGER) AS month, user_id, count(room_code) AS n
      FROM typed WHERE status = 'RESOLVED' GROUP BY ALL) WHERE n > 1
GROUP BY client_id, month
"""

HOURLY_CHANNEL_DEVICE_MIX_SQL = TYPED_CHATS_CTE + r"""
SELECT client_id, CAST(hour(ended_at) AS INTEGER) AS hour,
  CAST(count(room_code) AS BIGINT) AS total_chats,
  CAST(count(room_code) FILTER (WHERE channel = 'LIVECHAT') AS BIGINT) AS channel_livechat,
  CAST(count(room_code) FILTER (WHERE channel = 'WHATSAPP') AS BIGINT) AS channel_whatsapp,
  CAST(count(room_code) FILTER (WHERE channel NOT IN ('LIVECHAT', 'WHATSAPP')) AS BIGINT) AS channel_other,
  CAST(count(room_code) FILTER (WHERE starts_with(user_os, 'Androi')) AS BIGINT) AS device_android,
  CAST(count(room_code) FILTER (WHERE starts_with(user_os, 'iO')) AS BIGINT) AS device_ios,
  CAST(count(room_code) FILTER (WHERE starts_with(user_os, 'macO')) AS BIGINT) AS device_macos,
  CAST(count(room_code) FILTER (WHERE starts_with(user_os, 'Window')) AS BIGINT) AS device_windows,
  CAST(count(room_code) FILTER (WHERE NOT (starts_with(user_os, 'Androi') OR starts_with(user_os, 'iO')
      OR starts_with(user_os, 'macO') OR starts_with(user_os, 'Window'))) AS BIGINT) AS device_other
FROM typed WHERE status = 'RESOLVED' AND month(ended_at) = 3
GROUP BY client_id, hour(ended_at)
"""

HOURLY_VOLUME_SQL = TYPED_CHATS_CTE + r"""
SELECT client_id, CAST(hour(ended_at) AS INTEGER) AS hour, CAST(count(room_code) AS BIGINT) AS total_chats
FROM typed WHERE status = 'RESOLVED' AND month(ended_at) = 3
GROUP BY client_id, hour(ended_at)
"""

WEEKDAY_VOLUME_SQL = TYPED_CHATS_CTE + r"""
SELECT client_id, CAST(isodow(ended_at) - 1 AS INTEGER) AS weekday, CAST(count(room_code) AS BIGINT) AS total_chats
FROM typed WHERE status = 'RESOLVED' AND month(ended_at) = 3
GROUP BY client_id, isodow(ended_at)
"""

MONTHLY_CSAT_SQL = TYPED_CHATS_CTE + r"""
, base AS (
  SELECT client_id, CAST(month(csat_triggered_at) AS INTEGER) AS month, user_id, closed_by,
         csat_submitted_at, csat_score
  FROM typed WHERE csat_triggered_at IS NOT NULL
), totals AS (
  SELECT client_id, month,
    count(*) AS total_triggered_csat,
    count(csat_submitted_at) AS total_submitted_csat,
    count(DISTINCT user_id) FILTER (WHERE csat_submitted_at IS NOT NULL) AS unique_user_submitted_csat,
    count(*) FILTER (WHERE csat_submitted_at IS NOT NULL AND closed_by = 'System') AS bot_submitted_csat,
    count(*) FILTER (WHERE csat_submitted_at IS NOT NULL AND closed_by <> 'System') AS agent_submitted_csat,
    round(CAST(avg(csat_score) FILTER (WHERE csat_submitted_at IS NOT NULL) AS DECIMAL(38, 10)), 2) AS avg_score
  FROM base GROUP BY client_id, month
), repeats AS (
  SELECT client_id, month, count(user_id) AS recurring
  FROM (SELECT client_id, month, user_id, count(*) AS n FROM base
        WHERE csat_submitted_at IS NOT NULL GROUP BY ALL) WHERE n > 1
  GROUP BY client_id, month
)
SELECT t.client_id, t.month,
  CAST(total_triggered_csat AS BIGINT) AS total_triggered_csat,
  CAST(total_submitted_csat AS BIGINT) AS total_submitted_csat,
  CAST(unique_user_submitted_csat AS BIGINT) AS unique_user_submitted_csat,
  CAST(bot_submitted_csat AS BIGINT) AS bot_submitted_csat,
  CAST(agent_submitted_csat AS BIGINT) AS agent_submitted_csat,
  CAST(avg_score AS DOUBLE) AS avg_csat_score,
  CAST(r.recurring AS BIGINT) AS recurring_user_submitted_csat
FROM totals t LEFT JOIN repeats r ON t.client_id = r.client_id AND t.month = r.month
"""

MONTHLY_MENU_USAGE_SQL = TYPED_CHATS_CTE + r"""
SELECT client_id, CAST(month(ended_at) AS INTEGER) AS month, main_menu,
       CAST(count(room_code) AS BIGINT) AS main_menu_chat_counts
FROM typed WHERE status = 'RESOLVED' AND main_menu IS NOT NULL
GROUP BY client_id, month(ended_at), main_menu
"""

BOT_DROP_POINTS_SQL = TYPED_CHATS_CTE + r"""
SELECT client_id, CASE WHEN flow IS NOT NULL THEN string_split(flow, '->')[-1] END AS drops_at,
       CAST(count(room_code) AS BIGINT) AS total_chats
FROM typed WHERE closed_by = 'System' AND month(ended_at) = 3
GROUP BY ALL
"""

MONTHLY_AGENT_RESPONSE_SQL = TYPED_CHATS_CTE + r"""
SELECT client_id, CAST(month(ended_at) AS INTEGER) AS month,
  CAST(round(CAST(avg(first_response_sec) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS avg_FirstAgentFirstResponseTime_sec,
  CAST(round(CAST(avg(total_response_sec) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS avg_TotalAgentResponseTime_sec,
  CAST(round(CAST(avg(mean_response_sec) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS AverageAgentResponseTime_sec
FROM typed WHERE status = 'RESOLVED' AND closed_by NOT IN ('System', 'Dina')
GROUP BY client_id, month(ended_at)
"""

MONTHLY_RECIPE_USAGE_SQL = TYPED_CHATS_CTE + r"""
SELECT client_id, CAST(month(ended_at) AS INTEGER) AS month, recipe_name AS RecipeName,
       CAST(count(room_code) AS BIGINT) AS total_chats
FROM typed WHERE status = 'RESOLVED'
GROUP BY client_id, month(ended_at), recipe_name
"""

BOT_CLOSURE_REASONS_SQL = TYPED_CHATS_CTE + r"""
SELECT client_id, closing_comment, CAST(count(room_code) AS BIGINT) AS total_chats
FROM typed WHERE status = 'RESOLVED' AND closed_by = 'System' AND month(ended_at) = 3
GROUP BY client_id, closing_comment
"""

# Report name -> reference SQL (report month 3 for the month-scoped ones).
REPORT_SQL = {
    "monthly_chat_summary": MONTHLY_CHAT_SUMMARY_SQL,
    "hourly_channel_device_mix": HOURLY_CHANNEL_DEVICE_MIX_SQL,
    "hourly_volume": HOURLY_VOLUME_SQL,
    "weekday_volume": WEEKDAY_VOLUME_SQL,
    "monthly_csat": MONTHLY_CSAT_SQL,
    "monthly_menu_usage": MONTHLY_MENU_USAGE_SQL,
    "bot_drop_points": BOT_DROP_POINTS_SQL,
    "monthly_agent_response": MONTHLY_AGENT_RESPONSE_SQL,
    "monthly_recipe_usage": MONTHLY_RECIPE_USAGE_SQL,
    "bot_closure_reasons": BOT_CLOSURE_REASONS_SQL,
    "repeat_users": REPEAT_USERS_SQL,
}
