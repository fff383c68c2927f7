"""Reference SQL (DuckDB) for the activity, script, comment, trend, agent and
survey views. Each query states the result directly, often with joins or windows
the DataFrame plans avoid, so the two check each other."""

from chatlens.operators.reports_sql import TYPED_CHATS_CTE

_T = TYPED_CHATS_CTE

USER_ACTIVITY_PROFILE_SQL = _T + """
SELECT client_id, user_id, CAST(count(room_code) AS BIGINT) AS chats,
       CAST(count(room_code) FILTER (WHERE status = 'RESOLVED') AS BIGINT) AS resolved_chats,
       min(ended_at) AS first_end, max(ended_at) AS last_end,
       coalesce(list_sort(list(DISTINCT channel) FILTER (WHERE channel IS NOT NULL)), []) AS channels,
       CAST(count(DISTINCT year(ended_at) * 12 + month(ended_at)) AS BIGINT) AS active_months
FROM typed WHERE user_id IS NOT NULL GROUP BY client_id, user_id
"""

MONTHLY_USER_RETENTION_SQL = _T + """
, act AS (SELECT DISTINCT client_id, user_id, CAST(date_trunc('month', ended_at) AS DATE) AS m FROM typed
          WHERE status = 'RESOLVED' AND user_id IS NOT NULL AND room_code IS NOT NULL AND ended_at IS NOT NULL),
coh AS (SELECT client_id, user_id, min(m) AS cohort FROM act GROUP BY ALL),
sizes AS (SELECT client_id, cohort, count(*) AS cohort_users FROM coh GROUP BY ALL)
SELECT a.client_id, c.cohort, CAST(date_diff('month', c.cohort, a.m) AS INTEGER) AS months_after,
       CAST(s.cohort_users AS BIGINT) AS cohort_users, CAST(count(*) AS BIGINT) AS active_users
FROM act a JOIN coh c USING (client_id, user_id) JOIN sizes s ON s.client_id = a.client_id AND s.cohort = c.cohort
GROUP BY a.client_id, c.cohort, a.m, s.cohort_users
"""

USER_CHAT_SESSIONS_SQL = TYPED_CHATS_CTE.replace("FROM chat_exports", "FROM (SELECT DISTINCT * FROM chat_exports)") + """
, k AS (SELECT client_id, user_id, room_code, ended_at FROM typed
        WHERE user_id IS NOT NULL AND room_code IS NOT NULL AND ended_at IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ended_at) OVER w IS NULL OR date_diff('second', lag(ended_at) OVER w, ended_at) > 1800
                     THEN 1 ELSE 0 END AS new
      FROM k WINDOW w AS (PARTITION BY client_id, user_id ORDER BY ended_at)),
s AS (SELECT *, sum(new) OVER (PARTITION BY client_id, user_id ORDER BY ended_at
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT client_id, user_id, min(ended_at) AS session_start, max(ended_at) AS session_end,
       CAST(count(*) AS BIGINT) AS chats, CAST(count(DISTINCT room_code) AS BIGINT) AS distinct_rooms
FROM s GROUP BY client_id, user_id, sid
"""

REPEAT_CONTACT_RATE_SQL = _T + """
, cand AS (SELECT DISTINCT client_id, user_id, room_code, ended_at FROM typed
           WHERE user_id IS NOT NULL AND room_code IS NOT NULL AND ended_at IS NOT NULL),
res AS (SELECT DISTINCT client_id, user_id, room_code, ended_at FROM typed
        WHERE status = 'RESOLVED' AND user_id IS NOT NULL AND room_code IS NOT NULL AND ended_at IS NOT NULL),
flag AS (SELECT r.*, EXISTS (SELECT 1 FROM cand c WHERE c.client_id = r.client_id AND c.user_id = r.user_id
                             AND c.room_code <> r.room_code AND c.ended_at > r.ended_at
                             AND c.ended_at <= r.ended_at + INTERVAL 24 HOUR) AS repeated FROM res r)
SELECT client_id, CAST(year(ended_at) AS INTEGER) AS year, CAST(month(ended_at) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS resolved_chats, CAST(count(*) FILTER (WHERE repeated) AS BIGINT) AS repeated,
       count(*) FILTER (WHERE repeated) / count(*) AS repeat_rate
FROM flag GROUP BY ALL
"""

FLOW_STEP_TRANSITIONS_SQL = _T + """
, s AS (SELECT client_id, recipe_name, list_transform(string_split(flow, '->'), lambda x: trim(x, ' ')) AS steps,
               row_number() OVER () AS rid
        FROM typed WHERE flow IS NOT NULL),
p AS (SELECT client_id, recipe_name, rid, steps[i] AS from_step, steps[i + 1] AS to_step
      FROM s, range(1, len(steps)) t(i))
SELECT client_id, recipe_name, from_step, to_step, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT rid) AS BIGINT) AS chats
FROM p GROUP BY ALL
"""

FLOW_DEPTH_FUNNEL_SQL = _T + """
, d AS (SELECT client_id, recipe_name, len(string_split(flow, '->')) AS depth FROM typed
        WHERE closed_by = 'System' AND flow IS NOT NULL),
g AS (SELECT client_id, recipe_name, max(depth) AS mx FROM d GROUP BY ALL),
lv AS (SELECT client_id, recipe_name, x AS depth FROM g, range(1, mx + 1) t(x))
SELECT lv.client_id, lv.recipe_name, CAST(lv.depth AS INTEGER) AS depth,
       CAST(count(d.depth) FILTER (WHERE d.depth >= lv.depth) AS BIGINT) AS reached,
       CAST(count(d.depth) FILTER (WHERE d.depth = lv.depth) AS BIGINT) AS stopped
FROM lv JOIN d ON lv.client_id = d.client_id AND lv.recipe_name IS NOT DISTINCT FROM d.recipe_name
GROUP BY lv.client_id, lv.recipe_name, lv.depth
"""

TOP_CLOSING_COMMENTS_SQL = _T + """
SELECT client_id, CAST(rank AS INTEGER) AS rank, closing_comment, total_chats FROM (
  SELECT client_id, closing_comment, CAST(count(room_code) AS BIGINT) AS total_chats,
         row_number() OVER (PARTITION BY client_id ORDER BY count(room_code) DESC, closing_comment ASC) AS rank
  FROM typed WHERE status = 'RESOLVED' AND closed_by = 'System' AND month(ended_at) = 3
       AND closing_comment IS NOT NULL
  GROUP BY client_id, closing_comment) WHERE rank <= 5
"""

APPROX_FREQUENT_COMMENTS_SQL = _T + """
SELECT client_id, closing_comment, est_count, kept_rows FROM (
  SELECT client_id, closing_comment, CAST(count(*) AS BIGINT) AS est_count,
         CAST(sum(count(*)) OVER (PARTITION BY client_id) AS BIGINT) AS kept_rows
  FROM typed WHERE closed_by = 'System' AND closing_comment IS NOT NULL GROUP BY client_id, closing_comment)
WHERE est_count >= 0.01 * kept_rows
"""

YEAR_MONTH_CHAT_SUMMARY_SQL = _T + """
, base AS (SELECT client_id, CAST(year(ended_at) AS INTEGER) AS year, CAST(month(ended_at) AS INTEGER) AS month,
                  user_id, room_code, closed_by FROM typed WHERE status = 'RESOLVED'),
totals AS (SELECT client_id, year, month, count(room_code) AS incoming_chats, count(DISTINCT user_id) AS unique_users,
                  count(room_code) FILTER (WHERE closed_by = 'System') AS closed_by_bot,
                  count(room_code) FILTER (WHERE closed_by <> 'System') AS closed_by_agent
           FROM base GROUP BY ALL),
rep AS (SELECT client_id, year, month, count(user_id) AS recurring_users FROM (
          SELECT client_id, year, month, user_id, count(room_code) AS n FROM base GROUP BY ALL) WHERE n > 1 GROUP BY ALL)
SELECT t.client_id, t.year, t.month, CAST(incoming_chats AS BIGINT) AS incoming_chats,
       CAST(unique_users AS BIGINT) AS unique_users, CAST(r.recurring_users AS BIGINT) AS recurring_users,
       CAST(closed_by_bot AS BIGINT) AS closed_by_bot, CAST(closed_by_agent AS BIGINT) AS closed_by_agent
FROM totals t LEFT JOIN rep r ON t.client_id = r.client_id AND t.year = r.year AND t.month = r.month
"""

SIX_MONTH_WINDOW_SUMMARY_SQL = _T + """
, k AS (SELECT client_id, user_id, room_code, CAST(date_trunc('month', ended_at) AS DATE) AS m FROM typed
        WHERE status = 'RESOLVED' AND ended_at IS NOT NULL),
span AS (SELECT client_id, min(m) AS lo, max(m) AS hi FROM k GROUP BY ALL),
cal AS (SELECT client_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM span)
SELECT cal.client_id, cal.m AS month_start,
  CAST((SELECT count(room_code) FROM k WHERE k.client_id = cal.client_id AND k.m = cal.m) AS BIGINT) AS month_chats,
  CAST((SELECT count(room_code) FROM k WHERE k.client_id = cal.client_id AND k.m > cal.m - INTERVAL 6 MONTH
        AND k.m <= cal.m) AS BIGINT) AS window_chats,
  CAST((SELECT count(DISTINCT user_id) FROM k WHERE k.client_id = cal.client_id AND k.m > cal.m - INTERVAL 6 MONTH
        AND k.m <= cal.m) AS BIGINT) AS window_users
FROM cal
"""

MONTHLY_TREND_SQL = "WITH ym AS (" + YEAR_MONTH_CHAT_SUMMARY_SQL + """)
SELECT c.client_id, c.year, c.month, c.incoming_chats, c.unique_users, p.incoming_chats AS prev_chats,
       p.unique_users AS prev_users, c.incoming_chats - p.incoming_chats AS chat_change,
       CASE WHEN p.incoming_chats <> 0 THEN (c.incoming_chats - p.incoming_chats) / p.incoming_chats * 100 END
         AS chat_change_pct
FROM ym c LEFT JOIN ym p ON c.client_id = p.client_id AND p.year * 12 + p.month + 1 = c.year * 12 + c.month
WHERE c.year IS NOT NULL
"""

DAILY_VOLUME_ANOMALIES_SQL = _T + """
, d AS (SELECT client_id, CAST(ended_at AS DATE) AS day, count(*) AS n FROM typed
        WHERE status = 'RESOLVED' AND room_code IS NOT NULL AND ended_at IS NOT NULL GROUP BY ALL),
span AS (SELECT client_id, min(day) AS lo, max(day) AS hi FROM d GROUP BY ALL),
cal AS (SELECT client_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
f AS (SELECT cal.client_id, cal.day, coalesce(d.n, 0) AS chats FROM cal LEFT JOIN d USING (client_id, day)),
w AS (SELECT *, count(*) OVER p AS cnt, avg(chats) OVER p AS baseline_mean, stddev_pop(chats) OVER p AS baseline_sd
      FROM f WINDOW p AS (PARTITION BY client_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT client_id, day, CAST(chats AS BIGINT) AS chats, baseline_mean, baseline_sd,
       (chats - baseline_mean) / baseline_sd AS z
FROM w WHERE cnt = 28 AND baseline_sd > 0 AND abs((chats - baseline_mean) / baseline_sd) >= 3
"""

INDUSTRY_MONTHLY_VOLUME_SQL = _T + """
SELECT a.industry, a.active, CAST(year(ended_at) AS INTEGER) AS year, CAST(month(ended_at) AS INTEGER) AS month,
       CAST(count(DISTINCT t.client_id) AS BIGINT) AS clients, CAST(count(room_code) AS BIGINT) AS chats,
       CAST(count(DISTINCT (t.client_id, user_id)) FILTER (WHERE user_id IS NOT NULL) AS BIGINT) AS users
FROM typed t LEFT JOIN accounts a ON t.client_id = a.client_id
WHERE status = 'RESOLVED' AND ended_at IS NOT NULL
GROUP BY a.industry, a.active, year(ended_at), month(ended_at)
"""

_AGENT = "status = 'RESOLVED' AND closed_by IS NOT NULL AND closed_by NOT IN ('System', 'Dina')"

AGENT_HOURLY_LOAD_SQL = _T + f"""
SELECT client_id, CAST(month(ended_at) AS INTEGER) AS month, CAST(hour(ended_at) AS INTEGER) AS hour,
       CAST(count(room_code) AS BIGINT) AS chats, CAST(count(DISTINCT closed_by) AS BIGINT) AS agents,
       count(room_code) / count(DISTINCT closed_by) AS chats_per_agent
FROM typed WHERE {_AGENT} AND ended_at IS NOT NULL GROUP BY ALL
"""

FIRST_RESPONSE_SLA_SQL = _T + f"""
SELECT client_id, CAST(month(ended_at) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS measured,
       CAST(count(*) FILTER (WHERE first_response_sec > 60) AS BIGINT) AS breaches,
       count(*) FILTER (WHERE first_response_sec > 60) / count(*) AS breach_rate
FROM typed WHERE {_AGENT} AND first_response_sec IS NOT NULL GROUP BY ALL
"""

AGENT_SCORECARD_SQL = _T + f"""
SELECT client_id, closed_by AS agent, CAST(month(ended_at) AS INTEGER) AS month,
       CAST(count(room_code) AS BIGINT) AS chats, avg(first_response_sec) AS mean_first_response_sec,
       CAST(count(*) FILTER (WHERE csat_submitted_at IS NOT NULL) AS BIGINT) AS surveys,
       avg(csat_score) FILTER (WHERE csat_submitted_at IS NOT NULL) AS mean_csat
FROM typed WHERE {_AGENT} GROUP BY ALL
"""

CSAT_BY_RECIPE_SQL = _T + """
SELECT client_id, recipe_name, CAST(month(csat_triggered_at) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS triggered,
       CAST(count(*) FILTER (WHERE csat_submitted_at IS NOT NULL) AS BIGINT) AS submitted,
       CAST(round(CAST(avg(csat_score) FILTER (WHERE csat_submitted_at IS NOT NULL) AS DECIMAL(38, 10)), 2) AS DOUBLE)
         AS mean_score,
       CAST(count(*) FILTER (WHERE csat_submitted_at IS NOT NULL AND csat_score <= 2) AS BIGINT) AS low_scores
FROM typed WHERE csat_triggered_at IS NOT NULL GROUP BY ALL
"""

_DEVICE = """CASE WHEN user_os IS NULL THEN NULL WHEN starts_with(user_os, 'Androi') THEN 'Android'
  WHEN starts_with(user_os, 'iO') THEN 'iOS' WHEN starts_with(user_os, 'macO') THEN 'macOS'
  WHEN starts_with(user_os, 'Window') THEN 'Windows' ELSE 'other' END"""

_CHANNEL = """CASE WHEN channel = 'LIVECHAT' THEN 'livechat' WHEN channel = 'WHATSAPP' THEN 'whatsapp'
  WHEN channel IS NOT NULL THEN 'other' END"""

CSAT_BY_CHANNEL_DEVICE_SQL = _T + f"""
SELECT client_id, {_CHANNEL} AS channel_class, {_DEVICE} AS device_family, CAST(count(*) AS BIGINT) AS triggered,
       CAST(count(*) FILTER (WHERE csat_submitted_at IS NOT NULL) AS BIGINT) AS submitted,
       count(*) FILTER (WHERE csat_submitted_at IS NOT NULL) / count(*) AS submit_rate,
       avg(csat_score) FILTER (WHERE csat_submitted_at IS NOT NULL) AS mean_score
FROM typed WHERE csat_triggered_at IS NOT NULL GROUP BY ALL
"""

OS_VERSION_MIX_SQL = _T + f"""
SELECT client_id, CAST(month(ended_at) AS INTEGER) AS month, {_DEVICE} AS device_family,
       TRY_CAST(nullif(regexp_extract(user_os, '(\\d+)', 1), '') AS INTEGER) AS major_version,
       CAST(count(room_code) AS BIGINT) AS chats
FROM typed WHERE status = 'RESOLVED' GROUP BY ALL
"""

CLOSING_COMMENT_TERMS_SQL = _T + r"""
, k AS (SELECT client_id, CASE WHEN closed_by = 'System' THEN 'bot' ELSE 'agent' END AS closer_kind,
               regexp_extract_all(lower(closing_comment), '[\p{L}\p{Nd}]+') AS ws, row_number() OVER () AS rid
        FROM typed WHERE closing_comment IS NOT NULL AND closed_by IS NOT NULL),
w AS (SELECT client_id, closer_kind, rid, unnest(ws) AS word FROM k)
SELECT client_id, closer_kind, word, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT rid) AS BIGINT) AS comments
FROM w GROUP BY ALL
"""

UNRESOLVED_CHAT_BACKLOG_SQL = """
WITH versions AS (
    SELECT client_id, room_code, CAST(exported_at AS DATE) AS day, exported_at, file_name,
           coalesce(room_status = 'RESOLVED', false) AS resolved
    FROM chat_exports WHERE room_code IS NOT NULL AND exported_at IS NOT NULL
), states AS (
    SELECT client_id, room_code, day, resolved,
           lag(resolved) OVER (PARTITION BY client_id, room_code ORDER BY day) AS before
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY client_id, room_code, day
                               ORDER BY exported_at DESC, file_name DESC NULLS LAST, resolved DESC) = 1
), chats AS (SELECT DISTINCT client_id, room_code FROM versions), days AS (SELECT DISTINCT client_id, day FROM versions),
latest AS (
    SELECT d.client_id, d.day, s.room_code, arg_max(s.resolved, s.day) AS resolved,
           arg_max(s.resolved, s.day) FILTER (WHERE s.day < d.day) AS before
    FROM days d JOIN (SELECT client_id, room_code, day, resolved FROM states) s ON s.client_id = d.client_id AND s.day <= d.day
    GROUP BY ALL
)
SELECT client_id, day, CAST(count(*) FILTER (WHERE NOT resolved) AS BIGINT) AS unresolved_chats,
       CAST(count(*) FILTER (WHERE NOT resolved AND before IS NOT FALSE) AS BIGINT) AS became_unresolved,
       CAST(count(*) FILTER (WHERE resolved AND before IS FALSE) AS BIGINT) AS became_resolved
FROM latest GROUP BY ALL
"""

# Exact counts that the sketched ones are compared with.
MONTHLY_UNIQUE_USERS_SQL = TYPED_CHATS_CTE + """
, kept AS (SELECT client_id, CAST(month(ended_at) AS INTEGER) AS month, user_id FROM typed WHERE status = 'RESOLVED')
SELECT CASE WHEN grouping(client_id) = 0 AND grouping(month) = 0 THEN 'client_month' WHEN grouping(client_id) = 0 THEN 'client'
            WHEN grouping(month) = 0 THEN 'month' ELSE 'all' END AS level,
       client_id, month, CAST(count(DISTINCT CASE WHEN user_id IS NOT NULL THEN (client_id, user_id) END) AS DOUBLE) AS users
FROM kept GROUP BY CUBE (client_id, month)
"""
