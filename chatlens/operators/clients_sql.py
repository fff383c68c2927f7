"""Reference SQL (DuckDB) for the views of a whole client, stated over the reports' own reference SQL.

Peers are found by pairing clients, which the DataFrame plan avoids."""

from chatlens.operators.reports_sql import (
    BOT_CLOSURE_REASONS_SQL,
    BOT_DROP_POINTS_SQL,
    HOURLY_VOLUME_SQL,
    MONTHLY_AGENT_RESPONSE_SQL,
    MONTHLY_CHAT_SUMMARY_SQL,
    MONTHLY_CSAT_SQL,
    MONTHLY_MENU_USAGE_SQL,
    MONTHLY_RECIPE_USAGE_SQL,
    WEEKDAY_VOLUME_SQL,
)

CLIENT_PEER_BENCHMARK_SQL = f"""
WITH figures AS (
    SELECT client_id, month, 'bot_share' AS measure, CAST(closed_by_bot AS DOUBLE) / nullif(incoming_chats, 0) AS value
    FROM ({MONTHLY_CHAT_SUMMARY_SQL})
    UNION ALL SELECT client_id, month, 'csat_score', avg_csat_score FROM ({MONTHLY_CSAT_SQL})
    UNION ALL SELECT client_id, month, 'first_response_sec', "avg_FirstAgentFirstResponseTime_sec" FROM ({MONTHLY_AGENT_RESPONSE_SQL})
), own AS (
    SELECT f.*, a.industry FROM figures f JOIN (SELECT client_id, min(industry) AS industry FROM accounts GROUP BY 1) a USING (client_id)
    WHERE month IS NOT NULL AND value IS NOT NULL
)
SELECT o.client_id, o.industry, o.month, o.measure, o.value, CAST(count(p.value) AS BIGINT) AS peers,
       median(p.value) AS peer_median, CAST(count(p.value) FILTER (WHERE p.value < o.value) AS BIGINT) AS peers_below
FROM own o LEFT JOIN own p ON p.industry = o.industry AND p.month = o.month AND p.measure = o.measure AND p.client_id != o.client_id
GROUP BY ALL
"""


def _top(report_sql: str, key: str, count: str, name: str, month: str = "") -> str:
    return f"""SELECT client_id, {key} AS {name} FROM ({report_sql}) WHERE {key} IS NOT NULL AND {count} > 0 {month}
        QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY {count} DESC, {key}) = 1"""


# The digest of March.
MONTHLY_CLIENT_DIGEST_SQL = f"""
SELECT a.client_id, a.display_name, c.incoming_chats, c.unique_users, c.recurring_users, c.closed_by_bot, c.closed_by_agent,
       s.total_triggered_csat, s.total_submitted_csat, s.avg_csat_score, r."avg_FirstAgentFirstResponseTime_sec" AS avg_first_response_sec,
       peak_hour, peak_weekday, top_menu, top_recipe, top_drop, top_reason
FROM accounts a
LEFT JOIN (SELECT * FROM ({MONTHLY_CHAT_SUMMARY_SQL}) WHERE month = 3) c USING (client_id)
LEFT JOIN (SELECT * FROM ({MONTHLY_CSAT_SQL}) WHERE month = 3) s USING (client_id)
LEFT JOIN (SELECT * FROM ({MONTHLY_AGENT_RESPONSE_SQL}) WHERE month = 3) r USING (client_id)
LEFT JOIN ({_top(HOURLY_VOLUME_SQL, 'hour', 'total_chats', 'peak_hour')}) USING (client_id)
LEFT JOIN ({_top(WEEKDAY_VOLUME_SQL, 'weekday', 'total_chats', 'peak_weekday')}) USING (client_id)
LEFT JOIN ({_top(MONTHLY_MENU_USAGE_SQL, 'main_menu', 'main_menu_chat_counts', 'top_menu', 'AND month = 3')}) USING (client_id)
LEFT JOIN ({_top(MONTHLY_RECIPE_USAGE_SQL, '"RecipeName"', 'total_chats', 'top_recipe', 'AND month = 3')}) USING (client_id)
LEFT JOIN ({_top(BOT_DROP_POINTS_SQL, 'drops_at', 'total_chats', 'top_drop')}) USING (client_id)
LEFT JOIN ({_top(BOT_CLOSURE_REASONS_SQL, 'closing_comment', 'total_chats', 'top_reason')}) USING (client_id)
"""
