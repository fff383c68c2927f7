"""Reference SQL (DuckDB) for what changed: a chat between exports, and a client's volume between months."""

from chatlens.config import EXPORT_FIELDS
from chatlens.operators.reports_sql import TYPED_CHATS_CTE
from chatlens.operators.value_tables_sql import CHANNEL_CLASS_SQL, DEVICE_FAMILY_SQL

_FIELDS = [name for name in EXPORT_FIELDS if name != "room_code"]

CHAT_CHANGE_LOG_SQL = f"""
WITH newest AS (
    SELECT * FROM chat_exports WHERE room_code IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY client_id, room_code, exported_at ORDER BY file_name DESC) = 1
), exports AS (
    SELECT client_id, room_code, exported_at, {", ".join(f"max({f}) AS {f}" for f in _FIELDS)} FROM newest GROUP BY ALL
), fields AS (
    {" UNION ALL ".join(f"SELECT client_id, room_code, exported_at, '{f}' AS field, {f} AS new_value FROM exports" for f in _FIELDS)}
), steps AS (
    SELECT *, lag(new_value) OVER w AS old_value, row_number() OVER w AS version FROM fields
    WINDOW w AS (PARTITION BY client_id, room_code, field ORDER BY exported_at)
)
SELECT client_id, room_code, exported_at, field, old_value, new_value FROM steps
WHERE version > 1 AND old_value IS DISTINCT FROM new_value
"""

MONTHLY_CHANGE_DRIVERS_SQL = f"""
{TYPED_CHATS_CTE}, kept AS (
    SELECT *, date_trunc('month', ended_at) AS m FROM typed WHERE status = 'RESOLVED' AND room_code IS NOT NULL AND ended_at IS NOT NULL
), items AS (
    SELECT client_id, m, 'channel' AS dimension, channel_class AS item FROM kept LEFT JOIN ({CHANNEL_CLASS_SQL}) ON chat_channel = channel
    UNION ALL SELECT client_id, m, 'device', device_family FROM kept LEFT JOIN ({DEVICE_FAMILY_SQL}) USING (user_os)
    UNION ALL SELECT client_id, m, 'menu', main_menu FROM kept
    UNION ALL SELECT client_id, m, 'recipe', recipe_name FROM kept
    UNION ALL SELECT client_id, m, 'closer', CASE WHEN closed_by = 'System' THEN 'bot' WHEN closed_by IS NOT NULL THEN 'agent' END FROM kept
), months AS (
    SELECT client_id, unnest(generate_series(min(m) + INTERVAL 1 MONTH, max(m), INTERVAL 1 MONTH)) AS m FROM kept GROUP BY client_id
), compared AS (
    SELECT t.client_id, t.m, dimension, item, count(*) FILTER (WHERE i.m = t.m) AS chats, count(*) FILTER (WHERE i.m < t.m) AS chats_before
    FROM months t JOIN items i ON i.client_id IS NOT DISTINCT FROM t.client_id AND i.m IN (t.m, t.m - INTERVAL 1 MONTH)
    GROUP BY ALL
)
SELECT client_id, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, dimension, item, chats, chats_before, chats - chats_before AS change,
       CAST(rank() OVER (PARTITION BY client_id, m ORDER BY abs(chats - chats_before) DESC) AS INTEGER) AS driver_rank
FROM compared
"""
