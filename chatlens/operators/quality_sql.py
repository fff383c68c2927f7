"""Reference SQL (DuckDB) for the data-quality views."""

from chatlens.config import EXPORT_FIELDS
from chatlens.operators.reports_sql import TYPED_CHATS_CTE


def _ts_bad(c: str) -> str:
    return (rf"({c} IS NOT NULL AND NOT coalesce(regexp_full_match({c}, '\d{{2}}-\d{{2}}-\d{{4}} \d{{2}}:\d{{2}}:\d{{2}}')"
            rf" AND TRY_CAST(substr({c}, 18, 2) AS INTEGER) < 60 AND try_strptime({c}, '%d-%m-%Y %H:%M:%S') IS NOT NULL, false))")


def _score_bad(c: str) -> str:
    return rf"({c} IS NOT NULL AND NOT regexp_full_match({c}, '[+-]?(\d+\.?\d*|\.\d+)'))"


def _dur_bad(c: str) -> str:
    parts = " AND ".join(
        rf"regexp_full_match(split_part(string_split({c}, ':')[{i}], '.', 1), '-?\d+')" for i in (1, 2, 3)
    )
    total = " + ".join(
        f"TRY_CAST(split_part(string_split({c}, ':')[{i}], '.', 1) AS BIGINT) * {w}" for i, w in ((1, 3600), (2, 60), (3, 1))
    )
    return f"({c} IS NOT NULL AND NOT coalesce(len(string_split({c}, ':')) >= 3 AND {parts} AND ({total}) IS NOT NULL, false))"


BAD = {
    "chat_end_time": _ts_bad("chat_end_time"),
    "csat_triggered_at": _ts_bad("csat_triggered_at"),
    "csat_submitted_at": _ts_bad("csat_submitted_at"),
    "csat_score": _score_bad("csat_score"),
    "first_agent_first_response_time": _dur_bad("first_agent_first_response_time"),
    "total_agent_response_time": _dur_bad("total_agent_response_time"),
    "average_agent_response_time": _dur_bad("average_agent_response_time"),
}

BAD_ROW_QUARANTINE_SQL = (
    "SELECT client_id, file_name, room_code, bad_columns FROM (SELECT client_id, file_name, room_code, "
    "list_filter(["
    + ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in BAD.items())
    + "], lambda x: x IS NOT NULL) AS bad_columns FROM chat_exports) WHERE len(bad_columns) > 0"
)

EXPORT_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT client_id, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
    f"CAST(count(*) FILTER (WHERE {BAD.get(c, 'false')}) AS BIGINT) AS bad_rows "
    f"FROM chat_exports GROUP BY client_id"
    for c in EXPORT_FIELDS
)

DUPLICATE_EXPORT_ROWS_SQL = """
WITH t AS (SELECT client_id, count(*) AS total_rows FROM chat_exports GROUP BY client_id),
d AS (SELECT client_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM chat_exports) GROUP BY client_id),
r AS (SELECT client_id, count(*) FILTER (WHERE files > 1) AS reexported_rooms FROM (
        SELECT client_id, room_code, count(DISTINCT file_name) AS files FROM chat_exports
        WHERE room_code IS NOT NULL GROUP BY ALL) GROUP BY client_id)
SELECT t.client_id, CAST(total_rows AS BIGINT) AS total_rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(total_rows - distinct_rows AS BIGINT) AS repeated_rows,
       CAST(coalesce(reexported_rooms, 0) AS BIGINT) AS reexported_rooms
FROM t JOIN d ON t.client_id = d.client_id LEFT JOIN r ON t.client_id = r.client_id
"""

USER_ID_VARIANTS_SQL = """
SELECT client_id, canonical_user_id, list_sort(list(DISTINCT user_id)) AS variants, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT client_id, user_id,
             CASE WHEN ltrim(user_id, '0') = '' THEN '0' ELSE ltrim(user_id, '0') END AS canonical_user_id
      FROM chat_exports WHERE regexp_full_match(user_id, '[0-9]+'))
GROUP BY client_id, canonical_user_id HAVING count(DISTINCT user_id) >= 2
"""

EXPORT_FILE_MANIFEST_SQL = TYPED_CHATS_CTE + """
SELECT file_name, min(client_id) AS client_id, CAST(count(*) AS BIGINT) AS rows,
       min(exported_at) AS first_arrival, max(exported_at) AS last_arrival,
       min(ended_at) AS first_end, max(ended_at) AS last_end,
       CAST(count(*) FILTER (WHERE raw_end IS NOT NULL AND ended_at IS NULL) AS BIGINT) AS unreadable_end
FROM typed GROUP BY file_name
"""

_TYPED_WITH_ARRIVAL = TYPED_CHATS_CTE

ACCOUNT_EXPORT_COVERAGE_SQL = _TYPED_WITH_ARRIVAL + """
, c AS (SELECT client_id, count(*) AS rows, count(DISTINCT file_name) AS files, max(ended_at) AS last_end,
               max(exported_at) AS last_export FROM typed GROUP BY client_id)
SELECT a.client_id, a.active, CAST(coalesce(rows, 0) AS BIGINT) AS rows, CAST(coalesce(files, 0) AS BIGINT) AS files,
       last_end, last_export, coalesce(rows, 0) > 0 AS exporting
FROM accounts a LEFT JOIN c ON a.client_id = c.client_id
"""

LATE_EXPORT_ROWS_SQL = _TYPED_WITH_ARRIVAL + """
SELECT client_id, CAST(year(ended_at) AS INTEGER) AS year, CAST(month(ended_at) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE exported_at > ended_at + INTERVAL 48 HOUR) AS BIGINT) AS late_rows,
       CAST(floor(max(date_diff('microsecond', ended_at, exported_at)) / 86400000000) AS BIGINT) AS max_lag_days,
       count(*) FILTER (WHERE exported_at > ended_at + INTERVAL 48 HOUR) / count(*) AS late_share
FROM typed WHERE ended_at IS NOT NULL GROUP BY ALL
"""

REPORT_RESTATEMENTS_SQL = _TYPED_WITH_ARRIVAL + """
SELECT *, chats_final - chats_at_close AS added FROM (
  SELECT client_id, CAST(year(ended_at) AS INTEGER) AS year, CAST(month(ended_at) AS INTEGER) AS month,
         CAST(count(room_code) FILTER (WHERE exported_at < date_trunc('month', ended_at) + INTERVAL 1 MONTH + INTERVAL 2 DAY)
              AS BIGINT) AS chats_at_close,
         CAST(count(room_code) AS BIGINT) AS chats_final
  FROM typed WHERE status = 'RESOLVED' AND ended_at IS NOT NULL GROUP BY ALL)
WHERE chats_at_close <> chats_final
"""
