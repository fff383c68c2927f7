"""A small hand-made chat export with the expected report rows.

All rows are invented for the tests. Fourteen records for one client, chosen to
hit the edge cases: a recurring user, the bot persona closer, NULL closer, OS and
channel, an unresolved survey row, another year, a multi-line comment, a trailing
arrow, durations above a day, a NULL room code, duplicates, and NULL end times.
"""

from pyspark.sql import Row

CLIENT = "acme/web"

RAW_FIELDS = (
    "room_code room_status chat_end_time user_id closed_by user_os chat_channel "
    "csat_triggered_at csat_submitted_at csat_score main_menu recipe_flow "
    "first_agent_first_response_time total_agent_response_time average_agent_response_time "
    "recipe_id recipe_name closing_comment"
).split()

N = None
RECORDS = [
    ("r1", "RESOLVED", "03-03-2025 09:15:00", "u1", "System", "Android 14", "LIVECHAT", "03-03-2025 09:16:00", "03-03-2025 09:20:00", "5", "Billing", "start->menu->pay", N, N, N, "1", "Support", "Timeout"),
    ("r2", "RESOLVED", "03-03-2025 09:45:00", "u1", "agent_a", "iOS 17", "WHATSAPP", "03-03-2025 09:46:00", "03-03-2025 09:50:00", "4", "Billing", "start->agent", "00:00:30", "00:10:00", "00:01:00", "1", "Support", "Solved"),
    ("r3", "RESOLVED", "09-03-2025 23:59:59", "u2", "Dina", "macOS 14", "FACEBOOK", "10-03-2025 00:00:10", "10-03-2025 00:05:00", "4", "Orders", "start", "00:00:01", "00:00:01", "00:00:01", "2", "Support", "Solved"),
    ("r4", "RESOLVED", "04-03-2025 09:00:00", "u3", N, N, N, "04-03-2025 09:01:00", N, "1", N, N, "00:09:00", "00:09:00", "00:09:00", "3", "Sales", N),
    ("r5", "OPEN", "04-03-2025 10:00:00", "u4", "System", "Windows 11", "LIVECHAT", "31-03-2025 23:59:00", "01-04-2025 00:01:00", "1", "Orders", "start->menu->pay", N, N, N, "3", "Sales", "Timeout"),
    ("r6", "RESOLVED", "05-03-2024 14:00:00", "u2", "System", "iOT Hub", "livechat", N, "05-03-2024 14:05:00", "1", "Orders", "start -> menu", N, N, N, "3", "Sales", "Idle,\nclosed"),
    ("r7", "RESOLVED", "05-03-2025 14:30:00", "u5", "System", "android 13", "WHATSAPP", N, N, N, N, "start->", N, N, N, N, N, N),
    ("r8", "RESOLVED", "06-03-2025 14:45:00", "u6", "agent_b", "Windows 11", "LIVECHAT", N, N, N, "Billing", "start->agent", "00:00:45", "25:00:00", N, "1", "Support", "Solved"),
    (N, "RESOLVED", "07-03-2025 18:00:00", "u7", "System", "Linux", "LIVECHAT", N, N, N, "Returns", N, N, N, N, "1", "Support", "Timeout"),
    ("r10", "RESOLVED", "10-02-2025 08:00:00", "u1", "agent_a", "iOS 17", "WHATSAPP", "10-02-2025 08:01:00", N, N, "Billing", "start->agent", "00:01:00", "00:02:00", "00:00:40", "1", "Support", "Solved"),
    ("r11", "RESOLVED", "15-01-2025 12:00:00", N, "System", "Linux", "LIVECHAT", N, N, N, N, "start", N, N, N, "1", "Support", "Timeout"),
    ("r11", "RESOLVED", "15-01-2025 12:00:00", N, "System", "Linux", "LIVECHAT", N, N, N, N, "start", N, N, N, "1", "Support", "Timeout"),
    ("r13", "RESOLVED", N, "u8", "System", "Linux", "LIVECHAT", N, N, N, N, "start", N, N, N, "1", "Support", "Timeout"),
    ("r14", "RESOLVED", N, "u8", "System", "Linux", "LIVECHAT", N, N, N, N, "start", N, N, N, "1", "Support", "Timeout"),
]

MONTH = 3

EXPECTED = {
    "monthly_chat_summary": [(1, 2, 0, 0, 2, 0), (2, 1, 1, None, 0, 1), (3, 7, 6, 2, 3, 3), (None, 2, 1, None, 2, 0)],
    "hourly_channel_device_mix": [
        (9, 3, 1, 1, 0, 1, 1, 0, 0, 0),
        (14, 3, 1, 1, 1, 0, 1, 0, 1, 1),
        (18, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        (23, 1, 0, 0, 1, 0, 0, 1, 0, 0),
    ],
    "hourly_volume": [(9, 3), (14, 3), (18, 0), (23, 1)],
    "weekday_volume": [(0, 2), (1, 2), (2, 1), (3, 1), (4, 0), (6, 1)],
    "monthly_csat": [(2, 1, 0, 0, 0, 0, None, None), (3, 5, 4, 3, 2, 2, 3.5, 1)],
    "monthly_menu_usage": [(2, "Billing", 1), (3, "Billing", 3), (3, "Orders", 2), (3, "Returns", 0)],
    "bot_drop_points": [("", 1), (" menu", 1), ("pay", 2), (None, 0)],
    "monthly_agent_response": [(2, 60.0, 120.0, 40.0), (3, 37.5, 45300.0, 60.0)],
    "monthly_recipe_usage": [(1, "Support", 2), (2, "Support", 1), (3, "Sales", 2), (3, "Support", 4), (3, None, 1), (None, "Support", 2)],
    "bot_closure_reasons": [("Idle,\nclosed", 1), ("Timeout", 1), (None, 1)],
}


def raw_rows(client: str = CLIENT, file_name: str = "inbox/acme/web/2025-03-31/export.csv"):
    from datetime import datetime

    out = []
    for i, rec in enumerate(RECORDS):
        d = dict(zip(RAW_FIELDS, rec))
        d.update(client_id=client, file_name=file_name, exported_at=datetime(2025, 4, 1, 0, 0, i))
        out.append(Row(**d))
    return out


RAW_SCHEMA = "client_id string, file_name string, exported_at timestamp_ntz, " + ", ".join(
    f"{f} string" for f in RAW_FIELDS
)


def raw_frame(spark, client: str = CLIENT):
    cols = ["client_id", "file_name", "exported_at", *RAW_FIELDS]
    rows = [tuple(r[c] for c in cols) for r in raw_rows(client)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def sort_key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)
