"""Distinct users of overlapping windows and repeated export rows, found without moving more than is needed."""

import datetime as dt

from chatlens.operators.trends import six_month_window_summary
MOMENT = dt.datetime(2024, 3, 1, 9, 0, 0)


def test_users_of_a_window_count_once_without_a_row_per_window(spark, capsys):
    # Made-up activity: month numbers from January 2023 on, with gaps shorter and longer than a window.
    active = {"a": [0, 1, 5, 6, 13], "b": [3], "c": [0, 7, 20], "d": [12, 18], None: [2]}
    rows = [("x", u, "r", "RESOLVED", dt.datetime(2023 + m // 12, m % 12 + 1, 5)) for u, months in active.items() for m in months]
    found = six_month_window_summary(
        spark.createDataFrame(rows, "client_id string, user_id string, room_code string, status string, ended_at timestamp_ntz")
    )
    got = [r.window_users for r in found.orderBy("month_start").collect()]
    assert got == [sum(1 for u, months in active.items() if u and any(n - 5 <= m <= n for m in months)) for n in range(21)]
    found.explain()
    assert "sequence(m#" not in capsys.readouterr().out
