"""Shared copies of the exports give the same reports and name nobody."""

import os

import pytest
from pyspark.sql import functions as F

from chatlens.operators import reports, sharing
from chatlens.plans import jobs
from chatlens.sources.typed import read_table, typed_chats
from tests.compare import normalized

SECRET = "made up for this test"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_of_a_copy_are_the_same(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    raw, copy = read_table(spark, path, "chat_exports"), jobs.pseudonymous_chat_copy(spark, path, SECRET)
    assert copy.dtypes == raw.dtypes and copy.count() == raw.count()
    chats, shared = typed_chats(raw), typed_chats(copy)
    of_a_month = [reports.hourly_channel_device_mix, reports.hourly_volume, reports.weekday_volume, reports.bot_drop_points, reports.bot_closure_reasons]
    whole = [reports.monthly_chat_summary, reports.monthly_csat, reports.monthly_menu_usage, reports.monthly_agent_response, reports.monthly_recipe_usage]
    months = [r[0] for r in chats.select(F.month("ended_at")).distinct().collect() if r[0]]
    for report, *month in [(r,) for r in whole] + [(r, m) for r in of_a_month for m in months[:3]]:
        assert normalized(map(tuple, report(shared, *month).collect())) == normalized(map(tuple, report(chats, *month).collect()))
    for name in sharing.NAMING_COLUMNS:
        originals = raw.select(name).filter(~F.col(name).isin("System", "Dina"))
        assert copy.join(originals, name, "left_semi").isEmpty()


def test_pseudonyms_follow_client_column_and_secret(spark):
    # Made up for the test.
    rows = [("a", "7", "7", "System", "bye"), ("a", "07", "r", "Dina", "x"), ("b", "7", "r", "Ann", "call me"), ("a", "7", None, None, "y"), (None, "7", "", "system", None)]
    raw = spark.createDataFrame(rows, "client_id string, user_id string, room_code string, closed_by string, closing_comment string")
    first, again, other = ([tuple(r) for r in sharing.pseudonymous_copy(raw, s).collect()] for s in (SECRET, SECRET, "another"))
    assert first == again and first[0][1] != other[0][1]
    users = [r[1] for r in first]
    assert users[0] == users[3] and len(set(users)) == 4 and first[0][2] != users[0]
    assert [r[3] for r in first][:2] == ["System", "Dina"] and first[3][2:4] == (None, None) and first[4][3] != "system"
    assert [r[4] for r in first] == ["bye", None, None, None, None]
    assert SECRET not in sharing.pseudonymous_copy(raw, SECRET)._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        sharing.pseudonymous_copy(raw, "")
