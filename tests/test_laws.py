"""Laws that tie the reports together, checked on the shared tables."""

import os

import pytest
from pyspark.sql import functions as F

from chatlens.operators import reports as R
from chatlens.sources.typed import load_chats


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def chats(request, spark, data_root):
    return load_chats(spark, os.path.join(data_root, request.param)).cache()


def _by_client(df, value):
    return {r[0]: r[1] for r in df.groupBy("client_id").agg(F.sum(value)).collect()}


def test_hourly_and_weekday_sum_to_monthly_volume(chats):
    month = {r.client_id: r.incoming_chats for r in R.monthly_chat_summary(chats).filter("month = 3").collect()}
    hours = _by_client(R.hourly_volume(chats, 3), "total_chats")
    days = _by_client(R.weekday_volume(chats, 3), "total_chats")
    assert hours == days
    assert {c: v for c, v in hours.items()} == {c: month[c] for c in hours}


def test_hourly_volume_equals_first_columns_of_channel_mix(chats):
    a = R.hourly_volume(chats, 3).collect()
    b = R.hourly_channel_device_mix(chats, 3).select("client_id", "hour", "total_chats").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_closure_reasons_sum_to_bot_closed_and_below_drop_points(chats):
    bot = {r.client_id: r.closed_by_bot for r in R.monthly_chat_summary(chats).filter("month = 3").collect()}
    reasons = _by_client(R.bot_closure_reasons(chats, 3), "total_chats")
    drops = _by_client(R.bot_drop_points(chats, 3), "total_chats")
    for c, v in reasons.items():
        assert v == bot[c] and v <= drops[c]


def test_recipes_sum_to_monthly_volume_and_recurring_below_unique(chats):
    summary = R.monthly_chat_summary(chats).collect()
    per = {(r.client_id, r.month): r.incoming_chats for r in summary}
    recipes = {(r[0], r[1]): r[2] for r in R.monthly_recipe_usage(chats).groupBy("client_id", "month")
               .agg(F.sum("total_chats")).collect()}
    assert recipes == per
    assert all(r.recurring_users is None or r.recurring_users <= r.unique_users for r in summary)


def test_year_month_summary_rolls_up_to_month_summary(chats):
    ym = {(r[0], r[1]): r[2] for r in R.year_month_chat_summary(chats).groupBy("client_id", "month")
          .agg(F.sum("incoming_chats")).collect()}
    m = {(r.client_id, r.month): r.incoming_chats for r in R.monthly_chat_summary(chats).collect()}
    assert ym == m


def test_results_do_not_depend_on_partitioning(chats):
    a = sorted(map(tuple, R.monthly_csat(chats).collect()), key=str)
    b = sorted(map(tuple, R.monthly_csat(chats.repartition(13, "user_id")).collect()), key=str)
    assert a == b
