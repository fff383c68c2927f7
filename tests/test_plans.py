"""Physical plans: no Python in report plans, no joins in the two-level summaries,
and filters and columns pushed to the Parquet scan."""

import contextlib
import io
import os

import pytest

from chatlens.operators.reports import SUITE
from chatlens.sources.typed import load_chats
from tests.golden import MONTH


@pytest.fixture(scope="module")
def chats(spark, data_root):
    # Plans are read from the files themselves, not from tables other tests cached.
    spark.catalog.clearCache()
    return load_chats(spark, os.path.join(data_root, "sf0.001"))


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("report", SUITE, ids=lambda r: r.name)
def test_reports_stay_in_the_jvm(chats, report):
    plan = _plan(report.compute(chats, MONTH))
    assert "PythonEval" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


@pytest.mark.parametrize("name", ["monthly_chat_summary", "monthly_csat"])
def test_summaries_have_no_join(chats, name):
    report = next(r for r in SUITE if r.name == name)
    assert "Join" not in _plan(report.compute(chats, MONTH))


def test_status_filter_and_columns_reach_the_scan(chats):
    report = next(r for r in SUITE if r.name == "hourly_volume")
    plan = _plan(report.compute(chats, MONTH))
    assert "EqualTo(room_status,RESOLVED)" in plan
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "closing_comment" not in read_schema and "user_os" not in read_schema
