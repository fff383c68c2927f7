import pytest

from chatlens.operators.reports import SUITE
from chatlens.sources.typed import typed_chats
from tests.golden import CLIENT, EXPECTED, MONTH, raw_frame, sort_key


@pytest.fixture(scope="module")
def chats(spark):
    return typed_chats(raw_frame(spark)).cache()


@pytest.mark.parametrize("report", SUITE, ids=lambda r: r.name)
def test_report_matches_golden_rows(spark, chats, report):
    df = report.compute(chats, MONTH)
    assert df.columns[0] == "client_id"
    rows = df.collect()
    assert {r[0] for r in rows} <= {CLIENT}
    got = sorted((tuple(r)[1:] for r in rows), key=sort_key)
    want = sorted(EXPECTED[report.name], key=sort_key)
    assert got == want


def test_report_schemas_are_stable(spark, chats):
    types = {name: dt for r in SUITE for name, dt in r.compute(chats, MONTH).dtypes}
    assert types["month"] == "int"
    assert types["hour"] == "int"
    assert types["weekday"] == "int"
    assert types["incoming_chats"] == "bigint"
    assert types["recurring_users"] == "bigint"
    assert types["recurring_user_submitted_csat"] == "bigint"
    assert types["avg_csat_score"] == "double"
    assert types["AverageAgentResponseTime_sec"] == "double"
