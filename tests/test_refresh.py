"""Refreshing reports: unchanged folders keep their files, also after a run that died."""

import os

import pytest
from pyspark.sql import functions as F

from chatlens.operators.reports import SUITE, hourly_volume
from chatlens.plans.refresh import content_mark, refresh_reports
from chatlens.sources.typed import typed_chats
from tests.golden import CLIENT, EXPECTED, MONTH, raw_frame

OTHER = "beta/app"


@pytest.fixture(scope="module")
def chats(spark):
    return typed_chats(raw_frame(spark).unionByName(raw_frame(spark, OTHER))).cache()


def _files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names if "_published" not in d}


def _changes(result):
    return {(r.client_id, r.report): (r.rows_before, r.rows_after) for r in result.collect() if r.changed}


def test_only_changed_reports_are_rewritten(spark, chats, scratch_dir):
    first = refresh_reports(chats.filter(F.col("client_id") == CLIENT), scratch_dir, MONTH)
    rows = {r.name: len(EXPECTED[r.name]) for r in SUITE}
    assert _changes(first) == {(CLIENT, r.folder): (None, rows[r.name]) for r in SUITE}
    files = _files(scratch_dir)
    extra = chats.filter((F.col("client_id") == CLIENT) & (F.col("status") == "RESOLVED") & (F.month("ended_at") == MONTH)).limit(1)
    later = chats.unionByName(extra.withColumns({"ended_at": F.col("ended_at") + F.expr("interval '2' month"), "csat_triggered_at": F.lit(None).cast("timestamp_ntz")}))
    changes = _changes(refresh_reports(later, scratch_dir, MONTH))
    assert {r for c, r in changes if c == OTHER} == {r.folder for r in SUITE}
    own = {r for c, r in changes if c == CLIENT}
    assert "chat_metrics" in own and not own & {"hourly_metrics", "weekday_metrics", "channel_metrics", "csat_metrics", "drops_metrics", "bot_closure_metrics"}
    now = _files(scratch_dir)
    for path, time in files.items():
        assert (now.get(path) == time) == (path.split("/output/")[1].split("/")[0] not in own)
    assert _changes(refresh_reports(later, scratch_dir, MONTH)) == {} and _files(scratch_dir) == now


def test_marks_tell_rows_apart_whatever_their_order(spark, chats):
    def mark(*rows):
        return spark.createDataFrame(rows, "a int, b int").repartition(3).agg(content_mark(["a", "b"])).first()[0]

    assert mark((1, None), (2, 3)) == mark((2, 3), (1, None))
    assert len({mark((1, None)), mark((None, 1)), mark((1, 1)), mark((1, None), (1, None)), mark((None, None))}) == 5
    assert hourly_volume(chats, MONTH).groupBy("client_id").agg(content_mark(["hour", "total_chats"]).alias("m")).select("m").distinct().count() == 1
