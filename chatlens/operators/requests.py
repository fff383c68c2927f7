"""Report requests: settle the report month and decide whether a request can run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.months import settle_report_month


def settled_months(requests: DataFrame) -> DataFrame:
    """Per request: the given month, else the calendar month before the request time."""
    month = settle_report_month("last_month", "requested_at")
    return requests.select("request_id", month.alias("report_month"), month.between(1, 12).alias("valid"))


def validate_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Check each request; the first failing check gives the reason.

    Checks in order: empty client id, a client id containing '..', a client id that
    is not exactly an account's, and a report month outside 1-12. The account list is
    joined by equality on client_id, so its size never matters to the plan.
    """
    known = accounts.select(F.col("client_id").alias("_known")).distinct()
    month = settle_report_month("last_month", "requested_at")
    joined = requests.join(known, requests["client_id"] == known["_known"], "left")
    cid = F.col("client_id")
    reason = (
        F.when(cid.isNull() | (cid == ""), F.lit("empty client"))
        .when(cid.contains(".."), F.lit("bad client path"))
        .when(F.col("_known").isNull(), F.lit("unknown client"))
        .when(~month.between(1, 12), F.lit("bad month"))
    )
    return joined.select(
        "request_id",
        "client_id",
        month.alias("report_month"),
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        "export_path",
        "base_path",
    )
