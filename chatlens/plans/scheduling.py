"""Run report requests: validate each, settle its month and publish accepted ones.

Validation is one DataFrame job over the requests and the account list. The
accepted requests form the work list of the run: each names a client, a month
and an export root, and becomes ten report folders. All accepted requests are
served from the same aggregates (see ``publish.publish_targets``), so the chat
export is read once however many requests there are.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators.loads import loaded_row_count
from chatlens.operators.requests import validate_requests
from chatlens.plans import publish
from chatlens.sources.typed import typed_chats

OUTCOME_COLUMNS = ["request_id", "client_id", "report_month", "accepted", "reason", "rows_loaded"]


def run_requests(
    spark: SparkSession,
    requests: DataFrame,
    accounts: DataFrame,
    raw_chats: DataFrame,
    resolve_root: Callable[[str], str] = lambda p: p,
    parallelism: int = 16,
) -> tuple[DataFrame, dict]:
    """Validate every request and publish the suite for the accepted ones.

    ``resolve_root`` maps a request's export path to the folder actually written
    (identity by default). Rejected requests write nothing. Returns the outcome per
    request (with rows loaded for accepted ones) and the folders written.
    """
    checked = validate_requests(requests, accounts).cache()
    accepted = checked.filter("accepted").select("client_id", "report_month", "export_path").distinct()
    targets = sorted(
        {
            publish.Target(resolve_root(r["export_path"]), r["client_id"], r["report_month"])
            for r in accepted.collect()
        },
        key=lambda t: (t.root, t.client_id, t.month),
    )
    written = {}
    if targets:
        written = publish.publish_targets(
            typed_chats(raw_chats), targets, has_menu="main_menu" in raw_chats.columns, parallelism=parallelism
        )
    loaded = loaded_row_count(raw_chats).select("client_id", "rows_loaded")
    outcome = checked.join(loaded, "client_id", "left").select(
        "request_id",
        "client_id",
        "report_month",
        "accepted",
        "reason",
        F.when(F.col("accepted"), F.coalesce("rows_loaded", F.lit(0))).cast("bigint").alias("rows_loaded"),
    )
    return outcome, written
