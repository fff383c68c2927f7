"""The monthly reports of every client whose export files lie in an inbox folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.config import DEFAULT, ReportConfig
from chatlens.functions.months import check_report_month
from chatlens.operators.reports import CLIENT, SUITE
from chatlens.plans import publish
from chatlens.sources import inbox

#: First count column of each report; mean response times have none.
COUNT_COLUMNS = {
    "chat_metrics": "incoming_chats", "channel_metrics": "total_chats", "hourly_metrics": "total_chats",
    "weekday_metrics": "total_chats", "csat_metrics": "total_triggered_csat", "menu_metrics": "main_menu_chat_counts",
    "drops_metrics": "total_chats", "recipe_metrics": "total_chats", "bot_closure_metrics": "total_chats",
}


def client_menus(findings: DataFrame) -> dict[str, bool]:
    """Clients with an accepted file, and whether any such file has a menu column."""
    rows = findings.filter("accepted").groupBy(CLIENT).agg(F.max("has_menu")).collect()
    return {client: has_menu for client, has_menu in sorted(map(tuple, rows))}


def publish_clients(chats: DataFrame, menus: dict[str, bool], root: str, month: int, config: ReportConfig = DEFAULT) -> None:
    """Write the ten reports of the given clients, without the menu report where a client has no menu column."""
    check_report_month(month)
    base = chats.select(*publish.REPORT_INPUTS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for report in SUITE:
            clients = [client for client, has_menu in menus.items() if has_menu or not report.needs_menu]
            if clients:
                publish.write_client_folders(report.compute(base, month, config), clients, root, month, report.folder)
    finally:
        base.unpersist()


def report_totals(spark: SparkSession, menus: dict[str, bool], root: str, month: int) -> DataFrame:
    """Rows and chats of every published report, read back: ``(client_id, report, row_count, chats)``.

    An empty report has 0 of both; a skipped menu report has NULL.
    """
    parts = []
    for report in SUITE:
        written = {c: publish.report_path(root, c, month, report.folder) for c, has_menu in menus.items() if has_menu or not report.needs_menu}
        column = COUNT_COLUMNS.get(report.folder)
        chats = F.coalesce(F.sum(column), F.lit(0)) if column else F.lit(None).cast("bigint")
        listed = spark.createDataFrame([(c, c in written) for c in menus], "client_id string, written boolean")
        if written:
            counts = publish.read_back(spark, root, month, report.folder, written).groupBy(CLIENT).agg(F.count(F.lit(1)).alias("row_count"), chats.alias("chats"))
        else:
            counts = spark.createDataFrame([], "client_id string, row_count bigint, chats bigint")
        empty = F.when(F.col("written"), F.lit(0))
        parts.append(listed.join(counts, CLIENT, "left").select(
            CLIENT, F.lit(report.folder).alias("report"), F.coalesce("row_count", empty).cast("bigint").alias("row_count"),
            (F.coalesce("chats", empty) if column else F.col("chats")).cast("bigint").alias("chats"),
        ))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def publish_inbox(spark: SparkSession, folder: str, root: str, month: int, config: ReportConfig = DEFAULT) -> DataFrame:
    """Read every CSV file of an inbox and publish the reports of all clients found there.

    Rejected files give no rows; they are listed with their header findings in
    ``<root>/_rejected_files``. Returns ``report_totals``.
    """
    check_report_month(month)
    texts = inbox.file_texts(inbox.csv_files(spark, folder), folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        findings = inbox.inbox_findings(texts)
        findings.filter("not accepted").write.mode("overwrite").parquet(f"{root.rstrip('/')}/_rejected_files")
        menus = client_menus(findings)
        if not menus:
            return spark.createDataFrame([], "client_id string, report string, row_count bigint, chats bigint")
        publish_clients(inbox.inbox_chats(texts), menus, root, month, config)
    finally:
        texts.unpersist()
    return report_totals(spark, menus, root, month)
