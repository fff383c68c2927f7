"""Republish only the monthly reports whose content has changed since the last run.

Every run computes the reports in one pass, but rewrites a report folder only if its rows differ
from those published before. To tell, a run keeps a ledger of what it published:

    <root>/_published/<month>/run-00002/started/report=<folder>   folders about to be rewritten
    <root>/_published/<month>/run-00002/reports                   row count and content mark of every report
    <root>/_published/<month>/run-00002/_DONE                     written last; a run without it is unfinished

A run that dies has no ``_DONE``. The next one takes its number and rewrites all folders the dead run
had started on, as their content is unknown; everything else is compared as usual.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.config import DEFAULT, ReportConfig
from chatlens.functions.months import check_report_month
from chatlens.operators.reports import CLIENT, SUITE, Report
from chatlens.plans import incremental, layout_table, publish

LEDGER_SCHEMA = "client_id string, report string, row_count bigint, mark string"
RESULT_SCHEMA = "client_id string, report string, rows_before bigint, rows_after bigint, changed boolean"


def content_mark(columns: list[str]) -> Column:
    """Aggregate that stands for a set of rows, whatever their order: two sums of 64-bit row hashes.

    Repeated rows count. Hashes skip nulls, so whether each value is null is hashed too.
    """
    values = [part for name in columns for part in (F.col(name).isNull(), F.col(name))]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")).cast("string")
    return F.concat_ws(":", total(1), total(2))


def _collected(spark: SparkSession, path: str, schema: str) -> list[tuple]:
    try:
        return [tuple(row) for row in spark.read.schema(schema).parquet(path).collect()]
    except AnalysisException:
        return []


def refresh_reports(
    chats: DataFrame, root: str, month: int, has_menu: bool = True, config: ReportConfig = DEFAULT,
    reports: tuple[Report, ...] = SUITE,
) -> DataFrame:
    """Bring the published reports of all clients in ``chats`` up to date and list what changed.

    Returns one row per client and report folder with its row counts before and after the run.
    ``rows_before`` is null and ``changed`` true where nothing was published before. Clients whose
    rows have all gone since the last run get empty reports. Folders of unchanged reports are not touched.
    """
    check_report_month(month)
    spark, root = chats.sparkSession, root.rstrip("/")
    ledger = f"{root}/_published/{month}"
    last = incremental.latest_run(spark, ledger)
    run = f"{ledger}/run-{last + 1:05d}"
    before = {(c, r): (n, mark) for c, r, n, mark in _collected(spark, f"{ledger}/run-{last:05d}/reports", LEDGER_SCHEMA)}
    unknown = set(_collected(spark, f"{run}/started", "client_id string, report string"))
    base = chats.select(*publish.REPORT_INPUTS).persist(StorageLevel.MEMORY_AND_DISK)
    after: dict[tuple[str, str], tuple[int, str]] = {}
    changed: set[tuple[str, str]] = set()
    try:
        clients = {row[0] for row in base.select(CLIENT).distinct().collect()} | {client for client, _ in before}
        for client in clients:
            publish.check_client_id(client)
        for report in reports:
            if report.needs_menu and not has_menu:
                continue
            rows = report.compute(base, month, config).persist(StorageLevel.MEMORY_AND_DISK)
            data = [c for c in rows.columns if c != CLIENT]
            marks = rows.groupBy(CLIENT).agg(F.count(F.lit(1)), content_mark(data)).collect()
            own = {(client, report.folder): (0, "") for client in clients} | {(c, report.folder): (n, mark) for c, n, mark in marks}
            stale = sorted(key for key, content in own.items() if key in unknown or before.get(key) != content)
            if stale:
                started = spark.createDataFrame([(client,) for client, _ in stale], "client_id string")
                started.write.mode("overwrite").parquet(f"{run}/started/report={report.folder}")
                publish.write_client_folders(rows, [client for client, _ in stale], root, month, report.folder)
            after |= own
            changed |= set(stale)
            rows.unpersist()
    finally:
        base.unpersist()
    spark.createDataFrame([(*key, *content) for key, content in after.items()], LEDGER_SCHEMA).write.mode("overwrite").parquet(f"{run}/reports")
    spark.createDataFrame([(last + 1,)], "run int").write.mode("overwrite").json(f"{run}/_DONE")
    listed = [(*key, before.get(key, (None,))[0], content[0], key in changed) for key, content in sorted(after.items())]
    return spark.createDataFrame(listed, RESULT_SCHEMA)
