"""Command line: publish the monthly report suite.

    python -m chatlens --exports <CSV folder or chat_exports Parquet> --export-root <folder> \\
        [--month 3] [--client ID ...]

    python -m chatlens --inbox <folder of client_id/date/name.csv> --export-root <folder> [--month 3]

Without ``--month`` the calendar month before today is used. CSV input is read
with header checks; a ``.parquet`` path is read as the raw export table (it must
carry ``client_id``). CSV input without a ``client_id`` column needs ``--client``. An
inbox holds the files of many clients, whose ids are taken from the paths.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from chatlens.functions.months import check_report_month
from chatlens.plans import inbox, publish
from chatlens.sources.csv_files import read_export_files
from chatlens.sources.typed import typed_chats


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="chatlens", description="Publish the monthly chat report suite.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--exports", nargs="+", help="CSV files/folders or one Parquet table")
    source.add_argument("--inbox", help="folder with the CSV files of many clients")
    parser.add_argument("--export-root", required=True, help="report root folder")
    parser.add_argument("--month", type=int, help="report month 1-12 (default: last calendar month)")
    parser.add_argument("--client", action="append", help="client id(s); required for CSV input without client_id")
    args = parser.parse_args(argv)

    today = dt.date.today()
    month = args.month if args.month is not None else (today.replace(day=1) - dt.timedelta(days=1)).month
    check_report_month(month)

    spark = SparkSession.builder.appName("chatlens-report-suite").getOrCreate()
    if args.inbox:
        totals = inbox.publish_inbox(spark, args.inbox, args.export_root, month)
        totals.orderBy("client_id", "report").show(totals.count(), False)
        return
    if len(args.exports) == 1 and args.exports[0].rstrip("/").endswith(".parquet"):
        raw = spark.read.parquet(args.exports[0])
    else:
        raw = read_export_files(spark, args.exports)
        if "client_id" not in raw.columns:
            if not args.client or len(args.client) != 1:
                parser.error("CSV input without client_id needs exactly one --client")
            raw = raw.withColumn("client_id", F.lit(args.client[0]))
    clients = args.client or sorted(r[0] for r in raw.select("client_id").distinct().collect())
    result = publish.publish_suite(typed_chats(raw), clients, args.export_root, month,
                                   has_menu="main_menu" in raw.columns)
    publish.suite_row_counts(spark, result, clients).orderBy("client_id", "report").show(10 * len(clients), False)
    if result.skipped:
        print(f"skipped (no menu column): {', '.join(result.skipped)}")


if __name__ == "__main__":
    main()
