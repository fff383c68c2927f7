"""CSV export files on a filesystem: read them into the raw export layout, or write
the raw export table back out as CSV in the export layout.

Reading uses Spark's CSV source with a header, multi-line quoted fields and '"' as
its own escape (so ``"say ""hi"", ok"`` is one value). Files are read together only with
others that have the same header, so another column order is not misread. Multi-line CSV cannot be split inside
a file, so large exports should arrive as many files; ``multi_line=False`` allows
splitting when no field holds a line break.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.config import MENU_HEADER_ALIASES, RAW_COLUMNS
from chatlens.functions.paths import source_path

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    # Files read together share one header line, so columns go by position.
    "enforceSchema": "true",
    "inferSchema": "false",
    # Only an unquoted empty field is NULL; a quoted empty field stays ''.
    "nullValue": "\u0000",
    "emptyValue": "",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}


def menu_column(columns: list[str]) -> str | None:
    """First column, in file order, whose lower-case name is a main-menu alias."""
    for name in columns:
        if name.lower() in MENU_HEADER_ALIASES:
            return name
    return None


def _files_by_header(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """Files grouped by their first line."""
    line = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    first = (
        spark.read.text(paths).select(source_path().alias("path"), "value", line.alias("place"))
        .groupBy("path").agg(F.min_by("value", "place").alias("header"))
    )
    groups: dict[str, list[str]] = {}
    for row in first.orderBy("path").collect():
        groups.setdefault(row["header"], []).append(row["path"])
    return groups


def read_export_files(spark: SparkSession, paths, multi_line: bool = True) -> DataFrame:
    """Read CSV exports (files, folders or globs) into the raw export layout.

    Files may differ in their headers: those with the same header are read together, and a
    column that a file lacks is NULL for its rows. Columns are renamed from export headers to
    raw snake_case names; extra columns are dropped. The menu column is optional; if no file
    has it there is no ``main_menu`` column and the menu report is skipped downstream.
    ``file_name`` is the source file of each row.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    groups = _files_by_header(spark, paths) or {"": paths}
    parts = [_read_alike(spark, files, header, multi_line) for header, files in groups.items()]
    return reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), parts)


def _read_alike(spark: SparkSession, paths: list[str], header: str, multi_line: bool) -> DataFrame:
    """Read files with the same header line. Names come from that line, as Spark renames those that differ only in case."""
    df = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(paths)
    names = next(csv.reader([header.removeprefix("\ufeff")]), [])
    columns = dict(reversed(list(zip(names, df.columns))))
    menu = menu_column(names)
    cols = [source_path().alias("file_name")]
    for name, raw in RAW_COLUMNS:
        column = columns.get(menu if raw == "main_menu" else name)
        if column is not None:
            cols.append(F.col(f"`{column}`").alias(raw))
    return df.select(*cols)


def _as_exported(raw: DataFrame) -> list[Column]:
    return [F.col(raw_name).alias(header) for header, raw_name in RAW_COLUMNS if raw_name in raw.columns]


def write_export_files(raw: DataFrame, path: str, files: int = 1) -> None:
    """Write raw export rows as CSV with export headers (menu header ``Main_Menu``)."""
    raw.select(*_as_exported(raw)).coalesce(files).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def write_client_files(raw: DataFrame, path: str) -> None:
    """Write raw export rows as CSV with one folder per client, ``client_id=<id>``, in a single job.

    A client with many rows gets several files, written by several tasks.
    """
    rows = raw.select("client_id", *_as_exported(raw)).hint("rebalance", F.col("client_id"))
    rows.write.mode("overwrite").options(**WRITE_OPTIONS).partitionBy("client_id").csv(path)
