"""Typed ingest: map raw export rows onto the canonical chat table.

The raw table keeps every export field as text (``chat_exports`` layout: client_id,
file_name, exported_at and the eighteen fields room_code ... closing_comment). The
canonical table parses each raw column exactly once, in a single projection, so
every report downstream reads typed columns and Catalyst can prune what a report
does not need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.config import EXPORT_FIELDS
from chatlens.functions.parsing import duration_seconds, parse_score, parse_timestamp

# Canonical columns in output order.
CANONICAL_COLUMNS: tuple[str, ...] = (
    "client_id",
    "file_name",
    "exported_at",
    "room_code",
    "status",
    "ended_at",
    "user_id",
    "closed_by",
    "user_os",
    "channel",
    "csat_triggered_at",
    "csat_submitted_at",
    "csat_score",
    "main_menu",
    "flow",
    "first_response_sec",
    "total_response_sec",
    "mean_response_sec",
    "recipe_id",
    "recipe_name",
    "closing_comment",
)


def canonical_expressions(raw: DataFrame) -> list[Column]:
    """The projection from raw export columns to the canonical schema."""
    c = F.col
    exported = c("exported_at").cast("timestamp_ntz") if "exported_at" in raw.columns else F.lit(None).cast("timestamp_ntz")
    file_name = c("file_name") if "file_name" in raw.columns else F.lit(None).cast("string")
    main_menu = c("main_menu") if "main_menu" in raw.columns else F.lit(None).cast("string")
    return [
        c("client_id").cast("string").alias("client_id"),
        file_name.cast("string").alias("file_name"),
        exported.alias("exported_at"),
        c("room_code").alias("room_code"),
        c("room_status").alias("status"),
        parse_timestamp("chat_end_time").alias("ended_at"),
        c("user_id").alias("user_id"),
        c("closed_by").alias("closed_by"),
        c("user_os").alias("user_os"),
        c("chat_channel").alias("channel"),
        parse_timestamp("csat_triggered_at").alias("csat_triggered_at"),
        parse_timestamp("csat_submitted_at").alias("csat_submitted_at"),
        parse_score("csat_score").alias("csat_score"),
        main_menu.alias("main_menu"),
        c("recipe_flow").alias("flow"),
        duration_seconds("first_agent_first_response_time").alias("first_response_sec"),
        duration_seconds("total_agent_response_time").alias("total_response_sec"),
        duration_seconds("average_agent_response_time").alias("mean_response_sec"),
        c("recipe_id").alias("recipe_id"),
        c("recipe_name").alias("recipe_name"),
        c("closing_comment").alias("closing_comment"),
    ]


def missing_export_fields(raw: DataFrame) -> list[str]:
    """Required raw columns absent from ``raw`` (the menu column is optional)."""
    present = set(raw.columns)
    needed = ["client_id", *[f for f in EXPORT_FIELDS if f != "main_menu"]]
    return [name for name in needed if name not in present]


def typed_chats(raw: DataFrame) -> DataFrame:
    """Canonical typed chat table: one row per raw row, repeats and re-exports kept.

    Times are read strictly as ``dd-MM-yyyy HH:mm:ss`` into zone-free timestamps,
    the score as a plain decimal number and the three durations as whole seconds;
    unreadable text becomes NULL. Text columns pass through unchanged.
    """
    missing = missing_export_fields(raw)
    if missing:
        raise ValueError(f"chat export is missing required columns: {', '.join(missing)}")
    return raw.select(*canonical_expressions(raw))


def read_table(spark, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(spark, raw: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A few large unsplittable files (one Parquet row group, a multi-line CSV file)
    are read by one task each, which would leave the per-row parsing on a few
    cores. Round-robin repartitioning to the default parallelism fixes that; the
    optimizer still pushes filters and column pruning below it, so only needed rows
    and columns move. A scan that is already wide is left alone (no shuffle)."""
    target = spark.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < target:
        return raw.repartition(target)
    return raw


def load_chats(spark, folder: str) -> DataFrame:
    """Canonical chat table of the ``chat_exports`` table in ``folder``."""
    return typed_chats(spread(spark, read_table(spark, folder, "chat_exports")))
