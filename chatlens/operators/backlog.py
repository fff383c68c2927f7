"""Open chats per client and export day, from the changes that each day's exports report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.config import DEFAULT, ReportConfig


def unresolved_chat_backlog(raw: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """Unresolved chats per client at the end of each export day, and what changed that day.

    A chat's state at the end of a day is that of its latest export (greatest arrival, then
    file name; resolved when tied rows disagree). A client has a row for each day on which it
    exported a chat with a room code. Rows without a room code or an arrival time are ignored.

    Each chat's exports are first reduced to one state per day, so repeats collapse before the
    shuffle; only days on which a chat changes count, and a client's running total goes over
    its days, not its chats.
    """
    resolved = F.coalesce(F.col("room_status") == config.resolved_status, F.lit(False))
    by_day = (
        raw.filter(F.col("room_code").isNotNull() & F.col("exported_at").isNotNull())
        .groupBy("client_id", "room_code", F.to_date("exported_at").alias("day"))
        .agg(F.max(F.struct("exported_at", "file_name", resolved.alias("resolved")))["resolved"].alias("resolved"))
    )
    open_before = F.coalesce(~F.lag("resolved").over(Window.partitionBy("client_id", "room_code").orderBy("day")), F.lit(False))
    changes = by_day.select(
        "client_id", "day",
        (~F.col("resolved") & ~open_before).cast("bigint").alias("opened"),
        (F.col("resolved") & open_before).cast("bigint").alias("closed"),
    )
    days = changes.groupBy("client_id", "day").agg(
        F.sum("opened").alias("became_unresolved"), F.sum("closed").alias("became_resolved")
    )
    so_far = Window.partitionBy("client_id").orderBy("day")
    return days.select(
        "client_id", "day",
        F.sum(F.col("became_unresolved") - F.col("became_resolved")).over(so_far).alias("unresolved_chats"),
        "became_unresolved", "became_resolved",
    )
