"""What moved a client's volume from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.config import DEFAULT, ReportConfig
from chatlens.functions.classify import channel_class, device_family


def monthly_change_drivers(chats: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """Per client and calendar month, each item's resolved chats beside the month before, ranked by change.

    Every month after a client's first one with chats is compared, up to its last. Each chat has one item
    per dimension (a missing value is an item too), so the changes of a dimension add up to the client's.
    Chats are counted once per item and month; each count then serves its own month and the next one.
    """
    closer = F.when(F.col("closed_by") == config.bot_closer, "bot").when(F.col("closed_by").isNotNull(), "agent")
    items = {
        "channel": channel_class("channel", config), "device": device_family("user_os", config), "menu": F.col("main_menu"),
        "recipe": F.col("recipe_name"), "closer": closer,
    }
    named = F.array(*[F.struct(F.lit(name).alias("dimension"), item.cast("string").alias("item")) for name, item in items.items()])
    ended = F.col("ended_at")
    counts = (
        chats.filter((F.col("status") == config.resolved_status) & F.col("room_code").isNotNull() & ended.isNotNull())
        .select("client_id", (F.year(ended) * 12 + F.month(ended) - 1).alias("at"), F.inline(named))
        .groupBy("client_id", "at", "dimension", "item").agg(F.count(F.lit(1)).alias("n"))
    )
    client = Window.partitionBy("client_id")
    serves = F.array(
        F.struct(F.col("at").alias("month_at"), F.col("n").alias("now"), F.lit(0).cast("long").alias("earlier")),
        F.struct((F.col("at") + 1).alias("month_at"), F.lit(0).cast("long").alias("now"), F.col("n").alias("earlier")),
    )
    compared = (
        counts.select("*", F.min("at").over(client).alias("first"), F.max("at").over(client).alias("last"))
        .select("client_id", "dimension", "item", "first", "last", F.inline(serves))
        .filter("month_at > first and month_at <= last")
        .groupBy("client_id", "month_at", "dimension", "item").agg(F.sum("now").alias("chats"), F.sum("earlier").alias("chats_before"))
        .withColumn("change", F.col("chats") - F.col("chats_before"))
    )
    by_size = Window.partitionBy("client_id", "month_at").orderBy(F.abs("change").desc())
    return compared.select(
        "client_id", F.floor(F.col("month_at") / 12).cast("int").alias("year"), (F.col("month_at") % 12 + 1).cast("int").alias("month"),
        "dimension", "item", "chats", "chats_before", "change", F.rank().over(by_size).alias("driver_rank"),
    )
