"""Satisfaction-survey breakdowns by recipe and by channel and device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.config import DEFAULT, ReportConfig
from chatlens.functions.classify import channel_class, device_family


def _submitted():
    return F.col("csat_submitted_at").isNotNull()


def csat_by_recipe(chats: DataFrame, low_score: float = 2.0) -> DataFrame:
    """Per client, recipe name and trigger month: triggers, submissions, mean score
    (half up to 2 decimals) and submissions scoring ``low_score`` or less."""
    submitted = _submitted()
    return (
        chats.filter(F.col("csat_triggered_at").isNotNull())
        .groupBy("client_id", "recipe_name", F.month("csat_triggered_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("triggered"),
            F.count(F.when(submitted, 1)).alias("submitted"),
            F.round(F.avg(F.when(submitted, F.col("csat_score"))), 2).alias("mean_score"),
            F.count(F.when(submitted & (F.col("csat_score") <= low_score), 1)).alias("low_scores"),
        )
    )


def csat_by_channel_device(chats: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """Per client, channel class and device family: triggers, submissions, submit
    rate and mean score."""
    submitted = _submitted()
    return (
        chats.filter(F.col("csat_triggered_at").isNotNull())
        .groupBy(
            "client_id",
            channel_class("channel", config).alias("channel_class"),
            device_family("user_os", config).alias("device_family"),
        )
        .agg(
            F.count(F.lit(1)).alias("triggered"),
            F.count(F.when(submitted, 1)).alias("submitted"),
            F.avg(F.when(submitted, F.col("csat_score"))).alias("mean_score"),
        )
        .select(
            "client_id", "channel_class", "device_family", "triggered", "submitted",
            (F.col("submitted") / F.col("triggered")).alias("submit_rate"), "mean_score",
        )
    )
