"""Agent views: hourly load, first-response SLA, per-agent scorecards and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.config import DEFAULT, ReportConfig
from chatlens.operators.reports import agent_chat_filter


def agent_hourly_load(chats: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """Resolved agent-closed chats and distinct agents per client, month and hour."""
    return (
        chats.filter(agent_chat_filter(config) & F.col("ended_at").isNotNull())
        .groupBy("client_id", F.month("ended_at").alias("month"), F.hour("ended_at").alias("hour"))
        .agg(F.count("room_code").alias("chats"), F.count_distinct("closed_by").alias("agents"))
        .withColumn("chats_per_agent", F.col("chats") / F.col("agents"))
    )


def first_response_sla(chats: DataFrame, limit_seconds: int = 60, config: ReportConfig = DEFAULT) -> DataFrame:
    """Share of resolved agent chats whose first response took over ``limit_seconds``."""
    return (
        chats.filter(agent_chat_filter(config) & F.col("first_response_sec").isNotNull())
        .groupBy("client_id", F.month("ended_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("measured"),
            F.count(F.when(F.col("first_response_sec") > limit_seconds, 1)).alias("breaches"),
        )
        .withColumn("breach_rate", F.col("breaches") / F.col("measured"))
    )


def agent_scorecard(chats: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """Per client, agent and month: chats, mean first response and survey results."""
    submitted = F.col("csat_submitted_at").isNotNull()
    return (
        chats.filter(agent_chat_filter(config))
        .groupBy("client_id", F.col("closed_by").alias("agent"), F.month("ended_at").alias("month"))
        .agg(
            F.count("room_code").alias("chats"),
            F.avg("first_response_sec").alias("mean_first_response_sec"),
            F.count(F.when(submitted, 1)).alias("surveys"),
            F.avg(F.when(submitted, F.col("csat_score"))).alias("mean_csat"),
        )
    )


def agent_profiles(chats: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """Per client and agent: workload and response-time distribution features."""
    return (
        chats.filter(agent_chat_filter(config))
        .groupBy("client_id", F.col("closed_by").alias("agent"))
        .agg(
            F.count(F.lit(1)).alias("chats"),
            F.count_distinct(F.year("ended_at") * 12 + F.month("ended_at")).alias("active_months"),
            F.percentile_approx("first_response_sec", [0.5, 0.9], 1000).alias("first_q"),
            F.avg("total_response_sec").alias("mean_total_sec"),
            F.avg("mean_response_sec").alias("mean_avg_sec"),
        )
        .select(
            "client_id",
            "agent",
            "chats",
            (F.col("chats") / F.greatest(F.col("active_months"), F.lit(1))).alias("chats_per_month"),
            F.col("first_q")[0].cast("double").alias("first_p50_sec"),
            F.col("first_q")[1].cast("double").alias("first_p90_sec"),
            "mean_total_sec",
            "mean_avg_sec",
        )
    )
