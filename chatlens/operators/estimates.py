"""Approximate aggregates and reproducible sampling.

These trade exactness for bounded memory: HyperLogLog sketches for distinct users
and Greenwald-Khanna summaries for quantiles merge across partitions, so a group of
any size costs a fixed-size state per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.config import DEFAULT, ReportConfig
from chatlens.functions.classify import device_family, os_major_version
from chatlens.operators.reports import agent_chat_filter


def approx_unique_users(chats: DataFrame, lg_k: int = 14, config: ReportConfig = DEFAULT) -> DataFrame:
    """Per client and month of chat end: resolved rows (exact) and a HyperLogLog
    estimate of distinct users.

    The DataSketches HLL sketch with 2^lg_k buckets (about 0.8% relative error at
    lg_k = 14) keeps small groups as exact coupon lists, so a group of a few users
    is counted exactly rather than losing one to a bucket collision."""
    return (
        chats.filter(F.col("status") == config.resolved_status)
        .groupBy("client_id", F.month("ended_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("approx_users"),
        )
    )


def approx_first_response_quantiles(chats: DataFrame, accuracy: int = 10000, config: ReportConfig = DEFAULT) -> DataFrame:
    """Approximate median, 90th and 99th percentile of first-response seconds per
    client and month, from mergeable quantile summaries (rank error ~ 1/accuracy)."""
    q = F.percentile_approx("first_response_sec", [0.5, 0.9, 0.99], accuracy)
    return (
        chats.filter(agent_chat_filter(config) & F.col("first_response_sec").isNotNull())
        .groupBy("client_id", F.month("ended_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("measured"), q.alias("q"))
        .select(
            "client_id",
            "month",
            "measured",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def chat_audit_sample(raw: DataFrame, fraction: float = 0.01, seed: int = 17, resolved: str = "RESOLVED") -> DataFrame:
    """A reproducible Bernoulli sample of each client's distinct resolved chats.

    A row is chosen when a seeded 64-bit hash of all its columns falls below
    ``fraction`` of the hash range, so the choice depends only on the row and the
    seed, never on partitioning, task retries or the order rows arrive in."""
    population = raw.filter((F.col("room_status") == resolved) & F.col("room_code").isNotNull()).distinct()
    h = F.xxhash64(*[F.col(c) for c in raw.columns], F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 40)) / float(1 << 40))
    return population.filter(u < fraction).select("client_id", "room_code", "file_name", "chat_end_time")


def os_version_mix(chats: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """Resolved chats per client, month, device family and OS major version."""
    return (
        chats.filter(F.col("status") == config.resolved_status)
        .groupBy(
            "client_id",
            F.month("ended_at").alias("month"),
            device_family("user_os", config).alias("device_family"),
            os_major_version("user_os").alias("major_version"),
        )
        .agg(F.count("room_code").alias("chats"))
    )
