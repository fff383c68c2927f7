"""Lookup tables over the distinct texts of an export column.

Each function takes the raw export table, keeps the distinct non-NULL texts of the
columns it covers (pooled where several columns share a format) and applies one
column function to them. The distinct step is a hash aggregate with map-side
combining, so a text repeated millions of times costs one row per partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.config import DEFAULT, ReportConfig
from chatlens.functions.classify import channel_class, device_family, flow_last_step, flow_step_count
from chatlens.functions.parsing import duration_seconds, parse_timestamp

TIME_COLUMNS = ("chat_end_time", "csat_triggered_at", "csat_submitted_at")
DURATION_COLUMNS = ("first_agent_first_response_time", "total_agent_response_time", "average_agent_response_time")


def _pooled_distinct(raw: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Distinct non-NULL texts of several columns as one ``raw`` column.

    Each column is de-duplicated before the union so that the union carries at most
    one row per distinct text and column."""
    parts = [raw.select(F.col(c).alias("raw")).where(F.col("raw").isNotNull()).distinct() for c in columns]
    return reduce(DataFrame.unionAll, parts).distinct()


def timestamp_values(raw: DataFrame) -> DataFrame:
    """Every distinct time text of the export with its zone-free reading (or NULL)."""
    return _pooled_distinct(raw, TIME_COLUMNS).select("raw", parse_timestamp("raw").alias("parsed"))


def duration_values(raw: DataFrame) -> DataFrame:
    """Every distinct duration text of the export with its whole seconds (or NULL)."""
    return _pooled_distinct(raw, DURATION_COLUMNS).select("raw", duration_seconds("raw").alias("seconds"))


def device_family_values(raw: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    return (
        raw.select("user_os").where(F.col("user_os").isNotNull()).distinct()
        .select("user_os", device_family("user_os", config).alias("device_family"))
    )


def channel_class_values(raw: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    return (
        raw.select("chat_channel").where(F.col("chat_channel").isNotNull()).distinct()
        .select("chat_channel", channel_class("chat_channel", config).alias("channel_class"))
    )


def flow_last_step_values(raw: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    return (
        raw.select("recipe_flow").where(F.col("recipe_flow").isNotNull()).distinct()
        .select(
            "recipe_flow",
            flow_last_step("recipe_flow", config).alias("last_step"),
            flow_step_count("recipe_flow", config).alias("step_count"),
        )
    )
