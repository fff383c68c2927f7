"""Load accounting and month-wide summaries over the hourly volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.config import DEFAULT, ReportConfig
from chatlens.operators.reports import hourly_volume


def loaded_row_count(raw: DataFrame) -> DataFrame:
    """Rows and distinct files loaded per client, repeats and NULL room codes included."""
    return raw.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_distinct("file_name").alias("files_loaded"),
    )


def all_months_hourly_volume(chats: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """The hourly volume report for all twelve report months from one aggregate."""
    return hourly_volume(chats, None, config).select("client_id", "report_month", "hour", "total_chats")


def peak_hour(hourly_all: DataFrame) -> DataFrame:
    """Busiest hour per client and report month, ties to the smallest hour.

    ``max(struct(total, -hour))`` picks the peak inside the aggregate, so no sort or
    window is needed; months whose hours sum to 0 are left out."""
    return (
        hourly_all.groupBy("client_id", "report_month")
        .agg(
            F.max(F.struct(F.col("total_chats").alias("n"), (-F.col("hour")).alias("neg_hour"))).alias("peak"),
            F.sum("total_chats").alias("month_chats"),
        )
        .filter(F.col("month_chats") > 0)
        .select(
            "client_id",
            "report_month",
            (-F.col("peak.neg_hour")).cast("int").alias("peak_hour"),
            F.col("peak.n").alias("peak_chats"),
            F.col("month_chats").cast("bigint").alias("month_chats"),
            (F.col("peak.n") / F.col("month_chats")).alias("peak_share"),
        )
    )
