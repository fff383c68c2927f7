"""Data-quality views of the raw export: unreadable values, repeats and arrivals.

All are single-pass aggregates keyed by client or file, so partial aggregation
absorbs a client that holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.config import EXPORT_FIELDS
from chatlens.functions.times import epoch_micros
from chatlens.functions.parsing import duration_seconds, parse_score, parse_timestamp

# Columns with a typed reading, in checking order, and the reader of each.
READERS = (
    ("chat_end_time", parse_timestamp),
    ("csat_triggered_at", parse_timestamp),
    ("csat_submitted_at", parse_timestamp),
    ("csat_score", parse_score),
    ("first_agent_first_response_time", duration_seconds),
    ("total_agent_response_time", duration_seconds),
    ("average_agent_response_time", duration_seconds),
)


def unreadable(column: str) -> Column:
    """True when the column holds text that its reader turns into NULL."""
    reader = dict(READERS)[column]
    return F.col(column).isNotNull() & reader(column).isNull()


def bad_row_quarantine(raw: DataFrame) -> DataFrame:
    """Rows with at least one unreadable typed field, naming the failing columns."""
    flags = F.array(*[F.when(unreadable(c), F.lit(c)) for c, _ in READERS])
    bad = F.filter(flags, lambda x: x.isNotNull())
    return (
        raw.select("client_id", "file_name", "room_code", bad.alias("bad_columns"))
        .filter(F.size("bad_columns") > 0)
    )


def export_quality_profile(raw: DataFrame) -> DataFrame:
    """Per client and export column: rows, NULL values and unreadable values."""
    typed = {c for c, _ in READERS}
    measures = [F.count(F.lit(1)).alias("total_rows")]
    for c in EXPORT_FIELDS:
        measures.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__null"))
        measures.append(
            (F.count(F.when(unreadable(c), 1)) if c in typed else F.lit(0).cast("bigint")).alias(f"{c}__bad")
        )
    wide = raw.groupBy("client_id").agg(*measures)
    pairs = ", ".join(f"'{c}', `{c}__null`, `{c}__bad`" for c in EXPORT_FIELDS)
    return wide.selectExpr(
        "client_id", "total_rows", f"stack({len(EXPORT_FIELDS)}, {pairs}) AS (column_name, null_rows, bad_rows)"
    ).select("client_id", "column_name", "total_rows", "null_rows", "bad_rows")


def duplicate_export_rows(raw: DataFrame) -> DataFrame:
    """Per client: rows, distinct rows, exact repeats and chats exported in more
    than one file."""
    totals = raw.groupBy("client_id").agg(F.count(F.lit(1)).alias("total_rows"))
    distinct = raw.distinct().groupBy("client_id").agg(F.count(F.lit(1)).alias("distinct_rows"))
    rooms = (
        raw.filter(F.col("room_code").isNotNull())
        .groupBy("client_id", "room_code")
        .agg(F.count_distinct("file_name").alias("files"))
        .groupBy("client_id")
        .agg(F.count(F.when(F.col("files") > 1, 1)).alias("reexported_rooms"))
    )
    return (
        totals.join(distinct, "client_id")
        .join(rooms, "client_id", "left")
        .select(
            "client_id",
            "total_rows",
            "distinct_rows",
            (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
            F.coalesce("reexported_rooms", F.lit(0)).cast("bigint").alias("reexported_rooms"),
        )
    )


def canonical_user_id(user_id: Column | str) -> Column:
    """Decimal user id without leading zeros ('0' when nothing is left); NULL unless
    the text is made only of ASCII digits."""
    u = F.col(user_id) if isinstance(user_id, str) else user_id
    stripped = F.regexp_replace(u, r"^0+", "")
    return F.when(u.rlike(r"\A[0-9]+\z"), F.when(stripped == "", F.lit("0")).otherwise(stripped))


def user_id_variants(raw: DataFrame) -> DataFrame:
    """User ids written in two or more forms (e.g. with leading zeros), per client."""
    return (
        raw.select("client_id", "user_id", canonical_user_id("user_id").alias("canonical_user_id"))
        .filter(F.col("canonical_user_id").isNotNull())
        .groupBy("client_id", "canonical_user_id")
        .agg(F.array_sort(F.collect_set("user_id")).alias("variants"), F.count(F.lit(1)).alias("rows"))
        .filter(F.size("variants") >= 2)
    )


def export_file_manifest(raw: DataFrame) -> DataFrame:
    """Per export file: client, rows, arrival range and chat end-time range."""
    ended = parse_timestamp("chat_end_time")
    return raw.groupBy("file_name").agg(
        F.min("client_id").alias("client_id"),
        F.count(F.lit(1)).alias("rows"),
        F.min("exported_at").alias("first_arrival"),
        F.max("exported_at").alias("last_arrival"),
        F.min(ended).alias("first_end"),
        F.max(ended).alias("last_end"),
        F.count(F.when(unreadable("chat_end_time"), 1)).alias("unreadable_end"),
    )


def account_export_coverage(accounts: DataFrame, raw: DataFrame) -> DataFrame:
    """Every account with how much it exported (0 rows and files when nothing)."""
    per_client = raw.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("file_name").alias("files"),
        F.max(parse_timestamp("chat_end_time")).alias("last_end"),
        F.max("exported_at").alias("last_export"),
    )
    return accounts.select("client_id", "active").join(per_client, "client_id", "left").select(
        "client_id",
        "active",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        "last_end",
        "last_export",
        (F.coalesce("rows", F.lit(0)) > 0).alias("exporting"),
    )


def late_export_rows(chats: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Per client and calendar month of chat end: rows that landed more than
    ``late_after_hours`` after the chat ended, and the largest lag in days."""
    lag = epoch_micros("exported_at") - epoch_micros("ended_at")
    return (
        chats.filter(F.col("ended_at").isNotNull())
        .select("client_id", F.year("ended_at").alias("year"), F.month("ended_at").alias("month"), lag.alias("lag"))
        .groupBy("client_id", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("lag") > late_after_hours * 3_600_000_000, 1)).alias("late_rows"),
            F.floor(F.max("lag") / 86_400_000_000).cast("bigint").alias("max_lag_days"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
    )


def report_restatements(chats: DataFrame, close_day: int = 3, resolved: str = "RESOLVED") -> DataFrame:
    """Client months whose resolved chat count changes once rows that arrived after
    the month's close (start of day ``close_day`` of the next month) are included."""
    next_month = F.add_months(F.to_date("ended_at"), 1)
    zero = F.lit(0)
    close = F.make_timestamp_ntz(F.year(next_month), F.month(next_month), F.lit(close_day), zero, zero, zero)
    return (
        chats.filter((F.col("status") == resolved) & F.col("ended_at").isNotNull())
        .groupBy("client_id", F.year("ended_at").alias("year"), F.month("ended_at").alias("month"))
        .agg(
            F.count(F.when(F.col("exported_at") < close, F.col("room_code"))).alias("chats_at_close"),
            F.count("room_code").alias("chats_final"),
        )
        .filter(F.col("chats_at_close") != F.col("chats_final"))
        .withColumn("added", F.col("chats_final") - F.col("chats_at_close"))
    )
