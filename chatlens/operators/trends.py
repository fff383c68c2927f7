"""Calendar trends: rolling six-month windows, month-over-month change, daily
anomalies, industry roll-ups and a daily volume forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.config import DEFAULT, ReportConfig
from chatlens.operators.reports import year_month_chat_summary


def _resolved_with_end(chats: DataFrame, config: ReportConfig) -> DataFrame:
    return chats.filter((F.col("status") == config.resolved_status) & F.col("ended_at").isNotNull())


def _month_index(ts) -> F.Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def _index_to_date(idx) -> F.Column:
    return F.make_date(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))


def six_month_window_summary(chats: DataFrame, months: int = 6, config: ReportConfig = DEFAULT) -> DataFrame:
    """Per client and calendar month (first to last active month, gaps filled):
    chats in the month, chats and distinct users in it and the five months before.

    A user is counted from an active month until the windows holding it end, and an
    earlier active month's windows are not counted again. So each active month adds the
    user once and takes them away once, and running sums give the distinct users."""
    kept = _resolved_with_end(chats, config).select("client_id", "user_id", "room_code", _month_index("ended_at").alias("m"))
    month_chats = kept.groupBy("client_id", "m").agg(F.count("room_code").alias("month_chats"))
    span = month_chats.groupBy("client_id").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    calendar = span.select("client_id", F.explode(F.sequence("lo", "hi")).alias("m"), "hi")
    active = kept.filter(F.col("user_id").isNotNull()).select("client_id", "user_id", "m").distinct()
    before = F.lag("m").over(Window.partitionBy("client_id", "user_id").orderBy("m"))
    spans = active.select("client_id", F.greatest("m", before + months).alias("start"), (F.col("m") + months).alias("end"))
    users = (
        spans.groupBy("client_id", "start", "end").agg(F.count(F.lit(1)).alias("n"))
        .select("client_id", F.inline(F.array(
            F.struct(F.col("start").alias("m"), F.col("n").alias("change")), F.struct(F.col("end").alias("m"), (-F.col("n")).alias("change")),
        )))
        .groupBy("client_id", "m").agg(F.sum("change").alias("change"))
    )
    base = calendar.join(month_chats, ["client_id", "m"], "left").join(users, ["client_id", "m"], "left")
    w = Window.partitionBy("client_id").orderBy("m").rangeBetween(-(months - 1), 0)
    so_far = Window.partitionBy("client_id").orderBy("m").rangeBetween(Window.unboundedPreceding, 0)
    return base.select(
        "client_id",
        _index_to_date(F.col("m")).alias("month_start"),
        F.coalesce("month_chats", F.lit(0)).cast("bigint").alias("month_chats"),
        F.coalesce(F.sum("month_chats").over(w), F.lit(0)).cast("bigint").alias("window_chats"),
        F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast("bigint").alias("window_users"),
    )


def monthly_trend(chats: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """Each calendar month's resolved chats and unique users against the month before."""
    summary = year_month_chat_summary(chats, config).filter(F.col("year").isNotNull())
    idx = F.col("year") * 12 + F.col("month") - 1
    cur = summary.select("client_id", "year", "month", "incoming_chats", "unique_users", idx.alias("i"))
    prev = summary.select(
        "client_id",
        (idx + 1).alias("i"),
        F.col("incoming_chats").alias("prev_chats"),
        F.col("unique_users").alias("prev_users"),
    )
    joined = cur.join(prev, ["client_id", "i"], "left")
    change = F.col("incoming_chats") - F.col("prev_chats")
    return joined.select(
        "client_id",
        "year",
        "month",
        "incoming_chats",
        "unique_users",
        "prev_chats",
        "prev_users",
        change.alias("chat_change"),
        F.when(F.col("prev_chats") != 0, change / F.col("prev_chats") * 100).alias("chat_change_pct"),
    )


def daily_resolved_counts(chats: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """Resolved chats per client and date, with 0 on dates between the client's
    first and last date that have none."""
    daily = (
        _resolved_with_end(chats, config)
        .filter(F.col("room_code").isNotNull())
        .groupBy("client_id", F.to_date("ended_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("chats"))
    )
    span = daily.groupBy("client_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select("client_id", F.explode(F.sequence("lo", "hi")).alias("day"))
    return calendar.join(daily, ["client_id", "day"], "left").select(
        "client_id", "day", F.coalesce("chats", F.lit(0)).cast("bigint").alias("chats")
    )


def daily_volume_anomalies(chats: DataFrame, days: int = 28, threshold: float = 3.0, config: ReportConfig = DEFAULT) -> DataFrame:
    """Days whose resolved chat count is ``threshold`` or more population standard
    deviations away from the mean of the client's previous ``days`` days."""
    counts = daily_resolved_counts(chats, config)
    w = Window.partitionBy("client_id").orderBy("day").rowsBetween(-days, -1)
    scored = counts.select(
        "client_id",
        "day",
        "chats",
        F.count(F.lit(1)).over(w).alias("n"),
        F.avg("chats").over(w).alias("baseline_mean"),
        F.stddev_pop("chats").over(w).alias("baseline_sd"),
    ).filter((F.col("n") == days) & (F.col("baseline_sd") > 0))
    z = (F.col("chats") - F.col("baseline_mean")) / F.col("baseline_sd")
    return scored.select("client_id", "day", "chats", "baseline_mean", "baseline_sd", z.alias("z")).filter(
        F.abs(F.col("z")) >= threshold
    )


def industry_monthly_volume(chats: DataFrame, accounts: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """Resolved chats, clients and distinct (client, user) pairs per industry, active
    flag and calendar month. Chats are reduced to one row per client, month and user
    before meeting the account list, so the join carries aggregates, not chats."""
    per_user = (
        _resolved_with_end(chats, config)
        .groupBy("client_id", F.year("ended_at").alias("year"), F.month("ended_at").alias("month"), "user_id")
        .agg(F.count("room_code").alias("n"))
    )
    acc = accounts.select("client_id", "industry", "active")
    joined = per_user.join(acc, "client_id", "left")
    return joined.groupBy("industry", "active", "year", "month").agg(
        F.count_distinct("client_id").alias("clients"),
        F.sum("n").cast("bigint").alias("chats"),
        F.count_distinct(F.when(F.col("user_id").isNotNull(), F.struct("client_id", "user_id"))).alias("users"),
    )


def chat_volume_forecast(chats: DataFrame, horizon_days: int = 28, weeks: int = 4, config: ReportConfig = DEFAULT) -> DataFrame:
    """Daily resolved chat forecast per client for ``horizon_days`` after its last day.

    Seasonal-naive by weekday: the forecast for a future date is the mean count of
    the same weekday over the client's last ``weeks`` weeks of history, with a band
    of plus or minus two standard deviations of those counts (floored at 0)."""
    counts = daily_resolved_counts(chats, config)
    last = counts.groupBy("client_id").agg(F.max("day").alias("last_day"))
    recent = counts.join(last, "client_id").filter(F.col("day") > F.date_sub("last_day", 7 * weeks))
    profile = recent.groupBy("client_id", F.dayofweek("day").alias("dow")).agg(
        F.avg("chats").alias("mean"), F.stddev_pop("chats").alias("sd"), F.count(F.lit(1)).alias("weeks_seen")
    )
    future = last.select(
        "client_id",
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days))).alias("day"),
    ).withColumn("dow", F.dayofweek("day"))
    return future.join(profile, ["client_id", "dow"], "left").select(
        "client_id",
        "day",
        F.coalesce("mean", F.lit(0.0)).alias("forecast_chats"),
        F.greatest(F.lit(0.0), F.coalesce(F.col("mean") - 2 * F.col("sd"), F.lit(0.0))).alias("lower"),
        F.coalesce(F.col("mean") + 2 * F.col("sd"), F.lit(0.0)).alias("upper"),
        F.coalesce("weeks_seen", F.lit(0)).alias("weeks_seen"),
    )
