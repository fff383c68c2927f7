"""The ten monthly chat reports, computed for every client in one pass each.

Each report is a pure function of the canonical chat table (see
``chatlens.sources.typed``) and returns one row per client and report key, with
``client_id`` first. Five reports are scoped to a report month (any year); the
other five cover the whole input. Conventions shared by all of them:

* a *chat* is a kept row with a non-NULL ``room_code``; repeated rows all count,
  so counts use ``count(room_code)``, never ``count(*)`` or de-duplication;
* months are month numbers 1-12 with years merged, and a NULL end time forms the
  NULL month group;
* a NULL closer, channel or OS is in a total but in no bucket.

Plans are single-scan hash aggregates with map-side partial aggregation, keyed by
client and report key, so a client holding a large share of rows is pre-combined
before the shuffle. The two reports with recurring users use a two-level aggregate
(per client, month and user, then per client and month) instead of a join.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.config import DEFAULT, ReportConfig
from chatlens.functions.classify import channel_class, device_family, flow_last_step

CLIENT = "client_id"


def _chats(pred: Column | None = None) -> Column:
    """Count of chats (non-NULL room codes), optionally only where ``pred`` holds."""
    code = F.col("room_code")
    return F.count(code if pred is None else F.when(pred, code))


def _resolved(config: ReportConfig) -> Column:
    return F.col("status") == config.resolved_status


def _bot(config: ReportConfig) -> Column:
    return F.col("closed_by") == config.bot_closer


def _agent(config: ReportConfig) -> Column:
    return F.col("closed_by") != config.bot_closer


def _scope(chats: DataFrame, month: int | None, ts: str = "ended_at") -> tuple[DataFrame, list[Column]]:
    """Rows of the report month, or with ``month=None`` rows of every month 1-12
    plus a ``report_month`` grouping key, so all twelve months come from one pass."""
    if month is None:
        return chats.filter(F.month(ts).isNotNull()), [F.month(ts).alias("report_month")]
    return chats.filter(F.month(ts) == F.lit(month)), []


def _recurring_flag(count_col: str, user_col: str = "user_id") -> Column:
    """Per (month, user) group: 1 if it repeats with a user, 0 if only the NULL user
    repeats, NULL when the group does not repeat. Summed, this gives NULL when no
    group repeats, as the recurring-user counts require."""
    return F.when(F.col(count_col) > 1, F.when(F.col(user_col).isNotNull(), 1).otherwise(0))


def chat_summary(chats: DataFrame, keys: dict[str, Column], config: ReportConfig = DEFAULT) -> DataFrame:
    """Resolved chat volume, unique and recurring users and the bot/agent split per
    client and the given period keys (name -> expression over the chat end time).

    Recurring users come from a first aggregate per (client, period, user) whose
    counts are summed again per (client, period); a user with more than one chat
    adds 1, the NULL user 0, and periods where no group repeats stay NULL, as does
    the NULL period."""
    names = list(keys)
    per_user = (
        chats.filter(_resolved(config))
        .groupBy(CLIENT, *[e.alias(n) for n, e in keys.items()], "user_id")
        .agg(
            _chats().alias("n"),
            _chats(_bot(config)).alias("bot"),
            _chats(_agent(config)).alias("agent"),
        )
    )
    return summary_from_user_counts(per_user, names)


def summary_from_user_counts(per_user: DataFrame, periods: list[str] | None = None) -> DataFrame:
    """Second level of the chat summary: from (client, period..., user) rows with chat
    counts ``n``, ``bot`` and ``agent`` to one row per client and period."""
    names = periods or ["month"]
    period_known = F.col(names[-1]).isNotNull()
    return per_user.groupBy(CLIENT, *names).agg(
        F.sum("n").alias("incoming_chats"),
        F.count("user_id").alias("unique_users"),
        F.when(period_known, F.sum(_recurring_flag("n"))).cast("bigint").alias("recurring_users"),
        F.sum("bot").alias("closed_by_bot"),
        F.sum("agent").alias("closed_by_agent"),
    )


def monthly_chat_summary(chats: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """Resolved chat volume, unique and recurring users and the bot/agent split per
    client and month number of chat end (years merged)."""
    return chat_summary(chats, {"month": F.month("ended_at")}, config)


def year_month_chat_summary(chats: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """The monthly chat summary keyed by calendar year and month."""
    return chat_summary(chats, {"year": F.year("ended_at"), "month": F.month("ended_at")}, config)


def repeat_users(chats: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """Per client and month: users with more than one resolved chat, counted before
    any combination with the monthly totals. Months where no (month, user) group
    repeats are absent; 0 when only the NULL user repeats."""
    per_user = (
        chats.filter(_resolved(config))
        .groupBy(CLIENT, F.month("ended_at").alias("month"), "user_id")
        .agg(_chats().alias("n"))
        .filter(F.col("n") > 1)
    )
    return per_user.groupBy(CLIENT, "month").agg(F.count("user_id").alias("recurring_users"))


def hourly_channel_device_mix(chats: DataFrame, month: int | None, config: ReportConfig = DEFAULT) -> DataFrame:
    """Resolved chats of the report month per client and hour of chat end, split by
    channel class and device family."""
    scoped, by_month = _scope(chats.filter(_resolved(config)), month)
    kept = scoped.select(
        CLIENT,
        *by_month,
        F.hour("ended_at").alias("hour"),
        "room_code",
        channel_class("channel", config).alias("channel_class"),
        device_family("user_os", config).alias("device_family"),
    )
    ch, dev = F.col("channel_class"), F.col("device_family")
    keys = [CLIENT, *(["report_month"] if by_month else []), "hour"]
    return kept.groupBy(*keys).agg(
        _chats().alias("total_chats"),
        _chats(ch == "livechat").alias("channel_livechat"),
        _chats(ch == "whatsapp").alias("channel_whatsapp"),
        _chats(ch == "other").alias("channel_other"),
        _chats(dev == "Android").alias("device_android"),
        _chats(dev == "iOS").alias("device_ios"),
        _chats(dev == "macOS").alias("device_macos"),
        _chats(dev == "Windows").alias("device_windows"),
        _chats(dev == "other").alias("device_other"),
    )


def hourly_volume(chats: DataFrame, month: int | None, config: ReportConfig = DEFAULT) -> DataFrame:
    """Resolved chats of the report month per client and hour of chat end."""
    scoped, by_month = _scope(chats.filter(_resolved(config)), month)
    return scoped.groupBy(CLIENT, *by_month, F.hour("ended_at").alias("hour")).agg(_chats().alias("total_chats"))


def weekday_volume(chats: DataFrame, month: int | None, config: ReportConfig = DEFAULT) -> DataFrame:
    """Resolved chats of the report month per client and weekday, Monday = 0."""
    scoped, by_month = _scope(chats.filter(_resolved(config)), month)
    return scoped.groupBy(CLIENT, *by_month, F.weekday("ended_at").alias("weekday")).agg(
        _chats().alias("total_chats")
    )


def monthly_csat(chats: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """Survey funnel per client and trigger month, any chat status: triggered and
    submitted surveys, submitting and recurring users, bot/agent split and mean score."""
    submitted = F.col("csat_submitted_at").isNotNull()
    per_user = (
        chats.filter(F.col("csat_triggered_at").isNotNull())
        .groupBy(CLIENT, F.month("csat_triggered_at").alias("month"), "user_id")
        .agg(
            F.count(F.lit(1)).alias("triggered"),
            F.count(F.when(submitted, 1)).alias("submitted"),
            F.count(F.when(submitted & _bot(config), 1)).alias("bot"),
            F.count(F.when(submitted & _agent(config), 1)).alias("agent"),
            F.sum(F.when(submitted, F.col("csat_score"))).alias("score_sum"),
            F.count(F.when(submitted, F.col("csat_score"))).alias("score_n"),
        )
    )
    return per_user.groupBy(CLIENT, "month").agg(
        F.sum("triggered").alias("total_triggered_csat"),
        F.sum("submitted").alias("total_submitted_csat"),
        F.count(F.when(F.col("submitted") > 0, F.col("user_id"))).alias("unique_user_submitted_csat"),
        F.sum("bot").alias("bot_submitted_csat"),
        F.sum("agent").alias("agent_submitted_csat"),
        F.round(F.try_divide(F.sum("score_sum"), F.sum("score_n")), 2).alias("avg_csat_score"),
        F.sum(_recurring_flag("submitted")).cast("bigint").alias("recurring_user_submitted_csat"),
    )


def monthly_menu_usage(chats: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """Resolved chats per client, month of chat end and exact main-menu text."""
    return (
        chats.filter(_resolved(config) & F.col("main_menu").isNotNull())
        .groupBy(CLIENT, F.month("ended_at").alias("month"), "main_menu")
        .agg(_chats().alias("main_menu_chat_counts"))
    )


def bot_drop_points(chats: DataFrame, month: int | None, config: ReportConfig = DEFAULT) -> DataFrame:
    """Bot-closed chats of the report month, any status, per client and the last
    script step they reached (the untrimmed text after the last separator)."""
    scoped, by_month = _scope(chats.filter(_bot(config)), month)
    return scoped.groupBy(CLIENT, *by_month, flow_last_step("flow", config).alias("drops_at")).agg(
        _chats().alias("total_chats")
    )


def agent_chat_filter(config: ReportConfig = DEFAULT) -> Column:
    """Resolved chats closed by a human agent: closer not NULL and not excluded."""
    return _resolved(config) & ~F.col("closed_by").isin(*config.excluded_agent_closers)


def monthly_agent_response(chats: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """Mean first, total and average agent response seconds (1 decimal) per client
    and month of chat end, over resolved agent-closed chats."""
    return (
        chats.filter(agent_chat_filter(config))
        .groupBy(CLIENT, F.month("ended_at").alias("month"))
        .agg(
            F.round(F.avg("first_response_sec"), 1).alias("avg_FirstAgentFirstResponseTime_sec"),
            F.round(F.avg("total_response_sec"), 1).alias("avg_TotalAgentResponseTime_sec"),
            F.round(F.avg("mean_response_sec"), 1).alias("AverageAgentResponseTime_sec"),
        )
    )


def monthly_recipe_usage(chats: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """Resolved chats per client, month of chat end and recipe name (ids sharing a
    name merge; NULL is a group)."""
    return (
        chats.filter(_resolved(config))
        .groupBy(CLIENT, F.month("ended_at").alias("month"), F.col("recipe_name").alias("RecipeName"))
        .agg(_chats().alias("total_chats"))
    )


def bot_closure_reasons(chats: DataFrame, month: int | None, config: ReportConfig = DEFAULT) -> DataFrame:
    """Resolved bot-closed chats of the report month per client and exact closing comment."""
    scoped, by_month = _scope(chats.filter(_resolved(config) & _bot(config)), month)
    return scoped.groupBy(CLIENT, *by_month, "closing_comment").agg(_chats().alias("total_chats"))


@dataclass(frozen=True)
class Report:
    """A report of the monthly suite: its output folder and how to compute it."""

    name: str
    folder: str
    build: Callable[..., DataFrame]
    month_scoped: bool
    needs_menu: bool = False

    def compute(self, chats: DataFrame, month: int | None, config: ReportConfig = DEFAULT) -> DataFrame:
        """The report for one month; with ``month=None`` a month-scoped report is
        computed for all twelve months at once, keyed by ``report_month``."""
        if self.month_scoped:
            return self.build(chats, month, config)
        return self.build(chats, config)


# The ten reports of the monthly suite, in publishing order.
SUITE: tuple[Report, ...] = (
    Report("monthly_chat_summary", "chat_metrics", monthly_chat_summary, False),
    Report("hourly_channel_device_mix", "channel_metrics", hourly_channel_device_mix, True),
    Report("hourly_volume", "hourly_metrics", hourly_volume, True),
    Report("weekday_volume", "weekday_metrics", weekday_volume, True),
    Report("monthly_csat", "csat_metrics", monthly_csat, False),
    Report("monthly_menu_usage", "menu_metrics", monthly_menu_usage, False, needs_menu=True),
    Report("bot_drop_points", "drops_metrics", bot_drop_points, True),
    Report("monthly_agent_response", "agent_metrics", monthly_agent_response, False),
    Report("monthly_recipe_usage", "recipe_metrics", monthly_recipe_usage, False),
    Report("bot_closure_reasons", "bot_closure_metrics", bot_closure_reasons, True),
)

BY_NAME = {r.name: r for r in SUITE}
BY_FOLDER = {r.folder: r for r in SUITE}
