"""Classifiers over the export's category and path columns.

All return NULL for NULL input, so a chat with no OS, channel or path lands in no
bucket of a split report while still counting in its total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatlens.config import DEFAULT, ReportConfig


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def device_family(os_text: Column | str, config: ReportConfig = DEFAULT) -> Column:
    """'Android', 'iOS', 'macOS', 'Windows' or 'other' by case-sensitive, untrimmed prefix."""
    s = _col(os_text)
    expr = None
    for family, prefix in config.device_prefixes:
        cond = s.startswith(prefix)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit("other")))


def channel_class(channel: Column | str, config: ReportConfig = DEFAULT) -> Column:
    """'livechat' or 'whatsapp' on an exact match of the channel text, else 'other'."""
    s = _col(channel)
    return (
        F.when(s == config.livechat_channel, F.lit("livechat"))
        .when(s == config.whatsapp_channel, F.lit("whatsapp"))
        .when(s.isNotNull(), F.lit("other"))
    )


def flow_last_step(flow: Column | str, config: ReportConfig = DEFAULT) -> Column:
    """Text after the last step separator, untrimmed; the whole text when there is none."""
    return F.substring_index(_col(flow), config.step_separator, -1)


def flow_steps(flow: Column | str, config: ReportConfig = DEFAULT) -> Column:
    """The path cut at every separator, empty pieces kept, as an array of strings."""
    sep = config.step_separator
    # split() takes a regex; quote the separator so any literal text works.
    return F.split(_col(flow), _regex_quote(sep), -1)


def flow_step_count(flow: Column | str, config: ReportConfig = DEFAULT) -> Column:
    """Number of pieces of the path, counting empty ones; 1 when there is no separator."""
    return F.size(flow_steps(flow, config))


def os_major_version(os_text: Column | str) -> Column:
    """First run of digits in the OS text as an integer; NULL when there is none."""
    digits = F.regexp_extract(_col(os_text), r"(\d+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def _regex_quote(text: str) -> str:
    special = set(r".^$*+?{}[]\|()")
    return "".join("\\" + ch if ch in special else ch for ch in text)
