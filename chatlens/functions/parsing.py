"""Column expressions that read the text fields of a chat export.

Every reader returns NULL for text it cannot read instead of raising, whatever the
session's ANSI setting, and none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_SHAPE = r"\A\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}\z"
_DECIMAL_SHAPE = r"\A[+-]?(\d+\.?\d*|\.\d+)\z"
_DURATION_FIELD = r"\A-?\d+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Read ``dd-MM-yyyy HH:mm:ss`` text as a zone-free timestamp.

    The text must have two-digit day, month, hour, minute and second, a four-digit
    year and name a real calendar date and clock time; anything else is NULL. The
    fields are cut by position once the shape is checked, so the value is the wall
    clock as written: no zone is applied and daylight-saving gaps do not move it.
    """
    s = _col(text)

    def field(pos: int, length: int) -> Column:
        return F.substring(s, pos, length).try_cast("int")

    second = field(18, 2)
    value = F.try_make_timestamp_ntz(
        field(7, 4), field(4, 2), field(1, 2), field(12, 2), field(15, 2), second
    )
    return F.when(s.rlike(_TIMESTAMP_SHAPE) & (second < 60), value)


def parse_score(text: Column | str) -> Column:
    """Read a survey score written as a plain decimal number ('4', '4.0'); else NULL."""
    s = _col(text)
    return F.when(s.rlike(_DECIMAL_SHAPE), s.try_cast("double"))


def duration_seconds(text: Column | str) -> Column:
    """Whole seconds of an ``H:M:S`` duration text, or NULL when malformed.

    The text is split on ':'; fewer than three fields is NULL and fields after the
    third are ignored. Each field loses everything from its first '.', and what is
    left must be an optional '-' and digits. There is no range check: '25:00:00' is
    90000 and '00:90:00' is 5400. Arithmetic is 64-bit and overflow gives NULL.
    """
    parts = F.split(_col(text), ":")

    def field(i: int) -> Column:
        raw = F.substring_index(F.try_element_at(parts, F.lit(i)), ".", 1)
        return F.when(raw.rlike(_DURATION_FIELD), raw.try_cast("bigint"))

    hours, minutes, seconds = field(1), field(2), field(3)
    total = F.try_add(
        F.try_add(F.try_multiply(hours, F.lit(3600)), F.try_multiply(minutes, F.lit(60))),
        seconds,
    )
    return F.when(F.size(parts) >= 3, total)
