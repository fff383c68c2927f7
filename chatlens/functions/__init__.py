"""Column expressions: parsers and classifiers for the export's text fields."""

from chatlens.functions.classify import (
    channel_class,
    device_family,
    flow_last_step,
    flow_step_count,
    flow_steps,
    os_major_version,
)
from chatlens.functions.parsing import duration_seconds, parse_score, parse_timestamp

__all__ = [
    "channel_class",
    "device_family",
    "duration_seconds",
    "flow_last_step",
    "flow_step_count",
    "flow_steps",
    "os_major_version",
    "parse_score",
    "parse_timestamp",
]
