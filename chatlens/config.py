"""Settings that decide what the reports count.

The defaults are the rules of the chat export: a chat counts as resolved only when
its status is exactly ``RESOLVED``, the bot closes chats as ``System``, the bot
persona ``Dina`` is kept out of agent response times, and the device, channel,
menu-header and path rules below. Override a field with ``dataclasses.replace``.
"""

from __future__ import annotations

from dataclasses import dataclass

# Export header names of the seventeen required columns, in the standard order.
REQUIRED_HEADERS: tuple[str, ...] = (
    "RoomCode",
    "RoomStatus",
    "ChatEndTime",
    "UserId",
    "ClosedBy",
    "UserOs",
    "ChatChannel",
    "CsatTriggeredAt",
    "CsatSubmittedAt",
    "CsatScore",
    "RecipeFlow",
    "FirstAgentFirstResponseTime",
    "TotalAgentResponseTime",
    "AverageAgentResponseTime",
    "RecipeId",
    "RecipeName",
    "ClosingComment",
)

# Lower-case spellings under which the optional main-menu header may appear.
MENU_HEADER_ALIASES: tuple[str, ...] = ("mainmenu", "main_menu", "main-menu")

# Export header -> raw snake_case column of the chat export table, in export order
# (the menu column sits between CsatScore and RecipeFlow).
RAW_COLUMNS: tuple[tuple[str, str], ...] = (
    ("RoomCode", "room_code"),
    ("RoomStatus", "room_status"),
    ("ChatEndTime", "chat_end_time"),
    ("UserId", "user_id"),
    ("ClosedBy", "closed_by"),
    ("UserOs", "user_os"),
    ("ChatChannel", "chat_channel"),
    ("CsatTriggeredAt", "csat_triggered_at"),
    ("CsatSubmittedAt", "csat_submitted_at"),
    ("CsatScore", "csat_score"),
    ("Main_Menu", "main_menu"),
    ("RecipeFlow", "recipe_flow"),
    ("FirstAgentFirstResponseTime", "first_agent_first_response_time"),
    ("TotalAgentResponseTime", "total_agent_response_time"),
    ("AverageAgentResponseTime", "average_agent_response_time"),
    ("RecipeId", "recipe_id"),
    ("RecipeName", "recipe_name"),
    ("ClosingComment", "closing_comment"),
)

EXPORT_FIELDS: tuple[str, ...] = tuple(name for _, name in RAW_COLUMNS)

# Device families by case-sensitive prefix of the OS text, tried in this order.
# The prefixes are one letter short of the family name, as the export rules have it,
# so 'iOT Hub' is iOS and 'Window Phone' is Windows.
DEVICE_PREFIXES: tuple[tuple[str, str], ...] = (
    ("Android", "Androi"),
    ("iOS", "iO"),
    ("macOS", "macO"),
    ("Windows", "Window"),
)


@dataclass(frozen=True)
class ReportConfig:
    """Literal values the reports compare against; all comparisons are exact."""

    resolved_status: str = "RESOLVED"
    bot_closer: str = "System"
    excluded_agent_closers: tuple[str, ...] = ("System", "Dina")
    livechat_channel: str = "LIVECHAT"
    whatsapp_channel: str = "WHATSAPP"
    device_prefixes: tuple[tuple[str, str], ...] = DEVICE_PREFIXES
    menu_aliases: tuple[str, ...] = MENU_HEADER_ALIASES
    step_separator: str = "->"


DEFAULT = ReportConfig()

# Folder names of the ten reports, in publishing order.
REPORT_FOLDERS: tuple[str, ...] = (
    "chat_metrics",
    "channel_metrics",
    "hourly_metrics",
    "weekday_metrics",
    "csat_metrics",
    "menu_metrics",
    "drops_metrics",
    "agent_metrics",
    "recipe_metrics",
    "bot_closure_metrics",
)

# Report month used by the month-scoped jobs when none is given (March).
DEFAULT_REPORT_MONTH = 3
