"""Sources: the raw chat export table, CSV export files and raw export lines."""

from chatlens.sources.typed import CANONICAL_COLUMNS, load_chats, read_table, typed_chats

__all__ = ["CANONICAL_COLUMNS", "load_chats", "read_table", "typed_chats"]
