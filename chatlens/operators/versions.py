"""Current version of every exported chat, in one pass or merged file by file.

A chat (client_id, room_code) can be exported again in a later file. Its current
version is the row with the greatest ``exported_at``, ties going to the greatest
``file_name``. Picking it is an aggregate (``max_by`` over an ordering struct),
which combines map-side, so a chat exported many times never gathers its rows in
one task and no sort is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.config import EXPORT_FIELDS

KEY = ("client_id", "room_code")
VERSION_COLUMNS = (
    "file_name",
    "exported_at",
    "room_status",
    "chat_end_time",
    "user_id",
    "closed_by",
    "closing_comment",
)


def _order():
    return F.struct("exported_at", "file_name")


def latest_chat_versions(raw: DataFrame, columns=VERSION_COLUMNS) -> DataFrame:
    """One row per client and room code with the latest export's columns and the
    number of versions seen (repeats included). Rows without room code are left out."""
    kept = raw.filter(F.col("room_code").isNotNull())
    picked = kept.groupBy(*KEY).agg(
        F.max_by(F.struct(*columns), _order()).alias("row"),
        F.count(F.lit(1)).alias("versions"),
    )
    return picked.select(*KEY, *[F.col(f"row.{c}").alias(c) for c in columns], "versions")


def merge_versions(stored: DataFrame, incoming: DataFrame, columns=VERSION_COLUMNS) -> DataFrame:
    """Upsert ``incoming`` raw rows into a current-version table; the result has the chats they belong to.

    It keeps, per key, the later of the stored row and the incoming rows (by exported_at, then
    file_name) and adds the incoming row count to versions. ``stored`` may also hold the rows a chat
    had before, as each has fewer versions than the next. Both sides are shuffled once, together.
    """
    new = incoming.filter(F.col("room_code").isNotNull()).select(*KEY, *columns, F.lit(0).cast("bigint").alias("versions"), F.lit(1).alias("new"))
    both = stored.select(*KEY, *columns, "versions", F.lit(0).alias("new")).unionByName(new)
    merged = both.groupBy(*KEY).agg(
        F.max_by(F.struct(*columns), _order()).alias("row"),
        (F.max("versions") + F.sum("new")).alias("versions"),
        F.sum("new").alias("new"),
    ).filter("new > 0")
    return merged.select(*KEY, *[F.col(f"row.{c}").alias(c) for c in columns], "versions")


def chat_change_log(raw: DataFrame) -> DataFrame:
    """One row per chat, later export and field whose value differs from the export just before.

    Rows of one export time count as one version: the greatest file name's, and of differing
    values the greatest. Repeats are reduced before the shuffle, so a chat's versions are few when
    they are put in order. Values are compared as they are; a null equals only a null.
    """
    fields = [f for f in EXPORT_FIELDS if f != "room_code" and f in raw.columns]
    known = [F.max(F.struct("file_name", f))[f].alias(f) for f in fields]
    exported = F.col("exported_at").cast("timestamp_ntz").alias("exported_at")
    exports = raw.filter("room_code is not null").select(*KEY, exported, "file_name", *fields).groupBy(*KEY, "exported_at").agg(*known)
    before = F.lag(F.struct(*fields)).over(Window.partitionBy(*KEY).orderBy("exported_at"))
    change = lambda f: F.when(
        ~F.col(f).eqNullSafe(F.col("before")[f]),
        F.struct(F.lit(f).alias("field"), F.col("before")[f].alias("old_value"), F.col(f).alias("new_value")),
    )
    changes = F.array_compact(F.array(*map(change, fields)))
    return exports.withColumn("before", before).filter("before is not null").select(*KEY, "exported_at", F.inline(changes))
