"""Hourly chat counts from a stream: each hour is published once, and late rows restate it.

Exports land in order of their arrival time, so the latest arrival seen tells how far the stream
has come. An hour is closed once the stream is past its deadline; until then its count is open.
Each micro-batch reads what the batch before it left and writes under its own number, so a batch
that is run again after a failure replaces exactly its own output:

    <work>/open           counts of the hours still open, and how far the stream has come
    <work>/published      counts of closed hours, each written once
    <work>/late_rows      rows that came after their hour had closed
    <work>/restatements   per batch and hour, the count before and after adding its late rows

Only open hours are carried from batch to batch, so what a batch reads and writes does not grow
with the age of the stream. Two snapshots of them are kept in turn.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.config import DEFAULT, ReportConfig
from chatlens.functions.parsing import parse_timestamp
from chatlens.functions.times import wall_clock
from chatlens.streaming.runner import run_available, write_batch

INPUTS = ["client_id", "room_code", "room_status", "chat_end_time", "exported_at"]
WINDOW = ["client_id", "window_start"]
_WINDOW_COLUMNS = "client_id string, window_start timestamp_ntz"
OPEN_SCHEMA = f"{_WINDOW_COLUMNS}, deadline timestamp_ntz, chats bigint, progress timestamp_ntz, as_of bigint"
PUBLISHED_SCHEMA = f"{_WINDOW_COLUMNS}, chats bigint, batch_id bigint"
RESTATEMENTS_SCHEMA = (
    f"{_WINDOW_COLUMNS}, old_chats bigint, new_chats bigint, late_chats bigint, restated_at timestamp_ntz, batch_id bigint"
)


def hourly_rows(raw: DataFrame, late_hours: int, config: ReportConfig = DEFAULT) -> DataFrame:
    """Resolved chats with the clock hour they ended in, its deadline, and whether they arrived after it."""
    return _with_hours(_chats(raw), late_hours).filter(_counts_as_chat(config)).drop("status")


def _chats(raw: DataFrame) -> DataFrame:
    """The columns of the canonical chat table that counting needs."""
    return raw.select(
        "client_id", "room_code", F.col("room_status").alias("status"), parse_timestamp("chat_end_time").alias("ended_at"),
        F.col("exported_at").cast("timestamp_ntz").alias("exported_at"),
    )


def _counts_as_chat(config: ReportConfig) -> Column:
    return (F.col("status") == config.resolved_status) & F.col("room_code").isNotNull() & F.col("ended_at").isNotNull()


def _with_hours(chats: DataFrame, late_hours: int) -> DataFrame:
    e = F.col("ended_at")
    window_start = F.make_timestamp_ntz(F.year(e), F.month(e), F.dayofmonth(e), F.hour(e), F.lit(0), F.lit(0))
    deadline = F.timestamp_add("HOUR", F.lit(1 + late_hours), window_start)
    return chats.select(
        "client_id", "room_code", "status", "ended_at", "exported_at", window_start.alias("window_start"),
        deadline.alias("deadline"), (F.col("exported_at") > deadline).alias("late"),
    )


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written by earlier batches; empty before the first."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.range(0).select(F.from_csv(F.lit(""), schema).alias("row")).select("row.*")


def _restate(spark: SparkSession, added: DataFrame, work: str, batch_id: int) -> None:
    """Log the count of each hour that late rows of this batch belong to, before and after adding them."""
    first, last = added.agg(F.min("window_start"), F.max("window_start")).first()
    if first is None:
        return
    touched = F.col("window_start").between(wall_clock(first), wall_clock(last))
    published = _table(spark, f"{work}/published", PUBLISHED_SCHEMA).filter(touched & (F.col("batch_id") <= batch_id))
    earlier = _table(spark, f"{work}/restatements", RESTATEMENTS_SCHEMA).filter(touched & (F.col("batch_id") < batch_id))
    known = published.select(*WINDOW, "chats").unionAll(earlier.select(*WINDOW, "late_chats"))
    old = added.select(*WINDOW).join(known, WINDOW).groupBy(*WINDOW).agg(F.sum("chats").alias("known"))
    before = F.coalesce("known", F.lit(0))
    restated = added.join(old, WINDOW, "left").select(
        *WINDOW, before.alias("old_chats"), (before + F.col("late_chats")).alias("new_chats"), "late_chats", "restated_at"
    )
    write_batch(restated, f"{work}/restatements", batch_id)


def count_batch(batch: DataFrame, batch_id: int, work: str, late_hours: int = 72, config: ReportConfig = DEFAULT) -> None:
    """Add one micro-batch of raw export rows to the tables under ``work``; of their columns, only ``INPUTS`` are needed.

    A row that comes out of order, after its hour has closed, is treated as late, and so is one without an
    arrival time; each is still counted once. The rows are counted by hour in one pass, and all tables but
    that of the late rows are made from these counts.
    """
    spark = batch.sparkSession
    left = _table(spark, f"{work}/open/batch_id={(batch_id - 1) % 2}", OPEN_SCHEMA).filter(F.col("as_of") == batch_id - 1)
    reached = left.agg(F.max("progress")).first()[0]
    closed = lambda moment: F.coalesce(F.col("deadline") < wall_clock(moment), F.lit(False))
    rows = _with_hours(_chats(batch), late_hours).withColumn("late", F.coalesce("late", F.lit(True)) | closed(reached))
    # Rows that are not counted still tell how far the stream has come; they share one group without an hour.
    counted = F.coalesce(_counts_as_chat(config), F.lit(False))
    keys = [F.when(counted, F.col(c)).alias(c) for c in (*WINDOW, "deadline", "late")]
    hours = rows.select(*keys, "exported_at").groupBy(*WINDOW, "deadline", "late").agg(
        F.count(F.lit(1)).alias("chats"), F.max("exported_at").alias("arrived")
    ).persist()
    try:
        arrived = hours.agg(F.max("arrived")).first()[0]
        progress = max((t for t in (reached, arrived) if t is not None), default=None)
        fresh = hours.filter(~F.col("late")).select(*WINDOW, "deadline", "chats")
        counts = fresh.unionByName(left.filter("window_start is not null").select(*fresh.columns)).groupBy(*WINDOW, "deadline").agg(F.sum("chats").alias("chats"))
        write_batch(counts.filter(closed(progress)).select(*WINDOW, "chats"), f"{work}/published", batch_id)
        clock = spark.range(0, 1, 1, 1).select(*[F.lit(None).cast(kind).alias(name) for name, kind in counts.dtypes])
        still_open = counts.filter(~closed(progress)).unionByName(clock)
        write_batch(still_open.withColumns({"progress": wall_clock(progress), "as_of": F.lit(batch_id).cast("bigint")}).coalesce(1), f"{work}/open", batch_id % 2)
        late = rows.filter(F.col("late") & counted).select("client_id", "room_code", "ended_at", "exported_at", "window_start")
        write_batch(late, f"{work}/late_rows", batch_id)
        _restate(spark, hours.filter("late").select(*WINDOW, F.col("chats").alias("late_chats"), F.col("arrived").alias("restated_at")), work, batch_id)
    finally:
        hours.unpersist()


def _counts(spark: SparkSession, work: str) -> DataFrame:
    """Counts of closed hours, and of open ones as they stand."""
    snapshots = _table(spark, f"{work}/open", OPEN_SCHEMA)
    newest = snapshots.agg(F.max("as_of")).first()[0]
    still_open = snapshots.filter((F.col("as_of") == F.lit(newest)) & F.col("window_start").isNotNull())
    return _table(spark, f"{work}/published", PUBLISHED_SCHEMA).select(*WINDOW, "chats").unionByName(still_open.select(*WINDOW, "chats"))


def hourly_volume_stream(
    stream: DataFrame, work: str, late_hours: int = 72, config: ReportConfig = DEFAULT,
) -> DataFrame:
    """Resolved chats per client and clock hour of chat end, without rows that arrive more than ``late_hours`` after it.

    Runs over what has landed and returns the counts so far. Rows left out are in ``<work>/late_rows``.
    """
    # Columns are chosen before the stream is cut into batches, so that the others are never read.
    needed = stream.select(*INPUTS).writeStream
    run_available(needed.foreachBatch(lambda batch, n: count_batch(batch, n, work, late_hours, config)), f"{work}/checkpoint")
    return _counts(stream.sparkSession, work)


def corrected_hourly_volume_stream(
    stream: DataFrame, work: str, late_hours: int = 72, config: ReportConfig = DEFAULT,
) -> DataFrame:
    """Hourly counts with all late rows added: what was published, what came late, and when it last did."""
    counts = hourly_volume_stream(stream, work, late_hours, config)
    late = _table(stream.sparkSession, f"{work}/restatements", RESTATEMENTS_SCHEMA).groupBy(*WINDOW).agg(
        F.sum("late_chats").alias("late_chats"), F.max("restated_at").alias("restated_at")
    )
    published, added = F.coalesce("chats", F.lit(0)), F.coalesce("late_chats", F.lit(0))
    return counts.join(late, WINDOW, "full").select(
        *WINDOW, published.alias("published_chats"), added.alias("late_chats"), (published + added).alias("chats"), "restated_at"
    )
