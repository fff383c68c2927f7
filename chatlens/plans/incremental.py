"""Merge export files into the current-version chat table, a batch of files per run.

State lives in a folder as numbered runs, each written once and never changed:

    <state>/run-00003/delta   current version of every chat the run touched
    <state>/run-00003/files   the files merged by the run (name, arrival)
    <state>/run-00003/_DONE   written last; a run without it is ignored

The current table is the newest ``delta`` row per (client_id, room_code) over the
completed runs. A run reads the merged-file list, takes files not merged yet in
arrival order (a file arrives at its least ``exported_at``), merges their rows
with the current versions of the chats they touch (latest export wins; versions
add up) and writes only those chats. Writes per run follow the new files, not the
size of the table. A run that dies part-way has no ``_DONE`` marker: its folder is
overwritten by the retry, so no file is merged twice and versions are never
double counted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.times import wall_clock
from chatlens.operators.versions import KEY, VERSION_COLUMNS, latest_chat_versions, merge_versions

DELTA_SCHEMA = (
    "client_id string, room_code string, file_name string, exported_at timestamp_ntz, room_status string, "
    "chat_end_time string, user_id string, closed_by string, closing_comment string, versions bigint"
)
FILES_SCHEMA = "file_name string, arrived_at timestamp_ntz"


def latest_run(spark: SparkSession, state: str) -> int:
    """Number of the newest completed run, 0 when there is none.

    Completion markers are small JSON files, one per run, read with a glob."""
    try:
        marks = spark.read.schema("run int").json(f"{state.rstrip('/')}/run-*/_DONE")
        row = marks.agg(F.max("run")).first()
    except AnalysisException:
        return 0
    return int(row[0] or 0)


def _run(state: str, n: int) -> str:
    return f"{state.rstrip('/')}/run-{n:05d}"


def _completed(spark: SparkSession, state: str, part: str, schema: str, upto: int) -> DataFrame:
    """Rows of ``part`` over completed runs 1..upto, with their run number."""
    if upto == 0:
        return spark.createDataFrame([], schema + ", run int")
    paths = [f"{_run(state, n)}/{part}" for n in range(1, upto + 1)]
    frames = [spark.read.schema(schema).parquet(p).withColumn("run", F.lit(n)) for n, p in enumerate(paths, 1)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def file_arrivals(raw: DataFrame) -> DataFrame:
    """When the first and the last row of each file were exported."""
    return raw.groupBy("file_name").agg(F.min("exported_at").alias("arrived_at"), F.max("exported_at").alias("ended_at"))


def _current(spark: SparkSession, state: str, upto: int) -> DataFrame:
    deltas = _completed(spark, state, "delta", DELTA_SCHEMA, upto)
    # One aggregate for each column, so that only the columns asked for are read and shuffled.
    return deltas.groupBy(*KEY).agg(*[F.max_by(c, "run").alias(c) for c in (*VERSION_COLUMNS, "versions")])


def merge_next(spark: SparkSession, raw: DataFrame, state: str, up_to=None) -> bool:
    """Merge the unmerged files that arrived at or before ``up_to`` (all when None).

    Returns False when there was nothing to merge."""
    n = latest_run(spark, state)
    merged = _completed(spark, state, "files", FILES_SCHEMA, n).select("file_name")
    todo = file_arrivals(raw).join(merged, "file_name", "left_anti")
    if up_to is not None:
        todo = todo.filter(F.col("arrived_at") <= F.lit(up_to))
    todo = todo.persist()
    try:
        moment = lambda c: F.col(c).cast("timestamp_ntz")
        files, first, last = todo.agg(F.count(F.lit(1)), F.min(moment("arrived_at")), F.max(moment("ended_at"))).first()
        if not files:
            return False
        # Rows exported outside the time of these files are left out before the join, which may have to shuffle the others.
        exported = moment("exported_at")
        near = raw.filter(exported.isNull() | exported.between(wall_clock(first), wall_clock(last)))
        incoming = near.join(todo.select("file_name"), "file_name", "left_semi")
        delta = merge_versions(_completed(spark, state, "delta", DELTA_SCHEMA, n), incoming) if n else latest_chat_versions(incoming)
        out = _run(state, n + 1)
        delta.write.mode("overwrite").parquet(f"{out}/delta")
        todo.select("file_name", "arrived_at").write.mode("overwrite").parquet(f"{out}/files")
        spark.createDataFrame([(n + 1,)], "run int").write.mode("overwrite").json(f"{out}/_DONE")
        return True
    finally:
        todo.unpersist()


def merge_in_batches(spark: SparkSession, raw: DataFrame, state: str, batches: int = 4) -> DataFrame:
    """Merge all files in ``batches`` runs cut at arrival-time quantiles, resuming
    from whatever the state folder already holds, and return the current table."""
    arrivals = file_arrivals(raw)
    qs = [i / batches for i in range(1, batches)]
    cuts = arrivals.agg(F.percentile_approx("arrived_at", qs, 1000).alias("q")).first()["q"] or []
    for cut in [*cuts, None]:
        merge_next(spark, raw, state, up_to=cut)
    return current_table(spark, state)


def current_table(spark: SparkSession, state: str) -> DataFrame:
    n = latest_run(spark, state)
    if not n:
        raise FileNotFoundError(f"no completed run under {state}")
    return _current(spark, state, n)
