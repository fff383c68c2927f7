"""Runnable jobs: each reads the tables of a folder and returns one result DataFrame.

A job takes ``(spark, folder)``, where ``folder`` holds the Parquet tables
(``chat_exports.parquet``, ``accounts.parquet``, ...), and keeps the rest of its
parameters as keywords with defaults. Jobs are lazy: they return a DataFrame and
leave the action to the caller, except where a job's purpose is to write output.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.config import DEFAULT_REPORT_MONTH
from chatlens.functions.months import check_report_month
from chatlens.operators import (
    activity,
    agents,
    backlog,
    clients,
    comments,
    csat,
    drivers,
    estimates,
    flows,
    loads,
    meanings,
    models,
    quality,
    reports,
    requests,
    sharing,
    sketches,
    trends,
    value_tables,
    versions,
)
from chatlens.plans import incremental, publish, refresh, scheduling
from chatlens.plans.workspace import checkpoint_root, fresh_dir
from chatlens.sources import csv_files, export_lines, inbox
from chatlens.sources.typed import canonical_expressions, load_chats, read_table, spread, typed_chats


def monthly_chat_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_chat_summary(load_chats(spark, folder))


def repeat_users(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_users(load_chats(spark, folder))


def hourly_channel_device_mix(spark: SparkSession, folder: str, month: int = DEFAULT_REPORT_MONTH) -> DataFrame:
    return reports.hourly_channel_device_mix(load_chats(spark, folder), month)


def hourly_volume(spark: SparkSession, folder: str, month: int = DEFAULT_REPORT_MONTH) -> DataFrame:
    return reports.hourly_volume(load_chats(spark, folder), month)


def weekday_volume(spark: SparkSession, folder: str, month: int = DEFAULT_REPORT_MONTH) -> DataFrame:
    return reports.weekday_volume(load_chats(spark, folder), month)


def monthly_csat(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_csat(load_chats(spark, folder))


def monthly_menu_usage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_menu_usage(load_chats(spark, folder))


def bot_drop_points(spark: SparkSession, folder: str, month: int = DEFAULT_REPORT_MONTH) -> DataFrame:
    return reports.bot_drop_points(load_chats(spark, folder), month)


def monthly_agent_response(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_agent_response(load_chats(spark, folder))


def monthly_recipe_usage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_recipe_usage(load_chats(spark, folder))


def bot_closure_reasons(spark: SparkSession, folder: str, month: int = DEFAULT_REPORT_MONTH) -> DataFrame:
    return reports.bot_closure_reasons(load_chats(spark, folder), month)


# --- ingest and lookups -------------------------------------------------------------

def typed_ingest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the canonical chat table (each raw column parsed once) and read it back."""
    path = output or fresh_dir(spark, "canonical-chats")
    load_chats(spark, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def loaded_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return loads.loaded_row_count(read_table(spark, folder, "chat_exports"))


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return value_tables.timestamp_values(read_table(spark, folder, "chat_exports"))


def duration_seconds(spark: SparkSession, folder: str) -> DataFrame:
    return value_tables.duration_values(read_table(spark, folder, "chat_exports"))


def device_family(spark: SparkSession, folder: str) -> DataFrame:
    return value_tables.device_family_values(read_table(spark, folder, "chat_exports"))


def channel_class(spark: SparkSession, folder: str) -> DataFrame:
    return value_tables.channel_class_values(read_table(spark, folder, "chat_exports"))


def flow_last_step(spark: SparkSession, folder: str) -> DataFrame:
    return value_tables.flow_last_step_values(read_table(spark, folder, "chat_exports"))


def default_report_month(spark: SparkSession, folder: str) -> DataFrame:
    return requests.settled_months(read_table(spark, folder, "report_requests"))


# --- publishing ---------------------------------------------------------------------

def parquet_sink(
    spark: SparkSession, folder: str, root: str | None = None, month: int = DEFAULT_REPORT_MONTH
) -> DataFrame:
    """Publish the hourly volume report per client and return what reads back."""
    check_report_month(month)
    root = root or fresh_dir(spark, "reports")
    raw = read_table(spark, folder, "chat_exports")
    needed = typed_chats(spread(spark, raw)).select("client_id", "room_code", "status", "ended_at").persist()
    try:
        clients = sorted(r[0] for r in needed.select("client_id").distinct().collect())
        written = publish.publish_targets(
            needed, [publish.Target(root, c, month) for c in clients], reports=(reports.BY_NAME["hourly_volume"],)
        )
    finally:
        needed.unpersist()
    paths = {c: written[(root, c, month)]["hourly_metrics"] for c in clients}
    return publish.read_back(spark, root, month, "hourly_metrics", paths)


def report_preview(spark: SparkSession, folder: str, month: int = DEFAULT_REPORT_MONTH) -> DataFrame:
    """The first ten hours of each client's hourly volume, shown instead of written."""
    return publish.preview(reports.hourly_volume(load_chats(spark, folder), month), ["hour"], 10)


def report_suite(
    spark: SparkSession, folder: str, root: str | None = None, month: int = DEFAULT_REPORT_MONTH
) -> DataFrame:
    """Publish all ten reports for every client and return the rows read back per folder."""
    check_report_month(month)
    root = root or fresh_dir(spark, "reports")
    raw = read_table(spark, folder, "chat_exports")
    result = publish.publish_suite(typed_chats(spread(spark, raw)), None, root, month,
                                   has_menu="main_menu" in raw.columns)
    return publish.suite_row_counts(spark, result, result.clients)


def changed_report_refresh(
    spark: SparkSession, folder: str, root: str | None = None, month: int = DEFAULT_REPORT_MONTH,
    exported_before: str = "2025-05-15 00:00:00",
) -> DataFrame:
    """Publish the reports as of an earlier moment, then bring them up to date: which reports changed since."""
    root = root or fresh_dir(spark, "reports")
    chats = load_chats(spark, folder)
    refresh.refresh_reports(chats.filter(F.col("exported_at") < F.lit(exported_before).cast("timestamp_ntz")), root, month)
    return refresh.refresh_reports(chats, root, month)


def monthly_report_sketches(
    spark: SparkSession, folder: str, root: str | None = None, month: int = DEFAULT_REPORT_MONTH
) -> DataFrame:
    """Store each client's monthly user sketches beside its reports; unique users by month, client and both from them alone."""
    root = root or fresh_dir(spark, "reports")
    stored = publish.publish_suite(load_chats(spark, folder), None, root, month, reports=(sketches.USER_SKETCHES,))
    paths = stored.paths[sketches.USER_SKETCHES.folder]
    return sketches.unique_users(publish.read_back(spark, root, month, sketches.USER_SKETCHES.folder, paths))


# --- month-wide views ---------------------------------------------------------------

def all_months_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return loads.all_months_hourly_volume(load_chats(spark, folder))


def peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    return loads.peak_hour(loads.all_months_hourly_volume(load_chats(spark, folder)))


def client_report_bundle(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the ten reports for every client and every report month 1-12 from one
    read of the input, and return the rows read back per client, month and report."""
    root = root or fresh_dir(spark, "bundle")
    raw = read_table(spark, folder, "chat_exports")
    chats = typed_chats(spread(spark, raw)).persist()
    try:
        clients = sorted(r[0] for r in chats.select("client_id").distinct().collect())
        targets = [publish.Target(root, c, m) for c in clients for m in range(1, 13)]
        written = publish.publish_targets(chats, targets, has_menu="main_menu" in raw.columns)
    finally:
        chats.unpersist()
    return publish.target_row_counts(spark, written).drop("root")


def scheduled_report_runs(spark: SparkSession, folder: str, resolve_root=lambda p: p) -> DataFrame:
    """Validate the report requests, settle months and publish accepted requests."""
    outcome, _ = scheduling.run_requests(
        spark,
        read_table(spark, folder, "report_requests"),
        read_table(spark, folder, "accounts"),
        read_table(spark, folder, "chat_exports"),
        resolve_root=resolve_root,
    )
    return outcome


# --- raw export files -----------------------------------------------------------------

def export_header_check(spark: SparkSession, folder: str) -> DataFrame:
    return export_lines.export_header_check(read_table(spark, folder, "export_lines"))


def menu_column_discovery(spark: SparkSession, folder: str) -> DataFrame:
    return export_lines.menu_column_discovery(read_table(spark, folder, "export_lines"))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return export_lines.csv_scan(read_table(spark, folder, "export_lines"))


def csv_round_trip(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the export rows as CSV files in a folder per client, read them back with header
    checks and return the monthly chat summary of what was read.

    The client id of a read row comes from its folder."""
    root = root or fresh_dir(spark, "csv-exports")
    csv_files.write_client_files(read_table(spark, folder, "chat_exports"), root)
    files = inbox.csv_files(spark, root)
    headers = inbox.header_lines(inbox.file_texts(files, root)).persist()
    rejected, width = export_lines.rejected_files(headers).select("file_name").take(5), export_lines.header_width(headers)
    headers.unpersist()
    if rejected:
        raise ValueError(f"export files with a wrong header: {', '.join(r[0] for r in rejected)}")
    client = F.url_decode(F.replace(F.regexp_extract("file_name", r"\Aclient_id=([^/]+)/", 1), F.lit("+"), F.lit("%2B")))
    return reports.monthly_chat_summary(typed_chats(export_lines.csv_scan(inbox.file_lines(files, root), width).withColumn("client_id", client)))


# --- data quality and versions --------------------------------------------------------

def bad_row_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write rows with unreadable fields to their own table and return it; the
    canonical table keeps every row with those values as NULL."""
    path = output or fresh_dir(spark, "quarantine")
    quality.bad_row_quarantine(read_table(spark, folder, "chat_exports")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def export_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.export_quality_profile(read_table(spark, folder, "chat_exports"))


def duplicate_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_export_rows(read_table(spark, folder, "chat_exports"))


def user_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.user_id_variants(read_table(spark, folder, "chat_exports"))


def export_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return quality.export_file_manifest(read_table(spark, folder, "chat_exports"))


def account_export_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.account_export_coverage(
        read_table(spark, folder, "accounts"), read_table(spark, folder, "chat_exports")
    )


def late_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_export_rows(load_chats(spark, folder))


def report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return quality.report_restatements(load_chats(spark, folder))


def chat_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return versions.chat_change_log(spread(spark, read_table(spark, folder, "chat_exports")))


def pseudonymous_chat_copy(spark: SparkSession, folder: str, secret: str | None = None, output: str | None = None) -> DataFrame:
    """Write a copy of the exports that can be shared, and read it back.

    The same ``secret`` gives the same pseudonyms in every run. Without one, a new secret is made and
    forgotten, so nobody can link the copy to its originals or to other copies.
    """
    path = output or fresh_dir(spark, "shared-exports")
    exports = spread(spark, read_table(spark, folder, "chat_exports"))
    sharing.pseudonymous_copy(exports, secret or secrets.token_hex(32)).write.parquet(path)
    return spark.read.parquet(path)


def latest_chat_versions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the current-version chat table (replacing any earlier one) and return it."""
    path = output or fresh_dir(spark, "current-chats")
    versions.latest_chat_versions(read_table(spark, folder, "chat_exports")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def incremental_export_merge(spark: SparkSession, folder: str, state: str | None = None, batches: int = 4) -> DataFrame:
    """Merge export files into the current-version table in arrival order, a batch
    per run, resuming from ``state``; returns the merged table's key columns."""
    state = state or fresh_dir(spark, "merge-state")
    table = incremental.merge_in_batches(spark, read_table(spark, folder, "chat_exports"), state, batches)
    return table.select("client_id", "room_code", "file_name", "exported_at", "versions")


# --- user activity ----------------------------------------------------------------------

def unresolved_chat_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.unresolved_chat_backlog(read_table(spark, folder, "chat_exports"))


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    return activity.user_activity_profile(load_chats(spark, folder))


def monthly_user_retention(spark: SparkSession, folder: str) -> DataFrame:
    return activity.monthly_user_retention(load_chats(spark, folder))


def user_chat_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Contact sessions over distinct export rows (exact repeats count once).

    Repeats are found by a fingerprint of the whole row, so that only the columns of a session are shuffled."""
    raw = read_table(spark, folder, "chat_exports")
    # As text, a time keeps its microseconds, which JSON would cut.
    whole = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in raw.columns]))
    rows = raw.select(*canonical_expressions(raw), F.unhex(F.sha2(whole, 256)).alias("fingerprint"))
    kept = rows.select("client_id", "user_id", "room_code", "ended_at", "fingerprint").dropna()
    return activity.user_chat_sessions(kept.distinct())


def repeat_contact_rate(spark: SparkSession, folder: str) -> DataFrame:
    return activity.repeat_contact_rate(load_chats(spark, folder))


# --- bot scripts --------------------------------------------------------------------------

def flow_step_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return flows.flow_step_transitions(load_chats(spark, folder))


def flow_depth_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return flows.flow_depth_funnel(load_chats(spark, folder))


def flow_step_importance(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return flows.flow_step_importance(flows.flow_step_transitions(load_chats(spark, folder)))


# --- closing comments -----------------------------------------------------------------

def closing_comment_groups(spark: SparkSession, folder: str) -> DataFrame:
    return comments.closing_comment_groups(load_chats(spark, folder))


def closing_comment_terms(spark: SparkSession, folder: str) -> DataFrame:
    return comments.closing_comment_terms(load_chats(spark, folder))


def top_closing_comments(spark: SparkSession, folder: str, month: int = DEFAULT_REPORT_MONTH) -> DataFrame:
    return comments.top_closing_comments(load_chats(spark, folder), month)


def approx_frequent_comments(spark: SparkSession, folder: str) -> DataFrame:
    return comments.frequent_closing_comments(load_chats(spark, folder))


# --- trends -----------------------------------------------------------------------------

def year_month_chat_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.year_month_chat_summary(load_chats(spark, folder))


def six_month_window_summary(spark: SparkSession, folder: str) -> DataFrame:
    return trends.six_month_window_summary(load_chats(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_trend(load_chats(spark, folder))


def monthly_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return drivers.monthly_change_drivers(load_chats(spark, folder))


def daily_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return trends.daily_volume_anomalies(load_chats(spark, folder))


def client_peer_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return clients.client_peer_benchmark(load_chats(spark, folder), read_table(spark, folder, "accounts"))


def monthly_client_digest(spark: SparkSession, folder: str, month: int = DEFAULT_REPORT_MONTH) -> DataFrame:
    return clients.monthly_client_digest(load_chats(spark, folder), read_table(spark, folder, "accounts"), month)


def industry_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return trends.industry_monthly_volume(load_chats(spark, folder), read_table(spark, folder, "accounts"))


def chat_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return trends.chat_volume_forecast(load_chats(spark, folder))


# --- agents and surveys -----------------------------------------------------------------

def agent_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    return agents.agent_hourly_load(load_chats(spark, folder))


def first_response_sla(spark: SparkSession, folder: str) -> DataFrame:
    return agents.first_response_sla(load_chats(spark, folder))


def agent_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return agents.agent_scorecard(load_chats(spark, folder))


def csat_by_recipe(spark: SparkSession, folder: str) -> DataFrame:
    return csat.csat_by_recipe(load_chats(spark, folder))


def csat_by_channel_device(spark: SparkSession, folder: str) -> DataFrame:
    return csat.csat_by_channel_device(load_chats(spark, folder))


# --- estimates and samples --------------------------------------------------------------

def approx_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_unique_users(load_chats(spark, folder))


def approx_first_response_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_first_response_quantiles(load_chats(spark, folder))


def chat_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.chat_audit_sample(read_table(spark, folder, "chat_exports"))


def os_version_mix(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.os_version_mix(load_chats(spark, folder))


# --- learned models -------------------------------------------------------------------

def csat_submission_model(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Train the submission model on earlier surveys, save it, and write and return
    the submission probability of later surveys."""
    work = work or fresh_dir(spark, "csat-submission-model")
    model, later = models.train_submission_model(load_chats(spark, folder))
    model.write().overwrite().save(f"{work}/model")
    models.score_submissions(model, later).drop("label").write.mode("overwrite").parquet(f"{work}/scores")
    return spark.read.parquet(f"{work}/scores")


def csat_score_model(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Train the score model on earlier submissions, save it, and write and return
    predictions for later submissions."""
    work = work or fresh_dir(spark, "csat-score-model")
    model, later = models.train_score_model(load_chats(spark, folder))
    model.write().overwrite().save(f"{work}/model")
    models.predict_scores(model, later).drop("label").write.mode("overwrite").parquet(f"{work}/predictions")
    return spark.read.parquet(f"{work}/predictions")


def agent_response_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.agent_response_clusters(load_chats(spark, folder))


def closing_comment_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of comments alike in spelling, or in meaning as learned from judged translations."""
    checkpoint_root(spark)
    learned = meanings.phrase_meanings(read_table(spark, folder, "comment_translations"))
    return comments.closing_comment_near_duplicates(load_chats(spark, folder), meanings=learned)
