"""Every job with a reference SQL query returns the same rows as DuckDB over the
same tables (order-insensitive, doubles to 6 decimals)."""

import os

import pytest

from chatlens.operators import analytics_sql as A
from chatlens.operators import changes_sql as H
from chatlens.operators import clients_sql as C
from chatlens.operators import quality_sql as Q
from chatlens.operators import reports_sql as R
from chatlens.operators import value_tables_sql as V
from chatlens.plans import jobs
from tests.compare import assert_same

CASES = {
    "parquet_sink": R.HOURLY_VOLUME_SQL,
    "loaded_row_count": V.LOADED_ROW_COUNT_SQL,
    "parse_timestamp": V.PARSE_TIMESTAMP_SQL,
    "duration_seconds": V.DURATION_SECONDS_SQL,
    "device_family": V.DEVICE_FAMILY_SQL,
    "channel_class": V.CHANNEL_CLASS_SQL,
    "flow_last_step": V.FLOW_LAST_STEP_SQL,
    "default_report_month": V.DEFAULT_REPORT_MONTH_SQL,
    "all_months_hourly_volume": V.ALL_MONTHS_HOURLY_VOLUME_SQL,
    "peak_hour": V.PEAK_HOUR_SQL,
    "report_preview": V.REPORT_PREVIEW_SQL,
    "bad_row_quarantine": Q.BAD_ROW_QUARANTINE_SQL,
    "export_quality_profile": Q.EXPORT_QUALITY_PROFILE_SQL,
    "duplicate_export_rows": Q.DUPLICATE_EXPORT_ROWS_SQL,
    "user_id_variants": Q.USER_ID_VARIANTS_SQL,
    "export_file_manifest": Q.EXPORT_FILE_MANIFEST_SQL,
    "account_export_coverage": Q.ACCOUNT_EXPORT_COVERAGE_SQL,
    "late_export_rows": Q.LATE_EXPORT_ROWS_SQL,
    "report_restatements": Q.REPORT_RESTATEMENTS_SQL,
    "user_activity_profile": A.USER_ACTIVITY_PROFILE_SQL,
    "monthly_user_retention": A.MONTHLY_USER_RETENTION_SQL,
    "user_chat_sessions": A.USER_CHAT_SESSIONS_SQL,
    "repeat_contact_rate": A.REPEAT_CONTACT_RATE_SQL,
    "flow_step_transitions": A.FLOW_STEP_TRANSITIONS_SQL,
    "flow_depth_funnel": A.FLOW_DEPTH_FUNNEL_SQL,
    "top_closing_comments": A.TOP_CLOSING_COMMENTS_SQL,
    "approx_frequent_comments": A.APPROX_FREQUENT_COMMENTS_SQL,
    "closing_comment_terms": A.CLOSING_COMMENT_TERMS_SQL,
    "year_month_chat_summary": A.YEAR_MONTH_CHAT_SUMMARY_SQL,
    "six_month_window_summary": A.SIX_MONTH_WINDOW_SUMMARY_SQL,
    "monthly_trend": A.MONTHLY_TREND_SQL,
    "daily_volume_anomalies": A.DAILY_VOLUME_ANOMALIES_SQL,
    "industry_monthly_volume": A.INDUSTRY_MONTHLY_VOLUME_SQL,
    "agent_hourly_load": A.AGENT_HOURLY_LOAD_SQL,
    "first_response_sla": A.FIRST_RESPONSE_SLA_SQL,
    "agent_scorecard": A.AGENT_SCORECARD_SQL,
    "csat_by_recipe": A.CSAT_BY_RECIPE_SQL,
    "csat_by_channel_device": A.CSAT_BY_CHANNEL_DEVICE_SQL,
    "os_version_mix": A.OS_VERSION_MIX_SQL,
    "client_peer_benchmark": C.CLIENT_PEER_BENCHMARK_SQL,
    "monthly_client_digest": C.MONTHLY_CLIENT_DIGEST_SQL,
    "chat_change_log": H.CHAT_CHANGE_LOG_SQL,
    "monthly_change_drivers": H.MONTHLY_CHANGE_DRIVERS_SQL,
    "unresolved_chat_backlog": A.UNRESOLVED_CHAT_BACKLOG_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    assert_same(getattr(jobs, name)(spark, path), path, CASES[name])
