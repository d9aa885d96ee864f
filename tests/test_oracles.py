"""Every job with a SQL statement of its result matches DuckDB on the sample tables."""

import pytest

from gatehouse.plans import churn, clicks, customers, features
from gatehouse.streaming import jobs as streaming
from oracle import assert_same


def merged_at_once(spark, root):
    """All received days in one merge; single days are tested on a few of them."""
    return features.incremental_user_features(spark, root, one_at_a_time=False)


CASES = [
    (customers.customer_profile, customers.CUSTOMER_PROFILE_SQL),
    (clicks.clickstream_profile, clicks.CLICKSTREAM_PROFILE_SQL),
    (customers.validation_metrics, customers.VALIDATION_METRICS_SQL),
    (customers.validation_checks, customers.VALIDATION_CHECKS_SQL),
    (customers.customer_contact_flags, customers.CUSTOMER_CONTACT_FLAGS_SQL),
    (customers.table_summary, customers.TABLE_SUMMARY_SQL),
    (customers.hourly_validation, customers.HOURLY_VALIDATION_SQL),
    (customers.null_rates_by_column_hourly, customers.NULL_RATES_BY_COLUMN_HOURLY_SQL),
    (customers.status_value_audit, customers.STATUS_VALUE_AUDIT_SQL),
    (customers.email_quality_by_source, customers.EMAIL_QUALITY_BY_SOURCE_SQL),
    (customers.customer_conflicts, customers.CUSTOMER_CONFLICTS_SQL),
    (customers.customer_source_agreement, customers.CUSTOMER_SOURCE_AGREEMENT_SQL),
    (customers.customer_current_state, customers.CUSTOMER_CURRENT_STATE_SQL),
    (customers.customer_change_history, customers.CUSTOMER_CHANGE_HISTORY_SQL),
    (customers.source_freshness, customers.SOURCE_FRESHNESS_SQL),
    (customers.customer_signup_overlap, customers.CUSTOMER_SIGNUP_OVERLAP_SQL),
    (customers.ingest_customer_sources, customers.INGEST_CUSTOMER_SOURCES_SQL),
    (customers.upsert_customer_batches, customers.CUSTOMER_CURRENT_STATE_SQL),
    (clicks.dedupe_clickstream, clicks.DEDUPE_CLICKSTREAM_SQL),
    (clicks.clickstream_quarantine, clicks.CLICKSTREAM_QUARANTINE_SQL),
    (clicks.late_event_report, clicks.LATE_EVENT_REPORT_SQL),
    (clicks.stream_offset_audit, clicks.STREAM_OFFSET_AUDIT_SQL),
    (clicks.redelivery_report, clicks.REDELIVERY_REPORT_SQL),
    (clicks.message_quality_hourly, clicks.MESSAGE_QUALITY_HOURLY_SQL),
    (clicks.daily_event_counts, clicks.DAILY_EVENT_COUNTS_SQL),
    (clicks.daily_active_users, clicks.DAILY_ACTIVE_USERS_SQL),
    (clicks.page_popularity, clicks.PAGE_POPULARITY_SQL),
    (clicks.user_sessions, clicks.USER_SESSIONS_SQL),
    (clicks.session_features, clicks.SESSION_FEATURES_SQL),
    (clicks.clickstream_validation_gate, clicks.CLICKSTREAM_VALIDATION_GATE_SQL),
    (clicks.unified_click_events, clicks.UNIFIED_CLICK_EVENTS_SQL),
    (clicks.conversion_funnel, clicks.CONVERSION_FUNNEL_SQL),
    (clicks.page_flow, clicks.PAGE_FLOW_SQL),
    (features.feature_serving_skew, features.FEATURE_SERVING_SKEW_SQL),
    (clicks.weekly_retention, clicks.WEEKLY_RETENTION_SQL),
    (customers.missing_landing_hours, customers.MISSING_LANDING_HOURS_SQL),
    (customers.customer_cleaning_run, customers.CUSTOMER_CLEANING_RUN_SQL),
    (clicks.event_type_value_audit, clicks.EVENT_TYPE_VALUE_AUDIT_SQL),
    (clicks.page_url_quality_daily, clicks.PAGE_URL_QUALITY_DAILY_SQL),
    (features.user_features, features.USER_FEATURES_SQL),
    (features.clickstream_feature_table, features.USER_FEATURES_SQL),
    (features.feature_table_stats, features.FEATURE_TABLE_STATS_SQL),
    (features.features_as_of, features.FEATURES_AS_OF_SQL),
    (features.feature_completeness, features.FEATURE_COMPLETENESS_SQL),
    (merged_at_once, features.USER_FEATURES_SQL),
    (features.feature_backfill_daily, features.FEATURE_BACKFILL_DAILY_SQL),
    (features.feature_drift_report, features.FEATURE_DRIFT_REPORT_SQL),
    (churn.churn_training_set, churn.CHURN_TRAINING_SET_SQL),
    (churn.churn_training_history, churn.CHURN_TRAINING_HISTORY_SQL),
    (churn.churn_label_balance, churn.CHURN_LABEL_BALANCE_SQL),
    (streaming.ingest_click_messages, clicks.INGEST_CLICK_MESSAGES_SQL),
    (streaming.streaming_user_features, features.USER_FEATURES_SQL),
    (streaming.streaming_dedupe_events, clicks.STREAMING_DEDUPE_EVENTS_SQL),
    (streaming.session_window_validation, clicks.SESSION_WINDOW_VALIDATION_SQL),
    (streaming.streaming_customer_null_monitor, customers.HOURLY_VALIDATION_SQL),
]

ORDERED = [
    (clicks.event_type_counts, clicks.EVENT_TYPE_COUNTS_SQL),
    (features.feature_preview, features.FEATURE_PREVIEW_SQL),
    (clicks.top_users_by_events, clicks.TOP_USERS_BY_EVENTS_SQL),
]

# Gates that pass on the sample tables, so their outputs can be compared.
GATED = [
    (customers.validate_customers, customers.VALIDATE_CUSTOMERS_SQL),
    (customers.customer_summary_report, customers.CUSTOMER_SUMMARY_SQL),
    (customers.customer_quality_run, customers.CUSTOMER_SUMMARY_SQL),
    (customers.gated_publish_customers, customers.GATED_PUBLISH_CUSTOMERS_SQL),
    (customers.customer_landing_run, customers.CUSTOMER_LANDING_RUN_SQL),
]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES + GATED, ids=lambda v: getattr(v, "__name__", "sql"))
def test_matches_sql(spark, data_dir, sample, job, sql):
    root = str(data_dir / sample)
    assert_same(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", ORDERED, ids=lambda v: getattr(v, "__name__", "sql"))
def test_ordered_matches_sql(spark, data_dir, job, sql):
    root = str(data_dir / "sf0.01")
    assert_same(job(spark, root), sql, root, ordered=True)
