"""Every job with reference SQL returns the same rows as DuckDB running that
SQL over the same tables."""

import pytest

from paysift.plans import dashboard, maintenance, operations, reports, rescoring, topic_audit
from tests.conftest import assert_same_rows

CASES = [
    (dashboard.throughput, dashboard.THROUGHPUT_SQL),
    (dashboard.total_processed, dashboard.TOTAL_PROCESSED_SQL),
    (dashboard.fraud_attempts_total, dashboard.FRAUD_ATTEMPTS_TOTAL_SQL),
    (dashboard.flag_breakdown, dashboard.FLAG_BREAKDOWN_SQL),
    (dashboard.ingress_vs_validated, dashboard.INGRESS_VS_VALIDATED_SQL),
    (dashboard.fraud_rate_over_time, dashboard.FRAUD_RATE_OVER_TIME_SQL),
    (reports.window_assignment, reports.WINDOW_ASSIGNMENT_SQL),
    (reports.window_slice, reports.WINDOW_SLICE_SQL),
    (reports.validated_rows, reports.VALIDATED_ROWS_SQL),
    (reports.fraud_rows, reports.FRAUD_ROWS_SQL),
    (reports.window_counts, reports.WINDOW_COUNTS_SQL),
    (reports.window_amounts, reports.WINDOW_AMOUNTS_SQL),
    (reports.fraud_by_category, reports.FRAUD_BY_CATEGORY_SQL),
    (reports.reconciliation_report, reports.RECONCILIATION_REPORT_SQL),
    (reports.distinct_users_per_window, reports.DISTINCT_USERS_PER_WINDOW_SQL),
    (reports.late_stored_rows, reports.LATE_STORED_ROWS_SQL),
    (reports.fraud_by_location, reports.FRAUD_BY_LOCATION_SQL),
    (reports.user_home_location, reports.USER_HOME_LOCATION_SQL),
    (maintenance.dedup_stored_rows, maintenance.DEDUP_STORED_ROWS_SQL),
    (maintenance.stored_duplicates, maintenance.STORED_DUPLICATES_SQL),
    (maintenance.user_fraud_summary, maintenance.USER_FRAUD_SUMMARY_SQL),
    (maintenance.top_fraud_users, maintenance.TOP_FRAUD_USERS_SQL),
    (maintenance.last_legitimate_state, maintenance.LAST_LEGITIMATE_STATE_SQL),
    (maintenance.merge_anchor_state, maintenance.MERGE_ANCHOR_STATE_SQL),
    (operations.export_latency, operations.EXPORT_LATENCY_SQL),
    (operations.stale_windows, operations.STALE_WINDOWS_SQL),
    (operations.missed_windows, operations.MISSED_WINDOWS_SQL),
    (operations.pending_messages, operations.PENDING_MESSAGES_SQL),
    (operations.consumer_lag, operations.CONSUMER_LAG_SQL),
    (topic_audit.duplicate_payloads, topic_audit.DUPLICATE_PAYLOADS_SQL),
    (rescoring.score_batch, rescoring.SCORE_BATCH_SQL),
    (rescoring.high_value_flags, rescoring.HIGH_VALUE_FLAGS_SQL),
    (rescoring.impossible_location_flags, rescoring.IMPOSSIBLE_LOCATION_FLAGS_SQL),
    (rescoring.flag_explanations, rescoring.FLAG_EXPLANATIONS_SQL),
    (rescoring.rule_breakdown, rescoring.RULE_BREAKDOWN_SQL),
    (rescoring.rule_parameter_sweep, rescoring.RULE_PARAMETER_SWEEP_SQL),
    (rescoring.rescore_drift, rescoring.RESCORE_DRIFT_SQL),
    (rescoring.lag_rule_mismatch, rescoring.LAG_RULE_MISMATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, folder):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
