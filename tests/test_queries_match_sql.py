"""Each job whose result plain SQL can state is compared with that SQL on DuckDB."""

import pytest

from tests.conftest import duck
from tests.helpers import rows_of
from txnrisk.plans import accounts, analysis, batches, ingest, loading, refresh, reports, streams

CASES = {
    "account_statements": (accounts.account_statements, accounts.ACCOUNT_STATEMENTS_SQL),
    "linked_customers": (accounts.linked_customers, accounts.LINKED_CUSTOMERS_SQL),
    "refresh_changed_days": (refresh.refresh_changed_days, refresh.CHANGED_DAYS_SQL),
    "analysis_frame": (reports.analysis_frame, reports.ANALYSIS_FRAME_SQL),
    "model_frame": (reports.model_frame, reports.MODEL_FRAME_SQL),
    "fraud_overview": (reports.fraud_overview, reports.FRAUD_OVERVIEW_SQL),
    "fraud_by_province": (reports.fraud_by_province, reports.FRAUD_BY_PROVINCE_SQL),
    "fraud_by_network": (reports.fraud_by_network, reports.FRAUD_BY_NETWORK_SQL),
    "fraud_by_transaction_type": (reports.fraud_by_transaction_type, reports.FRAUD_BY_TRANSACTION_TYPE_SQL),
    "fraud_by_channel": (reports.fraud_by_channel, reports.FRAUD_BY_CHANNEL_SQL),
    "fraud_by_urban_rural": (reports.fraud_by_urban_rural, reports.FRAUD_BY_URBAN_RURAL_SQL),
    "fraud_by_kyc_level": (reports.fraud_by_kyc_level, reports.FRAUD_BY_KYC_LEVEL_SQL),
    "fraud_by_day_of_week": (reports.fraud_by_day_of_week, reports.FRAUD_BY_DAY_OF_WEEK_SQL),
    "sim_swap_fraud_rates": (reports.sim_swap_fraud_rates, reports.SIM_SWAP_FRAUD_RATES_SQL),
    "flagged_device_fraud_rates": (reports.flagged_device_fraud_rates, reports.FLAGGED_DEVICE_FRAUD_RATES_SQL),
    "fraud_by_hour": (reports.fraud_by_hour, reports.FRAUD_BY_HOUR_SQL),
    "fraud_type_counts": (reports.fraud_type_counts, reports.FRAUD_TYPE_COUNTS_SQL),
    "network_counts": (reports.network_counts, reports.NETWORK_COUNTS_SQL),
    "amount_summary": (reports.amount_summary, reports.AMOUNT_SUMMARY_SQL),
    "peak_fraud_contingency": (reports.peak_fraud_contingency, reports.PEAK_FRAUD_CONTINGENCY_SQL),
    "amount_histogram": (reports.amount_histogram, reports.AMOUNT_HISTOGRAM_SQL),
    "volume_trend": (reports.volume_trend, reports.VOLUME_TREND_SQL),
    "geographic_hotspots": (reports.geographic_hotspots, reports.GEOGRAPHIC_HOTSPOTS_SQL),
    "fraud_vector_summary": (reports.fraud_vector_summary, reports.FRAUD_VECTOR_SUMMARY_SQL),
    "balance_log_overview": (reports.balance_log_overview, reports.BALANCE_LOG_OVERVIEW_SQL),
    "calendar_features": (reports.calendar_features, reports.CALENDAR_FEATURES_SQL),
    "peak_hour_flag": (reports.peak_hour_flag, reports.PEAK_HOUR_FLAG_SQL),
    "risk_flags": (reports.risk_flags, reports.RISK_FLAGS_SQL),
    "label_encoding": (reports.label_encoding, reports.LABEL_ENCODING_SQL),
    "balance_errors": (reports.balance_errors, reports.BALANCE_ERRORS_SQL),
    "balance_flags": (reports.balance_flags, reports.BALANCE_FLAGS_SQL),
    "step_hour": (reports.step_hour, reports.STEP_HOUR_SQL),
    "large_transaction_flag": (reports.large_transaction_flag, reports.LARGE_TRANSACTION_FLAG_SQL),
    "ingest_raw_transactions": (ingest.ingest_raw_transactions, ingest.INGEST_RAW_TRANSACTIONS_SQL),
    "ingest_balance_log": (ingest.ingest_balance_log, ingest.INGEST_BALANCE_LOG_SQL),
    "export_transactions_csv": (ingest.export_transactions_csv, ingest.EXPORT_TRANSACTIONS_CSV_SQL),
    "table_profile": (ingest.table_profile, ingest.TABLE_PROFILE_SQL),
    "duplicate_raw_rows": (ingest.duplicate_raw_rows, ingest.DUPLICATE_RAW_ROWS_SQL),
    "roc_auc": (analysis.roc_auc, analysis.ROC_AUC_SQL),
    "classification_report": (analysis.classification_report, analysis.CLASSIFICATION_REPORT_SQL),
    "confusion_matrix": (analysis.confusion_matrix, analysis.CONFUSION_MATRIX_SQL),
    "warehouse_integrity_check": (analysis.warehouse_integrity_check, analysis.WAREHOUSE_INTEGRITY_CHECK_SQL),
    "unlabelled_transactions": (analysis.unlabelled_transactions, analysis.UNLABELLED_TRANSACTIONS_SQL),
    "active_accounts": (loading.active_accounts, loading.ACTIVE_ACCOUNTS_SQL),
    "stream_hourly_fraud_rate": (streams.stream_hourly_fraud_rate, streams.STREAM_HOURLY_FRAUD_RATE_SQL),
    "stream_ingest_transactions": (streams.stream_ingest_transactions, streams.STREAM_INGEST_TRANSACTIONS_SQL),
    "stream_transfer_bursts": (streams.stream_transfer_bursts, streams.STREAM_TRANSFER_BURSTS_SQL),
    "merge_new_transactions": (batches.merge_new_transactions, batches.MERGE_NEW_TRANSACTIONS_SQL),
    "sender_velocity_features": (batches.sender_velocity_features, batches.SENDER_VELOCITY_FEATURES_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, tables, name):
    from tests.conftest import data_dir
    folder = data_dir(tables)
    job, sql = CASES[name]
    got = rows_of(job(spark, folder).collect())
    want = rows_of(duck(folder).execute(sql).fetchall())
    assert got == want
