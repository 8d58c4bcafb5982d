"""Plan shape checks: column pruning, pushdown and aggregation before the sender join."""

import re

from txnrisk.operators import frames
from txnrisk.plans import analysis, reports


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_rate_report_prunes_columns_and_aggregates_per_sender(spark, sf001, capsys):
    plan = _plan(reports.fraud_by_network(spark, sf001), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<transaction_id:bigint,sender_account_id:bigint>" in schemas
    assert "struct<transaction_id:bigint,is_fraud:boolean>" in schemas
    # rows are combined per sender on the map side before they are shuffled
    assert re.search(r"Keys \[1\]: \[sender_account_id#\d+L\]\nFunctions \[2\]: \[partial_count", plan)


def test_no_forced_broadcast_of_growing_tables(spark, sf001, capsys, monkeypatch):
    monkeypatch.setattr(frames, "HOT_SHARE", 1.0)  # without hot senders, whose few rows are broadcast
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (reports.fraud_by_province, reports.analysis_frame, reports.model_frame):
            assert "BroadcastExchange" not in _plan(job(spark, sf001), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_scan_reads_only_needed_columns(spark, sf001, capsys):
    plan = _plan(analysis.unlabelled_transactions(spark, sf001), capsys)
    assert re.search(r"ReadSchema: struct<transaction_id:bigint,amount:decimal\(18,2\),"
                     r"transaction_timestamp:timestamp_ntz>", plan)
