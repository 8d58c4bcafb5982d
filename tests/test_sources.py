"""Tables from the catalog, query texts and delivered files."""

import re

import pytest

from tests.conftest import duck
from tests.helpers import rows_of
from txnrisk.operators import frames
from txnrisk.plans import queries, reports
from txnrisk.plans.buckets import bucket_warehouse
from txnrisk.sources.deliveries import read_deliveries
from txnrisk.sources.schemas import BALANCE_LOG
from txnrisk.sources.tables import Warehouse


def test_labels_join_bucketed_transactions_without_a_shuffle(spark, sf001, capsys):
    written = bucket_warehouse(spark, sf001, buckets=6).collect()
    assert {(r.table, r.buckets) for r in written if r.buckets} == {("transactions", 6), ("fraud_labels", 6)}
    tables = "catalog:" + written[0].database
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wh = Warehouse.read(spark, tables)
        capsys.readouterr()
        wh.transactions.select("transaction_id", "amount").join(wh.fraud_labels, "transaction_id").explain()
        assert "Exchange" not in capsys.readouterr().out
        reports.fraud_by_transaction_type(spark, tables).explain()
        plan = capsys.readouterr().out
        join = plan[plan.index("[transaction_id#"):]  # the join of transactions and labels is the lowest one on this key
        assert "Exchange" not in join[:join.index("FileScan")] and len(re.findall("Bucketed: true", plan)) == 2
        assert rows_of(reports.fraud_by_transaction_type(spark, tables).collect()) == rows_of(reports.fraud_by_transaction_type(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_hot_senders_equal_exact_counts(spark, sf001):
    transactions = spark.read.parquet(f"{sf001}/transactions.parquet")
    counts = {r.sender_account_id: r["count"] for r in transactions.groupBy("sender_account_id").count().collect()}
    assert set(frames.hot_senders(transactions)) == {k for k, n in counts.items() if n > frames.HOT_SHARE * sum(counts.values())}
    assert frames.hot_senders(transactions.limit(0)) == []


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_query_text_returns_the_same_rows(spark, tables):
    from tests.conftest import data_dir
    got = queries.run_warehouse_query(spark, data_dir(tables)).collect()
    assert rows_of(got) == rows_of(duck(data_dir(tables)).execute(queries.FRAUD_CASES_SQL).fetchall()) and got


def test_fraud_cases_hold_no_growing_table_in_a_task(spark, sf001, capsys):
    capsys.readouterr()
    queries.run_warehouse_query(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert re.search(r"ShuffledHashJoin \[transaction_id#\d+L\], \[transaction_id#\d+L\], Inner, BuildRight", plan)
    assert not re.search(r"Sort \[transaction_id#|BroadcastHashJoin \[(\w+_account_id|customer_id)#", plan)


def test_parameters_are_only_values(spark, sf001):
    spark.range(3).createOrReplaceTempView("accounts")  # the caller's own view
    hostile = queries.FRAUD_CASES_PARAMETERS | {"network": "x' OR '1' = '1"}
    assert queries.run_warehouse_query(spark, sf001, parameters=hostile).count() == 0
    text = "SELECT account_id FROM accounts WHERE network = :network AND account_id < :most"
    got = queries.run_warehouse_query(spark, sf001, text, {"network": "Tengo", "most": 50})
    assert {r.account_id for r in got.collect()} == {
        r.account_id for r in spark.read.parquet(f"{sf001}/accounts.parquet").where("network = 'Tengo' and account_id < 50").collect()}
    with pytest.raises(Exception, match="UNBOUND_SQL_PARAMETER"):
        queries.run_warehouse_query(spark, sf001, text, {"network": "Tengo"})
    assert spark.table("accounts").count() == 3
    spark.catalog.dropTempView("accounts")


def test_blank_and_repeated_header_lines_are_damaged(spark, tmp_path):
    header = ",".join(BALANCE_LOG.names)
    row = ",".join({"type": "DEBIT"}.get(n, "C1" if n.startswith("name") else "1") for n in BALANCE_LOG.names)
    (tmp_path / "one.csv").write_text(f"{header}\n{row}\n\n  \n{header}\n{row}\n")
    (tmp_path / "two.csv").write_text(f"{header}\n")
    rows, damaged = read_deliveries(spark, str(tmp_path), BALANCE_LOG)
    assert rows.count() == 2
    assert sorted((r.line, r.reason.split()[0]) for r in damaged.collect()) == sorted([("", "blank"), ("  ", "blank"), (header, "step")])
