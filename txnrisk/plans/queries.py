"""Query texts with named parameters over the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources.queries import read_query

#: Fraud cases sent from one network in a span of time, with both parties.
#: Transactions are looked up among the few fraud labels, so no task sorts its share of all transactions, and
#: accounts and customers are merged in, so no task holds a whole table of them.
FRAUD_CASES = """
SELECT /*+ SHUFFLE_HASH(f), MERGE(sender, receiver, sender_customer, receiver_customer) */
       t.transaction_id, t.transaction_timestamp, t.amount, t.currency, f.fraud_type,
       sender.customer_id AS sender_customer_id, sender_location.province AS sender_province,
       receiver.customer_id AS receiver_customer_id, receiver_location.province AS receiver_province
FROM transactions t
JOIN fraud_labels f ON f.transaction_id = t.transaction_id AND f.is_fraud
JOIN accounts sender ON sender.account_id = t.sender_account_id AND sender.network = :network
LEFT JOIN accounts receiver ON receiver.account_id = t.receiver_account_id
LEFT JOIN customers sender_customer ON sender_customer.customer_id = sender.customer_id
LEFT JOIN customers receiver_customer ON receiver_customer.customer_id = receiver.customer_id
LEFT JOIN locations sender_location ON sender_location.location_id = sender_customer.location_id
LEFT JOIN locations receiver_location ON receiver_location.location_id = receiver_customer.location_id
WHERE t.transaction_timestamp >= CAST(:from_time AS TIMESTAMP_NTZ) AND t.transaction_timestamp < CAST(:to_time AS TIMESTAMP_NTZ)
"""
FRAUD_CASES_PARAMETERS = {"network": "Tengo", "from_time": "2024-01-01 00:00:00", "to_time": "2025-01-01 00:00:00"}


def run_warehouse_query(spark: SparkSession, tables_dir: str, text: str = FRAUD_CASES,
                        parameters: Mapping[str, Any] | None = None) -> DataFrame:
    """The result of ``text`` with ``parameters``; without a text, the fraud cases of one network."""
    if parameters is None and text is FRAUD_CASES:
        parameters = FRAUD_CASES_PARAMETERS
    return read_query(spark, tables_dir, text, parameters)


FRAUD_CASES_SQL = """
SELECT t.transaction_id, t.transaction_timestamp, t.amount, t.currency, f.fraud_type, a.customer_id AS sender_customer_id,
       (SELECT l.province FROM customers c JOIN locations l USING (location_id) WHERE c.customer_id = a.customer_id) AS sender_province,
       b.customer_id AS receiver_customer_id,
       (SELECT l.province FROM customers c JOIN locations l USING (location_id) WHERE c.customer_id = b.customer_id) AS receiver_province
FROM transactions t JOIN fraud_labels f USING (transaction_id) JOIN accounts a ON a.account_id = t.sender_account_id
LEFT JOIN accounts b ON b.account_id = t.receiver_account_id
WHERE f.is_fraud AND a.network = 'Tengo' AND t.transaction_timestamp BETWEEN '2024-01-01' AND '2024-12-31 23:59:59'
"""
