"""Jobs around a later batch of transactions: merging it, watching for drift, and the senders' recent activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import batches, frames, velocity
from txnrisk.sources import storage
from txnrisk.sources.tables import Warehouse, read_table


def merge_new_transactions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the new batch into the stored transactions; returns the new table as written.

    Rows from or to unknown accounts are written to ``rejected`` with a reason.
    """
    root = output_dir or f"{storage.shared_dir(spark)}/merged_transactions"
    checked = batches.with_reject_reason(read_table(spark, tables_dir, "new_transactions"), read_table(spark, tables_dir, "accounts"))
    accepted = checked.where("reason is null").drop("reason")
    run = storage.publish(spark, root, {
        "transactions": batches.merge_batch(read_table(spark, tables_dir, "transactions"), accepted),
        "rejected": checked.where("reason is not null")})
    return spark.read.parquet(f"{root}/run={run}/transactions")


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of each model input between the labelled transactions and the new batch."""
    wh = Warehouse.read(spark, tables_dir)
    new = wh.replace(transactions=read_table(spark, tables_dir, "new_transactions"))
    return batches.feature_drift(frames.model_frame(wh), frames.model_frame(new, with_label=False))


def sender_velocity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return velocity.sender_velocity(read_table(spark, tables_dir, "transactions"))


MERGE_NEW_TRANSACTIONS_SQL = """
WITH accepted AS (SELECT * FROM new_transactions WHERE sender_account_id IN (SELECT account_id FROM accounts)
                  AND receiver_account_id IN (SELECT account_id FROM accounts))
SELECT * FROM transactions WHERE transaction_id NOT IN (SELECT transaction_id FROM accepted)
UNION ALL BY NAME SELECT * FROM accepted
"""

SENDER_VELOCITY_FEATURES_SQL = """
SELECT transaction_id,
       count(*) OVER recent AS sent_24h,
       CAST(coalesce(sum(amount) OVER same_currency, 0) AS DECIMAL(28, 2)) AS amount_24h,
       CAST(date_diff('second', max(transaction_timestamp) OVER earlier, transaction_timestamp) AS BIGINT) AS seconds_since_last,
       transaction_timestamp = min(transaction_timestamp) OVER (PARTITION BY sender_account_id, receiver_account_id) AS new_receiver
FROM transactions
WINDOW recent AS (PARTITION BY sender_account_id ORDER BY transaction_timestamp
                  RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING),
       same_currency AS (PARTITION BY sender_account_id, currency ORDER BY transaction_timestamp
                         RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING),
       earlier AS (PARTITION BY sender_account_id ORDER BY transaction_timestamp
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)
"""
