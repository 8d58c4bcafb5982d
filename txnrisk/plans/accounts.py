"""Jobs about accounts and the customers behind them: statements, stolen money and shared identities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import money
from txnrisk.operators.components import components
from txnrisk.sources import storage
from txnrisk.sources.tables import read_table


def account_statements(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write monthly statements of every account and currency; returns them as written."""
    root = output_dir or f"{storage.shared_dir(spark)}/account_statements"
    run = storage.publish(spark, root, {"statements": money.monthly_statements(read_table(spark, tables_dir, "transactions"))})
    return spark.read.parquet(f"{root}/run={run}/statements")


def trace_fraud_money(spark: SparkSession, tables_dir: str, within_seconds: int = 7 * 24 * 3600) -> DataFrame:
    """Where the money of each fraud case may have gone, and over how many transactions."""
    fraud = read_table(spark, tables_dir, "fraud_labels").where("is_fraud")
    return money.trace_money(read_table(spark, tables_dir, "transactions"), fraud, within_seconds)


def detect_mule_accounts(spark: SparkSession, tables_dir: str, within_seconds: int = 6 * 3600) -> DataFrame:
    """Accounts that pass stolen money on within hours, those with the largest sums in their currency first."""
    fraud = read_table(spark, tables_dir, "fraud_labels").where("is_fraud")
    found = money.passing_accounts(read_table(spark, tables_dir, "transactions"), fraud, within_seconds)
    return found.orderBy("currency", F.desc("through_amount"), "account_id")


def _without_space(text: str) -> Column:
    return F.nullif(F.regexp_replace(text, r"(?U)\s+", ""), F.lit(""))


def linked_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of customers who share a phone number or a device, directly or through others.

    Everyone with a number or device is linked to the first customer who has
    it, so one that many share gives a link for each, not for each pair.
    """
    customers, devices = read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "devices")
    phone = _without_space("phone_number")
    phone = F.when(phone.rlike("^7[0-9]{8}$"), F.concat(F.lit("0"), phone)).otherwise(phone)
    keys = (customers.select("customer_id", F.lit("phone").alias("kind"), phone.alias("value"))
            .union(devices.join(customers, "customer_id", "left_semi").select("customer_id", F.lit("device"), _without_space("imei")))
            .where("value is not null").distinct())
    first = keys.groupBy("kind", "value").agg(F.min("customer_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    found = components(keys.join(first, ["kind", "value"]).select(F.col("customer_id").alias("a"), F.col("first").alias("b")))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    grouped = found.join(sizes, "component").select(F.col("node").alias("customer_id"), "component", "size")
    return customers.join(grouped, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("group_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"))


ACCOUNT_STATEMENTS_SQL = """
WITH moved AS (SELECT * FROM transactions WHERE status = 'completed'),
sides AS (SELECT sender_account_id AS account_id, currency, transaction_timestamp AS moved_at, amount AS sent, NULL AS received FROM moved
          UNION ALL SELECT receiver_account_id, currency, transaction_timestamp, NULL, amount FROM moved),
months AS (SELECT account_id, currency, CAST(date_trunc('month', moved_at) AS DATE) AS month, count(sent) AS sent_count,
                  coalesce(sum(sent), 0) AS sent_amount, count(received) AS received_count, coalesce(sum(received), 0) AS received_amount
           FROM sides GROUP BY ALL),
closed AS (SELECT *, sum(received_amount - sent_amount) OVER (PARTITION BY account_id, currency ORDER BY month) AS closing FROM months)
SELECT account_id, currency, month, sent_count, CAST(sent_amount AS DECIMAL(28, 2)) AS sent_amount, received_count,
       CAST(received_amount AS DECIMAL(28, 2)) AS received_amount, CAST(closing - received_amount + sent_amount AS DECIMAL(28, 2)) AS opening_net,
       CAST(closing AS DECIMAL(28, 2)) AS closing_net
FROM closed
"""

LINKED_CUSTOMERS_SQL = """
WITH RECURSIVE phones AS (SELECT customer_id, regexp_replace(phone_number, '\\s', '', 'g') AS phone FROM customers),
keys AS (SELECT DISTINCT * FROM (
  SELECT customer_id, 'p' || CASE WHEN phone LIKE '7________' THEN '0' || phone ELSE phone END AS k FROM phones WHERE phone <> ''
  UNION ALL SELECT customer_id, 'i' || regexp_replace(imei, '\\s', '', 'g') FROM devices
  WHERE trim(imei) <> '' AND customer_id IN (SELECT customer_id FROM customers))),
reach(a, b) AS (SELECT customer_id, customer_id FROM customers
  UNION SELECT reach.a, other.customer_id FROM reach JOIN keys own ON own.customer_id = reach.b JOIN keys other ON other.k = own.k)
SELECT a AS customer_id, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a
"""
