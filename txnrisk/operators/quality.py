"""Warehouse integrity checks and label coverage.

Each check keeps its row even at zero violations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.sources.tables import Warehouse


def _checks(df: DataFrame, violations: dict[str, Column]) -> DataFrame:
    """One aggregation of ``df``: a row for each check with its violations."""
    return df.agg(F.array(*(F.struct(F.lit(name).alias("check"), F.coalesce(n, F.lit(0)).cast("long").alias("violations"))
                            for name, n in violations.items())).alias("checks")).select(F.inline("checks"))


def integrity_checks(wh: Warehouse) -> DataFrame:
    """One row per check with its number of violating rows.

    Checks on a transaction alone share one aggregation, and those on labels
    one join.  Reference checks count rows per key value first, so a busy
    account is one row per task, and only those counts meet the other table.
    """
    tx, rows = wh.transactions, F.sum("_rows")

    def per_key(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))

    def unknown(name: str, counts: DataFrame, key: str, known: DataFrame, known_key: str) -> DataFrame:
        ids = known.select(F.col(known_key).alias("_id"))
        return _checks(counts.join(ids, F.col(key) == F.col("_id"), "left_anti"), {name: rows})

    labels = wh.fraud_labels.select(F.col("transaction_id").alias("_labelled"))
    senders = per_key(tx, "sender_account_id", "currency").join(
        wh.accounts.select("account_id", F.col("currency").alias("_usual")), F.col("sender_account_id") == F.col("account_id"), "left")
    places = wh.customers.select("location_id").unionByName(wh.agents.select("location_id"))
    checks = [
        _checks(tx, {
            "self_transfer": F.count_if(F.col("sender_account_id") == F.col("receiver_account_id")),
            "device_missing": F.count_if(F.col("device_id").isNull()),
            "agent_missing": F.count_if((F.col("channel") == "agent") & F.col("agent_id").isNull()),
            "agent_unexpected": F.count_if(~F.col("channel").eqNullSafe(F.lit("agent")) & F.col("agent_id").isNotNull()),
            "created_before_transaction": F.count_if(F.col("created_at") < F.col("transaction_timestamp"))}),
        _checks(senders, {
            "sender_unknown": F.sum(F.when(F.col("account_id").isNull(), F.col("_rows"))),
            "currency_mismatch": F.sum(F.when(F.col("account_id").isNotNull() & ~F.col("currency").eqNullSafe(F.col("_usual")),
                                              F.col("_rows")))}),
        _checks(tx.select("transaction_id").join(labels, F.col("transaction_id") == F.col("_labelled"), "full"), {
            "label_missing": F.count_if(F.col("_labelled").isNull()), "label_orphan": F.count_if(F.col("transaction_id").isNull())}),
        unknown("receiver_unknown", per_key(tx, "receiver_account_id"), "receiver_account_id", wh.accounts, "account_id"),
        unknown("device_unknown", per_key(tx.where("device_id is not null"), "device_id"), "device_id", wh.devices, "device_id"),
        unknown("agent_unknown", per_key(tx.where("agent_id is not null"), "agent_id"), "agent_id", wh.agents, "agent_id"),
        unknown("customer_unknown", per_key(wh.accounts, "customer_id"), "customer_id", wh.customers, "customer_id"),
        unknown("location_unknown", per_key(places, "location_id"), "location_id", wh.locations, "location_id"),
        unknown("device_customer_unknown", per_key(wh.devices, "customer_id"), "customer_id", wh.customers, "customer_id"),
    ]
    return reduce(DataFrame.unionByName, checks)


def unlabelled_transactions(wh: Warehouse) -> DataFrame:
    return (wh.transactions.join(wh.fraud_labels.select("transaction_id"), "transaction_id", "left_anti")
            .select("transaction_id", "transaction_timestamp", F.col("amount").cast("double").alias("amount")))
