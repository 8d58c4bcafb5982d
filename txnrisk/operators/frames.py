"""The two wide frames that every report and model reads.

*Analysis rows* are labelled transactions joined to their sender account,
that account's customer and the customer's location; a row lacking any of
these drops out.  The *model frame* adds the optional device.

Join plan: the sender's dimension chain (accounts, customers, locations)
is joined first, on the dimension side, so that the fact table meets one
pre-joined dimension.  No side is hinted: Spark broadcasts a side only when
its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
falls back to a shuffle join otherwise, and AQE splits skewed join
partitions (one bulk sender may hold a large share of all rows).
Transactions and labels are both fact-sized and meet in a shuffle join on
the transaction key, which is evenly spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.keys import spread_nulls
from txnrisk.functions.calendar import day_of_week, hour_of, month_of
from txnrisk.functions.rounding import cents
from txnrisk.sources.tables import Warehouse


def sender_dimension(wh: Warehouse) -> DataFrame:
    """account_id with the account's network and its customer's and location's columns."""
    accounts = wh.accounts.select("account_id", "customer_id", "network")
    customers = wh.customers.select("customer_id", "location_id", "kyc_level", "sim_swap_count")
    locations = wh.locations.select("location_id", "province", "urban_rural", "risk_score")
    return (accounts.join(customers, "customer_id", "inner")
            .join(locations, "location_id", "inner")
            .drop("customer_id", "location_id"))


# A sender is hot when it sends more than this share of all transactions;
# fewer than 1 / HOT_SHARE senders can.
HOT_SHARE = 0.001


# Senders that the sketch of frequent ones keeps in each task: so many miss none above HOT_SHARE.
TRACKED_SENDERS = 100_000


def hot_senders(transactions: DataFrame) -> list:
    """Sender ids with a large share of all transactions (fewer than 1 / HOT_SHARE of them).

    One pass with a frequent-items sketch finds them.  Its counts are
    estimates, which can only move a sender near the limit to the other join.
    """
    found = transactions.where("sender_account_id is not null").agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(sender_account_id, {round(1 / HOT_SHARE)}, {TRACKED_SENDERS})").alias("top")).first()
    return [s["item"] for s in found.top or () if s["count"] > found.n * HOT_SHARE]


def join_senders(fact: DataFrame, dim: DataFrame, hot: list) -> DataFrame:
    """Inner join of fact rows to the sender dimension, hot senders split off.

    Rows of hot senders meet a broadcast of just those senders' dimension
    rows (at most 1 / HOT_SHARE rows), so no task receives a hot sender's
    rows; all other rows take the ordinary join that Spark plans by size.
    """
    on = F.col("sender_account_id") == F.col("account_id")
    if not hot:
        return fact.join(dim, on, "inner")
    is_hot = F.col("sender_account_id").isin(hot)
    hot_part = fact.where(is_hot).join(F.broadcast(dim.where(F.col("account_id").isin(hot))), on, "inner")
    rest = fact.where(~is_hot | F.col("sender_account_id").isNull()).join(dim, on, "inner")
    return hot_part.unionByName(rest)


def with_device_flag(rows: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``device_flagged``, the device's is_flagged or null without a matching device.

    Rows without a device get a key of their own, so that they don't meet in one task.
    """
    known = devices.select(F.col("device_id").alias("_device_id"), F.col("is_flagged").alias("device_flagged"))
    return rows.join(known, (spread_nulls("device_id", "transaction_id") == F.col("_device_id")) & F.col("device_id").isNotNull(), "left")


def labelled_rows(wh: Warehouse, with_device: bool = False, with_label: bool = True) -> DataFrame:
    """Analysis rows with every column later steps use.

    Besides the analysis columns this keeps ``amount_dec`` (the exact
    decimal amount), ``transaction_timestamp`` and ``status``, and, with
    ``with_device``, ``device_flagged``.
    """
    tx = wh.transactions.select(
        "transaction_id", "sender_account_id", "device_id", "amount", "currency",
        "transaction_type", "channel", "status", "transaction_timestamp")
    if with_label:
        labels = wh.fraud_labels.select("transaction_id", "is_fraud", "fraud_type")
        tx = tx.join(labels, "transaction_id", "inner")
    else:
        tx = tx.select("*", F.lit(None).cast("boolean").alias("is_fraud"),
                       F.lit(None).cast("string").alias("fraud_type"))
    rows = join_senders(tx, sender_dimension(wh), hot_senders(wh.transactions))
    if with_device:
        rows = with_device_flag(rows, wh.devices)
    ts = F.col("transaction_timestamp")
    rows = rows.select(
        "*",
        F.col("amount").alias("amount_dec"),
        hour_of(ts).alias("hour"),
        day_of_week(ts).alias("day_of_week"),
        month_of(ts).alias("month"),
    ).withColumn("amount", F.col("amount_dec").cast("double"))
    return rows


ANALYSIS_COLUMNS = ["transaction_id", "amount", "currency", "transaction_type", "channel",
                    "hour", "day_of_week", "month", "network", "kyc_level", "sim_swap_count",
                    "province", "urban_rural", "risk_score", "is_fraud", "fraud_type"]

MODEL_COLUMNS = ["transaction_id", "amount", "currency", "transaction_type", "channel", "status",
                 "hour", "day_of_week", "month", "network", "kyc_level", "sim_swap_count",
                 "location_risk", "urban_rural", "device_flagged", "is_fraud"]


def analysis_frame(wh: Warehouse) -> DataFrame:
    """The frame the statistical reports read (no device, no status filter)."""
    return labelled_rows(wh).select(*ANALYSIS_COLUMNS)


def model_frame(wh: Warehouse, with_label: bool = True, also: tuple[str, ...] = ()) -> DataFrame:
    """The wide frame of the warehouse models; the device is optional.

    Without ``with_label`` every transaction with a sender chain is kept
    (for scoring new data) and ``is_fraud`` is null.  ``also`` names further
    columns of ``labelled_rows`` to keep.
    """
    return (labelled_rows(wh, with_device=True, with_label=with_label)
            .withColumn("location_risk", F.col("risk_score"))
            .select(*MODEL_COLUMNS, *also))


def sender_rollup(wh: Warehouse, tx_keys: dict, dim_keys: dict, with_amounts: bool = False,
                  with_device: bool = False) -> DataFrame:
    """Counts of analysis rows grouped by transaction and sender attributes.

    Same counts as grouping ``labelled_rows`` by these keys, but planned so
    that fact rows never meet the sender dimension one by one: labelled
    transactions are first combined per (sender account, transaction keys)
    - map-side partial aggregation shrinks even a bulk sender with a large
    share of all rows to one row per task - and only those partial counts
    are joined to the sender's account, customer and location.

    ``tx_keys`` and ``dim_keys`` map output names to column expressions over
    the transaction-plus-label row and the sender dimension.  Returns the
    keys with ``total_transactions``, ``fraud_cases`` and, with
    ``with_amounts``, ``amount_cents`` and ``fraud_cents`` (sums of cents)
    and ``amount_squares`` (of squared cents).
    With ``with_device`` the transaction's ``device_flagged`` (the device's
    is_flagged, null without a matching device) can be used in ``tx_keys``.
    """
    tx = wh.transactions.select("transaction_id", "sender_account_id", "device_id", "amount", "currency",
                                "transaction_type", "channel", "transaction_timestamp", "created_at")
    if with_device:
        tx = with_device_flag(tx, wh.devices)
    labels = wh.fraud_labels.select("transaction_id", "is_fraud", "fraud_type")
    fraud = F.coalesce(F.col("is_fraud"), F.lit(False))
    aggs = [F.count(F.lit(1)).alias("total_transactions"), F.count_if(fraud).alias("fraud_cases")]
    if with_amounts:
        exact = cents("amount").cast("decimal(19, 0)")
        aggs += [F.sum(cents("amount")).alias("amount_cents"),
                 F.sum(F.when(fraud, cents("amount"))).alias("fraud_cents"),
                 F.sum(exact * exact).alias("amount_squares")]
    per_sender = (tx.join(labels, "transaction_id", "inner")
                  .groupBy("sender_account_id", *[e.alias(k) for k, e in tx_keys.items()])
                  .agg(*aggs))
    dim = sender_dimension(wh).select("account_id", *[e.alias(k) for k, e in dim_keys.items()])
    joined = per_sender.join(dim, F.col("sender_account_id") == F.col("account_id"), "inner")
    return regroup(joined, *tx_keys, *dim_keys)


def regroup(counts: DataFrame, *keys: str) -> DataFrame:
    """The sums of ``sender_rollup`` for fewer keys."""
    sums = [c for c in ("total_transactions", "fraud_cases", "amount_cents", "fraud_cents", "amount_squares") if c in counts.columns]
    return counts.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums))


def text_values(wh: Warehouse) -> DataFrame:
    """The combinations of text values in the model frame, a few hundred rows."""
    return sender_rollup(wh, {c: F.col(c) for c in ("currency", "transaction_type", "channel")},
                         {c: F.col(c) for c in ("network", "urban_rural")})
