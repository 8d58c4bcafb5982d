"""Following money between accounts, and each account's running position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.calendar import ntz_seconds
from txnrisk.sources.storage import saved

#: Longest span of time in which arrivals at an account are summed up.
SPAN_SECONDS = 3600


def completed(transactions: DataFrame) -> DataFrame:
    """The transactions that moved money."""
    return transactions.where("status = 'completed'")


def monthly_statements(transactions: DataFrame) -> DataFrame:
    """Money sent and received per account, currency and month, with the net position carried on.

    Both sides are summed before they meet, and the running sum takes one
    row a month, so an account with a large share of all rows is no burden.
    """
    month = F.trunc("transaction_timestamp", "month").alias("month")

    def side(account: str, name: str) -> DataFrame:
        return (completed(transactions).groupBy(F.col(account).alias("account_id"), "currency", month)
                .agg(F.count(F.lit(1)).alias(f"{name}_count"), F.sum("amount").alias(f"{name}_amount")))

    keys = ["account_id", "currency", "month"]
    sums = (side("sender_account_id", "sent").unionByName(side("receiver_account_id", "received"), allowMissingColumns=True)
            .groupBy(*keys).agg(*(F.coalesce(F.sum(f"{name}_{what}"), F.lit(0)).cast(kind).alias(f"{name}_{what}")
                                  for name in ("sent", "received") for what, kind in (("count", "long"), ("amount", "decimal(28,2)")))))
    earlier = Window.partitionBy("account_id", "currency").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("received_amount") - F.col("sent_amount")).over(earlier), F.lit(0)).cast("decimal(28,2)")
    return sums.withColumn("opening_net", opening).withColumn(
        "closing_net", (F.col("opening_net") + F.col("received_amount") - F.col("sent_amount")).cast("decimal(28,2)"))


def _reachable(arrivals: DataFrame, spans: DataFrame) -> DataFrame:
    """For each account and span of time with sends: the first arrival in it and the last one before it.

    Arrivals are summed up per span first, so the window takes at most one
    row for each hour of an account.
    """
    sums = arrivals.groupBy(F.col("receiver_account_id").alias("account"), "span").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    active = sums.select("account").distinct()
    before = Window.partitionBy("account").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    return (spans.join(active, "account", "left_semi").join(sums, ["account", "span"], "full")
            .withColumn("before", F.max("last").over(before)).where("first is not null or before is not null")
            .select("account", "span", "first", "before"))


def trace_money(transactions: DataFrame, stolen: DataFrame, within_seconds: int = 7 * 24 * 3600) -> DataFrame:
    """Transactions that may pass stolen money on, with the fewest hops from a theft.

    ``stolen`` holds the transaction_ids of the thefts (hop 0).  A completed
    transaction passes money on if its sender received some from a traced
    one earlier, by at most ``within_seconds``.  Each round settles one hop
    and is saved, so a lost executor repeats one round at most.
    """
    # Within a span, any earlier arrival is recent enough.
    at, span_seconds = ntz_seconds("transaction_timestamp"), min(SPAN_SECONDS, within_seconds)
    rows = completed(transactions).select("transaction_id", "sender_account_id", "receiver_account_id", at.alias("at"),
                                          F.floor(at / span_seconds).alias("span"))
    thefts = stolen.select(F.col("transaction_id").alias("theft")).distinct()
    left = saved(rows.join(thefts, rows["transaction_id"] == thefts["theft"], "left").withColumn("hit", F.col("theft").isNotNull()).drop("theft"))
    spans = saved(rows.select(F.col("sender_account_id").alias("account"), "span").distinct())
    reached, hops = None, 0
    while not (found := left.where("hit")).isEmpty():
        new = found.select("transaction_id", F.lit(hops).alias("hops"), "receiver_account_id")
        reached = new if reached is None else reached.union(new)
        near = _reachable(found, spans)
        rest = left.where("not hit").drop("hit")
        hit = (F.col("first") < F.col("at")) | (F.col("before") >= F.col("at") - within_seconds)
        left = saved(rest.join(near, (rest["sender_account_id"] == near["account"]) & (rest["span"] == near["span"]), "left")
                     .select(*(rest[c] for c in rest.columns), F.coalesce(hit, F.lit(False)).alias("hit")))
        hops += 1
    return reached if reached is not None else rows.limit(0).select("transaction_id", F.lit(0).alias("hops"), "receiver_account_id")


def passing_accounts(transactions: DataFrame, stolen: DataFrame, within_seconds: int = 6 * 3600) -> DataFrame:
    """Accounts that received stolen money and passed it on within ``within_seconds``, by currency.

    ``received`` sums up the thefts and traced transactions into an account,
    ``passed`` what it sent on in time.  ``through_amount`` is the smaller of
    both: no more than that can have run through.  ``fewest_hops`` tells how
    far from a theft the account is (1: it received stolen money directly).
    Both sides are summed before they meet, so no account is a burden.
    """
    traced = saved(trace_money(transactions, stolen, within_seconds).select("transaction_id", "hops"))
    moved = saved(completed(transactions).join(traced, "transaction_id")
                  .select("hops", "sender_account_id", "receiver_account_id", "currency", F.col("amount").cast("decimal(18,2)").alias("amount")))

    def side(account: str, name: str, rows: DataFrame, *more: Column) -> DataFrame:
        return rows.groupBy(F.col(account).alias("account_id"), "currency").agg(
            F.count(F.lit(1)).alias(f"{name}_count"), F.sum("amount").cast("decimal(28,2)").alias(f"{name}_amount"), *more)

    received = side("receiver_account_id", "received", moved)
    passed = side("sender_account_id", "passed", moved.where("hops > 0"), F.min("hops").alias("fewest_hops"))
    return (received.join(passed, ["account_id", "currency"])
            .withColumn("through_amount", F.least("received_amount", "passed_amount")))
