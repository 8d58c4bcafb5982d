"""A later batch of transactions: merging it, and comparing its features with those the models learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.order_stats import cumulative_counts
from txnrisk.sources import storage

#: Parts into which the rows of one account are spread.
SALTS = 32
NUMBERS = ["amount", "hour", "day_of_week", "month", "kyc_level", "sim_swap_count", "location_risk"]
CATEGORIES = ["currency", "transaction_type", "channel", "network", "urban_rural", "device_flagged"]


def with_reject_reason(batch: DataFrame, accounts: DataFrame) -> DataFrame:
    """The batch with ``reason``, null for rows whose sender and receiver are known accounts.

    Only the unknown account ids, repeated for each salt, meet the rows, so
    no task gets all rows of one busy account.
    """
    sides = {"sender_account_id": "sender unknown", "receiver_account_id": "receiver unknown"}
    used = batch.select(F.explode(F.array(*sides)).alias("account_id")).where("account_id is not null").distinct()
    unknown = (used.join(accounts.select("account_id"), "account_id", "left_anti")
               .select("account_id", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    checked = batch.withColumn("_salt", F.pmod(F.xxhash64("transaction_id"), F.lit(SALTS)).cast("int"))
    for i, side in enumerate(sides):
        ids = unknown.select(F.col("account_id").alias(f"_id{i}"), F.col("salt").alias(f"_salt{i}"))
        # A missing id gets the row's own key, so that such rows don't meet in one task either.
        checked = checked.join(ids, (F.col(side) == F.col(f"_id{i}")) & (F.col("_salt") == F.col(f"_salt{i}")), "left")
    reasons = [F.when(F.col(side).isNull() | F.col(f"_id{i}").isNotNull(), text) for i, (side, text) in enumerate(sides.items())]
    return checked.select(*batch.columns, F.coalesce(*reasons).alias("reason"))


def merge_batch(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """The stored transactions with those of the batch added, or put in place of the stored row with their id.

    If the batch has an id more than once, its last stored version counts.
    """
    others = [c for c in stored.columns if c not in ("transaction_id", "created_at")]
    latest = (accepted.groupBy("transaction_id").agg(F.max(F.struct("created_at", *others)).alias("row"))
              .select("transaction_id", "row.*").select(*stored.columns))
    return stored.join(latest.select("transaction_id"), "transaction_id", "left_anti").select(*stored.columns).unionByName(latest)


def feature_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """How far apart the distributions of each feature are in two model frames, from 0 (equal) to 1 (disjoint).

    Numbers: the largest difference between the shares of values up to any
    x.  Categories: half the summed differences between the shares of each
    value.  Nulls are counted apart; the distance is null if a side has no
    other values.
    """
    spark = old.sparkSession
    storage.ensure_checkpoint_dir(spark)

    def long(frame: DataFrame, is_old: int) -> DataFrame:
        values = F.array(*(F.struct(F.lit(c).alias("feature"), (F.col(c).cast("double") if c in NUMBERS else F.lit(None).cast("double"))
                                    .alias("number"), (F.col(c).cast("string") if c in CATEGORIES else F.lit(None).cast("string"))
                                    .alias("category")) for c in NUMBERS + CATEGORIES))
        return frame.select(F.inline(values), F.lit(is_old).alias("old"), F.lit(1 - is_old).alias("new"))

    counts = (long(old, 1).unionByName(long(new, 0)).groupBy("feature", "number", "category")
              .agg(F.sum("old").alias("old"), F.sum("new").alias("new")).checkpoint())
    found = F.col("number").isNotNull() | F.col("category").isNotNull()
    totals = counts.groupBy("feature").agg(*(F.coalesce(F.sum(F.when(when, F.col(side))), F.lit(0)).alias(f"{side}_{kind}")
                                             for kind, when in (("rows", found), ("nulls", ~found)) for side in ("old", "new")))
    shares = cumulative_counts(counts, ["feature"], "number", {"old": F.col("old"), "new": F.col("new")}).select(
        "feature", (F.col("old_below") + F.col("old")).alias("old"), (F.col("new_below") + F.col("new")).alias("new"))
    apart = F.abs(F.col("old") / F.col("old_rows") - F.col("new") / F.col("new_rows"))
    both = totals.where("old_rows > 0 and new_rows > 0")
    distances = (shares.join(both, "feature").groupBy("feature").agg(F.max(apart).alias("distance"))
                 .unionByName(counts.where("category is not null").join(both, "feature")
                              .groupBy("feature").agg((F.sum(apart) / 2).alias("distance"))))
    names = spark.createDataFrame([(c,) for c in NUMBERS + CATEGORIES], "feature string")
    return names.join(totals, "feature", "left").join(distances, "feature", "left").select(
        "feature", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("old_rows", "new_rows", "old_nulls", "new_nulls")), "distance")
