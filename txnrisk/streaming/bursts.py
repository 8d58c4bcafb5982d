"""Bursts of transactions from one account, found as the transactions arrive.

Transactions of an account follow each other in a burst when no pause is
longer than ``pause`` seconds.  Time is cut into slots of that length, so all
of an account's transactions in one slot are of the same burst.  Each
micro-batch is summed up per account, slot and receiver and written to its own
folder (rewritten if the batch is retried); only these sums are put together
into bursts.  However rows arrive, the sums are the same, and an account
with a large share of all rows leaves a few dozen slots a day.

Rows stored more than a day after they happened go to a side output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.calendar import ntz_from_seconds, ntz_seconds
from txnrisk.streaming.hourly import is_late

SUMS = "sender_account_id long, slot long, receiver_account_id long, first long, last long, n long, batch int"


def start_bursts(stream: DataFrame, pause: int, sums_path: str, late_path: str, checkpoint_root: str, available_now: bool = True):
    """Start the queries that sum up on-time rows and set late ones aside; returns both handles."""
    at = ntz_seconds("transaction_timestamp")
    rows = stream.where(~is_late(stream)).select("sender_account_id", "receiver_account_id", at.alias("at"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("sender_account_id", F.floor(F.col("at") / pause).alias("slot"), "receiver_account_id")
         .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(f"{sums_path}/batch={batch_id}"))

    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")

    return (trigger(rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{checkpoint_root}/sums")).start(),
            trigger(stream.where(is_late(stream)).writeStream.format("parquet").option("path", late_path)
                    .option("checkpointLocation", f"{checkpoint_root}/late")).start())


def bursts(spark: SparkSession, sums_path: str, pause: int, least: int) -> DataFrame:
    """All bursts of ``least`` transactions or more so far, those still open too."""
    sums = spark.read.schema(SUMS).parquet(sums_path)
    slots = sums.groupBy("sender_account_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    account = Window.partitionBy("sender_account_id").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(account) > pause, F.lit(True))
    slots = slots.withColumn("begins", begins.cast("int")).withColumn("burst", F.sum("begins").over(account))
    key = ["sender_account_id", "burst"]
    found = slots.groupBy(*key).agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("transactions")).where(F.col("transactions") >= least)
    receivers = (sums.join(slots.join(found.select(*key), key).select(*key, "slot"), ["sender_account_id", "slot"])
                 .select(*key, "receiver_account_id").distinct().groupBy(*key).agg(F.count("receiver_account_id").alias("receivers")))
    return found.join(receivers, key).select("sender_account_id", ntz_from_seconds(F.col("first")).alias("burst_start"),
                                             ntz_from_seconds(F.col("last")).alias("burst_end"), "transactions", "receivers")
