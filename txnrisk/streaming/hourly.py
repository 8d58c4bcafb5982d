"""Hourly transaction and fraud counts from the transaction stream.

A row is late when it was stored (created_at) more than 24 hours after the
transaction happened; that is a property of the row itself, so late rows
are split off without state and written to a side sink.  On-time rows are
joined to the ids of fraud-labelled transactions (a stream-static left
join; no label means not fraud) and counted per one-hour window of
transaction_timestamp.

The aggregation runs in update mode without a watermark, so a row with a
wrong time cannot shut out later ones.  The state is one small row per hour,
about 9,000 a year.  Each micro-batch writes the windows it changed to its own folder (rewriting
that folder if the batch is retried), and the result is, per window, the
row of the newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.calendar import ntz_from_seconds, ntz_seconds
from txnrisk.functions.rounding import rounded_ratio
from txnrisk.streaming.files import file_stream

LATE_AFTER_SECONDS = 24 * 3600


def transaction_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None):
    return file_stream(spark, path, schema, max_files_per_trigger)


def is_late(df: DataFrame):
    """Whether a row was stored more than a day after it happened."""
    gap = ntz_seconds("created_at") - ntz_seconds("transaction_timestamp")
    return F.coalesce(gap > LATE_AFTER_SECONDS, F.lit(False))


def start_hourly(stream: DataFrame, labels: DataFrame, updates_path: str, late_path: str,
                 checkpoint_root: str, available_now: bool = True):
    """Start the hourly-count and late-row queries; returns both handles."""
    late = stream.where(is_late(stream))
    on_time = stream.where(~is_late(stream))
    # Only fraud labels change a count, so the static side of the join is the
    # fraud transaction ids alone (a few percent of all labels), de-duplicated.
    fraud = (labels.where(F.col("is_fraud")).select("transaction_id").distinct()
             .withColumn("_fraud", F.lit(True)))
    counts = (on_time.select("transaction_id", "transaction_timestamp")
              .join(fraud, "transaction_id", "left")
              .groupBy(F.floor(ntz_seconds("transaction_timestamp") / 3600).alias("hour"))
              .agg(F.count(F.lit(1)).alias("transactions"),
                   F.count_if(F.coalesce(F.col("_fraud"), F.lit(False))).alias("fraud_cases")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select(ntz_from_seconds(F.col("hour") * 3600).alias("window_start"),
                      "transactions", "fraud_cases", F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").parquet(f"{updates_path}/batch={batch_id}"))

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")

    q_counts = trig(counts.writeStream.outputMode("update").foreachBatch(write_batch)
                    .option("checkpointLocation", f"{checkpoint_root}/counts")).start()
    q_late = trig(late.writeStream.format("parquet").option("path", late_path)
                  .option("checkpointLocation", f"{checkpoint_root}/late")).start()
    return q_counts, q_late


def hourly_result(spark: SparkSession, updates_path: str) -> DataFrame:
    """Per window, the counts of the newest batch that changed it."""
    updates = spark.read.parquet(updates_path)
    latest = Window.partitionBy("window_start").orderBy(F.desc("batch_id"))
    return (updates.withColumn("_r", F.row_number().over(latest)).where("_r = 1")
            .select("window_start", "transactions", "fraud_cases",
                    rounded_ratio("fraud_cases", "transactions", 2, 100).alias("fraud_rate"))
            .orderBy("window_start"))
