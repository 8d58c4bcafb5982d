"""Streaming jobs run to completion over the files present now.

Each job keeps its checkpoints and sinks under the shared output folder,
in a folder named by a fingerprint of its inputs.  Running the job again
resumes from the saved progress: files already processed are not read
again and no row is written twice.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txnrisk.operators import ingest
from txnrisk.plans.ingest import CHANNELS_VALUES, NORMALISED_RAW_SQL, TYPES_VALUES
from txnrisk.sources import storage
from txnrisk.sources.schemas import RAW_TRANSACTIONS
from txnrisk.sources.tables import read_table, table_path
from txnrisk.streaming import bursts, hourly
from txnrisk.streaming import ingest as stream_ingest

TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("sender_account_id", T.LongType()),
    T.StructField("receiver_account_id", T.LongType()), T.StructField("device_id", T.LongType()),
    T.StructField("agent_id", T.LongType()), T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()), T.StructField("transaction_type", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("transaction_timestamp", T.TimestampNTZType()),
    T.StructField("reference_number", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType())])


def _root(spark: SparkSession, job: str, inputs: list[str]) -> str:
    fp = hashlib.sha1(json.dumps(sorted(inputs)).encode()).hexdigest()[:16]
    return f"{storage.shared_dir(spark)}/{job}/{fp}"


def run_stream_ingest(spark: SparkSession, source: str, vocab: dict, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    stream = stream_ingest.raw_stream(spark, source, max_files_per_trigger)
    queries = stream_ingest.start_ingest(stream, vocab, f"{root}/clean", f"{root}/quarantine",
                                         f"{root}/checkpoints")
    for q in queries:
        q.awaitTermination()
    return spark.read.schema(RAW_TRANSACTIONS).parquet(f"{root}/clean")


def stream_ingest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = table_path(tables_dir, "raw_transactions")
    root = _root(spark, "stream_ingest_transactions", [source])
    vocab = ingest.vocabulary(read_table(spark, tables_dir, "accounts"),
                              read_table(spark, tables_dir, "locations"))
    return run_stream_ingest(spark, source, vocab, root)


def run_hourly(spark: SparkSession, source: str, labels: DataFrame, root: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    stream = hourly.transaction_stream(spark, source, TRANSACTIONS_SCHEMA, max_files_per_trigger)
    queries = hourly.start_hourly(stream, labels, f"{root}/updates", f"{root}/late", f"{root}/checkpoints")
    for q in queries:
        q.awaitTermination()
    return hourly.hourly_result(spark, f"{root}/updates")


def stream_hourly_fraud_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = table_path(tables_dir, "transactions")
    root = _root(spark, "stream_hourly_fraud_rate", [source, table_path(tables_dir, "fraud_labels")])
    return run_hourly(spark, source, read_table(spark, tables_dir, "fraud_labels"), root)


def run_bursts(spark: SparkSession, source: str, root: str, pause: int = 1800, least: int = 3,
               max_files_per_trigger: int | None = None) -> DataFrame:
    stream = hourly.transaction_stream(spark, source, TRANSACTIONS_SCHEMA, max_files_per_trigger)
    root = f"{root}/pause={pause}"  # the stored sums hold for one length of pause
    for q in bursts.start_bursts(stream, pause, f"{root}/sums", f"{root}/late", f"{root}/checkpoints"):
        q.awaitTermination()
    return bursts.bursts(spark, f"{root}/sums", pause, least)


def stream_transfer_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of three or more transactions from one account, with pauses of half an hour at most."""
    source = table_path(tables_dir, "transactions")
    return run_bursts(spark, source, _root(spark, "stream_transfer_bursts", [source]))


STREAM_TRANSFER_BURSTS_SQL = """
WITH t AS (SELECT sender_account_id, receiver_account_id, transaction_timestamp AS happened FROM transactions
           WHERE NOT coalesce(epoch(created_at) - epoch(transaction_timestamp) > 86400, false)),
b AS (SELECT *, coalesce(epoch(happened) - epoch(lag(happened) OVER w) > 1800, true) AS begins FROM t WINDOW w AS (PARTITION BY sender_account_id ORDER BY happened)),
n AS (SELECT *, sum(begins::INT) OVER (PARTITION BY sender_account_id ORDER BY happened ROWS UNBOUNDED PRECEDING) AS burst FROM b)
SELECT sender_account_id, min(happened) AS burst_start, max(happened) AS burst_end, count(*) AS transactions, count(DISTINCT receiver_account_id) AS receivers
FROM n GROUP BY sender_account_id, burst HAVING count(*) >= 3
"""

STREAM_HOURLY_FRAUD_RATE_SQL = """
WITH t AS (SELECT t.transaction_id, date_trunc('hour', t.transaction_timestamp) AS window_start,
                  coalesce(f.is_fraud, false) AS fraud
           FROM transactions t LEFT JOIN fraud_labels f USING (transaction_id)
           WHERE NOT (epoch(t.created_at) - epoch(t.transaction_timestamp) > 86400)
              OR t.created_at IS NULL)
SELECT window_start, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE fraud) AS BIGINT) AS fraud_cases,
       CAST((2 * count(*) FILTER (WHERE fraud) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS fraud_rate
FROM t GROUP BY window_start ORDER BY window_start
"""

STREAM_INGEST_TRANSACTIONS_SQL = f"""
SELECT DISTINCT * FROM ({NORMALISED_RAW_SQL})
WHERE transaction_type IN ({TYPES_VALUES}) AND channel IN ({CHANNELS_VALUES})
  AND amount IS NOT NULL AND amount >= 0 AND timestamp IS NOT NULL AND is_fraud IS NOT NULL
"""
