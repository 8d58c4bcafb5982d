"""Streams resumed from saved progress give the same result as one uninterrupted run."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.helpers import rows_of
from txnrisk.plans import streams


def _split_files(df, folder, key, parts=3):
    """Write ``df`` as ``parts`` files, one per range of ``key``, in key order."""
    lo, hi = df.agg(F.min(key), F.max(key)).collect()[0]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part{i}")
        df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step)).coalesce(1) \
          .write.parquet(p)
        paths.append(p)
    return paths


def _move_in(src, dst_folder, name):
    """Publish a written part into the watched folder (file rename, as an upstream writer would)."""
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.rename(os.path.join(src, f), os.path.join(dst_folder, name + ".parquet"))


def test_hourly_stream_restart_matches_single_run(spark, odd):
    scratch = tempfile.mkdtemp(prefix="txnrisk-hourly-")
    tx = spark.read.parquet(f"{odd}/transactions.parquet")
    labels = spark.read.parquet(f"{odd}/fraud_labels.parquet")
    staged = _split_files(tx.withColumn("_k", F.unix_timestamp(F.col("created_at").cast("timestamp"))),
                          os.path.join(scratch, "staged"), "_k")
    watched = os.path.join(scratch, "watched")
    os.makedirs(watched)
    for i, p in enumerate(staged):
        _move_in(p, watched, f"p{i}")
        if i == 0:
            streams.run_hourly(spark, watched, labels, os.path.join(scratch, "stopped"))
    resumed = streams.run_hourly(spark, watched, labels, os.path.join(scratch, "stopped")).collect()
    single = streams.run_hourly(spark, watched, labels, os.path.join(scratch, "single")).collect()
    assert rows_of(resumed) == rows_of(single)
    late = spark.read.parquet(os.path.join(scratch, "stopped", "late")).count()
    gap = F.timestamp_diff("SECOND", F.col("transaction_timestamp"), F.col("created_at"))
    assert late == tx.where(gap > 86400).count()


def test_bursts_do_not_depend_on_restarts_or_arrival_order(spark, odd):
    scratch = tempfile.mkdtemp(prefix="txnrisk-bursts-")
    transactions = spark.read.parquet(f"{odd}/transactions.parquet")
    whole = streams.run_bursts(spark, f"{odd}/transactions.parquet", os.path.join(scratch, "whole"))
    staged = _split_files(transactions, os.path.join(scratch, "staged"), "transaction_id")
    watched, root = os.path.join(scratch, "watched"), os.path.join(scratch, "out")
    os.makedirs(watched)
    for part, name in zip(reversed(staged), "abc"):  # the last rows come first; each part meets a restarted stream
        _move_in(part, watched, name)
        got = streams.run_bursts(spark, watched, root, max_files_per_trigger=1)
    assert rows_of(got.collect()) == rows_of(whole.collect()) and whole.count() > 10
    late = spark.read.parquet(os.path.join(root, "pause=1800", "late")).count()
    assert late == transactions.where("timestampdiff(SECOND, transaction_timestamp, created_at) > 86400").count() > 0
