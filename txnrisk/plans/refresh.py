"""Keeping the dashboard up to date by recomputing only the days that a batch touches.

The stored data are counts per day.  A refresh adds a run that holds only the
changed days, together with the views made from all days; readers take each
day from the newest run that has it.  A run counts only once it is committed, so a
refresh that stopped leaves nothing behind, and a repeated one changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.rounding import rounded_ratio
from txnrisk.operators import frames
from txnrisk.plans.analysis import dashboard_counts, dashboard_views
from txnrisk.sources import storage
from txnrisk.sources.tables import Warehouse

DAY_KEYS = ("period", "currency", "fraud_type", "province")


def stored_days(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's counts per day, each day as its newest run left it."""
    paths = [f"{root}/run={run}/days" for run in storage.committed_runs(spark, root)]
    days = spark.read.parquet(*paths).withColumn("run", F.regexp_extract("_metadata.file_path", r"/run=([^/]+)/days/", 1))
    newest = days.groupBy(F.col("period").alias("day")).agg(F.max("run").alias("newest"))
    return days.join(newest, days["period"].eqNullSafe(newest["day"]) & (days["run"] == newest["newest"])).drop("run", "day", "newest")


def refresh_changed_days(spark: SparkSession, tables_dir: str, since: str = "2024-12-01 00:00:00", output_dir: str | None = None) -> DataFrame:
    """Bring the stored days and views up to date with the transactions created at ``since`` or later.

    Without stored days, they are first built from the earlier transactions.
    Returns the changed days per currency, before and after the batch.
    """
    root = output_dir or f"{storage.shared_dir(spark)}/daily_dashboard/{hashlib.sha1(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"
    wh = Warehouse.read(spark, tables_dir)
    new = F.coalesce(F.col("created_at") >= F.lit(since).cast("timestamp_ntz"), F.lit(True))
    if not storage.committed_runs(spark, root):
        days = storage.saved(dashboard_counts(wh.replace(transactions=wh.transactions.where(~new))))
        storage.publish(spark, root, {"days": days, **dashboard_views(days, wh.locations)})

    day = F.to_date("transaction_timestamp")
    changed = storage.saved(frames.sender_rollup(wh.replace(transactions=wh.transactions.where(new)), {"day": day}, {}).select("day"))
    first, last = changed.agg(F.min("day"), F.max("day")).first()
    # The limits reach the Parquet scan; the join leaves out the days between that did not change.
    touched = wh.transactions.where((F.col("transaction_timestamp") >= F.lit(first).cast("timestamp_ntz"))
                                    & (F.col("transaction_timestamp") < F.date_add(F.lit(last), 1).cast("timestamp_ntz")))
    touched = touched.join(changed, day == changed["day"], "left_semi")
    counts = storage.saved(dashboard_counts(wh.replace(transactions=touched), is_new=new))
    days = frames.regroup(counts, *DAY_KEYS)
    kept = stored_days(spark, root).join(changed, F.col("period") == changed["day"], "left_anti")
    storage.publish(spark, root, {"days": days, **dashboard_views(storage.saved(kept.unionByName(days)), wh.locations)}, mode="append")

    def total(column: str, condition=F.lit(True)):
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0)).cast("long")

    return (counts.groupBy("period", "currency")
            .agg(total("total_transactions", ~F.col("is_new")).alias("old_transactions"), total("total_transactions").alias("transactions"),
                 total("fraud_cases", ~F.col("is_new")).alias("old_fraud"), total("fraud_cases").alias("fraud"))
            .select("period", "currency", "old_transactions", "transactions",
                    rounded_ratio("old_fraud", "old_transactions", 2, 100).alias("old_fraud_rate"),
                    rounded_ratio("fraud", "transactions", 2, 100).alias("fraud_rate")))


CHANGED_DAYS_SQL = """
WITH a AS (SELECT CAST(t.transaction_timestamp AS DATE) AS period, t.currency, fl.is_fraud,
                  coalesce(t.created_at >= '2024-12-01', true) AS is_new
           FROM transactions t JOIN fraud_labels fl USING (transaction_id) JOIN accounts ac ON ac.account_id = t.sender_account_id
           JOIN customers c ON c.customer_id = ac.customer_id JOIN locations l ON l.location_id = c.location_id),
g AS (SELECT period, currency, count(*) FILTER (WHERE NOT is_new) AS old_n, count(*) AS n,
             count(*) FILTER (WHERE NOT is_new AND is_fraud) AS old_f, count(*) FILTER (WHERE is_fraud) AS f
      FROM a WHERE period IN (SELECT period FROM a WHERE is_new) GROUP BY period, currency)
SELECT period, currency, old_n AS old_transactions, n AS transactions,
       CASE WHEN old_n > 0 THEN CAST((2 * old_f * 10000 + old_n) // (2 * old_n) AS DOUBLE) / 100 END AS old_fraud_rate,
       CAST((2 * f * 10000 + n) // (2 * n) AS DOUBLE) / 100 AS fraud_rate
FROM g
"""
