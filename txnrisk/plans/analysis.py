"""Statistical tests, evaluation tables, samples, estimates and quality jobs.

Each function reads a tables folder and returns a DataFrame.  The report
and dashboard jobs also publish their tables under the shared output
folder (``txnrisk.sources.storage``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.config import WAREHOUSE_PEAK_HOURS
from txnrisk.functions.calendar import hour_of, in_hours
from txnrisk.functions.keyed import uniform
from txnrisk.functions.rounding import cents, rounded_ratio
from txnrisk.operators import frames, metrics, quality, reports, stats
from txnrisk.sources import storage
from txnrisk.sources.tables import Warehouse, read_table
from txnrisk.plans.reports import ANALYSIS_ROWS_SQL

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def amount_sums(wh: Warehouse) -> DataFrame:
    """Counts and sums of amounts and their squares per (is_fraud, fraud_type): all that the tests of means need."""
    return frames.sender_rollup(wh, {"is_fraud": F.col("is_fraud"), "fraud_type": F.col("fraud_type")}, {}, with_amounts=True)


def peak_counts(wh: Warehouse) -> DataFrame:
    keys = {"is_peak_hour": in_hours(hour_of("transaction_timestamp"), WAREHOUSE_PEAK_HOURS), "is_fraud": F.col("is_fraud")}
    return frames.sender_rollup(wh, keys, {})


def _confusion(wh: Warehouse) -> dict:
    """Rows by label and the prediction 'fraud when the hour is a peak hour'."""
    cells = {(r.is_fraud, bool(r.is_peak_hour)): int(r.total_transactions) for r in peak_counts(wh).collect()}
    return {(a, p): cells.get((a, p), 0) for a in (False, True) for p in (False, True)}


def _chi_square(peaks: DataFrame) -> DataFrame:
    return stats.chi_square_test(reports.contingency_from_counts(peaks, count="total_transactions"))


def welch_t_test_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.welch_t_test(amount_sums(Warehouse.read(spark, tables_dir)))


def chi_square_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chi_square(peak_counts(Warehouse.read(spark, tables_dir)))


def anova_amount_by_fraud_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.one_way_anova(amount_sums(Warehouse.read(spark, tables_dir)).where("is_fraud"))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of the amount as a fraud score."""
    counts = frames.sender_rollup(Warehouse.read(spark, tables_dir), {"c": cents("amount")}, {})
    return metrics.roc_auc_from_counts(counts.withColumn("legit", F.col("total_transactions") - F.col("fraud_cases")),
                                       "c", "fraud_cases", "legit")


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report of the rule 'fraud when the hour is a peak hour'."""
    return spark.createDataFrame(metrics.report_rows(_confusion(Warehouse.read(spark, tables_dir))), metrics.REPORT_SCHEMA)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = _confusion(Warehouse.read(spark, tables_dir))
    return spark.createDataFrame([(a, p, n) for (a, p), n in sorted(cells.items())], "actual boolean, predicted boolean, count long")


def amount_sample(spark: SparkSession, tables_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """A seeded simple random sample without replacement: the n smallest keyed draws.

    The sample is taken from labelled transactions first: the k smallest
    draws (k a little above n) come from a distributed top-k, in which each
    task keeps only its k best rows.  Only those k candidates are joined to
    the sender chain; if fewer than n of them are analysis rows, k grows and
    the step repeats.  The result equals the n smallest draws among all
    analysis rows, without joining every transaction on the skewed sender key.
    """
    wh = Warehouse.read(spark, tables_dir)
    labelled = (wh.transactions.select("transaction_id", "sender_account_id", "amount")
                .join(wh.fraud_labels.select("transaction_id", "is_fraud"), "transaction_id", "inner")
                .withColumn("_u", uniform(seed, "sample", "transaction_id")))
    senders = frames.sender_dimension(wh).select("account_id")
    k = n + n // 10 + 100
    while True:
        candidates = labelled.orderBy("_u", "transaction_id").limit(k)
        kept = candidates.join(senders, F.col("sender_account_id") == F.col("account_id"), "left_semi")
        got = kept.count()
        if got >= n or k >= labelled.count():
            break
        k *= 2
    return (kept.orderBy("_u", "transaction_id").limit(n)
            .select("transaction_id", F.col("amount").cast("double").alias("amount"), "is_fraud"))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount quantiles per transaction type from mergeable sketches (rank error 1e-4)."""
    tx = read_table(spark, tables_dir, "transactions")
    q = (tx.groupBy("transaction_type")
         .agg(F.percentile_approx(F.col("amount").cast("double"), QUANTILES, 10000).alias("_v")))
    return (q.select("transaction_type", F.posexplode("_v").alias("_i", "amount"))
            .select("transaction_type",
                    F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("_i") + 1).alias("quantile"),
                    "amount")
            .orderBy("transaction_type", "quantile"))


def approx_distinct_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimates (1% relative standard error) of senders per network and month.

    Transactions are first reduced to distinct (sender, month) pairs - a
    bulk sender becomes twelve rows - and only those pairs are joined to the
    sender's account for its network.
    """
    tx = read_table(spark, tables_dir, "transactions").select(
        "sender_account_id", F.month("transaction_timestamp").cast("int").alias("month"))
    pairs = tx.dropDuplicates(["sender_account_id", "month"])
    acc = read_table(spark, tables_dir, "accounts").select("account_id", "network")
    joined = pairs.join(acc, F.col("sender_account_id") == F.col("account_id"), "left")
    return (joined.groupBy("network", "month")
            .agg(F.approx_count_distinct("sender_account_id", rsd=0.01).cast("double").alias("distinct_senders"))
            .orderBy("network", "month"))


def warehouse_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.integrity_checks(Warehouse.read(spark, tables_dir))


def unlabelled_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unlabelled_transactions(Warehouse.read(spark, tables_dir))


TEST_SCHEMA = T.StructType([
    T.StructField("test", T.StringType()), T.StructField("statistic", T.DoubleType()),
    T.StructField("df1", T.DoubleType()), T.StructField("df2", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("reject_h0", T.BooleanType())])


def fraud_statistics_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole statistical report: summary tables written, one row per test returned.

    Two rollups feed it: one by the report's keys, some thousand rows, and
    one by amount for the median and the histogram.
    """
    root = output_dir or f"{storage.shared_dir(spark)}/fraud_statistics_report"
    wh = Warehouse.read(spark, tables_dir)
    keys = {"is_fraud": F.col("is_fraud"), "fraud_type": F.col("fraud_type"), "hour": hour_of("transaction_timestamp")}
    counts = frames.sender_rollup(wh, keys, {"province": F.col("province"), "network": F.col("network")}, with_amounts=True)
    amounts = frames.sender_rollup(wh, {"is_fraud": F.col("is_fraud"), "c": cents("amount")}, {})
    counts, amounts = (df.persist(StorageLevel.MEMORY_AND_DISK) for df in (counts, amounts))
    try:
        w = stats.welch_t_test(counts).collect()[0]
        c = _chi_square(counts.withColumn("is_peak_hour", in_hours(F.col("hour"), WAREHOUSE_PEAK_HOURS))).collect()[0]
        a = stats.one_way_anova(counts.where("is_fraud")).collect()[0]
        tests = spark.createDataFrame([
            ("welch_t", w.t_statistic, w.df, None, w.p_value, w.reject_h0),
            ("chi_square", c.statistic, None if c.df is None else float(c.df), None, c.p_value, c.reject_h0),
            ("anova", a.f_statistic, None if a.df_between is None else float(a.df_between),
             None if a.df_within is None else float(a.df_within), a.p_value, a.reject_h0),
        ], TEST_SCHEMA)
        run = storage.publish(spark, root, {
            "amount_summary": reports.amount_summary_from_counts(amounts.withColumnRenamed("total_transactions", "_n")),
            "fraud_by_province": reports.province_rates(frames.regroup(counts, "province")),
            "fraud_by_network": frames.regroup(counts, "network").select(
                "network", "total_transactions", "fraud_cases",
                rounded_ratio("fraud_cases", "total_transactions", 2, 100).alias("fraud_rate")),
            "fraud_by_hour": frames.regroup(counts, "hour").select(
                "hour", "total_transactions", "fraud_cases",
                (F.col("fraud_cases") * 100.0 / F.col("total_transactions")).alias("fraud_rate")),
            "amount_histogram": reports.histogram_from_counts(amounts.withColumn("bin", reports.histogram_bin(F.col("c") / 100.0))),
            "tests": tests,
        })
    finally:
        counts.unpersist()
        amounts.unpersist()
    return spark.read.parquet(f"{root}/run={run}/tests")


def dashboard_counts(wh: Warehouse, **more_keys: Column) -> DataFrame:
    """Counts and sums by day, currency, fraud type, province and ``more_keys``: all that the dashboard shows."""
    return frames.sender_rollup(wh, reports.volume_trend_keys("day") | {"fraud_type": F.col("fraud_type")} | more_keys,
                                {"province": F.col("province")}, with_amounts=True)


def dashboard_views(counts: DataFrame, locations: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's three views from ``dashboard_counts``."""
    return {
        "volume_trend": reports.volume_trend_from_rollup(frames.regroup(counts, "period", "currency")),
        "geographic_hotspots": reports.geographic_hotspots(reports.province_rates(frames.regroup(counts, "province")), locations, 5),
        "fraud_vector_summary": reports.fraud_vector_from_rollup(frames.regroup(counts, "fraud_type")),
    }


def dashboard_refresh(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rewrite the dashboard's three views as one committed run; return rows written per view.

    One rollup by day, currency, fraud type and province feeds all three.
    """
    root = output_dir or f"{storage.shared_dir(spark)}/dashboard"
    wh = Warehouse.read(spark, tables_dir)
    counts = dashboard_counts(wh).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        views = dashboard_views(counts, wh.locations)
        run = storage.publish(spark, root, views)
    finally:
        counts.unpersist()
    return storage.published_counts(spark, root, run, list(views))


# --------------------------------------------------------------------- SQL

ROC_AUC_SQL = f"""
WITH a AS ({ANALYSIS_ROWS_SQL}),
s AS (SELECT amount, count(*) FILTER (WHERE is_fraud) AS pos, count(*) FILTER (WHERE NOT is_fraud) AS neg
      FROM a GROUP BY amount),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY amount ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             AS below FROM s)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM c
"""

_PEAK = "coalesce(hour IN (12, 13, 18, 19, 20, 21, 22, 23), false)"

CONFUSION_MATRIX_SQL = f"""
WITH a AS ({ANALYSIS_ROWS_SQL}),
cells AS (SELECT * FROM (VALUES (false, false), (false, true), (true, false), (true, true)) v(actual, predicted))
SELECT cells.actual, cells.predicted,
       CAST((SELECT count(*) FROM a WHERE a.is_fraud = cells.actual AND {_PEAK} = cells.predicted) AS BIGINT)
         AS count
FROM cells
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH a AS ({ANALYSIS_ROWS_SQL}),
m AS (SELECT count(*) FILTER (WHERE NOT is_fraud AND NOT {_PEAK}) AS tn,
             count(*) FILTER (WHERE NOT is_fraud AND {_PEAK}) AS fp,
             count(*) FILTER (WHERE is_fraud AND NOT {_PEAK}) AS fn,
             count(*) FILTER (WHERE is_fraud AND {_PEAK}) AS tp FROM a),
k AS (SELECT 'Legitimate' AS row_label, tn AS hit, tn + fn AS pred, tn + fp AS act FROM m
      UNION ALL SELECT 'Fraud', tp, tp + fp, tp + fn FROM m),
p AS (SELECT row_label, CASE WHEN pred > 0 THEN hit / pred ELSE 0 END AS precision,
             CASE WHEN act > 0 THEN hit / act ELSE 0 END AS recall, act AS support FROM k),
f AS (SELECT row_label, precision, recall,
             CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
             support FROM p),
t AS (SELECT sum(support) AS n FROM f)
SELECT row_label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, (SELECT (tn + tp) / (tn + tp + fn + fp) FROM m), CAST(n AS BIGINT) FROM t
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST((SELECT n FROM t) AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f
"""

WAREHOUSE_INTEGRITY_CHECK_SQL = """
SELECT 'sender_unknown' AS "check", CAST(count(*) AS BIGINT) AS violations FROM transactions t
  WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.sender_account_id)
UNION ALL SELECT 'receiver_unknown', count(*) FROM transactions t
  WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.receiver_account_id)
UNION ALL SELECT 'self_transfer', count(*) FROM transactions WHERE sender_account_id = receiver_account_id
UNION ALL SELECT 'device_missing', count(*) FROM transactions WHERE device_id IS NULL
UNION ALL SELECT 'device_unknown', count(*) FROM transactions t WHERE device_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM devices d WHERE d.device_id = t.device_id)
UNION ALL SELECT 'agent_missing', count(*) FROM transactions WHERE channel = 'agent' AND agent_id IS NULL
UNION ALL SELECT 'agent_unexpected', count(*) FROM transactions
  WHERE channel IS DISTINCT FROM 'agent' AND agent_id IS NOT NULL
UNION ALL SELECT 'agent_unknown', count(*) FROM transactions t WHERE agent_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM agents g WHERE g.agent_id = t.agent_id)
UNION ALL SELECT 'label_missing', count(*) FROM transactions t
  WHERE NOT EXISTS (SELECT 1 FROM fraud_labels f WHERE f.transaction_id = t.transaction_id)
UNION ALL SELECT 'currency_mismatch', count(*) FROM transactions t JOIN accounts a ON a.account_id = t.sender_account_id
  WHERE t.currency IS DISTINCT FROM a.currency
UNION ALL SELECT 'created_before_transaction', count(*) FROM transactions WHERE created_at < transaction_timestamp
UNION ALL SELECT 'label_orphan', count(*) FROM fraud_labels f
  WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.transaction_id = f.transaction_id)
UNION ALL SELECT 'customer_unknown', count(*) FROM accounts a
  WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id)
UNION ALL SELECT 'location_unknown', count(*) FROM
  (SELECT location_id FROM customers UNION ALL SELECT location_id FROM agents) p
  WHERE NOT EXISTS (SELECT 1 FROM locations l WHERE l.location_id = p.location_id)
UNION ALL SELECT 'device_customer_unknown', count(*) FROM devices d
  WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = d.customer_id)
"""

UNLABELLED_TRANSACTIONS_SQL = """
SELECT transaction_id, transaction_timestamp, CAST(amount AS DOUBLE) AS amount FROM transactions t
WHERE NOT EXISTS (SELECT 1 FROM fraud_labels f WHERE f.transaction_id = t.transaction_id)
"""
