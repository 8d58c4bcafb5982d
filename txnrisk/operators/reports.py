"""Fraud-rate tables, counts and summaries over analysis rows.

Every table here is one grouped aggregation: Spark combines partial counts
on the map side, so only one small row per group and partition crosses
the shuffle whatever the skew of the group key.  Counts are exact; rates
and money means are rounded half away from zero from integer counts and
cents (see ``txnrisk.functions.rounding``).  Windows appear only over
already aggregated rows, whose number is bounded by the number of groups.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.rounding import rounded_ratio, rounded_ratio_value
from txnrisk.operators.order_stats import quantiles_from_counts


def province_rates(counts: DataFrame) -> DataFrame:
    """Provinces by fraud rate, with the mean fraud amount, from per-province counts and fraud cents (see ``frames.sender_rollup``)."""
    return (counts.select("province", "total_transactions", "fraud_cases",
                          rounded_ratio("fraud_cases", "total_transactions", 2, 100).alias("fraud_rate"),
                          rounded_ratio("fraud_cents", F.col("fraud_cases") * 100, 2).alias("avg_fraud_amount"))
            .orderBy(F.desc("fraud_rate"), F.asc("province")))


def volume_trend_keys(grain: str = "day") -> dict:
    return {"period": F.to_date(F.date_trunc(grain, F.col("transaction_timestamp"))),
            "currency": F.col("currency")}


def volume_trend_from_rollup(counts: DataFrame) -> DataFrame:
    return (counts.select("period", "currency", F.col("total_transactions").alias("transactions"),
                          (F.col("amount_cents").cast("decimal(38,0)") / 100).cast("decimal(28,2)").alias("total_amount"),
                          "fraud_cases",
                          rounded_ratio("fraud_cases", "total_transactions", 2, 100).alias("fraud_rate"))
            .orderBy("period", "currency"))


def fraud_vector_from_rollup(counts: DataFrame) -> DataFrame:
    per_type = counts.where(F.col("fraud_cases") > 0).select(
        "fraud_type", F.col("fraud_cases").alias("cases"), F.col("fraud_cents").alias("_c"))
    all_cases = F.sum("cases").over(Window.partitionBy())
    return (per_type
            .select("fraud_type", "cases",
                    rounded_ratio("cases", all_cases, 2, 100).alias("share_pct"),
                    (F.col("_c") / 100.0).alias("total_amount"),
                    rounded_ratio("_c", F.col("cases") * 100, 2).alias("avg_amount"))
            .orderBy(F.desc("cases"), F.asc_nulls_last("fraud_type")))


AMOUNT_SUMMARY_SCHEMA = ("is_fraud boolean, count long, avg_amount double, med_amount double, "
                         "max_amount double")


def amount_summary_from_counts(vc: DataFrame) -> DataFrame:
    """Per is_fraud: count, mean, exact median and maximum amount, to 2 places, from counts ``_n`` per distinct (is_fraud, cents ``c``).

    The count, sum, maximum and the exact median (bucketed order statistics,
    so no task holds a whole class) all come from that table; the few
    resulting numbers are rounded exactly on the driver.
    """
    spark = vc.sparkSession
    vc = vc.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = vc.groupBy("is_fraud").agg(F.sum("_n").alias("count"),
                                           F.sum(F.col("c") * F.col("_n")).alias("sum_c"),
                                           F.max("c").alias("max_c")).collect()
        ranks = [(r.is_fraud, (r["count"] - 1) // 2) for r in stats] + [(r.is_fraud, r["count"] // 2) for r in stats]
        picked = quantiles_from_counts(vc, ["is_fraud"], "c", "_n", ranks)
    finally:
        vc.unpersist()
    at = {(g, rank): int(v) for g, rank, v in picked}
    out = []
    for r in sorted(stats, key=lambda x: (x.is_fraud is not None, x.is_fraud)):
        n = int(r["count"])
        mid = at[(r.is_fraud, (n - 1) // 2)] + at[(r.is_fraud, n // 2)]
        out.append((r.is_fraud, n, rounded_ratio_value(r.sum_c, n * 100), rounded_ratio_value(mid, 200),
                    int(r.max_c) / 100.0))
    return spark.createDataFrame(out, AMOUNT_SUMMARY_SCHEMA)


def contingency_from_counts(counts: DataFrame, row: str = "is_peak_hour", col: str = "is_fraud",
                            count: str = "count") -> DataFrame:
    """Cells over the observed levels of both flags, 0 for an empty cell (2x2 flags)."""
    agg = counts.agg(*[F.sum(F.when((F.col(row) == F.lit(p)) & (F.col(col) == F.lit(f)), F.col(count))
                             .otherwise(0)).alias(f"c{p}{int(f)}") for p in (0, 1) for f in (False, True)])
    cells = [(p, f) for p in (0, 1) for f in (False, True)]
    p_obs = {p: F.col(f"c{p}0") + F.col(f"c{p}1") > 0 for p in (0, 1)}
    f_obs = {f: F.col(f"c0{int(f)}") + F.col(f"c1{int(f)}") > 0 for f in (False, True)}
    unpacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(p).alias(row), F.lit(f).alias(col), F.col(f"c{p}{int(f)}").cast("long").alias("count"),
                 (p_obs[p] & f_obs[f]).alias("observed")) for p, f in cells])).alias("cell")).select("cell.*")
    return unpacked.where("observed").drop("observed").orderBy(row, col)


def histogram_bin(x, lo: float = 0.0, hi: float = 500.0, bins: int = 50):
    """Bin index of amount ``x``, null outside [lo, hi]."""
    w = (hi - lo) / (bins - 1)
    return F.when((x >= lo) & (x <= hi), F.ceil((x - F.lit(lo)) / F.lit(w) - F.lit(0.5)).cast("int"))


def histogram_from_counts(counts: DataFrame, lo: float = 0.0, hi: float = 500.0, bins: int = 50) -> DataFrame:
    w = (hi - lo) / (bins - 1)
    return (counts.where(F.col("bin").isNotNull())
            .groupBy("is_fraud", "bin").agg(F.sum("total_transactions").alias("count"))
            .select("is_fraud", "bin", (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_center"), "count")
            .orderBy("is_fraud", "bin"))


def geographic_hotspots(by_province: DataFrame, locations: DataFrame, k: int = 5) -> DataFrame:
    """Provinces ranked by fraud rate (ties share a rank), rank <= k, with mean risk score."""
    risk = (locations.dropDuplicates(["location_id"]).groupBy("province")
            .agg(F.round(F.avg(F.col("risk_score").cast("decimal(24,8)")), 2)
                 .cast("double").alias("risk_score")))
    ranked = by_province.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc("fraud_rate"))).cast("int"))
    return (ranked.where(F.col("rank") <= k).join(risk, "province", "left")
            .select("rank", "province", "fraud_rate", "fraud_cases", "total_transactions", "risk_score")
            .orderBy("rank", "province"))


def balance_log_overview(log: DataFrame) -> DataFrame:
    """Rows, fraud and rule-flagged rows per type and for the whole log ('ALL')."""
    agg = (log.rollup("type")
           .agg(F.grouping("type").alias("_total"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("isFraud") == 1).alias("fraud_cases"),
                F.count_if(F.col("isFlaggedFraud") == 1).alias("flagged")))
    return (agg.select(F.when(F.col("_total") == 1, F.lit("ALL")).otherwise(F.col("type")).alias("type"),
                       "rows", "fraud_cases", "flagged",
                       rounded_ratio("fraud_cases", "rows", 2, 100).alias("fraud_rate"))
            .orderBy(F.asc_nulls_last("type")))
