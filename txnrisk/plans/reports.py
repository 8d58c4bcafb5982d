"""Report jobs over the warehouse: each reads a tables folder and returns a DataFrame.

The ``*_SQL`` constants state the same results in plain SQL over the
tables (registered as views under their names); the test suite runs them
on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import WAREHOUSE_PEAK_HOURS
from txnrisk.functions.calendar import day_of_week, hour_of, in_hours
from txnrisk.functions.rounding import cents, rounded_ratio
from txnrisk.operators import features, frames, reports
from txnrisk.sources.tables import Warehouse, read_table


def _rows(spark: SparkSession, tables_dir: str, with_device: bool = False) -> DataFrame:
    return frames.labelled_rows(Warehouse.read(spark, tables_dir), with_device=with_device)


def analysis_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frames.analysis_frame(Warehouse.read(spark, tables_dir))


def model_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frames.model_frame(Warehouse.read(spark, tables_dir))


def _rollup(spark, tables_dir, tx_keys=None, dim_keys=None, with_amounts=False):
    return frames.sender_rollup(Warehouse.read(spark, tables_dir), tx_keys or {}, dim_keys or {}, with_amounts)


def _rates(counts: DataFrame, key: str) -> DataFrame:
    return counts.select(key, "total_transactions", "fraud_cases",
                         rounded_ratio("fraud_cases", "total_transactions", 2, 100).alias("fraud_rate"))


def fraud_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _rollup(spark, tables_dir).agg(F.sum("total_transactions").alias("t"), F.sum("fraud_cases").alias("f"))
    return counts.select(F.coalesce("t", F.lit(0)).cast("long").alias("total_transactions"),
                         F.coalesce("f", F.lit(0)).cast("long").alias("fraud_cases"),
                         rounded_ratio("f", "t", 2, 100).alias("fraud_rate"))


def fraud_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse.read(spark, tables_dir)
    return reports.province_rates(frames.sender_rollup(wh, {}, {"province": F.col("province")}, True))


def fraud_by_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _rollup(spark, tables_dir, dim_keys={"network": F.col("network")})
    return _rates(counts, "network").orderBy(F.desc("fraud_rate"), F.asc("network"))


def fraud_by_transaction_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _rollup(spark, tables_dir, tx_keys={"transaction_type": F.col("transaction_type")})
    return _rates(counts, "transaction_type").orderBy("transaction_type")


def fraud_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _rollup(spark, tables_dir, tx_keys={"channel": F.col("channel")})
    return _rates(counts, "channel").orderBy("channel")


def fraud_by_urban_rural(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _rollup(spark, tables_dir, dim_keys={"urban_rural": F.col("urban_rural")})
    return _rates(counts, "urban_rural").orderBy("urban_rural")


def fraud_by_kyc_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _rollup(spark, tables_dir, dim_keys={"kyc_level": F.col("kyc_level")})
    return _rates(counts, "kyc_level").orderBy("kyc_level")


def fraud_by_day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _rollup(spark, tables_dir, tx_keys={"day_of_week": day_of_week("transaction_timestamp")})
    return _rates(counts, "day_of_week").orderBy("day_of_week")


def sim_swap_fraud_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    flag = F.coalesce(F.col("sim_swap_count") > 0, F.lit(False)).cast("int")
    return _rates(_rollup(spark, tables_dir, dim_keys={"sim_swap_risk": flag}), "sim_swap_risk") \
        .orderBy("sim_swap_risk")


def flagged_device_fraud_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    flag = F.coalesce(F.col("device_flagged"), F.lit(False)).cast("int")
    counts = frames.sender_rollup(Warehouse.read(spark, tables_dir), {"device_flagged_encoded": flag}, {},
                                  with_device=True)
    return _rates(counts, "device_flagged_encoded").orderBy("device_flagged_encoded")


def fraud_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _rollup(spark, tables_dir, tx_keys={"hour": hour_of("transaction_timestamp")})
    return (counts.select("hour", "total_transactions", "fraud_cases",
                          (F.col("fraud_cases") * 100.0 / F.col("total_transactions")).alias("fraud_rate"))
            .orderBy("hour"))


def fraud_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _rollup(spark, tables_dir, tx_keys={"fraud_type": F.col("fraud_type")})
    return (counts.where(F.col("fraud_cases") > 0).select("fraud_type", F.col("fraud_cases").alias("cases"))
            .orderBy(F.desc("cases"), F.asc_nulls_last("fraud_type")))


def network_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _rollup(spark, tables_dir, dim_keys={"network": F.col("network")})
    return (counts.select("network", F.col("total_transactions").alias("transactions"))
            .orderBy(F.desc("transactions"), F.asc("network")))


def amount_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _rollup(spark, tables_dir, tx_keys={"is_fraud": F.col("is_fraud"), "c": cents("amount")})
    return reports.amount_summary_from_counts(counts.withColumnRenamed("total_transactions", "_n"))


def peak_fraud_contingency(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = {"is_peak_hour": in_hours(hour_of("transaction_timestamp"), WAREHOUSE_PEAK_HOURS),
            "is_fraud": F.col("is_fraud")}
    return reports.contingency_from_counts(_rollup(spark, tables_dir, tx_keys=keys),
                                           count="total_transactions")


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = {"is_fraud": F.col("is_fraud"), "bin": reports.histogram_bin(F.col("amount").cast("double"))}
    return reports.histogram_from_counts(_rollup(spark, tables_dir, tx_keys=keys))


def volume_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse.read(spark, tables_dir)
    return reports.volume_trend_from_rollup(frames.sender_rollup(
        wh, reports.volume_trend_keys("day"), {}, with_amounts=True))


def geographic_hotspots(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    wh = Warehouse.read(spark, tables_dir)
    by_province = reports.province_rates(frames.sender_rollup(wh, {}, {"province": F.col("province")}, True))
    return reports.geographic_hotspots(by_province, wh.locations, k)


def fraud_vector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse.read(spark, tables_dir)
    return reports.fraud_vector_from_rollup(frames.sender_rollup(
        wh, {"fraud_type": F.col("fraud_type")}, {}, with_amounts=True))


def balance_log_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.balance_log_overview(read_table(spark, tables_dir, "balance_log"))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.calendar_features(read_table(spark, tables_dir, "transactions"))


def peak_hour_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.peak_hour_flag(read_table(spark, tables_dir, "transactions"))


def risk_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.risk_flags(frames.model_frame(Warehouse.read(spark, tables_dir)))


def label_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.fit_label_codes(frames.text_values(Warehouse.read(spark, tables_dir))).orderBy("column_name", "code")


def warehouse_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse.read(spark, tables_dir)
    codes = features.codes_as_dict(features.fit_label_codes(frames.text_values(wh)))
    return features.warehouse_feature_matrix(frames.model_frame(wh), codes)


def balance_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.balance_errors(read_table(spark, tables_dir, "balance_log"))


def balance_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.balance_flags(read_table(spark, tables_dir, "balance_log"))


def step_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.step_hour(read_table(spark, tables_dir, "balance_log"))


def large_transaction_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.large_transaction_flag(read_table(spark, tables_dir, "balance_log"))


# --------------------------------------------------------------------- SQL

ANALYSIS_ROWS_SQL = """
SELECT t.transaction_id, CAST(t.amount AS DOUBLE) AS amount, t.amount AS amount_dec,
       t.currency, t.transaction_type, t.channel, t.transaction_timestamp,
       CAST(hour(t.transaction_timestamp) AS INTEGER) AS hour,
       CAST(dayofweek(t.transaction_timestamp) AS INTEGER) AS day_of_week,
       CAST(month(t.transaction_timestamp) AS INTEGER) AS month,
       ac.network, c.kyc_level, c.sim_swap_count, l.province, l.urban_rural, l.risk_score,
       fl.is_fraud, fl.fraud_type
FROM transactions t
JOIN fraud_labels fl ON fl.transaction_id = t.transaction_id
JOIN accounts ac ON ac.account_id = t.sender_account_id
JOIN customers c ON c.customer_id = ac.customer_id
JOIN locations l ON l.location_id = c.location_id
"""


def _rate(cases: str, total: str) -> str:
    return (f"CASE WHEN {total} > 0 THEN CAST((2 * {cases} * 10000 + {total}) // (2 * {total}) AS DOUBLE)"
            f" / 100 END")


def _rate_by_sql(key_expr: str, key: str) -> str:
    return f"""
WITH a AS ({ANALYSIS_ROWS_SQL})
SELECT {key_expr} AS {key}, CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_cases,
       {_rate('count(*) FILTER (WHERE is_fraud)', 'count(*)')} AS fraud_rate
FROM a GROUP BY {key_expr}
"""


ANALYSIS_FRAME_SQL = f"""
SELECT transaction_id, amount, currency, transaction_type, channel, hour, day_of_week, month,
       network, kyc_level, sim_swap_count, province, urban_rural, risk_score, is_fraud, fraud_type
FROM ({ANALYSIS_ROWS_SQL})
"""

MODEL_FRAME_SQL = """
SELECT t.transaction_id, CAST(t.amount AS DOUBLE) AS amount, t.currency, t.transaction_type,
       t.channel, t.status,
       CAST(hour(t.transaction_timestamp) AS INTEGER) AS hour,
       CAST(dayofweek(t.transaction_timestamp) AS INTEGER) AS day_of_week,
       CAST(month(t.transaction_timestamp) AS INTEGER) AS month,
       ac.network, c.kyc_level, c.sim_swap_count, l.risk_score AS location_risk, l.urban_rural,
       d.is_flagged AS device_flagged, fl.is_fraud
FROM transactions t
JOIN fraud_labels fl ON fl.transaction_id = t.transaction_id
JOIN accounts ac ON ac.account_id = t.sender_account_id
JOIN customers c ON c.customer_id = ac.customer_id
JOIN locations l ON l.location_id = c.location_id
LEFT JOIN devices d ON d.device_id = t.device_id
"""

FRAUD_OVERVIEW_SQL = f"""
WITH a AS ({ANALYSIS_ROWS_SQL})
SELECT CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_cases,
       {_rate('count(*) FILTER (WHERE is_fraud)', 'count(*)')} AS fraud_rate
FROM a
"""

FRAUD_BY_PROVINCE_SQL = f"""
WITH a AS ({ANALYSIS_ROWS_SQL}),
g AS (
  SELECT province, count(*) AS n, count(*) FILTER (WHERE is_fraud) AS f,
         CAST(sum(amount_dec * 100) FILTER (WHERE is_fraud) AS BIGINT) AS fc
  FROM a GROUP BY province)
SELECT province, CAST(n AS BIGINT) AS total_transactions, CAST(f AS BIGINT) AS fraud_cases,
       {_rate('f', 'n')} AS fraud_rate,
       CASE WHEN f > 0 THEN CAST((2 * fc + f) // (2 * f) AS DOUBLE) / 100 END AS avg_fraud_amount
FROM g ORDER BY fraud_rate DESC, province
"""

FRAUD_BY_NETWORK_SQL = _rate_by_sql("network", "network") + " ORDER BY fraud_rate DESC, network"
FRAUD_BY_TRANSACTION_TYPE_SQL = _rate_by_sql("transaction_type", "transaction_type")
FRAUD_BY_CHANNEL_SQL = _rate_by_sql("channel", "channel")
FRAUD_BY_URBAN_RURAL_SQL = _rate_by_sql("urban_rural", "urban_rural")
FRAUD_BY_KYC_LEVEL_SQL = _rate_by_sql("kyc_level", "kyc_level")
FRAUD_BY_DAY_OF_WEEK_SQL = _rate_by_sql("day_of_week", "day_of_week")
SIM_SWAP_FRAUD_RATES_SQL = _rate_by_sql(
    "CAST(coalesce(sim_swap_count > 0, false) AS INTEGER)", "sim_swap_risk")

FLAGGED_DEVICE_FRAUD_RATES_SQL = f"""
WITH m AS ({MODEL_FRAME_SQL})
SELECT CAST(coalesce(device_flagged, false) AS INTEGER) AS device_flagged_encoded,
       CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_cases,
       {_rate('count(*) FILTER (WHERE is_fraud)', 'count(*)')} AS fraud_rate
FROM m GROUP BY 1
"""

FRAUD_BY_HOUR_SQL = f"""
WITH a AS ({ANALYSIS_ROWS_SQL})
SELECT hour, CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_cases,
       100.0 * count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate
FROM a GROUP BY hour ORDER BY hour
"""

FRAUD_TYPE_COUNTS_SQL = f"""
WITH a AS ({ANALYSIS_ROWS_SQL})
SELECT fraud_type, CAST(count(*) AS BIGINT) AS cases FROM a WHERE is_fraud
GROUP BY fraud_type ORDER BY cases DESC, fraud_type ASC NULLS LAST
"""

NETWORK_COUNTS_SQL = f"""
WITH a AS ({ANALYSIS_ROWS_SQL})
SELECT network, CAST(count(*) AS BIGINT) AS transactions FROM a
GROUP BY network ORDER BY transactions DESC, network
"""

AMOUNT_SUMMARY_SQL = f"""
WITH a AS ({ANALYSIS_ROWS_SQL}),
c AS (SELECT is_fraud, CAST(amount_dec * 100 AS BIGINT) AS cents FROM a)
SELECT is_fraud, CAST(count(*) AS BIGINT) AS count,
       CAST((2 * sum(cents) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_amount,
       round(median(cents)) / 100 AS med_amount,
       max(cents) / 100.0 AS max_amount
FROM c GROUP BY is_fraud ORDER BY is_fraud
"""

PEAK_FRAUD_CONTINGENCY_SQL = f"""
WITH a AS ({ANALYSIS_ROWS_SQL}),
p AS (SELECT CAST(hour IN (12, 13, 18, 19, 20, 21, 22, 23) AS INTEGER) AS is_peak_hour, is_fraud FROM a),
levels AS (SELECT DISTINCT x.is_peak_hour, y.is_fraud
           FROM (SELECT DISTINCT is_peak_hour FROM p) x, (SELECT DISTINCT is_fraud FROM p WHERE is_fraud IS NOT NULL) y)
SELECT l.is_peak_hour, l.is_fraud, CAST(count(p.is_fraud) AS BIGINT) AS count
FROM levels l LEFT JOIN p ON p.is_peak_hour = l.is_peak_hour AND p.is_fraud = l.is_fraud
GROUP BY l.is_peak_hour, l.is_fraud ORDER BY 1, 2
"""

AMOUNT_HISTOGRAM_SQL = f"""
WITH a AS ({ANALYSIS_ROWS_SQL}),
b AS (SELECT is_fraud, CAST(ceil(amount / (500.0 / 49) - 0.5) AS INTEGER) AS bin
      FROM a WHERE amount >= 0 AND amount <= 500)
SELECT is_fraud, bin, bin * (500.0 / 49) AS bin_center, CAST(count(*) AS BIGINT) AS count
FROM b GROUP BY is_fraud, bin ORDER BY is_fraud, bin
"""

VOLUME_TREND_SQL = f"""
WITH a AS ({ANALYSIS_ROWS_SQL})
SELECT CAST(transaction_timestamp AS DATE) AS period, currency,
       CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(amount_dec) AS DECIMAL(28, 2)) AS total_amount,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_cases,
       {_rate('count(*) FILTER (WHERE is_fraud)', 'count(*)')} AS fraud_rate
FROM a GROUP BY 1, 2 ORDER BY 1, 2
"""

GEOGRAPHIC_HOTSPOTS_SQL = f"""
WITH p AS ({FRAUD_BY_PROVINCE_SQL.replace(' ORDER BY fraud_rate DESC, province', '')}),
r AS (SELECT province, round(avg(risk_score), 2) AS risk_score
      FROM (SELECT DISTINCT location_id, province, risk_score FROM locations) GROUP BY province),
k AS (SELECT CAST(rank() OVER (ORDER BY fraud_rate DESC) AS INTEGER) AS rank, * FROM p)
SELECT k.rank, k.province, k.fraud_rate, k.fraud_cases, k.total_transactions, r.risk_score
FROM k LEFT JOIN r USING (province) WHERE k.rank <= 5 ORDER BY k.rank, k.province
"""

FRAUD_VECTOR_SUMMARY_SQL = f"""
WITH a AS ({ANALYSIS_ROWS_SQL}),
g AS (SELECT fraud_type, count(*) AS cases, CAST(sum(amount_dec * 100) AS BIGINT) AS c
      FROM a WHERE is_fraud GROUP BY fraud_type)
SELECT fraud_type, CAST(cases AS BIGINT) AS cases,
       {_rate('cases', 'sum(cases) OVER ()')} AS share_pct,
       c / 100.0 AS total_amount,
       CAST((2 * c + cases) // (2 * cases) AS DOUBLE) / 100 AS avg_amount
FROM g ORDER BY cases DESC, fraud_type NULLS LAST
"""

BALANCE_LOG_OVERVIEW_SQL = f"""
WITH g AS (
  SELECT type, count(*) AS n, count(*) FILTER (WHERE isFraud = 1) AS f,
         count(*) FILTER (WHERE isFlaggedFraud = 1) AS fl FROM balance_log GROUP BY type
  UNION ALL
  SELECT 'ALL', count(*), count(*) FILTER (WHERE isFraud = 1), count(*) FILTER (WHERE isFlaggedFraud = 1)
  FROM balance_log)
SELECT type, CAST(n AS BIGINT) AS rows, CAST(f AS BIGINT) AS fraud_cases, CAST(fl AS BIGINT) AS flagged,
       {_rate('f', 'n')} AS fraud_rate
FROM g
"""

CALENDAR_FEATURES_SQL = """
SELECT transaction_id, CAST(hour(transaction_timestamp) AS INTEGER) AS hour,
       CAST(dayofweek(transaction_timestamp) AS INTEGER) AS day_of_week,
       CAST(month(transaction_timestamp) AS INTEGER) AS month
FROM transactions
"""

PEAK_HOUR_FLAG_SQL = """
SELECT transaction_id, CAST(hour(transaction_timestamp) AS INTEGER) AS hour,
       CAST(coalesce(hour(transaction_timestamp) IN (12, 13, 18, 19, 20, 21, 22, 23), false) AS INTEGER)
         AS is_peak_hour
FROM transactions
"""

RISK_FLAGS_SQL = f"""
SELECT transaction_id,
       CAST(coalesce(day_of_week IN (0, 6), false) AS INTEGER) AS is_weekend,
       CAST(coalesce(sim_swap_count > 0, false) AS INTEGER) AS sim_swap_risk,
       CAST(coalesce(device_flagged, false) AS INTEGER) AS device_flagged_encoded
FROM ({MODEL_FRAME_SQL})
"""

LABEL_ENCODING_SQL = f"""
WITH m AS ({MODEL_FRAME_SQL}),
v AS (
  SELECT DISTINCT 'currency' AS column_name, currency AS value FROM m WHERE currency IS NOT NULL
  UNION SELECT DISTINCT 'transaction_type', transaction_type FROM m WHERE transaction_type IS NOT NULL
  UNION SELECT DISTINCT 'channel', channel FROM m WHERE channel IS NOT NULL
  UNION SELECT DISTINCT 'network', network FROM m WHERE network IS NOT NULL
  UNION SELECT DISTINCT 'urban_rural', urban_rural FROM m WHERE urban_rural IS NOT NULL)
SELECT column_name, value,
       CAST(dense_rank() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") - 1 AS INTEGER) AS code
FROM v ORDER BY column_name, code
"""

_BALANCE_COPIED = "step, type, amount, nameOrig, nameDest"

BALANCE_ERRORS_SQL = f"""
SELECT {_BALANCE_COPIED}, newbalanceOrig - oldbalanceOrg + amount AS balance_error_orig,
       newbalanceDest - oldbalanceDest - amount AS balance_error_dest
FROM balance_log
"""

BALANCE_FLAGS_SQL = f"""
SELECT {_BALANCE_COPIED},
       CAST(coalesce(oldbalanceOrg > 0 AND newbalanceOrig = 0, false) AS INTEGER) AS orig_account_drained,
       CAST(coalesce(oldbalanceDest = 0, false) AS INTEGER) AS dest_was_empty
FROM balance_log
"""

STEP_HOUR_SQL = f"""
SELECT {_BALANCE_COPIED}, CAST(((step % 24) + 24) % 24 AS INTEGER) AS hour,
       CAST(coalesce(((step % 24) + 24) % 24 IN (0, 1, 2, 3, 4, 22, 23), false) AS INTEGER) AS is_peak_hour
FROM balance_log
"""

LARGE_TRANSACTION_FLAG_SQL = f"""
WITH t AS (SELECT quantile_cont(amount, 0.95) AS threshold FROM balance_log)
SELECT {_BALANCE_COPIED}, t.threshold,
       CAST(coalesce(amount > t.threshold, false) AS INTEGER) AS is_large_transaction
FROM balance_log, t
"""
