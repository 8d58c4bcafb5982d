"""Model features of the warehouse and balance-log models.

All features are column expressions evaluated inside whole-stage codegen.
The two fitted pieces - text codes and the 95th-percentile threshold - are
small (a vocabulary of categorical values, one number); they are fitted by
a distributed aggregation, brought to the driver with an explicit size
check and applied as literals, so applying them adds no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.config import (BALANCE_LOG_FEATURES, BALANCE_LOG_PEAK_HOURS, WAREHOUSE_ENCODED_COLUMNS,
                            WAREHOUSE_FEATURES, WAREHOUSE_PEAK_HOURS)
from txnrisk.functions.calendar import day_of_week, hour_of, in_hours, month_of
from txnrisk.operators.order_stats import quantiles_from_counts, value_counts

MAX_VOCABULARY = 100_000


def calendar_features(transactions: DataFrame) -> DataFrame:
    ts = F.col("transaction_timestamp")
    return transactions.select("transaction_id", hour_of(ts).alias("hour"),
                               day_of_week(ts).alias("day_of_week"), month_of(ts).alias("month"))


def peak_hour_flag(transactions: DataFrame, hours: list[int] = WAREHOUSE_PEAK_HOURS) -> DataFrame:
    hour = hour_of("transaction_timestamp")
    return transactions.select("transaction_id", hour.alias("hour"),
                               in_hours(hour, hours).alias("is_peak_hour"))


def with_risk_flags(frame: DataFrame) -> DataFrame:
    """Adds is_weekend, sim_swap_risk and device_flagged_encoded (never null)."""
    return frame.select(
        "*",
        F.coalesce(F.col("day_of_week").isin(0, 6), F.lit(False)).cast("int").alias("is_weekend"),
        F.coalesce(F.col("sim_swap_count") > 0, F.lit(False)).cast("int").alias("sim_swap_risk"),
        F.coalesce(F.col("device_flagged"), F.lit(False)).cast("int").alias("device_flagged_encoded"))


def risk_flags(frame: DataFrame) -> DataFrame:
    return with_risk_flags(frame).select("transaction_id", "is_weekend", "sim_swap_risk",
                                         "device_flagged_encoded")


# ---------------------------------------------------------------- text codes

def fit_label_codes(frame: DataFrame, columns: list[str] = WAREHOUSE_ENCODED_COLUMNS) -> DataFrame:
    """Ordinal codes: each distinct non-null value's 0-based rank in code-point order.

    One pass unpivots the columns, a distinct shrinks them to the
    vocabulary, and the rank window runs over that small vocabulary.
    """
    pairs = ", ".join(f"'{c}', cast(`{c}` as string)" for c in columns)
    long = frame.select(F.expr(f"stack({len(columns)}, {pairs}) as (column_name, value)"))
    vocab = long.where(F.col("value").isNotNull()).distinct()
    code = F.dense_rank().over(Window.partitionBy("column_name").orderBy("value")) - 1
    return vocab.select("column_name", "value", code.cast("int").alias("code"))


def codes_as_dict(codes: DataFrame) -> dict[str, dict[str, int]]:
    rows = codes.limit(MAX_VOCABULARY + 1).collect()
    if len(rows) > MAX_VOCABULARY:
        raise ValueError(f"vocabulary over {MAX_VOCABULARY} values; these are not categorical columns")
    out: dict[str, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r["column_name"], {})[r["value"]] = int(r["code"])
    return out


def apply_codes(frame: DataFrame, codes: dict[str, dict[str, int]], suffix: str = "_encoded") -> DataFrame:
    """Replace each coded column by its code in ``<col><suffix>``; unknown values give null."""
    cols = []
    for column, mapping in codes.items():
        if not mapping:
            cols.append(F.lit(None).cast("int").alias(column + suffix))
            continue
        lookup = F.create_map(*[x for k, v in sorted(mapping.items()) for x in (F.lit(k), F.lit(v))])
        cols.append(F.element_at(lookup, F.col(column).cast("string")).cast("int").alias(column + suffix))
    return frame.select("*", *cols)


def warehouse_features(frame: DataFrame, codes: dict[str, dict[str, int]]) -> DataFrame:
    """Model frame rows with all fifteen features non-null: id, features, label, plus raw columns."""
    coded = apply_codes(with_risk_flags(frame), codes)
    complete = coded.dropna(subset=WAREHOUSE_FEATURES)
    feats = F.array(*[F.col(c).cast("double") for c in WAREHOUSE_FEATURES])
    label = F.when(F.coalesce(F.col("is_fraud"), F.lit(False)), 1.0).otherwise(0.0)
    return complete.select("*", feats.alias("features"), label.alias("label"))


def warehouse_feature_matrix(frame: DataFrame, codes: dict[str, dict[str, int]]) -> DataFrame:
    return warehouse_features(frame, codes).select("transaction_id", "features", "label")


# ------------------------------------------------------------- balance log

_COPIED = ["step", "type", "amount", "nameOrig", "nameDest"]


def with_balance_errors(log: DataFrame) -> DataFrame:
    return log.select(
        "*",
        (F.col("newbalanceOrig") - F.col("oldbalanceOrg") + F.col("amount")).alias("balance_error_orig"),
        (F.col("newbalanceDest") - F.col("oldbalanceDest") - F.col("amount")).alias("balance_error_dest"))


def with_balance_flags(log: DataFrame) -> DataFrame:
    drained = (F.col("oldbalanceOrg") > 0) & (F.col("newbalanceOrig") == 0)
    return log.select(
        "*",
        F.coalesce(drained, F.lit(False)).cast("int").alias("orig_account_drained"),
        F.coalesce(F.col("oldbalanceDest") == 0, F.lit(False)).cast("int").alias("dest_was_empty"))


def with_step_hour(log: DataFrame, hours: list[int] = BALANCE_LOG_PEAK_HOURS) -> DataFrame:
    hour = F.pmod(F.col("step"), F.lit(24)).cast("int")
    return log.select("*", hour.alias("hour"), in_hours(hour, hours).alias("is_peak_hour"))


def interpolated_quantile(df: DataFrame, column: str, q: float) -> float | None:
    """Exact linearly interpolated quantile of the non-null values (repeats count)."""
    vc = value_counts(df, [], column)
    try:
        n = vc.agg(F.sum("_n")).collect()[0][0] or 0
        if n == 0:
            return None
        h = q * (n - 1)
        lo, hi = int(h // 1), int(-(-h // 1))
        got = {rank: v for rank, v in quantiles_from_counts(vc, [], column, "_n", [(lo,), (hi,)])}
    finally:
        vc.unpersist()
    x_lo, x_hi = float(got[lo]), float(got[hi])
    return x_lo + (h - lo) * (x_hi - x_lo)


def with_large_flag(log: DataFrame, threshold: float | None, column: str = "amount") -> DataFrame:
    t = F.lit(threshold).cast("double")
    return log.select("*", t.alias("threshold"),
                      F.coalesce(F.col(column) > t, F.lit(False)).cast("int").alias("is_large_transaction"))


def balance_errors(log: DataFrame) -> DataFrame:
    return with_balance_errors(log).select(*_COPIED, "balance_error_orig", "balance_error_dest")


def balance_flags(log: DataFrame) -> DataFrame:
    return with_balance_flags(log).select(*_COPIED, "orig_account_drained", "dest_was_empty")


def step_hour(log: DataFrame) -> DataFrame:
    return with_step_hour(log).select(*_COPIED, "hour", "is_peak_hour")


def large_transaction_flag(log: DataFrame, q: float = 0.95) -> DataFrame:
    threshold = interpolated_quantile(log, "amount", q)
    return with_large_flag(log, threshold).select(*_COPIED, "threshold", "is_large_transaction")


def fit_type_codes(log: DataFrame) -> dict[str, dict[str, int]]:
    return codes_as_dict(fit_label_codes(log, ["type"]))


def balance_features(kept: DataFrame, threshold: float | None = None,
                     type_codes: dict[str, dict[str, int]] | None = None,
                     q: float = 0.95) -> DataFrame:
    """Kept balance-log rows with the thirteen features and the label.

    The threshold and type codes are fitted on ``kept`` unless given.
    """
    if threshold is None:
        threshold = interpolated_quantile(kept, "amount", q)
    if type_codes is None:
        type_codes = fit_type_codes(kept)
    df = with_balance_errors(kept)
    df = with_balance_flags(df)
    df = with_large_flag(df, threshold)
    df = with_step_hour(df)
    df = apply_codes(df, type_codes)
    feats = F.array(*[F.col(c).cast("double") for c in BALANCE_LOG_FEATURES])
    return df.select("*", feats.alias("features"), F.col("isFraud").cast("double").alias("label"))
