"""Labelled synthetic mobile-money transactions of any size.

One ``spark.range`` projection: every column is a keyed draw on the row
index (no shuffle, no driver loop), so n can be as large as the cluster
can write, and any slice of indexes can be regenerated on its own.

Per transaction type the generator uses the calibration of
``txnrisk.config.TYPE_PROFILES``: its share, fraud rate, fraud amount range,
legitimate amount law and fraud types.  Fraud happens in the peak hours,
legitimate transactions in ordinary business hours.  Locations are drawn
with weights proportional to their risk score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import (CHANNEL_SHARES, CURRENCY_SHARES, NETWORK_SHARES, NORMAL_HOURS,
                            PHONE_PREFIXES, REFERENCE_PREFIX, TYPE_PROFILES, WAREHOUSE_PEAK_HOURS)
from txnrisk.functions.keyed import exponential, uniform, uniform_int, weighted_choice

MAX_LOCATIONS = 100_000


def _pick(lst: list, u):
    return F.element_at(F.array(*[F.lit(x) for x in lst]), (F.floor(u * len(lst)) + 1).cast("int"))


def _by_type(t, make):
    expr = None
    for name, prof in TYPE_PROFILES.items():
        v = make(prof)
        expr = F.when(t == name, v) if expr is None else expr.when(t == name, v)
    return expr


def generate_transactions(spark: SparkSession, n: int, locations: DataFrame, seed: int = 42,
                          first_index: int = 1, year: int = 2024) -> DataFrame:
    """n rows of the raw export's fourteen columns, indexes first_index .. first_index + n - 1."""
    locs = locations.select("province", "urban_rural", "risk_score").limit(MAX_LOCATIONS + 1).collect()
    if len(locs) > MAX_LOCATIONS:
        raise ValueError("too many locations")
    if not locs:
        raise ValueError("no location to draw from")
    idx = "id"

    def u(tag, *extra):
        return uniform(seed, tag, idx, *extra)

    base = spark.range(first_index, first_index + n).select(
        F.col("id"),
        weighted_choice(u("type"), [(k, p["share"]) for k, p in TYPE_PROFILES.items()]).alias("transaction_type"))
    t = F.col("transaction_type")
    fraud = u("fraud") < _by_type(t, lambda p: F.lit(p["fraud_rate"]))

    def fraud_amount(p):
        lo, hi = p["fraud_amount"]
        return F.lit(lo) + F.lit(hi - lo) * u("amount")

    def legit_amount(p):
        law, arg = p["legit"]
        if law == "exponential":
            return exponential(u("amount"), arg)
        lo, hi = arg
        return F.lit(lo) + F.lit(hi - lo) * u("amount")

    amount = F.round(F.when(fraud, _by_type(t, fraud_amount)).otherwise(_by_type(t, legit_amount)), 2)
    loc_choice = _weighted_struct(u("location"), locs)
    day = uniform_int(u("day"), 0, 364)
    hour = F.when(fraud, _pick(WAREHOUSE_PEAK_HOURS, u("hour"))).otherwise(_pick(NORMAL_HOURS, u("hour")))
    seconds = (day * 86400 + hour * 3600 + uniform_int(u("minute"), 0, 59) * 60 + uniform_int(u("second"), 0, 59))
    ts = F.timestamp_add("SECOND", seconds, F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1),
                                                                  F.lit(0), F.lit(0), F.lit(0)))

    def phone(tag):
        return F.concat(weighted_choice(u(tag + "_prefix"), PHONE_PREFIXES),
                        uniform_int(u(tag), 1_000_000, 9_999_999).cast("string"))

    ftype = F.when(fraud, _by_type(t, lambda p: _pick(p["fraud_types"], u("fraud_type")))).otherwise(F.lit("none"))
    return base.select(
        F.col("id").alias("transaction_index"), t.alias("transaction_type"),
        weighted_choice(u("network"), NETWORK_SHARES).alias("network"),
        weighted_choice(u("currency"), CURRENCY_SHARES).alias("currency"),
        amount.alias("amount"), ts.alias("timestamp"),
        loc_choice.getField("p").alias("province"), loc_choice.getField("ur").alias("urban_rural"),
        weighted_choice(u("channel"), CHANNEL_SHARES).alias("channel"),
        phone("sender_phone").alias("sender_phone"), phone("receiver_phone").alias("receiver_phone"),
        fraud.alias("is_fraud"), ftype.alias("fraud_type"),
        F.format_string(f"{REFERENCE_PREFIX}{year}%08d", F.col("id")).alias("reference_number"))


def _weighted_struct(u, locs):
    total = sum(float(r["risk_score"]) for r in locs)
    expr = None
    acc = 0.0
    for i, r in enumerate(locs):
        acc += float(r["risk_score"]) / total
        v = F.struct(F.lit(r["province"]).alias("p"), F.lit(r["urban_rural"]).alias("ur"))
        if i == len(locs) - 1:
            expr = v if expr is None else expr.otherwise(v)
        else:
            expr = F.when(u < F.lit(acc), v) if expr is None else expr.when(u < F.lit(acc), v)
    return expr
