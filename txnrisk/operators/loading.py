"""Loading the clean raw export into the warehouse.

Random assignments are keyed draws (``txnrisk.functions.keyed``): the same
seed and input give the same rows whatever the partitioning, and a
recomputed partition gets the same values.

Drawing uniformly from a pool is an equi-join on a drawn position: each
pool is numbered 0..m-1 and a row draws ``floor(U * m)``.  Numbering a pool
with one window would put the biggest network (most of all accounts) in
one task, so pools are numbered with hash buckets: rows per (pool, bucket)
are counted, the small count table is prefix-summed, and the window runs
within each bucket only.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.calendar import naive
from txnrisk.operators.keys import spread_nulls
from txnrisk.config import DEVICE_MODELS
from txnrisk.functions.keyed import uniform

ROWS_PER_BUCKET = 100_000
MAX_POOLS = 100_000


def numbered(df: DataFrame, pool: str | None, order: str, out: str = "position") -> DataFrame:
    """``df`` with ``out`` = 0-based position of each row within its pool.

    The order inside a pool is (hash bucket of ``order``, ``order``): fixed
    for given data, which is all a uniform draw needs.
    """
    groups = [pool] if pool else []
    n = df.count()
    buckets = max(1, n // ROWS_PER_BUCKET)
    b = F.pmod(F.xxhash64(F.col(order)), F.lit(buckets))
    with_b = df.withColumn("_b", b)
    sizes = with_b.groupBy(*groups, "_b").count()
    w = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*groups, "_b", F.coalesce(F.sum("count").over(w), F.lit(0)).alias("_off"))
    keys = groups + ["_b"]
    joined = with_b.join(offsets, [with_b[k].eqNullSafe(offsets[k]) for k in keys], "inner") \
        .select(with_b["*"], offsets["_off"])
    rank = F.row_number().over(Window.partitionBy(*[F.col(k) for k in keys]).orderBy(order)) - 1
    return joined.withColumn(out, (F.col("_off") + rank).cast("long")).drop("_b", "_off")


def generate_devices(customers: DataFrame, seed: int = 42, id_offset: int = 0) -> DataFrame:
    """One or two devices per customer (each with probability 1/2).

    device_id = id_offset + 2 * customer_id + slot - 1 is unique per
    (customer, slot).  The IMEI is '35' and a 15-digit number.
    """
    cid = F.col("customer_id")
    count = (F.lit(1) + F.floor(uniform(seed, "device_count", cid) * 2)).cast("int")
    slots = customers.select("customer_id", F.explode(F.sequence(F.lit(1), count)).alias("slot"))
    number = F.lit(100_000_000_000_000) + F.floor(uniform(seed, "imei", cid, "slot") * F.lit(900_000_000_000_000))
    model = F.element_at(F.array(*[F.lit(m) for m in DEVICE_MODELS]),
                         (F.floor(uniform(seed, "device_model", cid, "slot") * len(DEVICE_MODELS)) + 1).cast("int"))
    return slots.select(
        (F.lit(id_offset) + cid * 2 + F.col("slot") - 1).cast("long").alias("device_id"),
        cid.alias("customer_id"),
        F.concat(F.lit("35"), number.cast("long").cast("string")).alias("imei"),
        model.alias("device_model"),
        F.lit(date(2023, 1, 1)).alias("first_seen"),
        F.lit(date(2024, 12, 31)).alias("last_seen"),
        F.lit(False).alias("is_flagged"))


def active_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.where(F.col("account_status") == "active").select("account_id", "network", "currency")


def assign_accounts(clean: DataFrame, active: DataFrame, seed: int = 42) -> DataFrame:
    """Sender and a different receiver per row, uniform over its network's active accounts.

    A row whose network is null or has no active account draws from all
    active accounts.  With m accounts in the pool, the sender is position
    s = floor(U m) and the receiver (s + 1 + floor(U' (m - 1))) mod m, which
    is uniform over ordered pairs of distinct members.
    """
    sizes_rows = active.groupBy("network").count().limit(MAX_POOLS + 1).collect()
    if len(sizes_rows) > MAX_POOLS:
        raise ValueError("too many networks")
    total = sum(int(r["count"]) for r in sizes_rows)
    if total == 0:
        raise ValueError("no active account to assign: the accounts table has no account with status 'active'")
    sizes = {r["network"]: int(r["count"]) for r in sizes_rows if r["network"] is not None}
    by_network = numbered(active.where(F.col("network").isNotNull()), "network", "account_id")
    everyone = numbered(active, None, "account_id")
    pools = (by_network.select(F.col("network").alias("pool"), "position", "account_id")
             .unionByName(everyone.select(F.lit(None).cast("string").alias("pool"), "position", "account_id")))
    known = F.col("network").isin(list(sizes)) if sizes else F.lit(False)
    size_expr = F.lit(total)
    for net, m in sizes.items():
        size_expr = F.when(F.col("network") == F.lit(net), F.lit(m)).otherwise(size_expr)
    key = "transaction_index"
    m = size_expr.cast("long")
    s = F.floor(uniform(seed, "sender", key) * m).cast("long")
    r = F.when(m > 1, F.pmod(s + 1 + F.floor(uniform(seed, "receiver", key) * (m - 1)).cast("long"), m)).otherwise(s)
    drawn = clean.select(key, F.when(known, F.col("network")).alias("_pool"),
                         s.alias("_s"), r.alias("_r"))
    p_s = pools.select(F.col("pool").alias("_ps"), F.col("position").alias("_pos_s"),
                       F.col("account_id").alias("sender_account_id"))
    p_r = pools.select(F.col("pool").alias("_pr"), F.col("position").alias("_pos_r"),
                       F.col("account_id").alias("receiver_account_id"))
    out = (drawn.join(p_s, F.col("_pool").eqNullSafe(F.col("_ps")) & (F.col("_s") == F.col("_pos_s")), "inner")
           .join(p_r, F.col("_pool").eqNullSafe(F.col("_pr")) & (F.col("_r") == F.col("_pos_r")), "inner"))
    return out.select(key, "sender_account_id", "receiver_account_id")


def assign_devices(clean: DataFrame, devices: DataFrame, seed: int = 42) -> DataFrame:
    """A device per row, uniform over all given devices, independently per row."""
    d = numbered(devices.select("device_id"), None, "device_id")
    n = d.count()
    if n == 0:
        raise ValueError("no device to assign")
    pos = F.floor(uniform(seed, "device", "transaction_index") * n).cast("long")
    return (clean.select("transaction_index", pos.alias("_p"))
            .join(d, F.col("_p") == F.col("position"), "inner")
            .select("transaction_index", "device_id"))


def assign_agents(clean: DataFrame, agents: DataFrame, seed: int = 42) -> DataFrame:
    """A uniform agent for agent-channel rows, null for the others."""
    a = numbered(agents.select("agent_id"), None, "agent_id")
    n = a.count()
    is_agent = F.col("channel") == "agent"
    if n == 0:
        if clean.where(is_agent).limit(1).count() > 0:
            raise ValueError("agent-channel rows need an agent, but the agents table is empty")
        return clean.select("transaction_index", "channel", F.lit(None).cast("long").alias("agent_id"))
    pos = F.when(is_agent, F.floor(uniform(seed, "agent", "transaction_index") * n).cast("long"))
    return (clean.select("transaction_index", "channel", pos.alias("_p"))
            .join(a, (spread_nulls("_p", "transaction_index") == F.col("position")) & F.col("_p").isNotNull(), "left")
            .select("transaction_index", "channel", "agent_id"))


def build_transactions(clean: DataFrame, id_offset: int = 0) -> DataFrame:
    return clean.select(
        (F.lit(id_offset) + F.col("transaction_index")).cast("long").alias("transaction_id"),
        F.round(F.col("amount"), 2).cast("decimal(18,2)").alias("amount"),
        "currency", "transaction_type", "channel",
        F.col("timestamp").alias("transaction_timestamp"),
        "reference_number", F.lit("completed").alias("status"))


def build_fraud_labels(clean: DataFrame, id_offset: int = 0) -> DataFrame:
    return clean.select(
        (F.lit(id_offset) + F.col("transaction_index")).cast("long").alias("transaction_id"),
        "is_fraud", "fraud_type", F.lit("synthetic").alias("source"))


TRANSACTION_COLUMNS = ["transaction_id", "sender_account_id", "receiver_account_id", "device_id", "agent_id",
                       "amount", "currency", "transaction_type", "channel", "transaction_timestamp",
                       "reference_number", "status", "created_at"]


def warehouse_load(clean: DataFrame, accounts: DataFrame, customers: DataFrame, agents: DataFrame,
                   seed: int = 42, id_offset: int = 0, device_id_offset: int = 0,
                   load_time: datetime | None = None) -> dict[str, DataFrame]:
    """The devices, transactions and fraud_labels tables of one load."""
    load_time = load_time or datetime.now().replace(microsecond=0)
    devices = generate_devices(customers, seed, device_id_offset)
    acc = assign_accounts(clean, active_accounts(accounts), seed)
    dev = assign_devices(clean, devices, seed)
    agt = assign_agents(clean, agents, seed).drop("channel")
    tx = (build_transactions(clean, id_offset)
          .withColumn("transaction_index", F.col("transaction_id") - F.lit(id_offset))
          .join(acc, "transaction_index").join(dev, "transaction_index").join(agt, "transaction_index")
          .withColumn("created_at", naive(load_time))
          .select(*TRANSACTION_COLUMNS))
    return {"devices": devices, "transactions": tx, "fraud_labels": build_fraud_labels(clean, id_offset)}


def upsert_labels(clean: DataFrame, transactions: DataFrame, fraud_labels: DataFrame) -> DataFrame:
    """fraud_labels with the labels of clean rows merged in by reference number.

    A transaction matched by exactly one clean row takes that row's label
    (source 'synthetic'); other transactions keep theirs.  Applying the
    merge twice gives the same table.
    """
    single = (clean.groupBy("reference_number")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.any_value(F.struct("is_fraud", "fraud_type")).alias("_label"))
              .where(F.col("_n") == 1).where(F.col("reference_number").isNotNull()))
    matched = (transactions.select("transaction_id", "reference_number")
               .join(single, "reference_number", "inner")
               .select("transaction_id", "_label.is_fraud", "_label.fraud_type",
                       F.lit("synthetic").alias("source")))
    kept = fraud_labels.join(matched.select("transaction_id"), "transaction_id", "left_anti")
    return kept.select("transaction_id", "is_fraud", "fraud_type", "source").unionByName(matched)


def randomize_created_at(transactions: DataFrame, seed: int = 42,
                         start: datetime = datetime(2024, 1, 1),
                         end: datetime = datetime(2024, 12, 31)) -> DataFrame:
    """created_at replaced by start plus a uniform whole second in [0, end - start]."""
    span = int((end - start).total_seconds())
    offset = F.floor(uniform(seed, "created_at", "transaction_id") * F.lit(span + 1)).cast("long")
    new = naive(start) + F.make_dt_interval(secs=offset)
    return transactions.withColumn("created_at", new)
