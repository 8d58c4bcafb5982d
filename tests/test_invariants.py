"""Laws of the random, learned and stateful jobs, checked on small built inputs."""

import os
import tempfile
from collections import Counter
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.operators import features, loading, synth
from txnrisk.operators.keys import with_copy_key
from txnrisk.sources import storage


def _scratch():
    return tempfile.mkdtemp(prefix="txnrisk-test-")


def test_copy_key_numbers_repeats_from_zero(spark):
    rows = [("x", 1)] * 40 + [("y", 2)] * 3 + [("z", 3)]
    df = spark.createDataFrame(rows, "a string, b int").repartition(5)
    keyed = with_copy_key(df, ["a", "b"]).collect()
    by = {}
    for r in keyed:
        by.setdefault(r.a, []).append(r.copy_index)
    assert sorted(by["x"]) == list(range(40)) and sorted(by["y"]) == [0, 1, 2] and by["z"] == [0]


def test_devices_and_assignments(spark):
    customers = spark.createDataFrame([(i,) for i in range(1, 201)], "customer_id long")
    dev = loading.generate_devices(customers, 42)
    per = Counter(r.customer_id for r in dev.collect())
    assert set(per.values()) <= {1, 2} and len(per) == 200 and 60 < sum(v == 2 for v in per.values()) < 140
    ids = [r.device_id for r in dev.collect()]
    assert len(ids) == len(set(ids))
    assert all(len(r.imei) == 17 and r.imei.startswith("35") for r in dev.collect())
    again = loading.generate_devices(customers.repartition(3), 42)
    assert sorted(map(tuple, dev.collect())) == sorted(map(tuple, again.collect()))

    accounts = spark.createDataFrame(
        [(1, "A", "USD", "active"), (2, "B", "USD", "active"), (3, "B", "USD", "active"),
         (4, "C", "USD", "closed"), (5, "A", "USD", "active"), (6, "A", "USD", "dormant")],
        "account_id long, network string, currency string, account_status string")
    clean = spark.createDataFrame([(i, ["A", "B", "C", None][i % 4], ["agent", "app"][i % 2])
                                   for i in range(1, 401)],
                                  "transaction_index long, network string, channel string")
    got = loading.assign_accounts(clean, loading.active_accounts(accounts), 42).collect()
    net = {i: n for i, n, _ in clean.collect()}
    pools = {"A": {1, 5}, "B": {2, 3}}
    assert len(got) == 400
    for r in got:
        pool = pools.get(net[r.transaction_index], {1, 2, 3, 5})
        assert r.sender_account_id in pool and r.receiver_account_id in pool
        assert r.sender_account_id != r.receiver_account_id
    agents = spark.createDataFrame([(7,), (8,)], "agent_id long")
    ag = loading.assign_agents(clean, agents, 42).collect()
    assert all((r.agent_id is None) == (r.channel != "agent") for r in ag)
    with pytest.raises(ValueError):
        loading.assign_accounts(clean, loading.active_accounts(accounts.where("account_status = 'x'")), 42)


def test_single_account_pool_allows_self_transfer(spark):
    acc = spark.createDataFrame([(9, "A", "USD")], "account_id long, network string, currency string")
    clean = spark.createDataFrame([(1, "A"), (2, None)], "transaction_index long, network string")
    got = loading.assign_accounts(clean, acc, 1).collect()
    assert {(r.sender_account_id, r.receiver_account_id) for r in got} == {(9, 9)}


def test_upsert_is_idempotent(spark):
    clean = spark.createDataFrame([("R1", True, "sim_swap"), ("R2", False, "none"), ("R3", True, None),
                                   ("R3", False, "none")],
                                  "reference_number string, is_fraud boolean, fraud_type string")
    tx = spark.createDataFrame([(1, "R1"), (2, "R2"), (3, "R3"), (4, "R4")], "transaction_id long, reference_number string")
    labels = spark.createDataFrame([(1, False, "none", "manual_review"), (3, False, "none", "chargeback")],
                                   "transaction_id long, is_fraud boolean, fraud_type string, source string")
    once = loading.upsert_labels(clean, tx, labels)
    twice = loading.upsert_labels(clean, tx, once)
    a = sorted(map(tuple, once.collect()))
    assert a == sorted(map(tuple, twice.collect()))
    assert a == [(1, True, "sim_swap", "synthetic"), (2, False, "none", "synthetic"),
                 (3, False, "none", "chargeback")]


def test_randomized_created_at(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/transactions.parquet")
    a = loading.randomize_created_at(tx, 42)
    b = loading.randomize_created_at(tx.repartition(5), 42)
    lo, hi = a.agg(F.min("created_at"), F.max("created_at")).collect()[0]
    assert datetime(2024, 1, 1) <= lo and hi <= datetime(2024, 12, 31)
    ka = {r.transaction_id: r.created_at for r in a.select("transaction_id", "created_at").collect()}
    kb = {r.transaction_id: r.created_at for r in b.select("transaction_id", "created_at").collect()}
    assert ka == kb
    c = loading.randomize_created_at(tx, 7).select("transaction_id", "created_at").collect()
    assert sum(ka[r.transaction_id] != r.created_at for r in c) > 0.99 * len(c)


def test_generator_matches_its_calibration(spark, sf001):
    locs = spark.read.parquet(f"{sf001}/locations.parquet")
    g = synth.generate_transactions(spark, 100_000, locs, 42)
    r = g.agg(F.avg(F.col("is_fraud").cast("double")).alias("rate"),
              F.avg(F.when(F.col("is_fraud"), F.col("amount"))).alias("fraud_mean"),
              F.avg(F.when(~F.col("is_fraud"), F.col("amount"))).alias("legit_mean"),
              F.count_if(F.hour("timestamp") < 7).alias("night"),
              F.countDistinct("reference_number").alias("refs")).collect()[0]
    assert abs(r.rate - 0.02355) < 4 * 0.00048
    assert r.fraud_mean == pytest.approx(685.07, rel=0.03)
    assert r.legit_mean == pytest.approx(56.95, rel=0.02)
    assert r.night == 0 and r.refs == 100_000
    overlap = g.groupBy(F.hour("timestamp").alias("h")).agg(F.countDistinct("is_fraud").alias("k"))
    assert overlap.where("k > 1").count() == 0


def test_published_runs_replace_and_hide_partial_writes(spark):
    root = os.path.join(_scratch(), "pub")
    one = spark.createDataFrame([(1,)], "x int")
    two = spark.createDataFrame([(2,), (3,)], "x int")
    storage.publish(spark, root, {"t": one})
    storage.publish(spark, root, {"t": two})
    assert sorted(r.x for r in storage.read_published(spark, root, "t").collect()) == [2, 3]
    two.write.parquet(f"{root}/run=zzz-unfinished/t")
    assert sorted(r.x for r in storage.read_published(spark, root, "t").collect()) == [2, 3]
    storage.publish(spark, root, {"t": one}, mode="append")
    assert sorted(r.x for r in storage.read_published(spark, root, "t").collect()) == [1, 2, 3]


def test_large_flag_uses_exact_threshold(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 10]], "amount double")
    out = features.large_transaction_flag(
        df.select(F.lit(1).alias("step"), F.lit("T").alias("type"), "amount",
                  F.lit("a").alias("nameOrig"), F.lit("b").alias("nameDest"))).collect()
    assert out[0].threshold == pytest.approx(8.95)
    assert sorted(r.is_large_transaction for r in out) == [0, 0, 0, 1]


def test_distinct_sender_estimates_within_five_percent(spark, sf001):
    from tests.conftest import duck
    from txnrisk.plans import analysis
    got = {(r.network, r.month): r.distinct_senders
           for r in analysis.approx_distinct_senders(spark, sf001).collect()}
    exact = duck(sf001).execute("""
        SELECT a.network, CAST(month(t.transaction_timestamp) AS INTEGER), count(DISTINCT t.sender_account_id)
        FROM transactions t LEFT JOIN accounts a ON a.account_id = t.sender_account_id GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for net, month, n in exact:
        assert abs(got[(net, month)] - n) <= 0.05 * n


def test_approx_quantiles_within_one_percent_rank(spark, sf001):
    from txnrisk.plans import analysis
    tx = spark.read.parquet(f"{sf001}/transactions.parquet")
    amounts = {}
    for r in tx.select("transaction_type", F.col("amount").cast("double").alias("a")).collect():
        amounts.setdefault(r.transaction_type, []).append(r.a)
    last = {}
    for r in analysis.approx_amount_quantiles(spark, sf001).collect():
        vals = amounts[r.transaction_type]
        n = len(vals)
        assert r.amount in vals
        assert sum(v < r.amount for v in vals) / n <= r.quantile + 0.01
        assert sum(v <= r.amount for v in vals) / n >= r.quantile - 0.01
        assert r.amount >= last.get(r.transaction_type, float("-inf"))
        last[r.transaction_type] = r.amount


def test_load_warehouse_laws(spark, odd):
    from txnrisk.plans import loading as load_jobs
    root = os.path.join(_scratch(), "warehouse")
    tx = load_jobs.load_warehouse(spark, odd, output_dir=root)
    labels = storage.read_published(spark, root, "fraud_labels")
    devices = storage.read_published(spark, root, "devices")
    accounts = spark.read.parquet(f"{odd}/accounts.parquet").where("account_status = 'active'")
    agents = spark.read.parquet(f"{odd}/agents.parquet")
    n = tx.count()
    assert n == labels.count() == tx.join(labels, "transaction_id").count()
    assert tx.select("transaction_id").distinct().count() == n
    assert tx.join(accounts, F.col("sender_account_id") == F.col("account_id"), "left_anti").count() == 0
    assert tx.join(accounts, F.col("receiver_account_id") == F.col("account_id"), "left_anti").count() == 0
    assert tx.join(devices, "device_id", "left_anti").count() == 0
    assert tx.where("agent_id IS NOT NULL").join(agents, "agent_id", "left_anti").count() == 0
    assert tx.where("(channel = 'agent') <> (agent_id IS NOT NULL)").count() == 0
    assert tx.where("status <> 'completed'").count() == 0
    again = load_jobs.load_warehouse(spark, odd, output_dir=root)
    cols = [c for c in tx.columns if c != "created_at"]
    assert rows_of_df(again.select(cols)) == rows_of_df(tx.select(cols))
    assert storage.read_published(spark, root, "transactions").count() == n


def test_appended_load_extends_the_warehouse(spark, odd):
    from txnrisk.plans import loading as load_jobs
    root = os.path.join(_scratch(), "appended")
    first = load_jobs.load_warehouse(spark, odd, output_dir=root, mode="append")
    top, n = first.agg(F.max("transaction_id"), F.count("*")).first()
    with pytest.raises(ValueError, match="id_offset"):
        load_jobs.load_warehouse(spark, odd, output_dir=root, mode="append")
    assert storage.read_published(spark, root, "transactions").count() == n
    second = load_jobs.load_warehouse(spark, odd, output_dir=root, mode="append", id_offset=top + 1, seed=7)
    tables = {name: storage.read_published(spark, root, name) for name in ("transactions", "fraud_labels", "devices")}
    for name, key in (("transactions", "transaction_id"), ("fraud_labels", "transaction_id"), ("devices", "device_id")):
        assert tables[name].select(key).distinct().count() == tables[name].count()
    assert tables["transactions"].count() == tables["fraud_labels"].count() == 2 * n
    assert second.join(tables["devices"], "device_id", "left_anti").count() == 0


def rows_of_df(df):
    return Counter(map(tuple, df.collect()))


def test_scoring_reuses_saved_model_and_rejects_unknown_codes(spark):
    from tests.conftest import data_dir
    from txnrisk.plans import models as model_jobs
    small = data_dir("sf0.001")
    trained = model_jobs.train_warehouse(spark, small, num_trees=5)
    train_scores = {r.transaction_id: r.probability for r in trained.table(spark, "scores")
                    .where("model = 'logistic_regression'").collect()}
    new = {r.transaction_id: r for r in model_jobs.score_new_transactions(spark, small, num_trees=5).collect()}
    assert all(new[t].probability == pytest.approx(p, abs=1e-12) for t, p in train_scores.items())
    assert all(r.prediction == int(r.probability > 0.5) for r in new.values())
    # a copy of the tables in which one transaction uses a channel the model never saw
    copy = os.path.join(_scratch(), "tables")
    for name in ["transactions", "fraud_labels", "accounts", "customers", "locations", "devices", "agents"]:
        df = spark.read.parquet(f"{small}/{name}.parquet")
        if name == "transactions":
            first = df.agg(F.min("transaction_id")).collect()[0][0]
            df = df.withColumn("channel", F.when(F.col("transaction_id") == first, F.lit("fax"))
                               .otherwise(F.col("channel")))
        df.write.parquet(f"{copy}/{name}.parquet")
    out_root = os.path.join(_scratch(), "scores")
    scored = model_jobs.score_new_transactions(spark, copy, output_dir=out_root, model_tables_dir=small, num_trees=5)
    rejects = storage.read_published(spark, out_root, "rejects").collect()
    assert [r.transaction_id for r in rejects if "channel" in r.reason] == [first]
    assert scored.where(F.col("transaction_id") == first).count() == 0


def test_amount_sample_equals_smallest_draws_of_analysis_rows(spark, odd):
    from txnrisk.functions.keyed import uniform
    from txnrisk.operators import frames as fr
    from txnrisk.plans import analysis
    from txnrisk.sources.tables import Warehouse
    samples = {}
    for n in (300, 25_000):
        got = {r.transaction_id for r in analysis.amount_sample(spark, odd, n=n).collect()}
        rows = fr.labelled_rows(Warehouse.read(spark, odd)).withColumn("_u", uniform(42, "sample", "transaction_id"))
        want = {r.transaction_id for r in rows.orderBy("_u", "transaction_id").limit(n).collect()}
        assert got == want and len(got) == min(n, rows.count())
        samples[n] = got
    other = {r.transaction_id for r in analysis.amount_sample(spark, odd, n=300, seed=7).collect()}
    assert len(other) == 300 and other != samples[300]


def test_hot_sender_split_gives_the_same_rows(spark, sf001, monkeypatch):
    from txnrisk.operators import frames as fr
    from txnrisk.sources.tables import Warehouse
    wh = Warehouse.read(spark, sf001)
    assert 1 in fr.hot_senders(wh.transactions)  # the account that sends a tenth of all transactions
    split_rows = Counter(map(tuple, fr.analysis_frame(wh).collect()))
    monkeypatch.setattr(fr, "HOT_SHARE", 1.0)
    assert fr.hot_senders(wh.transactions) == []
    assert split_rows == Counter(map(tuple, fr.analysis_frame(wh).collect()))


def test_saved_models_follow_their_data(spark):
    from tests.conftest import data_dir
    from txnrisk.plans import models as model_jobs
    folder = os.path.join(_scratch(), "tables")
    for name in [*model_jobs.WAREHOUSE_INPUTS, "agents"]:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    first = model_jobs.trained_warehouse(spark, folder, num_trees=2)
    assert model_jobs.trained_warehouse(spark, folder, num_trees=2).run == first.run
    assert model_jobs.trained_warehouse(spark, folder, num_trees=3).rf.getNumTrees == 3
    new = spark.read.parquet(f"{folder}/transactions.parquet").limit(5).withColumn("transaction_id", -F.col("transaction_id"))
    new.coalesce(1).write.mode("append").parquet(f"{folder}/transactions.parquet")
    assert model_jobs.score_new_transactions(spark, folder, num_trees=2).where("transaction_id < 0").count() > 0
    root = model_jobs._models_root(spark, "warehouse", folder, 2)
    assert storage.committed_runs(spark, root) == [first.run]  # scoring does not fit again
    assert model_jobs.trained_warehouse(spark, folder, num_trees=2).run != first.run


def test_times_do_not_depend_on_zones(spark):
    from datetime import datetime
    from txnrisk.functions.calendar import naive, ntz_from_seconds, ntz_seconds
    from txnrisk.operators.loading import randomize_created_at
    zone = spark.conf.get("spark.sql.session.timeZone")
    at = datetime(2024, 3, 10, 2, 30)  # an hour that New York skipped
    try:
        for other in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", other)
            row = spark.range(1).select(naive(at).alias("t")).select("t", ntz_seconds("t").alias("s"), ntz_from_seconds(ntz_seconds("t")).alias("b"))
            assert row.collect() == [(at, 1710037800, at)]
            ends = randomize_created_at(spark.range(50_000).withColumnRenamed("id", "transaction_id")).agg(F.min("created_at"), F.max("created_at"))
            low, high = ends.collect()[0]
            assert datetime(2024, 1, 1) <= low < datetime(2024, 1, 2) and datetime(2024, 12, 30) < high <= datetime(2024, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_velocity_of_a_sender_that_never_rests(spark, capsys):
    """Running sums give what lies in the last 24 hours; no row adds up its own."""
    from txnrisk.operators.velocity import sender_velocity
    sent = spark.range(20_000).selectExpr(
        "id AS transaction_id", "1L AS sender_account_id", "id % 7 AS receiver_account_id", "if(id % 2 = 0, 'USD', 'ZWG') AS currency",
        "CAST(1.25 AS DECIMAL(18, 2)) AS amount", "CAST(timestamp_seconds(1700000000 + 10 * id) AS TIMESTAMP_NTZ) AS transaction_timestamp")
    velocity = sender_velocity(sent)
    velocity.explain(True)
    assert "RangeFrame, -86400" not in capsys.readouterr().out
    rows = {r.transaction_id: r for r in velocity.collect()}
    for i in (0, 1, 6, 7, 8639, 8640, 8641, 19_999):
        same_currency = sum(j % 2 == i % 2 for j in range(max(0, i - 8640), i))
        assert (rows[i].sent_24h, rows[i].amount_24h, rows[i].seconds_since_last, rows[i].new_receiver) == (
            min(i, 8640), Decimal("1.25") * same_currency, 10 if i else None, i < 7)
    assert len(rows) == 20_000
