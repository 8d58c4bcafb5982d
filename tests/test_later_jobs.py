"""Jobs that run again and again: tracing money, refreshing changed days, and watching the models."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck
from tests.helpers import rows_of
from txnrisk.operators import money
from txnrisk.plans import accounts, models, refresh, reports
from txnrisk.sources import storage


def trace(transactions, fraud, within):
    """Hop by hop over all completed transactions."""
    sends, hops, new = defaultdict(list), {}, []
    for row in transactions:
        if row[4] == "completed":
            sends[row[1]].append(row)
            if row[0] in fraud:
                hops[row[0]] = 0
                new.append(row)
    while new:
        found = []
        for a in new:
            for b in sends[a[2]]:
                if b[0] not in hops and timedelta(0) < b[3] - a[3] <= timedelta(seconds=within):
                    hops[b[0]] = hops[a[0]] + 1
                    found.append(b)
        new = found
    return hops


@pytest.mark.parametrize("within", [7 * 86400, 600])
def test_traced_money_matches_a_search_row_by_row(spark, within):
    r, start = random.Random(within), datetime(2024, 3, 1)
    rows = [(i, r.randrange(12), r.randrange(12), start + timedelta(seconds=r.randrange(3_000_000 if within > 600 else 40_000)), r.choice(["completed"] * 9 + ["failed"]))
            for i in range(400)]
    rows += [(900, 50, 51, start, "completed"), (901, 51, 52, start + timedelta(seconds=within), "completed"), (902, 52, 53, start + timedelta(seconds=2 * within + 1), "completed"),
             (903, 51, 54, start, "completed")]  # at the limit, a second beyond it, and at the same moment
    fraud = {3, 77, 900, 12345}
    frame = spark.createDataFrame(rows, "transaction_id long, sender_account_id long, receiver_account_id long, transaction_timestamp timestamp_ntz, status string")
    got = money.trace_money(frame, spark.createDataFrame([(i,) for i in fraud], "transaction_id long"), within).collect()
    assert {x.transaction_id: x.hops for x in got} == trace(rows, fraud, within) and len(got) == len({x.transaction_id for x in got})
    assert money.trace_money(frame, frame.limit(0), within).count() == 0


def test_traced_money_of_the_warehouse(spark):
    folder = data_dir("sf0.001")
    con = duck(folder)
    rows = con.execute("SELECT transaction_id, sender_account_id, receiver_account_id, transaction_timestamp, status FROM transactions").fetchall()
    fraud = {i for (i,) in con.execute("SELECT transaction_id FROM fraud_labels WHERE is_fraud").fetchall()}
    hops, receivers = trace(rows, fraud, 7 * 86400), {r[0]: r[2] for r in rows}
    got = accounts.trace_fraud_money(spark, folder).collect()
    assert {(x.transaction_id, x.hops, x.receiver_account_id) for x in got} == {(i, n, receivers[i]) for i, n in hops.items()}


@pytest.mark.parametrize("within", [6 * 3600, 5 * 86400])
def test_mule_accounts_match_a_sum_over_traced_rows(spark, within):
    folder = data_dir("sf0.001")
    con = duck(folder)
    rows = con.execute("SELECT transaction_id, sender_account_id, receiver_account_id, transaction_timestamp, status, currency, amount FROM transactions").fetchall()
    hops = trace(rows, {i for (i,) in con.execute("SELECT transaction_id FROM fraud_labels WHERE is_fraud").fetchall()}, within)
    received, passed = defaultdict(list), defaultdict(list)
    for i, sender, receiver, _, _, currency, amount in (row for row in rows if row[0] in hops):
        received[receiver, currency].append(amount)
        if hops[i]:
            passed[sender, currency].append((amount, hops[i]))
    want = {key: (len(received[key]), sum(received[key]), len(sent), sum(a for a, _ in sent), min(n for _, n in sent), min(sum(received[key]), sum(a for a, _ in sent)))
            for key, sent in passed.items() if key in received}
    got = accounts.detect_mule_accounts(spark, folder, within).collect()
    assert {(r.account_id, r.currency): (r.received_count, r.received_amount, r.passed_count, r.passed_amount, r.fewest_hops, r.through_amount) for r in got} == want
    assert len(got) == len(want) > 0 and [(r.currency, -r.through_amount) for r in got] == sorted((r.currency, -r.through_amount) for r in got)


def test_refreshed_days_equal_a_full_refresh(spark, sf001, tmp_path):
    """Also when the batch comes in two parts, and when a refresh runs again."""
    for name in ("fraud_labels", "accounts", "customers", "locations", "devices", "agents"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/part/{name}.parquet")
    transactions = spark.read.parquet(f"{sf001}/transactions.parquet")
    transactions.where("created_at < '2024-12-15'").write.parquet(f"{tmp_path}/part/transactions.parquet")
    root = f"{tmp_path}/dashboard"
    refresh.refresh_changed_days(spark, f"{tmp_path}/part", "2024-12-01 00:00:00", root)
    first = {r.period for r in refresh.stored_days(spark, root).select("period").distinct().collect()}
    got = refresh.refresh_changed_days(spark, sf001, "2024-12-15 00:00:00", root).collect()
    run = storage.committed_runs(spark, root)[-1]
    rewritten = {r.period for r in spark.read.parquet(f"{root}/run={run}/days").collect()}
    assert rewritten == {r.period for r in got} and len(rewritten) < len(first) / 5
    days = sorted(map(str, refresh.stored_days(spark, root).collect()))
    for view, job in (("volume_trend", reports.volume_trend), ("geographic_hotspots", reports.geographic_hotspots), ("fraud_vector_summary", reports.fraud_vector_summary)):
        assert rows_of(spark.read.parquet(f"{root}/run={run}/{view}").collect()) == rows_of(job(spark, sf001).collect())
    again = refresh.refresh_changed_days(spark, sf001, "2024-12-15 00:00:00", root).collect()
    assert rows_of(again) == rows_of(got) and sorted(map(str, refresh.stored_days(spark, root).collect())) == days


def isotonic(points):
    """Pool neighbours whose shares fall: (score, label) pairs to the share at each score."""
    blocks = []
    for score in sorted({s for s, _ in points}):
        own = [y for s, y in points if s == score]
        blocks.append([sum(own), len(own), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, size, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + size, blocks[-1][2] + scores]
    return {s: total / size for total, size, scores in blocks for s in scores}


def test_calibrated_probabilities_match_the_fraud_rate(spark):
    folder = data_dir("sf0.001")
    got = models.calibrate_fraud_models(spark, folder, num_trees=3).toPandas()
    labels = models.trained_warehouse(spark, folder, num_trees=3).table(spark, "scores").toPandas().set_index(["model", "transaction_id"]).label
    got["label"] = labels.loc[list(zip(got.model, got.transaction_id))].to_numpy()
    assert len(got) == len(labels)
    for _, own in got.groupby("model"):
        want = isotonic(list(zip(own.score, own.label)))
        assert np.allclose(own.probability, own.score.map(want)) and own.probability.mean() == pytest.approx(own.label.mean())


def test_backtest_learns_from_the_past_only(spark):
    folder = data_dir("sf0.001")
    got = models.backtest_fraud_models(spark, folder, num_trees=2).orderBy("quarter", "model").collect()
    counts = duck(folder).execute(f"""
        WITH f AS (SELECT date_trunc('quarter', transaction_timestamp) AS q, is_fraud FROM ({reports.ANALYSIS_ROWS_SQL})
                   WHERE kyc_level IS NOT NULL AND sim_swap_count IS NOT NULL)
        SELECT q, (SELECT count(*) FROM f e WHERE e.q < f.q), count(*), count(*) FILTER (WHERE is_fraud) FROM f GROUP BY q ORDER BY q""").fetchall()[1:]
    assert [(str(r.quarter), r.train_rows, r.test_rows, r.test_fraud) for r in got] == [(str(q)[:10], a, b, c) for q, a, b, c in counts for _ in range(2)]
    assert [r.model for r in got] == ["logistic_regression", "random_forest"] * len(counts) and all(0.4 < r.test_auc < 1 for r in got)


def test_logistic_regression_learns_from_all_rows(spark, tmp_path):
    """Only the forest of unlimited depth takes fewer."""
    folder = data_dir("sf0.001")
    few, whole = (models.train_warehouse(spark, folder, output_dir=f"{tmp_path}/{n}", num_trees=2, fit_rows=n) for n in (300, 10 ** 6))
    values = [[r.coefficient for r in t.table(spark, "coefficients").orderBy("feature").collect()] for t in (few, whole)]
    assert values[0] == pytest.approx(values[1], rel=1e-3, abs=1e-4)
    assert 200 < few.forest_rows < 400 < whole.forest_rows == whole.table(spark, "split").where(F.col("split") == "train").count()
