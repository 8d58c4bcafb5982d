"""Jobs that plain SQL cannot state are compared with results worked out here, or held to the laws they follow."""

import csv
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck
from txnrisk.config import WAREHOUSE_PEAK_HOURS
from txnrisk.operators import frames
from txnrisk.plans import analysis, batches, ingest, loading, models, reports
from txnrisk.sources import deliveries, schemas


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def frame(sf001):
    return duck(sf001).execute(reports.MODEL_FRAME_SQL).df()


@pytest.fixture(scope="module")
def labelled(sf001):
    return duck(sf001).execute(reports.ANALYSIS_FRAME_SQL).df()


def codes(column):
    return column.map({v: i for i, v in enumerate(sorted(column.dropna().unique()))})


def test_warehouse_feature_matrix(spark, sf001, frame):
    f = frame.astype({"is_fraud": "boolean", "device_flagged": "boolean"})
    wanted = pd.DataFrame({
        "amount": f.amount, "hour": f.hour, "day": f.day_of_week, "month": f.month, "kyc": f.kyc_level, "swaps": f.sim_swap_count,
        "risk": f.location_risk, "weekend": f.day_of_week.isin([0, 6]), "swapped": f.sim_swap_count > 0, "currency": codes(f.currency),
        "type": codes(f.transaction_type), "channel": codes(f.channel), "network": codes(f.network), "urban": codes(f.urban_rural),
        "flagged": f.device_flagged.fillna(False)}).astype(float)
    wanted.index = f.transaction_id
    wanted["label"] = f.is_fraud.fillna(False).astype(float).values
    wanted = wanted.dropna()
    got = {r.transaction_id: [*r.features, r.label] for r in reports.warehouse_feature_matrix(spark, sf001).collect()}
    assert got == {i: list(row) for i, row in zip(wanted.index, wanted.to_numpy())}


def test_balance_feature_matrix(spark, sf001):
    log = pd.read_parquet(f"{sf001}/balance_log.parquet")
    log = log.dropna(subset=["oldbalanceDest", "newbalanceDest"])
    wanted = pd.DataFrame({
        "amount": log.amount, "a": log.oldbalanceOrg, "b": log.newbalanceOrig, "c": log.oldbalanceDest, "d": log.newbalanceDest,
        "e": log.newbalanceOrig - log.oldbalanceOrg + log.amount, "f": log.newbalanceDest - log.oldbalanceDest - log.amount,
        "g": (log.oldbalanceOrg > 0) & (log.newbalanceOrig == 0), "h": log.amount > np.quantile(log.amount, 0.95),
        "i": log.oldbalanceDest == 0, "j": log.step % 24, "k": (log.step % 24).isin([0, 1, 2, 3, 4, 22, 23]), "l": codes(log.type),
        "label": log.isFraud}).astype(float)
    got = Counter(tuple(round(x, 4) for x in (*r.features, r.label)) for r in models.balance_feature_matrix(spark, sf001).collect())
    assert got == Counter(tuple(round(x, 4) for x in row) for row in wanted.to_numpy().tolist())


def test_hypothesis_tests(spark, sf001, labelled):
    fraud, legit = labelled[labelled.is_fraud].amount, labelled[~labelled.is_fraud].amount
    w = analysis.welch_t_test_amount(spark, sf001).collect()[0]
    se = math.sqrt(fraud.var() / len(fraud) + legit.var() / len(legit))
    assert (w.n_fraud, w.n_legit) == (len(fraud), len(legit))
    assert w.t_statistic == pytest.approx((fraud.mean() - legit.mean()) / se, rel=1e-9)
    assert w.ci_low < fraud.mean() - legit.mean() < w.ci_high and w.reject_h0 == (w.p_value < 0.05)

    table = pd.crosstab(labelled.hour.isin(WAREHOUSE_PEAK_HOURS), labelled.is_fraud).to_numpy()
    expected = np.outer(table.sum(1), table.sum(0)) / table.sum()
    chi = analysis.chi_square_peak_hour(spark, sf001).collect()[0]
    assert chi.statistic == pytest.approx(((abs(table - expected) - 0.5) ** 2 / expected).sum(), rel=1e-9) and chi.df == 1

    groups = [g.amount for _, g in labelled[labelled.is_fraud].dropna(subset=["fraud_type"]).groupby("fraud_type")]
    rows = pd.concat(groups)
    between, within = sum(len(g) * (g.mean() - rows.mean()) ** 2 for g in groups), sum(((g - g.mean()) ** 2).sum() for g in groups)
    a = analysis.anova_amount_by_fraud_type(spark, sf001).collect()[0]
    assert (a.df_between, a.df_within) == (len(groups) - 1, len(rows) - len(groups))
    assert a.f_statistic == pytest.approx(between / a.df_between / (within / a.df_within), rel=1e-9)

    report = {r.test: r for r in analysis.fraud_statistics_report(spark, sf001).collect()}
    assert {k: r.statistic for k, r in report.items()} == pytest.approx(
        {"welch_t": w.t_statistic, "chi_square": chi.statistic, "anova": a.f_statistic}, rel=1e-12)


def test_dashboard_refresh_counts_its_views(spark, sf001):
    views = {"volume_trend": reports.VOLUME_TREND_SQL, "geographic_hotspots": reports.GEOGRAPHIC_HOTSPOTS_SQL,
             "fraud_vector_summary": reports.FRAUD_VECTOR_SUMMARY_SQL}
    wanted = {name: len(duck(sf001).execute(sql).fetchall()) for name, sql in views.items()}
    assert {r["view"]: r.row_count for r in analysis.dashboard_refresh(spark, sf001).collect()} == wanted


def test_fact_scans_of_the_integrity_check(spark, sf001, capsys):
    analysis.warehouse_integrity_check(spark, sf001).explain()
    assert capsys.readouterr().out.count("transactions.parquet") <= 6


def test_split_overview_and_weights(spark, sf001, frame):
    complete = frame.dropna(subset=["kyc_level", "sim_swap_count", "location_risk"])
    n, fraud = len(complete), int(complete.is_fraud.sum())
    parts = models.stratified_split(spark, sf001).toPandas()
    assert sorted(parts.transaction_id) == sorted(complete.transaction_id)
    test = parts[parts.split == "test"]
    assert len(test) == math.ceil(n / 5) and abs(test.label.sum() - fraud / 5) < 1
    overview = {r.part: (r["rows"], r.fraud_cases) for r in models.train_test_overview(spark, sf001).collect()}
    assert overview == {"all": (n, fraud), "test": (len(test), test.label.sum()), "train": (n - len(test), fraud - test.label.sum())}
    weights = models.balanced_class_weights(spark, sf001).collect()
    assert all(r.weight == pytest.approx((n - len(test)) / (2 * r.train_rows)) for r in weights) and len(weights) == 2


def test_warehouse_models(spark, small):
    scores = models.score_transactions(spark, small).toPandas()
    metrics = {r.model: r for r in models.warehouse_fraud_models(spark, small).collect()}
    compared = {r.model: r for r in models.compare_models(spark, small).collect()}
    for name, rows in scores.groupby("model"):
        assert ((rows.probability > 0.5) == (rows.prediction == 1)).all()
        fraud, legit = (rows[rows.label == y].probability.to_numpy() for y in (1, 0))
        auc = ((fraud[:, None] > legit).sum() + (fraud[:, None] == legit).sum() / 2) / (len(fraud) * len(legit))
        # A second training on the same data gives the same models.
        assert compared[name].test_auc == pytest.approx(auc) and metrics[name].test_auc == pytest.approx(auc)
        assert compared[name].test_rows == len(rows) == metrics[name].test_rows and auc > 0.6
    assert len(models.logistic_regression_fit(spark, small).collect()) == 16
    importances = [r.importance for r in models.feature_importance(spark, small).collect()]
    assert sum(importances) == pytest.approx(1) and importances == sorted(importances, reverse=True) and len(importances) == 15
    trees = models.forest_tree_depths(spark, small).collect()
    assert [t.tree for t in trees] == list(range(100)) and {t.train_rows for t in trees} == {metrics["random_forest"].train_rows}
    assert all(t.nodes == 2 * t.leaves - 1 and t.depth + 1 <= t.leaves <= min(2 ** t.depth, t.train_rows) for t in trees)
    balance = models.balance_log_fraud_models(spark, small).collect()
    assert {r.model for r in balance} == set(metrics) and all(r.test_auc > 0.7 for r in balance)
    shapes = {r.preset: r for r in models.random_forest_fit(spark, small).collect()}
    assert shapes["warehouse"].total_nodes == sum(t.nodes for t in trees) and shapes["balance_log"].deepest_tree <= 10


def test_fits_take_about_the_rows_they_may(spark, small, tmp_path):
    few = models.train_warehouse(spark, small, output_dir=str(tmp_path), num_trees=2, fit_rows=300)
    assert few.table(spark, "split").where("split = 'train'").count() > 1000
    assert sum(t.numNodes for t in few.rf.trees) < 2 * 2 * 400


def test_load_steps(spark, small):
    clean = {r.transaction_index: r for r in ingest.ingest_raw_transactions(spark, small).collect()}
    con = duck(small)
    active = dict(con.execute("select account_id, network from accounts where account_status = 'active'").fetchall())
    devices = loading.generate_devices(spark, small).collect()
    owned = Counter(d.customer_id for d in devices)
    assert set(owned) == {c for c, in con.execute("select customer_id from customers").fetchall()} and set(owned.values()) <= {1, 2}
    for r in loading.assign_accounts(spark, small).collect():
        network, drawn = clean[r.transaction_index].network, {active[r.sender_account_id], active[r.receiver_account_id]}
        assert drawn == {network} or network not in active.values()  # a row without a known network draws from all accounts
        assert r.sender_account_id != r.receiver_account_id or Counter(active.values())[network] < 2
    known = {d.device_id for d in devices}
    assert all(r.device_id in known for r in loading.assign_devices(spark, small).collect())
    agents = {a for a, in con.execute("select agent_id from agents").fetchall()}
    for r in loading.assign_agents(spark, small).collect():
        assert r.agent_id in agents if clean[r.transaction_index].channel == "agent" else r.agent_id is None
    built = loading.build_transactions(spark, small).toPandas()
    labels = loading.build_fraud_labels(spark, small).toPandas()
    assert sorted(built.transaction_id) == sorted(labels.transaction_id) == sorted(clean)
    assert labels.is_fraud.sum() == sum(r.is_fraud for r in clean.values())
    merged = loading.upsert_fraud_labels(spark, small).toPandas()
    assert merged.transaction_id.is_unique and len(merged) >= con.execute("select count(*) from fraud_labels").fetchone()[0]


def test_generated_rows(spark, small):
    made = loading.generate_labelled_transactions(spark, small, n=1234)
    assert made.count() == 1234 and loading.generate_labelled_transactions(spark, small).count() == duck(small).execute(
        "select count(*) from raw_transactions").fetchone()[0]
    times = loading.randomize_created_at(spark, small).agg(F.min("created_at"), F.max("created_at")).collect()[0]
    assert times[0].year == times[1].year == 2024


def test_feature_drift(spark, sf001, frame):
    got = {r.feature: r for r in batches.feature_drift_report(spark, sf001).collect()}
    con = duck(sf001)
    con.execute("create or replace view transactions as select * from new_transactions")
    con.execute("create or replace view fraud_labels as select transaction_id, false as is_fraud, 'none' as fraud_type from new_transactions")
    new = con.execute(reports.MODEL_FRAME_SQL).df()
    assert len(got) == 13
    for name, r in got.items():
        a, b = frame[name].dropna(), new[name].dropna()
        assert (r.old_rows, r.new_rows, r.old_nulls, r.new_nulls) == (len(a), len(b), len(frame) - len(a), len(new) - len(b))
        shares = [x.value_counts(normalize=True) for x in (a, b)]
        apart = shares[0].sub(shares[1], fill_value=0).sort_index()
        numeric = name in ("amount", "hour", "day_of_week", "month", "kyc_level", "sim_swap_count", "location_risk")
        assert r.distance == pytest.approx(apart.cumsum().abs().max() if numeric else apart.abs().sum() / 2, abs=1e-12)


def test_drift_without_new_rows(spark, sf001):
    old = frames.model_frame(frames.Warehouse.read(spark, sf001))
    got = batches.batches.feature_drift(old, old.limit(0)).collect()
    assert len(got) == 13 and all(r.distance is None and r.new_rows == 0 for r in got)


def test_profile_rows(spark, odd):
    got = {(r.table_name, r.column_name): r for r in ingest.profile_rows(spark, odd).collect()}
    con = duck(odd)
    for name in ("customers", "fraud_labels", "new_transactions"):
        columns = [c[0] for c in con.execute(f"describe {name}").fetchall()]
        rows = con.execute(f"select * from {name} order by {', '.join(f'{c} asc nulls first' for c in columns)} limit 2").fetchall()
        for i, c in enumerate(columns):
            r = got[name, c]
            total, nulls = con.execute(f"select count(*), count(*) - count({c}) from {name}").fetchone()
            values = [str(x[i]).lower() if isinstance(x[i], bool) else None if x[i] is None else str(x[i]) for x in rows]
            assert (r.position, r.row_count, r.null_count, r.first_values) == (i + 1, total, nulls, values)


def test_deliveries_in_any_column_order(spark, tmp_path):
    names = schemas.BALANCE_LOG.names
    row = ["7", "PAYMENT", " 12.50", 'C,1 "x"', "1", "2", "", "3", "4", "0", "0"]
    other = names[::-1]
    bad = [["x", *row[1:]], row[:-1], [*row, "1"], [*row[:2], "1e3", *row[3:]], names]
    for file, order, lines in (("a.csv", names, [row, row, *bad]), ("b.csv", other, [row[::-1]])):
        with open(tmp_path / file, "w", newline="") as out:
            csv.writer(out, lineterminator="\n").writerows([order, *lines])
    rows, damaged = deliveries.read_deliveries(spark, str(tmp_path), schemas.BALANCE_LOG)
    assert [tuple(r) for r in rows.collect()] == [(7, "PAYMENT", 12.5, 'C,1 "x"', 1.0, 2.0, None, 3.0, 4.0, 0, 0)] * 3
    assert Counter(r.reason for r in damaged.collect()) == {"wrong number of fields": 2, "step malformed": 2, "amount malformed": 1}
    assert ",".join(names) in {r.line for r in damaged.collect()}
    (tmp_path / "c.csv").write_text("step,type\n1,PAYMENT\n")
    with pytest.raises(ValueError, match="c.csv"):
        deliveries.read_deliveries(spark, str(tmp_path), schemas.BALANCE_LOG)
