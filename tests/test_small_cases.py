"""Small hand-computed cases for the semantic traps."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from txnrisk.functions.calendar import day_of_week
from txnrisk.functions.rounding import rounded_ratio
from txnrisk.operators import features, reports, stats
from txnrisk.operators.order_stats import cumulative_counts, quantiles_from_counts


def test_sunday_is_zero(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 7, 12),), (datetime(2024, 1, 13, 1),)], "ts timestamp_ntz")
    assert [r[0] for r in df.select(day_of_week("ts")).collect()] == [0, 6]


def test_codes_sort_by_code_point(spark):
    df = spark.createDataFrame([("app",), ("app",), ("agent",), ("USSD",), (None,)], "channel string")
    codes = features.codes_as_dict(features.fit_label_codes(df, ["channel"]))
    assert codes == {"channel": {"USSD": 0, "agent": 1, "app": 2}}


def test_exact_half_rounds_away_from_zero(spark):
    df = spark.createDataFrame([(201, 20000), (1, 32), (-1, 32), (0, 0)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d", 2, 100)).collect()]
    assert got == [1.01, 3.13, -3.13, None]


def test_interpolated_quantile_and_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "amount double")
    assert features.interpolated_quantile(df, "amount", 0.95) == pytest.approx(8.95)
    assert features.interpolated_quantile(df, "amount", 0.5) == pytest.approx(2.5)


def test_exact_quantiles_match_sorting(spark):
    import random
    rnd = random.Random(7)
    rows = [(g, rnd.choice([rnd.randint(0, 50), 7])) for g in (0, 1) for _ in range(700 + 300 * g)]
    df = spark.createDataFrame(rows, "g int, v long")
    ranks = [(0, 0), (0, 350), (0, 699), (1, 500), (1, 500), (1, 999)]
    counts = df.groupBy("g", "v").agg(F.count("v").alias("n"))
    got = {(g, k): v for g, k, v in quantiles_from_counts(counts, ["g"], "v", "n", ranks, buckets=8)}
    for (g, k), v in got.items():
        assert v == sorted(x for gg, x in rows if gg == g)[k]
    assert len(got) == 5
    cc = cumulative_counts(df, ["g"], "v", buckets=8).collect()
    for r in cc:
        vals = [x for gg, x in rows if gg == r.g]
        assert r.n == vals.count(r.v) and r.n_below == sum(1 for x in vals if x < r.v)


def test_welch_tail_and_interval(spark):
    p = stats.welch_from_moments(spark, 6, 1.0, 1.0, 6, 0.0, 1.0)
    assert p["df"] == pytest.approx(10.0)
    # t = 2.228138852 with df 10 is the two-sided 5% point
    from txnrisk.functions.distributions import t_quantile, t_two_sided_p
    assert t_two_sided_p(spark, 2.228138852, 10) == pytest.approx(0.05, abs=1e-9)
    assert t_quantile(spark, 0.975, 10) == pytest.approx(2.228138852, abs=1e-8)


def sums_of(spark, rows):
    """Sums per group as the rollup has them, of (group, amount) rows."""
    df = spark.createDataFrame(rows, "g string, amount double").withColumn("c", F.round(F.col("amount") * 100).cast("decimal(19,0)"))
    return df.groupBy("g").agg(F.count("c").alias("total_transactions"), F.sum("c").alias("amount_cents"),
                               F.sum(F.col("c") * F.col("c")).alias("amount_squares"))


def test_welch_needs_two_rows_per_group(spark):
    sums = sums_of(spark, [("true", 1.0), ("false", 2.0), ("false", 3.0)]).withColumn("is_fraud", F.col("g").cast("boolean"))
    r = stats.welch_t_test(sums).collect()[0]
    assert r.n_fraud == 1 and r.t_statistic is None and r.p_value is None


def test_chi_square_yates(spark):
    r = stats.chi_square_from_cells(spark, [(0, False, 30), (0, True, 5), (1, False, 15), (1, True, 10)])
    assert r["statistic"] == pytest.approx(3.862857, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.049366, abs=1e-6)
    assert r["df"] == 1
    r = stats.chi_square_from_cells(spark, [(0, False, 10), (0, True, 0), (1, False, 0), (1, True, 10)])
    assert r["statistic"] == pytest.approx(16.2)
    r = stats.chi_square_from_cells(spark, [(0, False, 10), (0, True, 3)])
    assert r["df"] == 0 and r["statistic"] is None


def test_contingency_keeps_empty_cells(spark):
    df = spark.createDataFrame([(1, True, 2), (0, False, 1)], "is_peak_hour int, is_fraud boolean, count long")
    got = {(r.is_peak_hour, r.is_fraud): r["count"] for r in reports.contingency_from_counts(df).collect()}
    assert got == {(0, False): 1, (0, True): 0, (1, False): 0, (1, True): 2}


def test_anova_tail(spark):
    from txnrisk.functions.distributions import f_upper
    assert f_upper(spark, 4.102821015, 2, 10) == pytest.approx(0.05, abs=1e-9)
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 2.0), ("b", 4.0), ("b", 6.0)]
    r = stats.one_way_anova(sums_of(spark, rows), "g").collect()[0]
    # group means 2 and 4, grand mean 3: SSB = 6, SSW = 2 + 8 = 10
    assert (r.ss_between, r.ss_within, r.df_between, r.df_within) == (6.0, 10.0, 1, 4)
    assert r.f_statistic == pytest.approx(2.4)


def test_province_without_fraud(spark):
    df = spark.createDataFrame([("X", 1, 0, None), ("Y", 1, 1, 300)],
                               "province string, total_transactions long, fraud_cases long, fraud_cents long")
    got = {r.province: r for r in reports.province_rates(df).collect()}
    assert got["X"].fraud_rate == 0.0 and got["X"].avg_fraud_amount is None
    assert got["Y"].avg_fraud_amount == 3.0
