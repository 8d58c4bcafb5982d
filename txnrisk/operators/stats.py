"""Hypothesis tests as one distributed aggregation plus arithmetic on its few rows.

Each test reduces the data to sufficient statistics (counts, means and
variances per group, or contingency cells) in a single grouped
aggregation with map-side partial combining; only those rows reach the
driver, where the test statistic and its tail probability are computed.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.functions.distributions import chi2_upper, f_upper, t_quantile, t_two_sided_p

ALPHA = 0.05

WELCH_SCHEMA = T.StructType([
    T.StructField("n_fraud", T.LongType()), T.StructField("n_legit", T.LongType()),
    T.StructField("mean_fraud", T.DoubleType()), T.StructField("mean_legit", T.DoubleType()),
    T.StructField("t_statistic", T.DoubleType()), T.StructField("df", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("ci_low", T.DoubleType()),
    T.StructField("ci_high", T.DoubleType()), T.StructField("reject_h0", T.BooleanType())])

CHI2_SCHEMA = T.StructType([
    T.StructField("statistic", T.DoubleType()), T.StructField("df", T.IntegerType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("reject_h0", T.BooleanType())])

ANOVA_SCHEMA = T.StructType([
    T.StructField("df_between", T.LongType()), T.StructField("df_within", T.LongType()),
    T.StructField("ss_between", T.DoubleType()), T.StructField("ss_within", T.DoubleType()),
    T.StructField("ms_between", T.DoubleType()), T.StructField("ms_within", T.DoubleType()),
    T.StructField("f_statistic", T.DoubleType()), T.StructField("p_value", T.DoubleType()),
    T.StructField("reject_h0", T.BooleanType())])


def _reject(p):
    return None if p is None else bool(p < ALPHA)


def welch_from_moments(spark, n1, m1, v1, n0, m0, v0) -> dict:
    """Welch's unequal-variance t-test from group counts, means and sample variances."""
    out = dict(n_fraud=int(n1 or 0), n_legit=int(n0 or 0), mean_fraud=m1, mean_legit=m0,
               t_statistic=None, df=None, p_value=None, ci_low=None, ci_high=None, reject_h0=None)
    if not n1 or not n0 or n1 < 2 or n0 < 2 or v1 is None or v0 is None:
        return out
    a, b = v1 / n1, v0 / n0
    if a + b <= 0:
        return out
    se = math.sqrt(a + b)
    t = (m1 - m0) / se
    df = (a + b) ** 2 / (a * a / (n1 - 1) + b * b / (n0 - 1))
    p = t_two_sided_p(spark, t, df)
    q = t_quantile(spark, 0.975, df)
    out.update(t_statistic=t, df=df, p_value=p, ci_low=(m1 - m0) - q * se,
               ci_high=(m1 - m0) + q * se, reject_h0=_reject(p))
    return out


def chi_square_from_cells(spark, cells: list[tuple[object, object, int]]) -> dict:
    """Pearson's chi-square test of independence, Yates-corrected on a 2x2 table."""
    rows = sorted({r for r, _, _ in cells}, key=repr)
    cols = sorted({c for _, c, _ in cells}, key=repr)
    obs = {(r, c): n for r, c, n in cells}
    total = sum(obs.values())
    df = (len(rows) - 1) * (len(cols) - 1)
    if df <= 0 or total == 0:
        return dict(statistic=None, df=df if df >= 0 else 0, p_value=None, reject_h0=None)
    rt = {r: sum(obs.get((r, c), 0) for c in cols) for r in rows}
    ct = {c: sum(obs.get((r, c), 0) for r in rows) for c in cols}
    yates = len(rows) == 2 and len(cols) == 2
    stat = 0.0
    for r in rows:
        for c in cols:
            e = rt[r] * ct[c] / total
            if e == 0:
                continue
            d = abs(obs.get((r, c), 0) - e)
            if yates:
                d -= min(0.5, d)
            stat += d * d / e
    p = chi2_upper(spark, stat, df)
    return dict(statistic=stat, df=df, p_value=p, reject_h0=_reject(p))


def chi_square_test(contingency: DataFrame, row: str = "is_peak_hour", col: str = "is_fraud",
                    count: str = "count") -> DataFrame:
    cells = [(r[row], r[col], int(r[count])) for r in contingency.collect()]
    spark = contingency.sparkSession
    return spark.createDataFrame([chi_square_from_cells(spark, cells)], CHI2_SCHEMA)


def anova_from_groups(spark, groups: list[tuple[int, float, float]]) -> dict:
    """One-way ANOVA from (n_i, mean_i, population variance_i) per group."""
    k = len(groups)
    n = sum(g[0] for g in groups)
    out = dict(df_between=k - 1 if k else None, df_within=n - k if k else None, ss_between=None,
               ss_within=None, ms_between=None, ms_within=None, f_statistic=None, p_value=None,
               reject_h0=None)
    if k == 0:
        return out
    grand = sum(g[0] * g[1] for g in groups) / n
    ssb = sum(g[0] * (g[1] - grand) ** 2 for g in groups)
    ssw = sum(g[0] * g[2] for g in groups)
    d1, d2 = k - 1, n - k
    out.update(ss_between=ssb, ss_within=ssw,
               ms_between=ssb / d1 if d1 > 0 else None, ms_within=ssw / d2 if d2 > 0 else None)
    if k < 2 or d2 < 1 or ssw == 0:
        return out
    f = (ssb / d1) / (ssw / d2)
    p = f_upper(spark, f, d1, d2)
    out.update(f_statistic=f, p_value=p, reject_h0=_reject(p))
    return out


def _moments(sums: DataFrame, group: str) -> dict:
    """Per group: count, mean and summed squared deviations, exact until the last division.

    ``sums`` has ``total_transactions``, ``amount_cents`` and
    ``amount_squares`` (of cents) for each group or part of one.
    """
    rows = sums.groupBy(group).agg(F.sum("total_transactions").alias("n"), F.sum("amount_cents").alias("s"),
                                   F.sum("amount_squares").alias("q")).collect()  # a row for each group
    return {r[group]: (r.n, float(Fraction(int(r.s), 100 * r.n)), float(Fraction(int(r.q) * r.n - int(r.s) ** 2, 10_000 * r.n)))
            for r in rows}


def welch_t_test(sums: DataFrame, group: str = "is_fraud") -> DataFrame:
    """Two-sided Welch t-test of the amount between group true and false, from their sums."""
    spark, moments = sums.sparkSession, _moments(sums, group)
    sides = []
    for side in (True, False):
        n, mean, ss = moments.get(side, (0, None, None))
        sides += [n, mean, ss / (n - 1) if n > 1 else None]
    return spark.createDataFrame([welch_from_moments(spark, *sides)], WELCH_SCHEMA)


def one_way_anova(sums: DataFrame, group: str = "fraud_type") -> DataFrame:
    """Mean amount across the levels of ``group``, from their sums; null is no level."""
    spark, moments = sums.sparkSession, _moments(sums.where(F.col(group).isNotNull()), group)
    return spark.createDataFrame([anova_from_groups(spark, [(n, mean, ss / n) for n, mean, ss in moments.values()])], ANOVA_SCHEMA)
