"""Tail probabilities and quantiles of the t, chi-square and F laws.

These are evaluated on the few numbers an aggregation returns, with the
Apache Commons Math library that ships inside every Spark distribution.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession


def _math(spark: SparkSession):
    return spark.sparkContext._jvm.org.apache.commons.math3


def _finite(x) -> bool:
    return x is not None and not (isinstance(x, float) and (math.isnan(x) or math.isinf(x)))


def t_two_sided_p(spark: SparkSession, t: float, df: float) -> float | None:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if not (_finite(t) and _finite(df)) or df <= 0:
        return None
    x = df / (df + t * t)
    return float(_math(spark).special.Beta.regularizedBeta(x, df / 2.0, 0.5))


def t_quantile(spark: SparkSession, p: float, df: float) -> float | None:
    if not _finite(df) or df <= 0:
        return None
    return float(_math(spark).distribution.TDistribution(float(df)).inverseCumulativeProbability(p))


def chi2_upper(spark: SparkSession, x: float, df: int) -> float | None:
    """P(X >= x) for the chi-square law with ``df`` degrees of freedom."""
    if not _finite(x) or df is None or df <= 0:
        return None
    return float(_math(spark).special.Gamma.regularizedGammaQ(df / 2.0, x / 2.0))


def f_upper(spark: SparkSession, f: float, d1: float, d2: float) -> float | None:
    """P(F >= f) for the F law with (d1, d2) degrees of freedom."""
    if not _finite(f) or d1 <= 0 or d2 <= 0:
        return None
    x = d2 / (d2 + d1 * f)
    return float(_math(spark).special.Beta.regularizedBeta(x, d2 / 2.0, d1 / 2.0))
