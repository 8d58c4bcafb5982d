"""Keyed random draws.

Every random choice in the library is a pure function of a seed, a tag that
names the draw and the row's key columns.  The value of a row therefore does
not depend on partitioning, task retries or execution order, which keeps
jobs reproducible when executors are lost and stages are recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform(seed: int, tag: str, *keys: Column | str) -> Column:
    """A uniform draw in [0, 1) keyed on ``keys``: 53 high bits of xxhash64."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def uniform_int(u: Column, low: int, high: int) -> Column:
    """Map a uniform draw to an integer in [low, high], both ends included."""
    return (F.lit(low) + F.floor(u * F.lit(high - low + 1))).cast("long")


def weighted_choice(u: Column, choices: Sequence[tuple[object, float]]) -> Column:
    """Pick a value by comparing ``u`` with the normalised cumulative weights."""
    total = float(sum(w for _, w in choices))
    expr = None
    acc = 0.0
    for i, (value, weight) in enumerate(choices):
        acc += weight / total
        if i == len(choices) - 1:
            expr = F.lit(value) if expr is None else expr.otherwise(F.lit(value))
        elif expr is None:
            expr = F.when(u < F.lit(acc), F.lit(value))
        else:
            expr = expr.when(u < F.lit(acc), F.lit(value))
    return expr


def exponential(u: Column, mean: float) -> Column:
    """Inverse-CDF draw of an exponential variable with the given mean."""
    return -F.lit(mean) * F.log(F.lit(1.0) - u)
