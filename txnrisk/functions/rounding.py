"""Exact rounding of ratios and money.

Rates and means are computed from integer counts and integer cents and
rounded half away from zero with integer arithmetic, so a value that is
exactly halfway (such as 1.005) is rounded the same way on every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(num: Column | str, den: Column | str, scale: int = 2, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places.

    ``num`` and ``den`` are integer columns; ``den`` is positive.  The result
    is a double, or null when ``den`` is 0 or null.
    """
    n = _col(num).cast("long") * F.lit(int(factor) * 10 ** scale)
    d = _col(den).cast("long")
    a = F.abs(n) * 2 + d
    b = d * 2
    q = F.round((a - F.pmod(a, b)) / b)
    out = F.signum(n) * q / F.lit(float(10 ** scale))
    return F.when(d > 0, out)


def cents(amount: Column | str) -> Column:
    """Money as a whole number of cents (a decimal(18,2) amount times 100)."""
    return (_col(amount).cast("decimal(20,2)") * F.lit(100)).cast("long")


def round_half_away(x: Column | str, scale: int = 2) -> Column:
    """Round a double half away from zero, working on its shortest decimal form."""
    return F.round(_col(x).cast("double"), scale)


def rounded_ratio_value(num: int | None, den: int | None, scale: int = 2, factor: int = 1) -> float | None:
    """``rounded_ratio`` for Python integers, on the driver."""
    if num is None or not den:
        return None
    n = int(num) * int(factor) * 10 ** scale
    q = (2 * abs(n) + int(den)) // (2 * int(den))
    return (q if n >= 0 else -q) / 10 ** scale
