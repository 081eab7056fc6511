"""Exact rounded means.

``ROUND(AVG(x), 2)`` over whole numbers must round the exact mean half away
from zero.  Spark's ``avg`` of a decimal keeps four decimals and would round
twice (1/201 would give 0.01 instead of 0.00), so the hundredths are computed
with integer arithmetic: the whole part of |sum| / n, then from the remainder r
the hundredths floor((200 * r + n) / (2 * n)), sign restored.  Every step is
exact decimal arithmetic, evaluated inside the aggregate's final projection (no
UDF); only the remainder is scaled, so sums near the largest decimal still work.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from dinestar.functions.text import _col


def rounded_mean(c: Column | str) -> Column:
    """Aggregate: exact mean of a ``decimal(38,0)`` column rounded half away
    from zero to two decimals, as ``decimal(38,2)``; NULL when no value."""
    c = _col(c)
    total = F.sum(c)
    n = F.count(c)
    count = F.greatest(n, F.lit(1)).cast("decimal(19,0)")
    # Divided in two steps, as a quotient keeps 32 digits before the point.
    unit = F.lit(10 ** 15).cast("decimal(16,0)")
    size = F.abs(total)
    high, low = _quotient(size, unit), size % unit
    rest = (high % count) * unit + low
    whole = _quotient(high, count) * unit + _quotient(rest, count)
    hundredths = _quotient((rest % count) * F.lit(200) + count, count * F.lit(2))
    mean = whole.cast("decimal(38,2)") + (hundredths / F.lit(100)).cast("decimal(38,2)")
    return F.when(n > 0, F.when(total < 0, -mean).otherwise(mean).cast("decimal(38,2)"))


def _quotient(a: Column, b: Column) -> Column:
    """``floor(a / b)`` of whole decimals, not rounded."""
    return ((a - a % b) / b).cast("decimal(38,0)")
