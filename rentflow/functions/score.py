"""Scoring expressions shared by the composite indexes.

``band`` maps a value onto 0-100 between a low and a high anchor; ``inv`` is
its mirror image for measures where lower is better.  ``wavg`` is a weighted
mean over the inputs that are not NULL, rescaling the weights, and NULL when
every input is NULL.  All are plain column arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(x: Column, lo: float, hi: float) -> Column:
    """``(x - lo) / (hi - lo) * 100`` clamped to 0..100; NULL stays NULL."""
    raw = (x - F.lit(lo)) / F.lit(hi - lo) * F.lit(100.0)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.when(raw < 0, F.lit(0.0)).when(raw > 100, F.lit(100.0)).otherwise(raw))


def inv(x: Column, lo: float, hi: float) -> Column:
    """``100 - band(x, lo, hi)``: full marks at or below ``lo``."""
    return F.lit(100.0) - band(x, lo, hi)


def safe_div(num: Column, den: Column) -> Column:
    """Division that is NULL when the divisor is 0 or NULL, as a double."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def wavg(terms: Sequence[tuple[Column, float]]) -> Column:
    """Weighted mean over the non-NULL terms, NULL when all are NULL."""
    num = None
    den = None
    for value, weight in terms:
        n = F.coalesce(value * F.lit(weight), F.lit(0.0))
        d = F.when(value.isNotNull(), F.lit(weight)).otherwise(F.lit(0.0))
        num = n if num is None else num + n
        den = d if den is None else den + d
    return F.when(den > 0, F.try_divide(num, den))


def weighted_sum_zero_nulls(terms: Sequence[tuple[Column, float]]) -> Column:
    """Weighted sum in which a NULL term counts as 0 and weights are not rescaled."""
    total = None
    for value, weight in terms:
        t = F.coalesce(value, F.lit(0.0)) * F.lit(weight)
        total = t if total is None else total + t
    return total


def null_count(values: Sequence[Column]) -> Column:
    total = None
    for v in values:
        t = F.when(v.isNull(), F.lit(1)).otherwise(F.lit(0))
        total = t if total is None else total + t
    return total.cast("int")
