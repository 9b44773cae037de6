"""Exact rounding of means.

``avg`` over integers returns a double and over decimals rounds to a fixed
scale first, so rounding its result can round twice. The mean rounded half
away from zero to one decimal is computed from the exact integer sum ``s``
and count ``n`` instead::

    sign(s) * floor((20 * |s| + n) / (2 * n)) / 10

which equals ``round_half_away(10 * s / n) / 10`` with no intermediate
rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(total: Column, count: Column) -> Column:
    """Mean ``total / count`` rounded half away from zero to one decimal.

    ``total`` and ``count`` are integer sums; NULL when ``count`` is 0.
    """
    s = total.cast("bigint")
    n = count.cast("bigint")
    numerator = F.abs(s) * 20 + n
    denominator = F.when(n > 0, n * 2)
    # Exact floor division of non-negative longs: the remainder is taken off
    # first, so the final division is exact.
    tenths = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("bigint")
    return F.when(n > 0, (F.signum(s) * tenths).cast("double") / 10)


def mean_score_columns(score: Column) -> tuple[Column, Column]:
    """Aggregates feeding :func:`rounded_mean`: integer sum and count of non-NULL values."""
    return (F.sum(score.cast("bigint")), F.count(score))
