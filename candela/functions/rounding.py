"""Rounding and safe arithmetic used by every metric.

Metrics are rounded half-up to two decimals on doubles (Spark's ``round``),
and every division goes through ``try_divide`` so that a zero divisor gives
NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal type used to average prices before rounding; wide enough for
# prices with up to 8 decimals and sums over very long histories.
PRICE_DECIMAL = "decimal(28,8)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(x: str | Column) -> Column:
    """Round a double half-up to 2 decimals; NULL stays NULL."""
    return F.round(_col(x), 2)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or either side is NULL."""
    return F.try_divide(_col(num), _col(den))


def exact_mean_r2(x: str | Column) -> Column:
    """Aggregate: mean of the non-null values as an exact decimal, half-up to 2 places.

    Averaging decimals makes the result independent of row order, which a
    double sum is not; the rounded value is returned as DOUBLE.  Values too
    large for a price take no part.
    """
    return F.round(F.avg(_col(x).try_cast(PRICE_DECIMAL)), 2).cast("double")
