"""Resampling daily member candles into weekly, monthly, quarterly and
yearly price bars.

One resampler serves every period.  Bars are grouped by
``(ISIN_code, company_name, industry, period_start)``, where period_start is
the first day of the ISO week (Monday), month, quarter or year, so equal
week or month numbers of different years stay apart.  The aggregation is a
hash aggregate with partial (map-side) aggregation: open and close are
``min_by``/``max_by`` over the candle time, high/low are max/min, and the
average close is an exact decimal mean, which does not depend on row order.

Two compatibility modes serve reports that were built differently:
``open_close="newest_first"`` takes open from the period's latest candle and
close from its earliest (as when candles are read newest first), and
``merged_weekly_bars`` groups by week number alone, merging years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.calendar import period_start as period_start_of
from candela.functions.rounding import exact_mean_r2, r2, safe_div

BAR_KEYS = ["ISIN_code", "company_name", "industry"]

# period -> (column prefix, period-number column, function giving the number)
PERIODS = {
    "week": ("weekly", "week_of_year", F.weekofyear),
    "month": ("monthly", "month", F.month),
    "quarter": ("quarterly", "quarter", F.quarter),
    "year": ("yearly", "year", F.year),
}

# Moving-average column names of the published tables; the monthly one keeps
# its established name although it averages three bars.
SMA_NAMES = {"week": "sma_3_week", "month": "sma_2_month"}


def _open_close(open_close: str) -> tuple[Column, Column]:
    ts = F.col("timestamp")
    if open_close == "chronological":
        return F.min_by("open", ts), F.max_by("close", ts)
    if open_close == "newest_first":
        return F.max_by("open", ts), F.min_by("close", ts)
    raise ValueError(f"open_close must be 'chronological' or 'newest_first', not {open_close!r}")


def _bar_aggregates(prefix: str, open_close: str) -> list[Column]:
    first_open, last_close = _open_close(open_close)
    return [
        first_open.alias(f"{prefix}_open"),
        F.max("high").alias(f"{prefix}_high"),
        F.min("low").alias(f"{prefix}_low"),
        last_close.alias(f"{prefix}_close"),
        exact_mean_r2("close").alias(f"{prefix}_avg_price"),
    ]


def _range_and_return(df: DataFrame, prefix: str) -> DataFrame:
    o, h, lo, c = (F.col(f"{prefix}_{x}") for x in ("open", "high", "low", "close"))
    return df.withColumn(f"{prefix}_price_range", r2(h - lo)).withColumn(
        f"{prefix}_return", r2(safe_div(c - o, o) * 100)
    )


def period_bars(
    enriched: DataFrame,
    period: str,
    open_close: str = "chronological",
    sma_length: int | None = 3,
) -> DataFrame:
    """Bars of one period per company, with range, return and optional SMA.

    Column order: the three keys, the period number, the five bar values,
    range, return, the moving average (week and month only) and period_start
    last; quarterly bars put period_start right after the quarter number and
    yearly bars omit it.
    """
    prefix, number_col, number_fn = PERIODS[period]
    keyed = enriched.select(
        *BAR_KEYS,
        period_start_of("timestamp", period).alias("period_start"),
        "timestamp",
        "open",
        "high",
        "low",
        "close",
    )
    bars = keyed.groupBy(*BAR_KEYS, "period_start").agg(*_bar_aggregates(prefix, open_close))
    bars = _range_and_return(bars, prefix).withColumn(
        number_col, number_fn("period_start").cast("int")
    )
    values = [
        f"{prefix}_{x}"
        for x in ("open", "high", "low", "close", "avg_price", "price_range", "return")
    ]
    if sma_length and period in SMA_NAMES:
        w = Window.partitionBy("ISIN_code").orderBy("period_start").rowsBetween(-(sma_length - 1), 0)
        bars = bars.withColumn(SMA_NAMES[period], r2(F.avg(f"{prefix}_close").over(w)))
        return bars.select(*BAR_KEYS, number_col, *values, SMA_NAMES[period], "period_start")
    if period == "quarter":
        return bars.select(*BAR_KEYS, number_col, "period_start", *values)
    if period == "year":
        return bars.select(*BAR_KEYS, number_col, *values)
    return bars.select(*BAR_KEYS, number_col, *values, "period_start")


def weekly_bars(enriched: DataFrame, open_close: str = "chronological") -> DataFrame:
    return period_bars(enriched, "week", open_close)


def volume_weighted_weekly_bars(enriched: DataFrame) -> DataFrame:
    """Weekly bars with their volume and the average price weighted by it, next to the plain mean of closes.

    The weighted mean is exact: it is computed in whole cents of decimals.  Candles
    without a close or a volume above 0 take no part in it.
    """
    close, volume = F.col("close").try_cast("decimal(18,4)"), F.col("volume").try_cast("decimal(18,2)")
    traded = F.col("close").isNotNull() & (F.col("volume") > 0)
    value, weight = F.sum(F.when(traded, close * volume)), F.sum(F.when(traded, volume))
    volumes = enriched.groupBy(*BAR_KEYS, period_start_of("timestamp", "week").alias("period_start")).agg(
        F.sum("volume").alias("weekly_volume"), value.alias("value"), weight.alias("weight")
    )
    keys = [*BAR_KEYS, "period_start"]
    plain = weekly_bars(enriched)
    same = [plain[k].eqNullSafe(volumes[k]) for k in keys]
    cents = F.expr("try_divide(200 * value + weight, 1) div nullif(2 * weight, 0)")
    return plain.join(volumes, same).select(
        *[plain[k] for k in [*BAR_KEYS, "week_of_year"]],
        *[f"weekly_{x}" for x in ("open", "high", "low", "close", "volume", "avg_price")],
        (cents / 100).cast("double").alias("weekly_vwap"),
        plain["period_start"],
    )


def monthly_bars(enriched: DataFrame, open_close: str = "chronological") -> DataFrame:
    return period_bars(enriched, "month", open_close)


def quarterly_bars(enriched: DataFrame) -> DataFrame:
    return period_bars(enriched, "quarter", sma_length=None)


def yearly_bars(enriched: DataFrame) -> DataFrame:
    return period_bars(enriched, "year", sma_length=None)


def merged_weekly_bars(enriched: DataFrame, sma_length: int = 3) -> DataFrame:
    """Weekly bars keyed by ISO week number alone, merging equal week numbers
    of different years (2024-12-30 falls in week 1).  The SMA runs over each
    ISIN's bars ordered by week number."""
    keyed = enriched.select(
        *BAR_KEYS,
        F.weekofyear(F.to_date("timestamp")).cast("int").alias("week_of_year"),
        "timestamp",
        "open",
        "high",
        "low",
        "close",
    )
    bars = keyed.groupBy(*BAR_KEYS, "week_of_year").agg(*_bar_aggregates("weekly", "chronological"))
    bars = _range_and_return(bars, "weekly")
    w = Window.partitionBy("ISIN_code").orderBy("week_of_year").rowsBetween(-(sma_length - 1), 0)
    return bars.withColumn("sma_3_week", r2(F.avg("weekly_close").over(w))).select(
        *BAR_KEYS,
        "week_of_year",
        "weekly_open",
        "weekly_high",
        "weekly_low",
        "weekly_close",
        "weekly_avg_price",
        "weekly_price_range",
        "weekly_return",
        "sma_3_week",
    )


def sort_for_report(bars: DataFrame) -> DataFrame:
    """Order bars by company name, then period start, for exported reports."""
    return bars.orderBy("company_name", "period_start")


def monthly_return_matrix(monthly: DataFrame) -> DataFrame:
    """One row per (ISIN, company, year) with the twelve monthly returns m01..m12.

    A conditional aggregation (a pivot with fixed columns) in one hash
    aggregate; a missing month or a NULL return gives NULL.
    """
    year = F.year("period_start").cast("int").alias("year")
    months = [
        F.max(F.when(F.col("month") == m, F.col("monthly_return"))).alias(f"m{m:02d}")
        for m in range(1, 13)
    ]
    return monthly.groupBy("ISIN_code", "company_name", year).agg(*months)
