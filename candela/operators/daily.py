"""Per-instrument daily series: the daily summary, RSI and the textbook
indicators computed over each instrument's own trading days.

A series is one ``instrument_key`` ordered by ``timestamp``; missing days
are not filled, so every frame counts rows (``rowsBetween``), except the
52-week range, which is calendar based.  All windows of one query share the
same partitioning and ordering, so Spark plans a single shuffle and sort for
them.  A series is bounded by the trading calendar (one row per day), so
window partitions stay small however many instruments the data holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.calendar import unix_day
from candela.functions.rounding import r2, safe_div


def series_window(key: str = "instrument_key") -> Window:
    return Window.partitionBy(key).orderBy("timestamp")


def _rows(n_back: int, n_fwd: int = 0, key: str = "instrument_key") -> Window:
    return series_window(key).rowsBetween(n_back, n_fwd)


def _prev(c: str, key: str = "instrument_key") -> Column:
    return F.lag(c).over(series_window(key))


DAILY_METRICS = [
    "average_price",
    "daily_return",
    "price_change",
    "price_range",
    "last_close",
    "delta_close",
    "sma_3",
]


def daily_summary(enriched: DataFrame, key: str = "instrument_key", range_to: str = "close") -> DataFrame:
    """Member candles plus seven daily metrics (19 columns).

    average_price = r2((o+h+l+c)/4); daily_return = r2((c-o)/o*100), NULL for
    a zero open; price_change = r2(c-o); price_range = r2(h-c) (high minus
    close, as the published daily table defines it; ``range_to="low"`` gives the
    textbook high minus low); last_close = r2(previous close); delta_close =
    r2(close - last_close); sma_3 = r2(mean of the non-null closes of this
    and the two previous rows).  ``key`` names the series column; each
    (key, timestamp) must be unique.
    """
    if range_to not in ("close", "low"):
        raise ValueError(f"range_to must be 'close' or 'low', not {range_to!r}")
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    last_close = r2(_prev("close", key))
    return enriched.select(
        *enriched.columns,
        r2((o + h + l + c) / 4).alias("average_price"),
        r2(safe_div(c - o, o) * 100).alias("daily_return"),
        r2(c - o).alias("price_change"),
        r2(h - (c if range_to == "close" else l)).alias("price_range"),
        last_close.alias("last_close"),
        r2(c - last_close).alias("delta_close"),
        r2(F.avg(c).over(_rows(-2, key=key))).alias("sma_3"),
    )


INDICATOR_DROPPED = ["instrument_key", "symbol", "open_interest", "last_close"]

ENRICHED_COLUMNS = [
    "ISIN_code", "instrument_key", "company_name", "industry", "symbol", "timestamp",
    "open", "high", "low", "close", "volume", "open_interest",
]
DAILY_SUMMARY_COLUMNS = ENRICHED_COLUMNS + DAILY_METRICS
DAILY_INDICATOR_COLUMNS = [c for c in DAILY_SUMMARY_COLUMNS if c not in INDICATOR_DROPPED] + ["rsi"]


def with_simple_rsi(summary: DataFrame, length: int = 14) -> DataFrame:
    """Add ``rsi`` from simple means of gains and losses over ``length`` rows.

    gain = delta_close if > 0 else 0; loss = -delta_close if < 0 else 0; a
    NULL delta (first row) counts as 0.  rsi = r2(100 - 100/(1 + G/L)) is
    NULL when L is 0 (also after gains alone) and 0 when G is 0 < L.
    """
    d = F.col("delta_close")
    gain = F.when(d > 0, d).otherwise(F.lit(0.0))
    loss = F.when(d < 0, -d).otherwise(F.lit(0.0))
    frame = _rows(-(length - 1))
    g = F.avg(gain).over(frame)
    lo = F.avg(loss).over(frame)
    rsi = r2(100 - safe_div(F.lit(100.0), 1 + safe_div(g, lo)))
    return summary.withColumn("rsi", rsi)


def daily_indicators(enriched: DataFrame, length: int = 14) -> DataFrame:
    """Daily summary with the simple-mean RSI, minus four identity columns.

    The RSI window reuses the summary's partitioning and order, so the whole
    table costs one shuffle.
    """
    return with_simple_rsi(daily_summary(enriched), length).drop(*INDICATOR_DROPPED)


def close_to_close_returns(enriched: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """prev_close and unrounded return_pct = (close/prev_close - 1) * 100.

    ``extra`` carries further enriched columns (such as industry) along.
    """
    prev = _prev("close")
    return enriched.select(
        "instrument_key",
        "ISIN_code",
        "timestamp",
        *(extra or []),
        "close",
        prev.alias("prev_close"),
        ((safe_div(F.col("close"), prev) - 1) * 100).alias("return_pct"),
    )


def log_return_expr(close: Column, prev_close: Column) -> Column:
    """ln(close/prev_close), NULL unless both are positive."""
    return F.when((close > 0) & (prev_close > 0), F.ln(close / prev_close))


def log_returns(enriched: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """ln(close / previous close) per instrument and day."""
    return enriched.select(
        "instrument_key",
        "timestamp",
        *(extra or []),
        log_return_expr(F.col("close"), _prev("close")).alias("log_return"),
    )


def return_volatility(length: int) -> Column:
    """Sample standard deviation of the last ``length`` log returns, once all are there."""
    frame = _rows(-(length - 1))
    return F.when(F.count("log_return").over(frame) == length, F.stddev_samp("log_return").over(frame))


def rolling_volatility(returns: DataFrame, length: int = 20, periods_per_year: int = 252) -> DataFrame:
    """Sample standard deviation of ``length`` complete log returns, and annualised."""
    vol = return_volatility(length)
    return returns.select(
        "instrument_key",
        "timestamp",
        vol.alias("vol_20"),
        (vol * math.sqrt(periods_per_year)).alias("vol_20_annual"),
    )


def bollinger_bands(enriched: DataFrame, length: int = 20, width: float = 2.0) -> DataFrame:
    """Mean +/- ``width`` population standard deviations of ``length`` closes."""
    frame = _rows(-(length - 1))
    full = F.count("close").over(frame) == length
    middle = F.when(full, F.avg("close").over(frame))
    sd = F.when(full, F.stddev_pop("close").over(frame))
    return (
        enriched.select("instrument_key", "timestamp", "close", middle.alias("middle"), sd.alias("_sd"))
        .withColumn("upper", F.col("middle") + width * F.col("_sd"))
        .withColumn("lower", F.col("middle") - width * F.col("_sd"))
        .withColumn(
            "percent_b",
            safe_div(F.col("close") - F.col("lower"), F.col("upper") - F.col("lower")),
        )
        .select("instrument_key", "timestamp", "close", "middle", "upper", "lower", "percent_b")
    )


def sma_crossover_signals(enriched: DataFrame, fast: int = 50, slow: int = 200) -> DataFrame:
    """Rows where the fast average of the close crosses the slow one."""
    def full_sma(n: int) -> Column:
        frame = _rows(-(n - 1))
        return F.when(F.count("close").over(frame) == n, F.avg("close").over(frame))

    s = enriched.select("instrument_key", "timestamp", full_sma(fast).alias("sma_50"), full_sma(slow).alias("sma_200"))
    w = series_window()
    pf, ps = F.lag("sma_50").over(w), F.lag("sma_200").over(w)
    f, sl = F.col("sma_50"), F.col("sma_200")
    signal = (
        F.when((pf <= ps) & (f > sl), F.lit("golden"))
        .when((pf >= ps) & (f < sl), F.lit("death"))
    )
    return s.withColumn("signal", signal).where(F.col("signal").isNotNull())


def drawdown_from_peak(enriched: DataFrame) -> DataFrame:
    """Running peak close and percentage drawdown from it (never positive)."""
    peak = F.max("close").over(series_window().rowsBetween(Window.unboundedPreceding, 0))
    return enriched.select(
        "instrument_key",
        "timestamp",
        "close",
        peak.alias("peak"),
    ).withColumn("drawdown_pct", (safe_div(F.col("close"), F.col("peak")) - 1) * 100)


def max_drawdown(drawdowns: DataFrame) -> DataFrame:
    """Deepest drawdown per instrument with its peak and trough dates.

    The trough is the earliest row reaching the minimum drawdown; the peak is
    the latest row on or before it whose close equals its running peak.  The
    whole-series windows reuse the drawdown's partitioning by instrument, so
    the final aggregation needs no further shuffle.
    """
    whole = Window.partitionBy("instrument_key")
    dd = F.col("drawdown_pct")
    staged = drawdowns.withColumn("_min_dd", F.min(dd).over(whole)).withColumn(
        "_trough_ts", F.min(F.when(dd == F.col("_min_dd"), F.col("timestamp"))).over(whole)
    )
    at_peak = (F.col("close") == F.col("peak")) & (F.col("timestamp") <= F.col("_trough_ts"))
    return (
        staged.where(F.col("_min_dd").isNotNull())
        .groupBy("instrument_key")
        .agg(
            F.min("_min_dd").alias("max_drawdown_pct"),
            F.max(F.when(at_peak, F.col("timestamp"))).alias("_peak_ts"),
            F.min("_trough_ts").alias("_trough_ts"),
        )
        .select(
            "instrument_key",
            "max_drawdown_pct",
            F.to_date("_peak_ts").alias("peak_date"),
            F.to_date("_trough_ts").alias("trough_date"),
        )
    )


def high_low_52_week(enriched: DataFrame, days: int = 365) -> DataFrame:
    """Trailing calendar-window high/low and new-high / new-low flags.

    The window holds the rows dated after d - ``days`` up to d, a range frame
    over the day number.
    """
    w = Window.partitionBy("instrument_key").orderBy(unix_day("timestamp"))
    win = w.rangeBetween(-(days - 1), 0)
    earlier = w.rangeBetween(-(days - 1), -1)
    hi52 = F.max("high").over(win)
    lo52 = F.min("low").over(win)
    n_earlier = F.count(F.lit(1)).over(earlier)
    prev_hi = F.max("high").over(earlier)
    prev_lo = F.min("low").over(earlier)
    h, lo = F.col("high"), F.col("low")
    new_high = (n_earlier > 0) & (h == hi52) & (prev_hi.isNull() | (h > prev_hi))
    new_low = (n_earlier > 0) & (lo == lo52) & (prev_lo.isNull() | (lo < prev_lo))
    return enriched.select(
        "instrument_key",
        "timestamp",
        hi52.alias("high_52w"),
        lo52.alias("low_52w"),
        F.coalesce(new_high, F.lit(False)).alias("new_high"),
        F.coalesce(new_low, F.lit(False)).alias("new_low"),
    )


def volume_spike_days(enriched: DataFrame, lookback: int = 20, factor: float = 3.0) -> DataFrame:
    """Rows whose volume exceeds ``factor`` x the mean of the ``lookback`` previous rows."""
    frame = _rows(-lookback, -1)
    avg = F.when(F.count("volume").over(frame) == lookback, F.avg("volume").over(frame))
    return (
        enriched.select("instrument_key", "timestamp", "volume", avg.alias("avg_20"))
        .where(F.col("volume") > factor * F.col("avg_20"))
        .withColumn("ratio", safe_div(F.col("volume"), F.col("avg_20")))
    )


def gap_days(enriched: DataFrame, threshold_pct: float = 2.0) -> DataFrame:
    """Rows whose open is at least ``threshold_pct`` away from the previous close."""
    prev = _prev("close")
    gap = (safe_div(F.col("open"), prev) - 1) * 100
    return (
        enriched.select("instrument_key", "timestamp", prev.alias("prev_close"), "open", gap.alias("gap_pct"))
        .where(F.abs("gap_pct") >= threshold_pct)
        .withColumn("direction", F.when(F.col("gap_pct") > 0, F.lit("up")).otherwise(F.lit("down")))
    )


def rsi_divergence_days(indicators: DataFrame, length: int = 20) -> DataFrame:
    """Days where price and the RSI disagree at a ``length``-row extreme.

    'bearish': the close equals the highest close of the full ``length``-row
    window while the RSI is below the highest RSI of that window; 'bullish':
    the close equals the lowest close while the RSI is above the lowest RSI.
    Series are keyed by ISIN_code, as the daily indicators are.
    """
    frame = _rows(-(length - 1), key="ISIN_code")
    full = F.count("close").over(frame) == length
    hi_c, lo_c = F.max("close").over(frame), F.min("close").over(frame)
    hi_r, lo_r = F.max("rsi").over(frame), F.min("rsi").over(frame)
    c, r = F.col("close"), F.col("rsi")
    signal = (
        F.when(full & (c == hi_c) & (r < hi_r), F.lit("bearish"))
        .when(full & (c == lo_c) & (r > lo_r), F.lit("bullish"))
    )
    return (
        indicators.select("ISIN_code", "company_name", "timestamp", "close", "rsi", signal.alias("signal"))
        .where(F.col("signal").isNotNull())
    )
