"""Recursive (path-dependent) indicators: EMA, MACD, Wilder RSI and ATR.

Each value depends on the previous output, which no window frame can
express, so each instrument's series is processed by one Arrow-batched
pandas task (``groupBy(instrument_key).applyInPandas``).  A series has one
row per trading day, so a task holds at most the trading calendar of one
instrument, however many instruments the data holds; the per-row work is a
short numpy loop.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SERIES_KEY = "instrument_key"


def ema(values: np.ndarray, alpha: float) -> np.ndarray:
    """EMA seeded by the first non-NaN value; NaN inputs repeat the previous value."""
    out = np.full(len(values), np.nan)
    prev = np.nan
    for i, x in enumerate(values):
        if not np.isnan(x):
            prev = x if np.isnan(prev) else alpha * x + (1.0 - alpha) * prev
        out[i] = prev
    return out


def wilder_rsi(close: np.ndarray, length: int = 14) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(avg_gain, avg_loss, rsi) with plain-mean seeding on row length+1."""
    n = len(close)
    ag = np.full(n, np.nan)
    al = np.full(n, np.nan)
    rsi = np.full(n, np.nan)
    if n <= length:
        return ag, al, rsi
    change = np.zeros(n)
    change[1:] = close[1:] - close[:-1]
    change[np.isnan(change)] = 0.0
    gain = np.maximum(change, 0.0)
    loss = np.maximum(-change, 0.0)
    g = float(gain[1 : length + 1].mean())
    lo = float(loss[1 : length + 1].mean())
    gains, losses = [g], [lo]
    # Plain floats: several times faster here than single array elements.
    for up, down in zip(gain[length + 1 :].tolist(), loss[length + 1 :].tolist()):
        g = ((length - 1) * g + up) / length
        lo = ((length - 1) * lo + down) / length
        gains.append(g)
        losses.append(lo)
    ag[length:], al[length:] = gains, losses
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi[length:] = np.where(al[length:] == 0, 100.0, 100.0 - 100.0 / (1.0 + ag[length:] / al[length:]))
    return ag, al, rsi


def true_range(high: np.ndarray, low: np.ndarray, close: np.ndarray) -> np.ndarray:
    """high-low on the first row, then the max of the three Wilder ranges; NaN if an operand is."""
    tr = high - low
    if len(tr) > 1:
        pc = close[:-1]
        h, lo = high[1:], low[1:]
        stacked = np.vstack([h - lo, np.abs(h - pc), np.abs(lo - pc)])
        later = stacked.max(axis=0)
        later[np.isnan(stacked).any(axis=0)] = np.nan
        tr[1:] = later
    return tr


def wilder_atr(tr: np.ndarray, length: int = 14) -> np.ndarray:
    """ATR over the valid true ranges; NaN true ranges repeat the previous ATR."""
    out = np.full(len(tr), np.nan)
    seen: list[float] = []
    atr = np.nan
    for i, x in enumerate(tr):
        if not np.isnan(x):
            if len(seen) < length:
                seen.append(x)
                if len(seen) == length:
                    atr = float(np.mean(seen))
            else:
                atr = ((length - 1) * atr + x) / length
        out[i] = atr
    return out


def _sorted(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values("timestamp", kind="stable").reset_index(drop=True)


def _floats(pdf: pd.DataFrame, col: str) -> np.ndarray:
    return pdf[col].astype("float64").to_numpy()


def _per_series(df: DataFrame, cols: list[str], fn, schema: str) -> DataFrame:
    return df.select(SERIES_KEY, "timestamp", *cols).groupBy(SERIES_KEY).applyInPandas(fn, schema)


def ema_close(enriched: DataFrame, length: int = 20) -> DataFrame:
    alpha = 2.0 / (length + 1)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        pdf["ema_20"] = ema(_floats(pdf, "close"), alpha)
        return pdf[[SERIES_KEY, "timestamp", "close", "ema_20"]]

    return _per_series(
        enriched, ["close"], run, "instrument_key string, timestamp timestamp_ntz, close double, ema_20 double"
    )


def macd(enriched: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        c = _floats(pdf, "close")
        line = ema(c, 2.0 / (fast + 1)) - ema(c, 2.0 / (slow + 1))
        sig = ema(line, 2.0 / (signal + 1))
        pdf["macd"], pdf["signal"], pdf["histogram"] = line, sig, line - sig
        return pdf[[SERIES_KEY, "timestamp", "macd", "signal", "histogram"]]

    return _per_series(
        enriched,
        ["close"],
        run,
        "instrument_key string, timestamp timestamp_ntz, macd double, signal double, histogram double",
    )


def wilder_rsi_table(enriched: DataFrame, length: int = 14) -> DataFrame:
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        pdf["avg_gain"], pdf["avg_loss"], pdf["rsi"] = wilder_rsi(_floats(pdf, "close"), length)
        return pdf[[SERIES_KEY, "timestamp", "avg_gain", "avg_loss", "rsi"]]

    return _per_series(
        enriched,
        ["close"],
        run,
        "instrument_key string, timestamp timestamp_ntz, avg_gain double, avg_loss double, rsi double",
    )


def average_true_range(enriched: DataFrame, length: int = 14) -> DataFrame:
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        tr = true_range(_floats(pdf, "high"), _floats(pdf, "low"), _floats(pdf, "close"))
        pdf["true_range"], pdf["atr_14"] = tr, wilder_atr(tr, length)
        return pdf[[SERIES_KEY, "timestamp", "true_range", "atr_14"]]

    return _per_series(
        enriched,
        ["high", "low", "close"],
        run,
        "instrument_key string, timestamp timestamp_ntz, true_range double, atr_14 double",
    )
