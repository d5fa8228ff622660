"""Recursive indicators against straightforward per-row plain-Python loops."""

import math
from datetime import datetime, timedelta

import pytest

from candela.operators import recursive


def ref_ema(closes, alpha):
    out, prev = [], None
    for c in closes:
        if c is not None:
            prev = c if prev is None else alpha * c + (1 - alpha) * prev
        out.append(prev)
    return out


def ref_wilder(closes, n=14):
    ag = al = None
    out = []
    gains, losses = [], []
    for i, c in enumerate(closes):
        if i == 0:
            out.append((None, None, None))
            continue
        p = closes[i - 1]
        ch = 0.0 if c is None or p is None else c - p
        g, lo = max(ch, 0.0), max(-ch, 0.0)
        if i < n:
            gains.append(g), losses.append(lo)
            out.append((None, None, None))
            continue
        if i == n:
            gains.append(g), losses.append(lo)
            ag, al = sum(gains) / n, sum(losses) / n
        else:
            ag, al = ((n - 1) * ag + g) / n, ((n - 1) * al + lo) / n
        out.append((ag, al, 100.0 if al == 0 else 100 - 100 / (1 + ag / al)))
    return out


def ref_atr(highs, lows, closes, n=14):
    trs, atrs, valid, atr = [], [], [], None
    for i in range(len(highs)):
        h, lo = highs[i], lows[i]
        if i == 0:
            tr = None if h is None or lo is None else h - lo
        else:
            pc = closes[i - 1]
            tr = None if None in (h, lo, pc) else max(h - lo, abs(h - pc), abs(lo - pc))
        if tr is not None:
            valid.append(tr)
            if len(valid) == n:
                atr = sum(valid) / n
            elif len(valid) > n:
                atr = ((n - 1) * atr + tr) / n
        trs.append(tr)
        atrs.append(atr)
    return trs, atrs


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None
    return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.fixture(scope="module")
def series(spark):
    start = datetime(2024, 1, 1)
    rows = []
    # Two instruments; the second starts with nulls and has gaps of nulls.
    for k, key in enumerate(["NSE_EQ|A", "NSE_EQ|B"]):
        for i in range(60):
            c = 100 + ((i * 7 + k * 3) % 11) - 5 + i * 0.1
            if key.endswith("B") and i in (0, 1, 17, 18, 40):
                c = None
            h = None if c is None else c + 1.5
            lo = None if c is None else c - 2.0
            rows.append((key, start + timedelta(days=i), h, lo, c))
    df = spark.createDataFrame(rows, "instrument_key string, timestamp timestamp_ntz, high double, low double, close double")
    return df, rows


def _by_key(rows):
    out = {}
    for key, ts, h, lo, c in rows:
        out.setdefault(key, []).append((ts, h, lo, c))
    return out


def test_ema_and_macd(series):
    df, rows = series
    got = {(r.instrument_key, r.timestamp): r.ema_20 for r in recursive.ema_close(df, 20).collect()}
    macd = {(r.instrument_key, r.timestamp): r for r in recursive.macd(df).collect()}
    for key, pts in _by_key(rows).items():
        closes = [p[3] for p in pts]
        want = ref_ema(closes, 2 / 21)
        line = [None if a is None else a - b for a, b in zip(ref_ema(closes, 2 / 13), ref_ema(closes, 2 / 27))]
        sig = ref_ema(line, 2 / 10)
        for (ts, *_), w, m, s in zip(pts, want, line, sig):
            assert _close(got[(key, ts)], w)
            assert _close(macd[(key, ts)].macd, m)
            assert _close(macd[(key, ts)].signal, s)


def test_wilder_rsi(series):
    df, rows = series
    got = {(r.instrument_key, r.timestamp): r for r in recursive.wilder_rsi_table(df).collect()}
    for key, pts in _by_key(rows).items():
        for (ts, *_), (ag, al, rsi) in zip(pts, ref_wilder([p[3] for p in pts])):
            r = got[(key, ts)]
            assert _close(r.avg_gain, ag) and _close(r.avg_loss, al) and _close(r.rsi, rsi)


def test_average_true_range(series):
    df, rows = series
    got = {(r.instrument_key, r.timestamp): r for r in recursive.average_true_range(df).collect()}
    for key, pts in _by_key(rows).items():
        trs, atrs = ref_atr([p[1] for p in pts], [p[2] for p in pts], [p[3] for p in pts])
        for (ts, *_), tr, atr in zip(pts, trs, atrs):
            assert _close(got[(key, ts)].true_range, tr) and _close(got[(key, ts)].atr_14, atr)
