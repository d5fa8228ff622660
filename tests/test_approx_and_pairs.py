"""Approximate and pairwise queries against exact brute-force computations."""

import math

import numpy as np
import pandas as pd

from candela import jobs
from candela.operators import daily
from tests.frames import duckdb_result
from candela.operators.daily_sql import CLOSE_TO_CLOSE_RETURNS_SQL, LOG_RETURNS_SQL
from candela.operators.universe_sql import ENRICHED_HISTORY_SQL
from candela.sources.feed_sql import CAST_FEED_CANDLES_SQL, DAY_CANDLES_SQL


def test_approx_distinct_within_tolerance(spark, sf_mid):
    got = jobs.approx_distinct_instruments_daily(spark, sf_mid).toPandas()
    exact = duckdb_result(
        f"SELECT interval, CAST(timestamp AS DATE) AS day, count(DISTINCT instrument_key) AS n "
        f"FROM ({CAST_FEED_CANDLES_SQL}) t WHERE timestamp IS NOT NULL GROUP BY ALL",
        sf_mid,
    )
    got["day"] = pd.to_datetime(got["day"])
    exact["day"] = pd.to_datetime(exact["day"])
    m = got.merge(exact, on=["interval", "day"], how="outer")
    assert len(m) == len(got) == len(exact)
    err = (m["approx_instruments"] - m["n"]).abs() / m["n"]
    assert (err <= 0.10).all() and (err <= 0.05).mean() >= 0.95


def _rank_ok(values, q, p, slack):
    s = np.sort(np.asarray(values))
    n = len(s)
    lo = np.searchsorted(s, p, "left") + 1
    hi = np.searchsorted(s, p, "right")
    target = q * n
    return p in set(s) and (lo - slack - 1 <= target <= hi + slack + 1)


def test_approx_quantiles_and_median(spark, sf_mid):
    q = jobs.approx_return_quantiles_by_industry(spark, sf_mid).toPandas()
    rets = duckdb_result(
        f"SELECT e.industry, r.return_pct FROM ({CLOSE_TO_CLOSE_RETURNS_SQL}) r JOIN ({ENRICHED_HISTORY_SQL}) e "
        f"USING (instrument_key, timestamp) WHERE r.return_pct IS NOT NULL",
        sf_mid,
    )
    for _, row in q.iterrows():
        vals = rets.loc[rets["industry"].isna() if row["industry"] is None else rets["industry"] == row["industry"], "return_pct"]
        assert len(vals) == row["n"]
        assert row["p25"] <= row["p50"] <= row["p75"]
        for prob, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert _rank_ok(vals, prob, row[col], 0.01 * len(vals))
    med = jobs.approx_median_volume_by_instrument(spark, sf_mid).toPandas()
    vols = duckdb_result(f"SELECT instrument_key, volume FROM ({DAY_CANDLES_SQL}) d WHERE volume IS NOT NULL", sf_mid)
    assert set(med["instrument_key"]) == set(vols["instrument_key"])
    for _, row in med.iterrows():
        v = np.sort(vols.loc[vols["instrument_key"] == row["instrument_key"], "volume"].to_numpy())
        n = len(v)
        ranks = np.nonzero(v == row["median_volume"])[0] + 1
        assert n == row["n"] and len(ranks) and np.min(np.abs(ranks - (n + 1) / 2)) <= 0.01 * n + 1


def test_heavy_instruments(spark, sf_mid):
    got = jobs.approx_heavy_instruments(spark, sf_mid).toPandas()
    counts = duckdb_result("SELECT instrument_key, count(*) AS n FROM candle_feed GROUP BY 1", sf_mid)
    total = counts["n"].sum()
    heavy = set(counts.loc[counts["n"] >= 0.02 * total, "instrument_key"])
    light = set(counts.loc[counts["n"] < 0.01 * total, "instrument_key"])
    keys = set(got["instrument_key"])
    assert heavy <= keys and not (keys & light)
    m = got.merge(counts, on="instrument_key")
    assert ((m["est_rows"] >= m["n"]) & (m["est_rows"] <= m["n"] + 0.005 * total)).all()
