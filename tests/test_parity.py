"""Hand-checked series, and values of the published daily, weekly and RSI tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from candela.operators import bars, daily

SERIES_SCHEMA = (
    "ISIN_code string, instrument_key string, company_name string, industry string, symbol string, "
    "d string, open double, high double, low double, close double"
)


def _enriched(spark, rows):
    df = spark.createDataFrame(rows, SERIES_SCHEMA)
    return df.select(
        "ISIN_code", "instrument_key", "company_name", "industry", "symbol",
        F.col("d").cast("timestamp_ntz").alias("timestamp"), "open", "high", "low", "close",
        F.lit(1000.0).alias("volume"), F.lit(0.0).alias("open_interest"),
    )


def _series(spark, ohlc):
    # Made-up company; only the prices matter.
    return _enriched(spark, [("INQ1", "NSE_EQ|INQ1", "Alpha Ltd.", "Metals", "ALPHA", d, *p) for d, p in ohlc])


# Six trading days crossing a year boundary inside one ISO week, with a
# gain-only start and a flat day (made up for the test).
SIX = [
    ("2024-12-26", (100.0, 104.0, 99.0, 102.0)),
    ("2024-12-27", (102.0, 106.0, 101.0, 105.0)),
    ("2024-12-30", (104.0, 105.0, 100.0, 101.0)),
    ("2024-12-31", (101.0, 103.0, 98.0, 101.0)),
    ("2025-01-02", (100.0, 110.0, 100.0, 108.0)),
    ("2025-01-06", (108.0, 109.0, 103.0, 104.0)),
]

# average_price, daily_return, price_change, price_range, delta_close, sma_3, rsi
SIX_EXPECTED = [
    (101.25, 2.0, 2.0, 2.0, None, 102.0, None),
    (103.5, 2.94, 3.0, 1.0, 3.0, 103.5, None),
    (102.5, -2.88, -3.0, 4.0, -4.0, 102.67, 42.86),
    (100.75, 0.0, 0.0, 2.0, 0.0, 102.33, 42.86),
    (104.5, 8.0, 8.0, 2.0, 7.0, 103.33, 71.43),
    (106.0, -3.7, -4.0, 5.0, -4.0, 104.33, 55.56),
]


def test_six_row_daily_metrics_and_rsi(spark):
    out = daily.daily_indicators(_series(spark, SIX)).orderBy("timestamp").collect()
    got = [(r.average_price, r.daily_return, r.price_change, r.price_range, r.delta_close, r.sma_3, r.rsi) for r in out]
    assert got == SIX_EXPECTED


# period_start, open, high, low, close, avg_price, range, return, sma; newest-first
# open/close/return/sma in the second tuple.
WEEKS = [
    (date(2024, 12, 23), 100.0, 106.0, 99.0, 105.0, 103.5, 7.0, 5.0, 105.0, (102.0, 102.0, 0.0, 102.0)),
    (date(2024, 12, 30), 104.0, 110.0, 98.0, 108.0, 103.33, 12.0, 3.85, 106.5, (100.0, 101.0, 1.0, 101.5)),
    (date(2025, 1, 6), 108.0, 109.0, 103.0, 104.0, 104.0, 6.0, -3.7, 105.67, (108.0, 104.0, -3.7, 102.33)),
]
MONTHS = [
    (date(2024, 12, 1), 100.0, 106.0, 98.0, 101.0, 102.25, 8.0, 1.0, 101.0, (101.0, 102.0, 0.99, 102.0)),
    (date(2025, 1, 1), 100.0, 110.0, 100.0, 104.0, 106.0, 10.0, 4.0, 102.5, (108.0, 108.0, 0.0, 105.0)),
]


@pytest.mark.parametrize("period,expected,sma", [("week", WEEKS, "sma_3_week"), ("month", MONTHS, "sma_2_month")])
def test_six_row_bars_both_orders(spark, period, expected, sma):
    prefix = "weekly" if period == "week" else "monthly"
    enriched = _series(spark, SIX)
    chrono = bars.period_bars(enriched, period).orderBy("period_start").collect()
    newest = bars.period_bars(enriched, period, open_close="newest_first").orderBy("period_start").collect()
    for row, nrow, exp in zip(chrono, newest, expected):
        start, o, h, lo, c, avg, rng, ret, s, (no, nc, nret, ns) = exp
        assert row.period_start == start
        assert (row[f"{prefix}_open"], row[f"{prefix}_high"], row[f"{prefix}_low"], row[f"{prefix}_close"]) == (o, h, lo, c)
        assert (row[f"{prefix}_avg_price"], row[f"{prefix}_price_range"], row[f"{prefix}_return"], row[sma]) == (avg, rng, ret, s)
        assert (nrow[f"{prefix}_open"], nrow[f"{prefix}_close"], nrow[f"{prefix}_return"], nrow[sma]) == (no, nc, nret, ns)
    assert len(chrono) == len(expected)


def test_iso_week_one_spans_the_year_end(spark):
    merged = bars.merged_weekly_bars(_series(spark, SIX)).orderBy("week_of_year").collect()
    assert [r.week_of_year for r in merged] == [1, 2, 52]


def test_recorded_spot_values(spark):
    # Prices and metrics as published in the existing daily and weekly tables.
    rows = [
        ("2024-10-03", (3150.0, 3196.35, 3084.1, 3116.0)),
        ("2024-10-04", (3119.9, 3149.5, 3070.0, 3110.65)),
    ]
    out = daily.daily_summary(_series(spark, rows)).orderBy("timestamp").collect()
    first = out[0]
    assert (first.average_price, first.daily_return, first.price_change, first.price_range) == (3136.61, -1.08, -34.0, 80.35)
    week = bars.period_bars(_series(spark, rows), "week", open_close="newest_first").collect()[0]
    assert (week.weekly_open, week.weekly_close, week.weekly_avg_price, week.weekly_price_range, week.weekly_return) == (
        3119.9, 3116.0, 3113.33, 126.35, -0.13
    )
    tie = daily.daily_summary(_series(spark, [("2024-10-03", (1417.0, 1430.05, 1406.85, 1417.2))])).first()
    assert tie.average_price == 1417.77


def test_recorded_sma_and_rsi(spark):
    def closes(values):
        return _series(spark, [(f"2024-10-{i + 1:02d}", (c, c, c, c)) for i, c in enumerate(values)])

    out = daily.daily_indicators(closes([3116.0, 3110.65, 3018.0, 3160.7])).orderBy("timestamp").collect()
    assert [r.sma_3 for r in out] == [3116.0, 3113.33, 3081.55, 3096.45]
    assert [r.rsi for r in out] == [None, 0.0, 0.0, 59.29]
    out = daily.daily_indicators(closes([1175.7, 1178.4, 1145.7])).orderBy("timestamp").collect()
    assert [r.rsi for r in out] == [None, None, 7.63]
