"""As-of prices, total returns, futures, weighted bars and SQL indicators.  Hand-written rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from candela import jobs
from candela.operators import as_of, recursive, service_sql, total_return
from candela.plans import sql_indicators
from candela.sources import feed
from tests.frames import assert_same_rows, duckdb_result

CASES = [
    ("market_price_at_delivery", service_sql.MARKET_PRICE_AT_DELIVERY_SQL, ["batch_id", "received_at"]),
    ("total_return_history", service_sql.TOTAL_RETURN_HISTORY_SQL, ["instrument_key", "timestamp"]),
    ("futures_basis", service_sql.FUTURES_BASIS_SQL, ["instrument_key", "timestamp"]),
    ("volume_weighted_weekly_bars", service_sql.VOLUME_WEIGHTED_WEEKLY_BARS_SQL, ["ISIN_code", "company_name", "industry", "period_start"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_root, folder, name, sql, key):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(getattr(jobs, name)(spark, path), duckdb_result(sql, path), tol=1e-8, sort_cols=key)


def test_price_known_at_delivery_ignores_later_arrivals(spark):
    at = lambda hour, minute: dt.datetime(2024, 1, 2, hour, minute)
    row = lambda batch, minute, close, received, key="M": (batch, key, "1minute", f"2024-01-02T09:{minute}:00+05:30", "1", "1", "1", close, "1", "0", received)
    rows = [
        row(1, "15", "1", at(4, 0)), row(1, "16", "2", at(4, 0)), row(2, "16", "2.5", at(4, 0)),
        row(3, "16", "3", at(6, 30)), row(4, "15", "9", at(6, 40)), row(5, "17", "-", at(6, 50)),
        row(6, "20", "7", at(3, 59), key="other"), row(7, "20", "7", at(4, 1), key="other"), row(7, "21", "7", at(4, 1), key="other"),
    ]
    found = {r.batch_id: r.market_close for r in as_of.price_at_delivery(spark.createDataFrame(rows, feed.FEED_SCHEMA), "M").collect()}
    assert found == {1: 2.5, 2: 2.5, 3: 3.0, 4: 3.0, 5: 3.0, 6: None, 7: 2.5}


def test_dividends_splits_and_cancelled_notices(spark):
    day = lambda d: dt.date(2024, 1, d)
    candles = [("NSE_EQ|A", "A", dt.datetime(2024, 1, d), close) for d, close in ((2, 100.0), (3, 110.0), (8, 110.0), (9, 121.0))]
    notices = [
        (1, "A ", day(5), "dividend", None, 20.0, "announced", dt.datetime(2023, 12, 1)),
        (2, "A", day(5), "dividend", None, 22.0, "revised", dt.datetime(2023, 12, 2)),
        (3, "A", day(9), "split", 2.0, None, "announced", dt.datetime(2023, 12, 1)),
        (4, "A", day(3), "dividend", None, 5.0, "announced", dt.datetime(2023, 12, 1)),
        (5, "A", day(3), "dividend", None, 5.0, "cancelled", dt.datetime(2023, 12, 1)),
        (6, "A", day(2), "special dividend", None, 9.0, "announced", dt.datetime(2023, 12, 1)),
    ]
    found = total_return.total_return_history(
        spark.createDataFrame(candles, "instrument_key string, ISIN_code string, timestamp timestamp_ntz, close double"),
        spark.createDataFrame(notices, "notice_id long, isin_code string, ex_date date, action string, ratio double, amount double, status string, announced_at timestamp"),
    )
    rows = found.orderBy("timestamp").collect()
    assert [r.traded_close for r in rows] == [200.0, 220.0, 220.0, 121.0]
    assert [r.dividend for r in rows] == [0.0, 0.0, 11.0, 0.0]
    assert [r.level for r in rows] == pytest.approx([1000, 1100, 1210, 1331])


def test_sql_indicators_equal_the_dataframe_ones(spark, sf_small):
    candles = jobs.member_candles(spark, sf_small).cache()
    screen = {r.instrument_key: r for r in sql_indicators.stock_screen(spark, candles).collect()}
    assert len(screen) == candles.select("instrument_key").distinct().count()
    for length in (7, 14):
        strength = recursive.wilder_rsi_table(candles, length).groupBy("instrument_key").agg(F.max_by("rsi", "timestamp").alias("rsi"))
        for r in strength.collect():
            assert screen[r.instrument_key][f"rsi_{length}"] == pytest.approx(r.rsi)
    closes = candles.groupBy("instrument_key").agg(F.sort_array(F.collect_list(F.struct("timestamp", "close"))).alias("c")).collect()
    for r in closes:
        for length in (20, 50):
            last = [c.close for c in r.c[-length:]]
            mean = sum(last) / length if len(last) == length and None not in last else None
            assert screen[r.instrument_key][f"sma_{length}"] == (pytest.approx(mean) if mean is not None else None)
    assert {r.trend for r in screen.values()} <= {"up", "down", "mixed", None}
    one = "SELECT count(*), count(value) FROM sma(TABLE(global_temp.member_candles) PARTITION BY (instrument_key) ORDER BY (timestamp), 1)"
    assert spark.sql(one).first()[0] == candles.count()
