"""The service flow, reconciliation, versions, backtest and forecast.  All answers in hand-written rows are made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from candela import jobs
from candela.operators import forecast, momentum, service_sql, sources_compared, versions
from candela.plans import service_run
from candela.sources import answers, feed
from candela.sources.tables import read_table
from tests.frames import assert_same_rows, duckdb_result

CASES = [
    ("candle_history", service_sql.CANDLE_HISTORY_SQL, ["instrument_key", "timestamp"]),
    ("service_etl_run", service_sql.SERVICE_ETL_RUN_SQL, ["instrument_key", "timestamp"]),
    ("plan_missing_requests", service_sql.PLAN_MISSING_REQUESTS_SQL, ["instrument_key", "from_date"]),
    ("feed_service_reconciliation", service_sql.FEED_SERVICE_RECONCILIATION_SQL, ["instrument_key", "timestamp"]),
    ("combined_day_candles", service_sql.COMBINED_DAY_CANDLES_SQL, ["instrument_key", "timestamp"]),
    ("candle_version_history", service_sql.CANDLE_VERSION_HISTORY_SQL, ["instrument_key", "interval", "timestamp", "version"]),
    ("momentum_backtest", service_sql.MOMENTUM_BACKTEST_SQL, ["month"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_root, folder, name, sql, key):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(getattr(jobs, name)(spark, path), duckdb_result(sql, path), sort_cols=key)


ANSWERS = "request_id long, instrument_key string, interval string, to_date string, from_date string, requested_at timestamp, http_status int, body string"


def _answer(request_id, key, first, last, *candles, status=200, interval="day"):
    body = json.dumps({"status": "success", "data": {"candles": [[f"{day}T00:00:00+05:30", *numbers] for day, *numbers in candles]}})
    return (request_id, key, interval, last, first, dt.datetime(2024, 1, 1, request_id), status, body)


def test_missing_ranges_between_overlapping_answers(spark):
    payloads = spark.createDataFrame(
        [
            _answer(1, "NSE_EQ|A", "2024-01-05", "2024-01-10"),
            _answer(2, "NSE_EQ|A", "2024-01-06", "2024-01-07"),
            _answer(3, "NSE_EQ|A", "2024-01-11", "2024-01-12"),
            _answer(4, "NSE_EQ|A", "2024-01-15", "2024-01-15"),
            _answer(5, "NSE_EQ|B", "2024-01-01", "2024-01-20", status=500),
            _answer(6, "NSE_EQ|C", "2024-01-01", "2024-01-20"),
            _answer(7, "NSE_EQ|B", "2023-02-30", "2025-01-20"),
        ],
        ANSWERS,
    )
    universe = spark.createDataFrame([("NSE_EQ|A",), ("NSE_EQ|A",), ("NSE_EQ|B",), ("NSE_EQ|C",)], "instrument_key string")
    found = answers.missing_requests(universe, payloads).orderBy("instrument_key", "from_date").collect()
    assert [(r.instrument_key[-1], r.from_date[-2:], r.to_date[-2:]) for r in found] == [
        ("A", "01", "04"), ("A", "13", "14"), ("A", "16", "20"), ("B", "01", "20"),
    ]
    assert found[0].request_path == "NSE_EQ%7CA/day/2024-01-04/2024-01-01"
    assert answers.missing_requests(universe, payloads.limit(0)).count() == 0


def test_reconciliation_judges_only_covered_days(spark):
    landed = [(1, "NSE_EQ|A", "day", f"2024-01-{d:02d}T00:00:00+05:30", *["5"] * 6, dt.datetime(2024, 2, 1)) for d in (2, 3, 4, 9)]
    payloads = [
        _answer(1, "NSE_EQ|A", "2024-01-01", "2024-01-08", ("2024-01-02", *[5] * 6)),
        _answer(2, "NSE_EQ|A", "2024-01-03", "2024-01-03", ("2024-01-03", 5, 6, 5, None, 5, 5), ("2024-01-01", *[1] * 6)),
        _answer(3, "NSE_EQ|A", "2024-01-01", "2024-01-31", status=429),
    ]
    found = sources_compared.feed_service_reconciliation(spark.createDataFrame(landed, feed.FEED_SCHEMA), spark.createDataFrame(payloads, ANSWERS))
    assert [(r.timestamp.day, r.finding, r.fields) for r in found.orderBy("timestamp").collect()] == [
        (1, "missing_in_feed", None), (3, "different", "high,close"), (4, "missing_in_service", None),
    ]


def test_versions_give_the_candles_of_any_instant(spark, sf_small):
    raw = read_table(spark, sf_small, "candle_feed")
    table = versions.candle_version_history(raw).cache()
    bounds = raw.selectExpr("percentile_approx(received_at, array(0.0, 0.1, 0.35, 0.6, 1.0))").first()[0]
    for instant in bounds:
        then = feed.current_candles(raw.where(F.col("received_at") <= F.lit(instant))).select(*versions.CANDLE, *feed.NUMBER_FIELDS)
        known = versions.candles_as_of(table, instant)
        assert known.exceptAll(then).isEmpty() and then.exceptAll(known).isEmpty()


def test_feed_folders_make_no_difference(spark, sf_small, tmp_path):
    raw = read_table(spark, sf_small, "candle_feed")
    for name, part in (("candle_feed.parquet", "batch_id % 3 = 0"), ("one", "batch_id % 3 = 1"), ("two", "batch_id % 3 = 2")):
        raw.where(part).write.parquet(str(tmp_path / name))
    read_table(spark, sf_small, "candle_payloads").write.parquet(str(tmp_path / "candle_payloads.parquet"))
    split = jobs.combined_day_candles(spark, str(tmp_path), feed_folders=f"{tmp_path / 'one'},{tmp_path / 'two'}")
    whole = jobs.combined_day_candles(spark, sf_small)
    assert split.exceptAll(whole).isEmpty() and whole.exceptAll(split).isEmpty()


def test_later_prices_leave_earlier_months_alone(spark, sf_mid):
    candles = jobs.member_candles(spark, sf_mid).cache()
    changed = candles.withColumn("close", F.when(F.col("timestamp") < "2023-07-01", F.col("close")).otherwise(F.col("close") * F.dayofyear("timestamp")))
    before = lambda df: [tuple(r) for r in momentum.momentum_backtest(df).where("month < '2023-07-01'").orderBy("month").collect()]
    assert before(candles) == before(changed)
    assert momentum.momentum_backtest(candles.limit(0)).count() == 0


def test_forecast_beats_the_mean_on_later_days(spark, sf_mid, tmp_path):
    rows = jobs.volatility_forecast(spark, sf_mid, location=str(tmp_path))
    assert rows.where("forecast_vol IS NULL OR isnan(forecast_vol) OR forecast_vol < 0 OR past_vol IS NULL OR timestamp < '2024-01-01'").isEmpty()
    errors = spark.read.parquet(str(tmp_path / "volatility" / "errors")).first()
    assert errors.instruments >= 10 and errors.forecast_error <= 0.8 * errors.constant_error
    assert os.path.isdir(tmp_path / "volatility" / "model")


def test_forecast_ignores_later_candles_and_carries_on_without_history(spark, sf_mid):
    candles = jobs.member_candles(spark, sf_mid).cache()
    start = dt.date(2024, 1, 1)
    model = forecast.fit_volatility_model(forecast.volatility_features(candles), start)
    on_day = lambda df: {
        r.instrument_key: r.forecast_vol for r in model.forecast(forecast.volatility_features(df)).where("to_date(timestamp) = '2024-03-01'").collect()
    }
    assert on_day(candles) == on_day(candles.where("timestamp < '2024-03-02'"))
    late = forecast.volatility_features(candles.where("timestamp >= '2024-01-01'"))
    carried = forecast.fit_volatility_model(late, start).forecast(late)
    assert carried.count() > 0 and carried.where("forecast_vol != past_vol").isEmpty()


def test_live_run_asks_once_and_keeps_failures(spark, tmp_path):
    instruments = spark.createDataFrame([("NSE_EQ|INA",), ("NSE_EQ|INB",), ("NSE_EQ|INC",)], "instrument_key string")
    members = spark.createDataFrame([(f"Firm {c}", "Tea", c, "EQ", f"IN{c}") for c in "ABC"], "company_name string, industry string, symbol string, series string, ISIN_code string")
    calls = spark.sparkContext.accumulator(0)

    def transport(request):
        calls.add(1)
        assert request["request_path"].endswith("/day/2024-01-31/2024-01-02")
        if request["instrument_key"].endswith("B"):
            return 429, "slow down", None
        return 200, _answer(1, "", "", "", ("2024-01-01", *[1] * 6), ("2024-01-02", *[2] * 6), ("2024-01-03", *[3] * 6))[-1], None

    settings = service_run.RunSettings("2024-01-02", "2024-01-31", members=2)
    for _ in range(2):
        run = service_run.run_service_flow(spark, instruments, members, service_run.live_answers(transport), str(tmp_path), settings)
    assert calls.value == 4
    assert [(r.instrument_key, r.timestamp.day) for r in run.summaries.daily.orderBy("timestamp").collect()] == [("NSE_EQ|INA", 2), ("NSE_EQ|INA", 3)]
    assert [(r.instrument_key, r.reason) for r in run.quarantine.collect()] == [("NSE_EQ|INB", "http_error")]
    assert run.requests.count() == 2
