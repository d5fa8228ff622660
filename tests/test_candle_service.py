"""The candle service as a data source, with an in-process transport (answers made up for the test)."""

import pytest

from candela.sources.candle_service import CandleService, date_spans
from candela.sources.fetch import fetch_candles
from candela.sources.requests import plan_candle_requests

KEYS = ["NSE_EQ|INE002A01018", "NSE_INDEX|Nifty 50", "NSE_EQ|DOWN"]


# Nested, so that the tasks get them by value.
def _made_up_service():
    def answer(request):
        if request["instrument_key"].endswith("DOWN"):
            return None, None, "timeout"
        return 200, '{"data":{"candles":[["%s",1,2,0.5,1.5,100,0]]}}' % request["from_date"], None

    class MadeUpService(CandleService):
        @classmethod
        def name(cls):
            return "made_up_candle_service"

        def transport(self):
            return answer

    return MadeUpService, answer


def _read(spark, **options):
    service, answer = _made_up_service()
    spark.dataSource.register(service)
    return spark.read.format("made_up_candle_service").options(**options).load(), answer


def test_equals_the_fetch_operator(spark):
    found, answer = _read(
        spark, instruments=",".join([*KEYS, KEYS[0]]), from_date="2024-01-01", to_date="2024-03-31", requests_per_partition=2
    )
    universe = spark.createDataFrame([(k,) for k in KEYS], "instrument_key string")
    expected = fetch_candles(plan_candle_requests(universe, "day", "2024-01-01", "2024-03-31"), answer)
    assert found.schema == expected.schema
    assert sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)
    assert found.rdd.getNumPartitions() == 2


def test_long_periods_are_cut_into_spans(spark):
    assert list(date_spans("2024-02-27", "2024-03-02", 2)) == [
        ("2024-02-27", "2024-02-28"),
        ("2024-02-29", "2024-03-01"),
        ("2024-03-02", "2024-03-02"),
    ]
    found, _ = _read(spark, instruments=KEYS[0], from_date="2024-01-01", to_date="2024-12-31", days_per_request=100)
    assert found.count() == 4
    none, _ = _read(spark, instruments=KEYS[0], from_date="2024-01-02", to_date="2024-01-01")
    assert none.count() == 0


def test_missing_options_are_named(spark):
    with pytest.raises(Exception, match="from_date, to_date"):
        _read(spark, instruments=KEYS[0])[0].count()
