"""CSV readers, batch union and request planning on small rows built by the test."""

import os
import tempfile
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from candela.operators import daily
from candela.sources.feed import union_batches
from candela.sources.instruments import INSTRUMENT_COLUMNS, load_instrument_master, read_instruments_csv
from candela.sources.members import load_index_members, read_members_csv
from candela.sources.requests import plan_candle_requests


def _write(text: str) -> str:
    d = tempfile.mkdtemp(prefix="candela-csv-")
    path = os.path.join(d, "input.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_members_csv_renamed_trimmed_distinct(spark):
    # Made-up constituent rows: a repeat, a trailing-space ISIN and namesakes.
    path = _write(
        "Company Name,Industry,Symbol,Series,ISIN Code\n"
        "Alpha & Sons Ltd.,Metals,ALPHA,EQ,INQ000000001\n"
        "Alpha & Sons Ltd.,Metals,ALPHA,EQ,INQ000000001 \n"
        "Beta's Mills Ltd.,Textiles,BETA,BE,INQ000000002\n"
        "Beta's Mills Ltd.,Textiles,BETA2,EQ,INQ000000003\n"
    )
    m = load_index_members(read_members_csv(spark, path))
    assert m.columns == ["company_name", "industry", "symbol", "series", "ISIN_code"]
    assert sorted(r.ISIN_code for r in m.collect()) == ["INQ000000001", "INQ000000002", "INQ000000003"]


def test_instruments_csv_by_position_and_quarantine(spark):
    # Made-up instrument rows, bound by position whatever the header says.
    header = ",".join(f"col{i}" for i in range(12))
    path = _write(
        header + "\n"
        "NSE_EQ|INQ000000001,1,ALPHA,ALPHA LTD ,,,,0.05,1,EQ,,NSE_EQ\n"
        "NSE_FO|77,77,ALPHA24JANFUT,ALPHA LTD,,2024-01-25,0.0,0.05,250,FUTSTK,,NSE_FO\n"
        "BROKENKEY,9,X,X,,,,0.05,x,EQ,,NSE_EQ\n"
    )
    raw = read_instruments_csv(spark, path)
    assert raw.columns == INSTRUMENT_COLUMNS
    good, bad = load_instrument_master(raw)
    rows = {r.instrument_key: r for r in good.collect()}
    assert set(rows) == {"NSE_EQ|INQ000000001", "NSE_FO|77"}
    assert rows["NSE_FO|77"].lot_size == 250 and str(rows["NSE_FO|77"].expiry) == "2024-01-25"
    assert rows["NSE_EQ|INQ000000001"].name == "ALPHA LTD "
    assert [r.instrument_key for r in bad.collect()] == ["BROKENKEY"]
    with pytest.raises(Exception):
        read_instruments_csv(spark, path, strict_header=True).collect()


def test_union_keeps_duplicates_and_rejects_empty(spark):
    a = spark.createDataFrame([(1, "x")], "batch_id long, ts string")
    assert union_batches([a, a, a.select("ts", "batch_id")]).count() == 3
    with pytest.raises(ValueError):
        union_batches([])


def test_plan_requests_one_per_key(spark):
    # Made-up universe rows; one key repeats and one holds a space.
    u = spark.createDataFrame(
        [("NSE_EQ|INQ1", "INQ1"), ("NSE_EQ|INQ1", "INQ1"), ("NSE_EQ|A B", "A B")], "instrument_key string, ISIN_code string"
    )
    got = {r.instrument_key: r.request_path for r in plan_candle_requests(u, "day", "2024-10-02", "2024-11-02").collect()}
    assert got == {k: f"{quote(k, safe='/~')}/day/2024-11-02/2024-10-02" for k in ["NSE_EQ|INQ1", "NSE_EQ|A B"]}


def test_range_to_low_and_key_parameter(spark):
    # Made-up candles for one series.
    rows = [("K", "2024-01-01 00:00:00", 10.0, 12.0, 9.0, 11.0), ("K", "2024-01-02 00:00:00", 11.0, 13.0, 10.0, 12.5)]
    df = spark.createDataFrame(rows, "series string, ts string, open double, high double, low double, close double").select(
        "series", F.col("ts").cast("timestamp_ntz").alias("timestamp"), "open", "high", "low", "close"
    )
    out = daily.daily_summary(df, key="series", range_to="low").orderBy("timestamp").collect()
    assert [r.price_range for r in out] == [3.0, 3.0]
    assert out[1].last_close == 11.0 and out[1].delta_close == 1.5
    with pytest.raises(ValueError):
        daily.daily_summary(df, key="series", range_to="open")
