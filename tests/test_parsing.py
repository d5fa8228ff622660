"""Parsing and encoding expressions against plain-Python rules."""

import math
from datetime import datetime
from urllib.parse import quote


from candela.functions.parsing import exchange_timestamp, isin_of_key, instrument_segment, parse_number, url_encode_path


def test_exchange_timestamp(spark):
    # Made-up candle times, including deliberately malformed ones.
    rows = [
        ("2024-03-05T00:00:00+05:30", datetime(2024, 3, 5)),
        ("2024-03-05T15:29:00+05:30", datetime(2024, 3, 5, 15, 29)),
        ("2024-02-30T00:00:00+05:30", None),  # not a real date
        ("2024-03-05T24:00:00+05:30", None),
        ("05/03/2024 09:15", None),
        ("2024-03-05T00:00:00Z", None),
        ("2024-03-05 00:00:00+05:30", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "ts string")
    got = [r[0] for r in df.select(exchange_timestamp("ts")).collect()]
    assert got == [r[1] for r in rows]


def test_parse_number(spark):
    # Made-up number fields as a dirty feed may send them.
    rows = [
        ("3196.35", 3196.35), (" 3150 ", 3150.0), ("1.0E5", 100000.0), ("1.2e+05", 120000.0),
        ("-2.5", -2.5), (".5", 0.5), ("", None), ("NaN", None), ("-", None), (None, None),
        ("inf", None), ("Infinity", None), ("1.5d", None), ("0x10", None), ("12abc", None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r[0] for r in df.select(parse_number("s")).collect()]
    for g, (_, want) in zip(got, rows):
        assert (g is None and want is None) or math.isclose(g, want)


def test_key_split(spark):
    # Made-up instrument keys, including malformed ones.
    rows = [("NSE_EQ|INE123", "NSE_EQ", "INE123"), ("NSE_EQ|X|OLD0", "NSE_EQ", "X|OLD0"),
            ("BROKEN", None, None), ("NSE_INDEX|Broad 50", "NSE_INDEX", "Broad 50"), ("|A", "", "A")]
    df = spark.createDataFrame([(r[0],) for r in rows], "k string")
    got = df.select(instrument_segment("k"), isin_of_key("k")).collect()
    assert [tuple(r) for r in got] == [(r[1], r[2]) for r in rows]


def test_url_encode_matches_percent_encoding(spark):
    keys = ["NSE_EQ|INE423A01024", "NSE_INDEX|Broad 50", "A~B*C/D+E", "NSE_EQ|Ünïcode & 'x'-y.z", "a%7Eb"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(url_encode_path("k")).collect()]
    assert got == [quote(k, safe="/~") for k in keys]
