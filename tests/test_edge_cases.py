"""Edge cases of the daily and bar rules, and independence from the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from candela import jobs
from candela.operators import bars, daily, quality, universe
from candela.sources import feed as feed_src
from candela.sources.members import load_index_members
from tests.frames import assert_same_rows

FEED_COLS = "batch_id long, instrument_key string, interval string, ts string, open string, high string, low string, close string, volume string, open_interest string, received_at timestamp"


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED_COLS)


def _members(spark, rows):
    return spark.createDataFrame(rows, "company_name string, industry string, symbol string, series string, isin_code string")


def test_zero_open_and_rsi_after_gains_only(spark):
    # Made-up series: one loss, then 14 gains; the first open is zero.
    start = datetime(2024, 1, 1)
    closes = [100.0, 99.0] + [99.0 + i for i in range(1, 15)]
    rows = []
    for i, c in enumerate(closes):
        o = 0.0 if i == 0 else c - 0.5
        rows.append(("NSE_EQ|INQ1", "INQ1", start + timedelta(days=i), o, c + 1, c - 1, c))
    df = spark.createDataFrame(rows, "instrument_key string, ISIN_code string, timestamp timestamp, open double, high double, low double, close double")
    df = df.select(
        "ISIN_code", "instrument_key", F.lit("Alpha").alias("company_name"), F.lit("Metals").alias("industry"),
        F.lit("A").alias("symbol"), F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        "open", "high", "low", "close", F.lit(1.0).alias("volume"), F.lit(0.0).alias("open_interest"),
    )
    out = daily.daily_indicators(df).orderBy("timestamp").collect()
    assert out[0].daily_return is None and out[1].daily_return is not None
    # The single loss (row 2) is inside the 14-row frame up to row 15, then leaves it.
    assert out[14].rsi is not None and 0 < out[14].rsi < 100
    assert out[15].rsi is None


def test_members_namesakes_and_non_members(spark):
    ts = "2024-03-04T00:00:00+05:30"  # a Monday
    at = datetime(2024, 3, 4, 12, 0)
    feed = _feed(spark, [
        (1, "NSE_EQ|INQ1", "day", ts, "10", "11", "9", "10.5", "100", "0", at),
        (2, "NSE_EQ|INQ2", "day", ts, "20", "21", "19", "20.5", "100", "0", at),
        (3, "NSE_EQ|INQ3", "day", ts, "30", "31", "29", "30.5", "100", "0", at),  # not a member
        (4, "BSE_EQ|INQ1", "day", ts, "10", "11", "9", "10.4", "100", "0", at),   # other segment
        (5, "NSE_EQ|INQ1|OLD0", "day", ts, "1", "1", "1", "1", "1", "0", at),     # second pipe
    ])
    # Made-up members: two companies share one name; one ISIN has a trailing space.
    members = _members(spark, [
        ("Same Name Ltd.", "Metals", "S1", "EQ", "INQ1 "),
        ("Same Name Ltd.", "Metals", "S2", "EQ", "INQ2"),
        ("Same Name Ltd.", "Metals", "S2", "EQ", "INQ2"),
    ])
    m = load_index_members(members)
    enriched = universe.enriched_history(feed_src.day_candles(feed), m)
    keys = sorted(r.instrument_key for r in enriched.collect())
    assert keys == ["NSE_EQ|INQ1", "NSE_EQ|INQ2"]
    weekly = bars.weekly_bars(enriched).collect()
    assert len(weekly) == 2 and {w.period_start.isoformat() for w in weekly} == {"2024-03-04"}


def test_empty_universe_gives_empty_typed_tables(spark):
    feed = feed_src.empty_feed(spark)
    members = _members(spark, [])
    enriched = universe.enriched_history(feed_src.day_candles(feed), load_index_members(members))
    for df in (daily.daily_summary(enriched), daily.daily_indicators(enriched), bars.weekly_bars(enriched)):
        assert df.count() == 0 and len(df.columns) >= 13


def test_results_do_not_depend_on_the_session_time_zone(spark, sf_small):
    names = ["weekly_summary", "late_candle_arrivals", "equal_weight_index", "candles_in_date_range"]
    base = {n: getattr(jobs, n)(spark, sf_small).toPandas() for n in names}
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            for n in names:
                got = getattr(jobs, n)(spark, sf_small)
                # Instants are compared as instants: convert back to UTC for the check.
                got = got.select(*[
                    F.to_utc_timestamp(c, zone).alias(c) if t == "timestamp" else F.col(c) for c, t in got.dtypes
                ])
                assert_same_rows(got, base[n])
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)


def test_revisions_of_incomplete_and_repeated_deliveries(spark):
    # Deliveries made up for the test: (batch, key, time, close, volume, received).
    day, early, late = "2024-01-01 00:00:00", "2024-01-02 00:00:00", "2024-01-03 00:00:00"
    rows = [
        (1, "same", day, 5.0, 0.0, early), (1, "same", day, 5.0, 0.0, early), (2, "same", day, 5.0, -0.0, late),
        (1, "nulls", day, None, None, early), (2, "nulls", day, None, None, late),
        (3, "filled", day, None, 1.0, early), (2, "filled", day, 6.0, 1.0, early), (None, "filled", day, 7.0, None, late),
        (4, None, day, 1.0, 1.0, None), (5, None, day, 2.0, 1.0, early), (5, None, day, 2.0, 1.0, early),
        (6, "no time", None, 1.0, 1.0, early), (7, "no time", None, 2.0, 1.0, late),
    ]
    typed = spark.createDataFrame(rows, "batch_id long, instrument_key string, timestamp string, close double, volume double, received_at string")
    typed = typed.withColumns({c: F.col(c).cast("timestamp") for c in ("timestamp", "received_at")})
    typed = typed.withColumns({"interval": F.lit("day")} | {c: F.lit(None).cast("double") for c in ("open", "high", "low", "open_interest")})
    got = quality.candle_revisions(typed).select(
        "instrument_key", "deliveries", F.col("first_received_at").cast("string"), "first_close", "first_volume",
        F.col("last_received_at").cast("string"), "last_close", "last_volume",
    )
    assert {tuple(r) for r in got.collect()} == {
        ("filled", 2, early, 6.0, 1.0, late, 7.0, None),
        (None, 2, None, 1.0, 1.0, early, 2.0, 1.0),
    }
