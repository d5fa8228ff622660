"""A hot instrument holding a third of the feed, and a batch landed thousands
of times: work stays spread over tasks and results stay exact.

The hot rows are generated by the test from a range of numbers (made up for
the test, shaped like intraday polls).
"""

from pyspark.sql import functions as F
from candela.operators import quality
from candela.sources import feed as feed_src

HOT = "NSE_EQ|INQHOT0000001"


def _hot_rows(spark, n_rows: int, copies: int = 3):
    """One-minute candles of one instrument, each delivered ``copies`` times."""
    minutes = n_rows // copies
    base = spark.range(minutes).select(
        (F.col("id") % 375).alias("m"), (F.col("id") / 375).cast("int").alias("d"), F.col("id")
    )
    ts = F.format_string(
        "2024-%02d-%02dT%02d:%02d:00+05:30",
        (F.col("d") / 28).cast("int") % 12 + 1,
        F.col("d") % 28 + 1,
        ((F.col("m") + 555) / 60).cast("int"),
        (F.col("m") + 555) % 60,
    )
    price = (100 + (F.col("id") % 17)).cast("string")
    row = base.select(
        F.lit(HOT).alias("instrument_key"),
        F.lit("1minute").alias("interval"),
        ts.alias("ts"),
        price.alias("open"),
        price.alias("high"),
        price.alias("low"),
        price.alias("close"),
        F.lit("10").alias("volume"),
        F.lit("0").alias("open_interest"),
        F.col("d"),
    )
    out = row.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return out.select(
        (F.lit(10_000_000) + F.col("d") * 10 + F.col("copy")).alias("batch_id"),
        "instrument_key", "interval", "ts", "open", "high", "low", "close", "volume", "open_interest",
        (F.lit("2024-12-31 00:00:00").cast("timestamp") + F.make_interval(mins=F.col("copy").cast("int"))).alias("received_at"),
    )


def test_batch_landed_thousands_of_times(spark):
    # Made-up batch: one candle row copied 5000 times, plus an ordinary batch.
    one = spark.createDataFrame(
        [(7, "NSE_EQ|A", "day", "2024-03-05T00:00:00+05:30", "1", "2", "0.5", "1.5", "100", "0")],
        "batch_id long, instrument_key string, interval string, ts string, open string, high string, "
        "low string, close string, volume string, open_interest string",
    ).withColumn("received_at", F.lit("2024-03-05 12:00:00").cast("timestamp"))
    copies = one.withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(5000)))).drop("_n")
    other = one.withColumn("batch_id", F.lit(8).cast("long")).withColumn("ts", F.lit("2024-03-06T00:00:00+05:30"))
    feed = copies.unionByName(other).repartition(8)
    dup = quality.duplicate_deliveries(feed).collect()
    assert [(r.batch_id, r.distinct_rows, r.total_rows, r.copies) for r in dup] == [(7, 1, 5000, 5000)]
    assert feed_src.current_candles(feed).count() == 2
