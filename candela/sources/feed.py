"""The candle landing log: typing every delivered row, and reducing the log
to the current (latest delivered) version of each candle.

The log holds one row per candle per delivery.  Deliveries repeat (a batch
landed twice), overlap (a day batch re-sends its predecessor's last candles)
and correct each other (a preliminary close is replaced later).  The current
version of a candle is the one from the latest ``received_at``, ties broken
by the highest ``batch_id``; rows tied on both are identical copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions.parsing import exchange_timestamp, isin_of_key, parse_number

# Declared schema of the landing log (all candle fields arrive as text).
FEED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("instrument_key", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("open", T.StringType()),
        T.StructField("high", T.StringType()),
        T.StructField("low", T.StringType()),
        T.StructField("close", T.StringType()),
        T.StructField("volume", T.StringType()),
        T.StructField("open_interest", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

NUMBER_FIELDS = ["open", "high", "low", "close", "volume", "open_interest"]
PRICE_FIELDS = ["open", "high", "low", "close"]

# Columns of a current (de-duplicated, typed) candle.
CURRENT_COLUMNS = [
    "instrument_key",
    "interval",
    "timestamp",
    *NUMBER_FIELDS,
    "batch_id",
    "received_at",
]


def empty_feed(spark) -> DataFrame:
    """An empty raw feed table with the declared schema."""
    return spark.createDataFrame([], FEED_SCHEMA)


def typed_fields() -> list[Column]:
    """Parsed timestamp and the six numbers of a raw feed row."""
    return [exchange_timestamp("ts").alias("timestamp")] + [
        parse_number(c).alias(c) for c in NUMBER_FIELDS
    ]


def cast_feed_candles(feed: DataFrame) -> DataFrame:
    """Type every landed row, keeping all deliveries and repeats.

    One output row per input row; an unparseable ``ts`` gives a NULL
    ``timestamp`` but the row is kept.  A pure projection: no shuffle.
    """
    return feed.select(
        "batch_id",
        "instrument_key",
        isin_of_key("instrument_key").alias("ISIN_code"),
        "interval",
        *typed_fields(),
        "received_at",
    )


def latest_delivery_window() -> Window:
    """Newest delivery first within one candle."""
    return Window.partitionBy("instrument_key", "interval", "timestamp").orderBy(
        F.col("received_at").desc(), F.col("batch_id").desc()
    )


def current_candles(feed: DataFrame) -> DataFrame:
    """Latest delivered version of every candle, typed.

    Rows with an unparseable time are dropped.  The choice is a
    ``row_number() = 1`` over the candle key, which Spark plans as a partial
    per-partition group limit *before* the shuffle (so repeated deliveries
    are collapsed map-side) and a final limit after it.  The candle key
    includes the time, so even a hot instrument spreads over many groups.
    Filters on ``instrument_key`` or ``interval`` applied to the result are
    pushed below the window into the Parquet scan.
    """
    typed = feed.select(
        "batch_id", "instrument_key", "interval", *typed_fields(), "received_at"
    ).where(F.col("timestamp").isNotNull())
    return (
        typed.withColumn("_rn", F.row_number().over(latest_delivery_window()))
        .where(F.col("_rn") == 1)
        .select(*CURRENT_COLUMNS)
    )


def day_candles(feed: DataFrame) -> DataFrame:
    """Current candles of interval 'day', whole series together.

    The calendar bounds a series of day candles, so rows are dealt out by
    instrument once; de-duplication, joins on the instrument and series
    windows all work on that one shuffle.
    """
    return current_candles(feed.where(F.col("interval") == "day").repartition("instrument_key"))


def minute_candles(feed: DataFrame) -> DataFrame:
    """Current candles of interval '1minute'."""
    return current_candles(feed.where(F.col("interval") == "1minute"))


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """UNION ALL of candle batches by column name; duplicates are kept.

    Catalyst flattens the unions into one node, so combining many batches
    does not deepen the plan per batch.  An empty list is an error, because
    the schema of the result would be unknown.
    """
    if not batches:
        raise ValueError("union_batches needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b), batches)
