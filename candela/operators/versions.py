"""Every known version of every candle, so that past analyses can be repeated."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.sources.feed import NUMBER_FIELDS, typed_fields

CANDLE = ["instrument_key", "interval", "timestamp"]
VERSION_COLUMNS = [*CANDLE, "version", *NUMBER_FIELDS, "valid_from", "valid_to"]


def candle_version_history(feed: DataFrame) -> DataFrame:
    """Versions of each candle of the landing log with the time span in which they were the known ones.

    Of deliveries received at the same time the highest batch counts.  Deliveries
    in a row with the same numbers form one version; a return to earlier numbers is a
    new one.  All steps share one shuffle, on the candle, which a hot instrument
    has many of.
    """
    typed = feed.select("instrument_key", "interval", *typed_fields(), "batch_id", "received_at").where("timestamp IS NOT NULL")
    deliveries = Window.partitionBy(*CANDLE).orderBy("received_at", F.desc("batch_id"))
    known = typed.withColumn("_before", F.lag("received_at").over(deliveries)).where("_before IS NULL OR _before != received_at")
    arrivals = Window.partitionBy(*CANDLE).orderBy("received_at")
    changed = reduce(or_, [~F.col(c).eqNullSafe(F.lag(c).over(arrivals)) for c in NUMBER_FIELDS])
    first = known.withColumn("_new", F.lag("received_at").over(arrivals).isNull() | changed).where("_new")
    return first.select(
        *CANDLE,
        F.row_number().over(arrivals).cast("long").alias("version"),
        *NUMBER_FIELDS,
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(arrivals).alias("valid_to"),
    )


def candles_as_of(versions: DataFrame, instant: dt.datetime) -> DataFrame:
    """The candles as they were known at ``instant``."""
    at = F.lit(instant)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*CANDLE, *NUMBER_FIELDS)
