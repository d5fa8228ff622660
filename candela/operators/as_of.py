"""The market price known at each delivery: an as-of join of arrivals to earlier prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.sources.feed import typed_fields


def price_at_delivery(feed: DataFrame, market_key: str) -> DataFrame:
    """For each delivery of ``feed`` the latest price of ``market_key`` that had arrived by then.

    Prices are minute candles with a close above 0, also those still forming.  Of a
    minute delivered several times the latest arrival counts, then the highest batch.

    Arrivals are compared within their hour; what was known before comes from one
    row per hour.  So no task sees all arrivals, and the calendar bounds the small side.
    """
    of_market = (F.col("instrument_key") == market_key) & (F.col("interval") == "1minute")
    minutes = feed.where(of_market).select(*typed_fields(), "received_at", "batch_id").where("timestamp IS NOT NULL AND close > 0")
    price = F.struct("timestamp", "received_at", "batch_id", "close")
    prices = minutes.groupBy("received_at").agg(F.max(price).alias("price"))
    hour = F.date_trunc("hour", "received_at").alias("hour")
    deliveries = feed.select("batch_id", "received_at").distinct()
    arrivals = deliveries.select("*", hour).unionByName(prices.select("*", hour), allowMissingColumns=True)
    so_far = Window.partitionBy("hour").orderBy("received_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = arrivals.withColumn("here", F.max("price").over(so_far)).where("batch_id IS NOT NULL").drop("price")
    hours = arrivals.groupBy("hour").agg(F.max("price").alias("price"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    known = within.join(hours.select("hour", F.max("price").over(earlier).alias("before")), "hour")
    known = known.withColumn("price", F.greatest("here", "before"))
    return known.select(
        "batch_id",
        "received_at",
        F.col("price.timestamp").alias("market_time"),
        F.col("price.close").alias("market_close"),
        F.col("price.received_at").alias("known_since"),
    )
