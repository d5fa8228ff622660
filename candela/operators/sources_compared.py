"""The landing log and the candle service side by side: what differs, and one history from both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.sources.answers import covered_days, requested_ranges, service_candles
from candela.sources.feed import NUMBER_FIELDS, day_candles, typed_fields
from candela.sources.payloads import ingest_candle_payloads

CANDLE = ["instrument_key", "timestamp"]


def feed_service_reconciliation(feed: DataFrame, payloads: DataFrame) -> DataFrame:
    """Day candles that differ between the feed and the service's answers, or that one side lacks.

    A candle only the feed has counts as missing in the service if an answered
    request covers its date; otherwise the service was never asked.
    """
    numbers = lambda side: F.struct(*NUMBER_FIELDS).alias(side)
    landed = day_candles(feed).select(*CANDLE, numbers("feed"))
    answered = service_candles(payloads)[0].select(*CANDLE, numbers("service"))
    both = landed.join(answered, CANDLE, "full")
    differing = [F.when(~F.col(f"feed.{c}").eqNullSafe(F.col(f"service.{c}")), F.lit(c)) for c in NUMBER_FIELDS]
    found = both.select(
        *CANDLE,
        F.when(F.col("feed").isNull(), "missing_in_feed").when(F.col("service").isNull(), "missing_in_service").otherwise("different").alias("finding"),
        F.when(F.col("feed").isNotNull() & F.col("service").isNotNull(), F.concat_ws(",", *differing)).alias("fields"),
        F.col("feed.close").alias("feed_close"),
        F.col("service.close").alias("service_close"),
    ).where("fields IS NULL OR fields != ''")
    unanswered = F.col("finding") == "missing_in_service"
    judged = covered_days(found.where(unanswered).withColumn("day", F.to_date("timestamp")), requested_ranges(payloads).where("answered"))
    return found.where(~unanswered).union(judged.drop("day"))


def combined_day_candles(feed: DataFrame, payloads: DataFrame) -> DataFrame:
    """One day-candle history from the feed and the service, each filling the other's gaps.

    A candle comes whole from the row that arrived last; at the same time the feed
    goes first, then the highest batch or request, then the element nearer the start
    of an answer.  ``feed_rows`` and ``service_rows`` count all rows that hold it.
    """
    landed = feed.where("interval = 'day'").select(
        "instrument_key", *typed_fields(), F.lit("feed").alias("source"), F.col("received_at").alias("arrived_at"), F.col("batch_id").alias("delivery"), F.lit(0).alias("position")
    )
    answers = ingest_candle_payloads(payloads.where("interval = 'day'"), origin=["requested_at"])[0].select(
        *CANDLE, *NUMBER_FIELDS, F.lit("service").alias("source"), F.col("requested_at").alias("arrived_at"), F.col("request_id").alias("delivery"), "position"
    )
    from_feed = F.col("source") == "feed"
    last = F.struct("arrived_at", from_feed.alias("from_feed"), "delivery", (-F.col("position")).alias("place"), "source", *NUMBER_FIELDS)
    rows = landed.unionByName(answers).where("timestamp IS NOT NULL")
    merged = rows.groupBy(*CANDLE).agg(
        F.max(last).alias("last"), F.count_if(from_feed).alias("feed_rows"), F.count_if(~from_feed).alias("service_rows")
    )
    return merged.select(*CANDLE, *[f"last.{c}" for c in [*NUMBER_FIELDS, "source", "arrived_at"]], "feed_rows", "service_rows")
