"""What the candle service has answered so far: its candles, each taken once, and the dates it covered.

``payloads`` are recorded responses: request_id, instrument_key, interval,
to_date, from_date, requested_at, http_status and body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.parsing import url_encode_path
from candela.sources.feed import NUMBER_FIELDS
from candela.sources.payloads import ingest_candle_payloads, with_outcome

HISTORY_COLUMNS = ["ISIN_code", "instrument_key", "timestamp", *NUMBER_FIELDS]
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def real_date(text: str) -> Column:
    """The date a ``YYYY-MM-DD`` text names; other text gives NULL."""
    return F.when(F.col(text).rlike(DATE_PATTERN), F.col(text).try_cast("date"))


def service_candles(payloads: DataFrame, interval: str = "day") -> tuple[DataFrame, DataFrame]:
    """(candles, quarantine) of the answers to requests for ``interval``.

    A candle that several answers hold is taken whole from the one requested last,
    then from the highest request_id; of repeats within an answer the first counts.
    Candles without a time belong to no series and are left out.
    """
    asked = payloads.where(F.col("interval") == interval)
    candles, quarantine = ingest_candle_payloads(asked, origin=["requested_at"])
    newest = Window.partitionBy("instrument_key", "timestamp").orderBy(F.desc("requested_at"), F.desc("request_id"), "position")
    candles = candles.where("timestamp IS NOT NULL").withColumn("_rn", F.row_number().over(newest)).where("_rn = 1")
    return candles.select(*HISTORY_COLUMNS), quarantine


def requested_ranges(payloads: DataFrame, interval: str = "day") -> DataFrame:
    """Date ranges of the requests with real dates, and whether they were answered: instrument_key, first, last, answered.

    An answer with an empty candle list counts: the service has nothing for these dates.
    """
    ranges = with_outcome(payloads.where(F.col("interval") == interval)).select(
        "instrument_key",
        real_date("from_date").alias("first"),
        real_date("to_date").alias("last"),
        F.col("_outcome").isin("ok", "empty").alias("answered"),
    )
    return ranges.where("first IS NOT NULL AND last IS NOT NULL")


def covered_days(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows of ``days`` (instrument_key, day, ...) whose day lies in one of its instrument's ``ranges``.

    Days and ranges are sorted together by date.  A day is covered when the latest
    end of all ranges that began by then isn't past, so no day meets every range.
    """
    own = days.columns
    starts = ranges.where("first <= last").select("instrument_key", F.col("first").alias("day"), "last").distinct()
    both = days.withColumn("_asked", F.lit(True)).unionByName(starts.withColumn("_asked", F.lit(False)), allowMissingColumns=True)
    so_far = Window.partitionBy("instrument_key").orderBy("day", "_asked").rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("_end", F.max("last").over(so_far)).where("_asked AND _end >= day").select(*own)


def missing_requests(universe: DataFrame, payloads: DataFrame, interval: str = "day") -> DataFrame:
    """Requests for the date ranges that no answer covers yet, per instrument of ``universe``.

    The period runs from the first to the last date ever requested for anything.
    Without any request there is no period and nothing to plan.
    """
    ranges = requested_ranges(payloads, interval)
    period = ranges.agg(F.min("first").alias("first"), F.max("last").alias("last")).first()
    keys = universe.select("instrument_key").distinct()
    if period["first"] is None:
        keys, period = keys.limit(0), {"first": None, "last": None}
    start, end = F.lit(period["first"]).cast("date"), F.lit(period["last"]).cast("date")
    after = F.date_add(end, 1)
    answered = ranges.where("answered AND first <= last").select("instrument_key", "first", "last").distinct()
    # A closing range behind the period's end turns what is left at the end into a gap like any other.
    closed = answered.join(keys, "instrument_key", "left_semi").union(keys.select("instrument_key", after, after))
    before = Window.partitionBy("instrument_key").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    gap_start = F.coalesce(F.date_add(F.max("last").over(before), 1), start)
    gaps = closed.withColumn("gap_start", gap_start).withColumn("gap_end", F.date_sub("first", 1)).where("gap_start <= gap_end")
    dated = gaps.select(
        "instrument_key",
        F.lit(interval).alias("interval"),
        F.date_format("gap_end", "yyyy-MM-dd").alias("to_date"),
        F.date_format("gap_start", "yyyy-MM-dd").alias("from_date"),
    )
    return dated.withColumn("request_path", F.concat_ws("/", url_encode_path("instrument_key"), "interval", "to_date", "from_date"))
