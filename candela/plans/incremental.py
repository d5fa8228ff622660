"""Incremental maintenance of the stored daily summary (optionally with RSI).

Each slice of newly landed feed rows is merged into a stored history of
current day candles; only instruments whose current candles changed are
recomputed (their whole series, since moving windows reach back), and only
their rows of the stored summary are rewritten.  A series holds one row per
trading day, so the recomputation of an instrument is bounded by the
calendar, not by the size of the data.  Re-applying a slice changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import daily, universe
from candela.plans.storage import BUCKET, DEFAULT_BUCKETS, PERIOD, bucket_of, in_partitions_of, prepare_merge
from candela.plans.storage import read_stored, replace_groups
from candela.functions.parsing import isin_of_key
from candela.sources import feed as feed_src

CANDLE_KEY = ["instrument_key", "interval", "timestamp"]
DELIVERY_ORDER = ["received_at", "batch_id"]


@dataclass
class SummaryStore:
    """Folders of the candle history and a stored per-series table.

    By default the table is the daily summary (with ``with_rsi``, the daily
    indicators).  ``build`` replaces it by any other table computed from
    member candles series by series, such as period bars; ``group_col``
    names the column of its rows that identifies a series
    (``instrument_key`` or ``ISIN_code``).
    """

    history_path: str
    summary_path: str
    with_rsi: bool = False
    buckets: int = DEFAULT_BUCKETS
    build: Callable[[DataFrame], DataFrame] | None = None
    group_col: str = "instrument_key"

    def rows(self, enriched: DataFrame) -> DataFrame:
        if self.build is not None:
            return self.build(enriched)
        return _series_table(enriched, self.with_rsi)

    def summary(self, spark: SparkSession) -> DataFrame:
        empty = self.rows(spark.createDataFrame([], _enriched_schema()))
        df = read_stored(spark, self.summary_path, empty)
        if self.build is not None:
            return df.select(*empty.columns)
        if self.with_rsi:
            return df.select(*daily.DAILY_INDICATOR_COLUMNS)
        return df.select(*daily.DAILY_SUMMARY_COLUMNS)


def _enriched_schema() -> str:
    return (
        "ISIN_code string, instrument_key string, company_name string, industry string, symbol string, "
        "timestamp timestamp_ntz, open double, high double, low double, close double, volume double, "
        "open_interest double"
    )


def _series_table(enriched: DataFrame, with_rsi: bool) -> DataFrame:
    summary = daily.daily_summary(enriched)
    return daily.with_simple_rsi(summary) if with_rsi else summary


def apply_slice(spark: SparkSession, store: SummaryStore, feed_slice: DataFrame, members: DataFrame) -> DataFrame:
    """Merge one slice of raw feed rows and refresh the affected instruments.

    The history merge is worked out first, the affected instruments' rows
    of the stored table are rewritten from the merged history, and only
    then is the history written; a stop between the writes is repaired by
    replaying the slice.  Returns the instrument keys that were recomputed.
    """
    candles = feed_src.day_candles(feed_slice).where(
        F.col("instrument_key").startswith(universe.NSE_EQUITY + "|")
    )
    pending = prepare_merge(
        spark,
        store.history_path,
        candles,
        key=CANDLE_KEY,
        order=DELIVERY_ORDER,
        bucket_cols=["instrument_key"],
        buckets=store.buckets,
        period_col="timestamp",
    )
    affected = (
        pending.changed.select("instrument_key")
        .distinct()
        .withColumn(BUCKET, bucket_of(["instrument_key"], pending.buckets))
        .checkpoint()
    )
    # The affected series: merged rows of the touched partitions, plus their
    # stored rows in every other partition. ``affected`` has each instrument once,
    # so an inner join picks them. Unlike a semi-join it stays behind the union,
    # where it shares the shuffle by instrument that the series need.
    history = pending.merged
    if pending.existed:
        older = in_partitions_of(spark.read.parquet(store.history_path), affected, [BUCKET]).join(
            F.broadcast(pending.merged.select(*pending.parts).distinct()), pending.parts, "left_anti"
        )
        history = older.select(*history.columns).unionByName(history)
        history = history.join(affected.select("instrument_key"), "instrument_key")
    history = history.drop(BUCKET, PERIOD)
    rows = store.rows(universe.enriched_history(history, members))
    keys = affected.drop(BUCKET)
    if store.group_col == "ISIN_code":
        groups = keys.select(isin_of_key("instrument_key").alias("ISIN_code"))
    else:
        groups = keys.select(store.group_col)
    replace_groups(spark, store.summary_path, rows, groups, [store.group_col], store.buckets)
    pending.commit()
    return keys


def year_slices(feed: DataFrame) -> list[tuple[str, str]]:
    """[start, end) UTC bounds of each calendar year of received_at in the feed."""
    utc_year = F.year(F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int")))
    bounds = feed.agg(F.min(utc_year).alias("lo"), F.max(utc_year).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return []
    return [(f"{y}-01-01T00:00:00Z", f"{y + 1}-01-01T00:00:00Z") for y in range(bounds["lo"], bounds["hi"] + 1)]


def slice_by_arrival(feed: DataFrame, start: str, end: str) -> DataFrame:
    r = F.col("received_at")
    return feed.where((r >= F.lit(start).cast("timestamp")) & (r < F.lit(end).cast("timestamp")))
