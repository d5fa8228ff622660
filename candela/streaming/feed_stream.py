"""Streaming maintenance of candle tables as the landing log grows.

The feed is read as a Parquet file stream with a declared schema.  Every
sink is a stored table updated from ``foreachBatch`` with the idempotent
latest-wins merge, so a micro-batch replayed after a restart (the
checkpoint records progress only after the batch succeeded) leaves the
tables unchanged.  No watermark is used: late deliveries still restate
older rows, as the feed's late batches require.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candela.operators import bars, intraday
from candela.plans.incremental import CANDLE_KEY, DELIVERY_ORDER, SummaryStore, apply_slice
from candela.plans.storage import BUCKET, DEFAULT_BUCKETS, PERIOD, merge_latest, prepare_merge, read_stored, replace_groups
from candela.sources import feed as feed_src


def feed_stream(
    spark: SparkSession, source_dir: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landing log as a stream of raw rows (declared schema, no inference)."""
    reader = spark.readStream.schema(feed_src.FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_available(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Process everything available now through ``handler(df, epoch)`` and stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


@dataclass
class StreamTables:
    """Where a streaming job keeps its checkpoint and its tables."""

    checkpoint: str
    table: str
    aux: str = ""
    buckets: int = DEFAULT_BUCKETS


def upsert_candle_history(spark: SparkSession, stream: DataFrame, t: StreamTables) -> DataFrame:
    """Merge the stream into the candle history (latest delivery wins)."""

    def handle(batch: DataFrame, epoch: int) -> None:
        merge_latest(
            spark,
            t.table,
            feed_src.current_candles(batch),
            key=CANDLE_KEY,
            order=DELIVERY_ORDER,
            bucket_cols=["instrument_key"],
            buckets=t.buckets,
            period_col="timestamp",
        )

    run_available(stream, handle, t.checkpoint)
    return read_stored(spark, t.table, feed_src.current_candles(feed_src.empty_feed(spark)))


def daily_indicators_stream(
    spark: SparkSession, stream: DataFrame, members: DataFrame, t: StreamTables
) -> DataFrame:
    """Keep the daily summary with RSI current; restated series are rewritten."""
    store = SummaryStore(history_path=t.aux, summary_path=t.table, with_rsi=True, buckets=t.buckets)

    def handle(batch: DataFrame, epoch: int) -> None:
        apply_slice(spark, store, batch, members)

    run_available(stream, handle, t.checkpoint)
    return store.summary(spark)


def period_bars_stream(
    spark: SparkSession, stream: DataFrame, members: DataFrame, t: StreamTables, period: str
) -> DataFrame:
    """Keep one period's bars (week, month, ...) of every member current.

    Each micro-batch merges its day candles into the candle history and
    rebuilds the bars of the companies whose candles changed, so late and
    corrected deliveries restate their bars and moving averages.
    """
    store = SummaryStore(
        history_path=t.aux,
        summary_path=t.table,
        buckets=t.buckets,
        build=lambda enriched: bars.period_bars(enriched, period),
        group_col="ISIN_code",
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        apply_slice(spark, store, batch, members)

    run_available(stream, handle, t.checkpoint)
    return store.summary(spark)


def minute_to_daily_bars_stream(spark: SparkSession, stream: DataFrame, t: StreamTables) -> DataFrame:
    """Daily bars of the one-minute feed; each minute counts with its latest delivery."""

    def handle(batch: DataFrame, epoch: int) -> None:
        minutes = feed_src.current_candles(batch.where(F.col("interval") == "1minute")).withColumn(
            "day", F.to_date("timestamp")
        )
        # Bucketing by (instrument, day) spreads a heavily polled instrument
        # over many partitions of its month; a day's minutes share one partition.
        pending = prepare_merge(
            spark, t.aux, minutes, key=CANDLE_KEY, order=DELIVERY_ORDER,
            bucket_cols=["instrument_key", "day"], buckets=t.buckets, period_col="day",
        )
        touched = pending.changed.select("instrument_key", "day").distinct().checkpoint()
        history = pending.merged.join(touched, ["instrument_key", "day"], "left_semi").drop(BUCKET, PERIOD, "day")
        bars = intraday.minute_to_daily_bars(history)
        # Bars first, minute history second: a stop in between is repaired by replay.
        replace_groups(
            spark, t.table, bars, touched, ["instrument_key", "day"], t.buckets, period_col="day",
        )
        pending.commit()

    run_available(stream, handle, t.checkpoint)
    empty = intraday.minute_to_daily_bars(feed_src.minute_candles(feed_src.empty_feed(spark)))
    return read_stored(spark, t.table, empty)


def latest_candle_stream(spark: SparkSession, stream: DataFrame, t: StreamTables) -> DataFrame:
    """Most recent candle per instrument and interval, kept in streaming state."""
    typed = feed_src.cast_feed_candles(stream).where(F.col("timestamp").isNotNull())
    latest = typed.groupBy("instrument_key", "interval").agg(
        F.max(F.struct("timestamp", "received_at", "batch_id", "close", "volume")).alias("_c")
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.select("instrument_key", "interval", "_c.*")
        merge_latest(
            spark, t.table, rows, key=["instrument_key", "interval"],
            order=["timestamp", "received_at", "batch_id"], buckets=t.buckets,
        )

    run_available(latest, handle, t.checkpoint, output_mode="update")
    empty = feed_src.current_candles(feed_src.empty_feed(spark))
    return read_stored(spark, t.table, empty).select(
        "instrument_key", "interval", "timestamp", "close", "volume", "received_at"
    )


def arrivals_per_hour_stream(spark: SparkSession, stream: DataFrame, t: StreamTables) -> DataFrame:
    """Rows and distinct batches per UTC hour of arrival and interval.

    The stateful aggregation counts rows per (hour, interval, batch); its
    running counts only grow, so the stored table keeps the largest one per
    key and the final report sums rows and counts batches per hour.
    """
    counts = stream.groupBy(F.window("received_at", "1 hour"), "interval", "batch_id").agg(
        F.count("*").alias("rows")
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(F.col("window.start").alias("window_start"), "interval", "batch_id", "rows")
        merge_latest(
            spark, t.table, rows, key=["window_start", "interval", "batch_id"], order=["rows"], buckets=t.buckets,
        )

    run_available(counts, handle, t.checkpoint, output_mode="update")
    empty = spark.createDataFrame(
        [], "window_start timestamp, interval string, batch_id bigint, rows bigint"
    )
    return (
        read_stored(spark, t.table, empty)
        .groupBy("window_start", "interval")
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("batches"))
    )
