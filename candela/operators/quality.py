"""Data-quality reports over the candle landing log.

They explain what the de-duplication in ``current_candles`` absorbs:
invalid rows, exact repeats of a batch, re-sent and corrected candles,
forming intraday candles, late deliveries and gaps in a series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.calendar import exchange_date
from candela.functions.rounding import safe_div
from candela.sources.feed import FEED_SCHEMA, NUMBER_FIELDS, PRICE_FIELDS, typed_fields

RAW_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# How many partitions of a table a task writes at once; rows of more are sorted first.
OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def _any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _typed_prefixed(prefix: str = "t_") -> list[Column]:
    names = ["timestamp", *NUMBER_FIELDS]
    return [t.alias(prefix + n) for t, n in zip(typed_fields(), names)]


def quarantine_reason(prefix: str = "t_") -> Column:
    """First broken validation rule of a typed row, NULL for a clean row.

    Rules in order: bad_time, missing_price, missing_volume,
    non_positive_price, inconsistent (high < low, or open/close outside
    [low, high]).
    """
    o, h, lo, c = (F.col(prefix + x) for x in PRICE_FIELDS)
    non_positive = (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0)
    inconsistent = (h < lo) | (o < lo) | (o > h) | (c < lo) | (c > h)
    return (
        F.when(F.col(prefix + "timestamp").isNull(), F.lit("bad_time"))
        .when(_any_null([prefix + x for x in PRICE_FIELDS]), F.lit("missing_price"))
        .when(F.col(prefix + "volume").isNull(), F.lit("missing_volume"))
        .when(non_positive, F.lit("non_positive_price"))
        .when(inconsistent, F.lit("inconsistent"))
    )


def validate_feed(feed: DataFrame) -> DataFrame:
    """Raw feed rows, their typed fields (``t_*``) and ``reason`` (NULL when clean)."""
    return feed.select(*RAW_COLUMNS, *_typed_prefixed()).withColumn("reason", quarantine_reason())


def quarantine_bad_candles(feed: DataFrame) -> DataFrame:
    """Every failing feed row with the first rule it breaks (repeats kept)."""
    return validate_feed(feed).where(F.col("reason").isNotNull()).select(
        "batch_id", "instrument_key", "interval", "ts", "reason"
    )


def clean_candles(feed: DataFrame) -> DataFrame:
    """Raw feed rows that pass every validation rule."""
    return validate_feed(feed).where(F.col("reason").isNull()).select(*RAW_COLUMNS)


def split_valid(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean raw rows, quarantined rows with their reason) as two views of one
    validation; each is computed when used, see ``write_validated`` for a
    single pass that stores both."""
    return clean_candles(feed), quarantine_bad_candles(feed)


def write_validated(feed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Validate the feed in one pass and store it partitioned by outcome.

    Returns (clean raw rows, quarantined rows with their reason) read back
    from the stored table, so the feed is scanned and typed once.  Each task
    writes both outcomes side by side instead of sorting its rows by outcome,
    so its memory does not grow with its input.
    """
    validated = validate_feed(feed).select(
        *RAW_COLUMNS,
        "reason",
        F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")).alias("_outcome"),
    )
    conf = feed.sparkSession.conf
    writers = conf.get(OPEN_WRITERS)
    conf.set(OPEN_WRITERS, 2)
    try:
        validated.write.mode("overwrite").partitionBy("_outcome").parquet(path)
    finally:
        conf.set(OPEN_WRITERS, writers)
    stored = feed.sparkSession.read.schema(validated.schema).parquet(path)
    clean = stored.where(F.col("_outcome") == "clean").select(*RAW_COLUMNS)
    quarantine = stored.where(F.col("_outcome") == "quarantine").select(
        "batch_id", "instrument_key", "interval", "ts", "reason"
    )
    return clean, quarantine


def candle_quality_by_instrument(feed: DataFrame) -> DataFrame:
    """Per instrument and interval: rows, batches, candles, invalid rows,
    exact repeats, revised candles and the valid time span."""
    typed = feed.select(*RAW_COLUMNS, *_typed_prefixed())
    ts = F.col("t_timestamp")
    price_null = _any_null([f"t_{p}" for p in PRICE_FIELDS])
    per_row = typed.groupBy("instrument_key", "interval").agg(
        F.count("*").alias("rows"),
        F.countDistinct("batch_id").alias("batches"),
        F.count(F.when(ts.isNull(), 1)).alias("bad_time_rows"),
        F.count(F.when(ts.isNotNull() & price_null, 1)).alias("null_price_rows"),
        F.countDistinct(F.struct(*RAW_COLUMNS)).alias("_distinct_rows"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    )
    per_candle = (
        typed.where(ts.isNotNull())
        .groupBy("instrument_key", "interval", ts)
        .agg(F.countDistinct(F.struct(*NUMBER_FIELDS)).alias("_versions"))
        .groupBy("instrument_key", "interval")
        .agg(
            F.count("*").alias("candles"),
            F.count(F.when(F.col("_versions") > 1, 1)).alias("revised_candles"),
        )
    )
    return per_row.join(per_candle, ["instrument_key", "interval"], "left").select(
        "instrument_key",
        "interval",
        "rows",
        "batches",
        F.coalesce("candles", F.lit(0)).cast("long").alias("candles"),
        "bad_time_rows",
        "null_price_rows",
        (F.col("rows") - F.col("_distinct_rows")).alias("exact_repeat_rows"),
        F.coalesce("revised_candles", F.lit(0)).cast("long").alias("revised_candles"),
        "first_ts",
        "last_ts",
    )


def candle_revisions(typed: DataFrame) -> DataFrame:
    """Candles whose deliveries differ, with the earliest and latest delivered values.

    Deliveries differ if the least and the greatest set of values do.  Spark
    would copy every row to count the distinct sets beside the distinct batches.
    """
    valid = typed.where(F.col("timestamp").isNotNull())
    values = F.struct(*NUMBER_FIELDS)
    delivery = F.struct("received_at", "batch_id", "close", "volume")
    agg = valid.groupBy("instrument_key", "interval", "timestamp").agg(
        F.min(values).alias("_least"),
        F.max(values).alias("_greatest"),
        F.countDistinct("batch_id").alias("deliveries"),
        F.min(delivery).alias("_first"),
        F.max(delivery).alias("_last"),
    )
    return agg.where(F.col("_least") != F.col("_greatest")).select(
        "instrument_key",
        "interval",
        "timestamp",
        "deliveries",
        F.col("_first.received_at").alias("first_received_at"),
        F.col("_first.close").alias("first_close"),
        F.col("_first.volume").alias("first_volume"),
        F.col("_last.received_at").alias("last_received_at"),
        F.col("_last.close").alias("last_close"),
        F.col("_last.volume").alias("last_volume"),
    )


def forming_candle_corrections(typed: DataFrame) -> DataFrame:
    """Earlier deliveries of one-minute candles whose close or volume differ
    from the candle's final (latest) delivery."""
    rows = typed.where(
        (F.col("interval") == "1minute") & F.col("timestamp").isNotNull()
    ).dropDuplicates(["batch_id", "instrument_key", "interval", "timestamp"])
    w = Window.partitionBy("instrument_key", "interval", "timestamp").orderBy(
        F.col("received_at").desc(), F.col("batch_id").desc()
    )
    final = rows.select(
        "batch_id",
        "instrument_key",
        "timestamp",
        "close",
        "volume",
        F.first("batch_id").over(w).alias("_final_batch"),
        F.first("close").over(w).alias("final_close"),
        F.first("volume").over(w).alias("final_volume"),
    )
    differs = ~_same(F.col("close"), F.col("final_close")) | ~_same(F.col("volume"), F.col("final_volume"))
    return final.where((F.col("batch_id") != F.col("_final_batch")) & differs).select(
        "batch_id",
        "instrument_key",
        "timestamp",
        "close",
        "volume",
        "final_close",
        "final_volume",
        safe_div(F.col("volume"), F.col("final_volume")).alias("volume_ratio"),
    )


def late_candle_arrivals(typed: DataFrame, max_lag_days: int = 1) -> DataFrame:
    """Day-candle deliveries received more than ``max_lag_days`` after the candle's day."""
    lag = F.datediff(exchange_date("received_at"), F.to_date("timestamp")).cast("int")
    return (
        typed.where((F.col("interval") == "day") & F.col("timestamp").isNotNull())
        .select("batch_id", "instrument_key", "timestamp", "received_at", lag.alias("lag_days"))
        .where(F.col("lag_days") > max_lag_days)
        .dropDuplicates(["batch_id", "instrument_key", "timestamp"])
    )


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Batches landed more than once as identical copies.

    A batch carries one instrument and one arrival time, so both are part of
    the grouping key: every aggregate then stays a fixed-width hash
    aggregate with map-side combining.
    """
    copies = feed.groupBy("batch_id", "instrument_key", "received_at", "interval", "ts").agg(
        F.count("*").alias("_copies")
    )
    return (
        copies.groupBy("batch_id", "instrument_key", "received_at")
        .agg(
            F.count("*").alias("distinct_rows"),
            F.sum("_copies").alias("total_rows"),
            F.max("_copies").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )


def missing_trading_days(day_candles: DataFrame) -> DataFrame:
    """Trading days inside each series' own span on which it has no candle.

    Trading days are numbered once (a calendar-sized table); each series
    then expands its span into day numbers, and an anti-join against its
    own candles leaves the gaps.  Only equi-joins are used, and the span
    expansion is bounded by the calendar.
    """
    days = day_candles.select(F.to_date("timestamp").alias("day"), "instrument_key")
    calendar = days.select("day").distinct()
    numbered = calendar.withColumn("_n", F.row_number().over(Window.orderBy("day")))
    have = days.distinct().join(numbered, "day")
    spans = have.groupBy("instrument_key").agg(F.min("_n").alias("_lo"), F.max("_n").alias("_hi"))
    expected = spans.select("instrument_key", F.explode(F.sequence("_lo", "_hi")).alias("_n"))
    missing = expected.join(have.select("instrument_key", "_n"), ["instrument_key", "_n"], "left_anti")
    run = F.col("_n") - F.row_number().over(Window.partitionBy("instrument_key").orderBy("_n"))
    return (
        missing.join(numbered, "_n")
        .withColumn("_run", run)
        .withColumn("gap_start", F.min("day").over(Window.partitionBy("instrument_key", "_run")))
        .select("instrument_key", F.col("day").alias("missing_date"), "gap_start")
    )


def candles_in_date_range(day_candles: DataFrame, from_date: str, to_date: str) -> DataFrame:
    """Current day candles dated from ``from_date`` to ``to_date``, both inclusive."""
    d = F.to_date("timestamp")
    return day_candles.where((d >= F.lit(from_date).cast("date")) & (d <= F.lit(to_date).cast("date")))
