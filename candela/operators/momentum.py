"""Backtest of a monthly momentum portfolio against holding every candidate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def month_closes(candles: DataFrame) -> DataFrame:
    """The last positive close of every instrument and calendar month; months are numbered through."""
    number = (12 * F.year("timestamp") + F.month("timestamp")).alias("month_no")
    return candles.where("close > 0").groupBy("instrument_key", number).agg(F.max_by("close", "timestamp").alias("close"))


def momentum_backtest(candles: DataFrame, lookback: int = 3, share: int = 10, start_level: float = 1000.0) -> DataFrame:
    """Each month, hold the members that rose most over the ``lookback`` months before it.

    One ``share``-th of the candidates, rounded up, is held with equal weights.
    The choice for a month uses earlier months only, and its result prices of that
    month, so later prices never change a row.  An instrument without a price in
    the month counts as unchanged.
    """
    closes = month_closes(candles)
    series = Window.partitionBy("instrument_key").orderBy("month_no")
    at = lambda offset: F.max("close").over(series.rangeBetween(offset, offset))
    candidates = closes.select(
        "instrument_key",
        (F.col("month_no") + 1).alias("month_no"),
        (F.col("close") / at(-lookback)).alias("momentum"),
        F.coalesce(at(1) / F.col("close") - 1, F.lit(0.0)).alias("gain"),
    ).where("momentum IS NOT NULL")
    ranked = Window.partitionBy("month_no").orderBy(F.desc("momentum"), "instrument_key")
    size = F.count("*").over(Window.partitionBy("month_no"))
    chosen = candidates.withColumn("held", F.row_number().over(ranked) <= F.ceil(size / share))
    before = F.lag("month_no").over(Window.partitionBy("instrument_key", "held").orderBy("month_no"))
    months = chosen.withColumn("bought", F.col("held") & ~before.eqNullSafe(F.col("month_no") - 1)).groupBy("month_no").agg(
        F.count("*").alias("candidates"),
        F.count_if("held").alias("held"),
        F.count_if("bought").alias("bought"),
        (100 * F.avg(F.when(F.col("held"), F.col("gain")))).alias("return_pct"),
        (100 * F.avg("gain")).alias("benchmark_pct"),
    )
    span = closes.agg(F.min("month_no").alias("first"), F.max("month_no").alias("last")).where("first IS NOT NULL")
    spine = span.select(F.explode(F.sequence("first", "last")).alias("month_no"))
    filled = spine.join(months, "month_no", "left").fillna(0)
    # One row a month: the calendar bounds this window, not the data.
    growth = F.product(1 + F.col("return_pct") / 100).over(Window.orderBy("month_no").rowsBetween(Window.unboundedPreceding, 0))
    day = F.make_date(F.floor((F.col("month_no") - 1) / 12).cast("int"), (F.col("month_no") - 1) % 12 + 1, F.lit(1))
    return filled.select(day.alias("month"), "candidates", "held", "bought", "return_pct", "benchmark_pct", (start_level * growth).alias("level"))
