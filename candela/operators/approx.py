"""Approximate aggregates for monitoring at scale: sketch-based distinct
counts and quantiles, and heavy-hitter (skew) detection.

All of them aggregate partially on the map side; their per-group state is a
fixed-size sketch, not the group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketches: rank error about n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_instruments_daily(typed: DataFrame) -> DataFrame:
    """Estimated distinct instruments landing candles per interval and candle date."""
    return (
        typed.where(F.col("timestamp").isNotNull())
        .groupBy("interval", F.to_date("timestamp").alias("day"))
        .agg(F.approx_count_distinct("instrument_key", DISTINCT_RSD).alias("approx_instruments"))
    )


def approx_return_quantiles(returns: DataFrame, group: str = "industry") -> DataFrame:
    """Approximate quartiles of the non-null return_pct per group."""
    rows = returns.where(F.col("return_pct").isNotNull())
    q = F.percentile_approx("return_pct", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return rows.groupBy(group).agg(F.count("*").alias("n"), q.alias("_q")).select(
        group,
        "n",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def approx_median_volume(day_candles: DataFrame) -> DataFrame:
    """Approximate median daily volume per instrument."""
    rows = day_candles.where(F.col("volume").isNotNull())
    return rows.groupBy("instrument_key").agg(
        F.count("*").alias("n"),
        F.percentile_approx("volume", 0.5, QUANTILE_ACCURACY).alias("median_volume"),
    )


def heavy_instruments(feed: DataFrame, share: float = 0.015) -> DataFrame:
    """Instruments holding at least ``share`` of all landed rows.

    Row counts per key are exact (a map-side combined count, whose state is
    one counter per key); the total is one count over the table, computed
    before the filter.  With the default 1.5% cut every key above 2% is
    reported and none below 1%.
    """
    total = feed.count()
    counts = feed.groupBy("instrument_key").agg(F.count("*").alias("est_rows"))
    return counts.where(F.col("est_rows") >= F.lit(share * total))
