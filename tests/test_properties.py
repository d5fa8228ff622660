"""Invariants: input order and partitioning do not matter, values stay in range,
and one series never affects another."""

from pyspark.sql import functions as F

from candela import jobs
from candela.operators import bars, daily, universe
from candela.sources import feed as feed_src
from tests.frames import assert_same_rows


def _summary_from(feed, members):
    return daily.daily_indicators(universe.enriched_history(feed_src.day_candles(feed), members))


def test_shuffled_and_repartitioned_input_gives_same_result(spark, sf_small):
    feed = jobs.raw_feed(spark, sf_small)
    members = jobs.members(spark, sf_small)
    base = _summary_from(feed, members)
    shuffled = feed.repartition(7).orderBy(F.rand(seed=3))
    assert_same_rows(_summary_from(shuffled, members), base.toPandas(), sort_cols=["ISIN_code", "timestamp"])


def test_ranges(spark, sf_mid):
    ind = jobs.daily_indicators(spark, sf_mid)
    assert ind.where((F.col("rsi") < 0) | (F.col("rsi") > 100)).count() == 0
    weekly = jobs.weekly_summary(spark, sf_mid)
    bad = weekly.where(
        (F.col("weekly_low") > F.col("weekly_high"))
        | (F.col("weekly_avg_price") > F.col("weekly_high") + 1e-9)
        | (F.col("weekly_avg_price") < F.col("weekly_low") - 1e-9)
    )
    assert bad.count() == 0
    dd = jobs.drawdown_from_peak(spark, sf_mid)
    assert dd.where(F.col("drawdown_pct") > 0).count() == 0


def test_series_are_independent(spark, sf_small):
    feed = jobs.raw_feed(spark, sf_small)
    members = jobs.members(spark, sf_small)
    one = jobs.member_candles(spark, sf_small).select("instrument_key").orderBy("instrument_key").first()[0]
    alone = _summary_from(feed.where(F.col("instrument_key") == one), members)
    together = _summary_from(feed, members).where(F.col("ISIN_code") == one.split("|", 1)[1])
    assert alone.count() > 0
    assert_same_rows(alone, together.toPandas(), sort_cols=["ISIN_code", "timestamp"])


def test_bars_ignore_row_order(spark, sf_small):
    enriched = jobs.member_candles(spark, sf_small)
    base = bars.monthly_bars(enriched)
    reordered = bars.monthly_bars(enriched.repartition(5).orderBy(F.desc("timestamp")))
    assert_same_rows(reordered, base.toPandas(), sort_cols=["ISIN_code", "period_start"])
