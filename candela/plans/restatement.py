"""Restatement report: which weekly bars change once deliveries after a
cutoff (late candles and corrections) are applied."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.parsing import isin_of_key
from candela.operators import bars, universe
from candela.sources import feed as feed_src

BAR_KEY = ["ISIN_code", "company_name", "industry", "period_start"]


def weekly_from_feed(feed: DataFrame, members: DataFrame) -> DataFrame:
    return bars.weekly_bars(universe.enriched_history(feed_src.day_candles(feed), members))


def restated_bars(before: DataFrame, after: DataFrame, key: list[str] = BAR_KEY) -> DataFrame:
    """Bars added, removed or changed (NULL equal to NULL) between two versions."""
    values = [c for c in before.columns if c not in key]
    b = before.select(*key, *[F.col(c).alias("b_" + c) for c in values], F.lit(True).alias("_in_b"))
    a = after.select(*[F.col(c).alias("k_" + c) for c in key], *[F.col(c).alias("a_" + c) for c in values], F.lit(True).alias("_in_a"))
    same = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col("k_" + c)) for c in key])
    j = b.join(a, same, "full_outer").withColumns(
        {c: F.when(F.col("_in_b").isNull(), F.col("k_" + c)).otherwise(F.col(c)) for c in key}
    )
    differs = reduce(lambda x, y: x | y, [~F.col("b_" + c).eqNullSafe(F.col("a_" + c)) for c in values])
    kind = (
        F.when(F.col("_in_b").isNull(), F.lit("added"))
        .when(F.col("_in_a").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    return (
        j.withColumn("change_kind", kind)
        .where(F.col("change_kind").isNotNull())
        .select(*key, "change_kind", F.col("b_weekly_close").alias("old_close"), F.col("a_weekly_close").alias("new_close"))
    )


def backfill_restatement(feed: DataFrame, members: DataFrame, cutoff: str) -> DataFrame:
    """Weekly bars from deliveries received before ``cutoff`` versus from all deliveries.

    Only companies with a delivery since then can differ, so only those are computed.
    """
    feed = feed.withColumn("_isin", isin_of_key("instrument_key"))
    late = feed.where(F.col("received_at") >= F.lit(cutoff).cast("timestamp")).select("_isin").distinct()
    feed = feed.join(late, "_isin", "left_semi").drop("_isin")
    early = feed.where(F.col("received_at") < F.lit(cutoff).cast("timestamp"))
    return restated_bars(weekly_from_feed(early, members), weekly_from_feed(feed, members))
