"""Total returns with dividends reinvested, from notices of splits, bonus issues and dividends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.parsing import WHITE_SPACE


def valid_actions(notices: DataFrame) -> DataFrame:
    """The actions that stand: ISIN_code, ex_date, ratio, amount.

    A later notice of the same action replaces the earlier one, and a cancelled
    action is void.  Only finite values above 0 count.
    """
    isin = F.trim("isin_code", F.lit(WHITE_SPACE))
    newest = Window.partitionBy("ISIN_code", "ex_date", "action").orderBy(F.desc("announced_at"), F.desc("notice_id"))
    known = notices.withColumn("ISIN_code", isin).withColumn("_rn", F.row_number().over(newest)).where("_rn = 1 AND NOT status <=> 'cancelled'")
    usable = lambda c: F.when((F.col(c) > 0) & (F.col(c) < float("inf")), F.col(c)).alias(c)
    return known.select("ISIN_code", "ex_date", usable("ratio"), usable("amount")).where("ratio IS NOT NULL OR amount IS NOT NULL")


def _later_shares(actions: str, day: Column) -> Column:
    """Shares that one share of ``day`` has become by later splits and bonuses."""
    later = F.filter(actions, lambda a: (a["ex_date"] > day) & a["ratio"].isNotNull())
    return F.aggregate(later, F.lit(1.0), lambda product, a: product * a["ratio"])


def total_return_history(candles: DataFrame, notices: DataFrame, start_level: float = 1000.0) -> DataFrame:
    """Daily total return of every series of ``candles``, whose prices are adjusted for splits and bonuses.

    ``traded_close`` is the price paid on the day.  A dividend counts on the first
    candle from its ex_date on, per share as adjusted prices count them.
    """
    listed = F.sort_array(F.collect_list(F.struct("ex_date", "ratio", "amount"))).alias("actions")
    by_company = valid_actions(notices).groupBy("ISIN_code").agg(listed)
    series = Window.partitionBy("instrument_key").orderBy("timestamp")
    rows = candles.where("close > 0").join(by_company, "ISIN_code", "left")
    rows = rows.withColumns({"day": F.to_date("timestamp"), "before": F.lag("close").over(series), "day_before": F.to_date(F.lag("timestamp").over(series))})
    due = F.filter("actions", lambda a: a["amount"].isNotNull() & (a["ex_date"] > F.col("day_before")) & (a["ex_date"] <= F.col("day")))
    dividend = F.aggregate(due, F.lit(0.0), lambda total, a: total + a["amount"] / _later_shares("actions", a["ex_date"]))
    rows = rows.withColumn("dividend", F.coalesce(dividend, F.lit(0.0)))
    rows = rows.withColumn("total_return_pct", ((F.col("close") + F.col("dividend")) / F.col("before") - 1) * 100)
    growth = F.product(1 + F.coalesce("total_return_pct", F.lit(0.0)) / 100).over(series.rowsBetween(Window.unboundedPreceding, 0))
    return rows.select(
        "instrument_key",
        "ISIN_code",
        "timestamp",
        "close",
        (F.col("close") * F.coalesce(_later_shares("actions", F.col("day")), F.lit(1.0))).alias("traded_close"),
        "dividend",
        "total_return_pct",
        (start_level * growth).alias("level"),
    )
