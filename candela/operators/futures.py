"""Stock futures against their stocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.parsing import WHITE_SPACE

# A future's symbol is its stock's, then year, month and "FUT", as in 24MARFUT.
CONTRACT_SUFFIX = 8


def stocks_of_futures(instruments: DataFrame) -> DataFrame:
    """instrument_key, expiry and stock_key of every stock future whose stock is certain."""
    trimmed = lambda c: F.trim(c, F.lit(WHITE_SPACE))
    named = instruments.select("instrument_key", "segment", "instrument_type", "expiry", trimmed("name").alias("name"), trimmed("tradingsymbol").alias("symbol"))
    symbol = F.col("symbol").substr(F.lit(1), F.length("symbol") - CONTRACT_SUFFIX).alias("symbol")
    futures = named.where("instrument_type = 'FUTSTK' AND expiry IS NOT NULL").select("instrument_key", "expiry", "name", symbol)
    stocks = named.where("segment = 'NSE_EQ'").groupBy("name", "symbol").agg(F.min("instrument_key").alias("stock_key"), F.count("*").alias("stocks"))
    return futures.join(stocks.where("stocks = 1"), ["name", "symbol"]).select("instrument_key", "expiry", "stock_key")


def futures_basis(instruments: DataFrame, day_candles: DataFrame) -> DataFrame:
    """Premium or discount of each future on each day both have a price, also as a yearly rate until expiry."""
    pairs = stocks_of_futures(instruments)
    priced = day_candles.where("close > 0").select("instrument_key", "timestamp", "close")
    future = priced.join(pairs, "instrument_key").withColumnRenamed("close", "future_close")
    stock = priced.select(F.col("instrument_key").alias("stock_key"), "timestamp", F.col("close").alias("stock_close"))
    basis = (F.col("future_close") / F.col("stock_close") - 1) * 100
    days = F.date_diff("expiry", F.to_date("timestamp"))
    return future.join(stock, ["stock_key", "timestamp"]).select(
        "instrument_key",
        "stock_key",
        "timestamp",
        "expiry",
        days.alias("days_to_expiry"),
        "future_close",
        "stock_close",
        basis.alias("basis_pct"),
        F.when(days >= 1, basis * 365 / days).alias("yearly_pct"),
    )
