"""Choosing the processing universe and attaching company attributes.

Instruments and candles are linked to index members by ISIN, the part of
the instrument key after the first '|'.  Only the NSE equity segment
qualifies.  Joins are plain equi-joins on ``ISIN_code``: the member list is
a dimension that grows with the data, so no broadcast is forced; adaptive
execution broadcasts it at run time when its measured size is below
``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.parsing import isin_of_key

NSE_EQUITY = "NSE_EQ"

ENRICHED_COLUMNS = [
    "ISIN_code",
    "instrument_key",
    "company_name",
    "industry",
    "symbol",
    "timestamp",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "open_interest",
]


def select_universe(instruments: DataFrame, members: DataFrame, segment: str = NSE_EQUITY) -> DataFrame:
    """Instruments of ``segment`` whose ISIN is a member's (trimmed, exact) ISIN.

    One row per qualifying instrument and matching distinct member row:
    ``instrument_key, ISIN_code, company_name, industry, symbol``.  The
    segment is the text before the first '|' of the key.
    """
    inst = instruments.where(F.col("instrument_key").startswith(segment + "|")).select(
        "instrument_key", isin_of_key("instrument_key").alias("ISIN_code")
    )
    m = members.select("ISIN_code", "company_name", "industry", "symbol").where(
        F.col("ISIN_code").isNotNull()
    )
    return inst.join(m, "ISIN_code", "inner").select(
        "instrument_key", "ISIN_code", "company_name", "industry", "symbol"
    )


def first_n_constituents(members: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` member rows by company name (byte order), then ISIN.

    ``orderBy().limit()`` plans as a map-side top-n followed by a merge of
    ``n`` rows per task, so the ranking never sorts the whole list; the rank
    is then numbered over at most ``n`` rows.
    """
    order = [F.col("company_name").asc_nulls_first(), F.col("ISIN_code").asc_nulls_last()]
    top = members.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "company_name",
        "industry",
        "symbol",
        "series",
        "ISIN_code",
    )


def enriched_history(day_candles: DataFrame, members: DataFrame) -> DataFrame:
    """Current NSE equity day candles joined to their member rows (12 columns).

    Candles of non-members, other segments and minute-only instruments drop
    out of the inner join.  The key-prefix filter is pushed into the scan.
    The join is on the instrument key, by which the candles already lie
    together, so a long member list does not make them move again.
    """
    # Fetched candles carry an ISIN of their own.
    c = day_candles.where(F.col("instrument_key").startswith(NSE_EQUITY + "|")).drop("ISIN_code")
    m = members.select("ISIN_code", "company_name", "industry", "symbol").where(F.col("ISIN_code").isNotNull())
    m = m.withColumn("instrument_key", F.concat(F.lit(NSE_EQUITY + "|"), "ISIN_code"))
    return c.join(m, "instrument_key", "inner").select(*ENRICHED_COLUMNS)


def member_coverage_report(
    members: DataFrame, instruments: DataFrame, day_candles: DataFrame
) -> DataFrame:
    """Per distinct member ISIN: NSE instrument present, day-candle count and span."""
    isins = (
        members.where(F.col("ISIN_code").isNotNull())
        .groupBy("ISIN_code")
        .agg(F.min("company_name").alias("company_name"))
    )
    nse_key = F.concat(F.lit(NSE_EQUITY + "|"), F.col("ISIN_code"))
    listed = (
        instruments.where(F.col("instrument_key").startswith(NSE_EQUITY + "|"))
        .select(F.col("instrument_key").alias("_key"))
        .distinct()
        .withColumn("_listed", F.lit(True))
    )
    candles = (
        day_candles.where(F.col("instrument_key").startswith(NSE_EQUITY + "|"))
        .groupBy(F.col("instrument_key").alias("_key"))
        .agg(
            F.count("*").alias("candle_days"),
            F.min(F.to_date("timestamp")).alias("first_day"),
            F.max(F.to_date("timestamp")).alias("last_day"),
        )
    )
    keyed = isins.withColumn("_key", nse_key)
    return (
        keyed.join(listed, "_key", "left")
        .join(candles, "_key", "left")
        .select(
            "ISIN_code",
            "company_name",
            F.coalesce("_listed", F.lit(False)).alias("has_instrument"),
            F.coalesce("candle_days", F.lit(0)).cast("long").alias("candle_days"),
            "first_day",
            "last_day",
        )
    )
