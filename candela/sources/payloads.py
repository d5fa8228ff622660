"""Responses of the historical-candle service.

A response body is ``{"status": ..., "data": {"candles": [[time, open,
high, low, close, volume, open_interest], ...]}}`` with candles newest
first.  Bodies are parsed against a declared envelope schema with
``from_json`` (no Python on the executors); positional candle arrays are
read with ``get`` so a short array gives NULL fields instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions.parsing import exchange_timestamp, isin_of_key, parse_number

# Declared response envelope; candle fields are read as text (numbers or
# quoted numbers alike) and typed afterwards.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField(
            "data",
            T.StructType([T.StructField("candles", T.ArrayType(T.StringType()))]),
        ),
    ]
)

CANDLE_POSITIONS = ["timestamp", "open", "high", "low", "close", "volume", "open_interest"]


def _parsed(payloads: DataFrame) -> DataFrame:
    """Add the envelope, the candles (each one an array of text) and whether the body is JSON.

    ``from_json`` also accepts cut-off text and text behind the JSON, so the body
    is tested as the only element of an array.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    only_one = F.try_variant_get(alone, "$[0]", "variant").isNotNull() & F.try_variant_get(alone, "$[1]", "variant").isNull()
    elements = F.transform("_env.data.candles", lambda c: F.from_json(c, T.ArrayType(T.StringType())))
    return (
        payloads.withColumn("_env", F.from_json("body", ENVELOPE_SCHEMA))
        .withColumn("_candles", elements)
        .withColumn("_is_json", F.coalesce(only_one, F.lit(False)))
    )


def outcome() -> Column:
    """Outcome of one parsed request, checked in order."""
    candles = F.col("_candles")
    return (
        F.when(F.col("http_status").isNull(), F.lit("transport_error"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(~F.col("_is_json"), F.lit("unparseable"))
        .when(candles.isNull(), F.lit("no_data"))
        .when(F.size(candles) == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def with_outcome(payloads: DataFrame) -> DataFrame:
    """Parse every response and add its outcome as ``_outcome``."""
    return _parsed(payloads).withColumn("_outcome", outcome())


def ingest_candle_payloads(payloads: DataFrame, origin: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(candles, quarantine).

    Candles: one typed row per element of ``data.candles`` of every
    successful request (overlapping requests are all kept).  With ``origin``,
    these payload columns and the candle's ``position`` in its response follow.
    Quarantine: the request_id, key, status and reason of every failed,
    unparseable or data-less request.
    """
    parsed = with_outcome(payloads)
    good = parsed.where(F.col("_outcome").isin("ok", "empty"))
    element = F.col("_c")
    fields = [F.get(element, i) for i in range(len(CANDLE_POSITIONS))]
    candles = good.select(
        "request_id", "instrument_key", *origin, F.posexplode("_candles").alias("position", "_c")
    ).select(
        "request_id",
        "instrument_key",
        isin_of_key("instrument_key").alias("ISIN_code"),
        exchange_timestamp(fields[0]).alias("timestamp"),
        *[parse_number(f).alias(name) for f, name in zip(fields[1:], CANDLE_POSITIONS[1:])],
        *([*origin, "position"] if origin else []),
    )
    quarantine = parsed.where(~F.col("_outcome").isin("ok", "empty")).select(
        "request_id", "instrument_key", "http_status", F.col("_outcome").alias("reason")
    )
    return candles, quarantine


def payload_failure_report(payloads: DataFrame) -> DataFrame:
    """Requests, candle elements and short elements per outcome."""
    parsed = with_outcome(payloads)
    candles = F.col("_candles")
    ok = F.col("_outcome") == "ok"
    n = F.when(ok, F.size(candles)).otherwise(F.lit(0))
    short = F.when(
        ok, F.size(F.filter(candles, lambda c: F.coalesce(F.size(c), F.lit(0)) < len(CANDLE_POSITIONS)))
    ).otherwise(F.lit(0))
    return parsed.groupBy(F.col("_outcome").alias("outcome")).agg(
        F.count("*").alias("requests"),
        F.sum(n.cast("long")).alias("candles"),
        F.sum(short.cast("long")).alias("short_candles"),
    )
