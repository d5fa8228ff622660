"""Candle history of a chosen universe, fetched from the candle service.

The composition the batch run starts from when candles come from the
service rather than the landing log: take all members or the first ``n``, find
their instruments, plan one request per instrument, call the service,
decode the responses and tag every candle with its instrument.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators import universe
from candela.sources.fetch import Transport, fetch_candles
from candela.sources.payloads import ingest_candle_payloads
from candela.sources.requests import plan_candle_requests

HISTORY_COLUMNS = [
    "ISIN_code", "instrument_key", "timestamp", "open", "high", "low", "close", "volume", "open_interest",
]


@dataclass
class FetchedHistory:
    candles: DataFrame
    quarantine: DataFrame
    requests: DataFrame


def fetch_history(requests: DataFrame, transport: Transport, partitions: int | None = None) -> FetchedHistory:
    """Typed candles (9 columns, keys first) from the responses to ``requests``.

    Ranges can overlap: each candle is taken once, whole, from the response of the
    highest priority, then of the latest range.  Candles without a time belong to no
    series and are left out.

    Responses are checkpointed once fetched, so decoding and the quarantine
    read the saved bodies and every request is sent once.
    """
    responses = fetch_candles(requests, transport, partitions=partitions, materialise=True)
    payloads = responses.selectExpr(
        "monotonically_increasing_id() AS request_id", "instrument_key", "http_status", "body",
        "priority", "to_date", "from_date",
    )
    candles, quarantine = ingest_candle_payloads(payloads, origin=["priority", "to_date", "from_date"])
    newest = Window.partitionBy("instrument_key", "timestamp").orderBy(
        F.desc("priority"), F.desc("to_date"), F.desc("from_date"), F.desc("request_id"), "position"
    )
    candles = candles.where("timestamp IS NOT NULL").withColumn("_rn", F.row_number().over(newest)).where("_rn = 1")
    return FetchedHistory(candles.select(*HISTORY_COLUMNS), quarantine, requests)


def candle_history(
    instruments: DataFrame,
    members: DataFrame,
    transport: Transport,
    n: int | None = None,
    interval: str = "day",
    from_date: str = "2024-10-02",
    to_date: str = "2024-11-02",
    partitions: int | None = None,
) -> FetchedHistory:
    """Candles of the members' NSE instruments; with ``n``, of the first ``n`` members by name."""
    chosen = members if n is None else universe.first_n_constituents(members, n).drop("rank")
    requests = plan_candle_requests(universe.select_universe(instruments, chosen), interval, from_date, to_date)
    return fetch_history(requests, transport, partitions)
