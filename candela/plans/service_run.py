"""The service flow as one run: choose members, plan requests, take the answers, store all results.

The answers come from a live candle service, asked once per request, or from
responses recorded earlier.  A run leaves in its folder the requests, the candles,
the answers that gave none with their reasons, and the summary tables with their
exports; a second run to the same folder replaces them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import universe
from candela.plans.etl_run import EtlOutputs, store_summaries
from candela.sources.answers import service_candles
from candela.sources.fetch import Transport, fetch_candles
from candela.sources.requests import plan_candle_requests

EARLIEST = "2000-01-01"

# Takes the planned requests and returns responses with their request_id and requested_at.
Answers = Callable[[DataFrame], DataFrame]


@dataclass
class RunSettings:
    """What a run asks for: dates as ``YYYY-MM-DD``, both included, and how many members, by name; None takes all."""

    from_date: str | None = None
    to_date: str | None = None
    interval: str = "day"
    members: int | None = None

    def period(self) -> tuple[str, str]:
        """The dates to request; a service has to be given some."""
        return self.from_date or EARLIEST, self.to_date or dt.date.today().isoformat()


@dataclass
class ServiceRun:
    candles: DataFrame
    quarantine: DataFrame
    requests: DataFrame
    summaries: EtlOutputs


def live_answers(transport: Transport, partitions: int | None = None) -> Answers:
    """Ask the service once per request; the responses are saved before they are decoded."""

    def ask(requests: DataFrame) -> DataFrame:
        responses = fetch_candles(requests, transport, partitions, materialise=True)
        return responses.select("*", F.monotonically_increasing_id().alias("request_id"), F.current_timestamp().alias("requested_at"))

    return ask


def recorded_answers(payloads: DataFrame) -> Answers:
    """Take what was recorded for the requested instruments and interval, whatever range it was asked for."""
    return lambda requests: payloads.join(requests.select("instrument_key", "interval"), ["instrument_key", "interval"], "left_semi")


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def member_history(instruments: DataFrame, members: DataFrame, answers: Answers, settings: RunSettings) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(candles, quarantine, requests): each day's candle of the members' instruments once, within the settings' dates."""
    requests = plan_candle_requests(universe.select_universe(instruments, members), settings.interval, *settings.period())
    candles, quarantine = service_candles(answers(requests), settings.interval)
    if settings.from_date:
        candles = candles.where(F.to_date("timestamp") >= settings.from_date)
    if settings.to_date:
        candles = candles.where(F.to_date("timestamp") <= settings.to_date)
    return candles, quarantine, requests


def run_service_flow(
    spark: SparkSession, instruments: DataFrame, members: DataFrame, answers: Answers, out_dir: str, settings: RunSettings | None = None
) -> ServiceRun:
    """The whole run; failed or malformed answers cost only their own candles."""
    settings, out = settings or RunSettings(), out_dir.rstrip("/")
    chosen = members
    if settings.members is not None:
        chosen = universe.first_n_constituents(members, settings.members).drop("rank")
    candles, quarantine, requests = member_history(instruments, chosen, answers, settings)
    candles, quarantine, requests = (
        _store(df, f"{out}/{name}") for df, name in ((candles, "candles"), (quarantine, "quarantine"), (requests, "requests"))
    )
    return ServiceRun(candles, quarantine, requests, store_summaries(candles, chosen, instruments, out, universe_size=None))
