"""Calling the historical-candle service once per planned request.

Requests are a distributed table (see ``candela.sources.requests``); they
are spread over ``partitions`` tasks and each task calls the service for
its requests through a *transport*, a callable taking the request row (a
dict with at least ``request_path``) and returning ``(http_status, body,
error)``.  The response body is kept as text with its status, so decoding
(``candela.sources.payloads``) and failure reports run as ordinary Spark
jobs afterwards.  Task retries repeat a task's requests, so the service
must tolerate repeated GETs; the number of partitions bounds the number of
concurrent connections.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

Transport = Callable[[dict], tuple]

REQUEST_COLUMNS = ["instrument_key", "interval", "to_date", "from_date", "request_path"]
FETCH_SCHEMA = (
    "instrument_key string, interval string, to_date string, from_date string, request_path string, "
    "priority long, http_status int, body string, error string"
)


# Responses that a task holds at a time.
HELD_RESPONSES = 16


class HttpTransport:
    """GET ``<base_url>/<request_path>`` with an ``Accept: application/json`` header.

    Throttling (429), server errors (5xx) and network failures are retried
    up to ``attempts`` times with exponential backoff; the last answer (or
    error) is returned, never raised, so one bad request cannot fail a task.
    """

    RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})

    def __init__(
        self,
        base_url: str,
        timeout: float = 10.0,
        headers: dict[str, str] | None = None,
        attempts: int = 3,
        backoff_seconds: float = 0.5,
        sleep: Callable[[float], None] = time.sleep,
    ):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout
        self.headers = {"Accept": "application/json", **(headers or {})}
        self.attempts = max(1, attempts)
        self.backoff_seconds = backoff_seconds
        self.sleep = sleep

    def _once(self, url: str) -> tuple:
        try:
            req = urllib.request.Request(url, headers=self.headers, method="GET")
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", errors="replace"), None
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc}"

    def __call__(self, request: dict) -> tuple:
        url = f"{self.base_url}/{request['request_path']}"
        result = self._once(url)
        for attempt in range(1, self.attempts):
            status = result[0]
            if status is not None and status not in self.RETRY_STATUSES:
                break
            self.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            result = self._once(url)
        return result


def fetch_candles(
    requests: DataFrame,
    transport: Transport,
    partitions: int | None = None,
    materialise: bool = False,
) -> DataFrame:
    """One response row per request: the request columns plus status, body and error.

    Requests can have a ``priority`` (long, 0 if absent), which their responses keep:
    where responses hold the same candle, the one of the highest priority counts.

    With ``materialise`` the responses are checkpointed to the session's
    checkpoint directory, so later actions (decoding, failure reports) read
    the saved bodies instead of calling the service again.
    """
    spread = requests.repartition(partitions) if partitions else requests

    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), HELD_RESPONSES):
                pdf = batch.iloc[start : start + HELD_RESPONSES]
                results = [transport(row) for row in pdf.to_dict("records")]
                out = pdf[REQUEST_COLUMNS].copy()
                out["priority"] = pdf["priority"] if "priority" in pdf else 0
                out["http_status"] = pd.array([r[0] for r in results], dtype="Int32")
                out["body"] = [r[1] for r in results]
                out["error"] = [r[2] for r in results]
                yield out

    responses = spread.mapInPandas(call_all, FETCH_SCHEMA)
    return responses.checkpoint() if materialise else responses
