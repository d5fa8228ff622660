"""The historical-candle service as a Spark data source.

    spark.dataSource.register(CandleService)
    answers = (
        spark.read.format("candle_service")
        .option("base_url", "https://candles.example/v2/historical-candle")
        .option("instruments", "NSE_EQ|INE002A01018,NSE_EQ|INE009A01021")
        .option("from_date", "2015-01-01")
        .option("to_date", "2024-12-31")
        .load()
    )

Long periods are asked for in spans of ``days_per_request`` days, and each
partition sends ``requests_per_partition`` requests, so a read spreads over the
cluster and a lost task repeats only its own requests.  Rows are those of
``fetch_candles``: the request, and its status, body and error.  For a request
list that is itself a large table, use ``fetch_candles``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from candela.sources.fetch import FETCH_SCHEMA, REQUEST_COLUMNS, HttpTransport, Transport


@dataclass
class RequestGroup(InputPartition):
    """Requests that one task sends, one after the other."""

    requests: list[dict]


def date_spans(from_date: str, to_date: str, days: int) -> Iterator[tuple[str, str]]:
    """Consecutive spans of at most ``days`` days that cover both dates and all between."""
    start, end = dt.date.fromisoformat(from_date), dt.date.fromisoformat(to_date)
    while start <= end:
        last = min(end, start + dt.timedelta(days - 1))
        yield start.isoformat(), last.isoformat()
        start = last + dt.timedelta(1)


class CandleServiceReader(DataSourceReader):
    def __init__(self, options: dict[str, str], transport: Transport):
        missing = [name for name in ("instruments", "from_date", "to_date") if not options.get(name)]
        if missing:
            raise ValueError(f"the candle service needs the options {', '.join(missing)}")
        self.options, self.transport = options, transport

    def _number(self, name: str, default: int) -> int:
        number = int(self.options.get(name, default))
        if number < 1:
            raise ValueError(f"{name} must be at least 1, not {number}")
        return number

    def partitions(self) -> list[RequestGroup]:
        interval = self.options.get("interval", "day")
        keys = sorted({key.strip() for key in self.options["instruments"].split(",") if key.strip()})
        spans = list(date_spans(self.options["from_date"], self.options["to_date"], self._number("days_per_request", 3650)))
        requests = [
            dict(zip(REQUEST_COLUMNS, (key, interval, last, first, f"{quote(key, safe='')}/{interval}/{last}/{first}")))
            for key in keys
            for first, last in spans
        ]
        size = self._number("requests_per_partition", 50)
        return [RequestGroup(requests[i : i + size]) for i in range(0, len(requests), size)]

    def read(self, partition: RequestGroup) -> Iterator[tuple]:
        # Spark reads an empty list of partitions as one partition that is None.
        for request in partition.requests if partition else []:
            yield (*(request[column] for column in REQUEST_COLUMNS), 0, *self.transport(request))


class CandleService(DataSource):
    """Override ``transport`` to reach the service by other means than plain HTTP."""

    @classmethod
    def name(cls) -> str:
        return "candle_service"

    def schema(self) -> str:
        return FETCH_SCHEMA

    def transport(self) -> Transport:
        if not self.options.get("base_url"):
            raise ValueError("the candle service needs the option base_url")
        return HttpTransport(self.options["base_url"])

    def reader(self, schema) -> CandleServiceReader:
        return CandleServiceReader(self.options, self.transport())
