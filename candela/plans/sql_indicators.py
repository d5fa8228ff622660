"""Indicators as table functions in SQL, with their number of days as a parameter.

After ``register_indicators`` a query can call them next to the published views::

    SELECT * FROM rsi(TABLE(global_temp.member_candles) PARTITION BY (instrument_key) ORDER BY (timestamp), 14)

Each gives instrument_key, timestamp and value for every row of its table, which
has instrument_key, timestamp and close.  Over large tables it is faster to leave
PARTITION BY out and pass whole series, one after the other::

    TABLE(SELECT ... DISTRIBUTE BY instrument_key SORT BY instrument_key, timestamp)
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators.recursive import wilder_rsi

VALUES = "instrument_key string, timestamp timestamp_ntz, value double"


def simple_average(close: np.ndarray, length: int) -> np.ndarray:
    """Mean of each value and the ``length`` - 1 before it; NaN unless all are there."""
    means = np.full(len(close), np.nan)
    if len(close) >= length:
        means[length - 1 :] = np.lib.stride_tricks.sliding_window_view(close, length).mean(axis=1)
    return means


def _table_function(indicator: Callable[[np.ndarray, int], np.ndarray]) -> type:
    """A table function over series that follow one another; it keeps the last one, which the calendar bounds, until it ends."""

    class Indicator:
        def __init__(self):
            self.last: pa.Table | None = None
            self.length = 0

        def eval(self, rows: pa.RecordBatch, length: pa.Array) -> Iterator[pa.Table]:
            if not rows.num_rows:
                return
            self.length = length[0].as_py()
            if self.length is None or self.length < 1:
                raise ValueError("the number of days must be 1 or more")
            new = pa.Table.from_batches([rows.select(["instrument_key", "timestamp", "close"])])
            held = (pa.concat_tables([self.last, new]) if self.last else new).combine_chunks()
            key = held["instrument_key"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
            starts = np.append(0, np.flatnonzero(np.diff(key)) + 1)
            self.last = held.slice(starts[-1])
            if len(starts) > 1:
                yield self.values(held.slice(0, starts[-1]), starts)

        def terminate(self) -> Iterator[pa.Table]:
            if self.last:
                yield self.values(self.last, np.array([0, len(self.last)]))

        def values(self, series: pa.Table, bounds: np.ndarray) -> pa.Table:
            close = series["close"].cast(pa.float64()).to_numpy()
            value = np.concatenate([indicator(close[i:j], self.length) for i, j in zip(bounds, bounds[1:])])
            return series.select(["instrument_key", "timestamp"]).append_column("value", pa.array(value, from_pandas=True))

    return Indicator


def register_indicators(spark: SparkSession) -> None:
    """Make ``sma`` and ``rsi`` callable in the session's SQL."""
    for name, indicator in {"sma": simple_average, "rsi": lambda close, length: wilder_rsi(close, length)[2]}.items():
        spark.udtf.register(name, F.arrow_udtf(_table_function(indicator), returnType=VALUES))


def _latest(indicator: str, length: int) -> str:
    """Each series' value of an indicator at its latest candle, reduced where the series was computed."""
    return f"""(
    SELECT instrument_key, max(timestamp) AS timestamp, max_by(value, timestamp) AS value
    FROM {indicator}(TABLE(SELECT instrument_key, timestamp, close FROM global_temp.member_candles
                           DISTRIBUTE BY instrument_key SORT BY instrument_key, timestamp), {length})
    GROUP BY instrument_key)"""


STOCK_SCREEN = f"""
WITH latest AS (
    SELECT instrument_key, max(timestamp) AS timestamp, max_by(company_name, timestamp) AS company_name, max_by(close, timestamp) AS close
    FROM global_temp.member_candles GROUP BY instrument_key
)
SELECT l.instrument_key, l.company_name, l.timestamp, l.close,
       a.value AS sma_20, b.value AS sma_50, c.value AS rsi_7, d.value AS rsi_14,
       CASE WHEN l.close IS NULL OR a.value IS NULL OR b.value IS NULL THEN NULL
            WHEN l.close > a.value AND a.value > b.value THEN 'up'
            WHEN l.close < a.value AND a.value < b.value THEN 'down'
            ELSE 'mixed' END AS trend
FROM latest l
JOIN {_latest("sma", 20)} a USING (instrument_key, timestamp)
JOIN {_latest("sma", 50)} b USING (instrument_key, timestamp)
JOIN {_latest("rsi", 7)} c USING (instrument_key, timestamp)
JOIN {_latest("rsi", 14)} d USING (instrument_key, timestamp)
"""


def stock_screen(spark: SparkSession, candles: DataFrame) -> DataFrame:
    """Trend and strength of every series at its latest candle, answered in SQL."""
    candles.createOrReplaceGlobalTempView("member_candles")
    register_indicators(spark)
    return spark.sql(STOCK_SCREEN)
