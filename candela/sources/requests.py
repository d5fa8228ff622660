"""Planning historical-candle requests for the processing universe.

The request list is a distributed table, never a key list collected on
the driver: one row per distinct universe instrument with the service path
``<encoded key>/<interval>/<to>/<from>`` (end date before start date, as
the service expects).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.parsing import url_encode_path


def plan_candle_requests(
    universe: DataFrame, interval: str, from_date: str, to_date: str
) -> DataFrame:
    keys = universe.select("instrument_key").distinct()
    path = F.concat_ws(
        "/", url_encode_path("instrument_key"), F.lit(interval), F.lit(to_date), F.lit(from_date)
    )
    return keys.select(
        "instrument_key",
        F.lit(interval).alias("interval"),
        F.lit(to_date).alias("to_date"),
        F.lit(from_date).alias("from_date"),
        path.alias("request_path"),
    )
