"""Calendar helpers that do not depend on the session time zone.

Candle times are exchange-local TIMESTAMP_NTZ values, so their dates and
period starts are plain wall-clock arithmetic.  Arrival times
(``received_at``) are instants; they are converted with an explicit offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange time is UTC+05:30 all year round.
EXCHANGE_OFFSET_SECONDS = 5 * 3600 + 30 * 60


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exchange_date(instant: str | Column) -> Column:
    """DATE of an instant (TIMESTAMP) on the exchange's UTC+05:30 calendar."""
    secs = F.unix_seconds(_col(instant)) + EXCHANGE_OFFSET_SECONDS
    return F.date_from_unix_date(F.floor(secs / 86400).cast("int"))


def unix_day(ts: str | Column) -> Column:
    """Days since 1970-01-01 of a timestamp's wall-clock date (for range frames)."""
    return F.unix_date(F.to_date(_col(ts)))


def period_start(ts: str | Column, period: str) -> Column:
    """First day (DATE) of the ISO week / month / quarter / year holding ``ts``."""
    if period not in ("week", "month", "quarter", "year"):
        raise ValueError(f"unknown period {period!r}")
    return F.trunc(F.to_date(_col(ts)), period)
