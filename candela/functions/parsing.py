"""Parsing of the raw text fields sent by the candle service.

All parsers are pure Spark SQL expressions (no Python UDFs), so they stay
inside whole-stage code generation and never fail a task on dirty input:
anything that does not match the expected shape becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted candle time: exchange-local wall clock with the IST offset,
# e.g. 2024-03-05T09:15:00+05:30.
EXCHANGE_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\+05:30\z"

# A plain decimal number, optionally signed and in exponent form (3150, 3196.35,
# 1.2E+05).  NaN, infinities, hex and Java suffixes such as "1.5d" are rejected.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


WHITE_SPACE = " \t\n\x0b\x0c\r"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exchange_timestamp(ts: str | Column) -> Column:
    """Candle time text -> TIMESTAMP_NTZ in exchange-local wall-clock time.

    Only ``YYYY-MM-DDTHH:MM:SS+05:30`` with a real calendar date and time is
    accepted; the offset is dropped so that a Monday-midnight candle stays on
    Monday whatever the session time zone is.  Other text gives NULL.
    """
    c = _col(ts)
    return F.when(
        c.rlike(EXCHANGE_TS_PATTERN),
        F.substring(c, 1, 19).try_cast("timestamp_ntz"),
    )


def parse_number(text: str | Column) -> Column:
    """Numeric text -> DOUBLE; empty, 'NaN', '-', NULL, other text or a number beyond all doubles -> NULL."""
    t = F.trim(_col(text), F.lit(WHITE_SPACE))
    value = t.try_cast("double")
    return F.when(t.rlike(NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def isin_of_key(key: str | Column) -> Column:
    """Everything after the first '|' of an instrument key, NULL without one.

    A key with two pipes keeps the second one (``NSE_EQ|X|OLD0`` -> ``X|OLD0``).
    """
    k = _col(key)
    pos = F.instr(k, "|")
    return F.when(pos > 0, k.substr(pos + 1, F.length(k)))


def instrument_segment(key: str | Column) -> Column:
    """Text before the first '|' of an instrument key, NULL without one."""
    k = _col(key)
    pos = F.instr(k, "|")
    return F.when(pos > 0, k.substr(F.lit(1), pos - 1))


def url_encode_path(text: str | Column) -> Column:
    """Percent-encode a path segment byte by byte (UTF-8), upper-case hex.

    Every byte outside ``A-Z a-z 0-9 _ . - ~ /`` becomes ``%XX``; so '|' is
    ``%7C`` and a space ``%20``.  Built from Spark's ``url_encode`` (which
    follows HTML form rules) with the few characters where the two rules
    differ patched back, so it runs as a JVM expression.
    """
    encoded = F.url_encode(_col(text))
    # Form encoding writes a space as '+', escapes '~' and '/', and leaves '*' bare.
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("%7E"), F.lit("~"))
    encoded = F.replace(encoded, F.lit("%2F"), F.lit("/"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return encoded
