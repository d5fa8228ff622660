"""Column expressions shared by the operators (parsing, rounding, calendar)."""

from candela.functions.parsing import (
    exchange_timestamp,
    instrument_segment,
    isin_of_key,
    parse_number,
    url_encode_path,
)
from candela.functions.rounding import r2, exact_mean_r2, safe_div
from candela.functions.calendar import exchange_date, period_start, unix_day

__all__ = [
    "exchange_timestamp",
    "instrument_segment",
    "isin_of_key",
    "parse_number",
    "url_encode_path",
    "r2",
    "exact_mean_r2",
    "safe_div",
    "exchange_date",
    "period_start",
    "unix_day",
]
