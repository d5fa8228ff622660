"""DuckDB restatements of the feed queries, over a view named candle_feed."""

from candela.functions.duckdb_text import isin_sql, number_sql, ts_sql

_NUMBERS = ", ".join(
    f"{number_sql(c)} AS {c}" for c in ("open", "high", "low", "close", "volume", "open_interest")
)

# Every landed row typed; repeats kept.
CAST_FEED_CANDLES_SQL = f"""
SELECT batch_id, instrument_key, {isin_sql('instrument_key')} AS ISIN_code, interval,
       {ts_sql('ts')} AS timestamp, {_NUMBERS}, received_at
FROM candle_feed
"""

# Latest delivery (received_at, then batch_id) of every candle with a valid time.
CURRENT_CANDLES_SQL = f"""
SELECT instrument_key, interval, timestamp, open, high, low, close, volume, open_interest,
       batch_id, received_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY instrument_key, interval, timestamp
                                 ORDER BY received_at DESC, batch_id DESC) AS rn
    FROM ({CAST_FEED_CANDLES_SQL}) typed
    WHERE timestamp IS NOT NULL
) ranked
WHERE rn = 1
"""

DAY_CANDLES_SQL = f"SELECT * FROM ({CURRENT_CANDLES_SQL}) cur WHERE interval = 'day'"
MINUTE_CANDLES_SQL = f"SELECT * FROM ({CURRENT_CANDLES_SQL}) cur WHERE interval = '1minute'"
