"""DuckDB restatements of the per-instrument daily series queries."""

from candela.functions.duckdb_text import div_sql, r2_sql
from candela.operators.universe_sql import ENRICHED_HISTORY_SQL

_W = "PARTITION BY instrument_key ORDER BY timestamp"

DAILY_SUMMARY_SQL = f"""
SELECT e.*,
       {r2_sql('(open + high + low + close) / 4')} AS average_price,
       {r2_sql(div_sql('close - open', 'open') + ' * 100')} AS daily_return,
       {r2_sql('close - open')} AS price_change,
       {r2_sql('high - close')} AS price_range,
       {r2_sql(f'lag(close) OVER ({_W})')} AS last_close,
       {r2_sql('close - ' + r2_sql(f'lag(close) OVER ({_W})'))} AS delta_close,
       {r2_sql(f'avg(close) OVER ({_W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)')} AS sma_3
FROM ({ENRICHED_HISTORY_SQL}) e
"""

DAILY_INDICATORS_SQL = f"""
WITH s AS ({DAILY_SUMMARY_SQL}),
     g AS (SELECT s.*,
                  CASE WHEN delta_close > 0 THEN delta_close ELSE 0 END AS gain,
                  CASE WHEN delta_close < 0 THEN -delta_close ELSE 0 END AS loss
           FROM s),
     a AS (SELECT g.*,
                  avg(gain) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS ag,
                  avg(loss) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS al
           FROM g)
SELECT ISIN_code, company_name, industry, timestamp, open, high, low, close, volume,
       average_price, daily_return, price_change, price_range, delta_close, sma_3,
       {r2_sql('100 - 100 / (1 + ag / nullif(al, 0))')} AS rsi
FROM a
"""

CLOSE_TO_CLOSE_RETURNS_SQL = f"""
SELECT instrument_key, ISIN_code, timestamp, close, prev_close,
       (close / nullif(prev_close, 0) - 1) * 100 AS return_pct
FROM (SELECT e.*, lag(close) OVER ({_W}) AS prev_close FROM ({ENRICHED_HISTORY_SQL}) e) x
"""

LOG_RETURNS_SQL = f"""
SELECT instrument_key, timestamp,
       CASE WHEN close > 0 AND prev_close > 0 THEN ln(close / prev_close) END AS log_return
FROM (SELECT e.*, lag(close) OVER ({_W}) AS prev_close FROM ({ENRICHED_HISTORY_SQL}) e) x
"""

ROLLING_VOLATILITY_20_SQL = f"""
SELECT instrument_key, timestamp, vol AS vol_20, vol * sqrt(252) AS vol_20_annual
FROM (SELECT instrument_key, timestamp,
             CASE WHEN count(log_return) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
                  THEN stddev_samp(log_return) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS vol
      FROM ({LOG_RETURNS_SQL}) r) x
"""

BOLLINGER_BANDS_20_SQL = f"""
WITH b AS (
  SELECT instrument_key, timestamp, close,
         CASE WHEN count(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
              THEN avg(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS middle,
         CASE WHEN count(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
              THEN stddev_pop(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sd
  FROM ({ENRICHED_HISTORY_SQL}) e)
SELECT instrument_key, timestamp, close, middle, middle + 2 * sd AS upper, middle - 2 * sd AS lower,
       (close - (middle - 2 * sd)) / nullif((middle + 2 * sd) - (middle - 2 * sd), 0) AS percent_b
FROM b
"""

SMA_CROSSOVER_SIGNALS_SQL = f"""
WITH s AS (
  SELECT instrument_key, timestamp,
         CASE WHEN count(close) OVER ({_W} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50
              THEN avg(close) OVER ({_W} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma_50,
         CASE WHEN count(close) OVER ({_W} ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) = 200
              THEN avg(close) OVER ({_W} ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END AS sma_200
  FROM ({ENRICHED_HISTORY_SQL}) e),
p AS (SELECT s.*, lag(sma_50) OVER ({_W}) AS p50, lag(sma_200) OVER ({_W}) AS p200 FROM s)
SELECT instrument_key, timestamp, sma_50, sma_200,
       CASE WHEN p50 <= p200 AND sma_50 > sma_200 THEN 'golden'
            WHEN p50 >= p200 AND sma_50 < sma_200 THEN 'death' END AS signal
FROM p
WHERE (p50 <= p200 AND sma_50 > sma_200) OR (p50 >= p200 AND sma_50 < sma_200)
"""

DRAWDOWN_FROM_PEAK_SQL = f"""
SELECT instrument_key, timestamp, close, peak, (close / nullif(peak, 0) - 1) * 100 AS drawdown_pct
FROM (SELECT instrument_key, timestamp, close,
             max(close) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
      FROM ({ENRICHED_HISTORY_SQL}) e) x
"""

MAX_DRAWDOWN_SQL = f"""
WITH d AS ({DRAWDOWN_FROM_PEAK_SQL}),
m AS (SELECT instrument_key, min(drawdown_pct) AS mdd FROM d GROUP BY instrument_key HAVING count(drawdown_pct) > 0),
t AS (SELECT d.instrument_key, min(d.timestamp) AS trough_ts
      FROM d JOIN m ON d.instrument_key = m.instrument_key AND d.drawdown_pct = m.mdd GROUP BY d.instrument_key),
p AS (SELECT d.instrument_key, max(d.timestamp) AS peak_ts
      FROM d JOIN t ON d.instrument_key = t.instrument_key
      WHERE d.timestamp <= t.trough_ts AND d.close = d.peak GROUP BY d.instrument_key)
SELECT m.instrument_key, m.mdd AS max_drawdown_pct, CAST(p.peak_ts AS DATE) AS peak_date,
       CAST(t.trough_ts AS DATE) AS trough_date
FROM m JOIN t USING (instrument_key) LEFT JOIN p USING (instrument_key)
"""

HIGH_LOW_52_WEEK_SQL = f"""
WITH e AS (SELECT *, CAST(timestamp AS DATE) - DATE '1970-01-01' AS dn FROM ({ENRICHED_HISTORY_SQL}) x),
w AS (SELECT instrument_key, timestamp, high, low,
             max(high) OVER (PARTITION BY instrument_key ORDER BY dn RANGE BETWEEN 364 PRECEDING AND CURRENT ROW) AS high_52w,
             min(low) OVER (PARTITION BY instrument_key ORDER BY dn RANGE BETWEEN 364 PRECEDING AND CURRENT ROW) AS low_52w,
             count(*) OVER (PARTITION BY instrument_key ORDER BY dn RANGE BETWEEN 364 PRECEDING AND 1 PRECEDING) AS n_prev,
             max(high) OVER (PARTITION BY instrument_key ORDER BY dn RANGE BETWEEN 364 PRECEDING AND 1 PRECEDING) AS prev_hi,
             min(low) OVER (PARTITION BY instrument_key ORDER BY dn RANGE BETWEEN 364 PRECEDING AND 1 PRECEDING) AS prev_lo
      FROM e)
SELECT instrument_key, timestamp, high_52w, low_52w,
       coalesce(n_prev > 0 AND high = high_52w AND (prev_hi IS NULL OR high > prev_hi), false) AS new_high,
       coalesce(n_prev > 0 AND low = low_52w AND (prev_lo IS NULL OR low < prev_lo), false) AS new_low
FROM w
"""

VOLUME_SPIKE_DAYS_SQL = f"""
SELECT instrument_key, timestamp, volume, avg_20, volume / nullif(avg_20, 0) AS ratio
FROM (SELECT instrument_key, timestamp, volume,
             CASE WHEN count(volume) OVER ({_W} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) = 20
                  THEN avg(volume) OVER ({_W} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS avg_20
      FROM ({ENRICHED_HISTORY_SQL}) e) x
WHERE volume > 3 * avg_20
"""

GAP_DAYS_SQL = f"""
SELECT instrument_key, timestamp, prev_close, open, gap_pct,
       CASE WHEN gap_pct > 0 THEN 'up' ELSE 'down' END AS direction
FROM (SELECT instrument_key, timestamp, lag(close) OVER ({_W}) AS prev_close, open,
             (open / nullif(lag(close) OVER ({_W}), 0) - 1) * 100 AS gap_pct
      FROM ({ENRICHED_HISTORY_SQL}) e) x
WHERE abs(gap_pct) >= 2
"""
