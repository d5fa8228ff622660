"""DuckDB restatements of the candle-service queries, the version history, the backtest and the market reports."""

from candela.functions.duckdb_text import isin_sql, number_sql, ts_sql
from candela.operators.bars_sql import WEEKLY_SUMMARY_SQL
from candela.operators.daily_sql import DAILY_SUMMARY_SQL
from candela.operators.universe_sql import ENRICHED_HISTORY_SQL, SELECT_UNIVERSE_SQL
from candela.sources.feed_sql import CAST_FEED_CANDLES_SQL, DAY_CANDLES_SQL

NUMBERS = ["open", "high", "low", "close", "volume", "open_interest"]
_NUMBERS = ", ".join(NUMBERS)

# Answers with a candle list, empty ones included.
_ANSWERED = """
SELECT * FROM (SELECT * REPLACE (CASE WHEN coalesce(json_valid(body), false) THEN body END AS body) FROM candle_payloads) v
WHERE http_status = 200 AND coalesce(json_type(body, '$.data.candles'), '') = 'ARRAY' AND interval = 'day'
"""

_ANSWER_CANDLES = f"""
SELECT request_id, instrument_key, requested_at, position, {ts_sql("json_extract_string(c, '$[0]')")} AS timestamp,
       {", ".join(f"{number_sql(f'''json_extract_string(c, '$[{i}]')''')} AS {name}" for i, name in enumerate(NUMBERS, 1))}
FROM (SELECT request_id, instrument_key, requested_at, unnest(cs) AS c, unnest(range(len(cs))) AS position
      FROM (SELECT *, CAST(json_extract(body, '$.data.candles') AS JSON[]) AS cs FROM ({_ANSWERED}) a) b) e
"""

# Each candle from the answer requested last.
SERVICE_CANDLES_SQL = f"""
SELECT {isin_sql('instrument_key')} AS ISIN_code, instrument_key, timestamp, {_NUMBERS}
FROM ({_ANSWER_CANDLES}) x WHERE timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY instrument_key, timestamp ORDER BY requested_at DESC, request_id DESC, position) = 1
"""

CANDLE_HISTORY_SQL = f"""
SELECT * FROM ({SERVICE_CANDLES_SQL}) s WHERE instrument_key IN (SELECT instrument_key FROM ({SELECT_UNIVERSE_SQL}) u)
"""

SERVICE_ETL_RUN_SQL = DAILY_SUMMARY_SQL.replace(DAY_CANDLES_SQL, CANDLE_HISTORY_SQL)

_REAL = lambda c: f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast({c} AS DATE) END"

# Day by day: every date of the period and instrument that no answered request covers.
PLAN_MISSING_REQUESTS_SQL = f"""
WITH r AS (SELECT request_id, instrument_key, {_REAL('from_date')} AS f, {_REAL('to_date')} AS t FROM candle_payloads WHERE interval = 'day'),
d AS (SELECT * FROM r WHERE f IS NOT NULL AND t IS NOT NULL),
a AS (SELECT d.* FROM d SEMI JOIN ({_ANSWERED}) ok USING (request_id)),
cal AS (SELECT CAST(unnest(generate_series(min(f), max(t), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
u AS (SELECT DISTINCT instrument_key FROM ({SELECT_UNIVERSE_SQL}) x),
m AS (SELECT u.instrument_key, cal.day FROM u, cal
      WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.instrument_key = u.instrument_key AND cal.day BETWEEN a.f AND a.t)),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY instrument_key ORDER BY day) AS INTEGER) AS run FROM m),
s AS (SELECT instrument_key, strftime(max(day), '%Y-%m-%d') AS to_date, strftime(min(day), '%Y-%m-%d') AS from_date FROM g GROUP BY instrument_key, run)
SELECT instrument_key, 'day' AS interval, to_date, from_date,
       replace(url_encode(instrument_key), '%2F', '/') || '/day/' || to_date || '/' || from_date AS request_path
FROM s
"""

FEED_SERVICE_RECONCILIATION_SQL = f"""
WITH f AS ({DAY_CANDLES_SQL}), s AS ({SERVICE_CANDLES_SQL}),
a AS (SELECT instrument_key, {_REAL('from_date')} AS f, {_REAL('to_date')} AS t FROM ({_ANSWERED}) ok),
both_sides AS (
  SELECT f.instrument_key, f.timestamp, f.close AS feed_close, s.close AS service_close,
         concat_ws(',', {", ".join(f"CASE WHEN f.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in NUMBERS)}) AS fields
  FROM f JOIN s USING (instrument_key, timestamp))
SELECT instrument_key, timestamp, 'different' AS finding, fields, feed_close, service_close FROM both_sides WHERE fields <> ''
UNION ALL
SELECT instrument_key, timestamp, 'missing_in_feed', NULL, NULL, close FROM s ANTI JOIN f USING (instrument_key, timestamp)
UNION ALL
SELECT instrument_key, timestamp, 'missing_in_service', NULL, close, NULL FROM f ANTI JOIN s USING (instrument_key, timestamp)
WHERE EXISTS (SELECT 1 FROM a WHERE a.instrument_key = f.instrument_key AND CAST(f.timestamp AS DATE) BETWEEN a.f AND a.t)
"""

COMBINED_DAY_CANDLES_SQL = f"""
WITH r AS (
  SELECT instrument_key, timestamp, {_NUMBERS}, 'feed' AS source, received_at AS arrived_at, batch_id AS id, 0 AS position
  FROM ({CAST_FEED_CANDLES_SQL}) f WHERE interval = 'day'
  UNION ALL
  SELECT instrument_key, timestamp, {_NUMBERS}, 'service', requested_at, request_id, position FROM ({_ANSWER_CANDLES}) s)
SELECT instrument_key, timestamp, {_NUMBERS}, source, arrived_at,
       count(*) FILTER (WHERE source = 'feed') OVER candle AS feed_rows, count(*) FILTER (WHERE source = 'service') OVER candle AS service_rows
FROM r WHERE timestamp IS NOT NULL
WINDOW candle AS (PARTITION BY instrument_key, timestamp)
QUALIFY row_number() OVER (PARTITION BY instrument_key, timestamp ORDER BY arrived_at DESC, source, id DESC, position) = 1
"""

CANDLE_VERSION_HISTORY_SQL = f"""
WITH d AS (SELECT * FROM ({CAST_FEED_CANDLES_SQL}) t WHERE timestamp IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY instrument_key, interval, timestamp, received_at ORDER BY batch_id DESC) = 1),
n AS (SELECT *, row_number() OVER c AS place, lag(({_NUMBERS})) OVER c AS before FROM d
      WINDOW c AS (PARTITION BY instrument_key, interval, timestamp ORDER BY received_at)),
v AS (SELECT * FROM n WHERE place = 1 OR before IS DISTINCT FROM ({_NUMBERS}))
SELECT instrument_key, interval, timestamp, row_number() OVER c AS version, {_NUMBERS},
       received_at AS valid_from, lead(received_at) OVER c AS valid_to
FROM v WINDOW c AS (PARTITION BY instrument_key, interval, timestamp ORDER BY received_at)
"""

MOMENTUM_BACKTEST_SQL = f"""
WITH c AS (SELECT instrument_key, CAST(date_trunc('month', timestamp) AS DATE) AS month, arg_max(close, timestamp) AS close
           FROM ({ENRICHED_HISTORY_SQL}) e WHERE close > 0 GROUP BY ALL),
cand AS (SELECT a.instrument_key, CAST(a.month + INTERVAL 1 MONTH AS DATE) AS month, a.close / b.close AS momentum,
                coalesce(n.close / a.close - 1, 0) AS gain
         FROM c a JOIN c b ON b.instrument_key = a.instrument_key AND b.month = a.month - INTERVAL 3 MONTH
         LEFT JOIN c n ON n.instrument_key = a.instrument_key AND n.month = a.month + INTERVAL 1 MONTH),
h AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY momentum DESC, instrument_key)
                <= (count(*) OVER (PARTITION BY month) + 9) // 10 AS held FROM cand),
m AS (SELECT month, count(*) AS candidates, count(*) FILTER (WHERE held) AS held,
             count(*) FILTER (WHERE held AND NOT EXISTS (SELECT 1 FROM h p WHERE p.held AND p.instrument_key = h.instrument_key
                                                                        AND p.month = h.month - INTERVAL 1 MONTH)) AS bought,
             100 * avg(gain) FILTER (WHERE held) AS return_pct, 100 * avg(gain) AS benchmark_pct
      FROM h GROUP BY month),
s AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM c)
SELECT s.month, coalesce(candidates, 0) AS candidates, coalesce(held, 0) AS held, coalesce(bought, 0) AS bought,
       coalesce(return_pct, 0) AS return_pct, coalesce(benchmark_pct, 0) AS benchmark_pct,
       1000 * product(1 + coalesce(return_pct, 0) / 100) OVER (ORDER BY s.month) AS level
FROM s LEFT JOIN m USING (month)
"""

# Every delivery against every earlier market price.
MARKET_PRICE_AT_DELIVERY_SQL = f"""
WITH d AS (SELECT DISTINCT batch_id, received_at FROM candle_feed),
p AS (SELECT DISTINCT timestamp, close, received_at, batch_id FROM ({CAST_FEED_CANDLES_SQL}) t
      WHERE instrument_key = 'NSE_EQ|INQZZ0000019' AND interval = '1minute' AND timestamp IS NOT NULL AND close > 0),
best AS (SELECT d.batch_id, d.received_at, max((p.timestamp, p.received_at, p.batch_id, p.close)) AS b
         FROM d JOIN p ON p.received_at <= d.received_at GROUP BY ALL)
SELECT d.batch_id, d.received_at, b[1] AS market_time, b[4] AS market_close, b[2] AS known_since
FROM d LEFT JOIN best USING (batch_id, received_at)
"""

TOTAL_RETURN_HISTORY_SQL = f"""
WITH a AS (SELECT trim(isin_code) AS isin, ex_date, action, status,
                  CASE WHEN ratio > 0 AND isfinite(ratio) THEN ratio END AS ratio, CASE WHEN amount > 0 AND isfinite(amount) THEN amount END AS amount
           FROM corporate_actions
           QUALIFY row_number() OVER (PARTITION BY trim(isin_code), ex_date, action ORDER BY announced_at DESC, notice_id DESC) = 1),
v AS (SELECT * FROM a WHERE status IS DISTINCT FROM 'cancelled'),
paid AS (SELECT isin, ex_date, amount / coalesce((SELECT product(ratio) FROM v r WHERE r.isin = v.isin AND r.ex_date > v.ex_date), 1) AS amount
         FROM v WHERE amount IS NOT NULL),
c AS (SELECT *, CAST(timestamp AS DATE) AS day, lag(close) OVER s AS before, CAST(lag(timestamp) OVER s AS DATE) AS day_before
      FROM ({ENRICHED_HISTORY_SQL}) e WHERE close > 0 WINDOW s AS (PARTITION BY instrument_key ORDER BY timestamp)),
r AS (SELECT *, coalesce((SELECT sum(amount) FROM paid p WHERE p.isin = c.ISIN_code AND p.ex_date > c.day_before AND p.ex_date <= c.day), 0) AS dividend,
             coalesce((SELECT product(ratio) FROM v WHERE v.isin = c.ISIN_code AND v.ex_date > c.day), 1) AS shares FROM c)
SELECT instrument_key, ISIN_code, timestamp, close, close * shares AS traded_close, dividend,
       ((close + dividend) / before - 1) * 100 AS total_return_pct,
       1000 * product(coalesce((close + dividend) / before, 1)) OVER (PARTITION BY instrument_key ORDER BY timestamp) AS level
FROM r
"""

FUTURES_BASIS_SQL = f"""
WITH i AS (SELECT instrument_key, trim(name) AS name, trim(tradingsymbol) AS symbol, instrument_type,
                  CASE WHEN regexp_full_match(expiry, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(expiry AS DATE) END AS expiry
           FROM instrument_master WHERE strpos(instrument_key, '|') > 0),
s AS (SELECT f.instrument_key, f.expiry, min(e.instrument_key) AS stock_key
      FROM i f JOIN i e ON starts_with(e.instrument_key, 'NSE_EQ|') AND e.name = f.name AND e.symbol = left(f.symbol, greatest(length(f.symbol) - 8, 0))
      WHERE f.instrument_type = 'FUTSTK' AND f.expiry IS NOT NULL GROUP BY ALL HAVING count(*) = 1),
d AS (SELECT * FROM ({DAY_CANDLES_SQL}) x WHERE close > 0),
b AS (SELECT s.*, f.timestamp, CAST(s.expiry - CAST(f.timestamp AS DATE) AS INTEGER) AS days_to_expiry, f.close AS future_close, e.close AS stock_close,
             (f.close / e.close - 1) * 100 AS basis_pct
      FROM s JOIN d f ON f.instrument_key = s.instrument_key JOIN d e ON e.instrument_key = s.stock_key AND e.timestamp = f.timestamp)
SELECT instrument_key, stock_key, timestamp, expiry, days_to_expiry, future_close, stock_close, basis_pct,
       CASE WHEN days_to_expiry >= 1 THEN basis_pct * 365 / days_to_expiry END AS yearly_pct
FROM b
"""

VOLUME_WEIGHTED_WEEKLY_BARS_SQL = f"""
WITH v AS (SELECT ISIN_code, company_name, industry, CAST(date_trunc('week', CAST(timestamp AS DATE)) AS DATE) AS period_start,
                  sum(volume) AS weekly_volume,
                  sum(CAST(round(close * 10000) AS HUGEINT) * CAST(round(volume * 100) AS HUGEINT)) FILTER (WHERE close IS NOT NULL AND volume > 0) AS pv,
                  sum(CAST(round(volume * 100) AS HUGEINT)) FILTER (WHERE close IS NOT NULL AND volume > 0) AS w
           FROM ({ENRICHED_HISTORY_SQL}) e GROUP BY ALL)
SELECT b.ISIN_code, b.company_name, b.industry, week_of_year, weekly_open, weekly_high, weekly_low, weekly_close, weekly_volume, weekly_avg_price,
       CAST((2 * pv + 100 * w) // (200 * w) AS DOUBLE) / 100 AS weekly_vwap, b.period_start
FROM ({WEEKLY_SUMMARY_SQL}) b JOIN v ON v.ISIN_code = b.ISIN_code AND v.company_name IS NOT DISTINCT FROM b.company_name
     AND v.industry IS NOT DISTINCT FROM b.industry AND v.period_start = b.period_start
"""
