"""DuckDB restatements of the data-quality, intraday and cross-section reports."""

from candela.functions.duckdb_text import isin_sql, number_sql, segment_sql, ts_sql
from candela.operators.daily_sql import CLOSE_TO_CLOSE_RETURNS_SQL
from candela.operators.universe_sql import ENRICHED_HISTORY_SQL
from candela.sources.feed_sql import CAST_FEED_CANDLES_SQL, CURRENT_CANDLES_SQL, DAY_CANDLES_SQL, MINUTE_CANDLES_SQL

_TYPED_RAW = f"""
SELECT f.*, {ts_sql('ts')} AS t_timestamp, {number_sql('open')} AS t_open, {number_sql('high')} AS t_high,
       {number_sql('low')} AS t_low, {number_sql('close')} AS t_close, {number_sql('volume')} AS t_volume
FROM candle_feed f
"""

QUARANTINE_BAD_CANDLES_SQL = f"""
SELECT batch_id, instrument_key, interval, ts, reason FROM (
  SELECT *, CASE
    WHEN t_timestamp IS NULL THEN 'bad_time'
    WHEN t_open IS NULL OR t_high IS NULL OR t_low IS NULL OR t_close IS NULL THEN 'missing_price'
    WHEN t_volume IS NULL THEN 'missing_volume'
    WHEN t_open <= 0 OR t_high <= 0 OR t_low <= 0 OR t_close <= 0 THEN 'non_positive_price'
    WHEN t_high < t_low OR t_open < t_low OR t_open > t_high OR t_close < t_low OR t_close > t_high THEN 'inconsistent'
  END AS reason
  FROM ({_TYPED_RAW}) t) x
WHERE reason IS NOT NULL
"""

CANDLE_QUALITY_BY_INSTRUMENT_SQL = f"""
WITH t AS ({_TYPED_RAW}),
r AS (SELECT instrument_key, interval, count(*) AS rows, count(DISTINCT batch_id) AS batches,
             count(*) FILTER (WHERE t_timestamp IS NULL) AS bad_time_rows,
             count(*) FILTER (WHERE t_timestamp IS NOT NULL AND (t_open IS NULL OR t_high IS NULL OR t_low IS NULL OR t_close IS NULL)) AS null_price_rows,
             min(t_timestamp) AS first_ts, max(t_timestamp) AS last_ts
      FROM t GROUP BY instrument_key, interval),
d AS (SELECT instrument_key, interval, count(*) AS distinct_rows FROM
        (SELECT DISTINCT batch_id, instrument_key, interval, ts, open, high, low, close, volume, open_interest, received_at FROM t) x
      GROUP BY instrument_key, interval),
c AS (SELECT instrument_key, interval, count(*) AS candles, count(*) FILTER (WHERE versions > 1) AS revised
      FROM (SELECT instrument_key, interval, t_timestamp,
                   count(DISTINCT (open, high, low, close, volume, open_interest)) AS versions
            FROM t WHERE t_timestamp IS NOT NULL GROUP BY instrument_key, interval, t_timestamp) y
      GROUP BY instrument_key, interval)
SELECT r.instrument_key, r.interval, r.rows, r.batches, coalesce(c.candles, 0) AS candles,
       r.bad_time_rows, r.null_price_rows, r.rows - d.distinct_rows AS exact_repeat_rows,
       coalesce(c.revised, 0) AS revised_candles, r.first_ts, r.last_ts
FROM r JOIN d USING (instrument_key, interval) LEFT JOIN c USING (instrument_key, interval)
"""

CANDLE_REVISIONS_SQL = f"""
WITH t AS (SELECT * FROM ({CAST_FEED_CANDLES_SQL}) x WHERE timestamp IS NOT NULL)
SELECT instrument_key, interval, timestamp, count(DISTINCT batch_id) AS deliveries,
       arg_min(received_at, (received_at, batch_id)) AS first_received_at,
       arg_min_null(close, (received_at, batch_id)) AS first_close,
       arg_min_null(volume, (received_at, batch_id)) AS first_volume,
       arg_max(received_at, (received_at, batch_id)) AS last_received_at,
       arg_max_null(close, (received_at, batch_id)) AS last_close,
       arg_max_null(volume, (received_at, batch_id)) AS last_volume
FROM t
GROUP BY instrument_key, interval, timestamp
HAVING count(DISTINCT (open, high, low, close, volume, open_interest)) > 1
"""

FORMING_CANDLE_CORRECTIONS_SQL = f"""
WITH t AS (SELECT DISTINCT batch_id, instrument_key, interval, timestamp, close, volume, received_at
           FROM ({CAST_FEED_CANDLES_SQL}) x WHERE interval = '1minute' AND timestamp IS NOT NULL),
f AS (SELECT *, first_value(batch_id) OVER w AS fb, first_value(close) OVER w AS final_close,
             first_value(volume) OVER w AS final_volume
      FROM t WINDOW w AS (PARTITION BY instrument_key, interval, timestamp ORDER BY received_at DESC, batch_id DESC))
SELECT batch_id, instrument_key, timestamp, close, volume, final_close, final_volume,
       volume / nullif(final_volume, 0) AS volume_ratio
FROM f
WHERE batch_id <> fb AND (close IS DISTINCT FROM final_close OR volume IS DISTINCT FROM final_volume)
"""

LATE_CANDLE_ARRIVALS_SQL = f"""
SELECT DISTINCT batch_id, instrument_key, timestamp, received_at,
       CAST(date_diff('day', CAST(timestamp AS DATE),
            CAST(timezone('UTC', received_at) + INTERVAL 330 MINUTE AS DATE)) AS INTEGER) AS lag_days
FROM ({CAST_FEED_CANDLES_SQL}) x
WHERE interval = 'day' AND timestamp IS NOT NULL
  AND date_diff('day', CAST(timestamp AS DATE), CAST(timezone('UTC', received_at) + INTERVAL 330 MINUTE AS DATE)) > 1
"""

DUPLICATE_DELIVERIES_SQL = """
WITH c AS (SELECT batch_id, instrument_key, interval, ts, count(*) AS copies, min(received_at) AS received_at
           FROM candle_feed GROUP BY batch_id, instrument_key, interval, ts)
SELECT batch_id, min(instrument_key) AS instrument_key, min(received_at) AS received_at,
       count(*) AS distinct_rows, sum(copies) AS total_rows, max(copies) AS copies
FROM c GROUP BY batch_id HAVING max(copies) > 1
"""

MISSING_TRADING_DAYS_SQL = f"""
WITH d AS (SELECT DISTINCT instrument_key, CAST(timestamp AS DATE) AS day FROM ({DAY_CANDLES_SQL}) x),
cal AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT day FROM d) y),
have AS (SELECT d.instrument_key, cal.n FROM d JOIN cal USING (day)),
span AS (SELECT instrument_key, min(n) AS lo, max(n) AS hi FROM have GROUP BY instrument_key),
miss AS (SELECT s.instrument_key, cal.n, cal.day FROM span s JOIN cal ON cal.n BETWEEN s.lo AND s.hi
         WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.instrument_key = s.instrument_key AND h.n = cal.n)),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY instrument_key ORDER BY n) AS run FROM miss)
SELECT instrument_key, day AS missing_date, min(day) OVER (PARTITION BY instrument_key, run) AS gap_start
FROM runs
"""

CANDLES_IN_DATE_RANGE_SQL = f"""
SELECT * FROM ({DAY_CANDLES_SQL}) x
WHERE CAST(timestamp AS DATE) BETWEEN DATE '2024-10-02' AND DATE '2024-11-02'
"""

MINUTE_TO_DAILY_BARS_SQL = f"""
SELECT instrument_key, CAST(timestamp AS DATE) AS day,
       arg_min_null(open, timestamp) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, timestamp) AS close, sum(volume) AS volume, count(*) AS minutes,
       min(timestamp) AS first_minute, max(timestamp) AS last_minute
FROM ({MINUTE_CANDLES_SQL}) m
GROUP BY instrument_key, CAST(timestamp AS DATE)
"""

MINUTE_BARS_30_SQL = f"""
WITH m AS (SELECT *, hour(timestamp) * 60 + minute(timestamp) - 555 AS off FROM ({MINUTE_CANDLES_SQL}) x),
b AS (SELECT *, CAST(timestamp AS DATE) + to_minutes(CAST(555 + 30 * least(off // 30, 12) AS BIGINT)) AS bar_start
      FROM m WHERE off >= 0)
SELECT instrument_key, CAST(bar_start AS TIMESTAMP) AS bar_start, arg_min_null(open, timestamp) AS open, max(high) AS high,
       min(low) AS low, arg_max_null(close, timestamp) AS close, sum(volume) AS volume, count(*) AS minutes
FROM b GROUP BY instrument_key, bar_start
"""

INTRADAY_VWAP_SQL = f"""
WITH m AS (SELECT *, (high + low + close) / 3 AS tp FROM ({MINUTE_CANDLES_SQL}) x),
w AS (SELECT instrument_key, timestamp, close, volume,
             sum(coalesce(volume, 0)) OVER win AS cum_volume,
             sum(CASE WHEN tp IS NOT NULL AND volume IS NOT NULL THEN tp * volume ELSE 0 END) OVER win AS pv,
             sum(CASE WHEN tp IS NOT NULL AND volume IS NOT NULL THEN volume ELSE 0 END) OVER win AS v
      FROM m WINDOW win AS (PARTITION BY instrument_key, CAST(timestamp AS DATE) ORDER BY timestamp
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT instrument_key, timestamp, close, volume, cum_volume, CASE WHEN v <> 0 THEN pv / v END AS vwap FROM w
"""

OPENING_RANGE_SQL = f"""
WITH m AS (SELECT *, hour(timestamp) * 60 + minute(timestamp) AS mod FROM ({MINUTE_CANDLES_SQL}) x),
g AS (SELECT instrument_key, CAST(timestamp AS DATE) AS day,
             count(*) FILTER (WHERE mod BETWEEN 555 AND 569) AS n_in,
             max(high) FILTER (WHERE mod BETWEEN 555 AND 569) AS range_high,
             min(low) FILTER (WHERE mod BETWEEN 555 AND 569) AS range_low,
             max(high) FILTER (WHERE mod >= 570) AS lh, min(low) FILTER (WHERE mod >= 570) AS ll,
             arg_max_null(close, timestamp) AS day_close
      FROM m GROUP BY instrument_key, CAST(timestamp AS DATE))
SELECT instrument_key, day, range_high, range_low, coalesce(lh > range_high, false) AS broke_up,
       coalesce(ll < range_low, false) AS broke_down, day_close
FROM g WHERE n_in > 0
"""

INTRADAY_VOLUME_PROFILE_SQL = f"""
WITH m AS (SELECT instrument_key, timestamp, volume,
                  sum(volume) OVER (PARTITION BY instrument_key, CAST(timestamp AS DATE)) AS total
           FROM ({MINUTE_CANDLES_SQL}) x WHERE volume IS NOT NULL)
SELECT instrument_key, strftime(timestamp, '%H:%M') AS minute_of_day, avg(volume / total) AS avg_share,
       count(*) AS days
FROM m WHERE total <> 0 GROUP BY instrument_key, strftime(timestamp, '%H:%M')
"""

_RETURNS_WITH_INDUSTRY = f"""
SELECT r.*, e.industry FROM ({CLOSE_TO_CLOSE_RETURNS_SQL}) r
JOIN ({ENRICHED_HISTORY_SQL}) e USING (instrument_key, timestamp)
"""

INDUSTRY_DAILY_RETURNS_SQL = f"""
SELECT industry, CAST(timestamp AS DATE) AS day, count(*) AS instruments, avg(return_pct) AS avg_return_pct,
       count(*) FILTER (WHERE return_pct > 0) AS advancers, count(*) FILTER (WHERE return_pct < 0) AS decliners,
       count(*) - count(*) FILTER (WHERE return_pct > 0) - count(*) FILTER (WHERE return_pct < 0) AS unchanged
FROM ({_RETURNS_WITH_INDUSTRY}) x WHERE return_pct IS NOT NULL
GROUP BY industry, CAST(timestamp AS DATE)
"""

RETURN_PERCENTILE_RANK_SQL = f"""
SELECT instrument_key, CAST(timestamp AS DATE) AS day, return_pct,
       percent_rank() OVER (PARTITION BY CAST(timestamp AS DATE) ORDER BY return_pct) AS pct_rank
FROM ({CLOSE_TO_CLOSE_RETURNS_SQL}) r WHERE return_pct IS NOT NULL
"""

TURNOVER_BY_INDUSTRY_MONTH_SQL = f"""
SELECT industry, CAST(date_trunc('month', CAST(timestamp AS DATE)) AS DATE) AS month_start,
       sum(close * volume) AS turnover, count(DISTINCT instrument_key) AS instruments, count(*) AS candles
FROM ({ENRICHED_HISTORY_SQL}) e WHERE close IS NOT NULL AND volume IS NOT NULL
GROUP BY industry, month_start
"""

CROSS_LISTING_DIVERGENCE_SQL = f"""
WITH d AS ({DAY_CANDLES_SQL})
SELECT substr(n.instrument_key, 8) AS ISIN_code, CAST(n.timestamp AS DATE) AS day, n.close AS nse_close,
       b.close AS bse_close, (n.close - b.close) / nullif(n.close, 0) * 100 AS spread_pct
FROM d n JOIN d b ON starts_with(n.instrument_key, 'NSE_EQ|') AND starts_with(b.instrument_key, 'BSE_EQ|')
 AND substr(n.instrument_key, 8) = substr(b.instrument_key, 8) AND CAST(n.timestamp AS DATE) = CAST(b.timestamp AS DATE)
"""

EQUAL_WEIGHT_INDEX_SQL = f"""
WITH d AS (SELECT CAST(timestamp AS DATE) AS day, count(return_pct) AS constituents, avg(return_pct) AS mean_return_pct
           FROM ({CLOSE_TO_CLOSE_RETURNS_SQL}) r GROUP BY CAST(timestamp AS DATE)),
f AS (SELECT *, CASE WHEN row_number() OVER (ORDER BY day) = 1 THEN 1.0
                     ELSE 1 + coalesce(mean_return_pct, 0) / 100 END AS factor FROM d)
SELECT day, constituents, mean_return_pct,
       1000 * product(factor) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level
FROM f
"""


def _top_movers_sql(descending: bool) -> str:
    from candela.operators.daily_sql import DAILY_SUMMARY_SQL

    order = "DESC" if descending else "ASC"
    return f"""
SELECT day, CAST(rank AS INTEGER) AS rank, instrument_key, company_name, daily_return FROM (
  SELECT CAST(timestamp AS DATE) AS day, instrument_key, company_name, daily_return,
         row_number() OVER (PARTITION BY CAST(timestamp AS DATE) ORDER BY daily_return {order}, instrument_key ASC) AS rank
  FROM ({DAILY_SUMMARY_SQL}) s WHERE daily_return IS NOT NULL) x
WHERE rank <= 10
"""


TOP_GAINERS_DAILY_SQL = _top_movers_sql(True)
TOP_LOSERS_DAILY_SQL = _top_movers_sql(False)


def _weekly_leaders_sql() -> str:
    from candela.operators.bars_sql import WEEKLY_SUMMARY_SQL

    return f"""
SELECT industry, period_start, CAST(rank AS INTEGER) AS rank, ISIN_code, company_name, weekly_return FROM (
  SELECT *, row_number() OVER (PARTITION BY industry, period_start ORDER BY weekly_return DESC, ISIN_code ASC) AS rank
  FROM ({WEEKLY_SUMMARY_SQL}) w WHERE weekly_return IS NOT NULL) x
WHERE rank <= 3
"""


INDUSTRY_WEEKLY_LEADERS_SQL = _weekly_leaders_sql()

PAYLOAD_FAILURE_REPORT_SQL = """
WITH v AS (SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS js FROM candle_payloads),
p AS (
  SELECT *, CASE
      WHEN http_status IS NULL THEN 'transport_error'
      WHEN http_status <> 200 THEN 'http_error'
      WHEN js IS NULL THEN 'unparseable'
      WHEN coalesce(json_type(js, '$.data.candles'), '') <> 'ARRAY' THEN 'no_data'
      WHEN json_array_length(js, '$.data.candles') = 0 THEN 'empty'
      ELSE 'ok' END AS outcome
  FROM v),
q AS (SELECT *, CASE WHEN outcome = 'ok' THEN js END AS okjs FROM p)
SELECT outcome, count(*) AS requests,
       coalesce(sum(json_array_length(okjs, '$.data.candles')), 0) AS candles,
       coalesce(sum((SELECT count(*) FROM unnest(CAST(json_extract(okjs, '$.data.candles') AS JSON[])) AS u(c)
                     WHERE coalesce(json_array_length(u.c), 0) < 7)), 0) AS short_candles
FROM q GROUP BY outcome
"""

INGEST_CANDLE_PAYLOADS_SQL = f"""
WITH v AS (SELECT request_id, instrument_key, http_status,
                  CASE WHEN coalesce(json_valid(body), false) THEN body END AS body FROM candle_payloads),
ok AS (
  SELECT request_id, instrument_key, body FROM v
  WHERE http_status = 200 AND coalesce(json_type(body, '$.data.candles'), '') = 'ARRAY'),
e AS (SELECT request_id, instrument_key, unnest(CAST(json_extract(body, '$.data.candles') AS JSON[])) AS c FROM ok),
f AS (SELECT request_id, instrument_key, json_extract_string(c, '$[0]') AS t, json_extract_string(c, '$[1]') AS o,
             json_extract_string(c, '$[2]') AS h, json_extract_string(c, '$[3]') AS l, json_extract_string(c, '$[4]') AS cl,
             json_extract_string(c, '$[5]') AS v, json_extract_string(c, '$[6]') AS oi FROM e)
SELECT request_id, instrument_key, {isin_sql('instrument_key')} AS ISIN_code, {ts_sql('t')} AS timestamp,
       {number_sql('o')} AS open, {number_sql('h')} AS high, {number_sql('l')} AS low, {number_sql('cl')} AS close,
       {number_sql('v')} AS volume, {number_sql('oi')} AS open_interest
FROM f
"""

LOAD_INSTRUMENT_MASTER_SQL = f"""
SELECT instrument_key, {segment_sql('instrument_key')} AS segment, {isin_sql('instrument_key')} AS instrument_id,
       exchange_token, tradingsymbol, name,
       CASE WHEN regexp_full_match(expiry, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(expiry AS DATE) END AS expiry,
       {number_sql('strike')} AS strike, {number_sql('tick_size')} AS tick_size,
       CASE WHEN regexp_full_match(trim(lot_size), '[+-]?[0-9]+') THEN TRY_CAST(trim(lot_size) AS INTEGER) END AS lot_size,
       instrument_type, option_type, exchange
FROM instrument_master WHERE strpos(instrument_key, '|') > 0
"""

INSTRUMENT_MASTER_PROFILE_SQL = f"""
SELECT coalesce({segment_sql('instrument_key')}, '<malformed>') AS segment, instrument_type,
       count(*) AS instruments, count(expiry) AS with_expiry,
       count(*) FILTER (WHERE length(instrument_key) - length(replace(instrument_key, '|', '')) > 1) AS extra_pipe
FROM instrument_master GROUP BY ALL
"""

# Most recent current candle per instrument and interval.
STREAM_LATEST_CANDLE_SQL = f"""
SELECT instrument_key, interval, timestamp, close, volume, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY instrument_key, interval ORDER BY timestamp DESC) AS rn
  FROM ({CURRENT_CANDLES_SQL}) c) x
WHERE rn = 1
"""

# Landed rows and distinct batches per UTC hour of arrival and interval.
STREAM_ARRIVALS_PER_HOUR_SQL = """
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS window_start, interval,
       count(*) AS rows, count(DISTINCT batch_id) AS batches
FROM candle_feed GROUP BY ALL
"""


def _backfill_sql(cutoff: str) -> str:
    from candela.operators.bars_sql import WEEKLY_SUMMARY_SQL

    early = WEEKLY_SUMMARY_SQL.replace(
        "FROM candle_feed", f"FROM (SELECT * FROM candle_feed WHERE received_at < TIMESTAMPTZ '{cutoff}') candle_feed"
    )
    values = ["week_of_year", "weekly_open", "weekly_high", "weekly_low", "weekly_close", "weekly_avg_price",
              "weekly_price_range", "weekly_return", "sma_3_week"]
    differs = " OR ".join(f"b.{v} IS DISTINCT FROM a.{v}" for v in values)
    return f"""
WITH b AS ({early}), a AS ({WEEKLY_SUMMARY_SQL})
SELECT coalesce(a.ISIN_code, b.ISIN_code) AS ISIN_code, coalesce(a.company_name, b.company_name) AS company_name,
       coalesce(a.industry, b.industry) AS industry, coalesce(a.period_start, b.period_start) AS period_start,
       CASE WHEN b.period_start IS NULL THEN 'added' WHEN a.period_start IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       b.weekly_close AS old_close, a.weekly_close AS new_close
FROM b FULL OUTER JOIN a
  ON a.ISIN_code IS NOT DISTINCT FROM b.ISIN_code AND a.company_name IS NOT DISTINCT FROM b.company_name
 AND a.industry IS NOT DISTINCT FROM b.industry AND a.period_start = b.period_start
WHERE b.period_start IS NULL OR a.period_start IS NULL OR {differs}
"""


# Weekly bars changed by deliveries received on or after 2024-07-01 UTC.
BACKFILL_RESTATEMENT_SQL = _backfill_sql("2024-07-01 00:00:00+00")


def _rotation_sql() -> str:
    from candela.operators.bars_sql import MONTHLY_SUMMARY_SQL

    return f"""
WITH p AS (SELECT industry, period_start, count(*) AS members, avg(monthly_return) AS mean_return
           FROM ({MONTHLY_SUMMARY_SQL}) m WHERE monthly_return IS NOT NULL GROUP BY industry, period_start),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY period_start ORDER BY mean_return DESC, industry ASC NULLS LAST) AS INTEGER) AS rank FROM p)
SELECT period_start, industry, members, mean_return, rank,
       CAST(lag(rank) OVER (PARTITION BY industry ORDER BY period_start) - rank AS INTEGER) AS rank_change
FROM r
"""


def _divergence_sql() -> str:
    from candela.operators.daily_sql import DAILY_INDICATORS_SQL

    w = "PARTITION BY ISIN_code ORDER BY timestamp ROWS BETWEEN 19 PRECEDING AND CURRENT ROW"
    return f"""
WITH x AS (SELECT ISIN_code, company_name, timestamp, close, rsi,
                  count(close) OVER ({w}) AS n, max(close) OVER ({w}) AS hc, min(close) OVER ({w}) AS lc,
                  max(rsi) OVER ({w}) AS hr, min(rsi) OVER ({w}) AS lr
           FROM ({DAILY_INDICATORS_SQL}) d),
s AS (SELECT *, CASE WHEN n = 20 AND close = hc AND rsi < hr THEN 'bearish'
                     WHEN n = 20 AND close = lc AND rsi > lr THEN 'bullish' END AS signal FROM x)
SELECT ISIN_code, company_name, timestamp, close, rsi, signal FROM s WHERE signal IS NOT NULL
"""


# Industries ranked by mean member monthly return, with the change of rank.
SECTOR_ROTATION_MONTHLY_SQL = _rotation_sql()
# Days where a 20-row price extreme is not confirmed by the RSI.
RSI_DIVERGENCE_DAYS_SQL = _divergence_sql()


def _beta_sql(market_key: str) -> str:
    from candela.operators.daily_sql import LOG_RETURNS_SQL

    return f"""
WITH m AS (SELECT day, close FROM ({MINUTE_TO_DAILY_BARS_SQL}) b WHERE instrument_key = '{market_key}'),
mr AS (SELECT day, CASE WHEN close > 0 AND lag(close) OVER (ORDER BY day) > 0
                        THEN ln(close / lag(close) OVER (ORDER BY day)) END AS market_return FROM m),
x AS (SELECT instrument_key, CAST(timestamp AS DATE) AS day, log_return FROM ({LOG_RETURNS_SQL}) l
      WHERE log_return IS NOT NULL),
j AS (SELECT x.instrument_key, x.log_return, mr.market_return FROM x JOIN mr USING (day)
      WHERE mr.market_return IS NOT NULL)
SELECT instrument_key, count(*) AS common_days,
       CASE WHEN var_samp(market_return) = 0 THEN NULL
            ELSE covar_samp(log_return, market_return) / var_samp(market_return) END AS beta,
       CASE WHEN var_samp(market_return) = 0 OR var_samp(log_return) = 0 THEN NULL
            ELSE corr(log_return, market_return) END AS correlation
FROM j GROUP BY instrument_key HAVING count(*) >= 30
"""


def _pairs_sql() -> str:
    from candela.operators.daily_sql import LOG_RETURNS_SQL

    return f"""
WITH lr AS (SELECT l.instrument_key, CAST(l.timestamp AS DATE) AS day, l.log_return, e.industry
            FROM ({LOG_RETURNS_SQL}) l JOIN ({ENRICHED_HISTORY_SQL}) e USING (instrument_key, timestamp)
            WHERE l.log_return IS NOT NULL AND e.industry IS NOT NULL)
SELECT a.industry, a.instrument_key AS instrument_a, b.instrument_key AS instrument_b, count(*) AS common_days,
       CASE WHEN var_samp(a.log_return) = 0 OR var_samp(b.log_return) = 0 THEN NULL
            ELSE corr(a.log_return, b.log_return) END AS correlation
FROM lr a JOIN lr b ON a.industry = b.industry AND a.day = b.day AND a.instrument_key < b.instrument_key
GROUP BY a.industry, a.instrument_key, b.instrument_key
HAVING count(*) >= 60
"""


# Beta and correlation of member log returns to the market ETF's daily log return.
BETA_TO_HOT_ETF_SQL = _beta_sql("NSE_EQ|INQZZ0000019")
# Correlation of daily log returns for every same-industry pair with 60 common days.
PAIR_RETURN_CORRELATION_SQL = _pairs_sql()


def _relative_strength_sql() -> str:
    return f"""
WITH e AS ({ENRICHED_HISTORY_SQL}),
own AS (SELECT instrument_key, industry, CAST(timestamp AS DATE) AS day,
               (close / nullif(lag(close, 60) OVER (PARTITION BY instrument_key ORDER BY timestamp), 0) - 1) * 100
                 AS return_60_pct
        FROM e),
idx AS (SELECT day, (level / nullif(lag(level, 60) OVER (ORDER BY day), 0) - 1) * 100 AS index_return_60_pct
        FROM ({EQUAL_WEIGHT_INDEX_SQL}) i),
rs AS (SELECT own.*, idx.index_return_60_pct, own.return_60_pct - idx.index_return_60_pct AS relative_strength
       FROM own JOIN idx USING (day)
       WHERE own.return_60_pct - idx.index_return_60_pct IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY industry, day ORDER BY relative_strength DESC, instrument_key ASC) AS rank
      FROM rs)
SELECT industry, day, CAST(rank AS INTEGER) AS rank, instrument_key, return_60_pct, index_return_60_pct, relative_strength
FROM k WHERE rank <= 5
"""


# Top five members per industry and day by 60-row return over the equal-weight index.
RELATIVE_STRENGTH_LEADERS_SQL = _relative_strength_sql()

# Opening gaps of minute sessions and the first minute that traded back to the previous close.
INTRADAY_GAP_FILL_SQL = f"""
WITH d AS ({MINUTE_TO_DAILY_BARS_SQL}),
g AS (SELECT instrument_key, day, lag(close) OVER (PARTITION BY instrument_key ORDER BY day) AS prev_close,
             open AS day_open FROM d),
g2 AS (SELECT *, (day_open / nullif(prev_close, 0) - 1) * 100 AS gap_pct FROM g),
g3 AS (SELECT * FROM g2 WHERE gap_pct IS NOT NULL AND gap_pct <> 0),
m AS (SELECT instrument_key, CAST(timestamp AS DATE) AS day, timestamp, high, low FROM ({MINUTE_CANDLES_SQL}) x),
j AS (SELECT g3.*, m.timestamp,
             CASE WHEN g3.gap_pct > 0 THEN m.low <= g3.prev_close ELSE m.high >= g3.prev_close END AS reached
      FROM g3 JOIN m USING (instrument_key, day))
SELECT instrument_key, day, prev_close, day_open, gap_pct,
       min(CASE WHEN reached THEN timestamp END) IS NOT NULL AS filled,
       min(CASE WHEN reached THEN timestamp END) AS fill_minute
FROM j GROUP BY instrument_key, day, prev_close, day_open, gap_pct
"""

# Share of each industry's members closing the ISO week above their 20-row SMA.
INDUSTRY_BREADTH_WEEKLY_SQL = f"""
WITH s AS (SELECT instrument_key, industry, timestamp, close,
                  CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS sma,
                  CAST(date_trunc('week', CAST(timestamp AS DATE)) AS DATE) AS period_start
           FROM ({ENRICHED_HISTORY_SQL}) e
           WINDOW w AS (PARTITION BY instrument_key ORDER BY timestamp ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
k AS (SELECT instrument_key, industry, period_start,
             arg_max_null(close, timestamp) AS c, arg_max_null(sma, timestamp) AS m
      FROM s GROUP BY instrument_key, industry, period_start)
SELECT industry, period_start, count(*) AS members, count(*) FILTER (WHERE c > m) AS above,
       count(*) FILTER (WHERE c > m) / count(*) AS share_above
FROM k WHERE c IS NOT NULL AND m IS NOT NULL
GROUP BY industry, period_start
"""
