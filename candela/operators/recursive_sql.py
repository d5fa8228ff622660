"""DuckDB restatements of the recursive indicators, as recursive CTEs that
walk each instrument's series one row at a time."""

from candela.operators.universe_sql import ENRICHED_HISTORY_SQL

_NUMBERED = f"""
SELECT instrument_key, timestamp, high, low, close,
       row_number() OVER (PARTITION BY instrument_key ORDER BY timestamp) AS rn
FROM ({ENRICHED_HISTORY_SQL}) e
"""


def _ema_step(prev: str, x: str, alpha: str) -> str:
    return (
        f"CASE WHEN ({x}) IS NULL THEN {prev} WHEN {prev} IS NULL THEN ({x}) "
        f"ELSE {alpha} * ({x}) + (1.0 - {alpha}) * {prev} END"
    )


_A20 = "(CAST(2 AS DOUBLE) / 21)"
_A12 = "(CAST(2 AS DOUBLE) / 13)"
_A26 = "(CAST(2 AS DOUBLE) / 27)"
_A9 = "(CAST(2 AS DOUBLE) / 10)"

EMA_CLOSE_20_SQL = f"""
WITH RECURSIVE s AS ({_NUMBERED}),
r AS (
  SELECT instrument_key, rn, close AS ema FROM s WHERE rn = 1
  UNION ALL
  SELECT s.instrument_key, s.rn, {_ema_step('r.ema', 's.close', _A20)}
  FROM r JOIN s ON s.instrument_key = r.instrument_key AND s.rn = r.rn + 1
)
SELECT s.instrument_key, s.timestamp, s.close, r.ema AS ema_20
FROM s JOIN r USING (instrument_key, rn)
"""

MACD_SQL = f"""
WITH RECURSIVE s AS ({_NUMBERED}),
r AS (
  SELECT instrument_key, rn, close AS e12, close AS e26, CAST(close - close AS DOUBLE) AS sig FROM s WHERE rn = 1
  UNION ALL
  SELECT s.instrument_key, s.rn,
         {_ema_step('r.e12', 's.close', _A12)},
         {_ema_step('r.e26', 's.close', _A26)},
         {_ema_step('r.sig', f"({_ema_step('r.e12', 's.close', _A12)}) - ({_ema_step('r.e26', 's.close', _A26)})", _A9)}
  FROM r JOIN s ON s.instrument_key = r.instrument_key AND s.rn = r.rn + 1
)
SELECT s.instrument_key, s.timestamp, r.e12 - r.e26 AS macd, r.sig AS signal, (r.e12 - r.e26) - r.sig AS histogram
FROM s JOIN r USING (instrument_key, rn)
"""

WILDER_RSI_14_SQL = f"""
WITH RECURSIVE s AS ({_NUMBERED}),
c AS (SELECT *, CASE WHEN rn = 1 THEN NULL
                     ELSE coalesce(close - lag(close) OVER (PARTITION BY instrument_key ORDER BY rn), 0) END AS ch FROM s),
g AS (SELECT *, greatest(coalesce(ch, 0), 0) AS gain, greatest(-coalesce(ch, 0), 0) AS loss FROM c),
seed AS (SELECT *, avg(gain) OVER (PARTITION BY instrument_key ORDER BY rn ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS g14,
                   avg(loss) OVER (PARTITION BY instrument_key ORDER BY rn ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l14
         FROM g),
r AS (
  SELECT instrument_key, rn, g14 AS ag, l14 AS al FROM seed WHERE rn = 15
  UNION ALL
  SELECT g.instrument_key, g.rn, (13 * r.ag + g.gain) / 14, (13 * r.al + g.loss) / 14
  FROM r JOIN g ON g.instrument_key = r.instrument_key AND g.rn = r.rn + 1
)
SELECT s.instrument_key, s.timestamp, r.ag AS avg_gain, r.al AS avg_loss,
       CASE WHEN r.ag IS NULL THEN NULL WHEN r.al = 0 THEN 100.0 ELSE 100 - 100 / (1 + r.ag / r.al) END AS rsi
FROM s LEFT JOIN r USING (instrument_key, rn)
"""

AVERAGE_TRUE_RANGE_14_SQL = f"""
WITH RECURSIVE s AS ({_NUMBERED}),
t AS (SELECT *, CASE WHEN rn = 1 THEN high - low
                     WHEN high IS NULL OR low IS NULL OR lag(close) OVER w IS NULL THEN NULL
                     ELSE greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) END AS tr
      FROM s WINDOW w AS (PARTITION BY instrument_key ORDER BY rn)),
v AS (SELECT *, row_number() OVER (PARTITION BY instrument_key ORDER BY rn) AS vn,
             avg(tr) OVER (PARTITION BY instrument_key ORDER BY rn ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS tr14
      FROM t WHERE tr IS NOT NULL),
r AS (
  SELECT instrument_key, vn, tr14 AS atr FROM v WHERE vn = 14
  UNION ALL
  SELECT v.instrument_key, v.vn, (13 * r.atr + v.tr) / 14
  FROM r JOIN v ON v.instrument_key = r.instrument_key AND v.vn = r.vn + 1
),
a AS (SELECT t.instrument_key, t.rn, t.timestamp, t.tr, r.atr
      FROM t LEFT JOIN v USING (instrument_key, rn) LEFT JOIN r ON r.instrument_key = v.instrument_key AND r.vn = v.vn)
SELECT instrument_key, timestamp, tr AS true_range,
       last_value(atr IGNORE NULLS) OVER (PARTITION BY instrument_key ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS atr_14
FROM a
"""
