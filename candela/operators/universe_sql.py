"""DuckDB restatements of the member and universe queries."""

from candela.sources.feed_sql import DAY_CANDLES_SQL

# Distinct member rows, ISIN trimmed.
LOAD_INDEX_MEMBERS_SQL = """
SELECT DISTINCT company_name, industry, symbol, series, trim(isin_code) AS ISIN_code
FROM index_members
"""

# Current NSE equity day candles joined to member rows.
ENRICHED_HISTORY_SQL = f"""
SELECT m.ISIN_code, c.instrument_key, m.company_name, m.industry, m.symbol,
       c.timestamp, c.open, c.high, c.low, c.close, c.volume, c.open_interest
FROM ({DAY_CANDLES_SQL}) c
JOIN ({LOAD_INDEX_MEMBERS_SQL}) m
  ON substr(c.instrument_key, 8) = m.ISIN_code
WHERE starts_with(c.instrument_key, 'NSE_EQ|')
"""

# First five members by company name (byte order), ISIN nulls last.
FIRST_N_CONSTITUENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY company_name ASC NULLS FIRST, ISIN_code ASC NULLS LAST) AS INTEGER) AS rank,
       company_name, industry, symbol, series, ISIN_code
FROM ({LOAD_INDEX_MEMBERS_SQL}) m
ORDER BY rank
LIMIT 5
"""

# NSE equity instruments of member ISINs.
SELECT_UNIVERSE_SQL = f"""
SELECT i.instrument_key, substr(i.instrument_key, 8) AS ISIN_code, m.company_name, m.industry, m.symbol
FROM instrument_master i
JOIN ({LOAD_INDEX_MEMBERS_SQL}) m ON substr(i.instrument_key, 8) = m.ISIN_code
WHERE starts_with(i.instrument_key, 'NSE_EQ|')
"""

# Coverage of every member ISIN by instruments and current day candles.
MEMBER_COVERAGE_REPORT_SQL = f"""
WITH m AS (SELECT ISIN_code, min(company_name) AS company_name
           FROM ({LOAD_INDEX_MEMBERS_SQL}) x WHERE ISIN_code IS NOT NULL GROUP BY ISIN_code),
     c AS (SELECT instrument_key, count(*) AS n, min(CAST(timestamp AS DATE)) AS first_day,
                  max(CAST(timestamp AS DATE)) AS last_day
           FROM ({DAY_CANDLES_SQL}) d GROUP BY instrument_key)
SELECT m.ISIN_code, m.company_name,
       EXISTS (SELECT 1 FROM instrument_master i WHERE i.instrument_key = 'NSE_EQ|' || m.ISIN_code) AS has_instrument,
       coalesce(c.n, 0) AS candle_days, c.first_day, c.last_day
FROM m LEFT JOIN c ON c.instrument_key = 'NSE_EQ|' || m.ISIN_code
"""

# One request per distinct universe key; the path keeps '/' unencoded.
PLAN_CANDLE_REQUESTS_SQL = f"""
SELECT DISTINCT instrument_key, 'day' AS interval, '2024-11-02' AS to_date, '2024-10-02' AS from_date,
       replace(url_encode(instrument_key), '%2F', '/') || '/day/2024-11-02/2024-10-02' AS request_path
FROM ({SELECT_UNIVERSE_SQL}) u
"""
