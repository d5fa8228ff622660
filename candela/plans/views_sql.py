"""DuckDB restatement of the example report users run on the published views."""

from candela.operators.bars_sql import WEEKLY_SUMMARY_SQL
from candela.operators.daily_sql import DAILY_INDICATORS_SQL

# Per industry and week: companies, mean weekly return and mean week-end RSI.
INDUSTRY_WEEK_REPORT_SQL = f"""
WITH w AS ({WEEKLY_SUMMARY_SQL}),
r AS (SELECT ISIN_code, CAST(date_trunc('week', timestamp) AS DATE) AS week, arg_max_null(rsi, timestamp) AS rsi
      FROM ({DAILY_INDICATORS_SQL}) d GROUP BY ISIN_code, CAST(date_trunc('week', timestamp) AS DATE))
SELECT w.industry, w.period_start, count(*) AS companies, avg(w.weekly_return) AS avg_weekly_return,
       avg(r.rsi) AS avg_week_end_rsi
FROM w LEFT JOIN r ON r.ISIN_code = w.ISIN_code AND r.week = w.period_start
GROUP BY w.industry, w.period_start
"""
