"""DuckDB restatements of the period-bar queries."""

from candela.functions.duckdb_text import div_sql, exact_mean_r2_sql, r2_sql
from candela.operators.universe_sql import ENRICHED_HISTORY_SQL


def _bars_sql(unit: str, prefix: str, number: str, number_fn: str, newest_first: bool = False,
              sma: str | None = None, layout: str = "end") -> str:
    if newest_first:
        o, c = "arg_max_null(open, timestamp)", "arg_min_null(close, timestamp)"
    else:
        o, c = "arg_min_null(open, timestamp)", "arg_max_null(close, timestamp)"
    values = (
        f"o AS {prefix}_open, h AS {prefix}_high, l AS {prefix}_low, c AS {prefix}_close, "
        f"avg_price AS {prefix}_avg_price, {r2_sql('h - l')} AS {prefix}_price_range, "
        f"{r2_sql(div_sql('c - o', 'o') + ' * 100')} AS {prefix}_return"
    )
    num = f"CAST({number_fn}(period_start) AS INTEGER) AS {number}"
    sma_sql = (
        f", {r2_sql('avg(c) OVER (PARTITION BY ISIN_code ORDER BY period_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)')} AS {sma}"
        if sma else ""
    )
    if layout == "after_number":
        select = f"ISIN_code, company_name, industry, {num}, period_start, {values}"
    elif layout == "none":
        select = f"ISIN_code, company_name, industry, {num}, {values}"
    else:
        select = f"ISIN_code, company_name, industry, {num}, {values}{sma_sql}, period_start"
    return f"""
WITH b AS (
  SELECT ISIN_code, company_name, industry,
         CAST(date_trunc('{unit}', CAST(timestamp AS DATE)) AS DATE) AS period_start,
         {o} AS o, max(high) AS h, min(low) AS l, {c} AS c,
         {exact_mean_r2_sql('close')} AS avg_price
  FROM ({ENRICHED_HISTORY_SQL}) e
  GROUP BY ISIN_code, company_name, industry, period_start)
SELECT {select}
FROM b
"""


WEEKLY_SUMMARY_SQL = _bars_sql("week", "weekly", "week_of_year", "weekofyear", sma="sma_3_week")
MONTHLY_SUMMARY_SQL = _bars_sql("month", "monthly", "month", "month", sma="sma_2_month")
WEEKLY_SUMMARY_NEWEST_FIRST_SQL = _bars_sql(
    "week", "weekly", "week_of_year", "weekofyear", newest_first=True, sma="sma_3_week"
)
MONTHLY_SUMMARY_NEWEST_FIRST_SQL = _bars_sql(
    "month", "monthly", "month", "month", newest_first=True, sma="sma_2_month"
)
QUARTERLY_SUMMARY_SQL = _bars_sql("quarter", "quarterly", "quarter", "quarter", layout="after_number")
YEARLY_SUMMARY_SQL = _bars_sql("year", "yearly", "year", "year", layout="none")

WEEKLY_SUMMARY_MERGED_YEARS_SQL = f"""
WITH b AS (
  SELECT ISIN_code, company_name, industry,
         CAST(weekofyear(CAST(timestamp AS DATE)) AS INTEGER) AS week_of_year,
         arg_min_null(open, timestamp) AS o, max(high) AS h, min(low) AS l,
         arg_max_null(close, timestamp) AS c, {exact_mean_r2_sql('close')} AS avg_price
  FROM ({ENRICHED_HISTORY_SQL}) e
  GROUP BY ISIN_code, company_name, industry, week_of_year)
SELECT ISIN_code, company_name, industry, week_of_year,
       o AS weekly_open, h AS weekly_high, l AS weekly_low, c AS weekly_close,
       avg_price AS weekly_avg_price, {r2_sql('h - l')} AS weekly_price_range,
       {r2_sql(div_sql('c - o', 'o') + ' * 100')} AS weekly_return,
       {r2_sql('avg(c) OVER (PARTITION BY ISIN_code ORDER BY week_of_year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)')} AS sma_3_week
FROM b
"""

MONTHLY_RETURN_MATRIX_SQL = f"""
SELECT ISIN_code, company_name, CAST(year(period_start) AS INTEGER) AS year,
       {", ".join(f"max(CASE WHEN month = {m} THEN monthly_return END) AS m{m:02d}" for m in range(1, 13))}
FROM ({MONTHLY_SUMMARY_SQL}) ms
GROUP BY ISIN_code, company_name, year(period_start)
"""
