"""Recursive indicators, beta, pair correlation and the views report against DuckDB."""

import pytest

from candela import jobs
from candela.operators import recursive_sql, reports_sql
from candela.plans import views_sql
from tests.frames import assert_same_rows, duckdb_result

MORE = [
    ("ema_close_20", recursive_sql.EMA_CLOSE_20_SQL, ["instrument_key", "timestamp"]),
    ("macd", recursive_sql.MACD_SQL, ["instrument_key", "timestamp"]),
    ("wilder_rsi_14", recursive_sql.WILDER_RSI_14_SQL, ["instrument_key", "timestamp"]),
    ("average_true_range_14", recursive_sql.AVERAGE_TRUE_RANGE_14_SQL, ["instrument_key", "timestamp"]),
    ("beta_to_hot_etf", reports_sql.BETA_TO_HOT_ETF_SQL, ["instrument_key"]),
    ("pair_return_correlation", reports_sql.PAIR_RETURN_CORRELATION_SQL, ["industry", "instrument_a", "instrument_b"]),
    ("sql_over_views", views_sql.INDUSTRY_WEEK_REPORT_SQL, ["industry", "period_start"]),
    ("relative_strength_leaders", reports_sql.RELATIVE_STRENGTH_LEADERS_SQL, ["industry", "day", "rank"]),
    ("intraday_gap_fill", reports_sql.INTRADAY_GAP_FILL_SQL, ["instrument_key", "day"]),
    ("industry_breadth_weekly", reports_sql.INDUSTRY_BREADTH_WEEKLY_SQL, ["industry", "period_start"]),
]


@pytest.mark.parametrize("name,sql,key", MORE, ids=[m[0] for m in MORE])
def test_matches_duckdb(spark, sf_mid, name, sql, key):
    got = getattr(jobs, name)(spark, sf_mid)
    assert_same_rows(got, duckdb_result(sql, sf_mid), sort_cols=key)
