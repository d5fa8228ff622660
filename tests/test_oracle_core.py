"""Core queries against independent DuckDB statements over the same tables."""

import pytest

from candela import jobs
from candela.operators import bars_sql, daily_sql, universe_sql
from candela.sources import feed_sql
from tests.frames import assert_same_rows, duckdb_result

KEYED = [
    ("cast_feed_candles", feed_sql.CAST_FEED_CANDLES_SQL, None),
    ("current_candles", feed_sql.CURRENT_CANDLES_SQL, ["instrument_key", "interval", "timestamp"]),
    ("load_index_members", universe_sql.LOAD_INDEX_MEMBERS_SQL, None),
    ("enriched_history", universe_sql.ENRICHED_HISTORY_SQL, ["instrument_key", "timestamp"]),
    ("first_n_constituents", universe_sql.FIRST_N_CONSTITUENTS_SQL, ["rank"]),
    ("daily_summary", daily_sql.DAILY_SUMMARY_SQL, ["instrument_key", "timestamp"]),
    ("daily_indicators", daily_sql.DAILY_INDICATORS_SQL, ["ISIN_code", "timestamp"]),
    ("close_to_close_returns", daily_sql.CLOSE_TO_CLOSE_RETURNS_SQL, ["instrument_key", "timestamp"]),
    ("log_returns", daily_sql.LOG_RETURNS_SQL, ["instrument_key", "timestamp"]),
    ("rolling_volatility_20", daily_sql.ROLLING_VOLATILITY_20_SQL, ["instrument_key", "timestamp"]),
    ("bollinger_bands_20", daily_sql.BOLLINGER_BANDS_20_SQL, ["instrument_key", "timestamp"]),
    ("sma_crossover_signals", daily_sql.SMA_CROSSOVER_SIGNALS_SQL, ["instrument_key", "timestamp"]),
    ("drawdown_from_peak", daily_sql.DRAWDOWN_FROM_PEAK_SQL, ["instrument_key", "timestamp"]),
    ("max_drawdown", daily_sql.MAX_DRAWDOWN_SQL, ["instrument_key"]),
    ("high_low_52_week", daily_sql.HIGH_LOW_52_WEEK_SQL, ["instrument_key", "timestamp"]),
    ("volume_spike_days", daily_sql.VOLUME_SPIKE_DAYS_SQL, ["instrument_key", "timestamp"]),
    ("gap_days", daily_sql.GAP_DAYS_SQL, ["instrument_key", "timestamp"]),
    ("weekly_summary", bars_sql.WEEKLY_SUMMARY_SQL, ["ISIN_code", "company_name", "industry", "period_start"]),
    ("monthly_summary", bars_sql.MONTHLY_SUMMARY_SQL, ["ISIN_code", "company_name", "industry", "period_start"]),
    ("weekly_summary_newest_first", bars_sql.WEEKLY_SUMMARY_NEWEST_FIRST_SQL, ["ISIN_code", "company_name", "industry", "period_start"]),
    ("monthly_summary_newest_first", bars_sql.MONTHLY_SUMMARY_NEWEST_FIRST_SQL, ["ISIN_code", "company_name", "industry", "period_start"]),
    ("weekly_summary_merged_years", bars_sql.WEEKLY_SUMMARY_MERGED_YEARS_SQL, ["ISIN_code", "company_name", "industry", "week_of_year"]),
    ("quarterly_summary", bars_sql.QUARTERLY_SUMMARY_SQL, ["ISIN_code", "company_name", "industry", "period_start"]),
    ("yearly_summary", bars_sql.YEARLY_SUMMARY_SQL, ["ISIN_code", "company_name", "industry", "year"]),
    ("monthly_return_matrix", bars_sql.MONTHLY_RETURN_MATRIX_SQL, ["ISIN_code", "company_name", "year"]),
]


@pytest.mark.parametrize("name,sql,key", KEYED, ids=[k[0] for k in KEYED])
def test_matches_duckdb(spark, sf_small, name, sql, key):
    got = getattr(jobs, name)(spark, sf_small)
    assert_same_rows(got, duckdb_result(sql, sf_small), sort_cols=key)
