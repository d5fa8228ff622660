"""Report queries against independent DuckDB statements over the same tables."""

import pytest

from candela import jobs
from candela.operators import reports_sql, universe_sql
from tests.frames import assert_same_rows, duckdb_result

CASES = [
    ("select_universe", universe_sql.SELECT_UNIVERSE_SQL, None),
    ("plan_candle_requests", universe_sql.PLAN_CANDLE_REQUESTS_SQL, ["instrument_key"]),
    ("member_coverage_report", universe_sql.MEMBER_COVERAGE_REPORT_SQL, ["ISIN_code"]),
    ("load_instrument_master", reports_sql.LOAD_INSTRUMENT_MASTER_SQL, ["instrument_key"]),
    ("instrument_master_profile", reports_sql.INSTRUMENT_MASTER_PROFILE_SQL, None),
    ("payload_failure_report", reports_sql.PAYLOAD_FAILURE_REPORT_SQL, ["outcome"]),
    ("ingest_candle_payloads", reports_sql.INGEST_CANDLE_PAYLOADS_SQL, None),
    ("quarantine_bad_candles", reports_sql.QUARANTINE_BAD_CANDLES_SQL, None),
    ("candle_quality_by_instrument", reports_sql.CANDLE_QUALITY_BY_INSTRUMENT_SQL, ["instrument_key", "interval"]),
    ("candle_revisions", reports_sql.CANDLE_REVISIONS_SQL, ["instrument_key", "interval", "timestamp"]),
    ("forming_candle_corrections", reports_sql.FORMING_CANDLE_CORRECTIONS_SQL, ["batch_id", "instrument_key", "timestamp"]),
    ("late_candle_arrivals", reports_sql.LATE_CANDLE_ARRIVALS_SQL, ["batch_id", "instrument_key", "timestamp"]),
    ("duplicate_deliveries", reports_sql.DUPLICATE_DELIVERIES_SQL, ["batch_id"]),
    ("missing_trading_days", reports_sql.MISSING_TRADING_DAYS_SQL, ["instrument_key", "missing_date"]),
    ("candles_in_date_range", reports_sql.CANDLES_IN_DATE_RANGE_SQL, ["instrument_key", "timestamp"]),
    ("minute_to_daily_bars", reports_sql.MINUTE_TO_DAILY_BARS_SQL, ["instrument_key", "day"]),
    ("minute_bars_30", reports_sql.MINUTE_BARS_30_SQL, ["instrument_key", "bar_start"]),
    ("intraday_vwap", reports_sql.INTRADAY_VWAP_SQL, ["instrument_key", "timestamp"]),
    ("opening_range", reports_sql.OPENING_RANGE_SQL, ["instrument_key", "day"]),
    ("intraday_volume_profile", reports_sql.INTRADAY_VOLUME_PROFILE_SQL, ["instrument_key", "minute_of_day"]),
    ("industry_daily_returns", reports_sql.INDUSTRY_DAILY_RETURNS_SQL, ["industry", "day"]),
    ("return_percentile_rank", reports_sql.RETURN_PERCENTILE_RANK_SQL, ["instrument_key", "day"]),
    ("turnover_by_industry_month", reports_sql.TURNOVER_BY_INDUSTRY_MONTH_SQL, ["industry", "month_start"]),
    ("cross_listing_divergence", reports_sql.CROSS_LISTING_DIVERGENCE_SQL, ["ISIN_code", "day"]),
    ("equal_weight_index", reports_sql.EQUAL_WEIGHT_INDEX_SQL, ["day"]),
    ("top_gainers_daily", reports_sql.TOP_GAINERS_DAILY_SQL, ["day", "rank"]),
    ("top_losers_daily", reports_sql.TOP_LOSERS_DAILY_SQL, ["day", "rank"]),
    ("industry_weekly_leaders", reports_sql.INDUSTRY_WEEKLY_LEADERS_SQL, ["industry", "period_start", "rank"]),
    ("backfill_restatement", reports_sql.BACKFILL_RESTATEMENT_SQL, ["ISIN_code", "company_name", "industry", "period_start"]),
    ("stream_latest_candle", reports_sql.STREAM_LATEST_CANDLE_SQL, ["instrument_key", "interval"]),
    ("stream_arrivals_per_hour", reports_sql.STREAM_ARRIVALS_PER_HOUR_SQL, ["window_start", "interval"]),
    ("sector_rotation_monthly", reports_sql.SECTOR_ROTATION_MONTHLY_SQL, ["period_start", "industry"]),
    ("rsi_divergence_days", reports_sql.RSI_DIVERGENCE_DAYS_SQL, ["ISIN_code", "timestamp"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf_mid, name, sql, key):
    got = getattr(jobs, name)(spark, sf_mid)
    assert_same_rows(got, duckdb_result(sql, sf_mid), sort_cols=key)
