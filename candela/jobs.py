"""Runnable jobs: each takes ``(spark, data_dir)``, reads the raw tables
stored as ``<data_dir>/<table>.parquet`` and returns the result DataFrame.

The jobs compose the operators in ``candela.operators`` and
``candela.sources``; stateful jobs (stored tables, incremental maintenance,
streams) live in ``candela.plans`` and ``candela.streaming``.  Those jobs also
take a ``location`` for their tables and checkpoints: a later run with the same
one replaces the batch run's tables, continues a merge or resumes a stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import approx, as_of, bars, cross_section, daily, forecast, futures, intraday, momentum, quality
from candela.operators import recursive, sources_compared, total_return, universe, versions
from candela.sources import answers
from candela.sources import feed as feed_src
from candela.sources.fetch import HttpTransport
from candela.sources import instruments as instruments_src
from candela.sources import members as members_src
from candela.sources import payloads as payloads_src
from candela.sources.requests import plan_candle_requests as plan_requests
from candela.sources.tables import read_table
from candela.plans import etl_run, incremental, restatement, service_run, sql_indicators, storage, views
from candela.streaming import feed_stream

# Default parameters of the batch run: the request window and universe size.
REQUEST_FROM_DATE = "2024-10-02"
REQUEST_TO_DATE = "2024-11-02"
REQUEST_INTERVAL = "day"
UNIVERSE_SIZE = 5

# The broad-market ETF polled intraday, used as the market for betas.
MARKET_ETF_KEY = "NSE_EQ|INQZZ0000019"


# ---------------------------------------------------------------- inputs


def raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candle landing log as stored (text fields, every delivery)."""
    return read_table(spark, data_dir, "candle_feed")


def raw_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The instrument master as stored."""
    return read_table(spark, data_dir, "instrument_master")


def raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historical-candle service responses as stored."""
    return read_table(spark, data_dir, "candle_payloads")


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct index member rows under the renamed columns, ISINs trimmed."""
    return members_src.load_index_members(read_table(spark, data_dir, "index_members"))


def day_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current (latest delivered) candles of interval 'day'."""
    return feed_src.day_candles(raw_feed(spark, data_dir))


def minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current (latest delivered) candles of interval '1minute'."""
    return feed_src.minute_candles(raw_feed(spark, data_dir))


def member_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current NSE equity day candles of index members with company attributes."""
    return universe.enriched_history(day_candles(spark, data_dir), members(spark, data_dir))


# ---------------------------------------------------------------- feed


def cast_feed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row typed; repeats and all deliveries kept."""
    return feed_src.cast_feed_candles(raw_feed(spark, data_dir))


def current_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivered version of every candle."""
    return feed_src.current_candles(raw_feed(spark, data_dir))


# ---------------------------------------------------------------- members / universe


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the work root and read it back."""
    path = storage.new_work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_index_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct member rows under the renamed columns, ISINs trimmed; written as the members table."""
    return _stored(spark, members(spark, data_dir), "members")


def enriched_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current NSE equity day candles of index members with company attributes."""
    return member_candles(spark, data_dir)


def first_n_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five members by company name: the 'top 5' processing universe."""
    return universe.first_n_constituents(members(spark, data_dir), UNIVERSE_SIZE)


# ---------------------------------------------------------------- daily series


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member candles with average price, intraday return, change, range, previous close, close delta and 3-day SMA."""
    return daily.daily_summary(member_candles(spark, data_dir))


def daily_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary with the 14-row simple-mean RSI, less four identity columns."""
    return daily.daily_indicators(member_candles(spark, data_dir))


def close_to_close_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous close and close-to-close return (percent) per member instrument and day."""
    return daily.close_to_close_returns(member_candles(spark, data_dir))


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural-log close-to-close return per member instrument and day."""
    return daily.log_returns(member_candles(spark, data_dir))


def rolling_volatility_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-row sample volatility of log returns, plain and annualised."""
    return daily.rolling_volatility(daily.log_returns(member_candles(spark, data_dir)))


def bollinger_bands_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-row Bollinger bands of the close and %B."""
    return daily.bollinger_bands(member_candles(spark, data_dir))


def sma_crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which the 50-row SMA of the close crosses the 200-row SMA."""
    return daily.sma_crossover_signals(member_candles(spark, data_dir))


def drawdown_from_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running peak close and percentage drawdown from it."""
    return daily.drawdown_from_peak(member_candles(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest drawdown of each member instrument with its peak and trough dates."""
    return daily.max_drawdown(daily.drawdown_from_peak(member_candles(spark, data_dir)))


def high_low_52_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 365-day high and low with new-high and new-low flags."""
    return daily.high_low_52_week(member_candles(spark, data_dir))


def volume_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose volume exceeds three times the mean of the previous 20 rows."""
    return daily.volume_spike_days(member_candles(spark, data_dir))


def gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose open is at least 2% away from the previous close."""
    return daily.gap_days(member_candles(spark, data_dir))


# ---------------------------------------------------------------- bars


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO-week bars per company with range, return and 3-week SMA of the close."""
    return bars.weekly_bars(member_candles(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month bars per company with range, return and 3-month SMA (named sma_2_month)."""
    return bars.monthly_bars(member_candles(spark, data_dir))


def weekly_summary_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly bars in the newest-first mode: open from the latest candle, close from the earliest."""
    return bars.weekly_bars(member_candles(spark, data_dir), open_close="newest_first")


def monthly_summary_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bars in the newest-first mode: open from the latest candle, close from the earliest."""
    return bars.monthly_bars(member_candles(spark, data_dir), open_close="newest_first")


def weekly_summary_merged_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly bars keyed by ISO week number alone, so equal week numbers of different years merge."""
    return bars.merged_weekly_bars(member_candles(spark, data_dir))


def quarterly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-quarter bars per company with range and return."""
    return bars.quarterly_bars(member_candles(spark, data_dir))


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-year bars per company with range and return."""
    return bars.yearly_bars(member_candles(spark, data_dir))


def monthly_return_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns pivoted to one row per company and year (m01..m12)."""
    return bars.monthly_return_matrix(bars.monthly_bars(member_candles(spark, data_dir)))


# ---------------------------------------------------------------- instruments, universe, requests


def load_instrument_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed instrument list, written as the instrument table; rows whose key
    has no '|' are written to the instrument quarantine instead."""
    instruments, quarantine = instruments_src.load_instrument_master(raw_instruments(spark, data_dir))
    _stored(spark, quarantine, "instrument-quarantine")
    return _stored(spark, instruments, "instruments")


def instrument_master_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrument counts per segment and type, with expiries and extra-pipe keys."""
    return instruments_src.instrument_master_profile(raw_instruments(spark, data_dir))


def select_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """NSE equity instruments of index members."""
    return universe.select_universe(raw_instruments(spark, data_dir), members(spark, data_dir))


def plan_candle_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One historical-candle request per universe instrument."""
    return plan_requests(
        select_universe(spark, data_dir), REQUEST_INTERVAL, REQUEST_FROM_DATE, REQUEST_TO_DATE
    )


def member_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member ISIN: NSE instrument present, day-candle count, first and last candle date."""
    return universe.member_coverage_report(
        members(spark, data_dir), raw_instruments(spark, data_dir), day_candles(spark, data_dir)
    )


# ---------------------------------------------------------------- payloads


def ingest_candle_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed candles of every successful historical-candle response, written as
    the payload candle table; failed and malformed responses go to a
    quarantine table with their reason."""
    candles, quarantine = payloads_src.ingest_candle_payloads(raw_payloads(spark, data_dir))
    _stored(spark, quarantine, "payload-quarantine")
    return _stored(spark, candles, "payload-candles")


def payload_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, candles and short candle arrays per response outcome."""
    return payloads_src.payload_failure_report(raw_payloads(spark, data_dir))


# ---------------------------------------------------------------- quality


def candles_in_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current day candles of every instrument within the request date range (both inclusive)."""
    return quality.candles_in_date_range(day_candles(spark, data_dir), REQUEST_FROM_DATE, REQUEST_TO_DATE)


def quarantine_bad_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row that fails validation, with the first rule it breaks.

    The feed is validated once and stored partitioned by outcome: the
    quarantine part is returned, the clean part is what flows downstream.
    """
    _, quarantine = quality.write_validated(raw_feed(spark, data_dir), storage.new_work_dir(spark, "validated-feed"))
    return quarantine


def candle_quality_by_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument and interval: rows, batches, candles, invalid rows, repeats, revisions and span."""
    return quality.candle_quality_by_instrument(raw_feed(spark, data_dir))


def candle_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles whose deliveries differ, with the first and last delivered close and volume."""
    return quality.candle_revisions(cast_feed_candles(spark, data_dir))


def forming_candle_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier deliveries of minute candles that differ from the final one."""
    return quality.forming_candle_corrections(cast_feed_candles(spark, data_dir))


def late_candle_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-candle deliveries received more than one day after the candle's date."""
    return quality.late_candle_arrivals(cast_feed_candles(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches landed more than once as identical copies."""
    return quality.duplicate_deliveries(raw_feed(spark, data_dir))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days inside each day-candle series' span on which it has no candle."""
    return quality.missing_trading_days(day_candles(spark, data_dir))


# ---------------------------------------------------------------- intraday


def minute_to_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars rolled up from current minute candles."""
    return intraday.minute_to_daily_bars(minute_candles(spark, data_dir))


def minute_bars_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-minute bars aligned to the 09:15 session open."""
    return intraday.minute_bars(minute_candles(spark, data_dir), 30)


def intraday_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running volume-weighted average price within each trading day."""
    return intraday.intraday_vwap(minute_candles(spark, data_dir))


def opening_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """High and low of the first 15 minutes and whether the session broke them."""
    return intraday.opening_range(minute_candles(spark, data_dir))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean share of the day's volume traded in each minute of the session."""
    return intraday.intraday_volume_profile(minute_candles(spark, data_dir))


# ---------------------------------------------------------------- cross-section


def _member_returns_with_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.close_to_close_returns(member_candles(spark, data_dir), extra=["industry"])


def top_gainers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best intraday returns among members on each trading day."""
    return cross_section.top_movers(daily_summary(spark, data_dir), 10, gainers=True)


def top_losers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten worst intraday returns among members on each trading day."""
    return cross_section.top_movers(daily_summary(spark, data_dir), 10, gainers=False)


def industry_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per industry and day: mean close-to-close return, advancers, decliners, unchanged."""
    return cross_section.industry_daily_returns(_member_returns_with_industry(spark, data_dir))


def industry_weekly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best weekly returns within each industry and week."""
    return cross_section.industry_weekly_leaders(weekly_summary(spark, data_dir))


def return_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's percentile rank of close-to-close return within its day."""
    return cross_section.return_percentile_rank(close_to_close_returns(spark, data_dir))


def equal_weight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """An equal-weight index level chained from daily mean member returns, 1000 on day one."""
    return cross_section.equal_weight_index(close_to_close_returns(spark, data_dir))


def turnover_by_industry_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded value (close x volume), instruments and candles per industry and month."""
    return cross_section.turnover_by_industry_month(member_candles(spark, data_dir))


def cross_listing_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage gap between the NSE and BSE closes of each ISIN and day."""
    return cross_section.cross_listing_divergence(day_candles(spark, data_dir))


def beta_to_hot_etf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta and correlation of member log returns to the market ETF's."""
    minutes = feed_src.minute_candles(
        raw_feed(spark, data_dir).where(F.col("instrument_key") == MARKET_ETF_KEY)
    )
    market = cross_section.market_log_returns(intraday.minute_to_daily_bars(minutes))
    return cross_section.beta_to_market(log_returns(spark, data_dir), market)


def pair_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of daily log returns for every same-industry member pair."""
    returns = daily.log_returns(member_candles(spark, data_dir), extra=["industry"])
    return cross_section.pair_return_correlation(returns)


# ---------------------------------------------------------------- approximate


def approx_distinct_instruments_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct instruments landing candles per interval and candle date."""
    return approx.approx_distinct_instruments_daily(cast_feed_candles(spark, data_dir))


def approx_return_quantiles_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of close-to-close returns per industry."""
    return approx.approx_return_quantiles(_member_returns_with_industry(spark, data_dir))


def approx_median_volume_by_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median daily volume per instrument with day candles."""
    return approx.approx_median_volume(day_candles(spark, data_dir))


def approx_heavy_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments holding a large share of landed rows (skew detection)."""
    return approx.heavy_instruments(raw_feed(spark, data_dir))


# ---------------------------------------------------------------- recursive indicators


def ema_close_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-day exponential moving average of the close."""
    return recursive.ema_close(member_candles(spark, data_dir), 20)


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD (12, 26, 9): line, signal and histogram."""
    return recursive.macd(member_candles(spark, data_dir))


def wilder_rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Textbook 14-day RSI with Wilder smoothing."""
    return recursive.wilder_rsi_table(member_candles(spark, data_dir), 14)


def average_true_range_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-day average true range with Wilder smoothing."""
    return recursive.average_true_range(member_candles(spark, data_dir), 14)


# ---------------------------------------------------------------- stored tables, runs and streams


RESTATEMENT_CUTOFF = "2024-07-01T00:00:00Z"
FEED_FILE = "candle_feed.parquet"
# Landed files that one micro-batch of a stream takes at most.
FILES_PER_BATCH = 1000
# Months of candle history the stored tables are partitioned over.
HISTORY_MONTHS = 48


def _place(spark: SparkSession, name: str, location: str | None) -> str:
    """The folder ``name`` under ``location``, which later runs continue; without one, a fresh folder."""
    return f"{location.rstrip('/')}/{name}" if location else storage.new_work_dir(spark, name)


def _buckets(spark: SparkSession, data_dir: str) -> int:
    """Buckets per month sized from the landing log, about 128 MB a partition."""
    return storage.buckets_for(spark, f"{data_dir.rstrip('/')}/{FEED_FILE}", periods=HISTORY_MONTHS)


def candle_etl_run(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The whole batch run; returns the stored daily summary."""
    instruments, _ = instruments_src.load_instrument_master(raw_instruments(spark, data_dir))
    out = _place(spark, "etl-run", location)
    result = etl_run.run_candle_etl(spark, raw_feed(spark, data_dir), members(spark, data_dir), instruments, out)
    return result.daily


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary views and answer a user's SQL report over them."""
    candles = member_candles(spark, data_dir)
    tables = {
        "daily": daily.daily_summary(candles),
        "weekly": bars.weekly_bars(candles),
        "monthly": bars.monthly_bars(candles),
        "rsi": daily.daily_indicators(candles),
    }
    views.publish_views(tables)
    return views.sql_over_views(spark, views.INDUSTRY_WEEK_REPORT)


def upsert_candle_history(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Feed merged slice by slice (by arrival year) into a stored history table."""
    feed = raw_feed(spark, data_dir)
    path = _place(spark, "candle-history", location)
    for start, end in incremental.year_slices(feed):
        candles = feed_src.current_candles(incremental.slice_by_arrival(feed, start, end))
        storage.merge_latest(
            spark,
            path,
            candles,
            key=incremental.CANDLE_KEY,
            order=incremental.DELIVERY_ORDER,
            bucket_cols=["instrument_key"],
            buckets=_buckets(spark, data_dir),
            period_col="timestamp",
        )
    return storage.read_stored(spark, path)


def incremental_daily_summary(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Stored daily summary kept current slice by slice (by arrival year)."""
    feed = raw_feed(spark, data_dir)
    m = members(spark, data_dir)
    store = incremental.SummaryStore(
        history_path=_place(spark, "day-history", location),
        summary_path=_place(spark, "daily-summary", location),
        buckets=_buckets(spark, data_dir),
    )
    for start, end in incremental.year_slices(feed):
        incremental.apply_slice(spark, store, incremental.slice_by_arrival(feed, start, end), m)
    return store.summary(spark)


def backfill_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly bars changed by deliveries received after the cutoff."""
    return restatement.backfill_restatement(raw_feed(spark, data_dir), members(spark, data_dir), RESTATEMENT_CUTOFF)


def _stream_tables(spark: SparkSession, name: str, data_dir: str, location: str | None) -> feed_stream.StreamTables:
    base = _place(spark, name, location)
    return feed_stream.StreamTables(
        checkpoint=f"{base}/checkpoint", table=f"{base}/table", aux=f"{base}/aux", buckets=_buckets(spark, data_dir)
    )


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # A stream source must be a folder or a pattern; this pattern matches the
    # table alone, whether it is one file or a folder of part files.
    table = f"{data_dir.rstrip('/')}/{FEED_FILE[:-1]}[{FEED_FILE[-1]}]"
    return feed_stream.feed_stream(spark, table, max_files_per_trigger=FILES_PER_BATCH)


def stream_candle_feed_upsert(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Candle history kept current from the feed stream; survives restarts."""
    return feed_stream.upsert_candle_history(spark, _feed_stream(spark, data_dir), _stream_tables(spark, "stream-history", data_dir, location))


def stream_daily_indicators(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Daily summary with RSI kept current from the feed stream, restating late rows."""
    return feed_stream.daily_indicators_stream(
        spark, _feed_stream(spark, data_dir), members(spark, data_dir), _stream_tables(spark, "stream-indicators", data_dir, location)
    )


def stream_minute_to_daily_bars(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Minute-derived daily bars kept current from the feed stream."""
    return feed_stream.minute_to_daily_bars_stream(
        spark, _feed_stream(spark, data_dir), _stream_tables(spark, "stream-minute-bars", data_dir, location)
    )


def stream_latest_candle(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The most recent candle per instrument and interval, kept in streaming state."""
    return feed_stream.latest_candle_stream(spark, _feed_stream(spark, data_dir), _stream_tables(spark, "stream-latest", data_dir, location))


def stream_arrivals_per_hour(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Landed rows and batches per UTC hour of arrival and interval, as a streaming aggregate."""
    return feed_stream.arrivals_per_hour_stream(
        spark, _feed_stream(spark, data_dir), _stream_tables(spark, "stream-arrivals", data_dir, location)
    )


def stream_weekly_summary(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Weekly bars kept current from the feed stream; late deliveries restate their weeks."""
    return feed_stream.period_bars_stream(
        spark, _feed_stream(spark, data_dir), members(spark, data_dir), _stream_tables(spark, "stream-weekly", data_dir, location), "week"
    )


def stream_monthly_summary(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Monthly bars kept current from the feed stream."""
    return feed_stream.period_bars_stream(
        spark, _feed_stream(spark, data_dir), members(spark, data_dir), _stream_tables(spark, "stream-monthly", data_dir, location), "month"
    )


# ---------------------------------------------------------------- further reports


def sector_rotation_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ranking of industries by mean member monthly return, with rank changes."""
    return cross_section.sector_rotation(monthly_summary(spark, data_dir))


def rsi_divergence_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days where a 20-row price extreme is not confirmed by the RSI."""
    return daily.rsi_divergence_days(daily_indicators(spark, data_dir))


def relative_strength_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five members per industry and day whose 60-row return most beats the equal-weight index."""
    returns = _member_returns_with_industry(spark, data_dir)
    index = cross_section.equal_weight_index(close_to_close_returns(spark, data_dir))
    return cross_section.relative_strength_leaders(returns, index)


def intraday_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening gaps of the minute-polled sessions and whether and when they were filled."""
    return intraday.gap_fill(minute_candles(spark, data_dir))


def industry_breadth_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each industry's members closing the week above their 20-row SMA."""
    return cross_section.industry_breadth_weekly(member_candles(spark, data_dir))


# ---------------------------------------------------------------- candle service


def _answers(spark: SparkSession, data_dir: str, service_url: str | None) -> service_run.Answers:
    return service_run.live_answers(HttpTransport(service_url)) if service_url else service_run.recorded_answers(raw_payloads(spark, data_dir))


def candle_history(
    spark: SparkSession, data_dir: str, location: str | None = None, service_url: str | None = None, from_date: str | None = None, to_date: str | None = None
) -> DataFrame:
    """Typed day candles of every member instrument from the candle service, each once; written as a table.

    The answers are those recorded in ``candle_payloads`` unless ``service_url``
    names a live service.
    """
    settings = service_run.RunSettings(from_date, to_date)
    candles, _, _ = service_run.member_history(raw_instruments(spark, data_dir), members(spark, data_dir), _answers(spark, data_dir, service_url), settings)
    path = _place(spark, "service-candles", location)
    candles.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def service_etl_run(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    service_url: str | None = None,
    from_date: str | None = None,
    to_date: str | None = None,
    interval: str = "day",
    universe_size: int | None = None,
) -> DataFrame:
    """The service flow: members, requests, answers, then daily, weekly, monthly and RSI tables, views and exports.

    Returns the stored daily summary.  Answers are taken as in ``candle_history``.
    """
    settings = service_run.RunSettings(from_date, to_date, interval, universe_size)
    answered = _answers(spark, data_dir, service_url)
    out = _place(spark, "service-flow", location)
    run = service_run.run_service_flow(spark, raw_instruments(spark, data_dir), members(spark, data_dir), answered, out, settings)
    return run.summaries.daily


def plan_missing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests for the date ranges of each universe instrument that no successful answer covers yet."""
    return answers.missing_requests(select_universe(spark, data_dir), raw_payloads(spark, data_dir))


def feed_service_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day candles that differ between the feed and the service, or that one of them lacks."""
    return sources_compared.feed_service_reconciliation(raw_feed(spark, data_dir), raw_payloads(spark, data_dir))


def combined_day_candles(spark: SparkSession, data_dir: str, location: str | None = None, feed_folders: str | None = None) -> DataFrame:
    """One day-candle history from the feed and the service, written as a table.

    ``feed_folders`` names further folders with feed files, separated by commas.
    """
    more = [spark.read.schema(feed_src.FEED_SCHEMA).parquet(folder) for folder in (feed_folders or "").split(",") if folder]
    feed = feed_src.union_batches([raw_feed(spark, data_dir), *more])
    combined = sources_compared.combined_day_candles(feed, raw_payloads(spark, data_dir))
    path = _place(spark, "combined-candles", location)
    combined.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- history of versions, backtest and forecast


def candle_version_history(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Every version of every candle with the time span in which it was the known one, written as a table."""
    path = _place(spark, "candle-versions", location)
    versions.candle_version_history(raw_feed(spark, data_dir)).write.mode("overwrite").partitionBy("interval").parquet(path)
    return spark.read.parquet(path).select(*versions.VERSION_COLUMNS)


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly portfolio of the members that rose most over three months, against holding all."""
    return momentum.momentum_backtest(member_candles(spark, data_dir))


FORECAST_FROM = "2024-01-01"


def volatility_forecast(spark: SparkSession, data_dir: str, location: str | None = None, forecast_from: str = FORECAST_FROM) -> DataFrame:
    """Forecast of each member's volatility over its next 20 candles, for days from ``forecast_from`` on.

    The model learns from earlier days only.  It is stored next to a table of its
    errors and those of a constant forecast.
    """
    start, base = dt.date.fromisoformat(forecast_from), _place(spark, "volatility", location)
    features = _stored(spark, forecast.volatility_features(member_candles(spark, data_dir)), "volatility-features")
    model = forecast.fit_volatility_model(features, start)
    if model.model:
        model.model.write().overwrite().save(f"{base}/model")
    forecasts = model.forecast(features.where(F.col("timestamp") >= F.lit(start)))
    forecast.forecast_errors(forecasts, model.mean_vol).write.mode("overwrite").parquet(f"{base}/errors")
    return forecasts.select("instrument_key", "timestamp", "past_vol", "forecast_vol", "actual_vol")


# ---------------------------------------------------------------- market, dividends, futures and SQL indicators


def market_price_at_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market ETF's latest price known when each delivery arrived."""
    return as_of.price_at_delivery(raw_feed(spark, data_dir), MARKET_ETF_KEY)


def total_return_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily total returns of every member with dividends reinvested, and the prices paid before later splits."""
    return total_return.total_return_history(member_candles(spark, data_dir), read_table(spark, data_dir, "corporate_actions"))


def futures_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium or discount of every stock future against its stock, day by day."""
    instruments, _ = instruments_src.load_instrument_master(raw_instruments(spark, data_dir))
    return futures.futures_basis(instruments, day_candles(spark, data_dir))


def volume_weighted_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly bars with the average price weighted by volume, next to the plain mean."""
    return bars.volume_weighted_weekly_bars(member_candles(spark, data_dir))


def sql_stock_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """All members by trend and strength, screened in SQL with parameterised indicators."""
    return sql_indicators.stock_screen(spark, _stored(spark, member_candles(spark, data_dir), "screened-candles"))
