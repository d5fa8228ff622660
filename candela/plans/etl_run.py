"""The batch run: raw feed (or candle service) and member list to stored daily, weekly, monthly
and RSI tables, SQL views and CSV exports.

Member candles are built once, written as a Parquet table and persisted until
the tables are stored; the four results are derived from that one snapshot, so they always agree with each
other and the feed is de-duplicated only once.  Results are written as
Parquet tables, published as views and exported as CSV (header row, NULL as
an empty field, overwriting the previous run); the weekly and monthly
exports are sorted by company name and period start.  The four tables (and
then the four exports) are independent, so they are submitted as concurrent
Spark jobs and share the cluster instead of queueing one after another.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from candela.operators import bars, daily, universe
from candela.plans.history import fetch_history
from candela.plans.views import publish_views
from candela.sources import feed as feed_src
from candela.sources.fetch import Transport


@dataclass
class EtlOutputs:
    daily: DataFrame
    weekly: DataFrame
    monthly: DataFrame
    rsi: DataFrame
    views: list[str]


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _export_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("header", True).csv(path)


def run_candle_etl(
    spark: SparkSession,
    feed: DataFrame,
    members: DataFrame,
    instruments: DataFrame,
    out_dir: str,
    universe_size: int = 5,
) -> EtlOutputs:
    """The batch run over the landing log."""
    return store_summaries(feed_src.day_candles(feed), members, instruments, out_dir, universe_size)


def run_service_etl(
    requests: DataFrame,
    transport: Transport,
    members: DataFrame,
    instruments: DataFrame,
    out_dir: str,
    universe_size: int = 5,
) -> EtlOutputs:
    """The batch run over day candles fetched from the candle service, one call per request."""
    candles = fetch_history(requests, transport).candles
    return store_summaries(candles, members, instruments, out_dir, universe_size)


def store_summaries(
    day_candles: DataFrame, members: DataFrame, instruments: DataFrame, out_dir: str, universe_size: int | None = 5
) -> EtlOutputs:
    """Store, publish and export the four summary tables of the members' day candles.

    ``universe_size`` members are published as the chosen ones, by default the
    first five by name; with None all are.
    """
    out = out_dir.rstrip("/")
    # Kept as they were shuffled, whole series together, so that no table shuffles them again.
    member_candles = universe.enriched_history(day_candles, members).persist()
    _store(member_candles, f"{out}/member_candles")

    plans = {
        "daily": (daily.daily_summary(member_candles), "historical_summ"),
        "weekly": (bars.weekly_bars(member_candles), "weekly_summ"),
        "monthly": (bars.monthly_bars(member_candles), "monthly_summ"),
        "rsi": (daily.daily_indicators(member_candles), "rsi_14"),
    }
    with ThreadPoolExecutor(max_workers=len(plans)) as pool:
        futures = {k: pool.submit(_store, df, f"{out}/tables/{name}") for k, (df, name) in plans.items()}
        tables = {k: f.result() for k, f in futures.items()}
    member_candles.unpersist()
    chosen = members if universe_size is None else universe.first_n_constituents(members, universe_size)
    # The chosen members are also published under the view name that
    # existing SQL queries read.
    names = publish_views(
        tables, extra={"instrument": instruments, "chosen_members": chosen, "nifty_5": chosen}
    )

    exports = {
        "historical_summ": tables["daily"],
        "weekly_summ": bars.sort_for_report(tables["weekly"]),
        "monthly_summ": bars.sort_for_report(tables["monthly"]),
        "rsi_14": tables["rsi"],
    }
    with ThreadPoolExecutor(max_workers=len(exports)) as pool:
        for f in [pool.submit(_export_csv, df, f"{out}/export/{name}") for name, df in exports.items()]:
            f.result()
    return EtlOutputs(tables["daily"], tables["weekly"], tables["monthly"], tables["rsi"], names)
