"""Stored-table merges, incremental maintenance, streaming with restarts and the batch run."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from candela import jobs
from candela.operators import daily, universe
from candela.plans import etl_run, incremental, storage
from candela.sources import feed as feed_src
from candela.sources.instruments import load_instrument_master
from candela.streaming import feed_stream
from tests.frames import assert_same_rows

KEY = ["instrument_key", "interval", "timestamp"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_is_order_independent_and_idempotent(spark, sf_small):
    feed = jobs.raw_feed(spark, sf_small)
    expected = jobs.current_candles(spark, sf_small)
    slices = incremental.year_slices(feed)
    assert len(slices) > 1
    results = []
    for order in (slices, list(reversed(slices))):
        path = storage.new_work_dir(spark, "test-merge")
        for start, end in order:
            part = feed_src.current_candles(incremental.slice_by_arrival(feed, start, end))
            storage.merge_latest(spark, path, part, KEY, incremental.DELIVERY_ORDER, buckets=8)
        # Re-applying a slice changes nothing.
        start, end = order[0]
        again = feed_src.current_candles(incremental.slice_by_arrival(feed, start, end))
        changed = storage.merge_latest(spark, path, again, KEY, incremental.DELIVERY_ORDER, buckets=8)
        assert changed.count() == 0
        results.append(storage.read_stored(spark, path))
    assert _rows(results[0]) == _rows(results[1]) == _rows(expected.select(*results[0].columns))


def test_incremental_summary_equals_batch_after_each_slice(spark, sf_small):
    feed = jobs.raw_feed(spark, sf_small)
    members = jobs.members(spark, sf_small)
    store = incremental.SummaryStore(
        history_path=storage.new_work_dir(spark, "test-hist"),
        summary_path=storage.new_work_dir(spark, "test-summ"),
        buckets=8,
    )
    applied = None
    for start, end in incremental.year_slices(feed):
        part = incremental.slice_by_arrival(feed, start, end)
        incremental.apply_slice(spark, store, part, members)
        applied = part if applied is None else applied.unionByName(part)
        want = daily.daily_summary(universe.enriched_history(feed_src.day_candles(applied), members))
        assert_same_rows(store.summary(spark), want.toPandas(), sort_cols=["instrument_key", "timestamp"])


@pytest.fixture()
def split_feed(spark, sf_small):
    """The small feed written as several files, to be landed in two steps."""
    src = tempfile.mkdtemp(prefix="candela-feed-src-")
    jobs.raw_feed(spark, sf_small).repartition(4, "batch_id").write.mode("overwrite").parquet(src + "/all")
    files = sorted(glob.glob(src + "/all/*.parquet"))
    landing = tempfile.mkdtemp(prefix="candela-landing-")
    return files, landing


def _land(files, landing):
    for f in files:
        shutil.copy(f, landing)


def test_stream_upsert_survives_restart(spark, sf_small, split_feed):
    files, landing = split_feed
    base = storage.new_work_dir(spark, "test-stream")
    tables = feed_stream.StreamTables(checkpoint=base + "/cp", table=base + "/t", aux=base + "/a", buckets=8)
    _land(files[:2], landing)
    feed_stream.upsert_candle_history(spark, feed_stream.feed_stream(spark, landing, max_files_per_trigger=1), tables)
    _land(files[2:], landing)
    # A restarted query resumes from its checkpoint and reads only new files.
    got = feed_stream.upsert_candle_history(spark, feed_stream.feed_stream(spark, landing, max_files_per_trigger=1), tables)
    want = jobs.current_candles(spark, sf_small)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_stream_daily_indicators_and_minute_bars(spark, sf_small, split_feed):
    files, landing = split_feed
    members = jobs.members(spark, sf_small)
    base = storage.new_work_dir(spark, "test-stream-ind")
    ind = feed_stream.StreamTables(checkpoint=base + "/cp1", table=base + "/t1", aux=base + "/a1", buckets=8)
    bars_t = feed_stream.StreamTables(checkpoint=base + "/cp2", table=base + "/t2", aux=base + "/a2", buckets=8)
    _land(files[:1], landing)
    feed_stream.daily_indicators_stream(spark, feed_stream.feed_stream(spark, landing, max_files_per_trigger=1), members, ind)
    feed_stream.minute_to_daily_bars_stream(spark, feed_stream.feed_stream(spark, landing, max_files_per_trigger=1), bars_t)
    _land(files[1:], landing)
    got = feed_stream.daily_indicators_stream(spark, feed_stream.feed_stream(spark, landing, max_files_per_trigger=2), members, ind)
    assert_same_rows(got, jobs.daily_indicators(spark, sf_small).toPandas(), sort_cols=["ISIN_code", "timestamp"])
    got_bars = feed_stream.minute_to_daily_bars_stream(spark, feed_stream.feed_stream(spark, landing, max_files_per_trigger=2), bars_t)
    assert_same_rows(got_bars, jobs.minute_to_daily_bars(spark, sf_small).toPandas(), sort_cols=["instrument_key", "day"])


def test_stream_latest_and_arrivals(spark, sf_small, split_feed):
    files, landing = split_feed
    base = storage.new_work_dir(spark, "test-stream-agg")
    lt = feed_stream.StreamTables(checkpoint=base + "/cp1", table=base + "/t1", buckets=8)
    ar = feed_stream.StreamTables(checkpoint=base + "/cp2", table=base + "/t2", buckets=8)
    _land(files[:2], landing)
    feed_stream.latest_candle_stream(spark, feed_stream.feed_stream(spark, landing, max_files_per_trigger=1), lt)
    feed_stream.arrivals_per_hour_stream(spark, feed_stream.feed_stream(spark, landing, max_files_per_trigger=1), ar)
    _land(files[2:], landing)
    latest = feed_stream.latest_candle_stream(spark, feed_stream.feed_stream(spark, landing, max_files_per_trigger=1), lt)
    arrivals = feed_stream.arrivals_per_hour_stream(spark, feed_stream.feed_stream(spark, landing, max_files_per_trigger=1), ar)

    cur = jobs.current_candles(spark, sf_small)
    want_latest = storage.latest_per_key(cur, ["instrument_key", "interval"], ["timestamp"]).select(
        "instrument_key", "interval", "timestamp", "close", "volume", "received_at"
    )
    assert _rows(latest) == _rows(want_latest)

    feed = jobs.raw_feed(spark, sf_small)
    hour = F.timestamp_seconds(F.unix_seconds("received_at") - F.pmod(F.unix_seconds("received_at"), F.lit(3600)))
    want_arrivals = feed.groupBy(hour.alias("window_start"), "interval").agg(
        F.count("*").alias("rows"), F.countDistinct("batch_id").alias("batches")
    )
    assert _rows(arrivals) == _rows(want_arrivals.select(*arrivals.columns))


def test_etl_run_outputs(spark, sf_small):
    out = storage.new_work_dir(spark, "test-etl")
    inst, _ = load_instrument_master(jobs.raw_instruments(spark, sf_small))
    result = etl_run.run_candle_etl(spark, jobs.raw_feed(spark, sf_small), jobs.members(spark, sf_small), inst, out)
    assert_same_rows(result.daily, jobs.daily_summary(spark, sf_small).toPandas(), sort_cols=["instrument_key", "timestamp"])
    for view in ["historical_summ", "histoical_summ", "weekly_summ", "monthly_summ", "rsi_14", "instrument", "chosen_members", "nifty_5"]:
        assert spark.table(f"global_temp.{view}").count() >= 0
    assert spark.table("global_temp.histoical_summ").count() == result.daily.count()
    out_dir = out.replace("file:", "")
    weekly_csv = spark.read.option("header", True).csv(out + "/export/weekly_summ")
    assert weekly_csv.columns == result.weekly.columns
    assert weekly_csv.count() == result.weekly.count()
    # Exported weekly rows are ordered by company name, then period start.
    parts = sorted(glob.glob(os.path.join(out_dir, "export/weekly_summ/part-*.csv")))
    import csv

    keys = []
    for p in parts:
        with open(p, newline="", encoding="utf-8") as fh:
            keys += [(r["company_name"], r["period_start"]) for r in csv.DictReader(fh)]
    assert keys == sorted(keys, key=lambda k: (k[0].encode("utf-8"), k[1]))
    # Nulls are written as empty fields.
    daily_csv = spark.read.option("header", True).csv(out + "/export/historical_summ")
    assert daily_csv.where(F.col("last_close").isNull()).count() == result.daily.where(F.col("last_close").isNull()).count()


def test_stream_period_bars_after_restart(spark, sf_small, split_feed):
    files, landing = split_feed
    members = jobs.members(spark, sf_small)
    base = storage.new_work_dir(spark, "test-stream-bars")
    wk = feed_stream.StreamTables(checkpoint=base + "/cp1", table=base + "/t1", aux=base + "/a1", buckets=8)
    mo = feed_stream.StreamTables(checkpoint=base + "/cp2", table=base + "/t2", aux=base + "/a2", buckets=8)
    _land(files[:2], landing)
    for t, period in ((wk, "week"), (mo, "month")):
        feed_stream.period_bars_stream(spark, feed_stream.feed_stream(spark, landing, max_files_per_trigger=1), members, t, period)
    _land(files[2:], landing)
    weekly = feed_stream.period_bars_stream(spark, feed_stream.feed_stream(spark, landing, max_files_per_trigger=1), members, wk, "week")
    monthly = feed_stream.period_bars_stream(spark, feed_stream.feed_stream(spark, landing, max_files_per_trigger=1), members, mo, "month")
    key = ["ISIN_code", "company_name", "industry", "period_start"]
    assert_same_rows(weekly, jobs.weekly_summary(spark, sf_small).toPandas(), sort_cols=key)
    assert_same_rows(monthly, jobs.monthly_summary(spark, sf_small).toPandas(), sort_cols=key)


def test_incremental_slice_touches_only_changed_instruments_and_replays_cleanly(spark, sf_small):
    feed = jobs.raw_feed(spark, sf_small)
    members = jobs.members(spark, sf_small)
    store = incremental.SummaryStore(
        history_path=storage.new_work_dir(spark, "test-hist2"),
        summary_path=storage.new_work_dir(spark, "test-summ2"),
        buckets=8,
    )
    slices = incremental.year_slices(feed)
    for start, end in slices[:-1]:
        incremental.apply_slice(spark, store, incremental.slice_by_arrival(feed, start, end), members)
    before = store.summary(spark).toPandas()
    last = incremental.slice_by_arrival(feed, *slices[-1])
    affected = {r.instrument_key for r in incremental.apply_slice(spark, store, last, members).collect()}
    after = store.summary(spark).toPandas()
    untouched_before = before[~before["instrument_key"].isin(affected)]
    untouched_after = after[~after["instrument_key"].isin(affected)]
    key = ["instrument_key", "timestamp"]
    assert untouched_before.sort_values(key).reset_index(drop=True).equals(untouched_after.sort_values(key).reset_index(drop=True))
    # Replaying the same slice changes no candle, so no instrument is recomputed.
    assert incremental.apply_slice(spark, store, last, members).count() == 0
    replayed = store.summary(spark).toPandas()
    assert replayed.sort_values(key).reset_index(drop=True).equals(after.sort_values(key).reset_index(drop=True))


def test_incremental_summary_on_odd_rows(spark, odd_dir):
    feed = jobs.raw_feed(spark, odd_dir)
    members = jobs.members(spark, odd_dir)
    store = incremental.SummaryStore(
        history_path=storage.new_work_dir(spark, "test-odd-hist"),
        summary_path=storage.new_work_dir(spark, "test-odd-summ"),
        with_rsi=True,
        buckets=4,
    )
    for start, end in reversed(incremental.year_slices(feed)):
        incremental.apply_slice(spark, store, incremental.slice_by_arrival(feed, start, end), members)
    assert_same_rows(store.summary(spark), jobs.daily_indicators(spark, odd_dir).toPandas(), sort_cols=["ISIN_code", "timestamp"])


def test_stop_between_derived_write_and_history_commit_is_repaired_by_replay(spark, sf_small, monkeypatch):
    feed = jobs.raw_feed(spark, sf_small)
    members = jobs.members(spark, sf_small)
    store = incremental.SummaryStore(
        history_path=storage.new_work_dir(spark, "test-stop-hist"),
        summary_path=storage.new_work_dir(spark, "test-stop-summ"),
        buckets=4,
    )
    slices = incremental.year_slices(feed)
    for start, end in slices[:-1]:
        incremental.apply_slice(spark, store, incremental.slice_by_arrival(feed, start, end), members)
    last = incremental.slice_by_arrival(feed, *slices[-1])

    calls = {"n": 0}
    original = storage.PendingMerge.commit

    def stop_once(self):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("stopped before the history was written")
        return original(self)

    monkeypatch.setattr(storage.PendingMerge, "commit", stop_once)
    try:
        incremental.apply_slice(spark, store, last, members)
    except RuntimeError:
        pass
    # Replaying the slice after the stop gives the batch result.
    incremental.apply_slice(spark, store, last, members)
    want = jobs.daily_summary(spark, sf_small).toPandas()
    assert_same_rows(store.summary(spark), want, sort_cols=["instrument_key", "timestamp"])


def test_validated_feed_is_split_once_into_clean_and_quarantine(spark, sf_small):
    from candela.operators import quality

    feed = jobs.raw_feed(spark, sf_small)
    clean, quarantine = quality.write_validated(feed, storage.new_work_dir(spark, "test-validated"))
    assert clean.count() + quarantine.count() == feed.count()
    assert _rows(quarantine) == _rows(quality.quarantine_bad_candles(feed))
    assert _rows(clean) == _rows(quality.clean_candles(feed))


def test_summary_stays_right_when_a_later_run_asks_for_more_buckets(spark, sf_small):
    feed = jobs.raw_feed(spark, sf_small)
    members = jobs.members(spark, sf_small)
    paths = [storage.new_work_dir(spark, name) for name in ("test-grown-hist", "test-grown-summ")]
    for buckets, (start, end) in enumerate(incremental.year_slices(feed), 1):
        store = incremental.SummaryStore(*paths, buckets=buckets)
        incremental.apply_slice(spark, store, incremental.slice_by_arrival(feed, start, end), members)
    assert_same_rows(store.summary(spark), jobs.daily_summary(spark, sf_small).toPandas(), sort_cols=["instrument_key", "timestamp"])


def test_slices_with_repeated_and_incomplete_rows_give_the_batch_summary(spark):
    # Candles made up for the test: re-sent, corrected later, without a key, a time or a price.
    def row(batch, key, day, close, received):
        ts = day and f"{day}T00:00:00+05:30"
        return (batch, key, "day", ts, "10", "12", "9", close, "100", None, received)

    first = [row(1, "NSE_EQ|A", f"2024-01-0{d}", str(10 + d), "2024-01-09 00:00:00") for d in (1, 2, 3)]
    first += [*first, row(1, None, "2024-01-01", "5", "2024-01-09 00:00:00"), row(2, "NSE_EQ|B", "2024-01-02", None, None)]
    first += [row(3, "NSE_EQ|B", "2024-01-03", "7", "2024-01-09 00:00:00"), row(3, "NSE_EQ|C", "2024-01-03", "8", "2024-01-09 00:00:00")]
    second = [row(4, "NSE_EQ|A", "2024-01-02", "20", "2024-02-09 00:00:00"), row(4, "NSE_EQ|A", "2024-02-01", "21", "2024-02-09 00:00:00")]
    second += [*second, row(5, "NSE_EQ|B", None, "9", "2024-02-09 00:00:00"), row(None, None, "2024-02-01", "9", None)]
    columns = [F.col(f.name).cast(f.dataType) for f in feed_src.FEED_SCHEMA.fields]
    text = ", ".join(f"{f.name} string" for f in feed_src.FEED_SCHEMA.fields)
    slices = [
        spark.createDataFrame([[None if v is None else str(v) for v in r] for r in rows], text).select(*columns) for rows in (first, second)
    ]
    # A company listed twice keeps both of its rows.
    members = spark.createDataFrame(
        [("A Ltd", "X", "A", "A"), ("A Limited", "X", "A", "A"), ("B Ltd", "Y", "B", "B"), (None, None, None, None)],
        "company_name string, industry string, symbol string, ISIN_code string",
    )
    store = incremental.SummaryStore(
        history_path=storage.new_work_dir(spark, "test-made-hist"), summary_path=storage.new_work_dir(spark, "test-made-summ"), buckets=2
    )
    changed = [{r.instrument_key for r in incremental.apply_slice(spark, store, part, members).collect()} for part in [*slices, slices[1]]]
    assert changed == [{"NSE_EQ|A", "NSE_EQ|B", "NSE_EQ|C"}, {"NSE_EQ|A"}, set()]
    key = ["instrument_key", "timestamp", "close"]
    want = universe.enriched_history(feed_src.day_candles(slices[0].unionByName(slices[1])), members)
    stored = store.summary(spark).select(*want.columns)
    assert stored.count() == 10
    assert_same_rows(stored, want.toPandas(), sort_cols=key)
