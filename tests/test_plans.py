"""Physical plans: pushed-down filters, no Python in SQL-only queries, shared shuffles."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from candela import jobs
from candela.operators import quality
from candela.plans import sql_indicators, storage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["daily_summary", "daily_indicators", "weekly_summary", "top_gainers_daily", "minute_to_daily_bars"])
def test_no_python_and_filters_pushed(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    plan = df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(interval,", plan)


def test_daily_indicators_share_one_window_shuffle(spark, sf_small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.daily_indicators(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    windows_by_key = re.findall(r"Exchange hashpartitioning\(instrument_key#\d+, \d+\)", plan)
    # One shuffle by instrument feeds the summary windows and the RSI windows.
    assert len(windows_by_key) == 1


def test_dedup_limits_before_the_shuffle(spark, sf_small):
    plan = _plan(jobs.current_candles(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_series_are_shuffled_once_even_for_long_member_lists(spark, sf_small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.daily_summary(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    # The candles, the distinct members, and the members by instrument.
    assert plan.count("Exchange hashpartitioning") == 3


def test_pair_correlation_takes_one_row_per_series(spark, sf_small):
    plan = _plan(jobs.pair_return_correlation(spark, sf_small))
    assert "FlatMapGroupsInArrow" in plan and "Window" not in plan


def test_validated_feed_is_written_without_sorting(spark, sf_small, tmp_path, monkeypatch):
    seen = []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: seen.append(spark.conf.get(quality.OPEN_WRITERS)) or write(self, *a, **k))
    before = spark.conf.get(quality.OPEN_WRITERS)
    feed = jobs.raw_feed(spark, sf_small)
    clean, quarantine = quality.write_validated(feed, str(tmp_path / "validated"))
    assert seen == ["2"] and spark.conf.get(quality.OPEN_WRITERS) == before
    assert clean.count() + quarantine.count() == feed.count()


def test_merge_evaluates_its_updates_once(spark, tmp_path):
    rows = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            rows.add(len(batch))
            yield batch

    for order in (1, 2):
        updates = spark.range(50).withColumn("order", F.lit(order)).mapInPandas(count, "id long, order int")
        storage.merge_latest(spark, str(tmp_path / "table"), updates, ["id"], ["order"], buckets=2)
    assert rows.value == 100
    assert storage.read_stored(spark, str(tmp_path / "table")).where("order = 2").count() == 50


def test_sql_indicators_pass_series_in_batches(spark):
    """Series that end inside a batch or span several give the same values as with PARTITION BY."""
    sql_indicators.register_indicators(spark)
    table = "SELECT CAST(id % 3 AS string) AS instrument_key, timestamp_ntz '2024-01-01' + make_dt_interval(id) AS timestamp, CAST(id * id % 17 AS double) AS close FROM range(60)"
    whole = f"SELECT * FROM rsi(TABLE({table} DISTRIBUTE BY instrument_key SORT BY instrument_key, timestamp), 5)"
    parted = f"SELECT * FROM rsi(TABLE({table}) PARTITION BY (instrument_key) ORDER BY (timestamp), 5)"
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert "ArrowEvalPythonUDTF" in _plan(spark.sql(whole))
        found, same = (sorted(map(tuple, spark.sql(q).collect()), key=lambda r: r[:2]) for q in (whole, parted))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == same and len(found) == 60 and sum(r[2] is None for r in found) == 15


def test_merge_reads_only_the_partitions_it_touches(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(60).select("id", F.expr("date_add(date'2024-01-01', int(id))").alias("day"), F.lit(1).alias("version"))
    storage.merge_latest(spark, path, rows, ["id"], ["version"], buckets=2, period_col="day")
    batch, parts = storage._partitioning(rows.where("id < 5"), ["id"], 2, "day")
    touched = storage.in_partitions_of(spark.read.parquet(path), batch.checkpoint(), parts)
    assert [r.id for r in touched.orderBy("id").collect()] == list(range(31))
    plan = touched._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("dynamicpruning") == len(parts)


def test_revisions_sort_every_delivery_as_one_row(spark, sf_small):
    plan = _plan(jobs.candle_revisions(spark, sf_small))
    assert "SortAggregate" in plan and "Expand" not in plan
