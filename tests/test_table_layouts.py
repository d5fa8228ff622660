"""Tables stored as several files, changed bucket counts, and malformed responses."""

import json
import os

from pyspark.sql import functions as F

from candela import jobs
from candela.plans import restatement, storage
from candela.sources import payloads


def test_streams_read_a_feed_of_several_files(spark, sf_small, tmp_path):
    feed = spark.read.parquet(f"{sf_small}/candle_feed.parquet")
    feed.repartition(4).write.parquet(str(tmp_path / "candle_feed.parquet"))
    folder = str(tmp_path)
    assert jobs.stream_candle_feed_upsert(spark, folder).count() == jobs.current_candles(spark, sf_small).count()
    assert jobs.stream_arrivals_per_hour(spark, folder).agg(F.sum("rows")).first()[0] == feed.count()


def test_bucket_count_stays_as_created(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(200).select("id", F.lit(1).alias("version"))
    storage.merge_latest(spark, path, rows, ["id"], ["version"], buckets=1)
    storage.merge_latest(spark, path, rows.withColumn("version", F.lit(2)), ["id"], ["version"], buckets=8)
    stored = storage.read_stored(spark, path)
    assert stored.count() == 200
    assert stored.where("version = 2").count() == 200


def test_few_files_per_partition(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(2000).repartition(50).withColumn("version", F.lit(1))
    storage.merge_latest(spark, path, rows, ["id"], ["version"], buckets=4)
    files = [f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    assert len(files) <= 8


def test_payload_outcomes(spark):
    # Responses made up for the test.
    candle = ["2024-03-05T00:00:00+05:30", 1.5, 2, 1, 1.75, 100, 0]
    good = json.dumps({"status": "success", "data": {"candles": [candle]}})
    bodies = {
        1: good,
        2: good[:-20],
        3: "Too many requests",
        4: good + " trailing",
        5: '{"status":"success"}',
        6: json.dumps({"data": {"candles": [candle, 7, candle]}}),
        7: "",
    }
    rows = spark.createDataFrame(
        [(i, "NSE_EQ|X", 200, body) for i, body in bodies.items()], "request_id long, instrument_key string, http_status int, body string"
    )
    candles, quarantine = payloads.ingest_candle_payloads(rows)
    reasons = {r.request_id: r.reason for r in quarantine.collect()}
    assert reasons == {2: "unparseable", 3: "unparseable", 4: "unparseable", 5: "no_data", 7: "unparseable"}
    found = [(r.request_id, r.close) for r in candles.collect()]
    assert sorted(found, key=str) == [(1, 1.75), (6, 1.75), (6, 1.75), (6, None)]


def test_restated_bars_match_null_keys(spark):
    schema = "ISIN_code string, company_name string, industry string, period_start date, weekly_close double"
    bar = spark.createDataFrame([("X", None, None, None, 1.0)], schema)
    assert restatement.restated_bars(bar, bar).count() == 0
    changed = restatement.restated_bars(bar, bar.withColumn("weekly_close", F.lit(2.0))).collect()
    assert [(r.ISIN_code, r.change_kind) for r in changed] == [("X", "changed")]


def test_white_space_and_huge_prices(spark):
    from candela.functions.parsing import exchange_timestamp, parse_number
    from candela.functions.rounding import exact_mean_r2

    rows = spark.createDataFrame([("\t12.5\n", "2024-03-05T00:00:00+05:30\n")], "n string, ts string")
    assert tuple(rows.select(parse_number("n"), exchange_timestamp("ts")).first()) == (12.5, None)
    prices = spark.createDataFrame([(1e25,), (2.0,)], "x double")
    assert prices.agg(exact_mean_r2("x")).first()[0] == 2.0


def test_later_runs_continue_at_the_same_location(spark, sf_small, tmp_path):
    feed = spark.read.parquet(f"{sf_small}/candle_feed.parquet")
    table, location = str(tmp_path / "candle_feed.parquet"), str(tmp_path / "tables")
    for part in feed.randomSplit([0.5, 0.5], seed=1):
        part.write.mode("append").parquet(table)
        arrivals = jobs.stream_arrivals_per_hour(spark, str(tmp_path), location)
        history = jobs.stream_candle_feed_upsert(spark, str(tmp_path), location)
    assert arrivals.agg(F.sum("rows")).first()[0] == feed.count()
    assert history.count() == jobs.current_candles(spark, sf_small).count()


def test_batch_run_replaces_the_run_before(spark, sf_small, tmp_path):
    counts = [jobs.candle_etl_run(spark, sf_small, str(tmp_path)).count() for _ in range(2)]
    exported = spark.read.option("header", True).csv(str(tmp_path / "etl-run" / "export" / "historical_summ"))
    assert counts[0] == counts[1] == exported.count() > 0
