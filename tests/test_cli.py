"""The command-line runner."""

import os
import tempfile

from candela.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "weekly_summary" in out and "stream_candle_feed_upsert" in out
    assert "daily_summary" in available_jobs()


def test_runs_a_job_and_writes_it(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="candela-cli-"), "weekly")
    assert main(["weekly_summary", sf_small, out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.count() > 0 and back.columns[0] == "ISIN_code"
