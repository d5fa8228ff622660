"""Run one job from the command line and save its result.

    python -m candela --list
    python -m candela weekly_summary /data/market /data/out/weekly
    python -m candela stream_latest_candle /data/market /data/out/latest --location /data/tables
    python -m candela service_etl_run /data/market /data/out/daily --location /data/tables \\
        --set service_url=https://service.example/candles --set from_date=2024-10-02 --set universe_size=5
    spark-submit --py-files candela.zip candela/__main__.py weekly_summary /data/market /data/out/weekly

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are set the usual way (spark-submit
options or spark-defaults.conf).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from candela import jobs


def available_jobs() -> dict[str, object]:
    """Public functions of ``candela.jobs`` taking ``(spark, data_dir)``; all further parameters have defaults."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        first, *others = list(inspect.signature(fn).parameters.items())[1:] or [("", None)]
        if first[0] == "data_dir" and all(p.default is not inspect.Parameter.empty for _, p in others):
            out[name] = fn
    return out


def job_options(job: object, settings: list[str]) -> dict[str, object]:
    """``name=value`` settings as arguments of ``job``; a number where it takes one."""
    known, options = inspect.signature(job).parameters, {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in list(known)[2:]:
            raise ValueError(f"no setting {name!r}; there are {', '.join(list(known)[2:]) or 'none'}")
        options[name] = int(value) if "int" in str(known[name].annotation) else value
    return options


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="candela", description="Run a candela job and save its result.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--location", help="folder of the stored tables and checkpoints that this run continues")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job, such as from_date=2024-10-02")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    options = {"location": args.location} if args.location else {}
    if options and "location" not in inspect.signature(registry[args.job]).parameters:
        parser.error(f"{args.job} keeps no tables, so it takes no --location")
    try:
        options |= job_options(registry[args.job], args.set)
    except ValueError as problem:
        parser.error(str(problem))

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"candela-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir, **options)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
