"""Locating stored tables.

A data directory holds one Parquet dataset per table, named
``<data_dir>/<table>.parquet``.  Readers always go through Spark so that
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))
