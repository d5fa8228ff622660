"""The index constituent list ("members").

The list arrives as a CSV with the headers ``Company Name, Industry, Symbol,
Series, ISIN Code``.  Loading renames them, trims the ISIN (some carry a
trailing space) and keeps each distinct member row once; namesakes with
different ISINs stay separate.  Every other value is kept as given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions.parsing import WHITE_SPACE

# CSV header -> column name.
MEMBER_RENAMES = {
    "Company Name": "company_name",
    "Industry": "industry",
    "Symbol": "symbol",
    "Series": "series",
    "ISIN Code": "ISIN_code",
}

MEMBER_COLUMNS = ["company_name", "industry", "symbol", "series", "ISIN_code"]

MEMBER_CSV_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in MEMBER_RENAMES]
)


def read_members_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the constituent CSV (header row, all strings) under renamed columns."""
    raw = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .schema(MEMBER_CSV_SCHEMA)
        .csv(path)
    )
    return raw.withColumnsRenamed(MEMBER_RENAMES)


def load_index_members(raw: DataFrame) -> DataFrame:
    """Renamed, ISIN-trimmed, distinct member rows.

    Accepts the raw CSV headers, the renamed columns, or a lower-case
    ``isin_code``.  The distinct is one small shuffle of the dimension table.
    """
    renames = {k: v for k, v in MEMBER_RENAMES.items() if k in raw.columns}
    df = raw.withColumnsRenamed(renames)
    if "ISIN_code" not in df.columns and "isin_code" in df.columns:
        df = df.withColumnRenamed("isin_code", "ISIN_code")
    return df.select(
        "company_name",
        "industry",
        "symbol",
        "series",
        F.trim("ISIN_code", F.lit(WHITE_SPACE)).alias("ISIN_code"),
    ).distinct()
