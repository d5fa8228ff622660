"""The broker's instrument master.

Twelve string columns bound by position.  A key is ``<segment>|<id>``;
keys without a '|' are malformed and go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions.parsing import instrument_segment, isin_of_key, parse_number

INSTRUMENT_COLUMNS = [
    "instrument_key",
    "exchange_token",
    "tradingsymbol",
    "name",
    "last_price",
    "expiry",
    "strike",
    "tick_size",
    "lot_size",
    "instrument_type",
    "option_type",
    "exchange",
]

INSTRUMENT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in INSTRUMENT_COLUMNS])

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def read_instruments_csv(spark: SparkSession, path: str, strict_header: bool = False) -> DataFrame:
    """Read the master CSV: header row skipped, columns bound by position.

    With ``strict_header`` the header must name the declared columns, and a
    file whose header differs fails instead of being bound by position.
    """
    reader = spark.read.option("header", True).schema(INSTRUMENT_SCHEMA)
    if strict_header:
        reader = reader.option("enforceSchema", False)
    return reader.csv(path)


def bind_by_position(raw: DataFrame) -> DataFrame:
    """Rename the first twelve columns to the declared names, as strings."""
    cols = raw.columns[: len(INSTRUMENT_COLUMNS)]
    return raw.select(
        *[F.col(c).cast("string").alias(name) for c, name in zip(cols, INSTRUMENT_COLUMNS)]
    )


def has_pipe():
    return F.instr(F.col("instrument_key"), "|") > 0


def load_instrument_master(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(instruments, quarantine).

    Instruments split the key into segment and instrument_id (a second '|'
    stays in the id), type expiry as DATE, strike and tick_size as DOUBLE
    and lot_size as INT (unparseable text -> NULL), and drop the always
    empty last_price.  The quarantine holds the rows whose key has no '|'.
    """
    df = bind_by_position(raw)
    expiry = F.when(F.col("expiry").rlike(DATE_PATTERN), F.col("expiry").try_cast("date"))
    lot = F.trim("lot_size")
    instruments = df.where(has_pipe()).select(
        "instrument_key",
        instrument_segment("instrument_key").alias("segment"),
        isin_of_key("instrument_key").alias("instrument_id"),
        "exchange_token",
        "tradingsymbol",
        "name",
        expiry.alias("expiry"),
        parse_number("strike").alias("strike"),
        parse_number("tick_size").alias("tick_size"),
        F.when(lot.rlike(INTEGER_PATTERN), lot.try_cast("int")).alias("lot_size"),
        "instrument_type",
        "option_type",
        "exchange",
    )
    quarantine = df.where(~has_pipe() | F.col("instrument_key").isNull()).withColumn(
        "reason", F.lit("key_without_segment")
    )
    return instruments, quarantine


def instrument_master_profile(raw: DataFrame) -> DataFrame:
    """Instruments per segment and type, with expiry and extra-pipe counts."""
    df = bind_by_position(raw)
    key = F.col("instrument_key")
    segment = F.coalesce(instrument_segment(key), F.lit("<malformed>"))
    extra_pipe = F.size(F.split(key, r"\|")) > 2
    return df.groupBy(segment.alias("segment"), "instrument_type").agg(
        F.count("*").alias("instruments"),
        F.count("expiry").alias("with_expiry"),
        F.count(F.when(extra_pipe, 1)).alias("extra_pipe"),
    )
