"""Intermediate tables and document identity, shared by the operators.

An intermediate table is written to the folder that ``spark.checkpoint.dir``
names, so it outlives the executors that made it and is read, not recomputed,
by every later step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.plans.storage import new_work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return the stored rows."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_version(text: Column) -> Column:
    """A fingerprint that, next to the id, tells apart rows that share an id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_documents(docs: DataFrame, kept: DataFrame, once: bool = False) -> DataFrame:
    """Rows of ``docs`` named by ``kept`` (doc_id, version), with all their columns.

    With ``once`` a repeated row (same id and text) is returned a single time.
    """
    own = docs.columns
    left = docs.withColumns({"__id": F.col("doc_id"), "__version": text_version(F.col("text"))})
    right = kept.select(F.col("doc_id").alias("__kept_id"), F.col("version").alias("__kept_version")).distinct()
    same = left["__id"].eqNullSafe(right["__kept_id"]) & (left["__version"] == right["__kept_version"])
    found = left.join(right, same, "left_semi")
    if once:
        rank = F.row_number().over(Window.partitionBy("__id", "__version").orderBy("__id"))
        found = found.withColumn("__rank", rank).where("__rank = 1")
    return found.select(*own)
