"""Exact de-duplication by sorting the normalised texts.

Texts are equal when they are identical after deleting white space.  Sampled
splitters deal the rows out by ranges of the normalised text, an external sort
places equal texts next to each other, and neighbours are compared in full: a
text that differs from the one before it begins a new run.

A text with very many copies would fill one range, so the sort key holds a
salt taken from the document id: copies form up to ``SALTS`` sorted runs, which
may lie in different tasks.  Each run is counted in its place, and one row a
run, with its size and best document, goes on to be joined by digest.  Splitters
hold a short head of the text and a fingerprint, never whole texts, so sampling
them costs the driver little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.staging import keep_documents, staged, text_version
from candela.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
SALTS = 64
SPLITTER_CHARS = 24


def normalised(text: Column) -> Column:
    """``text`` without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def fingerprint(norm: Column) -> Column:
    """Orders texts that share their head; texts with equal fingerprints are told apart by comparison."""
    return F.xxhash64(norm)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group equal texts of ``docs`` (doc_id, text; other columns are ignored).

    Of each group the row with the most code points in its original text stays,
    then the smallest doc_id; a null id comes last.  Among repeated rows (same
    id and length) exactly one stays.  Null texts count as empty, and empty
    texts are equal.  An empty table gives an empty result.

    Returns one row per input row: doc_id, keep_id, group_size, kept,
    text_sha256, version (fingerprint of the original text).
    """
    rows = docs.select(
        F.col("doc_id"),
        F.length(F.coalesce("text", F.lit(""))).alias("points"),
        text_version(F.col("text")).alias("version"),
        normalised(F.col("text")).alias("norm"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"),
    ).withColumns({"head": F.left("norm", F.lit(SPLITTER_CHARS)), "mark": fingerprint(F.col("norm"))})
    best_first = [F.desc("points"), F.asc_nulls_last("doc_id"), F.asc("version")]
    in_order = Window.partitionBy("head", "mark", "salt").orderBy("norm", *best_first)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begins = ~F.lag("norm").over(in_order).eqNullSafe(F.col("norm"))
    ends = ~F.lead("norm").over(in_order).eqNullSafe(F.col("norm"))
    row = F.struct("row", "doc_id", "points", "version", F.sha2("norm", 256).alias("text_sha256"))
    runs = staged(
        rows.repartitionByRange("head", "mark", "salt")
        .withColumns({"begins": begins, "ends": ends, "row": F.row_number().over(in_order)})
        .withColumn("first", F.last(F.when(F.col("begins"), row), ignorenulls=True).over(so_far))
        .select("doc_id", "version", "salt", "ends", "first", (F.col("row") - F.col("first.row") + 1).cast("long").alias("place")),
        "equal-text-runs",
    )
    best = F.struct(
        (-F.col("first.points")).alias("points"),
        F.col("first.doc_id").isNull().alias("unnamed"),
        F.col("first.doc_id").alias("doc_id"),
        F.col("first.version").alias("version"),
        "salt",
    )
    # The last row of a run knows its size.
    ended = runs.where("ends").select(F.col("first.text_sha256").alias("text_sha256"), "salt", F.col("place").alias("size"), best.alias("best"))
    group = Window.partitionBy("text_sha256")
    groups = ended.select(
        "text_sha256", "salt", F.sum("size").over(group).alias("group_size"), F.min("best").over(group).alias("best")
    )
    return runs.withColumn("text_sha256", F.col("first.text_sha256")).join(groups, ["text_sha256", "salt"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("place") == 1) & (F.col("salt") == F.col("best.salt"))).alias("kept"),
        "text_sha256",
        "version",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    return keep_documents(docs, exact_duplicates(docs).where("kept"), once=True)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies in the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).drop("version")
