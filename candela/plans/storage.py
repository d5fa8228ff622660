"""Stored tables and the latest-wins merge.

A stored table is a Parquet directory partitioned by a hash bucket of its
merge key and, optionally, by the month of a date column (``period_col``).
``merge_latest`` upserts a batch of rows: for every key the row with the
greatest ordering value wins, whichever side it comes from.  The rule is a
maximum, so applying batches in any order or applying one batch twice gives
the same table.  Only the partitions the batch touches are read (dynamic
partition pruning through a semi-join on the partition columns) and
rewritten (dynamic partition overwrite); the merged rows are checkpointed
before the write so the write never reads the directory it replaces.

Candle updates are local in time (re-sent recent candles, late batches of a
few weeks), so partitioning by candle month keeps the rewritten share of a
history small; choose ``buckets`` so that one (month, bucket) partition is
around the target file size.

Scratch and table folders live under the session's checkpoint directory
(``spark.checkpoint.dir``), which a cluster points at shared storage.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
PERIOD = "_period"
DEFAULT_BUCKETS = 64
BUCKET_COUNT = "_bucket_count-"


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint directory (shared storage on a cluster)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work root."""
    return f"{work_root(spark)}/candela/{name}-{uuid.uuid4().hex[:12]}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True once at least one partition has been written at ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return False
    prefixes = (BUCKET + "=", PERIOD + "=")
    return any(st.getPath().getName().startswith(prefixes) for st in fs.listStatus(jpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (a metadata call, no scan)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(jpath).getLength()) if fs.exists(jpath) else 0


def buckets_for(spark: SparkSession, source_path: str, periods: int = 1, target_bytes: int = 128 * 1024**2) -> int:
    """Bucket count that gives partitions of about ``target_bytes`` for a
    table as large as ``source_path`` spread over ``periods`` months."""
    return max(1, math.ceil(stored_bytes(spark, source_path) / (target_bytes * max(1, periods))))


def table_buckets(spark: SparkSession, path: str, wanted: int) -> int:
    """The bucket count of the table at ``path``: ``wanted`` when it is created, then unchanged.

    A key must always hash to the bucket its stored row lies in, so the count is
    kept with the table, in the name of an empty file that readers skip.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath):
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if name.startswith(BUCKET_COUNT):
                return int(name.removeprefix(BUCKET_COUNT))
    fs.mkdirs(jpath)
    fs.createNewFile(jvm.org.apache.hadoop.fs.Path(jpath, f"{BUCKET_COUNT}{wanted}"))
    return wanted


def bucket_of(cols: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def _partitioning(
    df: DataFrame, bucket_cols: list[str], buckets: int, period_col: str | None
) -> tuple[DataFrame, list[str]]:
    """Add the partition columns: the month of ``period_col`` (if any) and the bucket."""
    out = df.withColumn(BUCKET, bucket_of(bucket_cols, buckets))
    if period_col is None:
        return out, [BUCKET]
    return out.withColumn(PERIOD, F.trunc(F.to_date(period_col), "month")), [PERIOD, BUCKET]


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (descending comparison)."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def write_partitions(df: DataFrame, path: str, parts: list[str]) -> None:
    """Overwrite exactly the partitions present in ``df``.

    Rows are gathered by partition first, so each one gets a file or, if it is
    large, a few, however many tasks made the rows.
    """
    (
        df.hint("rebalance", *parts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def read_stored(spark: SparkSession, path: str, empty: DataFrame | None = None) -> DataFrame:
    """The stored table without its partition columns; ``empty`` if nothing was written yet."""
    if empty is not None and not table_exists(spark, path):
        return empty
    df = spark.read.parquet(path)
    return df.drop(*[c for c in (BUCKET, PERIOD) if c in df.columns])


def in_partitions_of(stored: DataFrame, rows: DataFrame, parts: list[str]) -> DataFrame:
    """The stored rows of every partition that ``rows`` touch; no other partition is read."""
    # The touched partitions number at most months x buckets, so the list is
    # broadcast. Spark prunes a scan by a broadcast list only if that list is
    # filtered; buckets count from zero, so this filter keeps all of them.
    touched = rows.where(F.col(BUCKET) >= 0).select(*parts).distinct()
    return stored.join(F.broadcast(touched), parts, "left_semi")


@dataclass
class PendingMerge:
    """A merge worked out but not yet written.

    ``merged`` holds the complete new contents of every touched partition
    (checkpointed, with the partition columns); ``changed`` the batch rows
    that beat or add to the stored table; ``buckets`` the table's own bucket
    count.  Writing tables derived from a
    merge *before* committing it makes a stop between the two writes
    harmless: replaying the batch finds the same changes and rebuilds the
    same derived rows.
    """

    path: str
    merged: DataFrame
    parts: list[str]
    changed: DataFrame
    existed: bool
    buckets: int

    def commit(self) -> None:
        write_partitions(self.merged, self.path, self.parts)


def prepare_merge(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key: list[str],
    order: list[str],
    bucket_cols: list[str] | None = None,
    buckets: int = DEFAULT_BUCKETS,
    period_col: str | None = None,
) -> PendingMerge:
    """Work out the upsert of ``updates`` into ``path``; the greatest ``order`` wins."""
    buckets = table_buckets(spark, path, buckets)
    batch, parts = _partitioning(latest_per_key(updates, key, order), bucket_cols or key, buckets, period_col)
    # Used twice below, to find the touched partitions and to merge.
    batch = batch.checkpoint()
    if not table_exists(spark, path):
        return PendingMerge(path, batch, parts, batch.drop(*parts), existed=False, buckets=buckets)
    current = in_partitions_of(spark.read.parquet(path), batch, parts)
    cols = batch.columns
    # On a tie the stored row stays, so re-applying a batch changes nothing.
    both = current.select(*cols).withColumn("_stored", F.lit(True)).unionByName(
        batch.withColumn("_stored", F.lit(False))
    )
    merged = latest_per_key(both, key, order + ["_stored"]).checkpoint()
    changed = merged.where(~F.col("_stored")).drop("_stored", *parts)
    return PendingMerge(path, merged.drop("_stored"), parts, changed, existed=True, buckets=buckets)


def merge_latest(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key: list[str],
    order: list[str],
    bucket_cols: list[str] | None = None,
    buckets: int = DEFAULT_BUCKETS,
    period_col: str | None = None,
) -> DataFrame:
    """Upsert ``updates`` into the table at ``path``; the greatest ``order`` wins.

    Returns the winning rows of the batch that changed the table (new keys
    or rows that beat the stored version).
    """
    pending = prepare_merge(spark, path, updates, key, order, bucket_cols, buckets, period_col)
    pending.commit()
    return pending.changed


def replace_groups(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    groups: DataFrame,
    group_cols: list[str],
    buckets: int = DEFAULT_BUCKETS,
    period_col: str | None = None,
) -> None:
    """Replace every stored row of the given groups by ``rows``.

    ``groups`` lists the group keys being rewritten; rows of other groups in
    the touched partitions are kept.  ``period_col``, if given, must be one
    of ``group_cols`` so that a group lies in one month.
    """
    if period_col is not None and period_col not in group_cols:
        raise ValueError("period_col must be one of the group columns")
    buckets = table_buckets(spark, path, buckets)
    fresh, parts = _partitioning(rows, group_cols, buckets, period_col)
    g, _ = _partitioning(groups.select(*group_cols).distinct(), group_cols, buckets, period_col)
    if not table_exists(spark, path):
        write_partitions(fresh, path, parts)
        return
    stored = spark.read.parquet(path)
    kept = in_partitions_of(stored, g, parts).join(g, group_cols + parts, "left_anti")
    merged = kept.unionByName(fresh.select(*kept.columns)).checkpoint()
    write_partitions(merged, path, parts)
