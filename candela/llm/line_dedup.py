"""Removal of lines that many documents share.

Hashes of the normalised lines are range-partitioned and sorted by hash, then
document (newest first) and position.  Each task streams its range: the first
document of a hash keeps its lines, the others lose them once enough documents
hold the line.  The result is a compressed bitmap per document, not text.

The range key includes the document, so a line found in a large share of all
documents spreads over many tasks.  Only the first and the last hash of a range
can continue in another one.  Their rows wait for the totals of those hashes:
at most two rows per task, summed and broadcast.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.staging import staged, text_version
from candela.sources.tables import read_table

WHITE_SPACE = b" \t\n\x0b\x0c\r"
LINES = "doc_id long, version long, position int, key_high long, key_low long"
DECISIONS = f"{LINES}, state string, n_docs long"
BITMAP = "doc_id long, version long, keep_bitmap binary"
KEPT = "doc_id long, n_lines long, n_dropped long, kept_sha256 string"


def _line_keys(min_chars: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions, positions, digests = [], [], [], []
            texts = batch.column(2).cast(pa.binary())
            for doc_id, version, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
                for position, line in enumerate(text.as_py().split(b"\n")):
                    key = line.strip(WHITE_SPACE).lower()
                    if len(key) >= min_chars and len(key.decode("utf-8", "replace")) >= min_chars:
                        ids.append(doc_id)
                        versions.append(version)
                        positions.append(position)
                        digests.append(xxhash.xxh3_128_digest(key))
            halves = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(versions, pa.int64()),
                    pa.array(positions, pa.int32()),
                    pa.array(halves[:, 0]),
                    pa.array(halves[:, 1]),
                ],
                names=["doc_id", "version", "position", "key_high", "key_low"],
            )

    return keys


def _marked(rows: pa.Table, state: str, n_docs: int = 0) -> list[pa.RecordBatch]:
    n = rows.num_rows
    return rows.append_column("state", pa.array([state] * n, pa.string())).append_column("n_docs", pa.array([n_docs] * n, pa.int64())).to_batches()


class _OpenKey:
    """A key whose lines are still arriving; only lines before ``min_docs`` documents have come are held."""

    def __init__(self, min_docs: int, opens_range: bool):
        self.min_docs, self.opens_range = min_docs, opens_range
        self.first, self.last_doc, self.n_docs, self.held = None, None, 0, []

    def add(self, rows: pa.Table) -> list[pa.RecordBatch]:
        doc = rows["doc_id"].to_numpy()
        self.n_docs += int((doc[1:] != doc[:-1]).sum()) + (doc[0] != self.last_doc)
        self.last_doc = doc[-1]
        self.first = rows.slice(0, 1) if self.first is None else self.first
        if self.opens_range:
            return _marked(rows, "wait")
        self.held.append(rows)
        if self.n_docs < self.min_docs:
            return []
        lines, self.held = pa.concat_tables(self.held), []
        return _marked(lines.filter(pa.array(lines["doc_id"].to_numpy() != self.first["doc_id"][0].as_py())), "drop")

    def end(self, closes_range: bool = False) -> list[pa.RecordBatch]:
        if not (self.opens_range or closes_range):
            return []
        waiting = _marked(pa.concat_tables(self.held), "wait") if self.held else []
        return waiting + _marked(self.first, "edge", self.n_docs)


def _decide(min_docs: int):
    """Decide a sorted range batch by batch: 'drop' rows, 'wait' rows and 'edge' totals."""

    def whole_keys(rows: pa.Table, new_key: np.ndarray) -> list[pa.RecordBatch]:
        doc = rows["doc_id"].to_numpy()
        new_doc = new_key.copy()
        new_doc[1:] |= doc[1:] != doc[:-1]
        starts, run = np.flatnonzero(new_key), np.cumsum(new_key) - 1
        n_docs = np.add.reduceat(new_doc.astype(np.int64), starts)
        return _marked(rows.filter(pa.array((n_docs[run] >= min_docs) & (doc != doc[starts][run]))), "drop")

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, key = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            high, low = rows["key_high"].to_numpy(), rows["key_low"].to_numpy()
            new_key = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
            starts = np.append(np.flatnonzero(new_key), len(high))
            if current is None:
                current = _OpenKey(min_docs, opens_range=True)
            elif key != (high[0], low[0]):
                yield from current.end()
                current = _OpenKey(min_docs, opens_range=False)
            yield from current.add(rows.slice(0, starts[1]))
            if len(starts) > 2:
                yield from current.end()
                if len(starts) > 3:
                    yield from whole_keys(rows.slice(starts[1], starts[-2] - starts[1]), new_key[starts[1] : starts[-2]])
                current = _OpenKey(min_docs, opens_range=False)
                yield from current.add(rows.slice(starts[-2]))
            key = high[-1], low[-1]
        if current is not None:
            yield from current.end(closes_range=True)

    return decide


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for positions in batch.column(2).to_pylist():
            keep = np.ones((max(positions) // 8 + 1) * 8, np.uint8)
            keep[positions] = 0
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(maps, pa.binary())], names=["doc_id", "version", "keep_bitmap"])


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Bitmaps of the lines to keep, for the documents of ``docs`` that lose any.

    A line's key is the line stripped of white space at both ends with A-Z in
    lower case.  Keys of at least ``min_chars`` code points that at least
    ``min_docs`` documents hold lose their lines everywhere but in the largest
    doc_id holding them.  A document is a doc_id: repeated rows count once.
    Rows without an id take no part.  Null texts count as empty.

    Returns doc_id, version (fingerprint of the text), keep_bitmap: one bit per
    line, packed and zlib-compressed; lines past its end are kept.
    """
    rows = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text_version(F.col("text")).alias("version"), F.coalesce("text", F.lit("")).alias("text")
    )
    lines = staged(rows.mapInArrow(_line_keys(min_chars), LINES), "line-keys")
    order = [F.col("key_high"), F.col("key_low"), F.desc("doc_id")]
    decided = staged(
        lines.repartitionByRange(*order)
        .sortWithinPartitions(*order, "version", "position")
        .mapInArrow(_decide(min_docs), DECISIONS),
        "line-decisions",
    )
    spanning = (
        decided.where("state = 'edge'")
        .groupBy("key_high", "key_low")
        .agg(F.sum("n_docs").alias("total"), F.max("doc_id").alias("keeper"))
        .where(F.col("total") >= min_docs)
    )
    late = decided.where("state = 'wait'").join(F.broadcast(spanning), ["key_high", "key_low"]).where("doc_id != keeper")
    dropped = decided.where("state = 'drop'").select("doc_id", "version", "position").union(late.select("doc_id", "version", "position"))
    return dropped.groupBy("doc_id", "version").agg(F.collect_set("position").alias("positions")).mapInArrow(_bitmaps, BITMAP)


def kept_lines(text: bytes, keep_bitmap: bytes | None) -> tuple[list[bytes], int]:
    """The lines of ``text`` that the bitmap keeps, and the number of all lines."""
    lines = text.split(b"\n")
    if keep_bitmap is None:
        return lines, len(lines)
    keep = np.unpackbits(np.frombuffer(zlib.decompress(keep_bitmap), np.uint8))
    return [line for i, line in enumerate(lines) if i >= len(keep) or keep[i]], len(lines)


def _kept_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, dropped, digests = [], [], []
        for text, bitmap in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
            lines, n = kept_lines(text.as_py() or b"", bitmap.as_py())
            counts.append(n)
            dropped.append(n - len(lines))
            digests.append(hashlib.sha256(b"\n".join(lines)).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(digests)],
            names=["doc_id", "n_lines", "n_dropped", "kept_sha256"],
        )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the digest of the kept text for every row of ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    return kept_digests(docs, keep_bitmaps(docs))


def kept_digests(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply ``bitmaps`` to the texts of ``docs``: doc_id, n_lines, n_dropped, kept_sha256."""
    rows = docs.select(F.col("doc_id").cast("long"), "text", text_version(F.col("text")).alias("version"))
    return (
        rows.join(bitmaps, ["doc_id", "version"], "left")
        .select("doc_id", "text", "keep_bitmap")
        .mapInArrow(_kept_digests, KEPT)
    )
