"""Removal of long byte strings that occur more than once in a corpus.

A byte goes when a string of ``size`` bytes covering it also starts anywhere
else, in the same document or another one.

1. Every string of ``size`` bytes is tied to an anchor, the 32 bytes in it with
   the smallest hash.  Equal strings have equal anchors, so repeats can only lie
   around anchors that occur more than once.  Neighbouring strings share their
   anchor and travel as one range: about one row per 85 bytes.
2. The ranges are sorted across the cluster by anchor, then content.  A range
   whose whole content recurs is a repeat.  The others of a repeated anchor lie
   where a repeated passage begins or ends; only their surroundings are fetched.
3. The surroundings of one anchor form a suffix array from the anchor on.  A
   stack scan of its common-prefix intervals yields every set of occurrences
   that share so many bytes to the right; within each set the extension to the
   left is tested, which gives the maximal repeats with all their occurrences.

An anchor with more than ``GROUP_ROWS`` different surroundings is not gathered
in one task: its strings are compared by their hashes, in a plain aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.staging import staged, text_version
from candela.llm.textbytes import StringHashes, chunks, mixed
from candela.sources.tables import read_table

SIZE = 200
ANCHOR = 32
SLICE = 1 << 22
POSITION = np.uint64((1 << 23) - 1)
GROUP_ROWS = 50_000
NO_ID = -(1 << 63)

RANGES = "owner long, version long, anchor_key long, content_key long, start int, anchor int, stop int"
FOUND = "owner long, version long, anchor_key long, start int, anchor int, stop int"
CONTEXTS = "anchor_key long, owner long, version long, anchor int, before binary, after binary"
SPANS = "owner long, version long, start int, stop int"
STRINGS = "string_key long, owner long, version long, start int, stop int"
DIGESTS = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima of blocks."""
    blocks = np.full((-(-len(x) // width), width), np.iinfo(x.dtype).max, x.dtype)
    blocks.ravel()[: len(x)] = x
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def _anchored_ranges(data: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Ranges of strings with one anchor in ``data``, whose texts stop at ``ends``.

    Returns the text's number, the keys of anchor and content, the first
    string's start, the anchor's start and the last string's end.
    """
    hashes = StringHashes(data)
    grams = hashes.rolling(ANCHOR)
    ranked = (grams & ~POSITION) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_sliding_min(ranked, size - ANCHOR + 1) & POSITION).astype(np.int64)
    start = np.arange(len(anchor))
    text = np.searchsorted(ends, start, "right")
    inside = start + size <= ends[np.minimum(text, len(ends) - 1)]
    start, anchor, text = start[inside], anchor[inside], text[inside]
    if not len(start):
        return (np.zeros(0, np.int64),) * 6
    first = np.ones(len(start), bool)
    first[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(first)
    last = np.append(first[1:], len(start)) - 1
    begin, stop, at = start[first], start[last] + size, anchor[first]
    content = hashes.between(begin, stop) ^ mixed((at - begin + 1).astype(np.uint64))
    return text[first], grams[at].view(np.int64), content.view(np.int64), begin, at, stop


def _ranges(size: int):
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, version = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for row, data, offsets in chunks(batch.column(2)):
                for low in range(0, max(1, len(data) - size + 1), SLICE):
                    piece = data[low : low + SLICE + size - 1]
                    if len(piece) < size:
                        continue
                    text, anchor_key, content_key, *places = _anchored_ranges(piece, offsets[1:] - low, size)
                    places = [(p + low - offsets[text]).astype(np.int32) for p in places]
                    columns = [owner[row + text], version[row + text], anchor_key, content_key, *places]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in columns],
                        names=["owner", "version", "anchor_key", "content_key", "start", "anchor", "stop"],
                    )

    return ranges


def _classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ranges to repeats (anchor -1) and to places whose surroundings matter.

    At either end of the sorted slice an anchor or a content may continue in
    another task; such rows are passed on as places, which is always safe.
    """
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    rows = pa.Table.from_batches(parts).combine_chunks()
    anchor_key, content_key = rows["anchor_key"].to_numpy(), rows["content_key"].to_numpy()
    new_anchor = np.ones(len(anchor_key), bool)
    new_anchor[1:] = anchor_key[1:] != anchor_key[:-1]
    new_content = new_anchor.copy()
    new_content[1:] |= content_key[1:] != content_key[:-1]
    of_anchor, of_content = np.cumsum(new_anchor) - 1, np.cumsum(new_content) - 1
    copies = np.bincount(of_content)[of_content]
    open_end = (of_anchor == 0) | (of_anchor == of_anchor[-1])
    contents = np.bincount(of_anchor[new_content])[of_anchor]
    repeat = np.flatnonzero(copies > 1)
    place = np.flatnonzero(new_content & (open_end | (contents > 1)))
    found = rows.select(["owner", "version", "anchor_key", "start", "anchor", "stop"])
    settled = found.take(pa.array(repeat))
    yield from settled.set_column(4, "anchor", pa.array(np.full(len(repeat), -1, np.int32))).to_batches()
    yield from found.take(pa.array(place)).to_batches()


def _contexts(size: int):
    """Cut out the bytes around each place that share a string with its anchor."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[] for _ in range(6)]
            texts = batch.column(2).cast(pa.binary())
            for owner, version, text, places in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts, batch.column(3).to_pylist()):
                data = text.as_py()
                for place in places:
                    at = place["anchor"]
                    before = data[max(0, at - size + ANCHOR) : at][::-1]
                    row = (place["anchor_key"], owner, version, at, before, data[at : at + size])
                    for column, value in zip(out, row):
                        column.append(value)
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
            names = ["anchor_key", "owner", "version", "anchor", "before", "after"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names=names)

    return contexts


def _matrix(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), np.uint8).reshape(-1, width),
        np.array([len(s) for s in strings]),
    )


def _common(a: np.ndarray, b: np.ndarray, length_a: np.ndarray, length_b: np.ndarray) -> np.ndarray:
    """Common prefix length, row by row."""
    differ = a != b
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])
    return np.minimum(first, np.minimum(length_a, length_b))


def prefix_intervals(common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Intervals (prefix length, first, last) of a suffix array with common prefixes ``common``.

    ``common[i]`` is shared by suffixes i and i + 1.  The stack holds the open
    intervals, longest prefix on top.
    """
    stack: list[tuple[int, int]] = []
    for i, shared in enumerate([*common.tolist(), -1]):
        first = i
        while stack and stack[-1][0] > shared:
            length, first = stack.pop()
            yield length, first, i
        if shared >= 0 and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def maximal_repeats(before: list[bytes], after: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of repeats of at least ``size`` bytes around one anchor.

    ``before`` has each occurrence's preceding bytes, nearest first, ``after``
    the bytes from the anchor on.  Returns the occurrence and how far the
    repeat reaches to its left and right; an occurrence can be in several.
    """
    right, right_length = _matrix(after, size)
    left, left_length = _matrix(before, size)
    order = np.array(sorted(range(len(after)), key=after.__getitem__))
    common = _common(right[order[1:]], right[order[:-1]], right_length[order[1:]], right_length[order[:-1]])
    left_rank = np.empty(len(before), np.int64)
    left_rank[sorted(range(len(before)), key=before.__getitem__)] = np.arange(len(before))
    found = [(np.zeros(0, np.int64),) * 3]
    for length, first, last in prefix_intervals(common):
        members = order[first : last + 1]
        members = members[np.argsort(left_rank[members])]
        shared = _common(left[members[1:]], left[members[:-1]], left_length[members[1:]], left_length[members[:-1]])
        reach = np.maximum(np.append(shared, 0), np.append(0, shared))
        long = reach + length >= size
        found.append((members[long], reach[long], np.full(long.sum(), length)))
    return tuple(np.concatenate(column) for column in zip(*found))


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted batches regrouped so that no anchor is split between two tables."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        keys = table["anchor_key"].to_numpy()
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last:
            yield table.slice(0, last).combine_chunks()
        held = table.slice(last)
    if held is not None and held.num_rows:
        yield held.combine_chunks()


def _repeats_around(size: int):
    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(batches):
            keys = table["anchor_key"].to_numpy()
            before, after = table["before"].to_pylist(), table["after"].to_pylist()
            bounds = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])).tolist() + [len(keys)]
            found = [(np.zeros(0, np.int64),) * 3]
            for first, end in zip(bounds, bounds[1:]):
                if end - first > 1:
                    member, left, right = maximal_repeats(before[first:end], after[first:end], size)
                    found.append((member + first, left, right))
            member, left, right = (np.concatenate(column) for column in zip(*found))
            at = table["anchor"].to_numpy()[member]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(table["owner"].to_numpy()[member]),
                    pa.array(table["version"].to_numpy()[member]),
                    pa.array((at - left).astype(np.int32)),
                    pa.array((at + right).astype(np.int32)),
                ],
                names=["owner", "version", "start", "stop"],
            )

    return repeats


def _strings(size: int):
    """Hashes of all strings of ``size`` bytes in the surroundings of hot anchors."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owner, version, at, before, after in zip(*(batch[c].to_pylist() for c in ("owner", "version", "anchor", "before", "after"))):
                if len(before) + len(after) < size:
                    continue
                keys = StringHashes(np.frombuffer(before[::-1] + after, np.uint8)).rolling(size)
                start = (at - len(before) + np.arange(len(keys))).astype(np.int32)
                columns = [keys.view(np.int64), np.full(len(keys), owner), np.full(len(keys), version), start, start + np.int32(size)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["string_key", "owner", "version", "start", "stop"])

    return strings


def _rows(docs: DataFrame) -> DataFrame:
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    return docs.select(owner.alias("owner"), text_version(F.col("text")).alias("version"), F.coalesce("text", F.lit("")).alias("text"))


def repeated_spans(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Byte spans of ``docs`` (doc_id, text) covered by repeated strings of ``size`` bytes.

    Returns owner (doc_id; null ids share one value), version, start, stop.
    Spans of a document can overlap.  Repeated rows are copies of each other, so
    all of their text counts as repeated.  Null and short texts have no spans.
    """
    rows = _rows(docs)
    ranges = staged(rows.mapInArrow(_ranges(size), RANGES), "anchored-ranges")
    order = ["anchor_key", "content_key", "owner", "start"]
    found = staged(ranges.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_classify, FOUND), "repeated-ranges")
    settled, places = found.where("anchor < 0").select("owner", "version", "start", "stop"), found.where("anchor >= 0")
    crowded = staged(places.groupBy("anchor_key").count().where(F.col("count") > GROUP_ROWS).select("anchor_key"), "crowded-anchors")
    around = places.join(crowded, "anchor_key", "left_anti")
    spans = settled.union(
        _surroundings(rows, around, size)
        .repartition("anchor_key")
        .sortWithinPartitions("anchor_key")
        .mapInArrow(_repeats_around(size), SPANS)
    )
    if crowded.isEmpty():
        return spans
    strings = _surroundings(rows, places.join(crowded, "anchor_key"), size).mapInArrow(_strings(size), STRINGS).distinct()
    shared = strings.groupBy("string_key").count().where("count > 1").select("string_key")
    return spans.union(strings.join(shared, "string_key").select("owner", "version", "start", "stop"))


def _surroundings(rows: DataFrame, places: DataFrame, size: int) -> DataFrame:
    by_text = places.groupBy("owner", "version").agg(F.collect_list(F.struct("anchor_key", "anchor")).alias("places"))
    return rows.join(by_text, ["owner", "version"]).select("owner", "version", "text", "places").mapInArrow(_contexts(size), CONTEXTS)


def merged_spans(starts: list[int], stops: list[int]) -> list[tuple[int, int]]:
    """Disjoint spans that cover the same bytes, in order."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(zip(starts, stops)):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the bytes in ``spans`` (disjoint, in order)."""
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, counts, digests = [], [], [], []
        for text, starts, stops in zip(batch.column(1).cast(pa.binary()), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            data = text.as_py()
            spans = merged_spans(starts or [], stops or [])
            kept = without_spans(data, spans)
            sizes.append(len(data))
            removed.append(len(data) - len(kept))
            counts.append(len(spans))
            digests.append(hashlib.sha256(kept).hexdigest())
        owner = batch.column(0).to_pylist()
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([None if o == NO_ID else o for o in owner], pa.int64()),
                *[pa.array(c, pa.int64()) for c in (sizes, removed, counts)],
                pa.array(digests, pa.string()),
            ],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def remove_repeats(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Digests of the texts of ``docs`` without their repeated strings, one row per row.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256 of the remaining bytes.
    """
    spans = repeated_spans(docs, size).groupBy("owner", "version").agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")
    )
    return (
        _rows(docs)
        .join(spans, ["owner", "version"], "left")
        .select("owner", "text", "starts", "stops")
        .mapInArrow(_digests, DIGESTS)
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings of 200 bytes found more than once, removed from every row of ``documents``."""
    return remove_repeats(read_table(spark, data_dir, "documents"))
