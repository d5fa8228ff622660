"""Ranked lexical search: the best documents for each item by its shared words.

Every task lays its documents and the items' words out as a grid whose filled
cells hold a word's impact on a document.  The grid is kept as a compressed
quadtree: per level only the filled cells, each with a bit for every filled
quarter and the largest impact below it.  For an item, the paths of its words
descend together over ranges of documents.  The range with the highest possible
score is opened first, so documents come up in the order of their rank and the
search ends after the wanted number.  Later grids of a task start from the ranks
reached in earlier ones.

Items are searched in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.staging import text_version
from candela.llm.textbytes import chunks, token_hashes
from candela.sources.tables import read_table

BLOCK_BYTES = 16 << 20
GRID_DOCS = 1 << 14
GRID_CELLS = 1 << 22
NO_ID = np.iinfo(np.int64).max

COUNTS = "term long, n long"
FOUND = "item_id long, version long, doc_id long, score long"
# Ranges of up to 2**FINE_LEVEL documents are opened down to single ones in one step.
FINE_LEVEL = 9
# A quarter's place among the filled ones, by 4 * their bits + quarter; -1 where it is empty.
CHILD = np.array([bin(i >> 2 & ((1 << i % 4) - 1)).count("1") if i >> 2 + i % 4 & 1 else -1 for i in range(64)])


@dataclass
class Items:
    """A block of items: the words they share, by hash, and each item's words and how often it has them."""

    ids: np.ndarray
    versions: np.ndarray
    terms: np.ndarray
    words: list[np.ndarray]
    repeats: list[np.ndarray]

    def __post_init__(self):
        # Most words of a document fail this test of their first 16 bits.
        self.likely = np.zeros(1 << 16, bool)
        self.likely[self.terms >> np.uint64(48)] = True

    def of(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``tokens`` that hold a word of the items, and which word."""
        place = np.flatnonzero(self.likely[tokens >> np.uint64(48)])
        term = np.minimum(np.searchsorted(self.terms, tokens[place]), len(self.terms) - 1)
        found = self.terms[term] == tokens[place]
        return place[found], term[found]


def read_items(rows: pa.Table) -> Items:
    words, repeats = [], []
    for _, data, offsets in (part for text in rows["text"].chunks for part in chunks(text)):
        tokens, places = token_hashes(data, offsets)
        for a, b in zip(places, places[1:]):
            distinct, times = np.unique(tokens[a:b], return_counts=True)
            words.append(distinct)
            repeats.append(times)
    terms = np.unique(np.concatenate(words)) if words else np.zeros(0, np.uint64)
    return Items(rows["item_id"].to_numpy(), rows["version"].to_numpy(), terms, [np.searchsorted(terms, w) for w in words], repeats)


def _cells(items: Items, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts' words that items have, as text, word and count, and the length of every text in words."""
    found, lengths = [], []
    for row, data, offsets in chunks(texts):
        tokens, places = token_hashes(data, offsets)
        place, term = items.of(tokens)
        text = row + np.searchsorted(places, place, "right") - 1
        found.append(np.unique(text * len(items.terms) + term, return_counts=True))
        lengths.append(np.diff(places))
    cell, count = (np.concatenate(part) for part in zip(*found))
    return cell // len(items.terms), cell % len(items.terms), count, np.concatenate(lengths)


def _count(items: Items) -> Callable:
    """Documents by word; those with any word count under -1, and all their words under -2."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs, words = np.zeros(len(items.terms), np.int64), 0, 0
        for batch in batches:
            if batch.num_rows:
                _, term, _, lengths = _cells(items, batch.column(0))
                held += np.bincount(term, minlength=len(held))
                docs, words = docs + int((lengths > 0).sum()), words + int(lengths.sum())
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, [-1, -2])), pa.array(np.append(held[seen], [docs, words]))], names=["term", "n"])

    return count


@dataclass
class Weights:
    """How telling each word is, and what the impact of a word on a document depends on."""

    docs: int
    words: int
    weight: np.ndarray
    # Rows of the grid: words that many documents share lie together.
    row: np.ndarray

    def impact(self, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        size = 75 + 25 * length * self.docs // self.words
        return 1_000_000_000 * count // (1000 * count + 12 * size)


def corpus_weights(texts: DataFrame, items: Items) -> Weights:
    """Document counts of the items' words over all texts; the driver gets one per word."""
    counts = texts.mapInArrow(_count(items), COUNTS).groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = dict(zip(counts["term"].to_pylist(), counts["n"].to_pylist()))
    held = np.array([total.get(i, 0) for i in range(len(items.terms))], np.int64)
    docs, words = total.get(-1, 0), total.get(-2, 0)
    weight = np.floor(1000 * np.log((2 * docs + 2) / (2 * held + 1))).astype(np.int64)
    return Weights(docs, max(words, 1), weight, np.argsort(np.argsort(-held, kind="stable")))


def _spread(values: np.ndarray) -> np.ndarray:
    """Put a zero before each of the lower 32 bits."""
    values = values.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        values = (values | (values << np.uint64(shift))) & np.uint64(mask)
    return values.astype(np.int64)


class ImpactGrid:
    """Quadtree over words and documents.  Level 0 holds single cells, each further one squares of twice the side."""

    def __init__(self, row: np.ndarray, column: np.ndarray, impact: np.ndarray, columns: int):
        self.depth = max(int(columns - 1).bit_length(), 1)
        code = (_spread(row) << 1) | _spread(column)
        order = np.argsort(code)
        code = code[order]
        self.peaks, self.quarters, self.first = [impact[order]], [None], [None]
        for _ in range(self.depth):
            start = np.flatnonzero(np.append(True, code[1:] >> 2 != code[:-1] >> 2))
            self.quarters.append(np.bitwise_or.reduceat(1 << (code & 3), start).astype(np.uint8))
            self.first.append(start.astype(np.int32))
            self.peaks.append(np.maximum.reduceat(self.peaks[-1], start))
            code = code[start] >> 2
        # The squares of the top level lie in one column, one below the other.
        self.top = code

    def _open(self, level: int, below: int, cells: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The filled cells of ``rows`` at the level ``below``: part of the range, place in ``rows``, cell."""
        part, word = np.zeros(len(cells), np.int64), np.arange(len(cells))
        for opened in range(level, below, -1):
            quarter = 4 * self.quarters[opened][cells].astype(np.int64) + 2 * (rows[word] >> (opened - 1) & 1)
            child = CHILD[np.concatenate([quarter, quarter + 1])]
            held = child >= 0
            cells = (np.tile(self.first[opened][cells], 2) + child)[held]
            part, word = np.concatenate([2 * part, 2 * part + 1])[held], np.tile(word, 2)[held]
        return part, word, cells

    def ranked(self, rows: np.ndarray, weights: np.ndarray, k: int) -> Iterator[tuple[int, int, bool]]:
        """Ranges of documents in the order they are opened: highest score, first column, whether it is one document.

        Scores never rise, and equal ones come by column, so nothing after a step
        ranks before it.  A single document's score is exact.  ``k`` documents at
        least are found, if as many have a score.
        """
        sought = _spread(rows >> self.depth) << 1
        top = np.minimum(np.searchsorted(self.top, sought), len(self.top) - 1)
        held = self.top[top] == sought
        top, rows, weights = top[held], rows[held], weights[held]
        queue = [(-int(self.peaks[-1][top] @ weights), 0, self.depth, top, rows, weights)] if len(top) else []
        while queue:
            bound, column, level, cells, rows, weights = heapq.heappop(queue)
            yield -bound, column, level == 0
            if level:
                below = 0 if level <= FINE_LEVEL else level - 1
                part, word, cells = self._open(level, below, cells, rows)
                scores = np.zeros(1 << (level - below), np.int64)
                np.add.at(scores, part, weights[word] * self.peaks[below][cells])
                for i in np.argsort(-scores, kind="stable")[: k if below == 0 else 2].tolist():
                    if scores[i]:
                        held = word[:0] if below == 0 else np.flatnonzero(part == i)
                        entry = cells[held], rows[word[held]], weights[word[held]]
                        heapq.heappush(queue, (-int(scores[i]), column + (i << below), below, *entry))


def _grids(items: Items, weights: Weights, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ImpactGrid]]:
    """Grids over runs of documents, each with its documents' ids in order."""
    ids, parts, docs, cells = [], [], 0, 0

    def grid() -> tuple[np.ndarray, ImpactGrid]:
        names = np.concatenate(ids)
        order = np.argsort(names, kind="stable")
        column = np.empty(len(order), np.int64)
        column[order] = np.arange(len(order))
        text, term, impact = (np.concatenate(part) for part in zip(*parts))
        return names[order], ImpactGrid(weights.row[term], column[text], impact, len(names))

    for batch in batches:
        for start in range(0, batch.num_rows, GRID_DOCS):
            part = batch.slice(start, GRID_DOCS)
            text, term, count, lengths = _cells(items, part.column(1))
            if docs and (docs + part.num_rows > GRID_DOCS or cells + len(text) > GRID_CELLS):
                if cells:
                    yield grid()
                ids, parts, docs, cells = [], [], 0, 0
            ids.append(part.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False))
            parts.append((text + docs, term, weights.impact(count, lengths[text])))
            docs, cells = docs + part.num_rows, cells + len(text)
    if cells:
        yield grid()


def _search(items: Items, weights: Weights, k: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in items.words]
        asked = [(weights.row[words], weights.weight[words] * repeats) for words, repeats in zip(items.words, items.repeats)]
        for ids, grid in _grids(items, weights, batches):
            for i, (rows, weight) in enumerate(asked):
                telling = weight > 0
                found, known = [], best[i]
                for score, column, exact in grid.ranked(rows[telling], weight[telling], k):
                    rank = (-score, int(ids[column]))
                    if len(found) == k or len(known) == k and rank > known[-1]:
                        break
                    if exact:
                        found.append(rank)
                best[i] = sorted(known + found)[:k]
        item = np.repeat(np.arange(len(best)), [len(ranks) for ranks in best])
        ranks = np.array([rank for ranks in best for rank in ranks], np.int64).reshape(-1, 2)
        columns = [items.ids[item], items.versions[item], ranks[:, 1], -ranks[:, 0]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[c.split()[0] for c in FOUND.split(", ")])

    return search


def _search_block(texts: DataFrame, block: DataFrame, k: int) -> DataFrame:
    items = read_items(block.toArrow())
    if not len(items.terms):
        return texts.sparkSession.createDataFrame([], FOUND)
    return texts.mapInArrow(_search(items, corpus_weights(texts.select("text"), items), k), FOUND)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Words are runs of ASCII letters and digits, case ignored, and characters
    outside ASCII.  A shared word counts more the fewer documents have it, the more
    often the document has it and the shorter the document is.  Scores are whole
    numbers; equal ones are ranked by doc_id, a missing id last.  Documents that
    share no telling word with an item are not returned, so null and empty texts
    never are.  Repeated documents are ranked one by one; a repeated item is
    searched once, and items that share an id but not their text are ranked apart.

    Returns item_id, rank (from 1), doc_id, score, version (of the item's text).
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    asked = items.select(F.col("item_id").cast("long"), text_version(F.col("text")).alias("version"), F.coalesce("text", F.lit("")).alias("text"))
    asked = asked.where("item_id IS NOT NULL").dropDuplicates(["item_id", "version"])
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_BYTES
    block = F.pmod(F.xxhash64("item_id", "version"), F.lit(blocks))
    found = reduce(DataFrame.union, [_search_block(texts, asked.where(block == i), k) for i in range(blocks)])
    order = Window.partitionBy("item_id", "version").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score", "version")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents of the whole ``documents`` table that share most with each ``benchmark`` item."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("version")
