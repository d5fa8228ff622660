"""Packing documents into training sequences with their lexical neighbours.

Documents are dealt out by their field, the most telling of the words that many
documents share, and within it by subject, the most telling word of a smaller
group.  So those that have most to do with each other meet in a shard.  Each shard
has an inverted index.  A seed document opens a sequence; the index returns the
unused documents that match it best, and they fill the window in that order.  What
does not fit opens the next sequence.  The tokens left at the end of a shard form
sequences whose lengths are powers of two, which need no padding.

Word statistics cover the whole corpus.  Fields and subjects that very many
documents share are split over as many groups as their count asks for.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.staging import text_version
from candela.llm.textbytes import chunks, mixed, token_hashes
from candela.llm.tokens import word_tokenizer
from candela.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
WINDOW = 2048
END_OF_TEXT = 1
BUCKET_BITS = 18
# Words in this share of a shard's documents are scored by a matrix product.
COMMON_SHARE = 0.03
# A field's word is held by this share of all documents, a subject's by this many.
FIELD_SHARE, SUBJECT_DOCS = 0.08, 64
# Pairs of documents that are scored at once.
PAIRS = 1 << 20
# Best neighbours that are sorted out before all others.
NEXT_FEW = 8
SHARD_DOCS = 2000
SHARD_BYTES = 8 << 20
GROUP_DOCS = 1000
SATURATION, LENGTH_SHARE = 1.2, 0.75

COUNTS = "bucket int, n long, words long"
DEALT = "field long, subject long, doc_id long, version long, text string"
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, version long"
)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word buckets of each text: text, bucket, count."""
    tokens, places = token_hashes(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(places))
    pair, count = np.unique((text << BUCKET_BITS) | (tokens >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), return_counts=True)
    return pair >> BUCKET_BITS, pair & ((1 << BUCKET_BITS) - 1), count


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs, words = np.zeros(1 << BUCKET_BITS, np.int64), 0
    for batch in batches:
        for _, data, offsets in chunks(batch.column(0)):
            _, bucket, count = _terms(data, offsets)
            docs += np.bincount(bucket, minlength=len(docs))
            words += int(count.sum())
    seen = np.flatnonzero(docs)
    share = np.zeros(len(seen), np.int64)
    share[:1] = words
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(docs[seen]), pa.array(share)], names=["bucket", "n", "words"])


class Bm25:
    """Word weights from corpus-wide document counts, one per bucket."""

    def __init__(self, doc_counts: np.ndarray, n_docs: int, n_words: int):
        self.n_docs, self.doc_counts = n_docs, doc_counts
        self.rarity = np.log(1 + (n_docs - doc_counts + 0.5) / (doc_counts + 0.5)).astype(np.float32)
        self.mean_length = max(n_words / max(n_docs, 1), 1)

    def weights(self, text: np.ndarray, bucket: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
        length = np.bincount(text, count, n)[text] / self.mean_length
        return self.rarity[bucket] * count * (SATURATION + 1) / (count + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * length))


def corpus_weights(docs: DataFrame) -> Bm25:
    """BM25 statistics of all texts; the driver gets one count per bucket."""
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_document_counts, COUNTS)
    counts = rows.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).toArrow()
    held = np.zeros(1 << BUCKET_BITS)
    held[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return Bm25(held, docs.count(), int(counts["words"].to_numpy().sum()))


def _most_telling(text: np.ndarray, bucket: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """The bucket of the highest weight above 0 of each of ``n`` texts, or -1; ``text`` ascends."""
    found, best = np.full(n, -1, np.int64), np.zeros(n, weight.dtype)
    if len(text):
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        best[text[starts]] = np.maximum.reduceat(weight, starts)
    top = np.flatnonzero((weight > 0) & (weight == best[text]))
    found[text[top]] = bucket[top]
    return found


def _deal(bm25: Bm25):
    """Attach to each document its group: a part of its field that holds whole subjects, but for crowded ones."""

    def groups(bucket: np.ndarray) -> np.ndarray:
        return np.where(bucket < 0, 1 << 16, 1 + bm25.doc_counts[bucket] // GROUP_DOCS).astype(np.uint64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            field, subject = np.full((2, batch.num_rows), -1, np.int64)
            spread = mixed(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64))
            for row, data, offsets in chunks(batch.column(2)):
                n = len(offsets) - 1
                text, bucket, count = _terms(data, offsets)
                weight, held = bm25.weights(text, bucket, count, n), bm25.doc_counts[bucket]
                for chosen, least in ((field, FIELD_SHARE * bm25.n_docs), (subject, SUBJECT_DOCS)):
                    chosen[row : row + n] = _most_telling(text, bucket, weight * (held >= least), n)
            part = mixed(subject.view(np.uint64) + (spread % groups(subject) << np.uint64(BUCKET_BITS))) % groups(field)
            key = field * (1 << 32) + part.astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(subject), *batch.columns], names=[c.split()[0] for c in DEALT.split(", ")])

    return deal


class ShardIndex:
    """Inverted index of a shard that forgets documents as they are used."""

    def __init__(self, texts: pa.Array, bm25: Bm25):
        parts = [(row + t, b, bm25.weights(t, b, c, len(o) - 1)) for row, d, o in chunks(texts) for t, b, c in [_terms(d, o)]]
        text, bucket, weight = (np.concatenate(column) for column in zip(*parts))
        n = len(texts)
        self.unused = np.ones(n, bool)
        self.next = 0
        # A word that one text of the shard holds finds no other.
        holders = np.bincount(bucket, minlength=1 << BUCKET_BITS)
        common = holders >= max(2, n * COMMON_SHARE)
        self.scores = self._common_scores(text, bucket, weight, common, n)
        rarer = (holders[bucket] > 1) & ~common[bucket]
        order = np.flatnonzero(rarer)[np.argsort(bucket[rarer], kind="stable")]
        text, bucket, weight = text[order], bucket[order], weight[order].astype(np.float32)
        # Every text that holds a word is a seed for all that hold it.
        others = holders[bucket]
        first, ends = np.searchsorted(bucket, bucket), np.cumsum(others)
        scores, cut = self.scores.reshape(-1), 0
        while cut < len(text):
            done = ends[cut] - others[cut]
            end = max(cut + 1, int(np.searchsorted(ends, done + PAIRS, "right")))
            place = np.arange(done, ends[end - 1]) + np.repeat((first - ends + others)[cut:end], others[cut:end])
            np.add.at(scores, np.repeat(text[cut:end] * n, others[cut:end]) + text[place], weight[place])
            cut = end

    @staticmethod
    def _common_scores(text: np.ndarray, bucket: np.ndarray, weight: np.ndarray, common: np.ndarray, n: int) -> np.ndarray:
        """Scores of all texts (columns) for all seeds by the words marked in ``common``."""
        column = np.cumsum(common) - 1
        chosen = common[bucket]
        at = text[chosen], column[bucket[chosen]]
        weights = np.zeros((n, int(common.sum())), np.float32)
        weights[at] = weight[chosen]
        return (weights > 0).astype(np.float32) @ weights.T

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents that share a word with ``seed``, best first by all shared words."""
        score = self.scores[seed] * self.unused
        if len(score) > NEXT_FEW:
            few = np.argpartition(-score, NEXT_FEW)[:NEXT_FEW]
            few = few[np.lexsort((few, -score[few]))]
            yield from few[score[few] > 0].tolist()
            score[few] = 0
        found = np.flatnonzero(score)
        yield from found[np.argsort(-score[found], kind="stable")].tolist()

    def take(self, text: int) -> int:
        self.unused[text] = False
        return text

    def any_unused(self) -> int | None:
        while self.next < len(self.unused) and not self.unused[self.next]:
            self.next += 1
        return self.next if self.next < len(self.unused) else None


def reading_order(index: ShardIndex, lengths: list[int], window: int, same: list[int] | None = None) -> Iterator[int]:
    """All documents of a shard in the order in which they fill its windows.

    The document that opens a window, or was cut at its start, is the seed.
    Rows with an equal number in ``same`` repeat one document; none is added as
    the neighbour of another to a window that already holds the document.
    """
    same = list(range(len(lengths))) if same is None else same
    filled, inside = 0, set()
    while (seed := index.any_unused()) is not None:
        index.take(seed)
        yield seed
        inside = {same[seed]} if filled % window + lengths[seed] > window else inside | {same[seed]}
        filled += lengths[seed]
        while filled % window:
            room = window - filled % window
            for text in index.neighbours(seed):
                if same[text] in inside:
                    continue
                yield index.take(text)
                inside.add(same[text])
                filled += lengths[text]
                room -= lengths[text]
                seed = text
                if room <= 0:
                    inside = {same[text]}
                    break
            else:
                break
        if filled % window == 0:
            inside = set()


def cut_lengths(total: int, window: int) -> list[int]:
    """Sequence lengths for ``total`` tokens: full windows, then powers of two."""
    rest = total % window
    return [window] * (total // window) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of documents bounded in number and, but for single documents, in bytes."""
    held, size, rows = [], 0, 0
    for batch in batches:
        sizes = pc.binary_length(batch.column(2)).to_pylist()
        start = 0
        for i, n in enumerate(sizes):
            if rows and (size + n > SHARD_BYTES or rows == SHARD_DOCS):
                yield pa.Table.from_batches([*held, batch.slice(start, i - start)]).combine_chunks()
                held, size, rows, start = [], 0, 0, i
            size, rows = size + n, rows + 1
        held.append(batch.slice(start))
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def _pack(bm25: Bm25, tokenizer_path: str, window: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 40
        for shard in _shards(batches):
            texts = shard["text"].chunk(0)
            ids = [np.append(i, np.uint32(END_OF_TEXT)) for i in tokenizer.encode(texts)]
            lengths = [len(i) for i in ids]
            cuts = iter(cut_lengths(sum(lengths), window))
            names, versions = shard["doc_id"].to_pylist(), shard["version"].to_pylist()
            numbers: dict[tuple, int] = {}
            same = [numbers.setdefault(row, len(numbers)) for row in zip(names, versions)]
            size, offset, rows = next(cuts), 0, []
            for text in reading_order(ShardIndex(texts, bm25), lengths, window, same):
                start = 0
                while start < lengths[text]:
                    if offset == size:
                        size, offset, sequence = next(cuts), 0, sequence + 1
                    n = min(size - offset, lengths[text] - start)
                    crc = zlib.crc32(ids[text][start : start + n].astype("<u4").tobytes())
                    rows.append((names[text], start, n, crc, lengths[text], sequence, offset, versions[text]))
                    start, offset = start + n, offset + n
            sequence += 1
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in PIECES.split(", ")])

    return pack


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of ``window`` tokens, a power of two.

    A document is its token ids and an end-of-text id; null and empty texts have
    only the latter.  Repeated rows are packed as often as they occur, in different
    sequences wherever a shard has other documents to fill them with.

    Returns one row per piece: doc_id, start (its document's ids before it),
    length, ids_crc32, doc_tokens, sequence_id, offset in the sequence, version.
    """
    bm25 = corpus_weights(docs)
    rows = docs.select(F.col("doc_id").cast("long"), text_version(F.col("text")).alias("version"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        rows.mapInArrow(_deal(bm25), DEALT)
        .repartition("field")
        .sortWithinPartitions("field", "subject", "doc_id", "version")
        .select("doc_id", "version", "text")
        .mapInArrow(_pack(bm25, tokenizer_path, window), PIECES)
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The whole ``documents`` table in sequences of 2048 tokens.

    The tokenizer is read from ``tokenizer_dir``, by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(read_table(spark, data_dir, "documents"), os.path.join(folder, TOKENIZER)).drop("version")
