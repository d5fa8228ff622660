"""Alignment of two tokenizations of the same texts.

Both tokenizers cut the same bytes: a space and the text.  A text's two token
streams are merged by the byte offsets at which their tokens end.  Offsets where
both end cut the streams into groups, and the two tokens that end there are linked.

The merge runs for a whole batch in lockstep: one pointer into each stream per
text, all advanced together, each by the stream that is behind.  Finished texts
leave the state; long ones are entered at several places, so that a batch takes
few steps.  How often two token ids are linked is counted over all texts.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candela.llm.staging import staged, text_version
from candela.sources.tables import read_table

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 2 << 20
# Tokens that one pointer of the lockstep merge passes at most.
LANE_TOKENS = 512
# Linked id pairs whose counts every task gets; those of rarer pairs are joined.
KNOWN_PAIRS = 1 << 20

TOKENS = "doc_id long, version long, a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>, byte_cuts array<long>"
DIGESTS = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
LINKED = f"{DIGESTS}, pairs array<long>, times array<int>"
SCORED = f"{DIGESTS}, n_best long, count_sum long, pairs array<long>, times array<int>"


class ByteTokenizer:
    """A byte-level BPE tokenizer stored as JSON; special tokens inside a text are plain text."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        plain = [b for b in range(256) if chr(b).isprintable() and b != 32]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        ranks = {bytes(map(byte_of.get, t)): i for t, i in stored["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("stored", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        spelled = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self.pieces = pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], pa.large_binary())

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # Very long runs of white space exceed the stack of its pattern matcher.
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._ids(" " + text) for text in texts]


class PieceTokenizer:
    """A sentence-piece tokenizer with byte fallback, which puts a space before a text by itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        spelled = [
            bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self.pieces = pa.array(spelled, pa.large_binary())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.model.encode(texts, num_threads=1)]


@lru_cache(maxsize=2)
def tokenizer_pair(byte_path: str, piece_path: str) -> tuple[ByteTokenizer, PieceTokenizer]:
    """The tokenizers of this process."""
    return ByteTokenizer(byte_path), PieceTokenizer(piece_path)


def _spelled(pieces: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of tokens, and the offset at which each token ends."""
    joined = pieces.take(pa.array(ids))
    _, offsets, data = joined.buffers()
    return np.frombuffer(data or b"", np.uint8), np.frombuffer(offsets, np.int64)[1 : len(ids) + 1]


def _places(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum([len(part) for part in parts], dtype=np.int64)])


def lockstep_links(end_a: np.ndarray, end_b: np.ndarray, places_a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of both streams that end at the same byte, in order.

    ``end_a`` and ``end_b`` hold the ends of all texts' tokens, counted through the
    batch; ``places_a`` is the first token of each text, and the number of tokens.
    """
    lanes = -(-np.diff(places_a) // LANE_TOKENS)
    first = np.cumsum(lanes) - lanes
    a = np.repeat(places_a[:-1], lanes) + LANE_TOKENS * (np.arange(lanes.sum()) - np.repeat(first, lanes))
    b = np.searchsorted(end_b, np.where(a > 0, end_a[a - 1], 0), "right")
    last_a, last_b = np.append(a[1:], len(end_a)), np.append(b[1:], len(end_b))
    linked_a, linked_b = np.zeros(len(end_a), bool), np.zeros(len(end_b), bool)
    while len(a):
        here_a, here_b = end_a[a], end_b[b]
        same = here_a == here_b
        linked_a[a[same]] = True
        linked_b[b[same]] = True
        a, b = a + (here_a <= here_b), b + (here_b <= here_a)
        going = (a < last_a) & (b < last_b)
        if not going.all():
            a, b, last_a, last_b = a[going], b[going], last_a[going], last_b[going]
    return np.flatnonzero(linked_a), np.flatnonzero(linked_b)


@dataclass
class Alignment:
    """Both token streams of a run of texts; links index the streams."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    places_a: np.ndarray
    places_b: np.ndarray
    ends: np.ndarray
    links_a: np.ndarray
    links_b: np.ndarray
    links_of: np.ndarray


def align(texts: list[str | None], byte: ByteTokenizer, piece: PieceTokenizer) -> Alignment:
    """Tokenize and merge ``texts``.

    Null and empty texts have no tokens, nor have texts that a tokenizer does not
    spell as they are, such as those with the character U+2581.
    """
    known = [text or "" for text in texts]
    a, b = byte.encode(known), piece.encode(known)
    places_a, places_b = _places(a), _places(b)
    (said_a, end_a), (said_b, end_b) = _spelled(byte.pieces, np.concatenate(a)), _spelled(piece.pieces, np.concatenate(b))
    stop_a, stop_b = np.append(0, end_a)[places_a], np.append(0, end_b)[places_b]
    for i, text in enumerate(known):
        expected = b" " + text.encode()
        same = said_a[stop_a[i] : stop_a[i + 1]].tobytes() == expected == said_b[stop_b[i] : stop_b[i + 1]].tobytes()
        if not text or not same:
            a[i] = b[i] = np.zeros(0, np.uint32)
    places_a, places_b = _places(a), _places(b)
    ids_a, ids_b = np.concatenate(a), np.concatenate(b)
    end_a, end_b = _spelled(byte.pieces, ids_a)[1], _spelled(piece.pieces, ids_b)[1]
    links_a, links_b = lockstep_links(end_a, end_b, places_a)
    return Alignment(ids_a, ids_b, places_a, places_b, end_a, links_a, links_b, np.searchsorted(links_a, places_a))


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch, whose last column is a text, into runs of about ``CHUNK_BYTES``."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, done + CHUNK_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def _lists(values: np.ndarray, places: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(values, kind))


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_version(F.col("text")).alias("version"), "text")


def aligned_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """The groups of every text of ``docs`` (doc_id, text): both streams and where they are cut.

    ``a_cuts`` and ``b_cuts`` count the tokens up to the end of each group,
    ``byte_cuts`` the bytes of the space and the text up to there.
    """

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (run for batch in batches for run in _runs(batch)):
            found = align(run.column(2).to_pylist(), *tokenizer_pair(byte_path, piece_path))
            text = np.repeat(np.arange(run.num_rows), np.diff(found.links_of))
            ends = found.ends[found.links_a]
            before = np.append(0, found.ends)[found.places_a]
            columns = [
                *run.columns[:2],
                _lists(found.ids_a, found.places_a, pa.int32()),
                _lists(found.ids_b, found.places_b, pa.int32()),
                _lists(found.links_a + 1 - found.places_a[text], found.links_of, pa.int32()),
                _lists(found.links_b + 1 - found.places_b[text], found.links_of, pa.int32()),
                _lists(ends - before[text], found.links_of, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in TOKENS.split(", ")])

    return _rows(docs).mapInArrow(spans, TOKENS)


@lru_cache(maxsize=1)
def _labels(n: int) -> pa.Array:
    """Every id below ``n`` as text, followed by a comma, then by a bar, then by a semicolon."""
    return pa.array([f"{i}{sign}" for sign in ",|;" for i in range(n)], pa.large_string())


def group_digests(found: Alignment, vocabulary: int) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    cut_a, cut_b = np.zeros(len(found.ids_a), np.int64), np.zeros(len(found.ids_b), np.int64)
    cut_a[found.links_a] = 1
    cut_b[found.links_b] = 1
    written = np.zeros(len(cut_a) + len(cut_b), np.int64)
    place_a = np.arange(len(cut_a)) + np.append(0, found.links_b + 1)[np.cumsum(cut_a) - cut_a]
    place_b = np.arange(len(cut_b)) + np.append(found.links_a + 1, 0)[np.cumsum(cut_b) - cut_b]
    written[place_a] = found.ids_a + vocabulary * cut_a
    written[place_b] = found.ids_b + vocabulary * 2 * cut_b
    data, ends = _spelled(_labels(vocabulary), written)
    stops = np.append(0, ends)[found.places_a + found.places_b].tolist()
    # The last sign of a text only separates it from the next one.
    return [hashlib.sha256(data[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(stops, stops[1:])]


def _link(byte_path: str, piece_path: str) -> Callable:
    """Digest each text's groups and count its linked id pairs, each numbered a * size of B's vocabulary + b."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte, piece = tokenizer_pair(byte_path, piece_path)
        row = TaskContext.get().partitionId() << 40
        for run in (run for batch in batches for run in _runs(batch)):
            found = align(run.column(2).to_pylist(), byte, piece)
            links = np.diff(found.links_of)
            pair = found.ids_a[found.links_a].astype(np.int64) * len(piece.pieces) + found.ids_b[found.links_b]
            size = len(byte.pieces) * len(piece.pieces)
            distinct, times = np.unique(np.repeat(np.arange(run.num_rows), links) * size + pair, return_counts=True)
            places = np.searchsorted(distinct, np.arange(run.num_rows + 1) * size)
            columns = [
                pa.array(np.arange(row, row + run.num_rows)),
                run.column(0),
                *[pa.array(n.astype(np.int64)) for n in (np.diff(found.places_a), np.diff(found.places_b), links, links)],
                pa.array(group_digests(found, max(len(byte.pieces), len(piece.pieces)))),
                _lists(distinct % size, places, pa.int64()),
                _lists(times, places, pa.int32()),
            ]
            row += run.num_rows
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in LINKED.split(", ")])

    return link


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, inverse = np.unique(batch.column(0).flatten().to_numpy(), return_inverse=True)
        counts = np.bincount(inverse, batch.column(1).flatten().to_numpy(), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])


def pair_counts(linked: DataFrame, size_b: int) -> DataFrame:
    """How often each id pair is linked (pair, b, n), and whether B's id is linked to no other id more often."""
    counts = linked.select("pairs", "times").mapInArrow(_add_up, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = staged(counts.withColumn("b", F.col("pair") % size_b), "linked-pairs")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return staged(counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pair-counts")


def _frequent(counts: DataFrame) -> int:
    """The count from which on at most ``KNOWN_PAIRS`` pairs are left, a power of two."""
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    held, power = 0, int(sizes[0]["power"]) + 1 if sizes else 0
    for row in sizes:
        held += row["count"]
        if held > KNOWN_PAIRS:
            break
        power = int(row["power"])
    return 1 << power


def _score(known: pa.Table) -> Callable:
    """Add up the counts of each text's known pairs; the others stay in the row."""
    order = np.argsort(known["pair"].to_numpy())
    pairs, n, best = (np.append(known[c].to_numpy()[order].astype(np.int64), last) for c, last in (("pair", -1), ("n", 0), ("best", 0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, times = batch.column(7), batch.column(8)
            pair, time = held.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            text = np.repeat(np.arange(batch.num_rows), held.value_lengths().to_numpy())
            at = np.searchsorted(pairs[:-1], pair)
            found = pairs[at] == pair
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            for total, value in zip(sums, (best, n)):
                np.add.at(total, text[found], (value[at] * time)[found])
            places = np.searchsorted(text[~found], np.arange(batch.num_rows + 1))
            rest = [_lists(pair[~found], places, pa.int64()), _lists(time[~found], places, pa.int32())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:7], *map(pa.array, sums), *rest], names=[c.split()[0] for c in SCORED.split(", ")])

    return score


def alignment_digests(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Token, group and link counts of every text, and how common its links are.

    One row per row of ``docs`` (doc_id, text): n_a and n_b tokens, n_groups,
    n_links, n_best (links whose id pair is the most frequent of its B id,
    ties included), count_sum (how often the linked pairs are linked in all texts,
    added up) and groups_sha256.  Texts without tokens (see ``align``) have zeros
    and an empty digest.  Repeated rows count as often as they occur.
    """
    size_b = sentencepiece.SentencePieceProcessor(model_file=piece_path).get_piece_size()
    linked = staged(_rows(docs).mapInArrow(_link(byte_path, piece_path), LINKED), "linked-tokens")
    counts = pair_counts(linked, size_b)
    frequent = _frequent(counts)
    scored = staged(linked.mapInArrow(_score(counts.where(F.col("n") >= frequent).toArrow()), SCORED), "scored-links")
    rare = scored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*")
    rare = rare.join(counts.where(F.col("n") < frequent), rare["pairs"] == F.col("pair"))
    sums = rare.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("times") * F.col("n")).alias("rare_sum")
    )
    return scored.join(sums, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a sentence-piece tokenizer over the whole ``documents`` table.

    The tokenizers are read from ``tokenizer_dir``, by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment_digests(read_table(spark, data_dir, "documents"), os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_TOKENIZER))
