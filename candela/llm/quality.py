"""Quality selection by importance resampling.

Two generative models of hashed n-grams are compared: the target model counts
the n-grams of documents labelled good, the raw model those of the whole corpus.
A document's importance is the ratio of the two, averaged over its n-grams.

Averages hide single words, and toxic documents are ordinary text but for a few.
A second ratio therefore sets the words of good against those of toxic labelled
documents, and every word that is many times likelier in the latter counts in
full.  Words are counted once per context there, so copies of one document don't
make its rare words look toxic.

Documents are drawn without replacement, in proportion to their importance, by
adding seeded Gumbel noise to its logarithm and taking the largest.  As many are
taken as score above a line.  The models are fitted on one half of the labelled
sample and the line is drawn on the other, which they haven't seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.staging import keep_documents, staged, text_version
from candela.llm.textbytes import BASE, chunks, mixed, token_hashes
from candela.sources.tables import read_table

BUCKET_BITS = 18
SAMPLE_PER_CLASS = 5000
GENERAL_WEIGHT = 50.0
TOXIC_WEIGHT = 5.0
TOXIC_RATIO = 3.0
PRIOR = 20.0
GOOD_COST = 5.0
REPEATED = np.uint64(0xABCDEF)
FINE = 16

COUNTS = "bucket int, n long"
CONTEXT_COUNTS = "word long, good long, toxic long"
SCORES = "doc_id long, version long, label string, score double"


@dataclass(frozen=True)
class QualityModel:
    """Log ratios: by bucket for all n-grams, and of the words typical of toxic text."""

    ratios: np.ndarray
    toxic_words: np.ndarray
    toxic_ratios: np.ndarray


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the tokens and token pairs of each text, and the text of each."""
    tokens, places = token_hashes(data, offsets, signs=True)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(places))
    first, second = tokens[:-1], tokens[1:]
    pairs = np.where(first == second, REPEATED, first * BASE + second)[text[:-1] == text[1:]]
    grams = np.concatenate([tokens, mixed(pairs)]) >> np.uint64(64 - BUCKET_BITS)
    return grams.astype(np.int64), np.concatenate([text, text[:-1][text[:-1] == text[1:]]])


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        for _, data, offsets in chunks(batch.column(0)):
            counts += np.bincount(_ngrams(data, offsets)[0], minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], names=["bucket", "n"])


def _bucket_counts(texts: DataFrame) -> np.ndarray:
    """Counts over all ``texts``; the driver gets one number per bucket."""
    counts = np.zeros(1 << BUCKET_BITS)
    rows = texts.mapInArrow(_count_buckets, COUNTS).groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of the labelled sample by the distinct contexts they stand in."""
    words: dict[str, list] = {"good": [], "toxic": []}
    for batch in batches:
        labels = np.array(batch.column(1).to_pylist())
        for row, data, offsets in chunks(batch.column(0)):
            tokens, places = token_hashes(data, offsets)
            context = mixed(np.append(np.uint64(0), tokens[:-1]) * BASE + tokens) * BASE + np.append(tokens[1:], np.uint64(0))
            label = np.repeat(labels[row : row + len(places) - 1], np.diff(places))
            for name, found in words.items():
                found.append(np.stack([context, tokens])[:, label == name])
    once = {}
    for name, found in words.items():
        context, tokens = np.concatenate([np.zeros((2, 0), np.uint64), *found], axis=1)
        once[name] = tokens[np.unique(context, return_index=True)[1]]
    word, place = np.unique(np.concatenate(list(once.values())), return_inverse=True)
    good = np.bincount(place[: len(once["good"])], minlength=len(word))
    toxic = np.bincount(place[len(once["good"]) :], minlength=len(word))
    rates = (good / max(good.sum(), 1), toxic / max(toxic.sum(), 1))
    least = 1 / max(min(good.sum(), toxic.sum()), 1)
    typical = np.log((rates[1] + least) / (rates[0] + least)) >= TOXIC_RATIO
    columns = [word[typical].view(np.int64), good[typical], toxic[typical]]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "good", "toxic"])


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """At most ``per_class`` good, toxic and poor documents, picked by a hash of their ids."""
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), kind.alias("label")).dropna()
    picked = [
        known.where(F.col("label") == name).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        for name in ("good", "toxic", "poor")
    ]
    ids = picked[0].union(picked[1]).union(picked[2]).dropDuplicates(["doc_id"])
    return staged(docs.join(F.broadcast(ids), "doc_id").select("doc_id", "version", "text", "label"), "labelled-sample")


def fit(rows: DataFrame, sample: DataFrame) -> QualityModel:
    """Fit both ratios: ``rows`` is the whole corpus, ``sample`` the labelled documents."""
    raw = _bucket_counts(rows.select("text"))
    target = _bucket_counts(sample.where("label = 'good'").select("text"))
    expected = raw * target.sum() / max(raw.sum(), 1)
    ratios = np.log((target + PRIOR) / (expected + PRIOR))
    words = sample.select("text", "label").repartition(1).mapInArrow(_count_contexts, CONTEXT_COUNTS).toArrow().sort_by("word")
    good, toxic = words["good"].to_numpy(), words["toxic"].to_numpy()
    return QualityModel(ratios.astype(np.float32), words["word"].to_numpy(), np.log((toxic + 1) / (good + 1)).clip(TOXIC_RATIO))


def _score(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for row, data, offsets in chunks(batch.column(2)):
                n = len(offsets) - 1
                grams, text = _ngrams(data, offsets)
                general = np.bincount(text, model.ratios[grams], n) / np.maximum(np.bincount(text, minlength=n), 1)
                scores[row : row + n] = GENERAL_WEIGHT * general
                if len(model.toxic_words):
                    tokens, places = token_hashes(data, offsets)
                    tokens = tokens.view(np.int64)
                    at = np.minimum(np.searchsorted(model.toxic_words, tokens), len(model.toxic_words) - 1)
                    weight = np.where(model.toxic_words[at] == tokens, model.toxic_ratios[at], 0)
                    scores[row : row + n] -= TOXIC_WEIGHT * np.bincount(np.repeat(np.arange(n), np.diff(places)), weight, n)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], batch.column(3), pa.array(scores)], names=["doc_id", "version", "label", "score"])

    return score


def best_line(good: np.ndarray, bad: np.ndarray) -> float:
    """The score that parts ``good`` from ``bad`` best; losing good documents costs ``GOOD_COST`` times as much."""
    if not len(good) or not len(bad):
        return -np.inf
    cuts = np.unique(np.concatenate([good, bad]))
    middle = (cuts[1:] + cuts[:-1]) / 2 if len(cuts) > 1 else cuts - 1
    lost = np.searchsorted(np.sort(good), middle) / len(good)
    passed = 1 - np.searchsorted(np.sort(bad), middle) / len(bad)
    return float(middle[np.argmin(GOOD_COST * lost + passed)])


def _largest(keyed: DataFrame, n: int) -> DataFrame:
    """Mark the ``n`` rows with the largest keys, ties to the smaller id.

    Counts per slice of the key find the slice where the n-th row lies; only
    that slice is ranked.
    """
    sliced = keyed.withColumn("slice", F.floor(F.least(F.greatest("key", F.lit(-4096.0)), F.lit(4096.0)) * FINE))
    counts = sliced.groupBy("slice").count()
    above = Window.orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    edge = counts.withColumn("above", F.coalesce(F.sum("count").over(above), F.lit(0))).where(f"above < {n} and above + count >= {n}").first()
    if edge is None:
        return keyed.withColumn("kept", F.lit(n > 0))
    ranked = sliced.where(F.col("slice") == edge["slice"])
    rank = F.row_number().over(Window.orderBy(F.desc("key"), F.asc_nulls_last("doc_id"), "version"))
    inside = ranked.withColumn("rank", rank).withColumn("kept", F.col("rank") <= n - edge["above"]).drop("rank")
    rest = sliced.where(F.col("slice") != edge["slice"]).withColumn("kept", F.col("slice") > edge["slice"])
    return rest.union(inside).drop("slice")


def select_quality(docs: DataFrame, labels: DataFrame, seed: int = 11) -> DataFrame:
    """Which documents of ``docs`` (doc_id, text) to keep, given ``labels`` (doc_id, quality, toxic).

    The models are fitted on at most ``SAMPLE_PER_CLASS`` labelled documents of
    each kind; the raw counts cover all documents.  Null and empty texts score 0.
    Without good or without bad labelled documents everything is kept.

    Returns one row per input row: doc_id, score (log importance), kept, version.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_version(F.col("text")).alias("version"), text)
    sample = labelled_sample(rows, labels)
    fitted = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2)) == 0
    model = fit(rows, sample.where(fitted))
    known = sample.where(~fitted).mapInArrow(_score(model), SCORES).select("label", "score").toArrow()
    is_good = np.array(known["label"].to_pylist(), object) == "good"
    line = best_line(known["score"].to_numpy()[is_good], known["score"].to_numpy()[~is_good])
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "version"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = rows.withColumn("label", F.lit(None).cast("string")).mapInArrow(_score(model), SCORES)
    keyed = staged(scored.drop("label").withColumn("key", F.col("score") - F.log(-F.log(uniform))), "quality-scores")
    return _largest(keyed, keyed.where(F.col("score") > line).count()).select("doc_id", "score", "kept", "version")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the selection rejects."""
    return keep_documents(docs, select_quality(docs, labels).where("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance and verdict for every row of ``documents``."""
    return select_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).drop("version")
