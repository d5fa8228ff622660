"""Text operators against plain versions on small rows with odd cases.

All texts are made up for the tests.
"""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candela.llm import exact_dedup, line_dedup, mixing, ngram_join, packing, quality, repeats

SCHEMA = "kept string, doc_id long, text string, lang string, source string"


def _words(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgé"), 6)) for _ in range(n))


LONG = _words(1, 9000)
NEAR = _words(2, 120)
SHARED = "This line stands in several of the documents."
TEXTS = [
    (1, NEAR),
    (2, NEAR.replace(" ", "\n", 3)),
    (3, NEAR + " one more"),
    (4, None),
    (5, ""),
    (6, " \t\n"),
    (7, LONG),
    (8, f"{SHARED}\n{_words(3, 30)}\n  {SHARED.upper()}"),
    (9, f"{_words(4, 60)}\n{SHARED}"),
    (10, f"{SHARED}\nshort\n{SHARED}"),
    (11, _words(5, 40) + LONG[5000:5400] + _words(6, 40)),
    (12, "ab" * 400),
    (13, "one two"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [("x", i, text, "en" if i % 2 else None, f"src{i % 3}") for i, text in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, empty):
    groups = collections.defaultdict(list)
    for i, text in TEXTS:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    expected = {
        i: (min(members)[1], len(members), i == min(members)[1], hashlib.sha256(key.encode()).hexdigest())
        for key, members in groups.items()
        for _, i in members
    }
    assert {r.doc_id: tuple(r[1:5]) for r in exact_dedup.exact_duplicates(docs).collect()} == expected
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_neighbours_decide_where_texts_share_a_range(spark, docs, monkeypatch):
    # With one fingerprint and two characters of head, only the comparison of sorted neighbours tells texts apart.
    monkeypatch.setattr(exact_dedup, "fingerprint", lambda norm: F.lit(0).cast("long"))
    monkeypatch.setattr(exact_dedup, "SPLITTER_CHARS", 2)
    monkeypatch.setattr(exact_dedup, "SALTS", 3)
    texts = [f"ab{i % 7} {'x' * (i % 3)}" for i in range(400)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    groups = collections.defaultdict(list)
    for i, text in enumerate(texts):
        groups[text.replace(" ", "")].append((-len(text), i))
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(table).collect()}
    assert found == {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}


def test_repeated_rows_keep_one(docs):
    twice = docs.union(docs)
    assert exact_dedup.exact_duplicates(twice).where("kept").count() == exact_dedup.exact_duplicates(docs).where("kept").count()
    left = exact_dedup.drop_exact_duplicates(twice)
    assert left.columns == docs.columns
    assert left.count() == exact_dedup.drop_exact_duplicates(docs).count()


def test_shared_lines(docs, empty):
    holders = collections.defaultdict(set)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    for i, text in TEXTS:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for r in line_dedup.kept_digests(docs, line_dedup.keep_bitmaps(docs)).collect():
        lines = (dict(TEXTS)[r.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == r.doc_id]
        assert (r.n_lines, r.n_dropped) == (len(lines), len(lines) - len(kept))
        assert r.kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()
    assert line_dedup.keep_bitmaps(empty).count() == 0


@pytest.mark.parametrize("batch_rows", [1, 3, 10_000])
@pytest.mark.parametrize("ranges", [1, 7])
def test_lines_are_decided_batch_by_batch(spark, batch_rows, ranges):
    rng = np.random.default_rng(3)
    lines = [f"line number {i} of the made-up texts" for i in range(12)]
    # The first line stands in most documents, sometimes twice; others are rare.
    picks = [[0] * int(rng.integers(0, 3)) + rng.choice(12, 2).tolist() for _ in range(60)]
    holders = collections.defaultdict(set)
    for i, chosen in enumerate(picks):
        for line in chosen:
            holders[line].add(i)
    lost = {i: sum(len(holders[n]) >= 3 and i != max(holders[n]) for n in chosen) for i, chosen in enumerate(picks)}
    rows = [(i, "\n".join(lines[n] for n in chosen)) for i, chosen in enumerate(picks)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
        spark.conf.set("spark.sql.shuffle.partitions", ranges)
        table = spark.createDataFrame(rows, "doc_id long, text string")
        found = {r.doc_id: r.n_dropped for r in line_dedup.kept_digests(table, line_dedup.keep_bitmaps(table)).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == lost


@pytest.mark.parametrize("crowded", [50_000, 1])
def test_repeated_strings(docs, empty, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "GROUP_ROWS", crowded)
    data = {i: (text or "").encode() for i, text in TEXTS}
    seen = collections.Counter(d[s : s + 200] for d in data.values() for s in range(len(d) - 199))
    for r in repeats.remove_repeats(docs).collect():
        text = data[r.doc_id]
        keep = np.ones(len(text), bool)
        for s in range(len(text) - 199):
            if seen[text[s : s + 200]] > 1:
                keep[s : s + 200] = False
        kept = np.frombuffer(text, np.uint8)[keep].tobytes()
        assert (r.n_removed, r.kept_sha256) == (len(text) - len(kept), hashlib.sha256(kept).hexdigest())
    assert repeats.remove_repeats(empty).count() == 0


def test_near_duplicates(docs, empty):
    found = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.near_duplicates(docs).collect()}
    assert [found[i] for i in (1, 2, 3)] == [(1, 1), (1, 1), (1, 1)]
    assert all(found[i] == (i, 0) for i, _ in TEXTS if i > 3)
    assert ngram_join.near_duplicates(empty).count() == 0


def test_near_duplicate_recall(spark):
    """Links found in groups that are split to the last depth, against a comparison of all pairs."""
    rng = np.random.default_rng(11)
    rows = []
    for topic in range(2):
        base = _words(100 + topic, 300).split()
        for _ in range(300):
            words = list(base)
            for place in rng.choice(len(words), 3, replace=False):
                words[place] = f"v{rng.integers(1 << 40)}"
            rows.append((len(rows), " ".join(words)))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (text.split() for _, text in rows)]
    true = 0
    for i, a in enumerate(sets):
        for b in sets[i - i % 300 : i]:
            shared = len(a & b)
            true += shared >= 0.8 * (len(a) + len(b) - shared)
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    links = found.agg({"n_links": "sum"}).first()[0] / 2
    assert true > 5000 and ngram_join.RECALL * true <= links <= true


def test_mixture_reaches_its_targets(spark):
    rows = [(i, "w " * 10, "en", "src0" if i % 4 else f"src{1 + i % 8}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumn("domain", mixing.domain_of(docs["source"]))
    mixed = mixing.mix(docs, mixing.mixture_plan(docs, targets={("curated",): 0.5, ("crawl",): 0.5}))
    counts = {r["domain"]: r["count"] for r in mixed.groupBy("domain").count().collect()}
    assert all(abs(n - 2000) <= 5 for n in counts.values())
    # A domain that cannot fill its half leaves the rest to the other one.
    short = mixing.mix(docs, mixing.mixture_plan(docs, targets={("curated",): 0.5, ("crawl",): 0.5}, max_epochs=1))
    assert {r["domain"]: r["count"] for r in short.groupBy("domain").count().collect()} == {"curated": 1000, "crawl": 3000}


def test_packing_holds_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(int)
    for r in packing.pack(docs, path).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id] += r.length
    for i, text in TEXTS:
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sequences.values())
    assert packing.pack(empty, path).count() == 0


def test_quality_on_unseen_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    verdicts = quality.select_quality(docs, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    good = [r.kept for r in verdicts if r.quality == 1 and r.toxic == 0]
    poor = [r.kept for r in verdicts if r.quality == 0]
    assert np.mean(good) > 0.98 and np.mean(poor) < 0.05


def test_all_shared_words_find_neighbours():
    own = " ".join(f"only{i}" for i in range(30))
    texts = pa.array([f"{own} weak tie", "other words", f"tie {_words(7, 20)}", "weak tie", "other"] + ["filler"] * 40)
    _, data, offsets = next(packing.chunks(texts))
    _, bucket, count = packing._terms(data, offsets)
    bm25 = packing.Bm25(np.bincount(bucket, minlength=1 << packing.BUCKET_BITS), len(texts), int(count.sum()))
    index = packing.ShardIndex(texts, bm25)
    index.take(0)
    assert list(index.neighbours(0)) == [3, 2]


@pytest.mark.parametrize("common_share", [0.03, 0.5])
def test_neighbours_come_by_score(monkeypatch, common_share):
    monkeypatch.setattr(packing, "COMMON_SHARE", common_share)
    monkeypatch.setattr(packing, "PAIRS", 300)
    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{int(i)}" for i in rng.zipf(1.4, rng.integers(0, 60)) if i < 500) for _ in range(120)]
    held = collections.Counter(w for text in texts for w in set(text.split()))
    mean = sum(len(text.split()) for text in texts) / len(texts)

    def score(seed, other):
        words, total = collections.Counter(texts[other].split()), 0.0
        for w in set(texts[seed].split()) & words.keys():
            rarity = np.log(1 + (len(texts) - held[w] + 0.5) / (held[w] + 0.5))
            total += rarity * words[w] * 2.2 / (words[w] + 1.2 * (0.25 + 0.75 * sum(words.values()) / mean))
        return total

    column = pa.array(texts)
    _, data, offsets = next(packing.chunks(column))
    _, bucket, count = packing._terms(data, offsets)
    index = packing.ShardIndex(column, packing.Bm25(np.bincount(bucket, minlength=1 << packing.BUCKET_BITS), len(texts), int(count.sum())))
    for seed in range(0, 120, 7):
        index.take(seed)
        scores = [score(seed, other) for other in index.neighbours(seed)]
        assert np.allclose(scores, sorted(scores, reverse=True), atol=1e-3)
        assert len(scores) == sum(score(seed, other) > 0 for other in range(120) if index.unused[other])


def test_epochs_of_a_document_go_to_different_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    topic = _words(50, 60)
    rows = [(i, f"{topic} {_words(60 + i, 60)}") for i in range(40)] * 3
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), path).collect()
    opened = collections.Counter((r.sequence_id, r.doc_id) for r in pieces if r.start == 0)
    assert sum(opened.values()) == 120
    assert sum(n - 1 for n in opened.values()) <= 2


def test_many_empty_texts_are_packed(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    docs = spark.range(50_000).selectExpr("id AS doc_id", "IF(id % 2 = 0, '', NULL) AS text").coalesce(1)
    pieces = packing.pack(docs, path)
    assert pieces.selectExpr("count(*)", "count(DISTINCT doc_id)", "sum(length)").first()[:] == (50_000, 50_000, 50_000)


def test_mixing_keeps_clashing_columns_and_reads_empty_sources_once(spark, empty):
    rows = [(i, "one two three", "en", "a", "own", -1, 5) for i in range(20)] + [(50 + i, "" if i % 2 else None, "en", "b", "own", -1, 5) for i in range(6)]
    rows += [(90, "no source", None, None, "own", -1, 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, leaf string, epoch int, last_order int")
    table = table.withColumn("domain", mixing.domain_of(table["source"]))
    mixed = mixing.mix(table, mixing.mixture_plan(table, targets={}))
    assert mixed.columns == [*table.columns, "mixture_epoch"]
    found = mixed.groupBy("doc_id", "leaf", "epoch", "last_order").count().collect()
    assert sorted(tuple(r) for r in found) == [(r[0], "own", -1, 5, 1) for r in rows]
    nothing = empty.withColumn("domain", mixing.domain_of(empty["source"]))
    assert mixing.mix(nothing, mixing.mixture_plan(nothing)).count() == 0
