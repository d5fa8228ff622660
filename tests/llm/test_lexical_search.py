"""Ranked lexical search against scores computed document by document.  All texts are made up for the tests."""

import collections
import math
import re

import numpy as np
import pytest

from candela.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _plain(docs, items, k):
    counted = [(i, collections.Counter(_terms(text))) for i, text in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_words = len(counted), sum(sum(c.values()) for _, c in counted)
    held = collections.Counter(t for _, c in counted for t in c)
    for item, text in items:
        ranks = []
        for i, c in counted:
            size = 75 + 25 * sum(c.values()) * n_docs // n_words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * size))
                for t in _terms(text)
                if t in c
            )
            if score > 0:
                ranks.append((-score, i))
        for rank, (score, i) in enumerate(sorted(ranks)[:k], 1):
            yield item, rank, i, -score


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)] + ["Straße", "Ü", "漢字", "x1", "X1"]
    share = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(rng.choice(words, n, p=share / share.sum())) + ", END."
    docs = [(i * 7, text(int(rng.integers(1, 80)))) for i in range(400)]
    docs += [(5000 + i, docs[3][1]) for i in range(60)]
    docs += [(1, None), (2, ""), (3, " ,;\x7f"), (4, text(4000))]
    items = [(i, text(25)) for i in range(12)] + [(20, docs[3][1]), (21, "w1 w1 w1"), (22, None), (23, "unheard"), (24, "end")]
    return docs, items


@pytest.mark.parametrize("limits", [(1 << 14, 1 << 22, 16 << 20), (50, 1 << 22, 400), (1 << 14, 500, 16 << 20)])
def test_equals_plain_ranking(spark, rows, monkeypatch, limits):
    for name, value in zip(("GRID_DOCS", "GRID_CELLS", "BLOCK_BYTES"), limits):
        monkeypatch.setattr(lexical_search, name, value)
    docs = spark.createDataFrame([(text, i, "x") for i, text in rows[0]], "text string, doc_id long, rank string").repartition(3)
    items = spark.createDataFrame(rows[1], "item_id long, text string")
    found = lexical_search.ranked_documents(docs, items.union(items), 20).drop("version")
    assert sorted(map(tuple, found.collect())) == sorted(_plain(*rows, 20))


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (9, "one two"), (9, "one two"), (8, "three four five")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one"), (None, "one")], "item_id long, text string")
    found = lexical_search.ranked_documents(docs, items).orderBy("rank").collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in found] == [(1, 1, 9), (1, 2, 9), (1, 3, None)]
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0
