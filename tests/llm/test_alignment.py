"""Token alignment against a plain version, token by token.  All texts are made up for the tests."""

import collections
import hashlib
import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from candela.llm import alignment

TEXTS = [
    (1, "The quick brown fox, it's <|endoftext|> and <s> again."),
    (2, None),
    (3, ""),
    (4, " "),
    (5, "\n\t  two  spaces　and ünïcode — 漢字 🙂\x00\x7f"),
    (6, "a sign ▁ that one tokenizer reads as a space"),
    (7, "word " * 3000),
    (8, "The quick brown fox, it's <|endoftext|> and <s> again."),
    (9, "<0x41> isn't a byte"),
    (10, " " * 700_000 + "x"),
]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, alignment.BYTE_TOKENIZER), os.path.join(folder, alignment.PIECE_TOKENIZER)


def _plain(texts, paths):
    """Groups of every text as lists of ids: pairs of A's and B's."""
    byte = Tokenizer.from_file(paths[0])
    byte.encode_special_tokens = True
    piece = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    for text in texts:
        a = [(i, bytes(letters[c] for c in byte.id_to_token(i))) for i in byte.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = []
        for i in piece.encode(text) if text else []:
            name = piece.id_to_piece(i)
            b.append((i, bytes([int(name[3:5], 16)]) if piece.is_byte(i) else name.replace("▁", " ").encode()))
        groups = []
        if text and b"".join(x for _, x in b) == (" " + text).encode():
            ends_a, ends_b, at = {}, {}, 0
            for ends, tokens in ((ends_a, a), (ends_b, b)):
                at = 0
                for n, (_, said) in enumerate(tokens):
                    at += len(said)
                    ends[at] = n + 1
            from_a = from_b = 0
            for end in sorted(ends_a.keys() & ends_b.keys()):
                groups.append(([i for i, _ in a[from_a : ends_a[end]]], [i for i, _ in b[from_b : ends_b[end]]]))
                from_a, from_b = ends_a[end], ends_b[end]
        yield groups


@pytest.mark.parametrize("known_pairs", [1 << 20, 3])
def test_digests_equal_plain_alignment(spark, paths, monkeypatch, known_pairs):
    monkeypatch.setattr(alignment, "KNOWN_PAIRS", known_pairs)
    docs = spark.createDataFrame([(text, i, "x") for i, text in TEXTS], "text string, doc_id long, pair string").repartition(3)
    groups = dict(zip([i for i, _ in TEXTS], _plain([text for _, text in TEXTS], paths)))
    counts = collections.Counter((a[-1], b[-1]) for found in groups.values() for a, b in found)
    most = collections.Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = {r.doc_id: r for r in alignment.alignment_digests(docs, *paths).collect()}
    assert rows.keys() == groups.keys()
    for i, found in groups.items():
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        links = [(a[-1], b[-1]) for a, b in found]
        assert tuple(rows[i]) == (
            i,
            sum(len(a) for a, _ in found),
            sum(len(b) for _, b in found),
            len(found),
            len(found),
            sum(counts[link] == most[link[1]] for link in links),
            sum(counts[link] for link in links),
            hashlib.sha256(written.encode()).hexdigest() if found else "",
        )
    assert rows[6].n_a == 0 and rows[7].n_a > 0


def test_spans_cut_both_streams(spark, paths):
    docs = spark.createDataFrame(TEXTS[:9], "doc_id long, text string")
    plain = list(_plain([text for _, text in TEXTS[:9]], paths))
    for r in alignment.aligned_tokens(docs, *paths).collect():
        cuts = zip([0, *r.a_cuts], r.a_cuts, [0, *r.b_cuts], r.b_cuts)
        assert [(r.a_ids[a:b], r.b_ids[c:d]) for a, b, c, d in cuts] == plain[r.doc_id - 1]
        if r.byte_cuts:
            assert r.byte_cuts[-1] == len((" " + dict(TEXTS)[r.doc_id]).encode())


def test_empty_table(spark, paths):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.alignment_digests(empty, *paths).count() == 0
    assert alignment.aligned_tokens(empty, *paths).count() == 0
