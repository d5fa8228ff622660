"""Word by word encoding gives the ids that the tokenizer gives for the whole text."""

import os

import pyarrow as pa
from tokenizers import Tokenizer

from candela.llm import tokens
from candela.llm.packing import TOKENIZER
from candela.llm.tokens import WordTokenizer

# Made up for the test: contractions, marks, control strings and letters that lower-casing splits.
TEXTS = [
    "",
    "İstanbul is İ one, two",
    "It's  don't 'll stop.' x<|endoftext|> a\tb\r\n c",
    "foo' foo'. x… x…! <|endoftext foo<|endoftext|> foo<|endoftext",
    "汉字 кот ΟΔΟΣ ΟΔΟΣ. Å K neẃ ́x",
    "12.5% --- 's   x y",
    "ᄀ ᅡ 가",
]


def test_ids_equal_those_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    whole = Tokenizer.from_file(path)
    words = WordTokenizer(path)
    for texts in (TEXTS, TEXTS[:1], TEXTS[::-1], []):
        found = words.encode(pa.array(texts, pa.string()))
        assert [ids.tolist() for ids in found] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_signs_behind_letters_that_normalisation_splits():
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    # Made up for the test: letters that become a letter and a mark, which joins the signs behind it.
    text = "क़, क़ İ, H̱, Ж,. É!? 7% <|ENDOFTEXT|> á, B52, x²,"
    assert WordTokenizer(path).encode(pa.array([text]))[0].tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_forms_of_a_word_are_encoded_once_and_kept_while_in_use(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 4)
    words, learned = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)), []
    learn = words._learn
    monkeypatch.setattr(words, "_learn", lambda new: learned.extend(new) or learn(new))
    for i in "abcdefghij":
        words.encode(pa.array([f"Common common, COMMON. rare{i}"]))
    assert sorted(learned) == sorted(["common", "", ",", ".", *(f"rare{i}" for i in "abcdefghij")])
    assert len(words.known) + len(words.older) < 14
