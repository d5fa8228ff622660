"""Token ids of whole texts from a stored tokenizer, at the cost of its distinct words."""

from __future__ import annotations

import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Words in recent use that a process keeps; about as many older ones are kept besides.
KNOWN_WORDS = 400_000
# An apostrophe can open a contraction, which is one token with its letters.
SIGNS = string.punctuation.replace("'", "")
# Letters and digits that a token ends with, whatever signs follow: no normalisation joins
# the last one, a digit or a plain letter of these scripts, to its successor.
STEM = r"^[\p{L}\p{N}]*[0-9A-Za-zÀ-ÖØ-öø-ÿЁА-яё一-龥]$"


def _last_bytes(words: pa.Array, sizes: np.ndarray) -> pa.Array:
    """The last ``sizes`` bytes of each of ``words``, a large string column without nulls."""
    _, ends, data = words.buffers()
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(bounds[-1]) + np.repeat(np.frombuffer(ends, np.int64)[1 : len(words) + 1] - bounds[1:], sizes)
    return pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(bounds), pa.py_buffer(np.frombuffer(data or b"", np.uint8)[at]))


class WordTokenizer:
    """Encodes texts with a tokenizer that ignores case and whose tokens never span white space.

    Words recur, so each is encoded once and then looked up, without the signs behind
    it and in lower case where that changes no ids.  Lower-case ASCII words reach the
    tokenizer's model unchanged, so they are given to it directly.  The ids equal those
    of ``Tokenizer.encode(text, add_special_tokens=False)``.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text of a string column without nulls, as 32-bit unsigned integers."""
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        ids = self._distinct(coded.dictionary.cast(pa.large_string())).take(coded.indices)
        _, ends, data = ids.buffers()
        flat = np.frombuffer(data or b"", np.uint32, int(np.frombuffer(ends, np.int64)[len(ids)]) // 4)
        bounds = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()] // 4
        return np.split(flat, bounds[1:-1]) if len(texts) else []

    def _distinct(self, words: pa.Array) -> pa.Array:
        """The ids of each word as bytes; those of a stem and of the signs behind it are separate."""
        stems = pc.utf8_rtrim(words, SIGNS)
        apart = pc.match_substring_regex(stems, STEM)
        sizes = pc.subtract(pc.binary_length(words), pc.binary_length(stems)).to_numpy()
        signs = _last_bytes(words, sizes * apart.to_numpy(zero_copy_only=False))
        stems = pc.if_else(apart, pc.ascii_lower(stems), words)
        return pc.binary_join_element_wise(self._ids(stems), self._ids(signs), pa.scalar(b"", pa.large_binary()))

    def _ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word as bytes, by way of the words known."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KNOWN_WORDS:
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, distinct))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            unused = {distinct[i]: self.older.get(distinct[i]) for i in missing}
            unused.update(self._learn([word for word, ids in unused.items() if ids is None]))
            self.known.update(unused)
            for i in missing:
                found[i] = unused[distinct[i]]
        return pa.array(found, pa.large_binary()).take(coded.indices)

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Encode ``words``; those of letters alone are one unit to the tokenizer."""
        model = self.tokenizer.model
        learned, letters = {}, []
        for word in words:
            if not word.isalpha():
                learned[word] = self._whole(word)
            elif word.isascii() and word.islower():
                learned[word] = array("I", [token.id for token in model.tokenize(word)]).tobytes()
            else:
                letters.append(word)
        # Some letters, such as a dotted capital I, become a letter and a mark in lower case.
        units = [word for word in letters if word.lower().isalpha()]
        learned.update(self._learn_units(units) if units else {})
        learned.update((word, self._whole(word)) for word in letters if word not in learned)
        return learned

    def _learn_units(self, words: list[str]) -> dict[str, bytes]:
        """Encode words of letters alone in one call, unless the tokenizer's tables do not know some character as a letter."""
        encoding = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        units = np.array(encoding.word_ids, np.int64)
        if units[-1] + 1 != len(words):
            return {}
        data = np.array(encoding.ids, np.uint32).tobytes()
        bounds = (4 * np.searchsorted(units, np.arange(len(words) + 1))).tolist()
        return {word: data[a:b] for word, a, b in zip(words, bounds, bounds[1:])}


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process, which keeps the words learned in earlier tasks."""
    return WordTokenizer(path)
