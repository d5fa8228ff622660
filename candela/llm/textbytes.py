"""Vectorised hashing of words and byte strings over whole batches of texts.

Texts are hashed where they lie in an Arrow column, without a Python object per
word.  Hashes are polynomial: a string's hash is the sum of a random number per
byte times a power of ``BASE`` by position, so any substring's hash follows from
prefix sums.  Arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
CHUNK_BYTES = 1 << 20
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1); kept by the process and grown when needed."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        known = _powers[int(base)] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of whole texts of about ``limit`` bytes.

    Yields the first row, the UTF-8 bytes of the run and the offsets of its
    texts in them (one more than there are texts).  Nulls are empty texts.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class StringHashes:
    """Hashes of any substring of ``data``."""

    def __init__(self, data: np.ndarray):
        values = BYTE_VALUES[data]
        values *= _powers_of(BASE, len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=self.sums[1:])
        self.shift = _powers_of(INVERSE, len(data) + 1)

    def rolling(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from every position that has as many."""
        h = self.sums[size:] - self.sums[:-size]
        h *= self.shift[: len(h)]
        return mixed(h)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.shift[start])


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE, WORD, SIGN = 0, 1, 2
BYTE_CLASS = np.array([WORD if b > 127 or chr(b).isalnum() else SPACE if chr(b).isspace() else SIGN for b in range(256)], np.uint8)
# Class and value of each byte, without and with signs; bytes outside tokens count nothing.
TOKEN_BYTES = [(kind, np.where(kind == SPACE, np.uint64(0), BYTE_VALUES[LOWER])) for kind in (BYTE_CLASS * (BYTE_CLASS == WORD), BYTE_CLASS)]


def token_hashes(data: np.ndarray, offsets: np.ndarray, signs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of the texts in ``data``, and each text's offset among them.

    Words are runs of ASCII letters and digits, case ignored, and of all
    characters outside ASCII.  With ``signs``, runs of other visible characters
    are tokens too.
    """
    classes, byte_values = TOKEN_BYTES[signs]
    at = data.astype(np.intp)
    kind = classes.take(at)
    begins = kind != SPACE
    begins[1:] &= kind[1:] != kind[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = kind[heads] != SPACE
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    values = byte_values.take(at)
    values *= _powers_of(BASE, len(data))
    sums = np.cumsum(values, dtype=np.uint64)
    tokens = np.diff(sums[starts] - values[starts], append=sums[-1:])
    tokens *= _powers_of(INVERSE, len(data))[starts]
    return mixed(tokens), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, and each text's offset among them.

    A text with fewer words, but any, has one shingle of all its words.
    """
    counts = np.diff(offsets)
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    places = np.concatenate([[0], np.cumsum(shingles)])
    start = np.arange(places[-1]) + np.repeat(offsets[:-1] - places[:-1], shingles)
    end = np.repeat(offsets[1:], shingles)
    h = np.zeros(len(start), np.uint64)
    for i in range(size):
        at = start + i
        h = h * BASE + np.where(at < end, words[np.minimum(at, len(words) - 1)] if len(words) else 0, np.uint64(0))
    return mixed(h), places
