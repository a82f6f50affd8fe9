"""Word shingles of whole texts as 64-bit hashes, computed batch-wise.

A batch of texts is hashed as one byte buffer with numpy, so the cost per
word is a few vector operations and no Python object is made per word.
Words are maximal runs of characters other than space, tab, line feed,
vertical tab, form feed and carriage return; A-Z compare as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS_PER_SHINGLE = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# Bytes hashed at a time; bounds the memory of the intermediate vectors.
CHUNK_BYTES = 4_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes the words of text buffers; keeps its power tables between calls."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._up) < n:
            self._up, self._down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)

    def load(self, data: np.ndarray) -> None:
        """Takes the byte buffer that the next calls of ``runs`` refer to."""
        self._grow(len(data) + 1)
        # Prefix sums of byte * base^position; a run's polynomial is the
        # difference of two of them, shifted back to position 0.
        weighted = _LOWER[data].astype(np.uint64)
        weighted += np.uint64(1)
        weighted *= self._up[: len(data)]
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(weighted, out=self._prefix[1:])

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each byte run start:end of the loaded buffer."""
        value = (self._prefix[end] - self._prefix[start]) * self._down[start]
        return mix(value ^ mix((end - start).astype(np.uint64)))

    def words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start offset, hash) of every word of one byte buffer."""
        self.load(data)
        space = _IS_SPACE[data]
        edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).view(np.int8)))
        return edge[0::2], self.runs(edge[0::2], edge[1::2])


def _shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Order-sensitive hash of each run of n words."""
    m = len(words) - n + 1
    acc = np.zeros(m, dtype=np.uint64)
    for i in range(n):
        acc = acc * np.uint64(_BASE) + words[i: i + m]
    return mix(acc)


def shingle_sets(texts: pa.Array, hasher: WordHasher, n: int = WORDS_PER_SHINGLE) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its n-word shingles.

    A text with fewer than n words has its whole word sequence as its one
    shingle; NULL and wordless texts have none.
    """
    out: list[np.ndarray] = []
    for joined, begins in text_buffers(texts):
        start, value = hasher.words(joined)
        cut = np.searchsorted(start, begins)
        for k in range(len(begins) - 1):
            words = value[cut[k]: cut[k + 1]]
            out.append(np.unique(_shingle_hashes(words, min(n, len(words)))) if len(words) else words)
    return out


def text_buffers(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of consecutive texts, about ``size`` at a time.

    Yields (bytes, begins): text k of the piece lies at begins[k], followed
    by one space that keeps words of neighbours apart.  NULL counts as empty.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(texts))
        sizes = np.diff(offsets[first: last + 1])
        begins = np.concatenate(([0], np.cumsum(sizes + 1)))
        joined = np.full(begins[-1], 32, dtype=np.uint8)
        for k, length in enumerate(sizes):
            at = offsets[first + k]
            joined[begins[k]: begins[k] + length] = data[at: at + length]
        yield joined, begins
        first = last
