"""Token ids of whole texts, with every distinct word encoded once per worker.

The tokenizer splits text at white space and between letters, digits and
punctuation before it merges anything, so the ids of a text are the ids of
its pieces in order.  Pieces are found and looked up batch-wise by a 64-bit
hash; only pieces not met before go through the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feedlens.llm.shingles import WordHasher, text_buffers

# Distinct pieces a worker remembers; beyond that it starts afresh.
CACHE_PIECES = 3_000_000

_SPACE, _LETTER, _DIGIT, _MARK, _QUOTE, _WIDE = range(6)
_CLASS = np.full(256, _MARK, np.uint8)
_CLASS[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = _SPACE
_CLASS[0x1C:0x20] = _WIDE  # separators that some definitions of white space include
_CLASS[48:58] = _DIGIT
_CLASS[65:91] = _CLASS[97:123] = _LETTER
_CLASS[39] = _QUOTE
_CLASS[128:] = _WIDE

# Whether a piece may end between two neighbouring bytes.  An apostrophe
# stays with what follows ('s, 're); a non-ASCII character with both
# neighbours, since normalisation may join them.
_CUT = np.zeros((6, 6), bool)
_CUT[_SPACE, :] = _CUT[:, _SPACE] = True
_CUT[_SPACE, _SPACE] = False
for _a in (_LETTER, _DIGIT, _MARK):
    for _b in (_LETTER, _DIGIT, _MARK):
        _CUT[_a, _b] = _a != _b
_CUT[_DIGIT, _DIGIT] = True
_CUT[_LETTER, _QUOTE] = _CUT[_DIGIT, _QUOTE] = True

# Byte-level vocabularies write a byte as a printable character: itself where
# it is one, else the next free character from U+0100 on.
_PRINTED = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
_BYTE_NAMES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}


def _plain_word(word: str) -> bool:
    """Latin letters only: lower-casing is all that normalisation does to it."""
    return word.isalpha() and max(word) < "\u0180" and "\u0130" not in word


class TokenEncoder:
    """Encodes batches of texts with a tokenizer file of the word-BPE kind.

    With ``spans`` it also tells where in the text every token lies.
    """

    def __init__(self, path: str, spans: bool = False) -> None:
        self._spans = spans
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._hasher = WordHasher()
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int64)
        self._begin = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)
        self._ends = np.zeros(0, np.int64)

    def _piece(self, word: str) -> tuple[list[int], list[int]]:
        """Token ids of a piece and, if ``spans`` are asked for, the byte offsets
        at which they end; a token that ends inside a character ends after it."""
        if word.isascii() and word.isalpha():
            tokens = self._merge(word.lower())
            return [t.id for t in tokens], [t.offsets[1] for t in tokens] if self._spans else []
        if _plain_word(word):
            data = word.lower().encode()
            tokens = self._merge(data.decode("latin-1").translate(_BYTE_NAMES))
            # In names of bytes, a character is a byte; the last token also holds a mark for the word's end.
            ends = accumulate(len(t.value) for t in tokens[:-1]) if self._spans else ()
            ends = [e + (0x80 <= data[e] < 0xC0) for e in ends]
            return [t.id for t in tokens], [*ends, len(data)] if self._spans else []
        found = self._tokenizer.encode(word, add_special_tokens=False)
        if not self._spans:
            return found.ids, []
        at = list(accumulate((len(c.encode()) for c in word), initial=0))
        return found.ids, [at[b] for _, b in found.offsets]

    def _learn(self, data: np.ndarray, keys: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        raw = data.tobytes()
        words = [raw[a:b].decode("utf-8") for a, b in zip(start.tolist(), end.tolist())]
        found, ends = zip(*map(self._piece, words))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        row = len(self._begin) - 1 + np.arange(len(found))
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())])
        self._begin = np.concatenate([self._begin, self._begin[-1] + np.cumsum(sizes)])
        if self._spans:
            self._ends = np.concatenate([self._ends, np.fromiter(chain.from_iterable(ends), np.int64, sizes.sum())])
        at = np.searchsorted(self._keys, keys)
        self._keys, self._rows = np.insert(self._keys, at, keys), np.insert(self._rows, at, row)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Per text its ids (uint32), as the tokenizer gives them without
        special tokens; NULL gives none."""
        return [ids for data, begins in text_buffers(texts) for ids in self._encode_buffer(data, begins)[0]]

    def token_ends(self, data: np.ndarray, begins: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text of a buffer the byte offsets where its tokens begin and end."""
        return self._encode_buffer(data, begins)[1]

    def _encode_buffer(self, data: np.ndarray, begins: np.ndarray) -> tuple[list, list]:
        kind = _CLASS[data]
        edge = np.flatnonzero(_CUT[np.concatenate(([_SPACE], kind)), np.concatenate((kind, [_SPACE]))])
        start, end = edge[:-1], edge[1:]
        filled = kind[start] != _SPACE
        start, end = start[filled], end[filled]
        self._hasher.load(data)
        keys = self._hasher.runs(start, end)
        distinct, first, back = np.unique(keys, return_index=True, return_inverse=True)
        if len(self._keys) > CACHE_PIECES:
            self._forget()
        at = np.searchsorted(self._keys, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self._keys)
        new[inside] = self._keys[at[inside]] != distinct[inside]
        if new.any():
            self._learn(data, distinct[new], start[first[new]], end[first[new]])
            at = np.searchsorted(self._keys, distinct)
        row = self._rows[at][back] if len(distinct) else np.zeros(0, np.int64)
        size = self._begin[row + 1] - self._begin[row]
        total = np.concatenate(([0], np.cumsum(size)))
        token = np.repeat(self._begin[row] - total[:-1], size) + np.arange(total[-1])
        ids = self._ids[token]
        cut = total[np.searchsorted(start, begins)]
        out = [ids[a:b] for a, b in zip(cut[:-1], cut[1:])]
        spans = []
        if self._spans:
            ends = np.repeat(start, size) + self._ends[token]
            opens = np.concatenate(([0], ends[:-1]))
            fresh = total[:-1][size > 0]
            opens[fresh] = start[size > 0]
            spans = [(opens[a:b] - t, ends[a:b] - t) for a, b, t in zip(cut[:-1], cut[1:], begins)]
        for k, text in self._with_special(data, begins):
            found = self._tokenizer.encode(text, add_special_tokens=False)
            out[k] = np.array(found.ids, np.uint32)
            if self._spans:
                at = np.concatenate(([0], np.cumsum([len(c.encode()) for c in text])))
                offsets = np.array(found.offsets, np.int64).reshape(-1, 2)
                spans[k] = at[offsets[:, 0]], at[offsets[:, 1]]
        return out, spans

    def _with_special(self, data: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, str]]:
        """Texts that hold a special token's name: these are matched before any
        splitting, so such texts are encoded whole."""
        raw = data.tobytes()
        for special in self._special:
            at = raw.find(special.encode())
            while at >= 0:
                k = int(np.searchsorted(begins, at, "right")) - 1
                yield k, raw[begins[k]: begins[k + 1] - 1].decode("utf-8")
                at = raw.find(special.encode(), begins[k + 1])
