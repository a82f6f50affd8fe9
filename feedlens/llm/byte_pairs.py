"""Byte-level BPE: texts to token ids and back, exactly.

A split pattern cuts the text into pieces, and inside a piece the neighbours
whose joined bytes have the lowest rank merge first, the leftmost on a tie.
Which pair is next comes from a rank queue: one bucket of positions per rank,
and above the buckets a bitmap of the filled ones, a bitmap of its non-empty
words, and so on, so that finding the lowest rank takes one find-first-set per
level.  The piece is a linked list; a pair that an earlier merge has changed is
skipped when its entry comes up.  A piece of n bytes so costs about n steps,
also where a text has no break for megabytes.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.tables import read_table

# How texts are split before merging; belongs to the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters split at a time, and characters of pieces that a worker remembers.
PART_CHARS = 1_000_000
KNOWN_CHARS = 8_000_000
# Rows of a batch that are encoded or decoded at a time.
ROWS = 500

# A space between two words always begins a piece.
_BREAK = regex.compile(r"(?<=\S) (?=\S)")
_SPLIT = regex.compile(SPLIT)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file (base64 and rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankQueue:
    """Positions in buckets by rank; gives out the bucket of the lowest rank."""

    def __init__(self, ranks: int) -> None:
        self.buckets: list[list[int]] = [[] for _ in range(ranks)]
        self._levels = []
        while ranks > 1 or not self._levels:
            ranks = -(-ranks // 64)
            self._levels.append([0] * ranks)

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets[rank]
        bucket.append(position)
        if len(bucket) == 1:
            for level in self._levels:
                rank, bit = rank >> 6, rank & 63
                filled = level[rank]
                level[rank] = filled | 1 << bit
                if filled:
                    break

    def pop(self) -> tuple[int, list[int]] | None:
        """The lowest rank and its positions from left to right, None if all are empty."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            if not word:
                return None
            rank = rank << 6 | (word & -word).bit_length() - 1
        positions = sorted(self.buckets[rank])
        self.buckets[rank] = []
        at = rank
        for level in self._levels:
            at, bit = at >> 6, at & 63
            level[at] ^= 1 << bit
            if level[at]:
                break
        return rank, positions


class PieceIds(dict):
    """Token ids, as the bytes of 32-bit numbers, by piece of text."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self._ranks = ranks
        self._queue = RankQueue(max(ranks.values()) + 1)
        self._chars = 0
        # Ranks of all pairs of bytes, -1 for those that don't join.
        self._pairs = np.array([ranks.get(bytes((a, b)), -1) for a in range(256) for b in range(256)])

    def learn(self, pieces: list[str]) -> None:
        """Makes sure that all ``pieces`` are known."""
        if self._chars > KNOWN_CHARS:
            self.clear()
            self._chars = 0
        new = [piece for piece in set(pieces) if piece not in self]
        self._chars += sum(map(len, new))
        self.update(zip(new, self._merged([piece.encode() for piece in new])))

    def of(self, pieces: list[str]) -> bytes:
        """The ids of known ``pieces`` in order."""
        return b"".join(map(self.__getitem__, pieces))

    def _merged(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Ids of each piece.  All pieces merge at once, one after the other in
        one linked list; none merges across a beginning."""
        ranks, queue, data = self._ranks, self._queue, b"".join(pieces)
        buckets = queue.buckets
        n = len(data)
        starts = np.cumsum([0, *map(len, pieces)])
        begins = np.zeros(n + 1, np.int8)
        begins[starts] = 1
        after, before = array("q", range(1, n + 1)), array("q", range(-1, n))
        # Rank of each part joined with the next one, -1 if they don't join.
        codes = np.frombuffer(data + b" ", np.uint8).astype(np.int64)
        first = np.where(begins[1:], -1, self._pairs[codes[:-1] * 256 + codes[1:]])
        order = np.argsort(first, kind="stable")
        edges = np.flatnonzero(np.diff(first[order], prepend=-1))
        for rank, positions in zip(first[order[edges]].tolist(), np.split(order, edges)[1:]):
            if rank >= 0:
                queue.push(rank, int(positions[0]))
                buckets[rank].extend(positions[1:].tolist())
        joined, begins = array("q", first.tobytes()), begins.tobytes()
        while found := queue.pop():
            rank, positions = found
            lowest = rank
            for at in positions:
                if joined[at] != rank:
                    continue
                if lowest < rank:
                    # A lower rank has come up, which goes first.
                    queue.push(rank, at)
                    continue
                gone = after[at]
                end = after[at] = after[gone]
                before[end] = at
                joined[gone] = -1
                for i in (at,) if begins[at] else (before[at], at):
                    middle = after[i]
                    new = -1 if begins[middle] else ranks.get(data[i: after[middle]], -1)
                    joined[i] = new
                    if new >= 0:
                        if buckets[new]:
                            buckets[new].append(i)
                        else:
                            queue.push(new, i)
                        if new < lowest:
                            lowest = new
        parts, at = [], 0
        while at < n:
            parts.append(at)
            at = after[at]
        ids = np.array([ranks[data[a:b]] for a, b in zip(parts, [*parts[1:], n])], np.int32)
        cut = np.searchsorted(parts, starts).tolist()
        for piece, a, b in zip(pieces, cut, cut[1:]):
            # A piece may be a token that no order of merges leads to.
            yield np.int32(ranks[piece]).tobytes() if piece in ranks else ids[a:b].tobytes()


@lru_cache(maxsize=1)
def known_pieces(vocabulary: str) -> PieceIds:
    """The pieces that this process has met, also in earlier tasks."""
    return PieceIds(read_ranks(vocabulary))


def text_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """A text in parts of about ``size`` characters that split as the whole does."""
    at = 0
    while len(text) - at > size and (cut := _BREAK.search(text, at + size)):
        yield text[at: cut.start()]
        at = cut.start()
    yield text[at:]


def encode_texts(texts: list[str], known: PieceIds) -> Iterator[np.ndarray]:
    """Token ids of each text.  Short texts are worked on together, long ones in parts."""
    waiting: list[list[str]] = []
    chars = 0
    for text in texts:
        if chars + len(text) > PART_CHARS:
            yield from _encoded(waiting, known)
            waiting, chars = [], 0
        if len(text) > PART_CHARS:
            yield np.concatenate([ids for part in text_parts(text) for ids in _encoded([_SPLIT.findall(part)], known)])
        else:
            waiting.append(_SPLIT.findall(text))
            chars += len(text)
    yield from _encoded(waiting, known)


def _encoded(texts: list[list[str]], known: PieceIds) -> Iterator[np.ndarray]:
    known.learn(list(chain.from_iterable(texts)))
    return (np.frombuffer(known.of(pieces), np.int32) for pieces in texts)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids) of every row of ``docs`` (doc_id, text).

    ``vocabulary`` is a rank file that all executors can read.  NULL and empty
    texts have no ids; names of special tokens are ordinary text.  Repeated rows
    come back repeated, other columns are ignored, no rows give no rows.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_pieces(vocabulary)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                ids = list(encode_texts([text or "" for text in part.column(1).to_pylist()], known))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``data``, the bytes that the ids stand for, to rows of (doc_id, ids)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(vocabulary).items()}
        table = np.array([tokens.get(rank, b"") for rank in range(max(tokens) + 1)], object)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                data = [b"".join(table[ids.values.to_numpy()]) if ids.is_valid else b"" for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(data, pa.binary())], names=["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, data binary")


def encoded_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number and a digest of its token ids, and a digest of
    the text they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(read_table(spark, data_dir, "documents"), vocabulary)
    return decode_documents(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))
