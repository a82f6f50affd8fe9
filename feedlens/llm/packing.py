"""Packing documents into as few fixed-length training sequences as possible.

Bin completion (Korf): take the largest piece left, enumerate the fillings of
the room beside it that no other filling dominates, and branch on them, least
waste first.  A branch ends when its waste rules out fewer sequences than the
best packing known, which starts as the best-fit decreasing one; the search
stops at the lower bound given by the token total.

Pieces are dealt at random into blocks of a few thousand sequences, each
packed by one task.  A block wastes at most about one sequence more than the
whole would, so memory stays bounded at any corpus size for a loss well below
0.1 %.
"""

from __future__ import annotations

import bisect
import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.token_ids import TokenEncoder
from feedlens.session import store
from feedlens.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
BLOCK_SEQUENCES = 2000
# Fillings compared for one sequence, and search steps per sequence, before
# the search settles for the best packing found.
FILLINGS = 24
STEPS_PER_SEQUENCE = 4


class _Lengths:
    """A multiset of piece lengths with quick access to the largest that fits."""

    def __init__(self, lengths: list[int]) -> None:
        self.count: dict[int, int] = {}
        for n in lengths:
            self.count[n] = self.count.get(n, 0) + 1
        self.order = sorted(self.count)

    def take(self, n: int) -> None:
        self.count[n] -= 1
        if not self.count[n]:
            del self.order[bisect.bisect_left(self.order, n)]

    def give(self, n: int) -> None:
        if not self.count[n]:
            bisect.insort(self.order, n)
        self.count[n] += 1

    def within(self, low: int, high: int) -> bool:
        """Whether a length n with low <= n <= high is left."""
        at = bisect.bisect_left(self.order, low)
        return at < len(self.order) and self.order[at] <= high


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Each piece, longest first, goes where it leaves the least room."""
    room: list[tuple[int, int]] = []
    bins: list[list[int]] = []
    for n in sorted(lengths, reverse=True):
        at = bisect.bisect_left(room, (n, -1))
        if at == len(room):
            bins.append([n])
            left, where = capacity - n, len(bins) - 1
        else:
            left, where = room.pop(at)
            bins[where].append(n)
            left -= n
        if left:
            bisect.insort(room, (left, where))
    return bins


def _dominated(filling: tuple[int, ...], waste: int, left: _Lengths) -> bool:
    """Whether a longer piece left over could stand in for one or two taken."""
    if any(left.within(n + 1, n + waste) for n in filling):
        return True
    return any(left.within(a + b, a + b + waste) for i, a in enumerate(filling) for b in filling[i + 1:])


def undominated_fillings(left: _Lengths, room: int, most: int = FILLINGS) -> list[tuple[int, ...]]:
    """Fillings of ``room`` from ``left``, least waste and longest pieces first."""
    found: list[tuple[int, tuple[int, ...]]] = []
    tried = 0

    def extend(taken: tuple[int, ...], rest: int, top: int) -> bool:
        nonlocal tried
        at = bisect.bisect_right(left.order, min(rest, top)) - 1
        if at < 0:
            tried += 1
            if not _dominated(taken, rest, left):
                found.append((rest, taken))
            return rest == 0 and bool(found) or tried >= most
        for k in range(at, max(-1, at - 6), -1):
            n = left.order[k]
            left.take(n)
            done = extend((*taken, n), rest - n, n)
            left.give(n)
            if done:
                return True
        return False

    extend((), room, room)
    found.sort(key=lambda f: (f[0], [-n for n in f[1]]))
    return [f for _, f in found] or [()]


def bin_completion(lengths: list[int], capacity: int) -> list[list[int]]:
    """Packs ``lengths`` (each at most ``capacity``) into few bins."""
    best = best_fit_decreasing(lengths, capacity)
    bound = math.ceil(sum(lengths) / capacity)
    left, steps = _Lengths(lengths), STEPS_PER_SEQUENCE * len(best)
    slack = lambda: (len(best) - 1) * capacity - sum(lengths)
    allowed = slack()
    bins: list[list[int]] = []
    choices: list[tuple[int, list[tuple[int, ...]], int]] = []  # largest piece, fillings left, waste before
    waste = 0
    while len(best) > bound and steps > 0:
        steps -= 1
        if not left.order:
            best = [list(b) for b in bins]
            allowed = slack()
        elif waste <= allowed:
            top = left.order[-1]
            left.take(top)
            choices.append((top, undominated_fillings(left, capacity - top)[::-1], waste))
            bins.append([])
        # Go on with the next filling, giving up sequences that have none left.
        while choices:
            top, fillings, before = choices[-1]
            for n in bins[-1][1:]:
                left.give(n)
            bins[-1] = []
            if fillings:
                filling = fillings.pop()
                for n in filling:
                    left.take(n)
                bins[-1] = [top, *filling]
                waste = before + capacity - top - sum(filling)
                if waste <= allowed:
                    break
            else:
                left.give(top)
                choices.pop()
                bins.pop()
        if not choices:
            break
    return best


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence number, offset in it) of each piece."""
    rows: dict[int, list[int]] = {}
    for i, n in enumerate(lengths.tolist()):
        rows.setdefault(n, []).append(i)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for k, content in enumerate(bin_completion(lengths.tolist(), capacity)):
        at = 0
        for n in content:
            i = rows[n].pop()
            sequence[i], offset[i] = k, at
            at += n
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """Token ids of every document, closed by END_OF_DOCUMENT and cut into
    pieces of at most ``capacity``: doc_id, piece, start, length, ids_crc32
    and, if asked for, ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(tokenizer)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1))):
                    ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    rows += [(doc, k // capacity, k, ids[k: k + capacity]) for k in range(0, len(ids), capacity)]
                columns = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32()),
                           pa.array([r[2] for r in rows], pa.int64()), pa.array([len(r[3]) for r in rows], pa.int64()),
                           pa.array([zlib.crc32(r[3].tobytes()) for r in rows], pa.int64())]
                if with_ids:
                    columns.append(pa.array([r[3].view(np.int32) for r in rows], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    names = [part.split()[0] for part in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds sequence_id and offset to rows that have a ``length`` of 1 to
    ``capacity``; the other columns pass through.  Pieces of a sequence lie
    next to each other from offset 0 without gaps."""
    total = pieces.agg(F.sum("length")).first()[0] or 0
    blocks = max(1, math.ceil(total / (capacity * BLOCK_SEQUENCES)))

    def pack(table: pa.Table) -> pa.Table:
        sequence, offset = pack_lengths(table.column("length").to_numpy(), capacity)
        block = table.column("block").to_numpy()
        table = table.drop_columns(["block"])
        return (table.append_column("sequence_id", pa.array(sequence * blocks + block))
                .append_column("offset", pa.array(offset)))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)).cast("long"))
            .groupBy("block").applyInArrow(pack, f"{schema}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                   with_ids: bool = False) -> DataFrame:
    """Packs all documents (doc_id, text) into sequences of ``capacity`` tokens.

    Only documents longer than a sequence are cut.  A NULL or empty text is
    its end token alone.  Rows that repeat a doc_id are packed each on their
    own; other columns are ignored; an empty table gives no sequence.
    """
    return pack_pieces(store(token_pieces(docs, tokenizer, capacity, with_ids), "pieces"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places all documents in sequences of 4096 word-BPE tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
