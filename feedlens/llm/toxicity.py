"""Toxicity by the nearest labelled examples.

Documents and labelled examples are TF-IDF vectors over all their words and
beginnings of words.  A term weighs more the more it goes with toxic labels, so
that a few telling words count beside a long harmless text.  The examples lie in
an inverted index whose lists are cut into blocks with their largest weights.
Long lists are dense rows, added up for many texts at once; with their scores
known, the largest weights of the other lists bound what a block can reach.  The
best blocks are read first, then all that can still hold one of the k nearest, so
the neighbours are exact.  They vote by
similarity; a logistic curve fitted on left-out votes turns the vote into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.labelled import labelled_sample, remainder
from feedlens.llm.shingles import WordHasher, text_buffers
from feedlens.sources.tables import read_table

# Labelled documents used at most.
EXAMPLES = 1_500
# How much a term's label matters: weight of terms that tell nothing, chi-squared
# value at which the dependence on the label counts half, and power of the share
# of toxic examples.  Chosen by cross-validation within training labels.
NEUTRAL = 0.02
DEPENDENCE = 20.0
SHARE_POWER = 3
# Beginnings of words, in bytes, that count as terms beside whole words.
BEGINNINGS = (5, 7)
NEIGHBOURS = 15
BLOCK = 64
# A list is long if it holds more than one in so many examples.
LONG_LIST = 20
# Texts whose long lists are added up together.
TOGETHER = 64
# Blocks read before the others are measured against the neighbours found.
FIRST_BLOCKS = 4
# Bytes of text whose terms are hashed at a time; every one takes about 60 of memory.
PIECE_BYTES = 500_000

_IN_WORD = np.zeros(256, bool)
_IN_WORD[97:123] = _IN_WORD[48:58] = _IN_WORD[128:] = True


def text_terms(texts: pa.Array, hasher: WordHasher) -> Iterator[np.ndarray]:
    """Per text the hashes of its words and of their beginnings, with repeats."""
    for data, begins in text_buffers(pc.utf8_lower(texts), PIECE_BYTES):
        inside = _IN_WORD[data]
        edge = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
        start, end = edge[0::2], edge[1::2]
        hasher.load(data)
        kinds = [hasher.runs(start, end)]
        for n in BEGINNINGS:
            long = end - start > n
            # Apart from whole words by the added constant.
            part = np.zeros(len(start), np.uint64)  # 0 is no term
            part[long] = hasher.runs(start[long], start[long] + n) + np.uint64(n)
            kinds.append(part)
        cut = np.searchsorted(start, begins)
        for a, b in zip(cut[:-1], cut[1:]):
            yield np.concatenate([k[a:b] for k in kinds])


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The whole numbers of all ranges start:end, one range after the other."""
    size = end - start
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def term_weights(frequency: np.ndarray, toxic: np.ndarray, n: int, n_toxic: int) -> np.ndarray:
    """Inverse document frequency, raised for terms that go with toxic labels.

    ``frequency`` and ``toxic`` count the examples, and the toxic ones, that
    hold a term.
    """
    rarity = np.log((1 + n) / (1 + frequency)) + 1
    if not 0 < n_toxic < n:
        return rarity
    more = np.maximum(0, toxic - frequency * n_toxic / n)
    spread = np.maximum(frequency, 1) * np.maximum(n - frequency, 1) / n * (n_toxic / n) * (1 - n_toxic / n)
    dependence = more ** 2 / spread
    share = toxic / (frequency + 1)
    return rarity * (NEUTRAL + dependence / (dependence + DEPENDENCE) * share ** SHARE_POWER)


class ExampleIndex:
    """Exact nearest examples by cosine from a block-max inverted index.

    ``found`` has the distinct terms of each example and their counts.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> None:
        sizes = np.array([len(terms) for terms, _ in found], np.int64)
        filled = sizes > 0
        # Examples without any word are equally far from everything.
        rate = labels.mean() if len(labels) else 0.0
        self.empty_rate = (labels[~filled].sum() + rate) / ((~filled).sum() + 1)
        every = np.concatenate([terms for terms, _ in found] + [np.zeros(0, np.uint64)])
        self.vocabulary, term = np.unique(every, return_inverse=True)
        row = np.repeat(np.arange(len(found)), sizes)
        self.term_weight = term_weights(np.bincount(term, minlength=len(self.vocabulary)),
                                        np.bincount(term, labels[row], len(self.vocabulary)), len(ids), labels.sum())
        # Terms that no example holds lengthen a document's vector all the same.
        self.new_weight = term_weights(np.zeros(1), np.zeros(1), len(ids), labels.sum())[0]
        weight = (1 + np.log(np.concatenate([n for _, n in found] + [np.ones(0)]))) * self.term_weight[term]
        length = np.sqrt(np.bincount(row, weight ** 2, len(found)))
        weight = (weight / length[row]).astype(np.float32)
        # Examples with the same strongest term lie together, so that blocks differ.
        strongest = np.full(len(found), len(self.vocabulary))
        first = np.lexsort((term, -weight, row))[(np.cumsum(sizes) - sizes)[filled]]
        strongest[filled] = term[first]
        order = np.lexsort((ids, strongest))
        self.ids, self.labels = ids[order], labels[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        row = place[row]
        held = np.bincount(term, minlength=len(self.vocabulary))
        common = np.flatnonzero(held > max(8, len(found) / LONG_LIST))
        self.dense_row = np.full(len(self.vocabulary), -1)
        self.dense_row[common] = np.arange(len(common))
        dense = self.dense_row[term] >= 0
        self.dense = np.zeros((len(common), len(found)), np.float32)
        self.dense[self.dense_row[term[dense]], row[dense]] = weight[dense]
        term, row, weight = term[~dense], row[~dense], weight[~dense]
        by = np.lexsort((row, term))
        self.row, self.weight = row[by].astype(np.int32), weight[by]
        self.blocks = -(-len(found) // BLOCK)
        # One entry for every block that a term's list touches.
        key, begin = np.unique(term[by] * max(1, self.blocks) + self.row // BLOCK, return_index=True)
        self.begin = np.append(begin, len(by))
        self.block = (key % max(1, self.blocks)).astype(np.int32)
        self.largest = np.maximum.reduceat(self.weight, begin) if len(begin) else self.weight
        self.entries = np.searchsorted(key, np.arange(len(self.vocabulary) + 1) * max(1, self.blocks))

    def weigh(self, terms: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the terms that examples hold, and their weights in the text's unit vector."""
        at = np.searchsorted(self.vocabulary, terms)
        known = at < len(self.vocabulary)
        known[known] = self.vocabulary[at[known]] == terms[known]
        every = np.full(len(terms), self.new_weight)
        every[known] = self.term_weight[at[known]]
        every *= 1 + np.log(n)
        return at[known], every[known] / np.sqrt(max(every @ every, 1e-300))

    def nearest(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int,
                without: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per query from ``weigh`` the rows and cosines (to six digits) of the k
        nearest examples with a common term; ties go to the smaller doc_id.

        ``without`` names one example for each query that it does not find.
        """
        for first in range(0, len(queries), TOGETHER):
            part = queries[first: first + TOGETHER]
            asked = np.zeros((len(part), len(self.dense)), np.float32)
            for q, (at, weight) in zip(asked, part):
                dense = self.dense_row[at]
                q[dense[dense >= 0]] = weight[dense >= 0]
            for i, ((at, weight), score) in enumerate(zip(part, asked @ self.dense)):
                rare = self.dense_row[at] < 0
                yield self._best(at[rare], weight[rare], score.astype(float), k, None if without is None else without[first + i])

    def _best(self, at: np.ndarray, weight: np.ndarray, score: np.ndarray, k: int, without: int | None) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest, given the terms in short lists and the scores from the long ones."""
        if without is not None:
            score[self.ids == without] = -np.inf
        a, b = self.entries[at], self.entries[at + 1]
        entry, asked = _ranges(a, b), np.repeat(weight, b - a)
        block = self.block[entry]
        known = np.maximum.reduceat(score, np.arange(0, len(score), BLOCK))
        reach = known + np.bincount(block, asked * self.largest[entry], self.blocks)
        # The first blocks give a score that the k nearest reach at least.
        now = np.zeros(self.blocks, bool)
        now[np.argpartition(-reach, min(FIRST_BLOCKS, self.blocks) - 1)[:FIRST_BLOCKS]] = True
        self._read(now, entry, block, asked, score)
        least = np.partition(score, -k)[-k] if len(score) > k else 0
        self._read(~now & (reach >= least - 1e-6), entry, block, asked, score)
        score = score.round(6)
        least = np.partition(score, -k)[-k] if len(score) > k else 0
        rows = np.flatnonzero((score >= least) & (score > 0))
        rows = rows[np.lexsort((self.ids[rows], -score[rows]))[:k]]
        return rows, score[rows]

    def _read(self, chosen: np.ndarray, entry: np.ndarray, block: np.ndarray, asked: np.ndarray, score: np.ndarray) -> None:
        """Adds the short lists' postings in the chosen blocks to ``score``."""
        read = chosen[block]
        a, b = self.begin[entry[read]], self.begin[entry[read] + 1]
        posting = _ranges(a, b)
        score += np.bincount(self.row[posting], np.repeat(asked[read], b - a) * self.weight[posting], len(score))

    def vote(self, rows: np.ndarray, scores: np.ndarray) -> float:
        """Share of label 1 among neighbours by squared cosine, with one
        weak vote for the rate of documents without any term."""
        w = scores ** 2
        return float((w @ self.labels[rows] + 0.1 * self.empty_rate) / (w.sum() + 0.1))


def fit_curve(votes: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Logistic curve from votes to label rates, by Newton steps."""
    x = np.stack([votes, np.ones(len(votes))], axis=1)
    b = np.array([4.0, -2.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ b))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (labels - p) - 0.01 * b)
        b = b + np.clip(step, -2, 2)
    return float(b[0]), float(b[1])


class ToxicityModel:
    """Example index and calibration; sent to the tasks as a whole."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.index = ExampleIndex(ids, labels.astype(float), found)
        filled = [i for i, (terms, _) in enumerate(found) if len(terms)]
        near = self.index.nearest([self.index.weigh(*found[i]) for i in filled], NEIGHBOURS, ids[filled]) if filled else []
        votes, truth = np.array([self.index.vote(*n) for n in near]), labels[filled].astype(float)
        self.curve = fit_curve(votes, truth) if len(set(truth)) == 2 else None

    def score(self, texts: list[np.ndarray]) -> list[tuple[float, list[dict]]]:
        """Per text, given as its terms, the probability of label 1 and the three nearest examples."""
        queries = [self.index.weigh(*np.unique(t[t != 0], return_counts=True)) for t in texts]
        near = self.index.nearest([q for q in queries if len(q[0])], NEIGHBOURS)
        return [self._judge(*next(near)) if len(at) else (float(self.index.empty_rate), []) for at, _ in queries]

    def _judge(self, rows: np.ndarray, cosines: np.ndarray) -> tuple[float, list[dict]]:
        evidence = [{"doc_id": int(self.index.ids[r]), "cosine": float(c), "toxic": int(self.index.labels[r])}
                    for r, c in zip(rows[:3], cosines[:3])]
        vote = self.index.vote(rows, cosines)
        return float(1 / (1 + np.exp(-self.curve[0] * vote - self.curve[1]))) if self.curve else vote, evidence


def fit_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ToxicityModel:
    """Fits on at most ``examples`` labelled documents (doc_id, toxic 0 or 1).

    The distinct terms of these documents reach the Spark driver and, as the
    index, every task.
    """
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            found = [np.unique(t[t != 0], return_counts=True) for t in text_terms(batch.column(1), hasher)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([x[0].tobytes() for x in found], pa.binary()),
                 pa.array([x[1].astype(np.int32).tobytes() for x in found], pa.binary())], names=["doc_id", "label", "terms", "n"])

    sample = labelled_sample(docs, labels, "toxic", examples)
    rows = sample.mapInArrow(vectors, "doc_id long, label int, terms binary, n binary").orderBy("doc_id", "terms").collect()
    return ToxicityModel(np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64),
                         [(np.frombuffer(r[2], np.uint64), np.frombuffer(r[3], np.int32)) for r in rows])


def _scored(model: ToxicityModel, texts: pa.Array, hasher: WordHasher) -> list[tuple[float, list[dict]]]:
    """The model's results for a batch of texts, whose terms are held for a few at a time."""
    terms = text_terms(texts, hasher)
    return [result for _ in range(0, len(texts), TOGETHER) for result in model.score(list(islice(terms, TOGETHER)))]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document: doc_id, score (0 to 1) and evidence (nearest examples).

    NULL, empty and other texts without a known term get the rate of
    label 1 among such examples.  Only the text counts; repeated rows get
    equal scores.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            found = _scored(model, batch.column(1), hasher)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], kind)],
                names=["doc_id", "score", "evidence"])

    kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, score double, evidence array<struct<doc_id:long,cosine:double,toxic:int>>")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, all columns as they are."""
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            yield batch.filter(pa.array([s < threshold for s, _ in _scored(model, batch.column(text), hasher)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(remainder(F.col("doc_id"), 5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
