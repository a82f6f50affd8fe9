"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages.  Every passage is encoded from measurements
of its text, gated attention (Ilse et al.) learns from document labels alone
which passages matter, and the weighted sum of their encodings is scored.  One
page of debris in a long text can so decide, and the weights show where it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.labelled import labelled_sample, remainder
from feedlens.llm.shingles import WordHasher, mix, text_buffers
from feedlens.sources.tables import read_table

PASSAGE_WORDS = 40
# Labelled documents used at most, and passages of one of them.
EXAMPLES = 8_000
EXAMPLE_PASSAGES = 200

_GROUPS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"!?", b"|", b"#$%&*",
           b"<>{}[]=\\/_", b"\"'():;-+@", b"\n"]
_GROUP_OF = np.full(256, len(_GROUPS), np.int64)
for _i, _g in enumerate(_GROUPS):
    _GROUP_OF[list(_g)] = _i
_GROUP_OF[128:] = len(_GROUPS) + 1
_N_GROUPS = len(_GROUPS) + 2


def passage_features(texts: pa.Array, hasher: WordHasher) -> Iterator[np.ndarray]:
    """Per text a matrix with one row of measurements per PASSAGE_WORDS words.

    Measured are the shares of character groups, the length, the words'
    length, and how many words repeat the one before, others of the passage
    and others of the text.  A text without words is one passage of zeros.
    """
    for data, begins in text_buffers(texts):
        start, word = hasher.words(data)
        cut = np.searchsorted(start, begins)
        n_words = np.diff(cut)
        pages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
        first = np.concatenate(([0], np.cumsum(pages)))
        text = np.repeat(np.arange(len(n_words)), n_words)
        page = first[text] + (np.arange(len(word)) - cut[text]) // PASSAGE_WORDS
        size = np.bincount(page, minlength=first[-1]).astype(float)
        # Characters belong to the passage of the last word begun.
        opens = np.flatnonzero(np.diff(page, prepend=-1))
        fresh = np.concatenate((begins[:-1], start[opens]))
        value = np.concatenate((first[:-1], page[opens]))
        by = np.argsort(fresh, kind="stable")
        owner = _owner(fresh[by], value[by], len(data))
        groups = np.bincount(owner * _N_GROUPS + _GROUP_OF[data], minlength=first[-1] * _N_GROUPS)
        groups = groups[: first[-1] * _N_GROUPS].reshape(-1, _N_GROUPS).astype(float)
        length = np.maximum(1, groups.sum(axis=1))
        again = np.zeros(len(word))
        again[1:] = (word[1:] == word[:-1]) & (text[1:] == text[:-1])
        known = np.maximum(size, 1)
        columns = [groups / length[:, None], (np.log1p(size) / 4)[:, None], (length / known / 10)[:, None],
                   (np.bincount(page, again, first[-1]) / known)[:, None],
                   (np.bincount(page, _repeated(word, page), first[-1]) / known)[:, None],
                   (np.bincount(page, _repeated(word, text), first[-1]) / known)[:, None],
                   np.repeat(np.log1p(n_words) / 8, pages)[:, None]]
        out = np.concatenate(columns, axis=1).astype(np.float32)
        out[size == 0] = 0
        yield from (out[a:b] for a, b in zip(first[:-1], first[1:]))


def _owner(at: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """value[i] for every position from at[i] up to the next one."""
    return np.repeat(value, np.diff(np.concatenate((at, [n]))))


def _repeated(word: np.ndarray, group: np.ndarray) -> np.ndarray:
    """1 for every word that occurred before in its group."""
    _, first = np.unique(word ^ mix(group.astype(np.uint64)), return_index=True)
    out = np.ones(len(word))
    out[first] = 0
    return out


class QualityModel:
    """A gated-attention network over passages, with its training."""

    HIDDEN, GATE = 24, 12

    def __init__(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 1500, batch: int = 256, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        flat = np.concatenate(bags)
        self.mean, self.spread = flat.mean(axis=0), flat.std(axis=0) + 1e-3
        bags = [((b - self.mean) / self.spread).clip(-8, 8) for b in bags]
        d, h, g = flat.shape[1], self.HIDDEN, self.GATE
        shapes = {"w": (d, h), "b": (h,), "v": (h, g), "u": (h, g), "a": (g,), "c": (h,), "o": ()}
        self.p = {k: rng.normal(0, 1 / np.sqrt(max(1, s[0] if s else 1)), s) * (len(s) > 1 or k in "ac") for k, s in shapes.items()}
        first, second = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
        labels = labels.astype(float)
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(bags), min(batch, len(bags)))
            gradient = self._gradient([bags[i] for i in pick], labels[pick])
            rate = 0.01 * (1 - step / (steps + 1))
            for k, x in gradient.items():
                first[k] = 0.9 * first[k] + 0.1 * x
                second[k] = 0.99 * second[k] + 0.01 * x * x
                self.p[k] = self.p[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)

    def _forward(self, bags: list[np.ndarray]) -> dict:
        p, x = self.p, np.concatenate(bags)
        begin = np.concatenate(([0], np.cumsum([len(b) for b in bags])[:-1])).astype(int)
        bag = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
        h = np.tanh(x @ p["w"] + p["b"])
        t, s = np.tanh(h @ p["v"]), 1 / (1 + np.exp(-h @ p["u"]))
        e = (t * s) @ p["a"]
        e = np.exp(e - np.maximum.reduceat(e, begin)[bag])
        a = e / np.add.reduceat(e, begin)[bag]
        z = np.add.reduceat(a[:, None] * h, begin, axis=0)
        y = 1 / (1 + np.exp(-(z @ p["c"] + p["o"]).clip(-30, 30)))
        return {"x": x, "bag": bag, "begin": begin, "h": h, "t": t, "s": s, "a": a, "z": z, "y": y}

    def _gradient(self, bags: list[np.ndarray], labels: np.ndarray) -> dict:
        p, f = self.p, self._forward(bags)
        dy = (f["y"] - labels) / len(labels)
        dz = dy[:, None] * p["c"]
        along = (dz[f["bag"]] * f["h"]).sum(axis=1)
        de = f["a"] * (along - np.add.reduceat(f["a"] * along, f["begin"])[f["bag"]])
        gate = de[:, None] * p["a"]
        dt, ds = gate * f["s"] * (1 - f["t"] ** 2), gate * f["t"] * f["s"] * (1 - f["s"])
        dh = (f["a"][:, None] * dz[f["bag"]] + dt @ p["v"].T + ds @ p["u"].T) * (1 - f["h"] ** 2)
        out = {"w": f["x"].T @ dh, "b": dh.sum(axis=0), "v": f["h"].T @ dt, "u": f["h"].T @ ds,
               "a": (f["t"] * f["s"]).T @ de, "c": f["z"].T @ dy, "o": dy.sum()}
        return {k: v + 1e-4 * p[k] for k, v in out.items()}

    def score(self, bags: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(probability of label 1, number of the weightiest passage) per document."""
        f = self._forward([((b - self.mean) / self.spread).clip(-8, 8) for b in bags])
        ends = np.append(f["begin"][1:], len(f["a"]))
        return f["y"], np.array([int(np.argmax(f["a"][a:b])) for a, b in zip(f["begin"], ends)])


def fit_quality(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> QualityModel | None:
    """Fits on at most ``examples`` documents labelled 0 or 1, of each at most
    EXAMPLE_PASSAGES passages spread over the text; None without any."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            bags = [b[np.unique(np.linspace(0, len(b) - 1, EXAMPLE_PASSAGES).astype(int))].tobytes()
                    for b in passage_features(batch.column(1), hasher)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(bags, pa.binary())],
                                             names=["doc_id", "label", "bag"])

    rows = (labelled_sample(docs, labels, "quality", examples)
            .mapInArrow(measure, "doc_id long, label int, bag binary").orderBy("doc_id").collect())
    if not rows:
        return None
    width = _N_GROUPS + 6
    return QualityModel([np.frombuffer(r[2], np.float32).reshape(-1, width) for r in rows], np.array([r[1] for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Per document: doc_id, score (0 to 1, higher is better) and passage, the
    number of the passage that weighed most.  NULL and blank texts are one
    empty passage; repeated rows get equal scores.  Without a model every
    score is 0.5."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                if model is None:
                    y, passage = np.full(part.num_rows, 0.5), np.zeros(part.num_rows, np.int64)
                else:
                    y, passage = model.score(list(passage_features(part.column(1), hasher)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(y), pa.array(passage, pa.int64())],
                                                 names=["doc_id", "score", "passage"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, passage long")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_quality(docs, labels.where(remainder(F.col("doc_id"), 3) != 1))
    return score_quality(docs, model).select(
        "doc_id", (remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passage")
