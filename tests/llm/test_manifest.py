"""The hash trees of small made-up tables, against plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from feedlens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, hash string, n int"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def _levels(hashes):
    out = [hashes]
    while len(out[-1]) > 1:
        out.append([_hash(*out[-1][i: i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def _beside(levels, at):
    out = []
    for level in levels[:-1]:
        first = at // 16 * 16
        out.append((level[first: at], level[at + 1: first + 16]))
        at //= 16
    return out


def _plain(rows):
    """(doc_id, leaf, subroot, root, proof, root of the upper-cased text) of all rows."""
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = [sorted((r for r in rows if r["source"] == s), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, _leaf(r)))
           for s in sources]
    trees = [_levels([_leaf(r) for r in o]) for o in own]
    top = _levels([t[-1][0] for t in trees])
    for k, tree in enumerate(trees):
        for i, row in enumerate(own[k]):
            beside = _beside(tree, i) + _beside(top, k)
            folded = _leaf({**row, "text": row["text"] and row["text"].upper()})
            for left, right in beside:
                folded = _hash(*left, folded, *right)
            yield (row["doc_id"], _leaf(row), tree[-1][0], top[-1][0], _hash(*(h for s in beside for part in s for h in part)),
                   folded, folded == top[-1][0])


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(4)
    # Ids far apart and below 0, a large source, many small ones, a lone one.
    names = ["big"] * 400 + ["", "é", "Z", None] * 9 + [f"s{i}" for i in range(20)]
    ids = rnd.sample(range(-3000, 3000), len(names) - 8) + [2 ** 62, -2 ** 63, 2 ** 63 - 1, 64, 63, 2 ** 40, None, None]
    rows = [dict(doc_id=i, source=s, lang=rnd.choice(["en", None]), n_chars=rnd.choice([5, None]), hash="x", n=1,
                 text=rnd.choice([None, "", "ABC", "a text", "é " * 200])) for i, s in zip(ids, names)]
    return rows + [dict(r) for r in rows[:3]] + [{**r, "text": "other"} for r in rows[:2]]


def _table(spark, rows):
    return spark.createDataFrame([tuple(r[c.split()[0]] for c in SCHEMA.split(", ")) for r in rows], SCHEMA)


@pytest.mark.parametrize("n", [1, 17, None])
def test_manifest_equals_plain_trees(spark, rows, n):
    docs = _table(spark, rows[:n])
    got = manifest.dataset_manifest(docs, manifest.leaf_hash(text=F.upper("text"))).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(_plain(rows[:n]), key=repr)


def test_untouched_documents_verify(spark, rows):
    docs = _table(spark, rows[:60])
    assert all(r.verified for r in manifest.dataset_manifest(docs).collect())
    assert manifest.dataset_manifest(docs.where("false")).count() == 0
